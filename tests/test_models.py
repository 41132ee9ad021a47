from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from factorloom.operators import folds, scoring
from factorloom.operators.moments import Moments
from factorloom.operators.regression import (
    Penalty,
    fit_models,
    lasso,
    ridge,
    standard_candidates,
)
from factorloom.sources.models import LinearModel, Term, models_to_df
from tests import brute_force
from tests.support import INF, NAN, day, month_ends, rows, values

FEATURES = ["plain", "related", "far", "holes", "late", "constant", "empty"]
SCHEMA = (
    "line_id long, date date, stock_ticker string, stock_exret double, "
    + ", ".join(f"{name} double" for name in FEATURES)
)
CANDIDATES = standard_candidates(0.01)


@pytest.fixture(scope="module")
def sample():
    rng, n = np.random.default_rng(3), 200
    base = rng.normal(size=(n, 5))
    x = np.column_stack(
        [
            base[:, 0],
            base[:, 0] + 0.3 * base[:, 1],
            1e7 + base[:, 2] + np.linspace(0, 3, n),
            np.where(rng.random(n) < 0.3, rng.choice([NAN, INF], n), base[:, 3]),
            np.where(np.arange(n) < 120, NAN, base[:, 4]),
            np.full(n, 0.1),
            np.full(n, NAN),
        ]
    )
    return x, base @ [0.05, 0.01, -0.03, 0.02, 0.0] + 0.02 * rng.normal(size=n)


def make_panel(table, x, y):
    dates = month_ends(len(y))
    records = [(-i, dates[i // 4], f"T{i % 4}", y[i], *x[i]) for i in range(len(y))]
    return table(SCHEMA, [*reversed(records), (1, dates[0], "T9", NAN, *x[0])])


@pytest.fixture(scope="module")
def panel(table, sample):
    return make_panel(table, *sample)


def test_merged_moments_match_full_dataset(sample):
    matrix = np.column_stack(sample)
    merged = (
        Moments.of(matrix[:1]) + Moments.of(matrix[130:]) + Moments.of(matrix[1:130])
    )
    for name, expected in asdict(Moments.of(matrix)).items():
        assert getattr(merged, name) == approx(expected, abs=1e-5), name


def test_fitted_models_match_reference_solver(panel, sample):
    for name, model in fit_models(panel, FEATURES, CANDIDATES).items():
        expected = brute_force.fit(*sample, **asdict(CANDIDATES[name]))
        _, means, scales, weights = zip(*model.terms)
        assert means == approx(expected.mean, rel=1e-12)
        assert scales == approx(expected.scale)
        assert weights == approx(expected.weights, abs=1e-9)
        assert (model.intercept, weights[-2:]) == (approx(expected.intercept), (0, 0))


def test_lasso_handles_duplicate_features(panel, sample):
    duplicate_feature_df = panel.withColumn("twin", F.col("plain"))
    model = fit_models(duplicate_feature_df, ["plain", "twin"], {0: lasso(0.01)})[0]
    single_feature_fit = brute_force.fit(sample[0][:, :1], sample[1], l1=0.01)
    assert sum(term.coefficient for term in model.terms) == approx(
        single_feature_fit.weights[0]
    )


def test_empty_input_fits_no_model_and_no_features_fits_intercept_only(panel, sample):
    assert fit_models(panel.limit(0), FEATURES, CANDIDATES) == {}
    assert fit_models(panel, [], {0: ridge()})[0] == LinearModel(
        approx(sample[1].mean()), ()
    )


def test_penalties_cannot_be_negative():
    with pytest.raises(ValueError):
        Penalty(l2=-1)


def test_expanding_folds_assign_equal_test_folds_after_initial_training_window(
    table, sample
):
    df = make_panel(table, sample[0][:20], sample[1][:20]).filter("line_id <= 0")
    actual = rows(
        folds.expanding_folds(df), "row_no", "line_id", "test_fold", "train_folds"
    )
    expected_folds = [None] * 5 + [fold for fold in range(5) for _ in range(3)]
    assert actual == [
        (i, -i, f, 5 if f is None else 4 - f) for i, f in enumerate(expected_folds)
    ]


def test_monthly_folds_split_on_month_boundaries(table):
    dates = month_ends(14)
    records = [(date, "A") for date in dates[1:]] + [
        (day("2020-06-01"), "B"),
        (dates[-1], "B"),
    ]
    actual = rows(folds.monthly_folds(table("date date, stock_ticker string", records)))
    assert actual[0] == (0, dates[3], dates[4], dates[5], 3, 3, 1)
    assert actual[4] == (4, dates[11], dates[12], dates[13], 12, 3, 0)


MODELS = {
    "one": LinearModel(0.5, (Term("a", 1.0, 2.0, 4.0), Term("B", 0.0, 1.0, 9.0))),
    "two": LinearModel(-1.0, (Term("a", 0.0, 1.0, 0.0), Term("b", -1.0, 0.5, -1.0))),
}


@pytest.fixture
def lines(table):
    return table(
        "line_id long, b double, a double",
        [(1, 1.0, 3.0), (2, None, INF), (3, NAN, None)],
    )


def test_features_match_by_exact_name_and_missing_values_contribute_zero(lines):
    scored_df = scoring.predict(lines, MODELS["one"])
    scored_df = scored_df.withColumn(
        "imputed", scoring.imputed_count(MODELS["one"], lines.columns)
    )
    assert rows(scored_df, "line_id", "predicted_return", "imputed") == [
        (1, 4.5, 1),
        (2, 0.5, 2),
        (3, 0.5, 2),
    ]


@pytest.mark.parametrize("max_terms", [100, 2])
def test_predictions_match_for_small_and_large_model_tables(spark, lines, max_terms):
    models = models_to_df(
        spark, {(name,): model for name, model in MODELS.items()}, "model_name string"
    )
    actual = rows(
        scoring.predict_with_model_table(lines, models, ["line_id"], max_terms)
    )
    assert [row[2] for row in actual] == [4.5, -5, 0.5, -1, 0.5, -1]


@pytest.mark.parametrize("max_terms", [1, 1000])
def test_duplicate_rows_and_terms_score_consistently_across_model_table_sizes(
    table, max_terms
):
    df = table("line_id long, a double", [(1, 2.0), (1, 2.0), (1, 5.0), (2, None)])
    schema = "model_name string, feature string, mean double, scale double, coefficient double"
    terms = [("m", "a", 1, 2, 4), ("m", "a", 1, 2, 4), ("m", "(intercept)", 0, 1, 0.5)]
    actual = scoring.predict_with_model_table(
        df, table(schema, terms), ["line_id"], max_terms
    )
    assert rows(actual) == [(1, "m", 2.5), (1, "m", 2.5), (1, "m", 8.5), (2, "m", 0.5)]
    with pytest.raises(ValueError, match="intercept"):
        scoring.predict_with_model_table(
            df, table(schema, terms[:2]), ["line_id"], max_terms
        )


def test_top_stocks_ignores_floating_point_error_in_ties(table):
    scores = [("b", 0.1 + 0.2), ("a", 0.2), ("a", 0.4 - 1e-12), ("c", 0.31), ("d", 0.0)]
    top_df = scoring.top_stocks(
        table("stock_ticker string, predicted_return double", scores), n=3
    )
    assert rows(top_df, "rank_no", "stock_ticker", "n_rows") == [
        (1, "c", 1),
        (2, "a", 2),
        (3, "b", 1),
    ]

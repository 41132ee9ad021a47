"""Test analyses that use a solver, estimator or sketch against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from factorloom.plans import filings_sql
from factorloom.plans.catalogue import ANALYSES
from factorloom.sources.models import TreeModel
from tests import brute_force
from tests.support import connect_duckdb

PENALTIES = {
    "lasso": {"l1": 0.1},
    "elastic_net": {"l1": 0.05, "l2": 0.05},
    "ridge": {"ridge": 0.1},
}


class ReferenceStudy:
    def __init__(self, data_dir):
        self.lines, self.factors = brute_force.load_study_panel(data_dir)
        self.rows = self.lines[np.isfinite(self.lines.stock_exret)].reset_index(
            drop=True
        )
        self.x, self.y = (
            self.rows[self.factors].to_numpy(),
            self.rows.stock_exret.to_numpy(),
        )
        self.month_ends = self.rows[self.rows.date.dt.is_month_end]
        self.duck = connect_duckdb(data_dir)
        self.market = self.sql("FROM market_series").set_index("date")

    def sql(self, query):
        return self.duck.sql(query).df()

    def information(self, df):
        y = df.stock_exret.to_numpy()
        return pd.Series(
            {
                f: brute_force.mutual_information(df[f].to_numpy(), y)
                for f in self.factors
            }
        )

    def yearly_forecasts(self):
        years = self.rows.date.dt.year.to_numpy()
        yearly_dfs = []
        for year in np.unique(years)[1:]:
            model = brute_force.fit(
                self.x[years < year], self.y[years < year], ridge=0.1
            )
            forecast = model.predict(self.x[years == year])
            yearly_dfs.append(
                self.rows[years == year].assign(p=forecast, n=(years < year).sum())
            )
        return pd.concat(yearly_dfs).sort_values("line_id")


@pytest.fixture(scope="module")
def study(data_dir):
    return ReferenceStudy(data_dir)


@pytest.fixture
def run(spark, data_dir):
    def run_analysis(name, *order_by):
        df = ANALYSES[name](spark, data_dir).toArrow().to_pandas(date_as_object=False)
        return df.sort_values(list(order_by), ignore_index=True)

    return run_analysis


@pytest.mark.parametrize(
    ("name", "l1_share"), [("fit_lasso", 1), ("fit_elastic_net", 0.5)]
)
def test_fit_lasso_and_elastic_net(run, study, name, l1_share):
    actual = run(name, "feature")
    for alpha in (0.1, 0.002):
        model = brute_force.fit(
            study.x, study.y, l1=alpha * l1_share, l2=alpha * (1 - l1_share)
        )
        assert actual.coefficient[actual.alpha == alpha].tolist() == approx(
            [model.intercept, *model.weights], abs=1e-9
        )


def test_fit_ridge(run, study):
    actual = run("fit_ridge", "feature")
    model = brute_force.fit(study.x, study.y, ridge=0.1)
    assert actual.feature.tolist() == ["(intercept)", *study.factors]
    assert actual["mean"].tolist() == approx([0, *model.mean])
    assert actual.scale.tolist() == approx([1, *model.scale])
    assert actual.coefficient.tolist() == approx(
        [model.intercept, *model.weights], abs=1e-10
    )


def r_squared(y, predicted):
    return 1 - np.mean((y - predicted) ** 2) / y.var()


def test_fit_boosted_trees(spark, study, data_dir):
    model = TreeModel.from_rows(
        ANALYSES["fit_boosted_trees"](spark, data_dir).collect()
    )
    predicted = model.predict(dict(zip(study.factors, study.x.T)), len(study.y))
    reference_predictions = brute_force.fit_boosted_trees(study.x, study.y).predict(
        study.x
    )
    assert {node.tree for node in model.nodes} == set(range(21))
    assert all(node.n_rows >= 20 and node.node < 32 for node in model.nodes)
    assert (
        r_squared(study.y, predicted)
        >= r_squared(study.y, reference_predictions) - 0.03
    )


def test_tree_model_selection_job(run, study):
    actual = run("tree_model_selection_job", "date", "stock_ticker", "line_id")
    x = study.x
    y = study.y
    splits = brute_force.expanding_splits(len(study.y))
    tree_r2 = np.mean(
        [r_squared(y[test], actual.tree_prediction[test]) for _, test in splits]
    )
    reference_r2 = [
        r_squared(
            y[test], brute_force.fit_boosted_trees(x[train], y[train]).predict(x[test])
        )
        for train, test in splits
    ]
    assert actual.line_id.tolist() == study.rows.line_id.tolist()
    assert [set(actual.fold[test]) for _, test in splits] == [
        {fold} for fold in range(5)
    ]
    assert actual[splits[0][0]][["fold", "tree_prediction"]].isna().all(axis=None)
    assert actual.tree_r2.unique() == approx([tree_r2]) and tree_r2 == approx(
        np.mean(reference_r2), abs=0.05
    )

    assert all(
        tree_r2 > brute_force.cross_validation_metrics(x, y, **p)[:, 1].mean()
        for p in PENALTIES.values()
    )
    assert set(actual.model) == {"boosted_trees"} and actual.mean_r2.unique() == approx(
        [tree_r2]
    )
    refit_r2 = r_squared(y, brute_force.fit_boosted_trees(x, y).predict(x))
    assert r_squared(y, actual.predicted_return) == approx(refit_r2, abs=0.02)


def test_permutation_importance(run, study):
    actual = run("permutation_importance", "fold", "factor")
    for fold, (train, test) in enumerate(brute_force.expanding_splits(len(study.y))):
        model = brute_force.fit(study.x[train], study.y[train], ridge=0.1)
        x = study.x[test]
        y = study.y[test]
        fold_df = actual[actual.fold == fold]
        expected = brute_force.permutation_importance(
            model, x, y, study.rows.line_id[test]
        )
        assert fold_df.factor.tolist() == study.factors and set(fold_df.test_rows) == {
            len(y)
        }
        assert fold_df.mse.to_numpy() == approx(np.mean((model.predict(x) - y) ** 2))
        assert fold_df.importance.tolist() == approx(expected.tolist(), abs=1e-10)


def test_cross_validate_models(run, study):
    actual = run("cross_validate_models", "fold")
    for name, penalty in PENALTIES.items():
        metrics = actual.loc[actual.model == name, ["mse", "r2"]].to_numpy()
        assert metrics == approx(
            brute_force.cross_validation_metrics(study.x, study.y, **penalty), rel=1e-8
        )


def test_tune_elastic_net(run, study):
    actual = run("tune_elastic_net", "mean_r2")
    assert actual.best.tolist() == [False] * 11 + [True]
    for alpha, l1_ratio, mse, r2, _ in actual.itertuples(index=False):
        metrics = brute_force.cross_validation_metrics(
            study.x, study.y, l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio)
        )
        assert [mse, r2] == approx(metrics.mean(axis=0))


def test_out_of_fold_predictions(run, study):
    actual = run("out_of_fold_predictions", "date", "stock_ticker", "line_id")
    for name, penalty in PENALTIES.items():
        for fold, (train, test) in enumerate(
            brute_force.expanding_splits(len(study.y))
        ):
            fold_df = actual[(actual.model == name) & (actual.fold == fold)]
            model = brute_force.fit(study.x[train], study.y[train], **penalty)
            assert fold_df.line_id.tolist() == study.rows.line_id[test].tolist()
            assert fold_df.predicted_return.tolist() == approx(
                model.predict(study.x[test]), abs=1e-9
            )


def test_walk_forward_predictions(run, study):
    actual = run("walk_forward_predictions", "line_id")
    expected = study.yearly_forecasts()
    assert [*zip(actual.line_id, actual.train_rows)] == [
        *zip(expected.line_id, expected.n)
    ]
    assert actual.predicted_return.tolist() == approx(expected.p.tolist(), abs=1e-9)


def test_walk_forward_coefficients(run, study):
    actual = run("walk_forward_coefficients", "feature")
    years = study.rows.date.dt.year
    assert set(actual.year) == set(years) - {years.min()}
    for year, year_df in actual.groupby("year"):
        model = brute_force.fit(study.x[years < year], study.y[years < year], ridge=0.1)
        assert year_df.coefficient.tolist() == approx(
            [model.intercept, *model.weights], abs=1e-9
        )


def test_walk_forward_strategy(run, study):
    deduplicated = study.yearly_forecasts().drop_duplicates(
        ["stock_ticker", "date"], keep="last"
    )
    ranked = deduplicated[deduplicated.date.dt.is_month_end].sort_values(
        ["p", "stock_ticker"], ascending=[False, True]
    )
    long_short = {
        date: (n, returns[:n].mean() - returns[-n:].mean())
        for date, returns in ranked.groupby("date").stock_exret
        if (n := min(50, len(returns) // 2))
    }
    expected = pd.DataFrame(long_short.values(), list(long_short), ["n", "r"]).join(
        study.market
    )
    expected[["rf", "sp_ret"]] = expected[["rf", "sp_ret"]].rsub(expected.r, axis=0)
    actual = run("walk_forward_strategy", "date")
    assert actual.pop("date").tolist() == list(long_short)
    assert actual.to_numpy() == approx(expected.to_numpy(), nan_ok=True)


def test_sentiment_feature_lift(run, study):
    events = study.sql(
        "SELECT DISTINCT ON (event_id) * FROM sentiment_events WHERE isfinite(sentiment)"
    )
    joined = study.rows[["line_id", "stock_ticker", "date"]].merge(
        events, on="stock_ticker"
    )
    same_month = joined.date_x.dt.to_period("M") == joined.date_y.dt.to_period("M")
    means = (
        joined[same_month & (joined.date_y <= joined.date_x)]
        .groupby("line_id")
        .sentiment.mean()
    )
    sentiment = study.rows.line_id.map(means)
    actual = run("sentiment_feature_lift", "fold")
    splits = brute_force.expanding_splits(len(sentiment))
    assert actual.test_rows_scored.tolist() == [
        sentiment[test].count() for _, test in splits
    ]
    for feature_set, x in (
        ("base", study.x),
        ("sentiment", np.column_stack([study.x, sentiment.fillna(0)])),
    ):
        metrics = actual[[f"mse_{feature_set}", f"r2_{feature_set}"]].to_numpy()
        assert metrics == approx(
            brute_force.cross_validation_metrics(x, study.y, ridge=0.1), rel=1e-8
        )


def assert_top_features_match(actual, expected_mi, n_rows):
    """Check the mutual information ranking, with a tolerance for random tie-breaking noise."""
    tolerance = 0.015 + n_rows**-0.5
    assert actual.rank_no.tolist() == list(range(1, 21)) and set(actual.n_rows) == {
        n_rows
    }
    assert actual.mi.is_monotonic_decreasing
    assert actual.mi.tolist() == approx(
        expected_mi[actual.factor].tolist(), abs=tolerance
    )
    assert expected_mi.drop(actual.factor).max() <= actual.mi.min() + tolerance


def test_top_factors_by_year(run, study):
    actual = run("top_factors_by_year", "year", "rank_no")
    for year, year_df in study.month_ends.groupby(study.month_ends.date.dt.year):
        if len(year_df) >= 4:
            assert_top_features_match(
                actual[actual.year == year], study.information(year_df), len(year_df)
            )


def test_screened_factor_model(run, study):
    actual = run("screened_factor_model", "rank_no")
    panel = study.month_ends
    assert_top_features_match(actual, study.information(panel), len(panel))
    model = brute_force.fit(
        panel[actual.factor].to_numpy(), panel.stock_exret.to_numpy(), ridge=0.1
    )
    assert actual.coefficient.tolist() == approx(model.weights, abs=1e-9)
    assert actual.intercept.tolist() == approx([model.intercept] * 20)


def test_factor_quantiles_approx(run, study):
    long_df = (
        study.lines.filter(regex=r"_\d\d$")
        .assign(year=study.lines.date.dt.year)
        .melt("year")
    )
    groups = long_df[np.isfinite(long_df.value)].groupby(["variable", "year"]).value
    actual = run("factor_quantiles_approx", "factor", "year")
    for row, (key, group) in zip(actual.itertuples(index=False), groups, strict=True):
        x = group.to_numpy()
        assert (*row[:4], row.max_value) == (*key, len(x), x.min(), x.max())
        for q, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[4:]):
            assert (x < estimate).sum() <= (q + 0.005) * len(x) + 1
            assert (x <= estimate).sum() >= (q - 0.005) * len(x) - 1


def test_held_universe_approx(run, study):
    expected = study.sql("""
        SELECT period, count(*), count(DISTINCT stock_ticker), count(DISTINCT portfolio_id)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
              FROM holdings WHERE year(date) BETWEEN 2000 AND 2023)
        GROUP BY 1 ORDER BY 1
        """)
    assert (
        run("held_universe_approx", "period").values.tolist()
        == expected.values.tolist()
    )


def test_train_tone_classifier(run, study):
    labels = study.sql(
        f"FROM filing_pages SEMI JOIN ({filings_sql.LATEST_SUCCESSFUL_FETCHES}) USING (fetch_id)"
    )
    actual = run("train_tone_classifier", "url").merge(labels, on="url", validate="1:1")
    assert len(actual) == len(labels)
    assert actual.filter(like="p_").sum(axis=1).to_numpy() == approx(1)
    held_out = actual[actual.split == "test"]
    assert (held_out.fetched_at.dt.tz_convert("UTC").dt.year >= 2022).all()
    assert (held_out.predicted_label == held_out.tone_label).mean() >= 0.75


def test_factor_returns_and_attribution(run, study):
    panel = study.lines[study.lines.date.dt.is_month_end]
    returns, stocks = [], []
    for _, cross_section in panel.drop_duplicates(
        ["date", "stock_ticker"], keep="last"
    ).groupby("date"):
        x = cross_section[study.factors].to_numpy()
        y = cross_section.stock_exret.to_numpy()
        if (count := np.isfinite(y).sum()) >= 2:
            z, intercept, slopes = brute_force.factor_returns(x, y)
            returns += [(count, value) for value in (intercept, *slopes)]
            stocks.append(
                cross_section[["date", "stock_ticker"]].assign(
                    common=intercept, paid=z @ slopes
                )
            )
    actual = run("monthly_factor_returns", "date", "feature")
    assert np.allclose(actual[["stocks", "factor_return"]], returns, rtol=0, atol=1e-10)

    study.duck.register("stocks", pd.concat(stocks))
    expected = study.sql("""
        SELECT count(common + earned), sum(earned), sum(weight * common + 0 * earned),
               sum(weight * paid + 0 * earned), sum(earned - weight * (common + paid)),
               sum(earned) FILTER (common IS NULL)
        FROM (SELECT *, if(isfinite(weight * stock_exret), weight * stock_exret, NULL) AS earned
              FROM holdings WHERE year(date) BETWEEN 2000 AND 2023)
        LEFT JOIN stocks USING (date, stock_ticker)
        GROUP BY portfolio_id, date ORDER BY portfolio_id, date
    """)
    actual = run("return_attribution_job", "portfolio_id", "date").iloc[:, 2:]
    assert actual.matched_rows.any() and np.allclose(
        actual, expected.fillna(0), rtol=0, atol=1e-9
    )


def test_phrase_tone_job(run, study):
    actual = run("phrase_tone_job", "url")
    labels = study.sql(
        "SELECT DISTINCT ON (url) url, tone_label FROM filing_pages WHERE html IS NOT NULL"
        " ORDER BY url, fetch_id DESC"
    ).tone_label
    is_test = actual.split == "test"
    baseline_accuracy = (
        labels[is_test] == labels[actual.split == "train"].mode()[0]
    ).mean()
    for scorer, column in (("phrase", "predicted_label"), ("word", "word_label")):
        accuracy = (actual[column] == labels)[is_test].mean()
        assert actual[f"{scorer}_accuracy"].unique() == approx([accuracy])
        assert accuracy > baseline_accuracy + 0.25
    assert np.allclose(actual.p_negative + actual.p_positive + actual.p_neutral, 1)

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from factorloom.operators import features, profile
from tests.support import INF, NAN, day, rows


def test_profile_counts_each_missing_value_once(table):
    df = table(
        "t string, x double", [("", NAN), (None, -INF), ("NaN", None), ("a", 1.0)]
    )
    assert rows(profile.profile_columns(df)) == [
        ("t", 1, "string", 4, 1, 0, 0),
        ("x", 2, "double", 4, 1, 1, 1),
    ]
    assert (
        rows(profile.profile_columns(df.limit(0)), "n_rows", "n_null") == [(0, 0)] * 2
    )


def test_summary_statistics_are_exact_for_edge_case_distributions(table):
    rng, n = np.random.default_rng(1), 3002
    columns = {
        "normal": rng.normal(size=n),
        "crowded": 1e6 + rng.normal(size=n),
        "wide": rng.normal(size=n) * 10.0 ** rng.integers(-100, 100, n),
        "tied": rng.choice([-1.0, -0.0, 0.0, 2.0], n),
        "halves": np.repeat([-5.0, 7.0], n // 2),
        "constant": np.full(n, 0.1),
        "holes": np.where(
            rng.random(n) < 0.998, rng.choice([NAN, INF], n), rng.random(n)
        ),
    }
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    actual = {
        row[0]: row[1:] for row in profile.describe_numbers(df, list(columns)).collect()
    }
    for name, column in columns.items():
        x = column[np.isfinite(column)]
        expected = (
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert actual[name] == approx(expected, rel=1e-9, abs=1e-15), name


def test_summary_statistics_for_empty_and_single_value_columns(table):
    df = table("none double, one double", [(None, 3.0), (NAN, None)])
    assert rows(profile.describe_numbers(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 3.0, None, *[3.0] * 5),
    ]


def test_approximate_quantiles_have_bounded_rank_error_and_exact_min_max(spark):
    df = spark.range(0, 400_000, numPartitions=5).select(
        (F.col("id") % 2).alias("side"),
        F.exp(F.randn(3)).alias("x"),
        F.lit(NAN).alias("none"),
    )
    pandas_df = df.toArrow().to_pandas()
    actual = profile.approximate_quantiles(df, ["x", "none"], by=["side"]).collect()
    assert [row.factor for row in actual] == ["x", "x"]
    for row in actual:
        x = pandas_df.x[pandas_df.side == row.side]
        assert (row.n, row.min_value, row.max_value) == (len(x), x.min(), x.max())
        for name, q in profile.PROFILE_QUANTILES.items():
            assert (x <= row[name]).mean() == approx(q, abs=0.005)


def test_mode_breaks_ties_by_lowest_label(table):
    df = table(
        "a string, b string",
        [("b", None), ("b", None), ("B", None), ("B", None), ("", None)],
    )
    assert rows(profile.describe_labels(df, ["a", "b"])) == [
        ("a", 5, 3, "B", 2),
        ("b", 0, 0, None, 0),
    ]


def test_distinct_counts_are_exact_for_small_universes(table):
    positions = [
        (1, "2020-01-31", ""),
        (1, "2020-01-15", "A"),
        (2, "2020-02-29", "A"),
        (2, "2021-01-31", None),
    ]
    df = table(
        "portfolio_id long, date date, stock_ticker string",
        [(p, day(d), t) for p, d, t in positions],
    )
    assert rows(profile.summarise_holdings_universe(df)) == [
        ("2020", 3, 2, 2),
        ("2020-01", 2, 2, 1),
        ("2020-02", 1, 1, 1),
        ("2021", 1, 0, 1),
        ("2021-01", 1, 0, 1),
        ("all", 4, 2, 2),
    ]


def test_approximate_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(200_000).select(
        F.col("id").alias("portfolio_id"),
        F.lit(day("2020-01-31")).alias("date"),
        F.col("id").cast("string").alias("stock_ticker"),
    )
    baseline = rows(profile.summarise_holdings_universe(df), "tickers", "portfolios")
    assert baseline == [approx((200_000, 200_000), rel=0.03)] * 3
    assert (
        rows(
            profile.summarise_holdings_universe(df.union(df).repartition(3)),
            "tickers",
            "portfolios",
        )
        == baseline
    )


def test_standardize_imputes_first_and_uses_population_stddev(table):
    df = table(
        "line_id long, x double, constant double, empty double",
        [(1, 1.0, 0.1, None), (2, INF, 0.1, NAN), (3, 3.0, 0.1, None)],
    )
    actual = features.standardize(df, ["x", "constant", "empty"])
    assert rows(actual.where("factor = 'x'"), "filled", "z", "imputed") == [
        (1, approx(-1.224745), False),
        (2, 0, True),
        (3, approx(1.224745), False),
    ]
    assert rows(actual.where("factor != 'x'"), "z") == [(0,)] * 6


def test_standardize_can_use_training_set_statistics(table):
    train_df, test_df = (
        table("line_id long, x double", records)
        for records in ([(1, 0.0), (2, 4.0)], [(3, 8.0)])
    )
    assert rows(features.standardize(test_df, ["x"], fit_on=train_df), "z") == [(3,)]


def test_factor_coverage_is_case_sensitive(table):
    df = table(
        "date date, name string, price double, sentiment double, a double, b int, c double",
        [
            (day("2000-01-31"), "", 1.0, 0.0, NAN, 1, None),
            (day("2000-02-29"), "", 1.0, 0.0, 1.0, 2, None),
        ],
    )
    factor_names = ["b", "C", "a", "price"]
    assert rows(features.factor_coverage(df, factor_names)) == [
        ("C", "missing", None, None, None),
        ("a", "available", 2, 1, day("2000-02-29")),
        ("b", "available", 1, 2, day("2000-01-31")),
        ("c", "unlisted", None, 0, None),
        ("price", "missing", None, None, None),
    ]
    assert features.model_features(df, factor_names) == ["b", "a", "sentiment"]

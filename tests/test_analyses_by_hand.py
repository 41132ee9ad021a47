"""Test analyses on small synthetic datasets against hand-calculated results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from factorloom.functions import markup
from factorloom.operators import neighbour_counts
from factorloom.operators.correlations import factor_correlations
from factorloom.operators.keys import filter_by_keys, top_per_key
from factorloom.plans.catalogue import ANALYSES
from tests.support import (
    BARS_SCHEMA,
    HOLDINGS_SCHEMA,
    INF,
    MARKET_SCHEMA,
    NAN,
    month_ends,
    rows,
)

JAN, FEB, MAR, APR, MAY = month_ends(5)
PANEL_SCHEMA = "line_id long, date date, stock_ticker string, stock_exret double, price double, x double"
MODELS_SCHEMA = (
    "model_name string, feature string, mean double, scale double, coefficient double"
)
EVENTS_SCHEMA = "event_id long, stock_ticker string, date date, sentiment double"


@pytest.fixture
def analyse(spark, stored, tmp_path):
    """Return a function that runs an analysis on the stored tables, with ``x`` as the only factor."""
    stored("factor_catalog.parquet", "line_no long, variable string", [(1, "x")])
    stored(
        "market_series.parquet",
        MARKET_SCHEMA,
        [(FEB, 0.01, 0.01), (MAR, 0.01, 0.02), (APR, 0.01, 0.03)],
    )
    terms = [
        ("main", "x", 0, 1, 1),
        ("contrary", "x", 0, 1, -3),
        ("contrary", "y", 0, 1, 2),
    ]
    stored(
        "saved_models.parquet",
        MODELS_SCHEMA,
        terms + [(m, "(intercept)", 0, 1, 0) for m in ("main", "contrary")],
    )
    return lambda name, *columns: rows(ANALYSES[name](spark, str(tmp_path)), *columns)


def with_line_ids(*records):
    return [(line_id, *record) for line_id, record in enumerate(records)]


def test_information_coefficients_deduplicate_stocks(stored, analyse):
    superseded = [(JAN, "A", 9.0, 1, -9)] * 3
    monotonic = [(JAN, ticker, x / 10, 1, x) for x, ticker in enumerate("ABC")]
    permuted = [(FEB, "A", 0.0, 1, 0), (FEB, "B", 0.2, 1, 1), (FEB, "C", 0.1, 1, 2)]
    two_stocks = [(MAR, "A", 0.1, 1, 0), (MAR, "A", 0.1, 1, 0), (MAR, "B", 0.0, 1, 1)]
    stored(
        "stock_panel.parquet",
        PANEL_SCHEMA,
        with_line_ids(*superseded, *monotonic, *permuted, *two_stocks),
    )
    # The two correlations are 1 and 1/2.
    assert analyse("factor_information_coefficients") == [
        approx(("x", 2, 0.75, math.sqrt(1 / 8), 3))
    ]


def test_returns_after_sentiment_deduplicates_stocks(stored, analyse):
    panel_rows = with_line_ids(
        (FEB, "A", 9.0, 1, 0), (FEB, "A", 0.1, 1, 0), (FEB, "B", 0.3, 1, 0)
    )
    stored("stock_panel.parquet", PANEL_SCHEMA, panel_rows)
    stored(
        "sentiment_events.parquet",
        EVENTS_SCHEMA,
        [(1, "A", JAN, 0.5), (2, "B", JAN, 0.1)],
    )
    assert analyse("returns_after_sentiment") == [
        approx((2020, "positive", 2, 0.2, 0.1))
    ]


def test_active_risk(stored, analyse):
    returns = {JAN: 0.9, FEB: 0.04, MAR: 0.08, APR: 0.12}
    stored(
        "holdings.parquet",
        HOLDINGS_SCHEMA,
        [(1, date, "A", 0.5, r) for date, r in returns.items()],
    )
    # On dates with market data, the active returns are 1%, 2% and 3%.
    expected = (1, 2020, 3, 0.24, 0.01 * math.sqrt(12), 2 * math.sqrt(12))
    assert analyse("portfolio_active_risk") == [approx(expected)]


def test_stock_metrics(stored, analyse):
    returns = [(FEB, 0.5), (FEB, -0.01), (MAR, 0.02), (APR, 0.05), (MAY, -0.9)]
    stored(
        "stock_panel.parquet",
        PANEL_SCHEMA,
        with_line_ids(*((date, "A", r, 1, 0) for date, r in returns)),
    )
    # The market's excess returns are 0%, 1% and 2%. The stock returns three times that, minus 1%.
    sqrt_12 = math.sqrt(12)
    expected = (
        "A",
        3,
        sqrt_12 * 2 / 3,
        -0.12,
        3,
        sqrt_12 * 0.02,
        sqrt_12 / 2,
        -0.01,
        -0.01,
    )
    assert analyse("stock_performance_metrics") == [approx(expected)]


def test_model_strategies(stored, analyse):
    winners = [(FEB, "A", 0.02, 1, 1), (MAR, "A", 0.04, 1, 1), (APR, "B", 0.06, 1, 1)]
    losers = [(FEB, "B", 0.0, 1, 0), (MAR, "B", 0.0, 1, 0), (APR, "A", 0.0, 1, 0)]
    stored("stock_panel.parquet", PANEL_SCHEMA, with_line_ids(*winners, *losers))
    # Excess returns are 1%, 3% and 5%, or -3%, -5% and -7%. The legs swap in one of two rebalances.
    sqrt_12 = math.sqrt(12)
    assert analyse("model_strategy_performance") == [
        approx(
            (
                "contrary",
                3,
                -2.5 * sqrt_12,
                -0.36,
                -2,
                -2 * sqrt_12,
                -0.06,
                0.95 * 0.93 - 1,
                12,
            )
        ),
        approx(("main", 3, 1.5 * sqrt_12, 0.12, 2, 2 * sqrt_12, 0.02, 0, 12)),
    ]


def test_feature_importance(analyse):
    expected = [("contrary", "x", 3, 1), ("contrary", "y", 2, 2), ("main", "x", 1, 1)]
    assert analyse("feature_importance") == expected


def test_panel_to_backtest(stored, analyse):
    panel_rows = [
        (JAN, "A", 0, 1, 1),
        (JAN, "A", 0, 100, 1),
        (FEB, "A", 0, 120, -1),
        (MAR, "A", 0, 60, 1),
    ]
    stored("stock_panel.parquet", PANEL_SCHEMA, with_line_ids(*panel_rows))
    stored(
        "sentiment_events.parquet", EVENTS_SCHEMA, [(1, "A", JAN.replace(day=10), 0.5)]
    )
    # 950 units are bought for a fee of 95, and sold 20 higher for a fee of 114.
    assert analyse("panel_to_backtest") == [
        approx(("A", 3, 1, 100_000 + 19_000 - 209, 60_000))
    ]


def test_backtest_report_and_tearsheet(stored, analyse):
    # After the buy, the account holds 4,905 in cash and 950 units. It returns 10%, -10%, 30% and 0.
    closes = [
        100,
        *((equity - 4905) / 950 for equity in (110_000, 99_000, 128_700, 128_700)),
    ]
    bars = [(i, "A", date, closes[i], 1, 1) for i, date in enumerate(month_ends(5))]
    stored(
        "price_bars.parquet",
        BARS_SCHEMA,
        [*bars, (8, "IDLE", APR, 1, 0, 0), (9, "IDLE", MAY, 2, 0, 0)],
    )
    sqrt_12 = math.sqrt(12)
    stddev = math.sqrt(0.0875 / 3)
    cagr = 1.287**3 - 1
    risk_metrics = (sqrt_12 * stddev, sqrt_12 * 0.075 / stddev, sqrt_12 * 0.075 / 0.05)
    assert analyse("backtest_report_job")[0] == approx(
        ("A", 4, 0.287, cagr, *risk_metrics, -0.1, -1.2, 10)
    )

    expected_metrics = {
        "periods": (4, 1),
        "win_rate": (2 / 3, None),
        "payoff_ratio": (2, None),
        "profit_factor": (4, None),
        "win_streak": (1, 0),
        "var_95": (0.075 - 1.644854 * stddev, None),
        "tail_ratio": (0.27 / 0.085, None),
        "calmar": (cagr / 0.1, None),
        "recovery_factor": (2.87, None),
        "ulcer_index": (0.1 / math.sqrt(3), None),
        "correlation": (0.5, None),
        "as_of": (APR, None),
        "return_3m": (0.287, None),
        "benchmark_ytd": (1.01 * 1.02 * 1.03 - 1, None),
    }
    idle, traded = analyse("backtest_tearsheet_job", *expected_metrics)
    assert [traded, idle] == list(map(approx, zip(*expected_metrics.values())))


def test_factor_exposures(stored, analyse):
    # The z-scores of A and B are -1 and 1 in January, and the reverse in February.
    values = [
        (JAN, "A", 99),
        (JAN, "A", 1),
        (JAN, "B", 3),
        (FEB, "A", 7),
        (FEB, "B", 0),
        (MAR, "A", 5),
    ]
    stored(
        "stock_panel.parquet",
        PANEL_SCHEMA,
        with_line_ids(*((d, ticker, 0, 1, x) for d, ticker, x in values)),
    )
    lots = [
        (1, JAN, "B", 0.5),
        (1, JAN, "B", 0.5),
        (1, FEB, "B", 0.4),
        (1, MAR, "A", NAN),
    ]
    lots += [(1, APR, "A", 1), (2, MAR, "A", 1), (3, JAN, "a", 1)]
    stored("holdings.parquet", HOLDINGS_SCHEMA, [(*lot, 0) for lot in lots])
    expected = [(1, "x", 2, 3, 0.3, FEB, -0.4), (2, "x", 1, 1, 0, MAR, 0)]
    assert analyse("portfolio_factor_exposures") == list(map(approx, expected))


@pytest.mark.parametrize("partitions", [1, 4])
def test_correlations_use_pairwise_complete_rows(table, partitions):
    columns = {
        "outlier": [1, 2, 3, 1e12, 2e12, NAN],
        "partial": [0, 2, 1, None, INF, 5],
        "stepped": [0.1, 0.1, 0.1, 0.7, 0.9, 0.1],
        "void": [None] * 6,
    }
    panel = table(
        ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    actual = rows(
        factor_correlations(panel.repartition(partitions), list(columns)[::-1])
    )
    imputed_corr = np.corrcoef(
        [[1, 2, 3, 1e12, 2e12, 6e11 + 1.2], [0, 2, 1, 2, 2, 5], columns["stepped"]]
    )
    assert actual[0] == approx(
        ("outlier", "partial", 3, 0.5, imputed_corr[0, 1]), abs=1e-12
    )
    assert actual[3] == approx(
        ("partial", "stepped", 4, None, imputed_corr[1, 2]), abs=1e-12
    )
    assert [row[2:] for row in actual if row[1] == "void"] == [(0, None, None)] * 3
    assert rows(factor_correlations(panel.limit(0), ["void", "partial"])) == [
        ("partial", "void", 0, None, None)
    ]


def test_only_uncommon_html_entities_fall_back_to_python(table, monkeypatch):
    monkeypatch.setattr(markup, "_decode_entities", lambda texts: texts.str.upper())
    texts = [
        "plain",
        "R & D &amp;lt; &quot;x&quot;",
        "caf&eacute;",
        "&amp no end",
        None,
    ]
    actual = table("no int, text string", enumerate(texts)).select(
        "no", markup.decode_html_entities("text")
    )
    expected = ["plain", 'R & D &lt; "x"', "CAF&EACUTE;", "&AMP NO END", None]
    assert sorted(map(tuple, actual.collect())) == list(enumerate(expected))


def test_cross_cell_search_uses_only_boundary_points(spark, table, monkeypatch):
    x, y = np.random.default_rng(1).integers(0, 2**40, (2, 40_000))
    counter = spark.sparkContext.accumulator(0)
    original_fn = neighbour_counts._answer_visitors

    def counting_spy(cell, k):
        counter.add(sum(cell.parcels["size"].to_pylist()))
        return original_fn(cell, k)

    monkeypatch.setattr(neighbour_counts, "_answer_visitors", counting_spy)
    blocks = table("series int, x binary, y binary", [(0, x.tobytes(), y.tobytes())])
    counts = neighbour_counts.neighbour_counts(blocks, {0: 40_000}, 3, 10_000)
    assert counts.agg(F.sum("times")).first()[0] == 80_000 and 0 < counter.value < 4000


def test_hot_key_is_split_without_map_side_reduction_or_broadcast(
    spark, table, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id < 8000, 'hot', string(id)) AS key"
    )
    filtered_df = filter_by_keys(
        skewed_df, table("key string", [("hot",), ("8000",)]), limit=1
    )
    partition_sizes = [
        n for _, n in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8001 and max(partition_sizes) < 3000
    top_df = top_per_key(skewed_df.filter("id < 8000"), ["key"], [F.desc("id")], 1200)
    assert rows(top_df, "rank_no", "id") == [(i + 1, 7999 - i) for i in range(1200)]

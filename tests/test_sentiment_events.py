"""End-to-end tests that build event tables and panels from stored synthetic filings."""

import math
import re

import pytest
from pytest import approx

from factorloom.jobs.backtest import build_bars
from factorloom.jobs.cleaning import clean_panel
from factorloom.jobs.sentiment import combine_sentiment, filing_sentiment
from factorloom.operators.phrases import SCORER_COLUMNS
from factorloom.sources.models import LinearModel, Term, save_models
from factorloom.sources.tables import (
    BucketSpec,
    read_table,
    read_bucket_spec,
    write_table,
)
from tests.support import (
    FEEDS_SCHEMA,
    INF,
    LEXICON_SCHEMA,
    LOOKUPS_SCHEMA,
    MARKET_SCHEMA,
    NAN,
    PAGES_SCHEMA,
    day,
    executed_plans,
    feed,
    month_ends,
    rows,
)

JANUARY, FEBRUARY = month_ends(2)
EVENTS_SCHEMA = (
    "event_id long, stock_ticker string, date date, form_type string, sentiment double"
)
EXTERNAL_EVENTS = [
    *[(1, "A", JANUARY, "8-K", 0.25)] * 2,
    (2, "A", JANUARY, "8-K", 0.25),
    (3, " z", FEBRUARY, "10-Q", NAN),
    (4, "B", FEBRUARY, "8-K", -INF),
    (5, "A", day("2024-01-01"), "8-K", 0.5),
]
EXPECTED_EXTERNAL_ROWS = [
    ("outside", 1, "A", JANUARY, "8-K", None, 0.25),
    ("outside", 2, "A", JANUARY, "8-K", None, 0.25),
    ("outside", 3, " z", FEBRUARY, "10-Q", None, None),
    ("outside", 4, "B", FEBRUARY, "8-K", None, None),
]
EXPECTED_FILING_ROWS = [
    ("filing", None, ticker, date, "8-K", url, approx(score))
    for ticker in "AB"
    for date, url, score in [(day("2020-01-15"), "down", -0.25), (JANUARY, "up", 0.25)]
]


@pytest.fixture
def given(stored):
    """Write the job inputs and return their paths. Tickers A and B share a CIK; C has none."""
    panel_rows = [
        (i, 20200131 if i < 4 else 20200229, "ABC"[i % 3], 1.0 + i) for i in range(6)
    ]
    feed_body = feed(
        ("2020-01-31", "up"), ("2020-01-15", "down"), ("2020-01-31", "never fetched")
    )
    pages = [(1, "up", "<p>up"), (2, "down", "<p>down")]
    schema = "line_id long, date int, stock_ticker string, price double"
    return {
        "panel": stored("panel.parquet", schema, panel_rows),
        "company_pages": stored(
            "lookups.parquet",
            LOOKUPS_SCHEMA,
            [(i, ticker, "CIK=0000000001") for i, ticker in enumerate("AB")],
        ),
        "filing_feeds": stored(
            "feeds.parquet", FEEDS_SCHEMA, [(1, "0000000001", "8-K", feed_body)]
        ),
        "filing_pages": stored("pages.parquet", PAGES_SCHEMA, pages),
        "lexicon": stored(
            "lexicon.csv",
            LEXICON_SCHEMA,
            [("up", 0, math.log(2), 0), ("down", math.log(2), 0, 0)],
        ),
    }


@pytest.mark.parametrize(
    "has_filings, has_outside", [(True, True), (True, False), (False, True)]
)
def test_events_are_unioned_without_cross_source_deduplication(
    spark, stored, given, tmp_path, has_filings, has_outside
):
    if not has_filings:
        given["filing_pages"] = stored("no_pages.parquet", PAGES_SCHEMA)
    external_path = stored(
        "outside.parquet", EVENTS_SCHEMA, EXTERNAL_EVENTS * has_outside
    )
    output_path = f"{tmp_path}/events.parquet"
    unresolved_path = f"{tmp_path}/unresolved.csv"
    combine_sentiment(
        spark,
        **given,
        outside_events=external_path,
        output=output_path,
        unresolved=unresolved_path,
    )
    assert (
        rows(read_table(spark, output_path))
        == EXPECTED_FILING_ROWS * has_filings + EXPECTED_EXTERNAL_ROWS * has_outside
    )
    assert rows(read_table(spark, unresolved_path)) == [("C", "no_page")]


def test_filing_sentiment_accepts_phrase_scorer_as_lexicon(
    spark, stored, given, tmp_path
):
    types = ["int", "double", "double", "double", "int", "int"]
    schema = ", ".join(map(" ".join, zip(SCORER_COLUMNS, types)))
    given["lexicon"] = stored(
        "phrases.parquet", schema, [(0, 0, math.log(8), 0, 2, 16)]
    )
    output_path = f"{tmp_path}/out.parquet"
    filing_sentiment(
        spark, **given, output=output_path, unresolved=f"{tmp_path}/u.csv", monthly=True
    )
    actual = rows(read_table(spark, output_path), "line_id", "sentiment")
    assert [score for _, score in actual] == approx([0.7, 0.7, 0, 0.7, 0, 0])


def steps_from_buckets_to_join(plans):
    """Return the plan fragment between each bucketed scan and the left outer join it feeds."""
    fragments = []
    for plan in plans:
        tree_lines = plan.split("\n\n")[0].split("== Initial Plan ==")[0].splitlines()
        for scan_id in re.findall(
            r"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Bucketed: true", plan
        ):
            scan_index = next(
                (
                    i
                    for i, line in enumerate(tree_lines)
                    if line.endswith(f"({scan_id})")
                ),
                0,
            )
            join_indices = [i for i in range(scan_index) if "Join" in tree_lines[i]]
            if join_indices and "LeftOuter" in tree_lines[join_indices[-1]]:
                fragments.append(" ".join(tree_lines[join_indices[-1] : scan_index]))
    return fragments


def test_bucketed_panel_is_joined_without_shuffle(
    spark, stored, given, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    model_path = f"{tmp_path}/model.csv"
    market_path = stored("market.csv", MARKET_SCHEMA, [(JANUARY, 0.0, 0.1)])
    save_models(
        spark, {"m": LinearModel(0.0, (Term("price", 0.0, 1.0, 1.0),))}, model_path
    )
    clean_path, sentiment_path, bars_path, scratch_path = (
        f"{tmp_path}/it's {name}.parquet" for name in "abcd"
    )
    clean_panel(spark, given.pop("panel"), clean_path, scratch_path, buckets=3)

    with executed_plans(spark) as sentiment_plans:
        filing_sentiment(
            spark, clean_path, **given, output=sentiment_path, unresolved=scratch_path
        )
    with executed_plans(spark) as bar_plans:
        build_bars(
            spark, clean_path, sentiment_path, model_path, market_path, bars_path
        )
    for fragments in map(steps_from_buckets_to_join, (sentiment_plans, bar_plans)):
        assert fragments and all(
            "SortMergeJoin" in s and "Exchange" not in s for s in fragments
        )
    assert read_bucket_spec(spark, sentiment_path) == (3, ("stock_ticker", "date"))
    assert rows(
        read_table(spark, bars_path), "line_id", "predicted_return", "sentiment"
    ) == [(i, 1 + i, approx(0.25 * (i in (0, 1, 3)))) for i in range(6)]
    assert spark.catalog.listTables() == []


def test_overwrite_can_change_bucket_spec(spark, table, tmp_path):
    df = table("key int", zip([None, *range(9)]))
    path = f"{tmp_path}/t.parquet"
    for bucket_spec in (BucketSpec(4, ("key",)), BucketSpec(2, ("key",)), None):
        write_table(df, path, bucket_spec)
        assert read_bucket_spec(spark, path) == bucket_spec
        assert rows(read_table(spark, path)) == rows(df)
        assert rows(read_table(spark, path).filter("key = 5")) == [(5,)]
    write_table(df.limit(0), path, BucketSpec(2, ("key",)))
    assert read_table(spark, path).collect() == []
    with pytest.raises(ValueError, match="only Parquet"):
        write_table(df, f"{tmp_path}/t.csv", BucketSpec(2, ("key",)))

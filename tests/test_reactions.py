"""Tests for price reactions to filings, using hand-written events and bars."""

import pytest
from pytest import approx

from factorloom import cli
from factorloom.operators.reactions import price_reactions
from factorloom.sources.tables import read_table
from tests.support import BARS_SCHEMA, NAN, day, rows

EVENTS_SCHEMA = (
    "event_id long, stock_ticker string, date date, form_type string, sentiment double"
)
BAR_ROWS = [
    (1, "A", day("2020-01-31"), 10.0, 0.0, 0.0),
    (2, "A", day("2020-02-29"), 99.0, 0.0, 0.0),
    (3, "A", day("2020-02-29"), 12.0, 0.0, 0.0),
    (4, "A", day("2020-02-29"), NAN, 0.0, 0.0),
    (5, "A", day("2020-03-31"), 9.0, 0.0, 0.0),
    (6, "A", day("2020-04-30"), 0.0, 0.0, 0.0),
    (7, "A", day("2020-05-31"), 18.0, 0.0, 0.0),
]
FILING_EVENTS = [
    *[(1, "A", day("2020-02-10"), "8-K", 0.5)] * 2,
    (2, "A", day("2020-02-29"), "8-K", -0.5),
    (3, "A", day("2020-03-01"), "8-K", 0.1),
    (4, "A", day("2020-04-15"), "8-K", 0.1),
    (5, "A", day("2020-04-16"), "10-K", 0.0),
    (6, "a", day("2020-02-10"), "10-K", 0.2),
    (7, "A", day("2020-02-10"), "8-K", NAN),
    (8, "A", day("1999-12-31"), "8-K", 0.3),
]


def test_reaction_is_return_between_closes_around_each_scored_filing(
    spark, stored, tmp_path
):
    paths = {
        "events": stored("events.csv", EVENTS_SCHEMA, FILING_EVENTS),
        "bars": stored("bars.parquet", BARS_SCHEMA, BAR_ROWS),
        "output": f"{tmp_path}/reactions.parquet",
        "summary": f"{tmp_path}/summary.csv",
    }
    cli.main(
        ["filing-reactions", *(f"--{name}={path}" for name, path in paths.items())],
        spark,
    )

    actual = read_table(spark, paths["output"])
    assert rows(actual, "event_id", "close_before", "close_after", "reaction") == [
        (1, 10, 12, approx(0.2)),
        (2, 10, 12, approx(0.2)),
        (3, 12, 9, -0.25),
        (4, 9, None, None),
        (5, 9, 18, 1),
        (6, None, None, None),
    ]
    assert rows(read_table(spark, paths["summary"])) == [
        ("10-K", "neutral", 1, 1, 1, None, 1),
        ("10-K", "positive", 1, 0, None, None, None),
        ("8-K", "negative", 1, 1, approx(0.2), None, 1),
        ("8-K", "positive", 3, 2, approx(-0.025), approx(0.225), 0.5),
    ]


def test_keeps_events_without_bars_and_rejects_negative_gap(table):
    events = table(EVENTS_SCHEMA, FILING_EVENTS[2:4])
    assert (
        rows(price_reactions(events, table(BARS_SCHEMA)), "reaction") == [(None,)] * 2
    )
    with pytest.raises(ValueError, match="cannot be negative"):
        price_reactions(events, table(BARS_SCHEMA), -1)

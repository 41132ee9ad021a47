"""Tests for filing and sentiment operators. All pages, feeds and company IDs are synthetic."""

import datetime as dt
import math

import pytest
from pytest import approx

from factorloom.operators import filings, sentiment
from tests.support import (
    FEEDS_SCHEMA,
    LEXICON_SCHEMA,
    LOOKUPS_SCHEMA,
    NAN,
    PAGES_SCHEMA,
    day,
    feed,
    rows,
)

JANUARY = day("2020-01-31")
FEBRUARY = day("2020-02-29")
CIK = "0000000001"


@pytest.fixture
def panel(table):
    tickers = ["A", "A", "A.B", "é ~*", "NEW"]
    panel_rows = [
        (i, ticker, FEBRUARY if ticker == "A.B" else JANUARY)
        for i, ticker in enumerate(tickers)
    ]
    return table("line_id long, stock_ticker string, date date", panel_rows)


@pytest.fixture
def companies(table, panel):
    lookups = [
        (1, "A", "CIK=0000000009"),
        (2, "A", f"CIK={CIK}"),
        (3, "A", None),
        (4, "A.B", f"CIK={CIK}"),
        (5, "é ~*", f"CIK={CIK}"),
        (6, "é ~*", ""),
        (7, "NEW", None),
        (8, "GONE", f"CIK={CIK}"),
    ]
    return filings.resolve_company_ids(panel, table(LOOKUPS_SCHEMA, lookups))


@pytest.fixture
def listings(table):
    feeds = [
        (
            1,
            CIK,
            "8-K",
            feed(
                ("2020-01-31", "end"), ("2020-01-15", "mid"), ("2020-03-02", "failed")
            ),
        ),
        (
            2,
            CIK,
            "8-K",
            feed(("2020-01-31", "end"), ("2020-03-01", "failed"), ("2020-01-31", "")),
        ),
        (
            3,
            CIK,
            "10-K",
            feed(("2020-02-30", "x"), ("1999-12-31", "x"), ("2020-04-01", "never")),
        ),
        (4, CIK, "8-k", feed(("2020-01-31", "x"))),
        (5, CIK, "8-K", feed(("2020-01-31", "x"))[:-3]),
        (6, CIK, "8-K", None),
    ]
    return filings.parse_feeds(table(FEEDS_SCHEMA, feeds))


@pytest.fixture
def pages(table):
    fetches = [
        (1, "end", "<p>loss"),
        (2, "end", "<p>GAIN"),
        (3, "end", None),
        (4, "mid", ""),
    ]
    return table(PAGES_SCHEMA, [*fetches, (5, "failed", None), (6, "failed", None)])


def test_company_ids_use_latest_successful_lookup(companies):
    assert rows(companies) == [
        ("A", CIK, "resolved"),
        ("A.B", CIK, "resolved"),
        ("NEW", None, "no_page"),
        ("é ~*", None, "no_match"),
    ]


def test_request_urls_encode_tickers_and_require_cik_for_feeds(companies):
    urls = {
        (ticker, request): url
        for ticker, request, url in rows(filings.build_request_urls(companies))
    }
    assert len(urls) == 8
    assert "?CIK=%C3%A9+%7E*&" in urls["é ~*", "lookup"]
    assert f"CIK={CIK}&type=10-K&dateb=20231231&datea=20000101&" in urls["A.B", "10-K"]


def test_listings_are_deduplicated_and_counted(listings):
    assert rows(listings, "filing_url", "filing_date", "listings") == [
        ("end", JANUARY, 2),
        ("failed", day("2020-03-01"), 1),
        ("failed", day("2020-03-02"), 1),
        ("mid", day("2020-01-15"), 1),
        ("never", day("2020-04-01"), 1),
    ]


def test_fetched_filings_are_linked_to_each_share_class(companies, listings, pages):
    linked = filings.link_filings(
        companies, listings, filings.get_latest_successful_fetches(pages)
    )
    expected = [
        (ticker, *page) for ticker in ("A", "A.B") for page in (("end", 2), ("mid", 4))
    ]
    assert rows(linked, "stock_ticker", "filing_url", "fetch_id") == expected


def test_backlog_excludes_urls_with_any_successful_fetch(listings, pages):
    assert rows(filings.fetch_backlog(listings, pages)) == [
        ("failed", day("2020-03-01"), 2, "failed"),
        ("never", day("2020-04-01"), 0, "never_fetched"),
    ]


def test_coverage_counts_filings_at_each_stage(panel, companies, listings, pages):
    assert rows(filings.filing_coverage(panel, companies, listings, pages))[:3] == [
        ("A", CIK, 5, 2, 2, 1),
        ("A.B", CIK, 5, 2, 0, 0),
        ("NEW", None, 0, 0, 0, 0),
    ]


@pytest.fixture
def lexicon(table):
    return table(
        LEXICON_SCHEMA,
        [("gain", 0.0, math.log(2), 0.0), ("loss", math.log(2), 0.0, 0.0)],
    )


LABELLED_SCHEMA = "url string, text string, tone_label string"


@pytest.fixture
def events(table):
    scores = [
        (1, JANUARY, 0.2),
        (1, JANUARY, 0.2),
        (2, JANUARY, 0.4),
        (3, day("2020-01-15"), 0.9),
    ]
    other_events = [
        (4, JANUARY, NAN, "A"),
        (5, JANUARY, -1.0, "a"),
        (6, FEBRUARY, -1.0, "A"),
    ]
    schema = "event_id long, date date, sentiment double, stock_ticker string"
    return sentiment.union_events(
        table(schema, [(*s, "A") for s in scores]), table(schema, other_events)
    )


@pytest.mark.parametrize("hot_events", [1, 100])
def test_exact_date_join_returns_one_row_per_matching_event(panel, events, hot_events):
    joined_df = sentiment.attach_events(
        panel.filter("line_id IN (1, 2)"),
        sentiment.deduplicate_events(events),
        hot_events,
    )
    assert rows(joined_df, "line_id", "event_id", "sentiment") == [
        (1, 1, 0.2),
        (1, 2, 0.4),
        (1, 4, 0),
        (2, None, 0),
    ]


def test_panel_rows_are_preserved_when_events_are_empty(panel, events):
    assert (
        rows(sentiment.attach_events(panel, events.limit(0)), "sentiment") == [(0,)] * 5
    )


@pytest.mark.parametrize(
    ("span", "expected"),
    [
        ("day", [(0, 0), (1, 0.9), (0, 0), (2, 0.3)]),
        ("month", [(3, 0.5)] * 4),
        ("month_to_date", [(0, 0), (1, 0.9), (1, 0.9), (3, 0.5)]),
    ],
)
def test_mean_sentiment_over_each_span(table, events, span, expected):
    panel_df = table(
        "stock_ticker string, date date",
        [("A", dt.date(2020, 1, d)) for d in (14, 15, 30, 31)],
    )
    actual = rows(sentiment.attach_mean_sentiment(panel_df, events, span))
    assert [row[2:] for row in actual] == list(map(approx, expected))


def test_returns_are_grouped_by_previous_month_sentiment(table, events):
    panel_rows = [
        ("A", JANUARY, 0.1),
        ("A", FEBRUARY, 0.2),
        ("a", FEBRUARY, 0.3),
        ("a", FEBRUARY, NAN),
    ]
    panel = table("stock_ticker string, date date, stock_exret double", panel_rows)
    assert rows(
        sentiment.returns_after_sentiment(panel, events), "tone", "mean_return"
    ) == [
        ("negative", 0.3),
        ("none", 0.1),
        ("positive", 0.2),
    ]

import pytest

from factorloom.operators import panel
from factorloom.study import Period
from tests.support import INF, NAN, day, rows

SCHEMA = "line_id long, date int, stock_ticker string, stock_exret double"
PANEL_ROWS = [
    (1, 20000229, "A", 0.1),
    (2, 20000229, "A", NAN),
    (3, 20000229, "a ", -INF),
    (4, 20000428, "A", 0.4),
    (5, 20000414, "A", 0.5),
    (6, 19991231, "A", 0.6),
    (7, 20231231, "", None),
    (8, 20240131, None, 0.8),
    (9, 20010229, None, 0.9),
    (10, None, "A", 1.0),
    (11, 20000801, "A", 1.1),
]


@pytest.fixture
def raw(table):
    return table(SCHEMA, PANEL_ROWS)


def test_clean_panel_keeps_month_end_records_including_duplicates(raw):
    assert rows(panel.clean_panel(raw)) == [
        (1, day("2000-02-29"), "A", 0.1),
        (2, day("2000-02-29"), "A", None),
        (3, day("2000-02-29"), "a ", None),
        (7, day("2023-12-31"), "", None),
    ]


def test_rejected_records_report_first_failed_check(raw):
    assert rows(panel.get_rejected_records(raw), "line_id", "date", "status") == [
        (4, 20000428, "not_month_end"),
        (5, 20000414, "not_month_end"),
        (6, 19991231, "out_of_range"),
        (8, 20240131, "no_ticker"),
        (9, 20010229, "bad_date"),
        (10, None, "bad_date"),
        (11, 20000801, "not_month_end"),
    ]


def test_validation_counts_rows_per_key_for_valid_records_only(raw):
    report = rows(panel.validate_records(raw), "line_id", "key_lines", "has_target")
    assert report[:4] == [(1, 2, True), (2, 2, False), (3, 1, False), (4, None, True)]
    with pytest.raises(ValueError, match="stock_ticker, stock_exret"):
        panel.validate_records(raw.select("line_id", "date"))


def test_snap_to_month_end_deduplicates_by_latest_date_then_line_id(raw):
    snapped = panel.snap_to_month_end(raw)
    assert rows(
        snapped.filter("stock_ticker = 'A'"), "date", "source_date", "line_id", "lines"
    ) == [
        (day("2000-02-29"), day("2000-02-29"), 2, 2),
        (day("2000-04-30"), day("2000-04-28"), 4, 2),
        (day("2000-08-31"), day("2000-08-01"), 11, 1),
    ]
    assert rows(panel.snap_to_month_end(snapped), "line_id", "date") == rows(
        snapped, "line_id", "date"
    )


def test_densify_months_covers_every_month_in_period(raw):
    period = Period(day("2000-01-31"), day("2000-04-15"))
    grid = panel.densify_months(panel.dated_lines(raw), period)
    assert rows(
        grid.filter("stock_ticker = 'A'"), "month_start", "month_end", "n_rows"
    ) == [
        (day("2000-01-01"), day("2000-01-31"), 0),
        (day("2000-02-01"), day("2000-02-29"), 2),
        (day("2000-03-01"), day("2000-03-31"), 0),
        (day("2000-04-01"), day("2000-04-30"), 1),
    ]


def test_ticker_histories_report_gaps(raw):
    assert rows(panel.ticker_histories(panel.dated_lines(raw)))[:2] == [
        ("", day("2023-12-31"), day("2023-12-31"), 1, 1, 0, 0),
        ("A", day("2000-02-29"), day("2000-08-01"), 5, 3, 4, 3),
    ]


def test_held_tickers_uses_latest_date_in_period(table, raw):
    positions = [
        ("A", "2023-01-31"),
        ("a ", "2023-06-15"),
        ("a ", "2023-06-15"),
        ("", "2024-01-31"),
    ]
    holdings = table(
        "stock_ticker string, date date", [(t, day(d)) for t, d in positions]
    )
    assert rows(
        panel.filter_universe(raw, panel.held_tickers(holdings)), "line_id"
    ) == [(3,)]
    assert rows(panel.filter_universe(raw, ["", "a"]), "line_id") == [(7,)]
    assert rows(panel.held_tickers(holdings.limit(0))) == []


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError):
        Period(day("2001-01-01"), day("2000-01-01"))

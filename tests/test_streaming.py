"""Streaming tests that ingest each batch with a new query, then replay it to simulate a lost commit.

All pages and feeds are synthetic test data.
"""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from factorloom.sources.merged import read_snapshot
from factorloom.sources.tables import read_table
from factorloom.streaming import bars, filings, holdings, panel, sentiment
from factorloom.streaming.feeds import Feed
from tests import brute_force
from tests.support import (
    BARS_SCHEMA,
    FEEDS_SCHEMA,
    HOLDINGS_SCHEMA,
    LEXICON_SCHEMA,
    MARKET_SCHEMA,
    NAN,
    PAGES_SCHEMA,
    day,
    feed,
    month_ends,
    rows,
)

DATES = month_ends(9)
PANEL_SCHEMA = "line_id long, date int, stock_ticker string, price double"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "result.parquet")


@pytest.fixture
def land(table, tmp_path):
    def append_batch(schema, batch, name="inbox"):
        source_dir = str(tmp_path / f"{name}.parquet")
        table(schema, batch).coalesce(2).write.mode("append").parquet(source_dir)
        return Feed(source_dir, schema)

    return append_batch


def run_with_crash(start_query, target):
    start_query().awaitTermination()
    commits_dir = Path(target, "_checkpoint", "commits")
    latest_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    start_query().awaitTermination()


# (bar_id, month, close, signal). Includes duplicates, corrections, late bars and a null price.
BAR_BATCHES = [
    [(2, 0, 99.0, -1.0), (1, 0, 100.0, 1.0), (1, 0, 100.0, 1.0)],
    [(2, 0, 99.0, -1.0), (4, 1, 50.0, -1.0), (3, 2, 110.0, NAN), (5, 3, 120.0, -1.0)],
    [(6, 3, 1.0, 1.0)],
    [(7, 6, None, 1.0), (8, 5, 130.0, 1.0), (9, 7, 140.0, None)],
]


def bar_rows(batch):
    return [
        (bar_id, "A", DATES[month], close, signal, signal)
        for bar_id, month, close, signal in batch
    ]


@pytest.mark.parametrize(
    "deliveries", [BAR_BATCHES, [sum(BAR_BATCHES, [])]], ids=["apart", "together"]
)
def test_positions_stream_drops_late_bars_and_preserves_state(
    spark, land, target, deliveries
):
    for batch in deliveries:
        source = land(BARS_SCHEMA, bar_rows(batch))
        run_with_crash(lambda: bars.positions_stream(spark, source, target), target)
    assert rows(read_snapshot(spark, target), "bar_id", "date", "action", "state") == [
        (1, DATES[0], "buy", 1),
        (3, DATES[2], "none", 1),
        (5, DATES[3], "sell", 0),
        (7, DATES[6], "buy", 1),
        (9, DATES[7], "none", 1),
    ]


def test_accounts_preserve_open_trades_and_pending_orders_across_restarts(
    spark, land, target
):
    land(BARS_SCHEMA, [(0, "IDLE", DATES[0], 5.0, 0.0, 0.0)])
    progress = []
    for batch in BAR_BATCHES:
        source = land(BARS_SCHEMA, bar_rows(batch))
        run_with_crash(
            lambda: bars.account_values_stream(spark, source, target), target
        )
        account, idle_account = rows(
            read_snapshot(spark, target), *bars.ACCOUNT_COLUMNS
        )
        progress.append((*account[2:4], account[-1]))
    assert progress == [(1, 1, "buy"), (3, 2, "sell"), (3, 3, "sell"), (5, 3, "none")]
    accepted_bars = [(100, 1, 1), (110, 0, 0), (120, -1, -1), (130, 1, 1), (140, 0, 0)]
    assert account[4:7] == approx(
        tuple(brute_force.run_backtest(accepted_bars).iloc[-1, :3])
    )
    assert idle_account == ("IDLE", DATES[0], 1, 0, 1e5, 0, 1e5, "none")


@pytest.mark.parametrize("batch_bytes", [1, 2**40])
def test_interleaved_files_are_fully_processed_at_any_batch_size(
    spark, land, tmp_path, batch_bytes
):
    records = bar_rows(sum(BAR_BATCHES, []))
    for offset in (2, 0, 1):
        source = Feed(
            land(BARS_SCHEMA, records[offset::3]).path, BARS_SCHEMA, batch_bytes
        )
    bars.positions_stream(spark, source, f"{tmp_path}/positions").awaitTermination()
    assert rows(read_snapshot(spark, f"{tmp_path}/positions"), "bar_id") == [
        (1,),
        (3,),
        (5,),
        (7,),
        (9,),
    ]
    bars.account_values_stream(spark, source, f"{tmp_path}/accounts").awaitTermination()
    priced_bar_ids = {bar[0] for bar in records if bar[3]}
    assert rows(
        read_snapshot(spark, f"{tmp_path}/accounts"), "accepted", "dropped"
    ) == [(5, len(priced_bar_ids) - 5)]


@pytest.mark.parametrize("job", [bars.positions_stream, bars.account_values_stream])
def test_new_bar_below_high_water_mark_fails_job_unless_quarantined(
    spark, land, target, job
):
    source = land(BARS_SCHEMA, bar_rows([(1, 0, 9.0, 1.0), (5, 2, 9.0, 1.0)]))
    job(spark, source, target).awaitTermination()
    land(BARS_SCHEMA, bar_rows([(1, 0, 9.0, 1.0), (3, 1, 9.0, 1.0)]))
    rows_before = rows(read_snapshot(spark, target))
    with pytest.raises(
        StreamingQueryException, match="bar 3 of 'A' landed after bar 5"
    ):
        job(spark, source, target).awaitTermination()
    assert rows(read_snapshot(spark, target)) == rows_before

    land(BARS_SCHEMA, bar_rows([(3, 1, 9.0, 1.0), (7, 3, 9.0, -1.0)]))
    run_with_crash(lambda: job(spark, source, target, quarantine=True), target)
    assert rows(read_snapshot(spark, f"{target}/quarantine")) == [("A", DATES[1], 3, 5)]
    assert rows(read_snapshot(spark, f"{target}/bar_ids")) == [(1,), (5,), (7,)]
    assert rows(read_snapshot(spark, target))[-1][:2] == ("A", DATES[3])


def test_csv_with_swapped_columns_fails_job(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1.csv").write_text(
        "price,date,stock_ticker,line_id\n5,20200131,A,1\n"
    )
    for query in panel.clean_panel_stream(
        spark, Feed(f"{tmp_path}/inbox", PANEL_SCHEMA), target, f"{tmp_path}/q"
    ):
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()


def test_portfolio_returns_aggregate_holdings_across_batches(
    spark, land, stored, target
):
    market_path = stored("market.csv", MARKET_SCHEMA, [(DATES[0], 0.01, 0.05)])
    lot = (1, DATES[0], "A", 0.5, 0.2)
    second_batch = [(1, day("2023-01-31"), "A", NAN, 0.1), (1, None, "A", 1.0, 1.0)]
    for batch in ([lot], second_batch, [lot], [(1, day("2024-01-31"), "A", 1.0, 1.0)]):
        source = land(HOLDINGS_SCHEMA, batch)
        run_with_crash(
            lambda: holdings.portfolio_returns_stream(
                spark, source, market_path, target
            ),
            target,
        )
    assert rows(read_snapshot(spark, target)) == [
        (1, DATES[0], 2, 0.2, approx(0.19), approx(0.15)),
        (1, day("2023-01-31"), 1, 0, None, None),
    ]


def test_late_and_duplicate_events_are_counted_exactly_once(spark, land, target):
    old_event = (1, "A", day("2020-01-20"), 0.2)
    recent_event = (2, "A", day("2023-05-01"), -1.0)
    late_events = [
        (3, "A", day("2020-01-02"), 0.9),
        (4, "A", day("2020-01-03"), 0.4),
        (5, "A", DATES[0], NAN),
    ]
    for batch in (
        [old_event, old_event, recent_event],
        [old_event, *late_events],
        [recent_event],
    ):
        source = land(
            "event_id long, stock_ticker string, date date, sentiment double", batch
        )
        run_with_crash(
            lambda: sentiment.monthly_sentiment_stream(spark, source, target), target
        )
    assert rows(read_snapshot(spark, target)) == [
        ("A", DATES[0], 3, approx(0.5), day("2020-01-20")),
        ("A", day("2023-05-31"), 1, -1, day("2023-05-01")),
    ]
    assert (
        "RocksDBStateStoreProvider" in Path(target, "_checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_each_csv_row_is_routed_to_exactly_one_table(spark, tmp_path, target):
    source_dir = tmp_path / "inbox"
    quarantine_path = str(tmp_path / "quarantine.parquet")
    source_dir.mkdir()
    batches = [
        "1,20200131,A,NaN\n2,202001,A,1\n",
        "3,20200131,A,2\n4,20200130,B,1\n5,19990131,A,1\n",
    ]
    for i, lines in enumerate(batches):
        (source_dir / f"{i}.csv").write_text(
            "line_id,date,stock_ticker,price\n" + lines
        )
        for query in panel.clean_panel_stream(
            spark, Feed(str(source_dir), PANEL_SCHEMA), target, quarantine_path
        ):
            query.awaitTermination()
    clean_df = read_table(spark, target)
    assert rows(clean_df) == [(1, DATES[0], "A", None), (3, DATES[0], "A", 2)]
    assert rows(
        panel.cleaning_summary(clean_df, read_table(spark, quarantine_path))
    ) == [
        ("1999-01", 0, 1, 0),
        ("2020-01", 2, 1, 1),
        ("invalid", 0, 1, 0),
    ]


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_upsert_keeps_highest_line_id_regardless_of_batch_order(
    spark, stored, target, order
):
    batches = {
        "a": [(1, 20200131, "A", 1.0), (2, 20210131, "A", 2.0)],
        "b": [(5, 20200131, "A", NAN), (3, 20200131, "a", 3.0)],
        "c": [(9, 20200130, "A", 9.0)],
    }
    paths = [
        stored(f"{i}.csv", PANEL_SCHEMA, batches[name]) for i, name in enumerate(order)
    ]
    panel.upsert_panel(spark, paths[:1], target)
    panel.upsert_panel(spark, paths, target)
    assert rows(read_snapshot(spark, target), "line_id", "price") == [
        (2, 2),
        (3, 3),
        (5, None),
    ]


@pytest.fixture
def lexicon(stored):
    return stored(
        "lexicon.csv",
        LEXICON_SCHEMA,
        [("up", 0, math.log(2), 0), ("down", math.log(2), 0, 0)],
    )


def test_page_is_rescored_only_when_newer_version_arrives(
    spark, stored, lexicon, target
):
    initial_path = stored(
        "1.parquet",
        PAGES_SCHEMA,
        [(2, "a", "<p>up"), (3, "b", "<p>up"), (4, "c", None)],
    )
    filings.refresh_filing_scores(spark, [initial_path], lexicon, target)
    overlapping_pages = [
        (2, "a", "<p>up"),
        (1, "a", "<p>old"),
        (9, "a", None),
        (5, "b", "<p>up again"),
    ]
    # Rescoring page 2 with this lexicon would change its sentiment.
    reversed_lexicon = stored(
        "reversed.csv", LEXICON_SCHEMA, [("up", math.log(2), 0, 0)]
    )
    paths = [initial_path, stored("2.parquet", PAGES_SCHEMA, overlapping_pages)]
    filings.refresh_filing_scores(spark, paths, reversed_lexicon, target)
    assert rows(read_snapshot(spark, target)) == [
        ("a", 2, 2, 1, 0.25),
        ("b", 5, 2, 2, -0.25),
    ]


def test_new_files_in_previously_merged_path_are_ingested(
    spark, land, lexicon, tmp_path
):
    for i in (1, 2):
        lines_path = land(PANEL_SCHEMA, [(i, 20200131, f"T{i}", 1.0)], "lines").path
        pages_path = land(PAGES_SCHEMA, [(i, f"url {i}", "<p>up")], "pages").path
        panel.upsert_panel(spark, [lines_path, lines_path], f"{tmp_path}/panel")
        filings.refresh_filing_scores(
            spark, [pages_path, pages_path], lexicon, f"{tmp_path}/scores"
        )
    for name in ("panel", "scores"):
        assert read_snapshot(spark, f"{tmp_path}/{name}").count() == 2
        assert len(list(tmp_path.glob(f"{name}/commits/0*"))) == 2


def count_rows_on_disk(directory):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


@pytest.mark.parametrize("job", ["scores", "events", "accounts"])
def test_incremental_batch_writes_only_upserted_rows(spark, land, lexicon, target, job):
    row_counts = []
    for batch_index, ids in enumerate((range(400), range(400, 425))):
        page_source = land(
            PAGES_SCHEMA,
            [(i, f"url {i % 410}", "<p>up") for i in ids],
            f"pages{batch_index * (job == 'scores')}",
        )
        if job == "scores":
            filings.refresh_filing_scores(spark, [page_source.path], lexicon, target)
        elif job == "events":
            feed_source = land(
                FEEDS_SCHEMA,
                [
                    (
                        batch_index,
                        "1",
                        "8-K",
                        feed(*(("2020-01-31", f"url {i}") for i in ids)),
                    )
                ],
            )
            filings.filing_sentiment_stream(
                spark, feed_source, page_source, lexicon, target
            ).awaitTermination()
        else:
            bar_source = land(
                BARS_SCHEMA,
                [(i, f"T{i % 410}", DATES[batch_index], 9.0, 1.0, 1.0) for i in ids],
            )
            bars.account_values_stream(spark, bar_source, target).awaitTermination()
        row_counts.append(count_rows_on_disk(target))
    # Each job writes two tables.
    assert row_counts == [2 * 400, 2 * 425]


@pytest.mark.parametrize(("whole_text", "score"), [(False, 0), (True, 0.25)])
def test_tokens_beyond_first_window_are_scored_only_in_whole_text_mode(
    spark, land, lexicon, tmp_path, whole_text, score
):
    page_source = land(PAGES_SCHEMA, [(1, "a", "<p>" + "so " * 512 + "up")], "pages")
    feed_source = land(FEEDS_SCHEMA, [(0, "1", "8-K", feed(("2020-01-31", "a")))])
    scores_path = f"{tmp_path}/scores"
    events_path = f"{tmp_path}/events"
    filings.refresh_filing_scores(
        spark, [page_source.path], lexicon, scores_path, whole_text
    )
    filings.filing_sentiment_stream(
        spark, feed_source, page_source, lexicon, events_path, whole_text
    ).awaitTermination()
    assert rows(read_snapshot(spark, scores_path), "sentiment") == [(score,)]
    assert rows(filings.read_filing_events(spark, events_path), "sentiment") == [
        (score,)
    ]


def test_listings_and_pages_are_joined_regardless_of_arrival_order(
    spark, land, lexicon, target
):
    def make_feed_rows(*urls):
        return [(0, "1", "8-K", feed(*(("2020-01-31", url) for url in urls)))]

    batches = [
        (
            make_feed_rows("listed first", "never stored"),
            [(5, "stored first", "<p>up")],
        ),
        (
            make_feed_rows("stored first", "listed first"),
            [(6, "listed first", "<p>up"), (7, "unlisted", "")],
        ),
        (
            [],
            [
                (8, "listed first", "<p>down"),
                (1, "stored first", "<p>down"),
                (9, "stored first", None),
            ],
        ),
    ]
    for feeds, pages in batches:
        sources = land(FEEDS_SCHEMA, feeds, "feeds"), land(PAGES_SCHEMA, pages, "pages")
        run_with_crash(
            lambda: filings.filing_sentiment_stream(spark, *sources, lexicon, target),
            target,
        )
    assert rows(filings.read_filing_events(spark, target)) == [
        ("1", "8-K", DATES[0], "listed first", 8, -0.25),
        ("1", "8-K", DATES[0], "stored first", 5, 0.25),
    ]

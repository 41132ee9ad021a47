import datetime as dt
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from factorloom.operators import ordering
from factorloom.operators.asof import asof_join
from factorloom.operators.sentiment import attach_latest_event
from tests.support import INF, NAN, day, rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("tolerance, inclusive", [(None, True), (20, False)])
def test_matches_brute_force_across_range_partitions(
    table, configure, tolerance, inclusive
):
    configure(MANY_PARTITIONS_CONF)
    rng = Random(0)
    keys = ["hot"] * 9 + ["Hot", "quiet", None]

    def generate_rows(count):
        times = [None, *range(0, 600, 2)]
        return [(rng.choice(keys), rng.choice(times), i) for i in range(count)]

    def find_latest_match(key, time):
        candidates = [
            (right_time, version)
            for right_key, right_time, version in right
            if None not in (key, time, right_time)
            and right_key == key
            and right_time < time + inclusive
            if time - right_time <= (tolerance or INF)
        ]
        return max(candidates, default=(None, None))

    left = [*generate_rows(600), *[("unknown", 5, 0)] * 2]
    right = [*generate_rows(12), *[("hot", 300, 100), ("hot", 300, 101)] * 2]
    actual = asof_join(
        table("key string, time long, no int", left),
        table("key string, at long, version int", right),
        *(["key"], "time", "at", "version", tolerance, inclusive),
    )
    assert Counter(rows(actual)) == Counter(
        (*row, *find_latest_match(*row[:2])) for row in left
    )


@pytest.mark.parametrize(
    "clock, tolerance, inclusive",
    [
        ("tick", 20, False),
        # Minutes around the end of daylight saving time, when local times repeat.
        ("timestamp_seconds(1604203200 + 60 * tick)", None, True),
        (
            "timestamp_ntz '1969-12-31 22:00:00' + make_dt_interval(0, 0, tick)",
            None,
            True,
        ),
    ],
)
def test_forward_join_matches_next_row(table, configure, clock, tolerance, inclusive):
    configure(
        {**MANY_PARTITIONS_CONF, "spark.sql.session.timeZone": "America/New_York"}
    )
    rng, keys = Random(1), ["hot"] * 9 + ["quiet"]
    left, right = (
        [(rng.choice(keys), rng.randrange(300), i) for i in range(count)]
        for count in (600, 40)
    )

    def find_next_version(key, tick):
        candidates = [
            (-right_tick, version)
            for right_key, right_tick, version in right
            if right_key == key
            and tick < right_tick + inclusive
            and right_tick - tick <= (tolerance or INF)
        ]
        return max(candidates, default=(None, None))[1]

    actual = asof_join(
        table("key string, tick int, no int", left).selectExpr(
            "key", f"{clock} AS time", "no"
        ),
        table("key string, tick int, v int", right).selectExpr(
            "key", f"{clock} AS at", "v"
        ),
        *(["key"], "time", "at", "v", tolerance, inclusive),
        forward=True,
    )
    assert rows(actual, "no", "v") == [
        (i, find_next_version(key, tick)) for key, tick, i in left
    ]


def test_single_hot_key_is_spread_across_range_partitions(
    spark, configure, monkeypatch
):
    configure(MANY_PARTITIONS_CONF)
    captured, materialize = [], ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    trades = spark.range(32_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS time"
    )
    quotes = trades.filter("time = timestamp_seconds(10)").selectExpr(
        "key", "time AS at", "1 AS v"
    )
    actual = asof_join(
        trades, quotes, ["key"], "time", "at", "v", dt.timedelta(hours=8)
    )
    assert actual.agg(F.count("*"), F.count("at")).first() == (32_000, 8 * 3600 + 1)
    assert (
        max(count for _, count in captured[0].groupBy("_range").count().collect())
        < 4000
    )


def test_attaches_latest_scored_event_within_max_age(table):
    dates = ["2019-12-31", "2020-01-01", "2020-03-31", "2020-04-01"]
    panel = table(
        "stock_ticker string, date date", [("A", day(date)) for date in dates]
    )
    event_rows = [
        (1, "A", day("2020-01-01"), 0.1),
        (2, "A", day("2020-01-01"), 0.2),
        (3, "A", day("2020-03-01"), NAN),
        (4, "a", day("2020-03-02"), 0.4),
        (5, "A", day("2020-04-02"), 0.5),
    ]
    events = table(
        "event_id long, stock_ticker string, date date, sentiment double", event_rows
    )
    actual = rows(
        attach_latest_event(panel, events), "date", "event_id", "age_days", "sentiment"
    )
    neutral = (None, None, 0)
    assert [row[1:] for row in actual] == [neutral, (2, 0, 0.2), (2, 90, 0.2), neutral]
    assert (
        rows(attach_latest_event(panel, events.limit(0), None), "sentiment")
        == [(0,)] * 4
    )
    with pytest.raises(
        ValueError, match="both sides have these columns: event_id, sentiment"
    ):
        attach_latest_event(events, events)

"""Join dated sentiment events to the panel. Rows without an event get a neutral sentiment of 0."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import month_end
from factorloom.functions.numeric import finite_or_null, is_finite, null_to_zero
from factorloom.functions.statistics import sample_stddev
from factorloom.operators.asof import asof_join
from factorloom.operators.features import filter_finite_target
from factorloom.operators.keys import join_skewed
from factorloom.operators.panel import PANEL_KEY
from factorloom.study import RANK_DECIMALS, TARGET

MAX_AGE_DAYS = 90

_BUCKET_KEY = ("stock_ticker", "_bucket")


def union_events(*events: DataFrame) -> DataFrame:
    """Union event tables, such as those from several forms or scorers, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), events
    )


def deduplicate_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ticker, date, score and ``extra_columns``, deduplicating if ``event_id`` exists."""
    columns = [*PANEL_KEY, *extra_columns, "sentiment"]
    if "event_id" not in events.columns:
        return events.select(columns)
    return events.select("event_id", *columns).distinct()


def fill_missing_sentiment(df: DataFrame) -> DataFrame:
    """Replace null and non-finite sentiment with 0."""
    return df.withColumn("sentiment", null_to_zero(finite_or_null("sentiment")))


def classify_tone(sentiment: str) -> Column:
    """Classify a score as ``positive``, ``negative`` or, if it rounds to 0, ``neutral``."""
    score = F.round(sentiment, RANK_DECIMALS)
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )


def attach_events(
    panel: DataFrame,
    events: DataFrame,
    skew_threshold: int = 100_000,
    bucketed: bool = False,
) -> DataFrame:
    """Left join events to the panel on ticker and date, repeating a row for each matching event.

    Spark can split a skewed key on the event side of an inner join, but not of a left join. If any
    key has more than ``skew_threshold`` events, the join is therefore rewritten as the union of an
    inner join and an anti join, at the cost of reading the panel twice. A panel that is
    ``bucketed`` by its key is not shuffled.
    """
    join_panel = partial(join_skewed, panel, keys=PANEL_KEY, bucketed=bucketed)
    if (
        events.groupBy(*PANEL_KEY)
        .count()
        .filter(F.col("count") > skew_threshold)
        .isEmpty()
    ):
        return fill_missing_sentiment(join_panel(events, how="left"))
    matched_df = join_panel(events, how="inner")
    unmatched_df = join_panel(events.select(*PANEL_KEY).distinct(), how="left_anti")
    return fill_missing_sentiment(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def attach_mean_sentiment(
    panel: DataFrame, events: DataFrame, span: str = "day", bucketed: bool = False
) -> DataFrame:
    """Add the mean ``sentiment`` of the ticker's ``events``, without duplicating or dropping rows.

    ``span`` selects which events with a finite score are averaged: those in the row's ``day``,
    calendar ``month`` or ``month_to_date`` (which has no look-ahead). Events are pre-aggregated, so
    tickers with many filings do not skew the join. With ``span="day"``, a panel that is
    ``bucketed`` by its key is not shuffled.
    """
    if span not in ("day", "month", "month_to_date"):
        raise ValueError(
            f"span must be 'day', 'month' or 'month_to_date', not {span!r}"
        )
    date = F.col("date")
    bucket = date if span == "day" else month_end(date)
    totals = (
        deduplicate_events(events.filter(is_finite("sentiment")))
        .groupBy("stock_ticker", (bucket if span == "month" else date).alias("date"))
        .agg(F.count("*").alias("events"), F.sum("sentiment").alias("sentiment"))
    )
    keyed_panel = panel.drop("events", "sentiment").withColumn("_bucket", bucket)
    if span == "month_to_date":
        joined_df = _attach_month_to_date_totals(
            keyed_panel, totals.withColumn("_bucket", bucket)
        )
    else:
        totals = totals.withColumnRenamed("date", "_bucket")
        joined_df = join_skewed(
            keyed_panel, totals, _BUCKET_KEY, "left", bucketed and span == "day"
        )
    mean = null_to_zero(F.try_divide("sentiment", "events"))
    return joined_df.withColumns(
        {"events": null_to_zero("events"), "sentiment": mean}
    ).drop("_bucket")


def _attach_month_to_date_totals(panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each row to its month's daily totals (at most 31) and sum them through its date."""
    daily_totals = F.collect_list(F.struct("date", "events", "sentiment")).alias(
        "_days"
    )
    days_to_date = F.filter("_days", lambda day: day["date"] <= F.col("date"))
    sum_exprs = {
        name: F.aggregate(
            days_to_date[name], F.lit(0).cast(dtype), lambda acc, x: acc + x
        )
        for name, dtype in (("events", "long"), ("sentiment", "double"))
    }
    monthly_df = totals.groupBy(*_BUCKET_KEY).agg(daily_totals)
    return (
        join_skewed(panel, monthly_df, _BUCKET_KEY, "left")
        .withColumns(sum_exprs)
        .drop("_days")
    )


def attach_latest_event(
    panel: DataFrame, events: DataFrame, max_age_days: int | None = MAX_AGE_DAYS
) -> DataFrame:
    """As-of join each row to its ticker's latest scored event within ``max_age_days``.

    Adds the event's columns, its date as ``filing_date``, and ``age_days``. Ties on the same day
    are broken by the highest ``event_id``. Events without a finite score are filtered out first,
    so they do not mask older events.
    """
    if max_age_days is not None and max_age_days < 0:
        raise ValueError("the greatest age cannot be negative")
    scored_events = events.filter(is_finite("sentiment")).withColumnRenamed(
        "date", "filing_date"
    )
    tolerance = None if max_age_days is None else dt.timedelta(max_age_days)
    joined_df = asof_join(
        panel,
        scored_events,
        ["stock_ticker"],
        "date",
        "filing_date",
        "event_id",
        tolerance,
    )
    return fill_missing_sentiment(joined_df).withColumn(
        "age_days", F.datediff("date", "filing_date")
    )


def returns_after_sentiment(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Average the target by ``year`` and the ``tone`` of the ticker's previous-month filings.

    ``tone`` is ``positive``, ``negative``, ``neutral``, or ``none`` if there is no scored filing.
    """
    shifted_panel = filter_finite_target(panel).select(
        "stock_ticker",
        F.year("date").alias("year"),
        F.add_months("date", -1).alias("date"),
        TARGET,
    )
    tone = F.when(F.col("events") > 0, classify_tone("sentiment")).otherwise("none")
    return (
        attach_mean_sentiment(shifted_panel, events, span="month")
        .groupBy("year", tone.alias("tone"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(TARGET).alias("mean_return"),
            (sample_stddev(TARGET) / F.sqrt(F.count("*"))).alias("standard_error"),
        )
    )

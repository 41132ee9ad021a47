"""Event study of price reactions to filings and how they relate to sentiment tone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite_or_null, is_finite
from factorloom.functions.statistics import sample_stddev
from factorloom.operators.asof import asof_join
from factorloom.operators.keys import join_skewed
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.sentiment import classify_tone
from factorloom.operators.trading import BY_TICKER, has_valid_price

# A month and a half, so that monthly bars fall within the tolerance unless one is missing.
MAX_GAP_DAYS = 45


def price_reactions(
    events: DataFrame, bars: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return events with a finite score, with the surrounding closes and the price ``reaction``.

    ``date_before`` and ``close_before`` come from the ticker's last bar before the event date;
    ``date_after`` and ``close_after`` come from the first bar on or after it. A bar must have a
    valid price and be within ``max_gap_days``, and its latest correction is used. If no bar
    matches, that side and the reaction are null. Prices are looked up once per ticker and date,
    regardless of the number of events.
    """
    if max_gap_days < 0:
        raise ValueError("the greatest gap cannot be negative")
    scored_events = events.filter(is_finite("sentiment"))
    tolerance = dt.timedelta(max_gap_days)
    event_dates = scored_events.select(*PANEL_KEY).distinct()
    for side, forward in (("before", False), ("after", True)):
        closes = bars.filter(has_valid_price()).selectExpr(
            "stock_ticker", "bar_id", f"date AS date_{side}", f"close AS close_{side}"
        )
        join_options = {
            "tolerance": tolerance,
            "inclusive": forward,
            "forward": forward,
        }
        event_dates = asof_join(
            event_dates,
            closes,
            BY_TICKER,
            "date",
            f"date_{side}",
            "bar_id",
            **join_options,
        )
        event_dates = event_dates.drop("bar_id")
    reaction = finite_or_null(F.col("close_after") / F.col("close_before") - 1)
    return join_skewed(
        scored_events, event_dates.withColumn("reaction", reaction), PANEL_KEY, "left"
    )


def reactions_by_tone(reactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate event counts, mean reaction and share of positive reactions per group and ``tone``.

    ``priced`` counts the events with a non-null reaction. Events between the same two bars share
    a reaction, and ``standard_error`` does not account for that correlation.
    """
    return reactions.groupBy(*by, classify_tone("sentiment").alias("tone")).agg(
        F.count("*").alias("events"),
        F.count("reaction").alias("priced"),
        F.avg("reaction").alias("mean_reaction"),
        F.try_divide(sample_stddev("reaction"), F.sqrt(F.count("reaction"))).alias(
            "standard_error"
        ),
        F.avg((F.col("reaction") > 0).cast("double")).alias("share_up"),
    )

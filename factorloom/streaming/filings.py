"""Incremental updates of filing scores and company sentiment events from feeds and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorloom.operators.filings import (
    LISTING_KEY,
    parse_feed_entries,
    with_paragraph_text,
)
from factorloom.operators.keys import broadcast_if_small, join_skewed, latest_per_key
from factorloom.operators.tone import score_pages, score_texts, token_limit
from factorloom.sources import files
from factorloom.sources.inputs import read_filing_pages, read_lexicon
from factorloom.sources.merged import AppendTable, read_snapshot
from factorloom.streaming.feeds import Feed, start_merge_stream
from factorloom.study import STUDY_PERIOD, Period
from factorloom.workspace import cached, materialize_to_parquet

_SCORE_SCHEMA = "url string, fetch_id long, fetches long, tokens int, sentiment double"
_LISTING_SCHEMA = "cik string, form_type string, filing_date date, filing_url string"
_PAGE_SCHEMA = "filing_url string, fetch_id long, sentiment double"


def refresh_filing_scores(
    spark: SparkSession,
    deliveries: Sequence[str],
    lexicon: str,
    table: str,
    whole_text: bool = False,
) -> None:
    """Upsert deliveries of fetched pages into a table of the latest score per URL.

    A page is scored only if it is newer than the stored one, using its first 512 tokens unless
    ``whole_text`` is set. A log of fetch IDs stored with the table allows overlapping, duplicate
    and out-of-order deliveries. Only rows for URLs with new fetches are written. A path is skipped
    if its files are unchanged since it was merged.
    """
    weights = read_lexicon(spark, lexicon)
    max_tokens = token_limit(whole_text)
    scores_table = AppendTable(spark, table, _SCORE_SCHEMA, ["url"])
    fetch_log = AppendTable(spark, f"{table}/fetches", "url string, fetch_id long")
    for path in deliveries:
        fingerprint = files.fingerprint(spark, path)
        if scores_table.has_merged(fingerprint):
            continue
        pages_df = read_filing_pages(spark, path).filter(F.col("html").isNotNull())
        with cached(pages_df.select("url", "fetch_id").distinct()) as fetches_df:
            urls_df = broadcast_if_small(fetches_df.select("url").distinct())
            fetch_log.append(
                fingerprint,
                fetches_df.join(fetch_log.read(urls_df), "fetch_id", "left_anti"),
            )
            changed_df = materialize_to_parquet(
                _find_changed_urls(fetch_log.read(urls_df), scores_table.read(urls_df))
            )
        is_unscored = F.col("tokens").isNull()
        pending_df = broadcast_if_small(
            changed_df.filter(is_unscored).select("fetch_id", "fetches")
        )
        new_scores_df = score_pages(
            pages_df.join(pending_df, "fetch_id", "left_semi"), weights, max_tokens
        )
        rescored_df = new_scores_df.join(pending_df, "fetch_id").select(
            changed_df.columns
        )
        scores_table.append(
            fingerprint, changed_df.filter(~is_unscored).union(rescored_df)
        )


def _find_changed_urls(fetches_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return URLs with new fetches. The score is null unless the latest fetch is already scored."""
    fetch_stats_df = fetches_df.groupBy("url").agg(
        F.max("fetch_id").alias("fetch_id"), F.count("*").alias("fetches")
    )
    joined_df = fetch_stats_df.join(
        scores_df.withColumnRenamed("fetches", "before"), ["url", "fetch_id"], "left"
    )
    return joined_df.filter(~F.col("fetches").eqNullSafe(F.col("before"))).drop(
        "before"
    )


def filing_sentiment_stream(
    spark: SparkSession,
    feeds: Feed,
    pages: Feed,
    lexicon: str,
    table: str,
    whole_text: bool = False,
    period: Period = STUDY_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Score filings as their listings and pages arrive, in either order and with any delay.

    A stream-stream join cannot update a score after a refetch. Instead, each micro-batch appends
    its listings and newer scores to two tables, which :func:`read_filing_events` joins. Pages are
    scored on their first 512 tokens unless ``whole_text`` is set.
    """
    weights = read_lexicon(spark, lexicon)
    listings_table = AppendTable(spark, table, _LISTING_SCHEMA, LISTING_KEY)
    scores_table = AppendTable(spark, f"{table}/scores", _PAGE_SCHEMA, ["filing_url"])
    fetches_df = pages.read_documents(spark).selectExpr(
        "url AS filing_url", "fetch_id", "html"
    )
    documents_df = parse_feed_entries(
        feeds.read_documents(spark), period=period
    ).unionByName(
        with_paragraph_text(fetches_df.filter(F.col("html").isNotNull())),
        allowMissingColumns=True,
    )
    key_columns = [*LISTING_KEY, "fetch_id"]
    is_listing = F.col("filing_date").isNotNull()

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Listings have no text but pass through the scorer so that the batch is read only once.
        scored_df = score_texts(batch_df, weights, key_columns, token_limit(whole_text))
        with cached(scored_df.select(*key_columns, "sentiment")) as updates_df:
            urls_df = broadcast_if_small(updates_df.select("filing_url").distinct())
            latest_df = latest_per_key(
                updates_df.filter(~is_listing), ["filing_url"], "fetch_id"
            )
            existing_df = scores_table.read(urls_df).selectExpr(
                "filing_url", "fetch_id AS before"
            )
            is_newer = F.col("before").isNull() | (F.col("fetch_id") > F.col("before"))
            scores_table.append(
                batch_name,
                latest_df.join(existing_df, "filing_url", "left").filter(is_newer),
            )
            listings_df = updates_df.filter(is_listing)
            listings_table.append(
                batch_name,
                listings_df.join(
                    listings_table.read(urls_df), list(LISTING_KEY), "left_anti"
                ),
            )

    return start_merge_stream(documents_df, table, merge_batch, interval)


def read_filing_events(spark: SparkSession, table: str) -> DataFrame:
    """Inner-join the listings and page scores written by :func:`filing_sentiment_stream`."""
    scores_df = read_snapshot(spark, f"{table}/scores")
    return join_skewed(read_snapshot(spark, table), scores_df, ["filing_url"], "inner")

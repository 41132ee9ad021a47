"""Exact deduplication, with the largest duplicate groups resolved before the shuffle to avoid skew.

A Misra-Gries summary finds the candidate heavy-hitter digests. These are counted exactly, and the
row to keep for each is broadcast, so that their duplicates are flagged map-side. Every other digest
covers at most ``1 / counters`` of the rows and is shuffled normally. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.corpus import Corpus, stored

HEAVY_HITTER_COUNTERS = 4096


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text after lower-casing only the ASCII letters A to Z."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.sha2(F.translate(text, uppercase, uppercase.lower()), 256)


def mark_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal if they are identical after lower-casing A to Z; null equals empty. Exactly one
    row per group is kept, even if rows repeat: one with the largest ``doc_id``, where null sorts
    lowest. ``counters`` (2 to 10,000) bounds the broadcast size and does not affect the result.
    """
    return _flag_duplicates(Corpus(docs), counters).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.col("stays").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all their columns."""
    corpus = Corpus(docs)
    return corpus.keeping(_flag_duplicates(corpus, counters))


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each digest in over ``1 / counters`` of the rows.

    ``freqItems`` is Spark's Misra-Gries aggregate. Each task keeps ``counters`` counters and
    decrements them all when none is free for a new digest; task summaries merge by the same rule.
    It has no false negatives, and the exact count filters out its false positives.
    """
    if not 2 <= counters <= 10_000:
        raise ValueError("counters must be from 2 to 10,000")
    coalesced = digests.coalesce(digests.sparkSession.sparkContext.defaultParallelism)
    summary = coalesced.freqItems(["text_sha256"], 1 / counters)
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return stored(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(_row_key()).alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(digests.count() // counters, 1))
    )


def _flag_duplicates(corpus: Corpus, counters: int) -> DataFrame:
    """Return each row's digest, its group's ``winner`` and size, and the ``stays`` keep flag."""
    digests = stored(
        corpus.rows.select(
            corpus.doc_id.alias("doc_id"),
            corpus.text_key.alias("text_key"),
            F.monotonically_increasing_id().alias("row_id"),
            text_digest(corpus.text).alias("text_sha256"),
        )
    )
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    frequent_df = joined.filter(F.col("winner").isNotNull())
    infrequent_df = joined.filter(F.col("winner").isNull()).withColumns(
        {
            "winner": F.max(_row_key()).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("row_id") == F.col("winner.row_id")
    return frequent_df.unionByName(infrequent_df).withColumn("stays", is_kept)


def _row_key() -> Column:
    return F.struct("doc_id", "row_id")

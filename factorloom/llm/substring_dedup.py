"""Substring deduplication by relative Lempel-Ziv parsing against all earlier text.

1. The whole corpus is the reference. It is indexed by anchors, about one per seven words, and each
   later occurrence of an anchor becomes a *seed* that points to the first occurrence.
2. The words around a document's seeds are extracted from the source documents as reference blocks
   and joined to it. Each document receives exactly the blocks that can supply a long factor.
3. Each document is factorised greedily against its blocks. Long factors are duplicate spans.
4. A window that crosses a factor boundary may still duplicate other text. Its first occurrence then
   crosses a boundary too, so these few boundary windows are compared with each other.

Frequent passages do not cause skew: first occurrences are found by aggregation, joins on anchors
can be split, and requests to a heavily referenced source are salted. The texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm import ragged
from factorloom.llm.corpus import (
    BATCH_BYTES,
    Corpus,
    split_batches_by_bytes,
    map_batches,
    slice_by_size,
    stored,
)
from factorloom.llm.factoring import Factorisation, AnchoredWindows
from factorloom.llm.words import split_words
from factorloom.operators.keys import join_skewed

SEEDS_PER_PART = 20_000

_BYTES_PER_SEED = 64
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "spans array<struct<start:int,end:int>>, "
    "factors array<struct<start:int,end:int,source_id:long,source_start:int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 8,
    seeds_per_part: int = SEEDS_PER_PART,
) -> DataFrame:
    """Remove every word covered by a ``window``-word n-gram that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier position in the same document. For each input
    row, returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single spaces
    as ``text``, the removed ``spans``, and the long ``factors`` with their sources. Positions are
    0-based word offsets with exclusive ends. Words are compared by 64-bit hash.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text are treated as one document and get identical results. ``anchor_words`` and
    ``seeds_per_part`` are performance tuning parameters.
    """
    if not 0 < window <= 2**16 or anchor_words < 1:
        raise ValueError(
            "window must be from 1 to 65,536 words, and anchor_words positive"
        )
    windows = AnchoredWindows(window, min(anchor_words, window))
    keyed_df, distinct_docs = _add_document_keys(Corpus(docs).texts())
    requests = stored(_build_block_requests(distinct_docs, windows))
    blocks = _fetch_reference_blocks(distinct_docs, requests, windows, seeds_per_part)
    first_seen_df = _find_first_seen_boundary_windows(
        distinct_docs.join(blocks, "key", "left"), windows
    )

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches):
            factorisation = Factorisation(batch["text"], batch["blocks"], windows)
            yield {
                "doc_id": batch["doc_id"],
                **_remove_duplicate_spans(factorisation, batch["originals"], window),
            }

    joined_df = keyed_df.join(blocks, "key", "left").join(first_seen_df, "key", "left")
    return map_batches(joined_df, deduplicate_batches, _RESULT_SCHEMA)


def _add_document_keys(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a sortable ``key`` and return both the full and the deduplicated DataFrame.

    The key is ``doc_id`` if ids are unique and non-null, and a composite key otherwise.
    """
    id_counts = texts.groupBy("doc_id").count()
    doc_id = F.coalesce("doc_id", F.lit(0))
    if id_counts.filter(F.isnull("doc_id") | (F.col("count") > 1)).isEmpty():
        keyed_df = texts.withColumn("key", doc_id)
        return keyed_df, keyed_df
    is_null_id = F.isnull("doc_id").alias("unnamed")
    tiebreaker = F.xxhash64("text").alias("tie")
    keyed_df = texts.withColumn(
        "key", F.struct(is_null_id, doc_id.alias("id"), tiebreaker)
    )
    return keyed_df, keyed_df.dropDuplicates(["key"])


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _build_block_requests(docs: DataFrame, windows: AnchoredWindows) -> DataFrame:
    """Collect ``seeds`` per document and ``source``, the document where the anchor first occurs."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            _, anchors, ngram_hashes = windows.anchors(words, words.hashes())
            anchors = anchors[ragged.run_start_mask(anchors)]
            doc_indices = np.searchsorted(words.bounds, anchors, "right") - 1
            yield {
                "anchor": ngram_hashes[anchors].view(np.int64),
                "key": batch["key"].take(doc_indices),
                "place": (anchors - words.bounds[doc_indices]).astype(np.int32),
            }

    anchors_df = map_batches(
        docs, extract_anchors, f"anchor long, key {_key_type(docs)}, place int"
    )
    occurrence = F.struct("key", "place")
    first_occurrences = (
        anchors_df.groupBy("anchor")
        .agg(F.min(occurrence).alias("first"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    seed = F.struct(F.col("first.place").alias("source_place"), "place")
    return (
        join_skewed(anchors_df, first_occurrences, ["anchor"], "inner")
        .filter(occurrence != F.col("first"))
        .groupBy("key", F.col("first.key").alias("source"))
        .agg(F.sort_array(F.collect_list(seed)).alias("seeds"))
    )


def _fetch_reference_blocks(
    docs: DataFrame, requests: DataFrame, windows: AnchoredWindows, seeds_per_part: int
) -> DataFrame:
    """Return the reference ``blocks`` for each document ``key``, one block per source."""
    salt_counts = requests.groupBy("source").agg(
        F.ceil(F.sum(F.size("seeds")) / seeds_per_part).alias("parts")
    )
    requests_by_source = (
        join_skewed(
            requests, salt_counts.filter(F.col("parts") > 1), ["source"], "left"
        )
        .groupBy("source", F.pmod(F.xxhash64("key"), F.col("parts")))
        .agg(F.collect_list(F.struct("key", "seeds")).alias("requests"))
        .select(F.col("source").alias("key"), "requests")
    )

    def extract_blocks(batch: pa.RecordBatch) -> dict:
        flat_requests, request_counts = ragged.from_lists(batch["requests"])
        seeds, seed_counts = ragged.from_lists(flat_requests.field("seeds"))
        source_indices = ragged.parent_indices(request_counts)
        block_texts, block_positions = windows.reference_blocks(
            split_words(batch["text"]),
            source_indices,
            seeds.field("source_place").to_numpy(),
            seed_counts,
        )
        positions = {name: seeds.field(name) for name in ("source_place", "place")}
        return {
            "key": flat_requests.field("key"),
            "source_id": batch["doc_id"].take(source_indices),
            "text": block_texts,
            "seeds": ragged.to_lists(
                {**positions, "block_place": np.int32(block_positions)}, seed_counts
            ),
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            flat_requests, request_counts = ragged.from_lists(batch["requests"])
            seeds_per_row = ragged.sums(
                ragged.from_lists(flat_requests.field("seeds"))[1], request_counts
            )
            row_bytes = (
                pc.binary_length(batch["text"]).to_numpy()
                + _BYTES_PER_SEED * seeds_per_row
            )
            yield from map(extract_blocks, slice_by_size(batch, row_bytes, BATCH_BYTES))

    schema = (
        f"key {_key_type(docs)}, source_id long, text string, "
        "seeds array<struct<source_place:int,place:int,block_place:int>>"
    )
    return (
        map_batches(docs.join(requests_by_source, "key"), process_batches, schema)
        .groupBy("key")
        .agg(F.collect_list(F.struct("source_id", "text", "seeds")).alias("blocks"))
        .withColumn("blocks", F.sort_array("blocks"))
    )


def _find_first_seen_boundary_windows(
    docs_with_blocks: DataFrame, windows: AnchoredWindows
) -> DataFrame:
    """Return, per ``key``, the positions of boundary windows that have no earlier occurrence."""

    def hash_boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batches_with_blocks = (
            batch.filter(batch["blocks"].is_valid()) for batch in batches
        )
        for batch in split_batches_by_bytes(batches_with_blocks):
            factorisation = Factorisation(batch["text"], batch["blocks"], windows)
            high, low = factorisation.undecided_digests()
            doc_indices, positions = factorisation.locate(factorisation.undecided)
            yield {
                "high": high,
                "low": low,
                "key": batch["key"].take(doc_indices),
                "place": positions,
            }

    schema = f"high long, low long, key {_key_type(docs_with_blocks)}, place int"
    return (
        map_batches(docs_with_blocks, hash_boundary_windows, schema)
        .groupBy("high", "low")
        .agg(F.min(F.struct("key", "place")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.place").alias("originals"))
    )


def _remove_duplicate_spans(
    factorisation: Factorisation, first_seen: pa.ListArray, window: int
) -> dict:
    """Remove the factors and any boundary windows that are not first occurrences."""
    words = factorisation.words
    factors = factorisation.factors
    positions, counts = ragged.from_lists(first_seen)
    first_seen_starts = np.repeat(words.bounds[:-1], counts) + positions.to_numpy()
    duplicate_starts = np.setdiff1d(
        factorisation.undecided, first_seen_starts, assume_unique=True
    )
    is_removed = ragged.coverage_mask(
        words.bounds[-1],
        np.concatenate([factors["start"], duplicate_starts]),
        np.concatenate([factors["end"], duplicate_starts + window]),
    )
    run_starts = np.flatnonzero(
        ragged.run_start_mask(ragged.parent_indices(words.counts), is_removed)
    )
    run_ends = np.append(run_starts, len(is_removed))[1:]

    def group_spans_by_doc(
        starts: np.ndarray, ends: np.ndarray, **extra_fields: np.ndarray
    ) -> pa.ListArray:
        doc_indices, positions = factorisation.locate(starts)
        columns = {
            "start": positions,
            "end": (positions + ends - starts).astype(np.int32),
            **extra_fields,
        }
        return ragged.to_lists(
            columns, np.bincount(doc_indices, minlength=len(first_seen))
        )

    n_removed = ragged.sums(is_removed, words.counts)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
        "spans": group_spans_by_doc(
            run_starts[is_removed[run_starts]], run_ends[is_removed[run_starts]]
        ),
        "factors": group_spans_by_doc(
            factors["start"],
            factors["end"],
            source_id=factors["source_id"],
            source_start=factors["source_start"].astype(np.int32),
        ),
    }

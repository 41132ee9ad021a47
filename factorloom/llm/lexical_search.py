"""Batch BM25 ranking of all documents for many queries, using exact integer arithmetic.

A term is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lower-cased.
Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has the IDF
*weight* ``floor(1000 * ln((2N + 2) / (2 df + 1)))``. With term frequency ``tf`` in a document of
``n`` terms, its *impact* is ``10**9 * tf div (1000 tf + k1 * m)``, where
``m = 100 - b + (b * n * N div L)``. The score is the sum of weight times impact over the query's
distinct terms.

Scores are computed as a tiled matrix product. A query tile uses few terms, so its weights and a
document tile's impacts for those terms are both small dense matrices. BLAS multiplies them in
float64. The number of terms per product is capped to keep partial sums below 2**53, so the result
is exact.

The corpus is scanned twice, for statistics and for scoring, and is never shuffled. Queries are
broadcast in size-bounded parts. Each additional part rescans the corpus, but at that scale the
matrix products dominate the cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm import ragged
from factorloom.llm.corpus import Corpus, map_batches, share, slice_by_size, stored
from factorloom.llm.items import PART_BYTES, partition_items
from factorloom.llm.words import NOT_ALPHANUMERIC, split_words
from factorloom.operators.keys import top_per_key
from factorloom.sources.tables import create_local_df

_MAX_EXACT_SUM = 2**53 - 1
_MAX_IMPACT = 10**6
_TILE_BYTES = 4 * 2**20
_TASKS_PER_BRANCH = 1024
_RANKING_ORDER = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: TF saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1: int = 20
    b: int = 50

    def __post_init__(self) -> None:
        if not (0 <= self.k1 <= 1000 and 0 <= self.b <= 100):
            raise ValueError("k1 must lie within [0, 1000], and b within [0, 100]")


@dataclass(frozen=True)
class TilingConfig:
    """Tile dimensions for each matrix product, and the query text size limit per broadcast.

    These settings bound memory usage and do not affect results.
    """

    queries: int = 64
    terms: int = 1024
    documents: int = 2048
    part_bytes: int = PART_BYTES


def search_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    top: int = 50,
    bm25: Bm25Params = Bm25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``top`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries_df`` has ``item_id`` and ``text`` columns, and each distinct row is a separate query.
    Ranks start at 1. Only positive scores are returned, so null or empty queries and documents
    never match. Ties are broken by ascending ``doc_id``, nulls last. Duplicate documents are
    counted and returned separately.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    texts = Corpus(docs_df).texts()
    items_df = partition_items(queries_df, tiling.part_bytes)
    schema = (
        f"item_id {dict(items_df.dtypes)['item_id']}, rank int, doc_id long, score long"
    )
    rankings = [create_local_df(docs_df.sparkSession, [], schema)]
    for (part,) in items_df.select("part").distinct().collect():
        rankings.append(
            _rank(texts, items_df.filter(F.col("part") == part), top, bm25, tiling)
        )
    return reduce(DataFrame.union, rankings)


class _Postings(NamedTuple):
    """An inverted index of text indices and term frequencies, ordered by vocabulary term."""

    edges: np.ndarray
    texts: np.ndarray
    uses: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> _Postings:
        terms, lengths = _terms(texts)
        term_ids = (
            pc.index_in(terms, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        occurrences = (term_ids << 32 | ragged.parent_indices(lengths))[term_ids >= 0]
        pairs, term_freqs = np.unique(occurrences, return_counts=True)
        offsets = ragged.bounds(np.bincount(pairs >> 32, minlength=len(vocabulary)))
        return cls(offsets, pairs & 0xFFFFFFFF, term_freqs, lengths)


class _CorpusStats(NamedTuple):
    """Count of documents with terms, total term count, and each query term's document frequency."""

    documents: int
    length: int
    holders: np.ndarray


class _TileScorer:
    """Scores a tile of documents against one part of the queries."""

    def __init__(
        self,
        queries: pa.Array,
        terms: pa.Array,
        stats: _CorpusStats,
        bm25: Bm25Params,
        tiling: TilingConfig,
    ) -> None:
        self._terms = terms
        self._corpus = stats
        self._bm25 = bm25
        ratios = (
            (2 * stats.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in stats.holders.tolist()
        )
        self._weights = np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )
        self._weights[stats.holders == 0] = 0
        max_product = _MAX_IMPACT * int(self._weights.max(initial=1))
        self._width = min(tiling.terms, _MAX_EXACT_SUM // max_product)

        query_postings = _Postings.of(queries, terms)
        term_ids = ragged.parent_indices(np.diff(query_postings.edges))
        self._tiles = []
        for offset in range(0, len(queries), tiling.queries):
            size = min(tiling.queries, len(queries) - offset)
            rows = query_postings.texts - offset
            mask = (rows >= 0) & (rows < size) & (self._weights[term_ids] > 0)
            self._tiles.append((offset, size, rows[mask], term_ids[mask]))

    def scores(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first query index and the query-by-text score matrix for each query tile."""
        postings = _Postings.of(texts, self._terms)
        impacts = self._impacts(postings)
        for offset, size, rows, term_ids in self._tiles:
            unique_terms, columns = np.unique(term_ids, return_inverse=True)
            scores = np.zeros((size, len(texts)), np.int64)
            for start in range(0, len(unique_terms), self._width):
                terms = unique_terms[start : start + self._width]
                chunk = slice(*np.searchsorted(columns, [start, start + len(terms)]))
                weights = np.zeros((size, len(terms)))
                weights[rows[chunk], columns[chunk] - start] = self._weights[
                    term_ids[chunk]
                ]
                doc_freqs = postings.edges[terms + 1] - postings.edges[terms]
                posting_ids = ragged.concat_ranges(postings.edges[terms], doc_freqs)
                impact_tile = np.zeros((len(terms), len(texts)))
                impact_tile[
                    ragged.parent_indices(doc_freqs), postings.texts[posting_ids]
                ] = impacts[posting_ids]
                scores += (weights @ impact_tile).astype(np.int64)
            yield offset, scores

    def _impacts(self, postings: _Postings) -> np.ndarray:
        (num_docs, total_terms, _), k1, b = self._corpus, self._bm25.k1, self._bm25.b
        # Use Python integers because the product can overflow int64 on a large corpus.
        relative_lengths = (
            postings.text_lengths.astype(object) * (b * num_docs) // max(total_terms, 1)
        )
        length_norm = k1 * (100 - b + relative_lengths.astype(np.int64))[postings.texts]
        return (
            1000 * _MAX_IMPACT * postings.uses // (1000 * postings.uses + length_norm)
        )


def _rank(
    texts: DataFrame,
    queries_df: DataFrame,
    top: int,
    bm25: Bm25Params,
    tiling: TilingConfig,
) -> DataFrame:
    spark = texts.sparkSession
    items = queries_df.toArrow()
    queries = items["text"].combine_chunks()
    terms = _terms(queries)[0].unique()
    num_queries = len(queries)
    scorer = share(
        spark,
        _TileScorer(
            queries, terms, _compute_corpus_stats(texts, terms, tiling), bm25, tiling
        ),
    )

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this task's top documents for each query.

        Documents tied at a query's score threshold are kept until ``doc_id`` breaks the tie.
        """
        candidates = []
        thresholds = np.ones(num_queries, np.int64)
        for tile in _iter_document_tiles(batches, tiling):
            for offset, scores in scorer.value.scores(tile["text"]):
                threshold = thresholds[offset : offset + len(scores)]
                if len(tile) > top:
                    threshold = np.maximum(
                        threshold, np.partition(scores, -top)[:, -top]
                    )
                rows, columns = np.nonzero(scores >= threshold[:, None])
                hits = [
                    offset + rows,
                    tile["doc_id"].take(columns),
                    scores[rows, columns],
                ]
                candidates.append(pa.record_batch(hits, ["query", "doc_id", "score"]))
            ranked = pa.concat_batches(candidates).sort_by(_RANKING_ORDER)
            query_ids = ranked["query"].to_numpy()
            ranks = ragged.concat_ranges(1, np.bincount(query_ids))
            thresholds[query_ids[ranks == top]] = ranked["score"].to_numpy()[
                ranks == top
            ]
            candidates = [ranked.filter(ranks <= top)]
        yield from candidates

    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    task_top_df = map_batches(
        texts, select_top_k, "query long, doc_id long, score long"
    )
    branch = F.floor(F.spark_partition_id() / _TASKS_PER_BRANCH)
    branch_top_df = top_per_key(
        task_top_df.withColumn("branch", branch), ["query", "branch"], order, top
    )
    item_ids_df = spark.createDataFrame(
        pa.table({"query": np.arange(num_queries), "item_id": items["item_id"]})
    )
    ranking_df = stored(
        top_per_key(branch_top_df, ["query"], order, top, "rank")
        .join(F.broadcast(item_ids_df), "query")
        .select("item_id", "rank", "doc_id", "score")
    )
    scorer.destroy()
    return ranking_df


def _compute_corpus_stats(
    texts: DataFrame, terms: pa.Array, tiling: TilingConfig
) -> _CorpusStats:
    """Aggregate per-task counters: documents, total terms, then one document frequency per term."""
    broadcast_terms = share(texts.sparkSession, terms)
    num_counters = 2 + len(terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(num_counters, np.int64)
        for tile in _iter_document_tiles(batches, tiling):
            offsets, _, _, lengths = _Postings.of(tile["text"], broadcast_terms.value)
            totals += np.concatenate(
                [[np.count_nonzero(lengths), lengths.sum()], np.diff(offsets)]
            )
        yield {"counter": np.flatnonzero(totals), "total": totals[totals > 0]}

    partial_df = map_batches(
        texts.select("text"), count_partition, "counter long, total long"
    )
    aggregated = (
        partial_df.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    )
    broadcast_terms.destroy()
    totals = np.zeros(num_counters, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    return _CorpusStats(int(totals[0]), int(totals[1]), totals[2:])


def _iter_document_tiles(
    batches: Iterator[pa.RecordBatch], tiling: TilingConfig
) -> Iterator[pa.RecordBatch]:
    min_doc_bytes = math.ceil(_TILE_BYTES / tiling.documents)
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_doc_bytes)
        yield from slice_by_size(batch, sizes, _TILE_BYTES)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts, returning all terms in order and the term count of each text."""
    words = split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    return words.take(np.arange(len(words.starts))), words.counts

"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Texts are compared by the exact cosine similarity of their TF-IDF vectors, with one dimension per
word. Plain TF-IDF similarity mostly reflects topic and language, so each term's weight is also
multiplied by a factor of at least 1 that grows with how well the term separates the labels
(supervised term weighting; Debole and Sebastiani, 2003). No terms are dropped.

Each neighbour votes for its label, weighted by its similarity. Logistic regression calibrates the
votes into a probability. It is fitted on out-of-fold votes, for which both the term factors and the
neighbours come from folds other than the example's own.

Spark computes every term's document frequency over the whole corpus. The frequencies and the
example index are files that workers memory-map, so scoring is a narrow transformation.
"""

from __future__ import annotations

import math
import string
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm import hash_arrays, ragged, task_files
from factorloom.llm.block_max import BlockMaxIndex, SparseRows
from factorloom.llm.corpus import (
    BATCH_BYTES,
    Corpus,
    split_batches_by_bytes,
    bounded_sample,
    limit_arrow_batches,
    map_batches,
    map_texts,
    select_exact_columns,
    share,
    slice_by_size,
    stored,
)
from factorloom.llm.hash_arrays import ShardedHashTable
from factorloom.llm.learning import fit_softmax, softmax
from factorloom.llm.words import WHITE_SPACE, split_words
from factorloom.operators.keys import broadcast_if_small
from factorloom.workspace import create_scratch_dir

_NUM_FOLDS = 7
# Damps weak matches: at this similarity, even all-toxic neighbours give a toxic share of only 0.5.
_SMOOTHING = 0.05
_TERMS_PER_SHARD = 1_000_000
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id:long,toxic:boolean,cosine:double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the toxicity model.

    A term that occurs ``tf`` times in a text has weight ``(1 + ln tf) * idf * (1 + G) ** emphasis``,
    where G is the likelihood-ratio statistic of the term and the label. An ``emphasis`` of 0 gives
    plain TF-IDF.

    Examples are sampled from the labelled documents by a hash of their ids. The sample holds at
    most ``max_examples`` documents, whose distinct term counts sum to at most ``max_postings``. Each
    label gets half of both limits, and calibration corrects for the per-label sampling rates.
    """

    neighbours: int = 15
    emphasis: float = 0.5
    max_examples: int = 8000
    max_postings: int = 4_000_000

    def __post_init__(self) -> None:
        capacity = min(self.max_examples, self.max_postings)
        if self.neighbours < 1 or self.emphasis < 0 or capacity < 2:
            raise ValueError(
                "need a neighbour, an emphasis of 0 or more, and room for examples"
            )


class _DocumentFrequencies(NamedTuple):
    """Per-term document frequencies, with the total corpus size in ``documents``."""

    table: ShardedHashTable
    documents: int

    def idf(self, terms: np.ndarray) -> np.ndarray:
        return 1 + np.log(
            (1 + self.documents) / (1 + self.table.lookup(terms.view(np.uint64))[0])
        )


class _LabelledExamples(NamedTuple):
    """Labelled texts sorted by id. ``counts.places`` holds indices into ``terms``."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray
    counts: SparseRows

    def of_rows(self, mask: np.ndarray) -> _LabelledExamples:
        counts = self.counts.of_rows(mask)
        return _LabelledExamples(
            self.doc_ids[mask], self.toxic[mask], self.terms, counts
        )


class _KnnClassifier:
    """A similarity-weighted k-nearest-neighbour classifier over indexed examples."""

    def __init__(
        self,
        examples: _LabelledExamples,
        frequencies: _DocumentFrequencies,
        settings: ToxicitySettings,
    ) -> None:
        self._doc_ids = examples.doc_ids
        self._toxic = examples.toxic
        self._terms = pd.Index(examples.terms)
        self._frequencies = frequencies
        self._size = settings.neighbours
        self._factors = (1 + _compute_g_statistics(examples)) ** settings.emphasis
        vectors = _to_unit_vectors(
            examples.counts, frequencies.idf(examples.terms) * self._factors
        )
        self._index = BlockMaxIndex(vectors, len(examples.terms))

    def nearest(self, terms: np.ndarray, counts: SparseRows) -> SparseRows:
        """Return each text's nearest examples and their cosine similarities.

        Out-of-vocabulary terms still contribute to the text's vector norm.
        """
        vocab_ids = self._terms.get_indexer(terms)
        weights = self._frequencies.idf(terms) * np.append(self._factors, 1)[vocab_ids]
        term_indices, values, lengths = _to_unit_vectors(counts, weights)
        in_vocab = vocab_ids[term_indices] >= 0
        queries = SparseRows(
            vocab_ids[term_indices[in_vocab]],
            values[in_vocab],
            ragged.sums(in_vocab, lengths),
        )
        return self._index.search(queries, self._size)

    def votes(self, neighbours: SparseRows) -> np.ndarray:
        """Return each text's clean vote weight and smoothed toxic vote share."""
        indices, cosines, lengths = neighbours
        label_weights = (
            cosines * (self._toxic[indices] == label) / self._size
            for label in (False, True)
        )
        clean, toxic = (ragged.sums(weights, lengths) for weights in label_weights)
        return np.column_stack([clean, toxic / (clean + toxic + _SMOOTHING)])

    def judge(self, texts: pa.Array, calibration: np.ndarray) -> dict:
        """Return each text's ``score`` and its neighbours as ``evidence``, nearest first."""
        neighbours = self.nearest(*_count_terms(texts))
        scores = softmax(
            self.votes(neighbours) @ calibration[:-1] + calibration[-1], 1
        )[:, 1]
        evidence = {
            "doc_id": self._doc_ids[neighbours.places],
            "toxic": self._toxic[neighbours.places],
            "cosine": neighbours.values,
        }
        return {
            "score": scores,
            "evidence": ragged.to_lists(evidence, neighbours.lengths),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the labelled examples, their index file and the calibration coefficients.

    The index file is in scratch space, so the model is valid only for the application's lifetime.
    """

    examples: _LabelledExamples
    index_file: str
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Null ids, null labels and labels without a matching document are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. If there are no toxic
    examples, a warning is issued and every text scores low.
    """
    texts = Corpus(docs).texts()
    examples, sampling_rates = _sample_examples(texts, labels, settings)
    if not examples.toxic.any():
        warnings.warn(
            "there is no toxic example, so no text will be found toxic", stacklevel=2
        )
    spark = docs.sparkSession
    folder = task_files.create_output_folder(
        spark, create_scratch_dir(spark, "toxicity")
    )
    build_classifier = partial(
        _KnnClassifier,
        frequencies=_count_document_frequencies(texts, folder),
        settings=settings,
    )
    votes = _index_examples(
        spark, examples, build_classifier, index_file := f"{folder}/index.arrow"
    )
    # Append a dummy clean example with no votes so the fit is defined even without examples.
    targets = np.eye(2)[np.append(examples.toxic, 0)]
    calibration = fit_softmax(np.vstack([votes, [0, 0]]), targets, 0.02)
    calibration[-1] -= np.log(sampling_rates)
    return ToxicityModel(examples, index_file, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, probability ``score`` and nearest examples as ``evidence``.

    The score depends only on the text, so duplicate rows get the same score. A text that shares no
    word with any example, such as a null or empty one, has no evidence and scores low. Ties between
    equally similar examples go to the smaller id.
    """
    index_file = model.index_file
    calibration = model.calibration

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        classifier = task_files.mmap_object(index_file)
        for batch in split_batches_by_bytes(batches):
            yield {
                "doc_id": batch["doc_id"],
                **classifier.judge(batch["text"], calibration),
            }

    return map_batches(
        Corpus(docs).texts(), score_partition, f"doc_id long, {_SCORES_SCHEMA}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    corpus = Corpus(docs)
    index_file = model.index_file
    calibration = model.calibration
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = task_files.mmap_object(index_file)
        for texts in batches:
            for chunk in slice_by_size(
                texts, pc.binary_length(texts).to_numpy(), BATCH_BYTES
            ):
                yield pa.array(classifier.judge(chunk, calibration)["score"])

    return corpus.restore(corpus.rows.where(score(corpus.text) < threshold))


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
    """Return the hashes of the distinct lowercased words and each text's term frequencies."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = split_words(normalised, _SEPARATORS)
    term_indices, terms = pd.factorize(words.hashes().view(np.int64))
    pairs, term_freqs = np.unique(
        ragged.parent_indices(words.counts) << 32 | term_indices, return_counts=True
    )
    return terms, SparseRows(
        pairs & 0xFFFFFFFF, term_freqs, np.bincount(pairs >> 32, None, len(texts))
    )


def _to_unit_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    term_indices, term_freqs, lengths = counts
    values = (1 + np.log(term_freqs)) * weights[term_indices]
    norms = np.sqrt(ragged.sums(values**2, lengths))
    return SparseRows(term_indices, values / np.repeat(norms, lengths), lengths)


def _compute_g_statistics(examples: _LabelledExamples) -> np.ndarray:
    """Return each term's G-test statistic for independence between its presence and the label."""
    term_indices, _, lengths = examples.counts
    is_toxic = np.repeat(examples.toxic, lengths)
    total = np.zeros(len(examples.terms))
    doc_freqs = np.bincount(term_indices, minlength=len(total))
    for label in (False, True):
        class_size = np.count_nonzero(examples.toxic == label)
        observed = np.bincount(term_indices[is_toxic == label], minlength=len(total))
        expected = doc_freqs * class_size / max(len(lengths), 1)
        for count, expected_count in (
            (observed, expected),
            (class_size - observed, class_size - expected),
        ):
            total += count * np.log(
                np.divide(count, expected_count, np.ones(len(total)), where=count > 0)
            )
    return np.maximum(2 * total, 0)


def _count_document_frequencies(texts: DataFrame, folder: str) -> _DocumentFrequencies:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, limit=4 * BATCH_BYTES):
            chunk_counts = [
                _count_terms(chunk["text"]) for chunk in split_batches_by_bytes([batch])
            ]
            term_indices, terms = pd.factorize(
                np.concatenate([terms for terms, _ in chunk_counts])
            )
            doc_freqs = np.concatenate(
                [np.bincount(counts.places) for _, counts in chunk_counts]
            )
            yield {
                "term": terms,
                "holders": np.bincount(term_indices, doc_freqs).astype(np.int64),
            }

    partial_counts = map_batches(
        texts.select("text"), count_partition, "term long, holders long"
    )
    totals = stored(
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    prefix = f"{folder}/terms"
    num_shards = max(math.ceil(totals.count() / _TERMS_PER_SHARD), 1)
    volumes = hash_arrays.write_table(totals, prefix, num_shards)
    return _DocumentFrequencies(
        ShardedHashTable(prefix, num_shards, volumes, columns=1), texts.count()
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[_LabelledExamples, np.ndarray]:
    """Return the sampled examples and the sampling rates of the clean and toxic documents."""

    def vectorize(column: pa.Array) -> dict:
        terms, (term_indices, term_freqs, lengths) = _count_terms(column)
        flat_columns = {
            "terms": terms[term_indices],
            "uses": term_freqs.astype(np.int32),
        }
        return {
            name: ragged.to_lists(values, lengths)
            for name, values in flat_columns.items()
        }

    valid_labels = stored(
        select_exact_columns(labels, ["doc_id", "toxic"], "labels")
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    max_per_label = settings.max_examples // 2
    samples = (
        bounded_sample(valid_labels.where(F.col("toxic") == label), max_per_label)
        for label in (0, 1)
    )
    sampled_labels = stored(DataFrame.union(*samples))
    deduplicated = (
        texts.join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id"), F.max("toxic"), F.size(F.collect_set("doc_id")))
        .toDF("text", "doc_id", "toxic", "ids")
    )
    vectors = map_texts(deduplicated, vectorize, "terms array<long>, uses array<int>")
    label_window = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    running_postings = F.sum(F.size("terms")).over(label_window)
    within_limit = vectors.withColumn(
        "fits", running_postings <= settings.max_postings // 2
    ).where("fits")
    rows = within_limit.toArrow().sort_by("doc_id")

    hashes, lengths = ragged.from_lists(rows["terms"].combine_chunks())
    term_indices, terms = pd.factorize(hashes.to_numpy())
    counts = SparseRows(
        term_indices.astype(np.int32), pc.list_flatten(rows["uses"]).to_numpy(), lengths
    )
    toxic = rows["toxic"].to_numpy()
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sampled_counts = np.bincount(toxic, rows["ids"].to_numpy(), 2)
    sampling_rates = np.array(
        [
            (sampled_counts[label] + 1) / (label_counts.get(label, 0) + 1)
            for label in (0, 1)
        ]
    )
    return (
        _LabelledExamples(rows["doc_id"].to_numpy(), toxic == 1, terms, counts),
        sampling_rates,
    )


def _index_examples(
    spark: SparkSession,
    examples: _LabelledExamples,
    build_classifier: Callable[[_LabelledExamples], _KnnClassifier],
    index_file: str,
) -> np.ndarray:
    """Write the full classifier to ``index_file`` and return each example's out-of-fold votes.

    Each fold runs as one task, and an extra task builds the classifier from all examples.
    """
    broadcast_examples = share(spark, examples)

    def compute_fold_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        all_examples = broadcast_examples.value
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            held_out = np.arange(len(all_examples.toxic)) % _NUM_FOLDS == fold
            classifier = build_classifier(all_examples.of_rows(~held_out))
            if fold == _NUM_FOLDS:
                task_files.write_object(index_file, classifier)
            votes = classifier.votes(
                classifier.nearest(
                    all_examples.terms, all_examples.counts.of_rows(held_out)
                )
            )
            yield dict(
                zip(("no", "clean", "share"), (np.flatnonzero(held_out), *votes.T))
            )

    folds = spark.range(_NUM_FOLDS + 1, numPartitions=_NUM_FOLDS + 1)
    fold_votes = (
        map_batches(folds, compute_fold_votes, "no long, clean double, share double")
        .toArrow()
        .sort_by("no")
    )
    broadcast_examples.destroy()
    return np.column_stack([column.to_numpy() for column in fold_votes.columns[1:]])

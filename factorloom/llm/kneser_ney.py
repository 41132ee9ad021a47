"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning or quantisation. The counts are
stored as sorted hash arrays in a shared folder. Workers memory-map those files and score their
partitions locally, so scoring needs no shuffle and the counts are never collected or broadcast.

Each text is tokenised into words with ASCII letters lower-cased, followed by one end token. The
context of the first tokens is padded with start tokens. The lowest order interpolates with a
uniform distribution over the vocabulary plus one unknown token.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import ngram_counts, ragged, task_files
from factorloom.llm.corpus import Corpus, map_texts, share
from factorloom.llm.hash_arrays import ShardedHashTable, pack_shards
from factorloom.llm.words import hash_columns
from factorloom.sources import files

SHARD_ROWS = 1_000_000
FAN_OUT = 8192

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_VOCABULARY = 2**32 - 2
_SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model stored in a folder.

    ``shards`` (shard counts) and ``written`` (volume IDs) have one entry for the vocabulary, then
    one per order starting at 1. For each order, ``tallies`` holds the total count followed by the
    counts-of-counts for 1, 2, 3, 4 and 5+.
    """

    uri: str
    train_tokens: int
    vocabulary_size: int
    shards: list[int]
    written: list[list[int]]
    tallies: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by a completed :func:`train_language_model` run."""
        summary = json.loads(files.read_text(spark, f"{folder}/{_SUMMARY_FILE}"))
        return cls(**{**summary, "uri": files.qualify_path(spark, folder).rstrip("/")})

    def discounts(self, n: int) -> tuple[float, ...]:
        """Return the order-``n`` discounts for counts of 1, 2 and 3+."""
        count_freqs = self.tallies[n - 1]
        if not all(count_freqs[1:5]):
            return _FALLBACK_DISCOUNTS
        ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = tuple(
            k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train_language_model(
    docs_df: DataFrame,
    folder: str,
    order: int = 3,
    shard_rows: int = SHARD_ROWS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train an n-gram model and write it to an empty folder accessible to every executor.

    Duplicate rows are all counted, and a null or empty text counts as a single end token. If the
    input is empty, every token is unknown and has probability 1. ``shard_rows`` is the approximate
    maximum number of n-grams per task, and ``fan_out`` is the maximum number of tasks that each
    task shuffles them to. Neither affects the scores.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1, and fan_out at least 2")
    spark = docs_df.sparkSession
    texts = Corpus(docs_df).texts().select("text")
    uri = task_files.create_output_folder(spark, folder)
    word_counts_df = ngram_counts.count_words(texts)
    vocab_size, num_tokens = word_counts_df.agg(
        F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
    ).first()
    if vocab_size > _MAX_VOCABULARY:
        raise ValueError(f"{vocab_size:,} distinct words do not fit 32-bit ids")
    shard_counts = [
        max(math.ceil(num_rows / shard_rows), spark.sparkContext.defaultParallelism)
        for num_rows in [vocab_size, vocab_size, *[num_tokens] * (order - 1)]
    ]
    volumes = [
        ngram_counts.write_vocabulary(word_counts_df, f"{uri}/words", shard_counts[0])
    ]
    vocabulary = share(
        spark, ShardedHashTable(f"{uri}/words", shard_counts[0], volumes[0], 2)
    )
    shards_by_order = dict(enumerate(shard_counts[1:], start=1))
    shard_stats_df = ngram_counts.write_ngrams(
        texts, vocabulary, f"{uri}/order", shards_by_order, shard_rows, fan_out
    )
    volumes += [
        pack_shards(
            shard_stats_df.filter(F.col("n") == n),
            f"{uri}/order{n}",
            shards_by_order[n],
        )
        for n in shards_by_order
    ]
    tally_sums = F.array(*(F.sum(F.col("tally")[i]) for i in range(6)))
    tallies_by_order = dict(shard_stats_df.groupBy("n").agg(tally_sums).collect())
    tallies = [tallies_by_order.get(n, [0] * 6) for n in shards_by_order]
    model = LanguageModel(uri, num_tokens, vocab_size, shard_counts, volumes, tallies)
    files.write_text_atomic(
        spark, f"{folder}/{_SUMMARY_FILE}", json.dumps(asdict(model))
    )
    return model


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and three metrics for each input row.

    ``score`` is the text's log10 probability under the model, ``perplexity`` is per token, and
    ``base_score`` is the log10 probability under an add-one smoothed unigram baseline. A null or
    empty text is scored as a single end token, and duplicate rows each get the same result.
    """
    scorer = share(docs_df.sparkSession, _Scorer(model))
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return map_texts(
        Corpus(docs_df).texts(), lambda texts: scorer.value.score(texts), schema
    )


class _Scorer:
    """Scores texts on a worker using the model's memory-mapped tables."""

    def __init__(self, model: LanguageModel) -> None:
        self._model, order = model, len(model.tallies)
        table_names = ["words", *(f"order{n}" for n in range(1, order + 1))]
        column_counts = [2, *[ngram_counts.CONTEXT_COLUMNS] * (order - 1), 1]
        self._vocabulary, *self._orders = (
            ShardedHashTable(f"{model.uri}/{name}", *layout)
            for name, *layout in zip(
                table_names, model.shards, model.written, column_counts
            )
        )

    def score(self, texts: pa.Array) -> dict:
        hashes, lengths = ngram_counts.hash_tokens(texts)
        token_ids, word_counts = ngram_counts.lookup_deduplicated(
            self._vocabulary, hashes
        )
        smoothed_total = self._model.train_tokens + self._model.vocabulary_size + 1
        score = ragged.sums(np.log10(self._probabilities(token_ids, lengths)), lengths)
        return {
            "n_tokens": lengths,
            "n_known": ragged.sums(token_ids != ngram_counts.UNKNOWN_ID, lengths),
            "base_score": ragged.sums(
                np.log10((word_counts + 1) / smoothed_total), lengths
            ),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }

    def _probabilities(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute token probabilities, interpolating from the lowest order to the highest.

        The n-gram ending at one token is the context of the next token.
        """
        padded_ids, positions = ngram_counts.pad_token_ids(
            token_ids, lengths, len(self._orders)
        )
        probability = np.full(len(token_ids), 1 / (self._model.vocabulary_size + 1))
        total, n1, n2, *n3_plus = self._model.tallies[0]
        follower_counts = [n1, n2, sum(n3_plus)]
        for n, table in enumerate(self._orders, start=1):
            keys = hash_columns(
                [np.roll(padded_ids, lag) for lag in reversed(range(n))]
            )
            stats = (
                ngram_counts.lookup_deduplicated(table, keys)
                if n == 1
                else table.lookup(keys)
            )
            count, discounts = stats[0][positions], self._model.discounts(n)
            discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
            backoff_mass = sum(
                discount * freq for discount, freq in zip(discounts, follower_counts)
            )
            np.divide(
                discounted_count + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if n < len(self._orders):
                total, *follower_counts = (
                    column[positions - 1] for column in stats[1:]
                )
        return probability

"""Context-aware tone scoring with logistic regression on hashed word n-grams.

Each text is represented by its n-gram counts, L2-normalised so that long filings carry no more
weight than short ones. Feature hashing keeps the model size fixed regardless of the vocabulary
(Weinberger et al., 2009). The model is stored as a table, and texts are scored by a join in the JVM.

Each gradient evaluation takes one pass over the cached vectors. Tasks round each text's
contribution to fixed-point integers, so the sums and the fitted model do not depend on row order
or partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.columns import find_missing_columns, require_columns
from factorloom.functions.numeric import null_to_zero
from factorloom.functions.tone import TONES, tone_columns, words
from factorloom.operators.filings import with_paragraph_text
from factorloom.operators.keys import broadcast_if_small, latest_per_key
from factorloom.operators.passes import packed_blocks
from factorloom.operators.tone import item_counts

SCORER_COLUMNS = ("bucket", *(f"w_{tone}" for tone in TONES), "phrase_words", "buckets")

# This bucket appears once, unnormalised, in every text, so its weights are the intercepts.
_PRIOR_BUCKET = 0
_FIXED_POINT_SCALE = 2**26
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class PhraseScorerConfig:
    """Hyperparameters for the scorer. N-grams of up to ``phrase_words`` words hash into ``buckets``.

    Fitting minimises the total log loss plus ``penalty * ||w||^2 / 2`` in at most ``passes`` passes.
    """

    phrase_words: int = 2
    buckets: int = 2**18
    penalty: float = 0.1
    passes: int = 100

    def __post_init__(self) -> None:
        if not (
            self.phrase_words >= 1 and 1 <= self.buckets <= 2**20 and self.penalty > 0
        ):
            raise ValueError(
                "phrase_words and penalty must be positive, and buckets up to 2**20"
            )


def fit_phrase_scorer(
    labelled_df: DataFrame, config: PhraseScorerConfig = PhraseScorerConfig()
) -> DataFrame:
    """Fit a model predicting ``tone_label`` from the full ``text``, with one row per observed bucket.

    Rows with an unknown label are ignored. If none remain, each tone gets a probability of 1/3.
    """
    label = F.array_position(F.lit(list(TONES)), F.col("tone_label")) - 1
    train_df = labelled_df.withColumn("label", label).filter(F.col("label") >= 0)
    num_features = config.buckets + 1
    with packed_blocks(
        _hash_phrases(train_df, ["label"], config, None), _vectorize_batch
    ) as blocks:
        sum_squares = blocks.reduce(
            lambda block: _sum_squares_by_bucket(block, num_features),
            add,
            8 * num_features,
        )
        active_buckets = (
            np.array([_PRIOR_BUCKET])
            if sum_squares is None
            else np.flatnonzero(sum_squares)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = blocks.reduce(
                lambda block: _loss_and_gradient(block, active_buckets, weights),
                add,
                weights.nbytes,
            )
            loss = sums[0] / _FIXED_POINT_SCALE
            grad = sums[1:].reshape(weights.shape) / _FIXED_POINT_SCALE
            l2_grad = config.penalty * weights
            return loss + (l2_grad * weights).sum() / 2, grad + l2_grad

        weights = np.zeros((len(TONES), len(active_buckets)))
        if sum_squares is not None:
            hessian_diag = (
                sum_squares[active_buckets] / _FIXED_POINT_SCALE / len(TONES)
                + config.penalty
            )
            weights = _minimise_lbfgs(objective, weights, hessian_diag, config.passes)
    # Quantise to multiples of 2**-20 so sums are exact and identical texts score the same in any join order.
    columns = [active_buckets, *(np.rint(weights * 2**20) / 2**20)]
    weights_df = labelled_df.sparkSession.createDataFrame(
        pa.table(columns, SCORER_COLUMNS[:-2])
    )
    return weights_df.withColumns(
        {name: F.lit(getattr(config, name)) for name in SCORER_COLUMNS[-2:]}
    )


def is_phrase_scorer(df: DataFrame) -> bool:
    """Return whether ``df`` has the columns produced by :func:`fit_phrase_scorer`."""
    return not find_missing_columns(df, SCORER_COLUMNS)


def score_texts(
    texts: DataFrame,
    scorer: DataFrame,
    keys: Sequence[str],
    max_tokens: int | None = None,
) -> DataFrame:
    """Compute tone probabilities and ``sentiment`` for each ``text``, identified by ``keys``.

    Scoring is case-insensitive for ASCII letters. A text with no words is scored on the intercepts
    alone, and duplicate rows do not change the score.
    """
    config_row = require_columns(scorer, SCORER_COLUMNS, "the phrase scorer").first()
    hashed_df = _hash_phrases(
        texts,
        keys,
        PhraseScorerConfig(config_row.phrase_words, config_row.buckets),
        max_tokens,
    )
    bucket_counts = item_counts(hashed_df, keys, F.col("buckets"), "bucket")
    is_intercept = F.col("bucket") == _PRIOR_BUCKET
    term_freq = F.col("uses").cast("double")
    num_copies = F.count_if(is_intercept)
    l2_norm = F.sqrt(F.sum(F.when(~is_intercept, term_freq * term_freq)) / num_copies)

    def logit(weight: Column) -> Column:
        dot_product = F.sum(F.when(~is_intercept, term_freq * weight)) / num_copies
        return F.max(F.when(is_intercept, weight)) + null_to_zero(dot_product / l2_norm)

    weighted_df = bucket_counts.join(
        broadcast_if_small(scorer.select(*SCORER_COLUMNS[:-2])), "bucket", "left"
    )
    logits = weighted_df.groupBy(*keys).agg(
        *(logit(F.col(f"w_{tone}")).alias(tone) for tone in TONES)
    )
    return logits.select(*keys, *tone_columns({tone: F.col(tone) for tone in TONES}))


def score_pages(
    pages: DataFrame, scorer: DataFrame, max_tokens: int | None = None
) -> DataFrame:
    """Score the latest stored page for each URL, optionally truncated to ``max_tokens`` tokens."""
    texts = with_paragraph_text(pages.filter(F.col("html").isNotNull()))
    scores = score_texts(texts, scorer, ["url", "fetch_id"], max_tokens)
    return latest_per_key(scores, ["url"], "fetch_id")


def _hash_phrases(
    texts: DataFrame,
    keys: Sequence[str],
    config: PhraseScorerConfig,
    max_tokens: int | None,
) -> DataFrame:
    """Return ``keys`` and the hash ``buckets`` of every n-gram in the text, including duplicates."""
    all_words = words(F.coalesce("text", F.lit("")))
    tokens = F.col("_tokens")
    truncated_words = (
        all_words if max_tokens is None else F.slice(all_words, 1, max_tokens)
    )

    def hash_ngrams(n: int) -> Column:
        def to_bucket(first_token: Column, index: Column) -> Column:
            next_tokens = (tokens[index + offset] for offset in range(1, n))
            return 1 + F.pmod(
                F.xxhash64(first_token, *next_tokens), F.lit(config.buckets)
            ).cast("int")

        num_ngrams = F.greatest(F.size(tokens) - n + 1, F.lit(0))
        return F.transform(F.slice(tokens, 1, num_ngrams), to_bucket)

    tokens_df = texts.select(
        *keys, F.transform(truncated_words, lambda word: F.lower(word)).alias("_tokens")
    )
    ngram_buckets = map(hash_ngrams, range(1, config.phrase_words + 1))
    return tokens_df.select(
        *keys, F.concat(F.lit([_PRIOR_BUCKET]), *ngram_buckets).alias("buckets")
    )


def _vectorize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the labels and the sparse feature matrix in COO form: row indices, buckets and values."""
    parent_indices = (
        pc.list_parent_indices(batch["buckets"]).to_numpy().astype(np.int64)
    )
    entries, counts = np.unique(
        parent_indices << 32 | batch["buckets"].flatten(), return_counts=True
    )
    row_indices = (entries >> 32).astype(np.int32)
    buckets = entries.astype(np.int32)
    is_phrase = buckets != _PRIOR_BUCKET
    l2_norms = np.sqrt(np.bincount(row_indices, counts**2 * is_phrase))
    yield np.asarray(batch["label"]), row_indices, buckets, counts / np.where(
        is_phrase, l2_norms[row_indices], 1
    )


def _sum_squares_by_bucket(block: tuple, num_features: int) -> np.ndarray:
    """Return each bucket's fixed-point sum of squares, which is positive for every observed bucket."""
    _, _, buckets, values = block
    return np.bincount(
        buckets, np.ceil(values**2 * _FIXED_POINT_SCALE), num_features
    ).astype(np.int64)


def _loss_and_gradient(
    block: tuple, active_buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the block's log loss followed by its gradient, as integers scaled by ``_FIXED_POINT_SCALE``."""
    labels, row_indices, buckets, values = block
    col_indices = np.searchsorted(active_buckets, buckets)
    one_hot = np.eye(len(TONES))[:, labels]
    logits = np.stack(
        [np.bincount(row_indices, values * row[col_indices]) for row in weights]
    )
    log_probs = logits - np.logaddexp.reduce(logits)
    loss = np.rint(-_FIXED_POINT_SCALE * log_probs * one_hot).sum()
    residuals = _FIXED_POINT_SCALE * (np.exp(log_probs) - one_hot)
    grads = [
        np.bincount(
            col_indices, np.rint(values * row[row_indices]), len(active_buckets)
        )
        for row in residuals
    ]
    return np.concatenate([[loss], *grads]).astype(np.int64)


def _minimise_lbfgs(
    objective: Callable, weights: np.ndarray, hessian_diag: np.ndarray, max_passes: int
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS (Nocedal, 1980), starting from a diagonal Hessian estimate."""
    (loss, grad), history, step_size = (
        objective(weights),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_passes - 1):
        step = -step_size * _lbfgs_direction(grad, history, hessian_diag)
        expected_decrease = -(grad * step).sum()
        if expected_decrease <= _TOLERANCE * loss * step_size:
            break
        new_loss, new_grad = objective(weights + step)
        if loss - new_loss < expected_decrease / 10_000:
            step_size /= 4
            continue
        if (step * (new_grad - grad)).sum() > 0:
            history.append((step, new_grad - grad))
        weights = weights + step
        loss = new_loss
        grad = new_grad
        step_size = 1.0
    return weights


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple], hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step * grad).sum() / (step * grad_diff).sum())
        grad = grad - alphas[-1] * grad_diff
    direction = grad / hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= (step * grad_diff).sum() / (grad_diff**2 / hessian_diag).sum()
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff * direction).sum() / (step * grad_diff).sum()
        ) * step
    return direction

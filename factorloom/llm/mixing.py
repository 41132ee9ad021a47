"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source's target is filled with complete epochs first. For the remainder, every document gets an
exponentially distributed key, divided by its quality weight. Documents are sorted by key within
their source and selected until their cumulative size reaches the budget, which is weighted sampling
without replacement.

The sort is range-partitioned by (source, key), so a skewed source is spread over many tasks. It
yields one cutoff key per source. The cutoffs are broadcast, so text is only shuffled for duplicate
rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import Corpus, stored
from factorloom.llm.offsets import with_exclusive_prefix_sum
from factorloom.llm.words import WORD_PATTERN
from factorloom.operators.keys import broadcast_if_small, join_skewed
from factorloom.operators.ordering import number_rows
from factorloom.sources.tables import create_local_df

MAX_SOURCES = 1_000_000

_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


@dataclass(frozen=True)
class MixConfig:
    """Configuration of a data mix. Sizes are measured in words.

    ``weights`` maps sources to weights; unlisted sources have weight 0. If it is a sequence, its
    weights are assigned round-robin to the sources in code point order, with the null source last.
    The total target is ``budget`` times the size of the corpus. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the others by weight.

    ``quality`` names a numeric column of sampling weights; documents with a null, NaN or
    non-positive value are sampled last. If unset, a text's weight is its fraction of distinct
    words, so that repetitive texts have lower priority.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0


def allot(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source`` and
    ``key`` for every row.

    Documents are never split, so a source misses its target by at most half of the document at its
    cutoff. The result is deterministic, since a row's ``key`` depends only on the seed, its id,
    text and quality. Duplicate rows are numbered so that each gets its own key. Null is treated as
    a separate source. Texts without words are never selected.
    """
    keyed_df = _add_sampling_keys(_corpus(docs, recipe), recipe, carried=[])
    words_taken = (F.col("copies") * F.col("size")).alias("taken")
    return _add_copy_counts(keyed_df, recipe).select(
        "ticket.doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        "copies",
        "source",
        "key",
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the documents with all columns, each repeated by its :func:`allot` copy count."""
    corpus = _corpus(docs, recipe)
    copies_df = _add_copy_counts(
        _add_sampling_keys(corpus, recipe, carried=corpus.rows.columns), recipe
    )
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return corpus.restore(copies_df.withColumn("copy", explode_copies))


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Split ``budget`` times the total size by weight, capping each source at ``max_epochs``."""
    if any(weight < 0 for weight in weights) or budget < 0 or max_epochs < 0:
        raise ValueError("weights, budget and max_epochs must not be negative")
    shares = [Fraction(weight) for weight in weights]
    words_left = Fraction(budget) * sum(sizes)
    shares_left = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = [i for i, share in enumerate(shares) if share]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / shares[i]):
        targets[i] = min(
            words_left * shares[i] / shares_left, Fraction(max_epochs * sizes[i])
        )
        words_left -= targets[i]
        shares_left -= shares[i]
    return targets


def _corpus(docs: DataFrame, recipe: MixConfig) -> Corpus:
    return Corpus(docs, "source", *filter(None, [recipe.quality]))


def _add_sampling_keys(
    corpus: Corpus, recipe: MixConfig, carried: list[str]
) -> DataFrame:
    """Return the ``carried`` columns plus ``source``, ``size`` and ``key``, tokenizing once."""
    size = F.size("words").cast("long")
    if recipe.quality:
        quality = F.nanvl(corpus.column(recipe.quality).cast("double"), F.lit(0.0))
    else:
        quality = F.try_divide(F.size(F.array_distinct("words")), size)
    weight = F.least(F.greatest(quality, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY))
    row_hash = F.xxhash64(F.lit(recipe.seed), corpus.doc_id, corpus.text)
    cols = {
        "doc_id": corpus.doc_id,
        "source": F.col("source"),
        "draw": row_hash,
        "weight": weight,
    }
    row_key = F.struct(*(col.alias(name) for name, col in cols.items())).alias("ticket")
    words = F.regexp_extract_all(corpus.text, F.lit(WORD_PATTERN), 0)
    source = corpus.column("source").cast("string")
    tokenized_df = corpus.rows.withColumns({"words": words, "source": source})
    numbered_df = _add_row_numbers(
        stored(tokenized_df.select(*carried, "source", size.alias("size"), row_key))
    )
    random_bits = F.expr("IF(nth = 0, ticket.draw, xxhash64(ticket.draw, nth))")
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    return numbered_df.withColumn("key", -F.log(uniform) / F.col("ticket.weight"))


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``nth``, the zero-based row number among rows with the same ``ticket``."""
    duplicate_keys = stored(
        df.groupBy("ticket").count().filter(F.col("count") > 1).drop("count")
    )
    if duplicate_keys.isEmpty():
        return df.withColumn("nth", F.lit(0))
    duplicate_keys = broadcast_if_small(duplicate_keys)
    unique_df = df.join(duplicate_keys, "ticket", "left_anti").withColumn(
        "nth", F.lit(0)
    )
    # Order among duplicates is irrelevant, so salt with the partition id to spread out hot keys.
    duplicates_df = df.withColumn("origin", F.spark_partition_id()).join(
        duplicate_keys, "ticket"
    )
    numbered_df = number_rows(duplicates_df, ["ticket", "origin"])
    offsets_df = numbered_df.groupBy("ticket").agg(F.min("row_no").alias("first"))
    joined_df = join_skewed(numbered_df, offsets_df, ["ticket"], "inner")
    return unique_df.unionByName(
        joined_df.selectExpr(*df.columns, "row_no - first AS nth")
    )


def _add_copy_counts(keyed_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Find each source's cutoff key and add the number of ``copies`` of each row in the mix."""
    budgets_df = F.broadcast(_compute_source_budgets(keyed_df, recipe))
    same_source = F.col("source").eqNullSafe(F.col("name"))
    key_sizes_df = (
        keyed_df.join(budgets_df, same_source)
        .filter((F.col("remainder") > 0) & (F.col("size") > 0))
        .groupBy("source_no", "key")
        .agg(F.sum("size").alias("size"))
    )
    preceding_words = F.col("before") - F.col("source_start")
    cutoffs_df = stored(
        with_exclusive_prefix_sum(key_sizes_df, ["source_no", "key"], "size", "before")
        .join(budgets_df, "source_no")
        .filter(preceding_words + F.col("size") / 2 <= F.col("remainder"))
        .groupBy("source_no")
        .agg(F.max("key").alias("cutoff"))
    )
    extra_copy = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return (
        keyed_df.join(budgets_df, same_source, "left")
        .join(F.broadcast(cutoffs_df), "source_no", "left")
        .withColumn("copies", copies)
    )


def _compute_source_budgets(keyed_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one row per source. ``source_start`` is the word count of earlier sampled sources."""
    totals = (
        keyed_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES:,} sources")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    if isinstance(recipe.weights, Mapping):
        weights = [recipe.weights.get(name, 0) for name in names]
    else:
        weights = [weight for _, weight in zip(names, cycle(recipe.weights))]
    targets = compute_capped_targets(sizes, weights, recipe.budget, recipe.max_epochs)
    splits = [divmod(target, max(size, 1)) for target, size in zip(targets, sizes)]
    starts = accumulate(
        (size if rem else 0 for size, (_, rem) in zip(sizes, splits)), initial=0
    )
    rows = [
        (i, names[i], sizes[i], float(targets[i]), epochs, float(rem), start)
        for i, ((epochs, rem), start) in enumerate(zip(splits, starts))
    ]
    return create_local_df(
        keyed_df.sparkSession,
        rows,
        "source_no int, name string, source_size long, target double, "
        "epochs long, remainder double, source_start long",
    )

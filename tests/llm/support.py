"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.tables import create_local_df

DOCS_SCHEMA = "doc_id long, text string"
ITEMS_SCHEMA = "item_id long, text string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "Text key node size words count place score kept text_sha256 winner copies".split()
)
CONFLICTING_COLUMNS += ["name", "_c0", "a.b"]


def words(text: str | None, lower: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def random_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return null, blank, Unicode and very long texts with unique IDs, including int64 limits."""
    return [
        (-(2**63), None),
        (-5, ""),
        (-4, " \t\r\n\x0b\x0c"),
        (-3, "Élan ÉLAN   é \x00 \x1c\x85 İß 港口 🙂 ΟΔΟΣ It's <|endoftext|>"),
        (-2, "x" * 20_000),
        (2**63 - 1, random_text(-1, 300_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def corpus(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))

"""Expressions for tokenisation, class probabilities and sentiment scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName

TONES = ("negative", "positive", "neutral")


def words(text: ColumnOrName) -> Column:
    """Tokenise the text into maximal runs of ASCII letters, preserving case.

    Lowercase after tokenising: doing so first would turn some non-ASCII letters into ASCII ones.
    """
    return F.regexp_extract_all(text, F.lit("[A-Za-z]++"), 0)


def tone_columns(logits: Mapping[str, Column]) -> list[Column]:
    """Return the softmax probabilities ``p_<tone>`` and ``sentiment`` (positive minus negative)."""
    max_logit = F.greatest(*logits.values())
    exp_logits = {tone: F.exp(logits[tone] - max_logit) for tone in TONES}
    total = sum(exp_logits.values())
    return [
        *((exp_logits[tone] / total).alias(f"p_{tone}") for tone in TONES),
        (exp_logits["positive"] / total - exp_logits["negative"] / total).alias(
            "sentiment"
        ),
    ]

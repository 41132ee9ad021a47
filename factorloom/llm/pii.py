"""Detect and redact personally identifiable information (PII).

Regex patterns detect email and IP addresses, card and phone numbers. A skip-chain conditional
random field (CRF) adds entities that depend on wording and context: names, street addresses,
secrets, account numbers, and phone or card numbers in other formats. Mentions of the same word
share evidence across the document, so a name introduced once is also detected without context.

The tagger is fitted on a bounded sample, so it can be broadcast and tagging needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import Corpus, bounded_sample, map_texts, share
from factorloom.llm.mentions import ABSENT, FEATURE_LIMITS, LABELS, Mentions, Tokens
from factorloom.llm.pii_examples import inject_synthetic_pii
from factorloom.llm.pii_patterns import Span
from factorloom.llm.skip_chain import SkipChainCrf, TokenGraph

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
        ("confidence", pa.float64()),
    ]
)
_SPANS_DDL = "spans array<struct<kind:string,start:int,end:int,by_pattern:boolean,confidence:double>>"


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF, its feature hashes, and the cues that make plain words candidate mentions."""

    field: SkipChainCrf
    features: pd.Index
    signs: pd.Index


def fit_tagger(
    examples: Sequence[tuple[str, Iterable[Span]]], min_count: int = 3
) -> Tagger:
    """Fit the tagger on texts annotated with spans, whose kinds must be in ``LABELS``.

    Features need at least ``min_count`` occurrences. For context features, only occurrences on
    entities count.
    """

    def select_frequent(hashes: np.ndarray) -> np.ndarray:
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        return unique_hashes[(counts >= min_count) & (unique_hashes != ABSENT)]

    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    labels = tokens.labels(
        {text_idx: spans for text_idx, (_, spans) in enumerate(examples)}
    )
    is_unmatched = tokens.labels(tokens.patterns) == 0
    cues = pd.Index(
        select_frequent(
            tokens.signs()[:, tokens.is_plain & is_unmatched & (labels > 0)]
        )
    )
    mentions = Mentions(tokens, cues)
    labels = labels[mentions.places]
    feature_rows = zip(mentions.features, FEATURE_LIMITS, strict=True)
    selected = [
        select_frequent(row if negative_limit else row[labels > 0])
        for row, (negative_limit, _) in feature_rows
    ]
    features = pd.Index(np.concatenate(selected))
    limits = np.vstack([(0, 0), FEATURE_LIMITS.repeat([*map(len, selected)], axis=0)]).T
    crf = SkipChainCrf.fit(
        _build_token_graph(mentions, features), labels, limits, len(LABELS)
    )
    return Tagger(crf, features, cues)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 2500, passage_length: int = 120
) -> list[tuple[str, list[Span]]]:
    """Build examples for an unlabeled corpus by injecting synthetic PII into ``count`` passages.

    Passages have up to ``passage_length`` characters and are taken from pseudorandom offsets in
    texts of any length.
    """
    num_offsets = F.greatest(F.length("text") - passage_length + 1, F.lit(1))
    start = 1 + F.pmod(F.xxhash64("text"), num_offsets).cast("int")
    passages_df = (
        Corpus(docs)
        .texts()
        .select(F.substring("text", start, passage_length).alias("text"))
    )
    passages = [row.text for row in bounded_sample(passages_df, count).collect()]
    return [
        inject_synthetic_pii(passage, seed)
        for seed, passage in zip(range(count), cycle(passages or [""]))
    ]


def detect_pii(
    docs: DataFrame, tagger: Tagger, min_confidence: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row. Null or empty texts have no spans.

    Duplicate rows each get the same spans. A span has a ``kind``, a ``start`` and an exclusive
    ``end`` in code points, ``by_pattern`` and a ``confidence``. Spans are sorted by start, then by
    ``LABELS`` order. All regex spans are kept, even if they overlap; CRF spans never overlap
    regex spans.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> dict:
        return {
            "spans": pa.array(
                _detect_spans(texts, broadcast_tagger.value, min_confidence),
                pa.list_(_SPAN_TYPE),
            )
        }

    return map_texts(Corpus(docs).texts(), detect_batch, _SPANS_DDL)


def redact(docs: DataFrame, tagger: Tagger, min_confidence: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, replacing PII with placeholders like ``<email>``."""
    broadcast_tagger = share(docs.sparkSession, tagger)

    def redact_batch(texts: pa.Array) -> dict:
        spans_per_text = _detect_spans(texts, broadcast_tagger.value, min_confidence)
        return {
            "text": pa.array(
                map(_mask_spans, texts.to_pylist(), spans_per_text), pa.string()
            )
        }

    return map_texts(Corpus(docs).texts(), redact_batch, "text string")


def _build_token_graph(mentions: Mentions, features: pd.Index) -> TokenGraph:
    """Build the CRF input graph. Feature ids start at 1; 0 is reserved for unknown features."""
    feature_ids = (
        features.get_indexer(mentions.features.ravel()).reshape(mentions.features.shape)
        + 1
    )
    return TokenGraph(feature_ids, mentions.chain, mentions.skips)


def _detect_spans(
    texts: pa.Array, tagger: Tagger, min_confidence: float
) -> list[list[tuple]]:
    tokens = Tokens(texts)
    mentions = Mentions(tokens, tagger.signs)
    marginals = tagger.field.max_marginals(
        _build_token_graph(mentions, tagger.features)
    )
    confidence = marginals.max(axis=0)
    is_accepted = (confidence >= min_confidence) & (mentions.matched == 0)
    pattern_spans = (
        tokens.patterns.get(text_idx, ()) for text_idx in range(len(texts))
    )
    spans_per_text = [[(*span, True, 1.0) for span in spans] for spans in pattern_spans]
    for text_idx, span, mention_idx in mentions.spans(
        np.where(is_accepted, marginals.argmax(axis=0), 0)
    ):
        spans_per_text[text_idx].append(
            (*span, False, float(confidence[mention_idx].min()))
        )
    return [
        sorted(spans, key=lambda span: (span[1], LABELS.index(span[0])))
        for spans in spans_per_text
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

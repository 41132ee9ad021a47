"""All names, addresses, numbers and secrets in this module are synthetic test data."""

import itertools
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from factorloom.llm import pii
from factorloom.llm.pii_patterns import find_pattern_spans
from factorloom.llm.skip_chain import SkipChainCrf, TokenGraph
from tests.llm.pii_texts import ANNOTATED_TEXTS, spans_of
from tests.llm.support import corpus, edge_case_rows, random_text
from tests.support import rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- (é0٣",
    "b.c",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111",
    "1111 1111",
]
TEXT_FRAGMENTS += ["+1 (555) 010-0199", "4111 1111 1111 1111", "a@b.c", "10.0.0.1"]
FILLER = "and so the day went on. " * 500


def reference_pii_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
            )
            rejected = (
                (kind == "ip" and max(map(int, match[0].split("."))) > 255)
                or (kind == "card" and (luhn % 10 or not 14 <= len(digits) <= 19))
                or (kind == "phone" and not 10 <= len(digits) <= 15)
            )
            spans += [] if rejected else [(kind, *match.span())]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_patterns_avoid_catastrophic_backtracking():
    assert (
        find_pattern_spans(f"{'a' * 10**6} @ {'1' * 10**6}.1.1.1 +{'1 ' * 10**5}") == []
    )


@pytest.mark.parametrize(
    ("skips", "error"),
    [([(0, 3)], 1e-3), ([(0, 3), (1, 4)], 0.03)],
    ids=["tree", "loop"],
)
def test_message_passing_approximates_exact_marginals(skips, error):
    weights = np.random.default_rng(3).normal(0, 0.8, (3, 5 + 6)).astype(np.float32)
    chain, (sums, maxima) = [(0, 1), (1, 2), (3, 4)], np.zeros((2, 3, 5))
    for labels in itertools.product(range(3), repeat=5):
        edge_scores = [weights[labels[a], 5 + labels[b]] for a, b in chain]
        edge_scores += [weights[labels[a], 8 + labels[b]] for a, b in skips]
        potential = np.exp(weights[labels, range(5)].sum() + sum(edge_scores))
        sums[labels, range(5)] += potential
        maxima[labels, range(5)] = np.maximum(maxima[labels, range(5)], potential)
    graph = TokenGraph(np.arange(5)[None], np.array(chain).T, np.array(skips).T)
    assert SkipChainCrf(weights).marginals(graph) == approx(
        sums / sums.sum(axis=0), abs=error
    )
    assert SkipChainCrf(weights).max_marginals(graph) == approx(
        maxima / maxima.sum(axis=0), abs=4 * error
    )


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return pii.fit_tagger(
        pii.generate_synthetic_examples(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    )


MASKING_CASES = {
    "é🙂 write to ann.lee@mail.example.org, or 192.0.2.7": "é🙂 write to <email>, or <ip>",
    "pay 4111 1111 1111 1111, not 4111 1111 1111 1112": "pay <card>, not 4111 1111 1111 1112",
    "ring +1 (555) 010-0199 or just 010-0199 now": "ring <phone> or just <phone> now",
    "Dear Zoë Östberg, thank you. Östberg's order left Paris.": (
        "Dear <name>, thank you. <name>'s order left Paris."
    ),
    f"Okafor left. {FILLER}Then Dr. Okafor paid. {FILLER}We met Okafor": (
        f"<name> left. {FILLER}Then Dr. <name> paid. {FILLER}We met <name>"
    ),
    'token = "9f86d081884c7d659a2feaa0c55ad015" so send 9f86d081884c7d659a2feaa0c55ad015': (
        'token = "<secret>" so send <secret>'
    ),
    "Phone: 555-010-0142. We tried 555.010.0142 twice": "Phone: <phone>. We tried <phone> twice",
    "Dr. Okafor paid"
    + ", so we met Okafor" * 300: "Dr. <name> paid"
    + ", so we met <name>" * 300,
    "her SSN is 000-12-3456 now": "her SSN is <account> now",
    "John Smith lives at 12 Baker Street": "<name> lives at <address>",
    "Patient: Robert Miller": "Patient: <name>",
    "Regards,\nThandiwe Mbeki": "Regards,\n<name>",
    "password: swordfish\nso type swordfish": "password: <secret>\nso type <secret>",
    "AWS_SECRET_ACCESS_KEY=q7Lmade/Up0nlyForTheTest+Zx9": "AWS_SECRET_ACCESS_KEY=<secret>",
    'access_token = "9f86d081884c7d659a2feaa0c55ad015"': 'access_token = "<secret>"',
}
PII_FREE_TEXTS = [
    f"Okafor left. {FILLER}We met Okafor",
    "Licensed under the Apache License, Version 2.0. " * 200,
    "The Big Report Of 2021 lists commit 9f86d081884c7d659a2feaa0c55ad015 on page 12.",
    "Nobody knows the name. Everyone has a card. Call 3 friends.",
    "Hello World. Dear Sir, please contact Customer Support.",
]


def test_redacts_all_entity_mentions_and_preserves_clean_texts(spark, tagger):
    texts = [*MASKING_CASES, *PII_FREE_TEXTS]
    redacted = rows(pii.redact(corpus(spark, list(enumerate(texts))), tagger))
    assert [text.replace(FILLER, "…") for _, text in redacted] == [
        MASKING_CASES.get(text, text).replace(FILLER, "…") for text in texts
    ]


def test_precision_and_recall_on_non_templated_texts(tagger):
    texts, expected = zip(*map(spans_of, ANNOTATED_TEXTS))
    predicted = [
        {span[:3] for span in spans}
        for spans in pii._detect_spans(pa.array(texts), tagger, 0.5)
    ]
    true_positives = sum(len(pred & gold) for pred, gold in zip(predicted, expected))
    assert (
        true_positives / sum(map(len, predicted)) >= 0.85
        and true_positives / sum(map(len, expected)) >= 0.7
    )


def test_spans_are_independent_of_batching(tagger):
    texts = [
        *(spans_of(text)[0] for text in ANNOTATED_TEXTS),
        *MASKING_CASES,
        "Dear",
        "",
        "Okafor",
        "lives",
    ]
    unbatched = [pii._detect_spans(pa.array([text]), tagger, 0.0)[0] for text in texts]
    assert pii._detect_spans(pa.array(texts), tagger, 0.0) == unbatched


def test_synthetic_examples_sample_beyond_start_of_long_text(spark):
    long_text = random_text(1, 5000).translate(
        str.maketrans("0123456789", "abcdefghij")
    )
    ((text, _),) = pii.generate_synthetic_examples(
        corpus(spark, [(1, long_text)]), count=1
    )
    assert len(set(text.split()) & set(long_text.split()[100:])) > 10


def test_distant_mention_is_missed_without_skip_edges(spark, tagger):
    weights = tagger.field.weights.copy()
    weights[:, -len(weights) :] = 0
    docs = corpus(spark, [(1, "Dr. Okafor paid and we met Okafor")])
    assert rows(
        pii.redact(docs, replace(tagger, field=SkipChainCrf(weights))), "text"
    ) == [("Dr. <name> paid and we met Okafor",)]


def test_returns_spans_with_code_point_offsets_for_every_row(spark, tagger):
    long_text = edge_case_rows()[-1][1]
    overlapping = (None, "🙂 1.2.3.4@a.b")
    docs = [*edge_case_rows()[:-1], overlapping, overlapping, (1, f"{long_text} a@b.c")]
    actual = rows(pii.detect_pii(corpus(spark, docs), tagger))
    overlap_spans = [("email", 2, 13, True, 1), ("ip", 2, 9, True, 1)]
    trailing_spans = [("email", len(long_text) + 1, len(long_text) + 6, True, 1)]
    assert [spans for _, spans in actual] == [
        overlap_spans,
        overlap_spans,
        [],
        [],
        [],
        [],
        [],
        trailing_spans,
    ]


def test_tagger_can_be_fit_on_empty_corpus(spark):
    empty_df = corpus(spark, [])
    tagger = pii.fit_tagger(pii.generate_synthetic_examples(empty_df, 20))
    assert pii.detect_pii(empty_df, tagger).collect() == []

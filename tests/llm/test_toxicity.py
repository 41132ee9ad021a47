"""Tests for toxicity scoring and filtering. All toxic words used here are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from factorloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import CONFLICTING_COLUMNS, corpus, edge_case_rows, random_text
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grubble", "snarp", "ölfwit", "blerg", "zounk"]


def make_text(doc_id):
    """Generate text that is toxic for every fifth ID. A few clean texts contain one toxic word."""
    toxic_words = (
        Random(doc_id).choices(TOXIC_WORDS, k=2 + doc_id % 4)
        if doc_id % 5 == 0
        else ["blerg"] * (doc_id % 40 == 1)
    )
    return " ".join([random_text(doc_id, 60, 300), *toxic_words])


DOCS = [(doc_id, make_text(doc_id)) for doc_id in range(1000)]
EDGE_CASE_DOCS = [
    *edge_case_rows(),
    (None, "You “ÖLFWIT”, you Snarp!"),
    DOCS[5],
    (1000, f"{edge_case_rows()[-1][1]}{' snarp zounk' * 50}"),
]


@pytest.fixture(scope="module")
def model(spark, table):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity(
        corpus(spark, DOCS + EDGE_CASE_DOCS), table(LABELS_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def scored(spark, model):
    return rows(score_toxicity(corpus(spark, DOCS + EDGE_CASE_DOCS), model))


def test_classifies_held_out_texts_with_calibrated_scores(scored):
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert len(scored) == len(DOCS + EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [doc_id for doc_id in range(800, 1000) if scores[doc_id] >= 0.5] == list(
        range(800, 1000, 5)
    )
    assert np.mean([scores[doc_id] for doc_id in range(800, 1000)]) == approx(
        0.2, abs=0.02
    )
    assert scores[None] > 0.5 and scores[1000] > 0.5
    assert all(scores[doc_id] < 0.1 for doc_id, _ in edge_case_rows())


def reference_nearest_neighbors(docs, labels, emphasis):
    """Return each document's 15 nearest labeled neighbors using dense, full-vocabulary vectors."""
    counts = (
        pd.DataFrame([Counter(text.split()) for _, text in docs]).fillna(0).to_numpy()
    )
    has_term = counts[: len(labels)] > 0
    is_toxic = np.array(labels) == 1
    observed = np.array(
        [
            [group.sum(0), (~group).sum(0)]
            for group in (has_term[is_toxic], has_term[~is_toxic])
        ]
    )
    expected = (
        observed.sum(0, keepdims=True) * observed.sum(1, keepdims=True) / len(labels)
    )
    g_statistic = 2 * (
        observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
    ).sum((0, 1))
    idf = 1 + np.log((1 + len(docs)) / (1 + (counts > 0).sum(0)))
    vectors = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * idf
        * (1 + g_statistic) ** emphasis
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [
        [
            (i, is_toxic[i], approx(similarities[i]))
            for i in np.argsort(-similarities, kind="stable")[:15]
        ]
        for similarities in (vectors @ vectors[: len(labels)].T).round(9)
    ]


@pytest.mark.parametrize("emphasis", [0, 0.5])
def test_evidence_matches_brute_force_cosine_neighbors(spark, table, emphasis):
    docs = [
        (doc_id, f"{text} {random_text(doc_id, 9, 3000)} only{doc_id}")
        for doc_id, text in DOCS
    ]
    labels = [int(doc_id % 5 == 0) for doc_id in range(800)]
    settings = ToxicitySettings(emphasis=emphasis)
    model = fit_toxicity(
        corpus(spark, docs), table(LABELS_SCHEMA, enumerate(labels)), settings
    )
    actual = [
        evidence for *_, evidence in rows(score_toxicity(corpus(spark, docs), model))
    ]
    assert actual == reference_nearest_neighbors(docs, labels, emphasis)


def test_detects_toxicity_with_shared_vocabulary_and_bounded_sample(spark, table):
    def make_mixed_text(doc_id):
        rng = Random(doc_id)
        marker_rate = 0.3 if doc_id % 5 == 0 else 0.05
        words = random_text(-doc_id - 1, 60, 300).split()
        return " ".join(
            f"h{rng.randrange(40)}" if rng.random() < marker_rate else w for w in words
        )

    docs = corpus(spark, [(doc_id, make_mixed_text(doc_id)) for doc_id in range(3000)])
    labels = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(2000)]
    )
    model = fit_toxicity(
        docs, labels, ToxicitySettings(max_examples=1000, max_postings=50_000)
    )
    is_toxic = model.examples.toxic
    lengths = model.examples.counts.lengths
    assert is_toxic.sum() == 400 and 24_900 < lengths[~is_toxic].sum() <= 25_000
    scores = np.array(rows(score_toxicity(docs, model), "doc_id", "score"))[2000:, 1]
    assert (scores[::5] >= 0.5).mean() >= 0.9 and (scores >= 0.5).mean() <= 0.21
    assert scores.mean() == approx(0.2, abs=0.02)


def test_single_toxic_word_does_not_flag_long_text(spark, model):
    docs = corpus(
        spark,
        [
            (1, f"{random_text(1, 50_000)} snarp"),
            (2, f"{random_text(1, 50_000)} {' '.join(TOXIC_WORDS * 3)}"),
        ],
    )
    assert [score >= 0.5 for _, score, _ in rows(score_toxicity(docs, model))] == [
        False,
        True,
    ]


def test_drop_toxic_keeps_only_documents_below_threshold(spark, model, scored):
    filtered_df = drop_toxic(corpus(spark, DOCS + EDGE_CASE_DOCS), model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row[0] for row in filtered_df.collect()) == [
        doc_id for doc_id, score, _ in scored if score < 0.5
    ]
    assert drop_toxic(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("docs", [[], DOCS[:20]])
def test_model_without_labels_warns_and_flags_nothing(spark, table, docs):
    with pytest.warns(UserWarning, match="no toxic example"):
        model = fit_toxicity(corpus(spark, docs), table(LABELS_SCHEMA))
    actual = score_toxicity(corpus(spark, docs), model).collect()
    assert [row.score < 0.5 for row in actual] == [True] * len(docs)

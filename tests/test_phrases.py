"""Tests for the phrase (n-gram) scorer. All texts are synthetic."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from factorloom.functions.tone import TONES
from factorloom.operators import phrases
from factorloom.operators.phrases import PhraseScorerConfig, fit_phrase_scorer
from factorloom.sources.tables import write_and_reload
from tests.support import PAGES_SCHEMA, final_plan, rows

LABELLED_SCHEMA = "text string, tone_label string"
EXAMPLES = [
    *[("good not bad", "positive"), ("bad not good", "negative")] * 100,
    *[("Good.", "positive"), ("not good, not good", "negative"), ("", "positive")] * 10,
    (None, "negative"),
    ("good", "Negative"),
    ("bad", None),
]


def predict_probabilities(table, scorer, texts):
    scored_df = phrases.score_texts(
        table("no int, text string", enumerate(texts)), scorer, ["no"]
    )
    return np.array(rows(scored_df, "no", *(f"p_{tone}" for tone in TONES)))[:, 1:]


def reference_probabilities(texts):
    """Score texts with a softmax regression fitted by Newton's method on unhashed n-grams."""

    def count_ngrams(text):
        words = (text or "").lower().replace(".", "").replace(",", "").split()
        return Counter([*words, *pairwise(words)])

    labelled = [
        (text, TONES.index(label)) for text, label in EXAMPLES if label in TONES
    ]
    vocabulary = list({ngram for text, _ in labelled for ngram in count_ngrams(text)})

    def vectorize(texts):
        counts_and_norms = [
            (c, np.linalg.norm([*c.values()]) or 1) for c in map(count_ngrams, texts)
        ]
        return np.array(
            [
                [1, *(c[ngram] / norm for ngram in vocabulary)]
                for c, norm in counts_and_norms
            ]
        )

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    x = vectorize(text for text, _ in labelled)
    y = np.eye(3)[[label for _, label in labelled]]
    weights = np.zeros((x.shape[1], 3))
    for _ in range(20):
        p = softmax(x @ weights)
        hessian = sum(
            np.kron(np.outer(a, a), np.diag(b) - np.outer(b, b)) for a, b in zip(x, p)
        )
        gradient = (x.T @ (p - y) + 0.1 * weights).ravel()
        weights -= np.linalg.solve(
            hessian + 0.1 * np.eye(len(gradient)), gradient
        ).reshape(-1, 3)
    return softmax(vectorize(texts) @ weights)


@pytest.fixture(scope="module")
def scorer(table):
    return fit_phrase_scorer(table(LABELLED_SCHEMA, EXAMPLES))


def test_scorer_matches_regularised_optimum_and_captures_word_order(table, scorer):
    texts = [
        "good not bad",
        "bad not good",
        "good",
        "not good",
        "news is not bad",
        "",
        None,
    ]
    actual = predict_probabilities(table, scorer, texts)
    assert actual == approx(reference_probabilities(texts), abs=0.01)
    assert [TONES[i] for i in actual.argmax(axis=1)[:4]] == ["positive", "negative"] * 2


def test_reloaded_scorer_gives_same_scores_without_python_udfs(table, scorer, tmp_path):
    reloaded = write_and_reload(scorer, f"{tmp_path}/scorer.csv")
    texts = ["not good", "NOT -- Good!", "filler " * 600 + "bad not good " * 20_000]
    actual = predict_probabilities(table, reloaded, texts)
    assert actual.tolist() == predict_probabilities(table, scorer, texts).tolist()
    assert actual[0].tolist() == actual[1].tolist() and actual[2][0] > 0.9
    duplicates_df = table("no int, text string", [(1, "not good")] * 2).repartition(2)
    assert "Python" not in final_plan(
        scored_df := phrases.score_texts(duplicates_df, reloaded, ["no"])
    )
    assert rows(scored_df, "p_negative") == [(actual[0][0],)]
    pages = table(
        PAGES_SCHEMA,
        [(1, "u", "<p>good"), (2, "u", "<p>not good not bad"), (3, "u", None)],
    )
    truncated_page_scores = phrases.score_pages(pages, reloaded, max_tokens=2)
    assert rows(truncated_page_scores, "fetch_id", "p_negative") == [(2, actual[0][0])]


def test_model_is_independent_of_row_order_and_partitioning(table):
    input_dfs = table(LABELLED_SCHEMA, EXAMPLES).coalesce(1), table(
        LABELLED_SCHEMA, EXAMPLES[::-1]
    ).repartition(9)
    first, second = (
        rows(fit_phrase_scorer(df, PhraseScorerConfig(3, 64, passes=5)))
        for df in input_dfs
    )
    assert first == second and any(row[1] for row in first)


def test_probabilities_are_uniform_without_valid_labels(table):
    scorer = fit_phrase_scorer(table(LABELLED_SCHEMA, EXAMPLES[-2:]))
    assert predict_probabilities(table, scorer, ["good", None]) == approx(
        np.full((2, 3), 1 / 3)
    )

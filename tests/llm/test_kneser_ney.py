import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pytest import approx

from factorloom.llm.kneser_ney import LanguageModel, score_texts, train_language_model
from tests.llm.support import corpus, edge_case_rows, random_text, words
from tests.support import rows

START, END = "< start >", "< end >"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.discounts = order, {}
        self.following = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.uses = Counter(ngram[-1] for ngram in counts.elements())
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            estimates = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
            ]
            self.discounts[n] = [0, *estimates]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *words(text, lower=True), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.uses) + 1)
        backoff_prob = self.probability(ngram[1:])
        successors = self.following.get(ngram[:-1])
        if not successors:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = successors.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in successors.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            successors.values()
        )

    def row(self, doc_id, text):
        ngrams = self.grams(text)
        denominator = self.uses.total() + len(self.uses) + 1
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        baseline = sum(
            math.log10((self.uses[ngram[-1]] + 1) / denominator) for ngram in ngrams
        )
        n_in_vocab = sum(ngram[-1] in self.uses for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            n_in_vocab,
            baseline,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def random_markov_text(seed):
    """Generate text with heavy-tailed word frequencies, where a word often predicts the next."""
    rng, word_ids = Random(seed), [1]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            word_ids[-1] + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.5))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


TRAINING = [
    *((i, random_markov_text(i)) for i in [*range(300), 0]),
    (None, "w1"),
    *edge_case_rows()[:-1],
]
HELD_OUT = [(i, random_markov_text(i)) for i in range(300, 320)]


@pytest.mark.parametrize(
    ("order", "tuning"),
    [
        (1, {}),
        (3, {"shard_rows": 500}),
        (3, {"shard_rows": 500, "fan_out": 3}),
        (4, {}),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, order, tuning):
    model = train_language_model(
        corpus(spark, TRAINING), str(tmp_path), order, **tuning
    )
    assert LanguageModel.load(spark, str(tmp_path)) == model
    reference = ReferenceKneserNey([text for _, text in TRAINING], order)
    docs = sorted(
        [*edge_case_rows()[:-1], *TRAINING[:10], *HELD_OUT, HELD_OUT[-1]],
        key=lambda row: row[0],
    )
    actual = rows(score_texts(corpus(spark, docs), model))
    assert actual == [approx(reference.row(*row), rel=1e-9) for row in docs]
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.uses.total(),
        len(reference.uses),
    )
    if order > 1:
        assert sum(row[4] - row[3] for row in actual[-20:]) > 50


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey([text for _, text in TRAINING], 3)
    for context in [(START, START), ("w1", "w2"), ("unseen", "w1")]:
        vocabulary = [*reference.uses, "unseen"]
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == approx(1)


def test_long_text_is_counted_and_scored_without_truncation(spark, tmp_path):
    docs = corpus(spark, [(None, random_text(0, 600_000, 5))])
    model = train_language_model(docs, str(tmp_path))
    (row,) = score_texts(docs, model).collect()
    assert row[:3] == (None, 600_001, 600_001) and row.perplexity == approx(5, abs=0.01)


def test_empty_training_set_makes_all_tokens_out_of_vocabulary(spark, tmp_path):
    model = train_language_model(corpus(spark, []), str(tmp_path))
    assert rows(score_texts(corpus(spark, [(1, "two words")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert rows(score_texts(corpus(spark, []), model)) == []

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from factorloom.llm import near_dedup
from factorloom.llm.minhash import MinHash
from factorloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import rows
from tests.test_failures import simulate_executor_loss


def shingles(text, n):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def reference_near_dedup(docs, n):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in shingle_sets
    )


def apply_random_edits(text, seed, num_edits):
    rng, tokens = Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_components_match_all_pairs_reference(spark):
    base = random_text(1, 100)
    sliding_tokens = random_text(2, 500).split()
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 5) for seed in range(150)),
        *(
            apply_random_edits(apply_random_edits(base, group, 6), seed, 1)
            for group in range(20)
            for seed in range(2)
        ),
        *(" ".join(sliding_tokens[start : start + 100]) for start in range(0, 400, 10)),
        *(f"{random_text(3, 40)} {random_text(seed, 15)}" for seed in range(100, 160)),
        # The first pair has a Jaccard similarity of exactly 0.8; the second is one shingle short.
        *(
            random_text(4, 103),
            random_text(4, 83),
            random_text(5, 103),
            random_text(5, 82),
        ),
        *(
            "a b",
            "A\n\tB ",
            "a b c",
            "b a",
            "É x",
            "é x",
            "la " * 9,
            "la " * 5,
            "la " * 3,
            None,
        ),
    ]
    Random(0).shuffle(texts)
    docs = [*enumerate(texts), *edge_case_rows()]
    marked_df = mark_near_duplicates(
        corpus(spark, docs), MinHash(shingle_words=4), tile_nodes=16
    )
    simulate_executor_loss(spark)
    assert rows(marked_df) == reference_near_dedup(docs, 4)


def test_templated_page_pairs_are_pruned_before_verification(spark, monkeypatch):
    template = random_text(1, 177)
    texts = [f"{template} {random_text(seed, 23)}" for seed in range(100, 400)]
    # One more shared word, or a shorter suffix, brings a pair up to the similarity threshold.
    texts += [
        f"{template} {random_text(seed, 2)} {random_text(-seed - 999, 21)}"
        for seed in range(100, 110)
    ]
    texts += [f"{random_text(1, 150)} {random_text(2, count)}" for count in (9, 45, 49)]
    candidate_dfs, verify = [], near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup, "_confirmed", lambda *a: candidate_dfs.append(a[0]) or verify(*a)
    )
    docs = list(enumerate(texts))
    actual = rows(
        mark_near_duplicates(
            corpus(spark, docs), MinHash(shingle_words=4), tile_nodes=8
        )
    )
    assert (
        actual == reference_near_dedup(docs, 4)
        and sum(not row[3] for row in actual) == 12
    )
    assert candidate_dfs[1].count() < 100


DUPLICATE_DOCS = [
    *[
        (1, random_text(1, 90)),
        (1, random_text(1, 90)),
        (1, random_text(1, 91)),
        (None, random_text(1, 92)),
    ],
    *[
        (2, random_text(1, 93)),
        (2, random_text(2, 90)),
        (None, random_text(3, 90)),
        (None, random_text(3, 91)),
    ],
    *[(3, ""), (4, None)],
]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    deduped_rows = drop_near_duplicates(corpus(spark, DUPLICATE_DOCS)).collect()
    assert {row[2:] for row in deduped_rows} == {tuple(CONFLICTING_COLUMNS)}
    prefixes = [(doc_id, (text or "")[:50]) for doc_id, text, *_ in deduped_rows]
    expected = [
        (1, random_text(1, 90)[:50]),
        (2, random_text(2, 90)[:50]),
        (None, random_text(3, 90)[:50]),
    ]
    assert sorted(prefixes, key=repr) == sorted([*expected, (3, ""), (4, "")], key=repr)


def test_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = [
        (random_text(seed, 200), random_text(seed, n) or "other", n / 200)
        for seed in range(100)
        for n in (0, 80, 160)
    ]
    *texts, expected = map(pa.array, zip(*pairs))
    left, right = (
        np.array(minhash.sketch(t)["signature"].tolist()).view(np.uint64) for t in texts
    )
    assert left[0].nbytes * 8 == minhash.permutations * bits
    estimates = minhash.estimate(left, right).reshape(-1, 3)
    assert estimates.mean(axis=0) == approx(expected.tolist()[:3], abs=0.02)
    assert estimates[:, 2].min() > minhash.least_estimate > 0.5


def test_rejects_too_few_permutations_for_target_miss_rate():
    with pytest.raises(ValueError, match="too few permutations"):
        MinHash(threshold=0.05, permutations=64)

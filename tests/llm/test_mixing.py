from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from factorloom.llm.mixing import MixConfig, allot, compute_capped_targets, mix
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import final_plan, rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + ["B"] + ["a"] * 4 + ["é"] * 2 + [None] * 3
DOCS = [
    (i, random_text(i, 1 + i % 37, 50), SOURCES[i % len(SOURCES)]) for i in range(900)
]
DOCS += [(None, "no id", "a"), (900, None, "a"), (901, " ", "wordless"), DOCS[0]]


def redistribute_capped_targets(sizes, weights, max_epochs):
    """Cap targets at the epoch limit and redistribute the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(max_epochs * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            (
                max_epochs * size
                if i in capped
                else remaining * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            i for i, target in enumerate(targets) if target > max_epochs * sizes[i]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 10**4), st.integers(1, 9)), min_size=1),
    st.integers(1, 4),
)
def test_capped_targets_match_iterative_redistribution(sources, max_epochs):
    sizes, weights = zip(*sources)
    actual = [
        float(target)
        for target in compute_capped_targets(sizes, weights, 1.0, max_epochs)
    ]
    assert actual == approx(redistribute_capped_targets(sizes, weights, max_epochs))


def test_allocates_full_epochs_plus_sampled_remainder_per_source(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    config = MixConfig(weights=(5, 2, 1))
    names = ["B", "a", "hot", "wordless", "é", None]
    sizes = [
        sum(len(words(text)) for _, text, source in DOCS if source == name)
        for name in names
    ]
    allocation_df = allot(corpus(spark, DOCS, SCHEMA), config)
    allocations = allocation_df.collect()
    assert len(allocations) == len(DOCS)
    for name, size, target in zip(
        names, sizes, redistribute_capped_targets(sizes, [5, 2, 1] * 2, 3)
    ):
        source_rows = [row for row in allocations if row.source == name]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (size, approx(target))
        ] * len(source_rows)
        assert sum(row.taken for row in source_rows) == approx(target, abs=37 / 2)
        assert all(
            abs(row.copies - target / size) < 1 for row in source_rows if row.size
        )
    assert rows(allot(corpus(spark, DOCS[::-1], SCHEMA).coalesce(1), config)) == rows(
        allocation_df
    )

    mixed_df = mix(corpus(spark, DOCS, SCHEMA), config)
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row[0] for row in mixed_df.collect()) == expected
    assert "SortMergeJoin" not in final_plan(mixed_df)


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "'s' AS source",
        "array(1D, 3D, NULL, double('NaN'), -1D, 0D)[id % 6] AS rating",
    )
    config = MixConfig({"s": 1}, budget=0.03, quality="rating", seed=1)
    counts_df = mix(docs, config).groupBy("rating").count()
    (_, n_low_quality), (_, n_high_quality) = rows(counts_df)
    assert n_low_quality + n_high_quality == 900
    # With exponential keys, the unsampled fraction at weight 3 is the cube of that at weight 1.
    assert 1 - n_high_quality / 5000 == approx(
        (1 - n_low_quality / 5000) ** 3, abs=0.03
    )


def test_counts_words_in_edge_cases_and_excludes_unlisted_sources(spark):
    docs = [*((*row, "in") for row in edge_case_rows()), (0, "left out", "out")]
    actual = rows(
        allot(corpus(spark, docs, SCHEMA), MixConfig({"in": 1}, max_epochs=1)),
        "doc_id",
        "taken",
    )
    assert actual == sorted(
        (doc_id, len(words(text)) * (source == "in")) for doc_id, text, source in docs
    )


@pytest.mark.parametrize("operator", [allot, mix])
def test_empty_input(spark, operator):
    assert operator(corpus(spark, [], SCHEMA), MixConfig(weights=(1,))).collect() == []


def test_sample_matches_sort_by_key_with_duplicate_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [
        *DOCS,
        *[(7, "three equal words", "copies")] * 1000,
        *[(None, "no id", "a")] * 50,
    ]
    config = MixConfig({"copies": 2, "hot": 3, "a": 1, None: 1})
    allocations = allot(corpus(spark, docs, SCHEMA), config).collect()
    assert len({row.key for row in allocations if row.size}) == sum(
        bool(words(doc[1])) for doc in docs
    )
    for source in config.weights:
        source_rows = [row for row in allocations if row.source == source and row.size]
        epochs, remaining = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in sorted(source_rows, key=lambda row: row.key):
            assert row.copies == epochs + (row.size / 2 <= remaining)
            remaining -= row.size
    duplicates = [row for row in allocations if row.source == "copies"]
    assert sum(row.taken for row in duplicates) == approx(duplicates[0].target, abs=1.5)
    expected = Counter(
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    )
    mixed_rows = mix(corpus(spark, docs, SCHEMA), config).collect()
    assert Counter((row[0], row[2]) for row in mixed_rows) == expected

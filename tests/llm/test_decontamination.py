from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from factorloom.llm.wu_manber import PADDING, build_matchers
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    ITEMS_SCHEMA,
    corpus,
    edge_case_rows,
    random_text,
    terms,
)
from tests.support import final_plan

QUESTION = random_text(1, 30)
BENCHMARK = [
    (1, QUESTION),
    (1, "a second text under the same id"),
    (2, f"{random_text(2, 5)}, {QUESTION.upper()}"),
    *[(10, "Élan, é!")] * 2,
    (3, "x" * 20_000),
    (4, "w1"),
    (5, None),
    (6, "?! --"),
    (None, "it's"),
    (7, "la " * 12),
    *((100 + i, random_text(i, 2 + i % 13, 3)) for i in range(40)),
]
DOCS = [
    *edge_case_rows(),
    *[(1, f"Before.{QUESTION.replace(' ', ' -- ')}; after")] * 2,
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, f"x{' '.join(QUESTION.split()[:10])} {' '.join(QUESTION.split()[20:])}x"),
    (None, "A SECOND text_under the same id"),
    (5, "la " * 5000),
    *((100 + i, random_text(1000 + i, 40, 3)) for i in range(40)),
]


def reference_contamination(docs, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    widths = {len(ngram) for ngram in ngram_index}
    results = Counter()
    first_tokens = {ngram[0] for ngram in ngram_index}
    for doc_id, text in docs:
        tokens, hits, item_ids = terms(text), set(), set()
        for start in (pos for pos, token in enumerate(tokens) if token in first_tokens):
            for ngram in {
                tuple(tokens[start : start + width]) for width in widths
            } & ngram_index.keys():
                hits.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram]
        results[
            doc_id, len(tokens), len(hits), tuple(sorted(hits)), frozenset(item_ids)
        ] += 1
    return results


def normalize_results(df):
    results = Counter()
    for doc_id, n_words, n_hits, spans, item_ids in df.collect():
        assert all(prev.end < curr.start for prev, curr in zip(spans, spans[1:]))
        assert len(set(item_ids)) == len(item_ids)
        hits = tuple(pos for span in spans for pos in range(*span))
        results[doc_id, n_words, n_hits, hits, frozenset(item_ids)] += 1
    return results


@given(
    st.lists(st.text("ab", min_size=1, max_size=80), min_size=1, max_size=8),
    st.lists(st.integers(0, 7) | st.text("abc", max_size=300), max_size=30),
)
def test_matchers_find_each_pattern_occurrence_exactly_once(patterns, fragments):
    text = "".join(
        p if isinstance(p, str) else patterns[p % len(patterns)] for p in fragments
    )
    lengths = np.array([len(pattern) for pattern in patterns])
    pattern_bytes, text_bytes = (
        np.frombuffer(f"{value}{'a' * PADDING}".encode(), np.uint8)
        for value in ("".join(patterns), text)
    )
    matches = []
    for matcher, pattern_ids in build_matchers(
        pattern_bytes, np.cumsum(lengths) - lengths, lengths
    ):
        positions, local_ids = matcher.find(text_bytes)
        matches += zip(positions.tolist(), pattern_ids[local_ids].tolist())
    assert sorted(matches) == [
        (pos, pattern_id)
        for pos in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]


@pytest.mark.parametrize("window, part_bytes", [(10, 2**22), (4, 1000)])
def test_contamination_matches_brute_force_reference(spark, window, part_bytes):
    index = index_benchmark(corpus(spark, BENCHMARK, ITEMS_SCHEMA), window, part_bytes)
    assert normalize_results(
        find_contamination(corpus(spark, DOCS), index)
    ) == reference_contamination(DOCS, BENCHMARK, window)


def test_filter_preserves_clean_rows_and_detection_avoids_shuffle(spark, table):
    index = index_benchmark(table("item_id string, text string", [("q", "one two")]))
    docs = [(1, "One, two."), (2, "one two three four five"), (3, "two one"), (4, None)]
    clean_dfs = [
        drop_contaminated(corpus(spark, docs), index, threshold)
        for threshold in (0, 0.4)
    ]
    assert [sorted(row[0] for row in df.collect()) for df in clean_dfs] == [
        [3, 4],
        [2, 3, 4],
    ]
    assert clean_dfs[0].columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    result = find_contamination(table("doc_id long, text string", docs), index)
    assert [row.item_ids for row in result.collect()] == [["q"], ["q"], [], []]
    assert "Exchange" not in final_plan(result)


def test_shared_passage_reports_all_matching_items_per_document(spark):
    items = spark.range(3000).selectExpr("id AS item_id", f"'{QUESTION}' AS text")
    docs = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", f"'{QUESTION}' AS text")
    result = find_contamination(docs, index_benchmark(items)).selectExpr(
        "doc_id", "size(item_ids)"
    )
    assert sorted(result.collect()) == [(doc_id, 3000) for doc_id in range(100)]


def test_empty_inputs(spark):
    empty_index = index_benchmark(corpus(spark, [], ITEMS_SCHEMA))
    assert find_contamination(corpus(spark, [(1, "a b")]), empty_index).collect() == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(corpus(spark, []), empty_index).collect() == []
    assert drop_contaminated(corpus(spark, []), empty_index).collect() == []

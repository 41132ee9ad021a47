import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm import lexical_search
from factorloom.llm.lexical_search import Bm25Params, TilingConfig, search_documents
from tests.llm.support import ITEMS_SCHEMA, corpus, edge_case_rows, random_text, terms

DOCS = [
    *edge_case_rows(),
    *((i, random_text(i, 1 + i % 40, 60)) for i in range(200)),
    *((1000 - i, "Tied: w1 w2, W2") for i in range(30)),
    *[(None, "tied w1 w2 w2"), (971, "tied w1 w2 w2"), (None, "only_here")],
]
QUERIES = [
    *((i, random_text(500 + i, 1 + i, 80)) for i in range(9)),
    *[(20, "TIED tied w2")] * 2,
    (21, "élan ÉLAN 港口"),
    (22, None),
    (23, "absent"),
    (None, "here"),
]


def reference_bm25_search(docs, queries, top_k, k1=20, b=50):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    total = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(t for _, tf in term_freqs for t in tf)
    length_norms = [
        k1 * (100 - b + b * tf.total() * len(term_freqs) // total)
        for _, tf in term_freqs
    ]
    results = Counter()
    for item_id, text in set(queries):
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms(text)
        }
        scores = [
            (
                sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + norm))
                    for t, w in idf.items()
                    if tf[t]
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        scores.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1]))
        results.update(
            (item_id, rank, doc_id, s)
            for rank, (s, doc_id) in enumerate(scores[:top_k], 1)
            if s > 0
        )
    return results


@pytest.mark.parametrize(
    "top, bm25, tiling",
    [
        (50, Bm25Params(), TilingConfig()),
        (5, Bm25Params(12, 100), TilingConfig(2, 3, 7, part_bytes=1200)),
    ],
)
def test_rankings_match_brute_force_bm25(spark, top, bm25, tiling):
    result = search_documents(
        corpus(spark, DOCS), corpus(spark, QUERIES, ITEMS_SCHEMA), top, bm25, tiling
    )
    assert Counter(map(tuple, result.collect())) == reference_bm25_search(
        DOCS, QUERIES, top, bm25.k1, bm25.b
    )


def test_score_is_exact_beyond_float64_precision():
    words = [f"w{i}" for i in range(400_001)]
    text = pa.array([" ".join(words)])
    num_docs = 10**17
    stats = lexical_search._CorpusStats(num_docs, 10**23, np.ones(len(words), np.int64))
    scorer = lexical_search._TileScorer(
        text, pa.array(words), stats, Bm25Params(1), TilingConfig(terms=10**9)
    )
    idf = math.floor(1000 * math.log((2 * num_docs + 2) / 3))
    expected = len(words) * idf * (10**9 // (1000 + 50 + 20))
    assert expected > 2**53 and [s.tolist() for _, s in scorer.scores(text)] == [
        [[expected]]
    ]


@pytest.mark.parametrize(
    "docs, queries", [([], QUERIES), (DOCS[:3], [(1, "")]), (DOCS[:9], [])]
)
def test_input_without_terms_returns_no_results(spark, docs, queries):
    result = search_documents(corpus(spark, docs), corpus(spark, queries, ITEMS_SCHEMA))
    assert result.collect() == []
    assert dict(result.dtypes) == dict(
        item_id="bigint", rank="int", doc_id="bigint", score="bigint"
    )

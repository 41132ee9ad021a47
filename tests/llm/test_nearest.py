from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from factorloom.llm import nearest
from factorloom.llm.nearest import build_index, search
from factorloom.llm.routing import balanced_partition
from tests.llm.support import corpus
from tests.support import INF, NAN, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_knn(vectors, query_ids, k=10):
    ids = np.array([i for i, _ in vectors])
    matrix = np.array([v for _, v in vectors], float)
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id][0], axis=1)
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, ids[i], distances[i])
            for rank, i in enumerate(top_k, start=1)
        ]
    return results


def recall(actual, expected):
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    return len(hits) / len(expected)


def clustered_vectors(count, dimensions=16):
    rng = np.random.default_rng(5)
    centroids = 4 * rng.normal(size=(40, dimensions))
    return centroids[rng.integers(40, size=count)] + rng.normal(
        size=(count, dimensions)
    )


def test_clustered_data_has_high_recall_with_few_probes_at_any_block_size(spark):
    points = clustered_vectors(4000)
    points[1::3] = points[1]
    vectors = list(enumerate(points.tolist()))
    df = corpus(spark, vectors, VECTORS_SCHEMA)
    index = build_index(df, recall=0.98, sample_rows=1500)
    (routers,), (probes,) = index.routers, index.probes
    assert index.rows.count() == 4000 and probes <= len(routers.first().bias) / 3
    actual = rows(search(index, df.filter("vec_id % 20 = 0")))
    expected = reference_knn(vectors, range(0, 4000, 20))
    assert (
        len(actual) == len(expected)
        and recall(actual, expected) >= 0.95
        and index.recall >= 0.98
    )
    assert [row[3] for row in actual] == approx(
        [np.linalg.norm(points[q] - points[v]) for q, _, v, _ in actual]
    )
    assert [row[2] for row in actual if row[0] == 40] == list(range(1, 30, 3))
    assert (
        rows(search(index, df.filter("vec_id % 20 = 0"), block_numbers=16 * 50))
        == actual
    )
    assert (
        search(replace(index, k=200, probes=(1,)), df.filter("vec_id < 9")).count()
        == 9 * 200
    )


def test_splits_large_partitions_and_searches_each_dimensionality(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_BROADCAST_NUMBERS", 100)
    groups = [
        list(enumerate(clustered_vectors(count, dimensions).tolist(), start=first_id))
        for first_id, count, dimensions in [(0, 2000, 8), (2000, 200, 5), (3000, 3, 2)]
    ]
    df = corpus(spark, sum(groups, []), VECTORS_SCHEMA)
    queries = df.filter("vec_id % 20 = 0")
    expected = [
        row
        for group in groups
        for row in reference_knn(group, [i for i, _ in group[::20]])
    ]
    index = build_index(df, sample_rows=400, fan_out=5, leaf_rows=250)
    assert len(index.routers) == 2 and index.rows.select("part").distinct().count() > 20
    actual = rows(search(index, queries))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.93
    exact = rows(search(build_index(df, recall=1), queries, block_numbers=2000))
    assert exact == [approx(row) for row in expected]


def test_small_table_uses_exact_search_and_skips_invalid_rows(spark):
    large_value = 1e9
    offsets = [(0, 0), (3, 1), (2, -1), (5, 0), (5, 0), (100, 1e-4)]
    valid = [(vec_id, [large_value, offset]) for vec_id, offset in offsets]
    invalid = [
        (6, None),
        (7, []),
        (200, [0, -0.0]),
        (8, [1, None]),
        (9, [NAN, 1]),
        (10, [INF, 1]),
    ]
    df = corpus(
        spark, [*valid, *invalid, (None, [1, 1]), (11, [1, 2, 3])], VECTORS_SCHEMA
    )
    actual = rows(search(build_index(df), df.filter("vec_id % 5 = 0")))
    assert actual == reference_knn(valid, [0, 5, 100])


@pytest.mark.parametrize("vectors", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    df = corpus(spark, vectors, VECTORS_SCHEMA)
    result = search(build_index(df), df)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )


def test_partitions_are_balanced_and_colocate_neighbours():
    points = clustered_vectors(1200)
    neighbours = np.argsort(((points[:, None] - points) ** 2).sum(axis=2), axis=1)[
        :, 1:11
    ]
    partition_ids = balanced_partition(points, neighbours, 6)
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 220
    )
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9

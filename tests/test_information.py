import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from factorloom.functions import neighbours
from factorloom.functions.neighbours import (
    count_marginal_neighbours,
    count_within_radius,
    compute_knn_radius,
)
from factorloom.operators import information
from factorloom.operators.information import (
    harmonic_number,
    mutual_information,
    top_factors,
)
from factorloom.operators.neighbour_counts import _iter_series_points, neighbour_counts
from factorloom.workspace import materialize_to_parquet
from tests import brute_force
from tests.support import NAN, rows


def jittered_grid_points(seed, n_points, x_levels, y_levels, noise):
    """Generate points on a coarse grid, with many ties on one or both axes, then add jitter."""
    rng = np.random.default_rng(seed)
    grid = np.stack(
        [rng.binomial(levels, 0.3, n_points) for levels in (x_levels, y_levels)]
    )
    return (grid << 36) + rng.integers(0, noise + 1, (2, n_points))


LEVELS = st.sampled_from([0, 1, 5, 60, 10**6])


@given(
    st.integers(0, 99),
    st.integers(6, 500),
    LEVELS,
    LEVELS,
    st.sampled_from([0, 3, 999]),
    st.integers(1, 5),
)
def test_neighbour_search_matches_brute_force(
    seed, n_points, x_levels, y_levels, noise, k
):
    points = jittered_grid_points(seed, n_points, x_levels, y_levels, noise)
    radius, counts = brute_force.neighbour_counts(points, k)
    assert (compute_knn_radius(points, k) == radius).all()
    for axis, expected in zip(points, counts):
        assert sorted(count_within_radius(axis, radius)) == sorted(expected)


@given(
    st.integers(6, 300), LEVELS, LEVELS, st.sampled_from([0, 3, 999]), st.integers(1, 5)
)
def test_tiled_search_matches_brute_force(n_points, x_levels, y_levels, noise, k):
    points = jittered_grid_points(n_points, n_points, x_levels, y_levels, noise)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours, "_TILE_POINTS", n_points // 6)
        actual = np.concatenate(list(count_marginal_neighbours(*points, k)))
    assert sorted(actual) == sorted(brute_force.neighbour_counts(points, k)[1].ravel())


def test_tiled_search_has_bounded_memory_per_point(monkeypatch):
    def measure_peak_memory(n_points):
        points = jittered_grid_points(0, n_points, 10**6, 10**6, 999)
        tracemalloc.start()
        try:
            assert sum(map(len, count_marginal_neighbours(*points, 3))) == 2 * n_points
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(neighbours, "_TILE_POINTS", 2**12)
    assert measure_peak_memory(2**17) - measure_peak_memory(2**15) < 32 * (
        2**17 - 2**15
    )


@pytest.mark.parametrize("cell_points", [3, 40, 10_000])
def test_neighbour_counts_across_cells_match_brute_force(table, cell_points):
    grid_params = [
        (10**6, 10**6, 999),
        (3, 10**6, 999),
        (10**6, 1, 999),
        (2, 2, 999),
        (30, 30, 0),
    ]
    point_sets = [
        jittered_grid_points(series, 500, *params)
        for series, params in enumerate(grid_params)
    ]
    blocks = [
        (series, x.tobytes(), y.tobytes())
        for series, points in enumerate(point_sets)
        for x, y in np.split(points, [1, 200], axis=1)
    ]
    series_sizes = dict.fromkeys(range(len(point_sets)), 500)
    counts_df = neighbour_counts(
        table("series int, x binary, y binary", blocks), series_sizes, 3, cell_points
    )
    actual = {
        (s, n_neighbours): n
        for s, n_neighbours, n in counts_df.groupBy("series", "closer")
        .sum("times")
        .collect()
    }
    assert actual == Counter(
        (series, n_neighbours)
        for series, points in enumerate(point_sets)
        for n_neighbours in brute_force.neighbour_counts(points, 3)[1].ravel().tolist()
    )


@pytest.mark.parametrize(
    ("series", "block_points"), [(1, 2**13), (1, 2**21), (128, 2**13)]
)
def test_series_points_are_yielded_exactly_once_in_bounded_chunks(series, block_points):
    n_points = 2**23
    x = np.arange(n_points)
    blocks = pa.table(
        {
            "series": np.arange(n_points // block_points) % series,
            "x": [block.tobytes() for block in x.reshape(-1, block_points)],
            "y": [block.tobytes() for block in -x.reshape(-1, block_points)],
        }
    )
    seen_counts = np.zeros(n_points, np.int8)
    for series_id, xy in _iter_series_points(iter(blocks.to_batches(100))):
        assert 2**15 <= xy.shape[1] < 2**18
        assert (xy[0] // block_points % series == series_id).all() and (
            xy[1] == -xy[0]
        ).all()
        seen_counts[xy[0]] += 1
    assert (seen_counts == 1).all()


def test_large_payloads_are_written_in_small_row_groups(spark):
    def generate_payloads(_):
        rng = np.random.default_rng(0)
        return (pa.record_batch({"payload": [rng.bytes(2**21)]}) for _ in range(12))

    payloads_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        generate_payloads, "payload binary"
    )
    (path,) = materialize_to_parquet(payloads_df, large_rows=True).inputFiles()
    row_group_sizes = [
        group["num_rows"] for group in pq.read_metadata(path).to_dict()["row_groups"]
    ]
    assert sum(row_group_sizes) == 12 and max(row_group_sizes) <= 4


def test_harmonic_numbers():
    expected = np.concatenate([[0], np.cumsum(1 / np.arange(1, 2000))])
    assert harmonic_number(np.arange(2000)) == approx(expected, abs=1e-12)


@pytest.fixture(scope="module")
def columns():
    rng, n = np.random.default_rng(7), 900
    y = rng.normal(size=n)
    return {
        "stock_exret": y,
        "linear": 1000 + 50 * (y + 0.5 * rng.normal(size=n)),
        "curved": y**2 + rng.normal(size=n),
        "noise": rng.normal(size=n),
        "holes": np.where(rng.random(n) < 0.4, NAN, np.round(y)),
        "constant": np.full(n, 0.1),
        "empty": np.full(n, NAN),
    }


@pytest.fixture(scope="module")
def panel(table, columns):
    records = [(i, i // 449, *row) for i, row in enumerate(zip(*columns.values()))]
    missing_target_records = [(-1, 0, NAN, *[9.0] * 6), (-2, 0, None, *[9.0] * 6)]
    schema = "line_id long, year int, " + ", ".join(
        f"{name} double" for name in columns
    )
    return table(schema, records + missing_target_records)


FACTORS = ["linear", "curved", "noise", "holes", "constant", "empty"]


def test_mutual_information_matches_brute_force(panel, columns):
    scores = mutual_information(panel, FACTORS)
    for factor, n_rows, mi in scores.collect():
        expected = brute_force.mutual_information(
            columns[factor], columns["stock_exret"]
        )
        # Random jitter only affects the estimate when there are tied values.
        assert (n_rows, mi) == (
            900,
            approx(expected, abs=0.01 if factor == "holes" else 1e-7),
        )
    assert rows(scores.filter("factor IN ('constant', 'empty')"), "mi") == [(0,), (0,)]
    assert rows(top_factors(scores, 2), "rank_no", "factor") == [
        (1, "linear"),
        (2, "holes"),
    ]


def test_scores_are_independent_of_partitioning(panel, monkeypatch):
    expected = rows(mutual_information(panel.coalesce(1), FACTORS))
    assert rows(mutual_information(panel.repartition(5), FACTORS[::-1])) == expected
    monkeypatch.setattr(information, "MAX_CELLS", 40)
    assert rows(mutual_information(panel, FACTORS, task_points=100)) == expected


def test_groups_are_scored_independently(panel, columns):
    scores = rows(
        mutual_information(panel, ["curved"], by="year"), "year", "n_rows", "mi"
    )
    second_year_mi = brute_force.mutual_information(
        *(columns[c][449:898] for c in ("curved", "stock_exret"))
    )
    assert scores[1:] == [(1, 449, approx(second_year_mi, abs=1e-7)), (2, 2, 0)]


def test_constant_target_or_empty_input_scores_zero(table):
    df = table(
        "line_id long, x double, stock_exret double", [(i, i, 0.1) for i in range(9)]
    )
    assert rows(mutual_information(df, ["x"])) == [("x", 9, 0)]
    assert rows(mutual_information(df.limit(0), ["x"])) == [("x", 0, 0)]
    assert rows(mutual_information(df, [])) == []


def test_oversized_series_is_split_into_cells_below_task_limit(panel, monkeypatch):
    requested_cell_sizes = []

    def spy_neighbour_counts(blocks, sizes, k, cell_points):
        requested_cell_sizes.append(cell_points)
        return neighbour_counts(blocks, sizes, k, cell_points)

    monkeypatch.setattr(information, "neighbour_counts", spy_neighbour_counts)
    monkeypatch.setattr(information, "_CELL_POINTS", 100)
    actual = rows(mutual_information(panel, ["curved"], task_points=800))
    assert (requested_cell_sizes, actual) == (
        [100],
        rows(mutual_information(panel, ["curved"])),
    )

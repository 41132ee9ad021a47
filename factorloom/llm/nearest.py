"""Approximate nearest neighbour search using learned partitions, with exact Euclidean reranking.

Vectors of each dimension are searched separately. A router is fitted on a bounded sample and
assigns every row to its most probable partition. A partition that is still large gets its own
router, so the partitions form a tree whose leaf count grows with the table. At each level, a query
probes several of its most probable partitions. The probe count is calibrated: a sample of rows is
searched by brute force, and the index uses the fewest probes that reach the target recall.

Neither side is broadcast. A partition's rows and queries are both split into blocks, and each pair
of blocks is one group, so even a heavily skewed partition is processed as many small tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import iter_group_indices
from factorloom.llm import ragged
from factorloom.llm.corpus import (
    bounded_sample,
    map_batches,
    select_exact_columns,
    share,
    stored,
)
from factorloom.llm.routing import Router
from factorloom.operators.keys import broadcast_if_small, top_per_key

BLOCK_NUMBERS = 2**20

_BROADCAST_NUMBERS = 2**23
_SAMPLE_PER_PARTITION = 16
_GRAPH_DEGREE = 10
_DISTANCES_AT_ONCE = 2**21
_PAIRS = "query_id long, vec_id long, score double, part string"
_ROUTERS = (
    "part string, centre array<double>, weights array<double>, bias array<double>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A hierarchically partitioned vector index.

    ``rows`` holds every valid row with its ``part``: the vector's dimension followed by its path in
    the tree, as in ``64/3/17``. Each level has a table of ``routers`` and a number of ``probes``,
    which together achieved the measured ``recall``.
    """

    rows: DataFrame
    routers: tuple[DataFrame, ...]
    k: int
    probes: tuple[int, ...]
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    sample_rows: int = 8192,
    trial_queries: int = 256,
    fan_out: int = 512,
    leaf_rows: int = 16_384,
) -> VectorIndex:
    """Index a table of ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    A router is fitted on at most ``sample_rows`` rows and creates at most ``fan_out`` partitions. A
    partition with over ``leaf_rows`` distinct vectors is split again. Recall is measured for at
    most ``trial_queries`` queries against all rows. A ``recall`` of 1 selects exact search: nothing
    is partitioned, and every query is compared with every row of the same dimension.

    Rows are excluded if their id is null, or their vector is null, zero, or contains a null or
    non-finite value.
    """
    rows, levels = _filter_valid_vectors(vectors), []
    if recall >= 1:
        return VectorIndex(rows, (), k, (), 1.0)
    while True:
        frontier_df = rows.filter(_partition_depth() == len(levels))
        routers = _fit_routers(
            frontier_df, leaf_rows if levels else 0, sample_rows, fan_out
        )
        if routers is None:
            break
        rows = stored(_route_to_children(rows, routers, probes=1))
        levels.append(_add_child_sizes(routers, rows, len(levels) + 1))
    probe_ranks = _compute_true_neighbour_probe_ranks(rows, levels, trial_queries, k)
    recalled = np.ones(len(probe_ranks), bool)
    probes = []
    for level, ranks in enumerate(probe_ranks.T, start=1):
        min_hits = recall ** (level / len(levels)) * len(probe_ranks)
        probes.append(
            int(np.searchsorted(np.cumsum(np.bincount(ranks[recalled])), min_hits)) + 1
        )
        recalled &= ranks < probes[-1]
    miss_rate = np.count_nonzero(~recalled) / max(len(probe_ranks), 1)
    return VectorIndex(rows, tuple(levels), k, tuple(probes), 1 - miss_rate)


def search(
    index: VectorIndex, queries: DataFrame, block_numbers: int = BLOCK_NUMBERS
) -> DataFrame:
    """Return the nearest rows found: ``query_id``, ``rank``, ``vec_id`` and ``score`` (distance).

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Indexed rows
    with duplicate ids are separate candidates. Queries with duplicate ids are deduplicated to the
    lexicographically smallest vector; invalid queries return no rows. A query probes additional
    partitions while it has too few candidates. A block holds about ``block_numbers`` vector
    components.
    """
    deduped_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    routed_df = _assign_root_partition(deduped_df)
    k = index.k
    for routers, probes in zip(index.routers, index.probes, strict=True):
        routed_df = _route_to_children(routed_df, routers, probes, least_rows=k + 1)

    num_blocks = F.ceil(F.sum(F.size("vector")) / block_numbers)
    row_blocks = index.rows.groupBy("part").agg(num_blocks.alias("row_blocks"))
    query_blocks = routed_df.groupBy("part").agg(num_blocks.alias("query_blocks"))
    block_counts = broadcast_if_small(stored(row_blocks.join(query_blocks, "part")))

    def group_by_tile(df: DataFrame, side: str, other: str) -> DataFrame:
        tiled_df = df.join(block_counts, "part").select(
            "part",
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{side}_blocks")).alias(
                f"{side}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(
                f"{other}_block"
            ),
        )
        return tiled_df.groupBy("part", "row_block", "query_block")

    tiles = group_by_tile(routed_df, "query", "row").cogroup(
        group_by_tile(index.rows, "row", "query")
    )
    candidates = tiles.applyInArrow(
        lambda left, right: pa.table(_rerank(left, right, k)), _PAIRS
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = select_exact_columns(vectors, ["vec_id", "embedding"], "embeddings").select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return _assign_root_partition(
        df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    )


def _assign_root_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.size("vector").cast("string"))


def _partition_depth() -> Column:
    return F.regexp_count("part", F.lit("/"))


def _matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["vector"]).to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _fit_routers(
    df: DataFrame, max_size: int, sample_rows: int, fan_out: int
) -> DataFrame | None:
    """Fit a router for each partition with over ``max_size`` distinct vectors.

    Each router is fitted in a single task. Returns None if no partition is split.
    """
    hashed_df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("vector"), 1))
    sizes = hashed_df.groupBy("part").agg(F.approx_count_distinct("draw").alias("size"))
    large_parts = stored(
        sizes.filter(F.col("size") > max(max_size, 2 * _SAMPLE_PER_PARTITION))
    )
    if large_parts.isEmpty():
        return None

    def fit_router(group: pa.Table) -> pa.Table:
        sample = np.unique(_matrix(group.sort_by("draw")[:sample_rows]), axis=0)
        ids = np.arange(len(sample))
        degree = min(_GRAPH_DEGREE, len(sample) - 1)
        neighbours = _exact_knn(ids, sample, ids, sample, _GRAPH_DEGREE)[1]
        limits = (
            math.isqrt(group["size"][0].as_py()),
            len(sample) // _SAMPLE_PER_PARTITION,
            fan_out,
        )
        router = Router.fit(
            sample, neighbours.reshape(len(sample), degree), max(min(limits), 1)
        )
        arrays = {name: [array.ravel()] for name, array in vars(router).items()}
        # Drop a router that sends every row to one child, or it would be refitted at every level.
        has_split = np.ptp(router.ranking(sample)[:, 0]) > 0
        return pa.table({"part": group["part"][:1], **arrays})[: int(has_split)]

    in_sample = F.col("draw") <= 2.0**63 * (1.5 * sample_rows + 100) / F.col("size")
    sample_df = (
        hashed_df.join(broadcast_if_small(large_parts), "part")
        .filter(in_sample)
        .drop("vec_id")
        .distinct()
    )
    routers = stored(sample_df.groupBy("part").applyInArrow(fit_router, _ROUTERS))
    return None if routers.isEmpty() else routers


def _add_child_sizes(routers: DataFrame, df: DataFrame, depth: int) -> DataFrame:
    """Add ``sizes``, the number of rows that each router assigned to each ``child``."""
    counts = df.filter(_partition_depth() == depth).groupBy("part").count()
    child = F.struct(
        F.substring_index("part", "/", -1).cast("int").alias("child"), "count"
    )
    by_parent = counts.groupBy(F.substring_index("part", "/", depth).alias("parent"))
    return stored(
        routers.join(by_parent.agg(F.collect_list(child)).toDF("part", "sizes"), "part")
    )


def _route_to_children(
    df: DataFrame, routers: DataFrame, probes: int, least_rows: int = 0
) -> DataFrame:
    """Replicate each row into its top child partitions. Rows without a router are unchanged."""
    ranked_df = _add_top_children(df, routers, probes, least_rows)
    # Materialize queries before exploding them, so that they are routed only once.
    exploded_df = (stored(ranked_df) if least_rows else ranked_df).withColumn(
        "child", F.explode("children")
    )
    routed_df = exploded_df.select(
        "vec_id", "vector", F.concat_ws("/", "part", "child").alias("part")
    )
    unrouted_df = df.join(
        broadcast_if_small(routers.select("part")), "part", "left_anti"
    )
    return routed_df.unionByName(unrouted_df)


def _add_top_children(
    df: DataFrame, routers: DataFrame, probes: int, least_rows: int
) -> DataFrame:
    """Return the rows whose partition has a router, with their most probable ``children`` in order.

    Each row gets ``probes`` children, or more if needed to cover ``least_rows`` rows. Routers are
    broadcast if their total size is small. Otherwise each is cogrouped with blocks of its rows.
    """
    columns = df.columns
    schema = ", ".join([*map(" ".join, df.dtypes), "children array<int>"])

    def route(
        rows: pa.Table | pa.RecordBatch, router_struct: pa.StructScalar
    ) -> pa.Table:
        centre, weights, bias = (
            router_struct[name].values.to_numpy()
            for name in ("centre", "weights", "bias")
        )
        ranking = Router(centre, weights.reshape(len(centre), -1), bias).ranking(
            _matrix(rows)
        )
        sizes = np.zeros(len(bias), np.int64)
        for child in router_struct["sizes"].as_py() if least_rows else ():
            sizes[child["child"]] = child["count"]
        last_required = (sizes[ranking].cumsum(axis=1) < least_rows).sum(
            axis=1, keepdims=True
        )
        probe_mask = np.arange(len(bias)) < np.maximum(last_required + 1, probes)
        children = ragged.to_lists(ranking[probe_mask], probe_mask.sum(axis=1))
        return rows.select(columns).append_column("children", children)

    if routers.agg(F.sum(F.size("weights"))).first()[0] <= _BROADCAST_NUMBERS:
        routers_bc = share(df.sparkSession, routers.toArrow().to_struct_array())

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = pc.struct_field(routers_bc.value, "part").combine_chunks()
            for batch in batches:
                for i, indices in iter_group_indices(
                    pc.index_in(batch["part"], parts).fill_null(-1)
                ):
                    if i >= 0:
                        yield route(batch.take(indices), routers_bc.value[i])

        return map_batches(df, route_batches, schema)

    def route_block(rows: pa.Table, router_table: pa.Table) -> pa.Table:
        if len(rows):
            return route(rows, router_table.to_struct_array()[0])
        return rows.select(columns).append_column(
            "children", pa.array([], pa.list_(pa.int32()))
        )

    num_blocks = F.ceil(F.sum(F.size("vector")) / BLOCK_NUMBERS).alias("blocks")
    block_counts = stored(
        df.groupBy("part").agg(num_blocks).join(routers.select("part"), "part")
    )
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks"))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = (
        df.join(broadcast_if_small(block_counts), "part")
        .withColumn("block", block_id)
        .drop("blocks")
    )
    right = (
        routers.join(block_counts, "part")
        .withColumn("block", all_block_ids)
        .drop("blocks")
    )
    cogrouped = left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
    return cogrouped.applyInArrow(route_block, schema)


def _compute_true_neighbour_probe_ranks(
    df: DataFrame, levels: list[DataFrame], count: int, k: int
) -> np.ndarray:
    """Return the zero-based probe rank of each true neighbour's partition at each level.

    The ground truth comes from a brute-force search for up to ``count`` sampled queries.
    """
    if not levels:
        return np.empty((0, 0), np.int64)
    sample_df = bounded_sample(df.select("vec_id", "vector"), count, seed=1)
    queries_df = stored(
        sample_df.groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries_bc = share(df.sparkSession, queries_df.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        queries_by_dim = dict(
            iter_group_indices(pc.list_value_length(queries_bc.value["vector"]))
        )
        for batch in batches:
            for dim, indices in iter_group_indices(
                pc.list_value_length(batch["vector"])
            ):
                if dim in queries_by_dim:
                    yield _rerank(
                        queries_bc.value.take(queries_by_dim[dim]),
                        batch.take(indices),
                        k,
                    )

    ground_truth_df = stored(
        _select_top_k(map_batches(df, search_batches, _PAIRS), k)
        .selectExpr(
            "query_id AS vec_id",
            "part AS path",
            "monotonically_increasing_id() AS pair",
        )
        .join(queries_df, "vec_id")
    )
    pair_ids = np.sort(ground_truth_df.select("pair").toArrow()["pair"])
    probe_ranks = np.zeros((len(pair_ids), len(levels)), np.int64)
    for level, routers in enumerate(levels, start=1):
        level_df = ground_truth_df.withColumn(
            "part", F.substring_index("path", "/", level)
        )
        rank = F.array_position("children", F.split("path", "/")[level].cast("int")) - 1
        pair_ranks = (
            _add_top_children(level_df, routers, 2**31, 0)
            .select("pair", rank)
            .toArrow()
        )
        probe_ranks[np.searchsorted(pair_ids, pair_ranks[0]), level - 1] = pair_ranks[1]
    return probe_ranks


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(pairs, ["query_id"], ["score", "vec_id"], k, rank="rank")


def _rerank(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> dict:
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    query_idx, vec_idx, distances = _exact_knn(
        query_ids, _matrix(queries), ids, _matrix(rows), k
    )
    parts = rows["part"].take(vec_idx)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[vec_idx],
        "score": distances,
        "part": parts,
    }


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's exact ``k`` nearest vectors as query indices, vector indices, distances.

    A matrix product shortlists every vector up to the k-th distance plus its rounding error, and
    their distances are then computed directly. Duplicate vectors are pruned first, since only those
    with the smallest ids can reach the top ``k``.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(vectors):
        return results[0]
    kept_idx = _limit_duplicate_vectors(ids, vectors, k + 1)
    ids, vectors = ids[kept_idx], vectors[kept_idx]
    squared_norms = (vectors**2).sum(axis=1)
    chunk_size = max(_DISTANCES_AT_ONCE // len(ids), 1)
    kth = min(k, len(ids)) - 1
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        not_self = query_ids[start : start + chunk_size, None] != ids
        approx_scores = np.where(
            not_self, squared_norms - 2 * chunk @ vectors.T, np.inf
        )
        tolerance = (
            1e-15 * vectors.shape[1] * (squared_norms.max() + (chunk**2).sum(axis=1))
        )
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        query_idx, vec_idx = np.nonzero(not_self & ~(approx_scores > cutoff[:, None]))
        distances = np.sqrt(((chunk[query_idx] - vectors[vec_idx]) ** 2).sum(axis=1))
        order = np.lexsort((ids[vec_idx], distances, query_idx))
        top_k = order[ragged.concat_ranges(0, np.bincount(query_idx)) < k]
        results.append(
            (start + query_idx[top_k], kept_idx[vec_idx[top_k]], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, keep: int
) -> np.ndarray:
    """Return the indices of rows whose id is among the ``keep`` smallest for their vector."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, sizes = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    order = np.lexsort((ids, group_ids))
    dense_rank = np.cumsum(ragged.run_start_mask(group_ids[order], ids[order]))
    return order[
        dense_rank - np.repeat(dense_rank[ragged.bounds(sizes)[:-1]], sizes) < keep
    ]

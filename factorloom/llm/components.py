"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import map_batches, stored
from factorloom.operators.keys import join_skewed

MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration relabels every node with the lowest-hashing node among itself and its neighbours.
    This shrinks any graph, including long chains, by a constant factor on average, and high-degree
    nodes are partially aggregated before the shuffle. Once at most ``max_edges_per_task`` edges
    remain, a single task processes them.
    """
    edges = stored(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    label_history = []
    while edges.count() > max_edges_per_task:
        labels = stored(_find_min_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        contracted = relabel(relabel(edges, "a", labels), "b", labels).filter(
            F.col("a") != F.col("b")
        )
        canonical_edges = contracted.select(
            F.least("a", "b"), F.greatest("a", "b")
        ).toDF("a", "b")
        edges = stored(canonical_edges.distinct())
    components = stored(
        map_batches(edges.coalesce(1), _components, "node long, component long")
    )
    for labels in reversed(label_history):
        components = stored(relabel(labels, "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unmatched nodes unchanged."""
    labels = components.select("node", "component").toDF(column, "_new")
    joined = join_skewed(df, labels, [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    min_endpoint = F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        .groupBy("node")
        .agg(F.min_by("lower", F.xxhash64(F.lit(seed), "lower")).alias("component"))
    )


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield {"node": nodes, "component": nodes[root]}

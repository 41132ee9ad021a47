"""Near-duplicate detection and removal with b-bit MinHash LSH.

Texts with identical shingle sets collapse into one *node*. Nodes that match on an LSH band share a
*bucket*. Candidate pairs within a bucket are filtered by their packed signatures, then verified on
their full shingle sets. A verified pair is an *edge*.

Only connected components are needed, so a bucket is not expanded into all its pairs. Its members
are first compared with one central member, which connects a large cluster of near duplicates in
linear time. After that, only members that are still in different components are compared, so that
no edge which could change a component is skipped.

Pages generated from one template can fill a bucket without being near duplicates. The members of
such oversized buckets are re-bucketed by their rarest shingles, of which any two matching sets must
share one (prefix filtering; Xiao et al., 2008). That filter is exact, and it separates texts that
only have their template in common.

Comparisons run in *tiles* of bounded size, each with a probe side (``visitors`` in column names)
and a build side (``hosts``). Candidate pairs are never materialized outside a tile: the signature
filter only emits the nodes whose texts must be compared, and verification only emits edges that
merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm import ragged
from factorloom.llm.components import connected_components, relabel
from factorloom.llm.corpus import (
    Corpus,
    split_batches_by_bytes,
    map_batches,
    map_texts,
    stored,
)
from factorloom.llm.minhash import SKETCH_SCHEMA, MinHash
from factorloom.llm.overlaps import SetIndex
from factorloom.operators.keys import broadcast_if_small, join_skewed

TILE_NODES = 256

_SET = ["set_high", "set_low"]
_SKETCH = ["node", "component", "n_shingles", "signature"]
_MEETINGS = (
    "family long, visitor boolean, "
    "node long, component long, n_shingles long, signature array<long>"
)
_SHINGLES_PER_NODE = 128
_PAIRS_AT_ONCE = 2**16


def mark_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and a row is kept
    if that is its own id. It is null only if all ids in the component are null. A text without
    words matches nothing. Rows that share an id are compared by their own texts. ``tile_nodes``
    bounds the work per task and never changes the result.
    """
    return _components(Corpus(docs), minhash, tile_nodes).select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Keep one row with the smallest id from each component, and every row without words."""
    corpus = Corpus(docs)
    nonempty_df = _components(corpus, minhash, tile_nodes).filter(
        F.col("n_shingles") > 0
    )
    return corpus.keeping(
        nonempty_df.withColumn("stays", _row_key() == F.col("keeper"))
    )


def _row_key() -> Column:
    """Return a struct that identifies a row and sorts by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")


def _components(corpus: Corpus, minhash: MinHash, tile_nodes: int) -> DataFrame:
    """Find the connected components of near duplicates.

    Returns every row's ``doc_id``, ``text_key`` and ``n_shingles``, plus ``keeper``, the row key of
    its component's representative.
    """
    keyed_df = corpus.texts().withColumn("text_key", F.xxhash64("text"))
    sketches = stored(map_texts(keyed_df, minhash.sketch, SKETCH_SCHEMA))
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    nodes = stored(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy(*_SET)
        .agg(F.min(_row_key()).alias("first"), *sketch_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = stored(_find_candidates(nodes).withColumn("component", F.col("node")))
    member_keys = members.select("node", "first.doc_id", "first.text_key")
    texts = stored(
        corpus.rows.join(broadcast_if_small(member_keys), corpus.is_row())
        .select("node", corpus.text.alias("text"))
        .dropDuplicates(["node"])
    )
    find_unresolved = partial(
        _find_unresolved_entries, texts=texts, minhash=minhash, crowd=tile_nodes
    )
    for select_entries in (_assign_bucket_centres, find_unresolved):
        candidates = stored(
            _filter_by_signature(select_entries(members), minhash, tile_nodes)
        )
        edges = _confirmed(candidates, texts, minhash, tile_nodes)
        members = stored(relabel(members, "component", connected_components(edges)))

    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    labelled = join_skewed(members, representatives, ["component"], "inner").select(
        *_SET, "keeper"
    )
    set_labels = nodes.select(*_SET, "first").join(labelled, _SET, "left")
    result_df = join_skewed(
        sketches.drop("bands", "signature"), set_labels, _SET, "left"
    )
    return result_df.withColumn("keeper", F.coalesce("keeper", "first", _row_key()))


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share at least one bucket with another node.

    ``buckets`` lists those buckets, ``reach`` is their total size, and ``family`` is the largest.
    """
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        join_skewed(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("reach"),
            F.max(F.struct("count", "bucket"))["bucket"].alias("family"),
        )
        .join(nodes.drop("bands"), "node")
    )


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Return every bucket's entries, flagging its best-connected node as the only probe.

    ``family`` is set to that centre, so that texts are not compared with unrelated centres.
    """
    entries = members.withColumn("bucket", F.explode("buckets"))
    buckets = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("centre"),
        F.lit(1).alias("visitors"),
        F.count("*").alias("hosts"),
    )
    joined_df = join_skewed(entries, buckets, ["bucket"], "inner")
    centre = F.col("centre")
    return joined_df.withColumns({"visitor": F.col("node") == centre, "family": centre})


def _find_unresolved_entries(
    members: DataFrame, texts: DataFrame, minhash: MinHash, crowd: int
) -> DataFrame:
    """Return the entries of buckets that still span multiple components.

    A bucket with more than ``crowd`` probe entries is replaced by buckets of prefix shingles.
    """
    band_entries = members.withColumn("bucket", F.explode("buckets")).withColumn(
        "leads", F.lit(True)
    )
    buckets = stored(_find_unresolved_buckets(band_entries).filter(F.col("hosts") > 2))
    oversized = buckets.filter(F.col("visitors") > crowd)
    entries = _flag_probe_entries(
        band_entries, buckets.filter(F.col("visitors") <= crowd)
    )
    if oversized.isEmpty():
        return entries
    nodes = (
        join_skewed(band_entries, oversized, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    prefixes = _select_prefix_shingles(texts.join(nodes, "node"), minhash)
    prefixes = stored(prefixes.join(members.select("node", "component"), "node"))
    rebucketed = stored(
        _flag_probe_entries(prefixes, _find_unresolved_buckets(prefixes))
    )
    largest_bucket = F.max(F.struct("hosts", "bucket"))["bucket"].alias("family")
    sketches = (
        rebucketed.groupBy("node")
        .agg(largest_bucket)
        .join(members.select(_SKETCH), "node")
    )
    prefix_entries = rebucketed.drop("component").join(sketches, "node")
    return entries.unionByName(prefix_entries, allowMissingColumns=True)


def _select_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return, as ``bucket``, the shingles that could be the rarest a node shares with a match.

    In rarest-first order, the suffix starting at that shingle must hold the entire intersection.
    That is at least the threshold's fraction of either set, and a larger fraction of the smaller
    set. ``leads`` flags the shingles in the shorter prefix that applies to the smaller set.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches):
            shingles, sizes = minhash.shingle_sets(batch["text"])
            nodes, totals = (
                np.repeat(arr, sizes) for arr in (batch["node"].to_numpy(), sizes)
            )
            yield {"node": nodes, "total": totals, "bucket": shingles.view(np.int64)}

    shingles = map_batches(
        texts, explode_shingles, "node long, total long, bucket long"
    )
    shared_shingles = shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    suffix_len, total, (num, denom) = F.col("left"), F.col("total"), minhash.ratio
    return (
        join_skewed(shingles, shared_shingles, ["bucket"], "inner")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(suffix_len * denom >= total * num)
        .select(
            "node",
            "bucket",
            (suffix_len * (denom + num) >= 2 * total * num).alias("leads"),
        )
    )


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets in which an edge could still merge two components.

    Such an edge has an endpoint outside the bucket's largest component, ``main``, and an endpoint
    with ``leads`` set. The smaller of these two groups becomes the probe side.
    """
    largest_component = F.max(F.struct("count", "component")).alias("main")
    return (
        entries.groupBy("bucket", "component")
        .agg(F.count("*").alias("count"), F.count_if("leads").alias("leaders"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("hosts"),
            F.sum("leaders").alias("leaders"),
            largest_component,
        )
        .withColumn(
            "visitors", F.least(F.col("hosts") - F.col("main.count"), "leaders")
        )
        .filter(F.col("visitors") > 0)
    )


def _flag_probe_entries(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    not_in_main = F.col("component") != F.col("main.component")
    is_probe = F.when(F.col("visitors") == F.col("leaders"), F.col("leads")).otherwise(
        not_in_main
    )
    return join_skewed(entries, buckets, ["bucket"], "inner").withColumn(
        "visitor", is_probe
    )


def _assign_tiles(df: DataFrame, group_col: str, size: int) -> DataFrame:
    """Split each group's probe and build sides into blocks, with a ``tile`` per pair of blocks."""
    is_probe = F.col("visitor")
    probe_blocks, build_blocks = (
        F.ceil(F.col(name) / size) for name in ("visitors", "hosts")
    )
    block = F.pmod(
        F.xxhash64("node"), F.when(is_probe, probe_blocks).otherwise(build_blocks)
    )
    other_blocks = F.explode(
        F.sequence(F.lit(0), F.when(is_probe, build_blocks).otherwise(probe_blocks) - 1)
    )
    block_pair = F.when(is_probe, F.array(block, "other")).otherwise(
        F.array("other", block)
    )
    return df.withColumn("other", other_blocks).withColumn(
        "tile", F.xxhash64(group_col, block_pair)
    )


def _to_signature_matrix(signatures: pa.ListArray) -> np.ndarray:
    return signatures.flatten().to_numpy().view(np.uint64).reshape(len(signatures), -1)


def _filter_by_signature(
    entries: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Return the nodes of pairs that pass the signature filter, by the build node's ``family``."""
    sides = F.explode(F.array_distinct(F.array("visitor", F.lit(False))))
    is_probe = F.col("visitor")
    member = F.struct("family", *_SKETCH)
    tiles = (
        _assign_tiles(entries.withColumn("visitor", sides), "bucket", tile_nodes)
        .groupBy("tile")
        .agg(*(F.collect_list(F.when(side, member)) for side in (is_probe, ~is_probe)))
        .toDF("tile", "visitors", "hosts")
        .filter((F.size("visitors") > 0) & (F.size("hosts") > 0))
    )

    def filter_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        probe, probe_counts = ragged.from_lists(batch["visitors"])
        build, build_counts = ragged.from_lists(batch["hosts"])
        signatures = [
            _to_signature_matrix(side.field("signature")) for side in (probe, build)
        ]
        components = [side.field("component").to_numpy() for side in (probe, build)]
        group_keys, group_idx = np.unique(
            build.field("family").to_numpy(), return_inverse=True
        )
        starts = np.repeat(ragged.bounds(build_counts)[:-1], probe_counts)
        counts = np.repeat(build_counts, probe_counts)
        chunk_starts = np.flatnonzero(
            ragged.run_start_mask(np.cumsum(counts) // _PAIRS_AT_ONCE)
        )
        matched = np.zeros(len(build), bool)

        def to_columns(
            members: pa.StructArray, groups: np.ndarray, probe_side: bool
        ) -> dict:
            sketches = {name: members.field(name) for name in _SKETCH}
            return {
                "family": group_keys[groups],
                "visitor": np.full(len(groups), probe_side),
                **sketches,
            }

        for chunk in np.split(np.arange(len(probe)), chunk_starts[1:]):
            a = np.repeat(chunk, counts[chunk])
            b = ragged.concat_ranges(starts[chunk], counts[chunk])
            estimates = minhash.estimate(
                signatures[0].take(a, 0), signatures[1].take(b, 0)
            )
            cross_component = components[0][a] != components[1][b]
            is_candidate = cross_component & (estimates >= minhash.least_estimate)
            matched[b[is_candidate]] = True
            packed_pairs = np.unique(a[is_candidate] << 32 | group_idx[b[is_candidate]])
            yield to_columns(
                probe.take(packed_pairs >> 32), packed_pairs & 0xFFFFFFFF, True
            )
        yield to_columns(build.filter(matched), group_idx[matched], False)

    candidates = map_batches(
        tiles,
        lambda batches: chain.from_iterable(map(filter_batch, batches)),
        _MEETINGS,
    )
    return candidates.distinct()


def _confirmed(
    meetings: DataFrame, texts: DataFrame, minhash: MinHash, tile_nodes: int
) -> DataFrame:
    """Verify candidates on their full shingle sets and return edges ``(a, b)`` between components.

    Each tile holds its build side in memory and streams its probe side.
    """
    cost = 1 + F.col("n_shingles") / _SHINGLES_PER_NODE
    is_probe = F.col("visitor")
    group_costs = meetings.groupBy("family").agg(
        F.sum(F.when(is_probe, cost)).alias("visitors"),
        F.sum(F.when(~is_probe, cost)).alias("hosts"),
    )
    tiled_df = _assign_tiles(
        join_skewed(meetings, group_costs, ["family"], "inner"), "family", tile_nodes
    )
    sorted_df = (
        join_skewed(tiled_df, texts, ["node"], "inner")
        .select("tile", "visitor", "component", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "visitor")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current_tile, build_runs, index = None, [], None
        for batch in split_batches_by_bytes(batches):
            edges = []
            for tile, probe_side, nodes in _iter_tile_runs(batch, minhash):
                if tile != current_tile:
                    current_tile, build_runs, index = tile, [], None
                if not probe_side:
                    build_runs.append(nodes)
                elif build_runs:
                    index = index or _TileIndex(
                        _NodeBatch(*map(np.concatenate, zip(*build_runs))), minhash
                    )
                    edges += index.links_of(nodes)
            yield dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T))

    return map_batches(sorted_df, verify_partition, "a long, b long")


class _NodeBatch(NamedTuple):
    components: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray


def _iter_tile_runs(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, bool, _NodeBatch]]:
    """Yield ``(tile, is_probe, nodes)`` for each run of rows with the same tile and side."""
    shingles, sizes = minhash.shingle_sets(batch["text"])
    tiles, is_probe, components = (
        np.asarray(batch[c]) for c in ("tile", "visitor", "component")
    )
    offsets = ragged.bounds(sizes)
    for start, end in pairwise(
        [*np.flatnonzero(ragged.run_start_mask(tiles, is_probe)), len(batch)]
    ):
        run_shingles = shingles[offsets[start] : offsets[end]]
        yield tiles[start], is_probe[start], _NodeBatch(
            components[start:end], run_shingles, sizes[start:end]
        )


class _TileIndex:
    """An index of a tile's build-side shingle sets that tracks each set's current component."""

    def __init__(self, nodes: _NodeBatch, minhash: MinHash) -> None:
        self._components = nodes.components
        self._sizes = nodes.sizes
        self._minhash = minhash
        self._sets = SetIndex(nodes.shingles, nodes.sizes)

    def links_of(self, probe: _NodeBatch) -> Iterator[tuple[int, int]]:
        """Yield one edge from each probe node to every other component it matches, merging them."""
        overlaps = self._sets.overlaps(probe.shingles, probe.sizes)
        is_match = self._minhash.are_links(overlaps, probe.sizes[:, None], self._sizes)
        for i in np.flatnonzero(is_match.any(axis=1)):
            component = probe.components[i]
            matched_components = np.unique(self._components[is_match[i]])
            self._components[np.isin(self._components, matched_components)] = component
            yield from (
                (component, other) for other in matched_components if other != component
            )

import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from factorloom.llm import ragged, task_files, vbyte
from factorloom.llm.block_max import BlockMaxIndex, SparseRows
from factorloom.llm.components import connected_components
from factorloom.llm.hash_arrays import ShardedHashTable, get_shard_ids, write_shard
from factorloom.llm.offsets import with_exclusive_prefix_sum
from factorloom.llm.words import mix64, split_words
from factorloom.sources import files
from tests.llm.support import words
from tests.support import rows
from tests.test_failures import simulate_executor_loss

TEXTS = st.lists(st.text("aAbé\x00 \t\n\x0b\x1c 🙂", max_size=40), max_size=6)
NUMBERS = st.sampled_from(
    [0, 255, 256, 65535, 65536, 2**24, 2**32 - 1]
) | st.integers(0, 2**32 - 1)


@given(TEXTS, st.booleans())
def test_split_words_and_hashes_match_reference_tokenizer(texts, lower):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    word_indices = np.arange(tokenized.bounds[-1])
    assert tokenized.joined(word_indices, tokenized.counts).to_pylist() == [
        " ".join(words(t)) for t in texts
    ]
    expected_words = [word for text in texts for word in words(text, lower)]
    hashes = tokenized.hashes(lower).tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


@given(st.lists(st.lists(NUMBERS, max_size=9), min_size=1, max_size=5))
def test_vbyte_round_trips_with_minimal_encoded_size(lists):
    values = np.array(sum(lists, []), np.uint32)
    lengths = np.array([len(sublist) for sublist in lists])
    control, data = (
        ragged.from_binary(column)[0] for column in vbyte.encode(values, lengths)
    )
    assert vbyte.decode(control, data, lengths).tolist() == values.tolist()
    min_bytes = sum(max((value.bit_length() + 7) // 8, 1) for value in values.tolist())
    assert len(data) == min_bytes + (-lengths % 4).sum()


def test_vbyte_control_byte_encodes_four_integer_lengths():
    control, data = vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807]), np.array([4])
    )
    assert (control[0].as_py(), data[0].as_py()) == (
        bytes([0b11100100]),
        bytes(range(1, 11)),
    )


@pytest.mark.parametrize("whole_keys", [False, True])
def test_sharded_hash_table_finds_exactly_the_stored_keys(tmp_path, whole_keys):
    keys = mix64(np.arange(600_000))
    prefix = f"{tmp_path.as_uri()}/table"
    values = np.stack([np.arange(len(keys)) % 7 + 1, np.arange(len(keys)) % 3 << 40])
    shard_ids = np.where(np.arange(len(keys)) % 4 > 0, get_shard_ids(keys, 3), 9)
    for shard in (0, 2):
        write_shard(
            prefix,
            shard,
            keys[shard_ids == shard],
            values[:, shard_ids == shard],
            whole_keys,
        )
    actual = ShardedHashTable(prefix, 3, [0, 2], columns=2).lookup(keys)
    assert (actual == values * np.isin(shard_ids, [0, 2])).all()


def test_remote_files_are_copied_once_into_bounded_cache(tmp_path, monkeypatch):
    (tmp_path / "cache").mkdir()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_resolve = files.resolve_in_task
    monkeypatch.setattr(
        files,
        "resolve_in_task",
        lambda uri: original_resolve(uri) if "/" in uri else (remote_fs, uri),
    )
    monkeypatch.setattr(
        task_files.SparkFiles, "getRootDirectory", lambda: str(tmp_path / "cache")
    )
    monkeypatch.setattr(
        task_files, "CACHE_SHARE", 12 / shutil.disk_usage(tmp_path).total
    )

    def write_then_read(names, content):
        for name in names:
            (tmp_path / name).write_bytes(content)
        return [task_files.memory_map(name).to_pybytes() for name in names]

    assert write_then_read("ab", b"first") == [b"first", b"first"]
    assert write_then_read("acab", b"later") == [b"first", b"later", b"first", b"later"]


def to_sparse_rows(matrix):
    return SparseRows(matrix.nonzero()[1], matrix[matrix > 0], (matrix > 0).sum(axis=1))


@given(
    st.integers(0, 999),
    st.integers(0, 300),
    st.sampled_from([1, 4, 64]),
    st.integers(1, 20),
)
def test_block_max_search_matches_exhaustive_search(seed, num_examples, block_size, k):
    rng = np.random.default_rng(seed)
    densities = np.vstack(
        [np.full((5, 9), 0.3), np.tile([0.3, 0.3, 0.02], (num_examples, 3))]
    )
    weights = (
        rng.integers(1, 4, densities.shape)
        * (rng.random(densities.shape) < densities)
        / 4
    )
    queries, matrix = weights[:5], weights[5:]
    actual = BlockMaxIndex(to_sparse_rows(matrix), 9, block_size).search(
        to_sparse_rows(queries), k
    )
    expected = [
        sorted((-score, i) for i, score in enumerate(matrix @ query) if score > 0)[:k]
        for query in queries
    ]
    assert actual.lengths.tolist() == [len(top_k) for top_k in expected]
    assert list(zip(-actual.values, actual.places)) == sum(expected, [])


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.linspace(0.1, 1, 6400)[:, None]), 1, block_size=64
    )
    opened_counts, original_open = [], index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda *args: opened_counts.append(args[0].sum()) or original_open(*args),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 2).places.tolist() == [
        6399,
        6398,
    ]
    assert sum(opened_counts) < 10


@pytest.mark.parametrize("task_links", [20, 10**6])
def test_connected_components_of_chain_star_and_pair(table, task_links):
    chain = [(i, i + 1) for i in range(99)]
    star = [(200, i) for i in range(100, 200)]
    edges = [*chain, *star, (300, 301), (300, 301)]
    result = connected_components(table("a long, b long", edges), task_links).toPandas()
    components = sorted(sorted(group.node) for _, group in result.groupby("component"))
    assert components == [list(range(100)), list(range(100, 201)), [300, 301]]


def test_prefix_sums_span_partitions_and_survive_executor_loss(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    result_df = with_exclusive_prefix_sum(
        spark.range(2000).repartition(5), ["id"], "id", "before"
    )
    simulate_executor_loss(spark)
    assert rows(result_df) == [(i, i * (i - 1) // 2) for i in range(2000)]

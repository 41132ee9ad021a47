import numpy as np

from factorloom.llm import hash_arrays
from factorloom.llm.hash_arrays import ShardedHashTable, get_shard_ids


def test_shards_are_packed_into_bounded_number_of_volumes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "VOLUMES", 3)
    keys = np.arange(2000, dtype=np.uint64)
    prefix = f"{tmp_path.as_uri()}/table"
    num_shards = 20
    shard_ids = get_shard_ids(keys, num_shards).astype(np.int64)
    # Value bit widths vary by shard. Some shards are empty, as is the last volume.
    values = np.stack([keys.astype(np.int64) + 1, 1 << 4 * (shard_ids % 14)])
    present = (shard_ids % 4 > 0) & (shard_ids < 14) & (keys % 5 > 0)
    entries = np.vstack([keys.astype(np.int64), values])[:, present].T.tolist()
    df = spark.createDataFrame(entries, "key long, one long, other long")
    volumes = hash_arrays.write_table(df, prefix, num_shards)
    assert volumes == [0, 1] and len(list(tmp_path.iterdir())) == 2

    hash_table = ShardedHashTable(prefix, num_shards, volumes, columns=2)
    searched_volumes = []
    original_search = hash_table._search
    monkeypatch.setattr(
        hash_table,
        "_search",
        lambda *a: searched_volumes.append(a[0]) or original_search(*a),
    )
    assert (
        hash_table.lookup(keys) == values * present
    ).all() and searched_volumes == volumes

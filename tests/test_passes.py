"""The data each pass collects to the driver must not grow with the row count or task count."""

import pickle
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F
from factorloom.operators.passes import reduce_batches

FEATURES = ["a", "b", "c"]


@pytest.fixture
def lines(spark):
    features = (F.randn(seed).alias(name) for seed, name in enumerate(FEATURES))
    df = spark.range(0, 12_000, numPartitions=12).select("id", *features)
    return df.withColumn("stock_exret", F.col("a") + F.col("b"))


@pytest.fixture
def received(lines, monkeypatch):
    """Record the serialised size, in bytes, of each result collected to the driver."""
    result_sizes, df_class = [], type(lines)
    for name, action in {
        "collect": df_class.collect,
        "toArrow": df_class.toArrow,
    }.items():

        def record_result_size(df, action=action):
            result = action(df)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        monkeypatch.setattr(df_class, name, record_result_size)
    return result_sizes


def test_reduce_batches_collects_single_aggregate_to_driver(lines, received):
    total = reduce_batches(lines, lambda batch: [np.full(1000, len(batch))], add, 8000)
    assert total.tolist() == [12_000] * 1000
    assert total.nbytes < sum(received) < 2 * total.nbytes

"""Lost shuffle output, lost cache blocks and failed concurrent actions must not change results."""

import threading

import pytest
from pyspark.sql import functions as F

from factorloom.operators.ordering import number_rows, running_total
from factorloom.session import run_concurrently
from factorloom.workspace import cached

NUM_ROWS = 5000


def simulate_executor_loss(spark):
    """Remove all shuffle outputs and cached blocks to simulate losing the only executor."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(context.getPersistentRDDs().keys()):
        environment.blockManager().removeRdd(rdd_id)


@pytest.fixture
def shuffled(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(NUM_ROWS).repartition(7)


def test_row_numbers_are_stable_after_executor_loss(spark, shuffled):
    numbered = number_rows(shuffled, ["id"])
    simulate_executor_loss(spark)
    assert sorted(numbered.collect()) == [(i, i, NUM_ROWS) for i in range(NUM_ROWS)]


def test_running_totals_are_stable_after_executor_loss(spark, shuffled):
    totals = running_total(shuffled.withColumn("one", F.lit(1)), ["id"], "one", "total")
    for _ in range(2):
        assert sorted(totals.collect()) == [(i, 1, i + 1) for i in range(NUM_ROWS)]
        simulate_executor_loss(spark)


def test_cached_dataframe_is_recomputed_from_lineage(spark, shuffled):
    with cached(shuffled) as cached_df:
        simulate_executor_loss(spark)
        assert cached_df.agg(F.sum("id")).first()[0] == sum(range(NUM_ROWS))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("first")

    def count_after_failure():
        failed.wait()
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [fail, count_after_failure])
    assert results == [3]

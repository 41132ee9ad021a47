"""Run a corpus through pipeline stages, materialising each stage's output for the next to read."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from factorloom.llm.corpus import stored
from factorloom.sources import files
from factorloom.workspace import remove_scratch_dir, create_scratch_dir, scratch_scope

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def run_stages(docs: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order and return the final output, stored in scratch space.

    A stage's temporary tables and the previous stage's output are deleted as soon as its own
    output has been written.
    """
    spark, previous_dir = docs.sparkSession, None
    for name, stage in stages:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            docs = stored(stage(docs), f"{stage_dir}/rows.parquet")
        if previous_dir:
            remove_scratch_dir(spark, previous_dir)
        previous_dir = stage_dir
    return docs


def resume_stages(
    docs: DataFrame, stages: Sequence[Stage], checkpoint_dir: str, fingerprint: str
) -> DataFrame:
    """Like :func:`run_stages`, but keep outputs in ``checkpoint_dir`` so a later run can resume.

    ``fingerprint`` is any string that changes when the pipeline's inputs change. A stage is
    complete once a marker file, keyed on those inputs and the upstream stages, points to its output
    table. Every attempt writes a new table, so partial output is never read and nothing is
    overwritten.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        marker_path = f"{checkpoint_dir}/{name}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}.finished"
        if files.exists(spark, marker_path):
            log.info("%s is already finished", name)
        else:
            table_name = f"{name}-{uuid.uuid4().hex[:16]}.parquet"
            with scratch_scope(spark):
                stored(stage(docs), f"{checkpoint_dir}/{table_name}")
            files.write_text_atomic(spark, marker_path, table_name)
        # The unique output table name doubles as the next stage's fingerprint.
        fingerprint = files.read_text(spark, marker_path)
        docs = spark.read.parquet(f"{checkpoint_dir}/{fingerprint}")
    return docs

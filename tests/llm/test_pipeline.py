"""Tests for the corpus pipeline and the generic stage runner."""

import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pandas as pd
import pytest

import corpus_pipeline
from factorloom.llm.corpus import stored
from factorloom.llm.stages import resume_stages, run_stages
from factorloom.workspace import get_checkpoint_dir
from tests.llm import test_near_dedup
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import rows


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    toxic = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id").toxic
    edge_cases = [
        (None, None, None, None, None),
        *[(-1, "a row that comes twice", "en", None, 22)] * 2,
    ]
    edge_cases.append((-2, random_text(0, 100_000), "en", "long", None))
    source_df = with_conflicting_columns(
        docs_df.union(spark.createDataFrame(edge_cases, docs_df.schema))
    )
    # Column names that differ only in case cannot be written to Parquet.
    source_df = source_df.toDF(
        *("text2" if name == "Text" else name for name in source_df.columns)
    )
    source_df.write.parquet(f"{tmp_path}/documents.parquet")
    toxic.reset_index().to_parquet(tmp_path / "labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    outputs = [
        spark.read.parquet(*map(str, tmp_path.glob(f"run/{n}-*.parquet")))
        for n in stage_names
    ]
    assert [output.dtypes for output in outputs] == [source_df.dtypes] * 4
    non_toxic, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in df.collect()] for df in outputs
    )
    is_retained = toxic.index.isin([doc_id for doc_id, _ in non_toxic])
    assert (
        is_retained[toxic == 0].mean() > 0.99 and is_retained[toxic == 1].mean() < 0.1
    )
    text_counts = Counter((text or "").encode().lower() for _, text in exact_deduped)
    assert text_counts == Counter(
        {(text or "").encode().lower() for _, text in non_toxic}
    )
    rows_with_id = [row for row in exact_deduped if row[0] is not None]
    expected_ids = {
        doc_id
        for doc_id, *_, kept in test_near_dedup.reference_near_dedup(rows_with_id, 5)
        if kept
    }
    assert {doc_id for doc_id, _ in near_deduped} - {
        None
    } == expected_ids and -2 in expected_ids
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(rows(result, "doc_id", "decoded_sha256")) == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    )


def test_empty_or_fully_filtered_input_returns_empty_result(spark, table, tmp_path):
    blank_df = table(
        "doc_id long, text string, source string", [(1, None, "s"), (2, " ", None)]
    )
    blank_df.write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id long, toxic int", [(1, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with pytest.warns(UserWarning, match="no toxic example"):
        result = corpus_pipeline.run(spark, str(tmp_path))
        outputs = [
            run(spark, blank_df.limit(0), tmp_path) for _, run in corpus_pipeline.STAGES
        ]
    assert [df.collect() for df in (result, *outputs)] == [[]] * 6
    assert [df.columns for df in outputs] == [*[blank_df.columns] * 4, result.columns]


def doubled(df):
    return stored(df).selectExpr("2 * id AS id")


def test_intermediate_checkpoints_are_cleaned_up(spark):
    input_df = stored(spark.range(3))
    checkpoint_dir = Path(urlsplit(get_checkpoint_dir(spark)).path)
    before = set(checkpoint_dir.iterdir())
    result = run_stages(input_df, [("first", doubled), ("second", doubled)])
    assert rows(result) == [(0,), (4,), (8,)] and input_df.count() == 3
    assert [path.name[:6] for path in set(checkpoint_dir.iterdir()) - before] == [
        "second"
    ]


def test_resumes_after_last_completed_stage_unless_inputs_change(spark, tmp_path):
    first_stage_calls = []

    def run(inputs, second_stage=doubled):
        stages = [
            ("first", lambda df: first_stage_calls.append(inputs) or doubled(df)),
            ("second", second_stage),
        ]
        return rows(resume_stages(spark.range(3), stages, str(tmp_path), inputs))

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run("old", lambda df: df.selectExpr("1 div id AS id"))
    assert run("old") == run("old", None) == run("new") == [(0,), (4,), (8,)]
    assert first_stage_calls == ["old", "new"]

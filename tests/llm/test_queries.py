"""Tests for the LLM data queries on the sample dataset."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from factorloom.llm import queries, queries_sql
from tests.llm import test_nearest, test_pii, test_tokens
from tests.llm.support import words
from tests.support import assert_matches_sql, connect_duckdb, rows


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def result(spark, data_dir):
    return (
        lambda query: query(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_folds(docs, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in docs.index]
    )


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "near_duplicate_groups",
        "repeated_passages",
        "benchmark_contamination",
        "benchmark_search",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with connect_duckdb(data_dir) as connection:
        sql = getattr(queries_sql, name.upper())
        assert_matches_sql(getattr(queries, name)(spark, data_dir), connection, sql)


def test_token_file_checksums(result, docs):
    actual = result(queries.token_file_checksums)
    encodings = Tokenizer.from_file(test_tokens.WORD_BPE).encode_batch(
        docs.text, add_special_tokens=False
    )
    sequences = [np.array([*enc.ids, 1], "<u4") for enc in encodings]
    assert actual.ids_crc32.tolist() == [zlib.crc32(ids) for ids in sequences]
    assert (actual.start + actual.n_tokens).tolist() == np.cumsum(
        list(map(len, sequences))
    ).tolist()


def test_byte_pair_digests(result, docs):
    actual = result(queries.byte_pair_digests)
    encodings = Tokenizer.from_file(test_tokens.BYTE_BPE).encode_batch(
        docs.text, add_special_tokens=False
    )
    assert actual.ids_sha256.tolist() == [
        sha256(" ".join(map(str, enc.ids))) for enc in encodings
    ]
    assert actual.decoded_sha256.tolist() == docs.text.map(sha256).tolist()


def test_personal_data_spans(result, docs):
    actual = result(queries.personal_data_spans)
    extra_counts = Counter()
    for row, text in zip(actual.itertuples(), docs.text, strict=True):
        reference_spans = test_pii.reference_pii_spans(text)
        expected_spans = [":".join(map(str, span)) for span in reference_spans]
        type_counts = Counter(span[0] for span in reference_spans)
        assert row[1:6] == (
            *(type_counts[pii_type] for pii_type in test_pii.REFERENCE_PATTERNS),
            sha256(",".join(expected_spans)),
        )
        spans = list(filter(None, row.spans.split(",")))
        assert [span for span in spans if span in expected_spans] == expected_spans
        extra_counts.update(
            span.partition(":")[0] for span in spans if span not in expected_spans
        )
    assert extra_counts == {"secret": docs.text.str.count('token = "').sum()}


def test_language_model_scores(result, docs):
    actual = result(queries.language_model_scores)
    assert (actual.held_out == (assign_folds(docs, 7) == 2)).all()
    assert actual.n_tokens.tolist() == [len(words(text)) + 1 for text in docs.text]
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_source_mix(result, docs):
    actual = result(queries.source_mix)
    assert (actual.taken <= 3 * actual["size"]).all()
    sources = actual.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(
        sum(len(words(text)) for text in docs.text)
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_toxicity_scores(spark, data_dir):
    large_data_dir = Path(data_dir).with_name("sf0.1")
    actual = (
        queries.toxicity_scores(spark, str(large_data_dir)).drop("evidence").toPandas()
    )
    assert (actual.held_out == (assign_folds(actual.set_index("doc_id"), 5) == 0)).all()
    assert actual.score.nunique() > 0.9 * len(actual)
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(large_data_dir / "labels.parquet")
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_nearest_embeddings(spark, data_dir):
    vectors = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    expected = test_nearest.reference_knn(
        list(zip(vectors.vec_id, vectors.embedding)),
        vectors.vec_id[vectors.vec_id % 100 == 0],
    )
    assert (
        test_nearest.recall(rows(queries.nearest_embeddings(spark, data_dir)), expected)
        >= 0.9
    )

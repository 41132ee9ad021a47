"""Queries that run each corpus operator on a data directory and return compact, auditable results.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and
``benchmark``. Vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import bpe, kneser_ney, mixing, nearest, pii, token_files, toxicity
from factorloom.llm.corpus import Corpus
from factorloom.llm.decontamination import find_contamination, index_benchmark
from factorloom.llm.exact_dedup import mark_exact_duplicates
from factorloom.llm.lexical_search import Bm25Params, search_documents
from factorloom.llm.minhash import MinHash
from factorloom.llm.near_dedup import mark_near_duplicates
from factorloom.llm.pii_patterns import PATTERN_KINDS
from factorloom.llm.substring_dedup import remove_repeated_passages
from factorloom.workspace import create_scratch_dir

RECIPE = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return mark_near_duplicates(
        _read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        docs, vocabulary_path("word_bpe_49k.json"), output_dir, end_id=1
    )
    return token_files.read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams and hash the remaining text."""
    return remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), window=20
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's PII pattern matches, and serialise all its spans."""
    docs = _read_table(spark, data_dir, "documents")
    pii_df = pii.detect_pii(docs, pii.fit_tagger(pii.generate_synthetic_examples(docs)))
    matches = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(matches, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds of the corpus."""
    docs = Corpus(_read_table(spark, data_dir, "documents")).texts()
    held_out = _is_in_fold(2, of=7)
    model = kneser_ney.train_language_model(
        docs.filter(~held_out), create_scratch_dir(spark, "ngrams")
    )
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep."""
    return mark_exact_duplicates(_read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the :data:`RECIPE` mix takes from each document."""
    return mixing.allot(_read_table(spark, data_dir, "documents"), RECIPE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using the labels from four of five folds.

    ``evidence`` lists the labelled examples that voted on each score.
    """
    docs = _read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return nearest.search(
        nearest.build_index(vectors, k=10), vectors.filter("vec_id % 100 = 0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = index_benchmark(_read_table(spark, data_dir, "benchmark"), window=10)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_table(spark, data_dir, "documents"), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, items = (
        _read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, top=50, bm25=Bm25Params(k1=20, b=50))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    return byte_pair_round_trip(_read_table(spark, data_dir, "documents")).drop("ids")


def byte_pair_round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode documents, returning ``ids``, their count and digests of both forms."""
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    codec = bpe.BytePairCodec.from_file(docs.sparkSession, path)
    return bpe.encode(docs, codec, and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def vocabulary_path(name: str) -> str:
    """Return the URI of a file in ``TOKENIZER_DIR``, which is a URI or a driver-local directory."""
    base_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{base_dir}/{name}"
        if "://" in base_dir
        else f"file://{os.path.abspath(base_dir)}/{name}"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

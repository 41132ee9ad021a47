"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenise.

Each stage consumes the previous stage's output. All but the last preserve the input schema,
regardless of column names. Every stage processes texts without truncation, treats null text as
empty, and returns an empty DataFrame for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT.parquet [--run-folder FOLDER]``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm import mixing, toxicity
from factorloom.llm.exact_dedup import drop_exact_duplicates
from factorloom.llm.near_dedup import drop_near_duplicates
from factorloom.llm.queries import RECIPE, byte_pair_round_trip
from factorloom.llm.stages import resume_stages, run_stages
from factorloom.session import get_session
from factorloom.sources import files

INPUTS = ("documents", "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents in ``sf_dir`` and drop rows with P(toxic) > 0.5.

    Only the text is scored, so duplicate rows are kept or dropped together. Empty texts are always
    kept, and nothing is dropped if no document is labelled toxic.
    """
    train_docs, labels = (
        spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in INPUTS
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(train_docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case.

    Keeps one row per group, the one with the largest id (nulls sort lowest). All empty texts are
    duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate clusters of documents linked by 80% overlap of their five-word shingles.

    Keeps one row per cluster, the one with the smallest id (nulls sort highest). Texts without
    words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of words.

    Null is treated as a separate source. Duplicate rows are sampled independently, and texts
    without words are dropped.
    """
    return mixing.mix(docs, RECIPE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ``ids``, with digests of the ids and of the decoded text.

    Duplicate rows are encoded separately, and an empty text produces no ids.
    """
    return byte_pair_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, run_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output.

    If ``run_folder`` is set, the outputs are checkpointed there. A later run then skips completed
    stages, unless the input files' names, sizes or modification times have changed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    if run_folder is None:
        return run_stages(docs, stages)
    fingerprint = " ".join(
        files.fingerprint(spark, f"{sf_dir}/{table}.parquet") for table in INPUTS
    )
    return resume_stages(docs, stages, run_folder, fingerprint)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the token ids")
    parser.add_argument(
        "--run-folder", help="where to keep finished stages for resuming"
    )
    args = parser.parse_args()
    run(get_session(), args.data, args.run_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()

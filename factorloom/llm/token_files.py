"""Read and write token ids as compact binary files for a training data loader.

Ids are remapped to their corpus-wide frequency rank, so that the 256 most frequent take one byte,
and encoded with Stream VByte. An output folder contains:

- ``ranks.bin``: the token id of each rank;
- ``tokens-*.bin``: consecutive documents, sorted by ``doc_id`` within and across files (taken in
  file name order);
- ``manifest.parquet``: each file's ``name``, ``n_tokens`` and ``start`` offset in the token stream.
  It is written last, and any file it does not list is not part of the corpus.

A token file starts with the magic bytes ``TOKSVB01`` and the document count. These are followed by
the document ids, token counts, data byte counts and a one-byte null flag per document id, then by
all control bytes and all data bytes. Integers are little-endian: 32-bit in ``ranks.bin`` and 64-bit
elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm import ragged, task_files, vbyte
from factorloom.llm.corpus import (
    BATCH_BYTES,
    Corpus,
    split_batches_by_bytes,
    map_batches,
    map_texts,
    share,
    slice_by_size,
    stored,
)
from factorloom.llm.offsets import with_exclusive_prefix_sum
from factorloom.llm.tokenizing import TextEncoder
from factorloom.sources import files

FILE_BYTES = 16 * 2**20

_MAGIC = b"TOKSVB01"
_TOKENS_PER_READER = 2**26


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write the ids to an empty folder.

    A null or empty text produces only the end id. Null document ids sort first, and ties are broken
    by a hash of the text. Texts are tokenized before the shuffle, so only compressed ids are sorted.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(files.read_text(spark, tokenizer_path))
    uri = task_files.create_output_folder(spark, folder)
    id_limit = max(encoder.id_limit, end_id + 1)
    tokenized = stored(_tokenize_documents(docs, encoder, end_id, id_limit))
    ids_by_frequency = _rank_ids_by_frequency(tokenized, id_limit)
    with task_files.publishing(f"{uri}/ranks.bin") as sink:
        sink.write(ids_by_frequency.astype("<u4"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_index, documents in enumerate(
            _group_batches_by_file(batches, file_bytes)
        ):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:06d}.bin"
            _write_file(f"{uri}/{name}", documents)
            yield {"name": [name], "n_tokens": [documents["n_tokens"].to_numpy().sum()]}

    compressed = _compress_token_ids(tokenized, ids_by_frequency, id_limit)
    sorted_docs = compressed.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    written_files = stored(
        map_batches(sorted_docs, write_partition, "name string, n_tokens long")
    )
    manifest = with_exclusive_prefix_sum(written_files, ["name"], "n_tokens", "start")
    manifest.write.parquet(f"{folder}/manifest.parquet")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` holds the original tokenizer ids as an array or, if ``packed``, as a binary value of
    little-endian unsigned 32-bit integers.
    """
    uri = files.qualify_path(spark, folder).rstrip("/")
    manifest = spark.read.parquet(f"{folder}/manifest.parquet")
    total_tokens = manifest.agg(F.sum("n_tokens")).first()[0] or 0
    num_partitions = max(
        total_tokens // _TOKENS_PER_READER, spark.sparkContext.defaultParallelism
    )
    to_column = ragged.to_binary if packed else ragged.to_lists

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rank_to_id = np.frombuffer(task_files.read_bytes(f"{uri}/ranks.bin"), "<i4")
        for entry in (row for batch in batches for row in batch.to_pylist()):
            documents = _read_file(f"{uri}/{entry['name']}")
            start = entry["start"]
            for chunk in slice_by_size(
                documents, documents["n_tokens"].to_numpy(), BATCH_BYTES // 4
            ):
                counts = chunk["n_tokens"].to_numpy()
                control, data = (
                    ragged.from_binary(chunk[column])[0]
                    for column in ("control", "data")
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    "start": start + ragged.bounds(counts)[:-1],
                    "n_tokens": counts,
                    "ids": to_column(
                        rank_to_id.take(vbyte.decode(control, data, counts)), counts
                    ),
                }
                start += counts.sum()

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartitionByRange(num_partitions, "name"), read_partition, schema
    )


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, id_limit: int
) -> DataFrame:
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> dict:
        ids, counts = broadcast_encoder.value.encode(texts)
        terminated_ids = np.insert(
            ids.astype(np.min_scalar_type(id_limit)), np.cumsum(counts), end_id
        )
        return {"ids": ragged.to_binary(terminated_ids, counts + 1)}

    texts = Corpus(docs).texts().withColumn("tie", F.xxhash64("text"))
    return map_texts(texts, tokenize, "ids binary", 2 * BATCH_BYTES)


def _rank_ids_by_frequency(tokenized: DataFrame, id_limit: int) -> np.ndarray:
    """Return the distinct token ids, most frequent first. Collects at most one row per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(id_limit, np.int64)
        for batch in split_batches_by_bytes(batches, "ids"):
            ids, _ = ragged.from_binary(batch["ids"], np.min_scalar_type(id_limit))
            counts += np.bincount(ids, minlength=id_limit)
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        tokenized.select("ids"), count_tokens, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _compress_token_ids(
    tokenized: DataFrame, ids_by_frequency: np.ndarray, id_limit: int
) -> DataFrame:
    id_to_rank = np.zeros(id_limit, np.uint32)
    id_to_rank[ids_by_frequency] = np.arange(len(ids_by_frequency))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches_by_bytes(batches, "ids", BATCH_BYTES // 4):
            ids, counts = ragged.from_binary(batch["ids"], np.min_scalar_type(id_limit))
            control, data = vbyte.encode(id_to_rank.take(ids), counts)
            sort_keys = {"doc_id": batch["doc_id"], "tie": batch["tie"]}
            yield {**sort_keys, "n_tokens": counts, "control": control, "data": data}

    schema = "doc_id long, tie long, n_tokens long, control binary, data binary"
    return map_batches(tokenized, compress, schema)


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in split_batches_by_bytes(batches, "data", min(file_bytes, BATCH_BYTES)):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= file_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _write_file(uri: str, documents: pa.RecordBatch) -> None:
    control, _ = ragged.from_binary(documents["control"])
    data, data_lengths = ragged.from_binary(documents["data"])
    doc_ids = documents["doc_id"]
    header_fields = [
        [len(documents)],
        doc_ids.fill_null(0),
        documents["n_tokens"],
        data_lengths,
    ]
    null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8)
    with task_files.publishing(uri) as sink:
        for section in (
            _MAGIC,
            np.concatenate(header_fields).astype("<i8"),
            null_flags,
            control,
            data,
        ):
            sink.write(section)


def _read_file(uri: str) -> pa.RecordBatch:
    content = task_files.read_bytes(uri)
    if not content.startswith(_MAGIC):
        raise ValueError(f"{uri} is not a token file")
    num_docs = int.from_bytes(content[8:16], "little")
    doc_ids, n_tokens, data_lengths = np.frombuffer(
        content, "<i8", 3 * num_docs, 16
    ).reshape(3, -1)
    control_lengths = (n_tokens + 3) // 4
    payload = np.frombuffer(content, np.uint8, offset=16 + 24 * num_docs)
    null_flags, control, data = np.split(
        payload, [num_docs, num_docs + control_lengths.sum()]
    )
    if len(data) != data_lengths.sum():
        raise ValueError(f"{uri} does not have the length that its header states")
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_flags.view(bool)),
            "n_tokens": n_tokens,
            "control": ragged.to_binary(control, control_lengths),
            "data": ragged.to_binary(data, data_lengths),
        }
    )

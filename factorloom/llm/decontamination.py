"""Detect benchmark contamination in a training corpus.

Texts are compared as words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. Each word n-gram of a benchmark item is a *window*, and an item with fewer than n words
is a single window. Texts are normalised to single spaces around each word, so that a window is a
plain byte string that Wu-Manber search can match exactly.

Tasks compile the benchmark into window indexes, one size-bounded partition at a time, and write
them to shared storage. The corpus is then scanned once by workers that memory-map those files. No
document is shuffled and no item is collected or broadcast, so both tables may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from factorloom.llm import ragged, task_files
from factorloom.llm.corpus import (
    BATCH_BYTES,
    Corpus,
    split_batches_by_bytes,
    limit_arrow_batches,
    map_batches,
    slice_by_size,
)
from factorloom.llm.items import PART_BYTES, partition_items
from factorloom.llm.words import NOT_ALPHANUMERIC
from factorloom.llm.wu_manber import PADDING, Matcher, build_matchers
from factorloom.workspace import create_scratch_dir

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    _SPACE if byte in NOT_ALPHANUMERIC else byte for byte in range(256)
).lower()
_MAX_ITEMS_PER_BATCH = 2**21


@dataclass(frozen=True)
class BenchmarkIndex:
    """The paths of a benchmark's window index files, and the data type of its item ids."""

    files: tuple[str, ...]
    id_type: DataType


def index_benchmark(
    benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES
) -> BenchmarkIndex:
    """Index the windows of a table of ``item_id`` and ``text``, for the application's lifetime.

    An item without words, such as a null text, has no windows. Rows with the same id, including
    null, form one item. ``part_bytes`` limits how much a task indexes at once and does not affect
    the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = benchmark.sparkSession
    items = partition_items(benchmark, part_bytes)
    output_dir = task_files.create_output_folder(
        spark, create_scratch_dir(spark, "benchmark")
    )

    def index_partition(partition: pa.Table) -> pa.Table:
        paths = []
        for arrays in _build_window_indexes(
            partition.combine_chunks().to_batches()[0], window
        ):
            paths.append(f"{output_dir}/{partition['part'][0]}-{len(paths)}.arrow")
            task_files.write_arrays(paths[-1], arrays)
        return pa.table({"file": pa.array(paths, pa.string())})

    file_rows = (
        items.groupBy("part").applyInArrow(index_partition, "file string").collect()
    )
    return BenchmarkIndex(
        tuple(row.file for row in file_rows), items.schema["item_id"].dataType
    )


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and overlap with the benchmark.

    A word is contaminated if any window match covers it. ``spans`` are the zero-based, half-open
    ranges of such words, and ``n_hit`` is their total length. ``item_ids`` lists the items with a
    matching window, in ascending order. A null or empty text has no words, and duplicate rows each
    get their own result.
    """
    id_type = to_arrow_type(index.id_type)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shards = [_WindowIndex.open(path) for path in index.files]
        for batch in split_batches_by_bytes(batches):
            texts = _NormalisedTexts.of(batch["text"])
            matches = [texts.occurrences(shard) for shard in shards]
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], **texts.coverage(matches)}
            )
            for chunk, item_ids in _iter_matched_items(matches, len(batch), id_type):
                yield result[chunk].append_column("item_ids", item_ids)

    schema = (
        "doc_id long, n_words long, n_hit long, spans array<struct<start:long,end:long>>, "
        f"item_ids array<{index.id_type.simpleString()}>"
    )
    result_df = map_batches(Corpus(docs).texts(), search_partition, schema)
    return result_df.withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, tolerance: float = 0.0
) -> DataFrame:
    """Drop rows whose fraction of contaminated words exceeds ``tolerance``, keeping all columns.

    Texts without words are kept, and duplicate rows are either all kept or all dropped.
    """
    corpus = Corpus(docs)
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = [_WindowIndex.open(path) for path in index.files]
        for batch in batches:
            for chunk in slice_by_size(
                batch, pc.binary_length(batch).to_numpy(), BATCH_BYTES
            ):
                texts = _NormalisedTexts.of(chunk)
                coverage = texts.coverage(
                    [texts.occurrences(shard) for shard in shards]
                )
                yield pa.array(coverage["n_hit"] <= tolerance * coverage["n_words"])

    return corpus.restore(corpus.rows.where(is_clean(corpus.text)))


class _WindowIndex(NamedTuple):
    """An inverted index from distinct windows to the ids of the items that contain them."""

    matcher: Matcher
    holders: pa.ListArray

    @classmethod
    def open(cls, path: str) -> _WindowIndex:
        arrays = task_files.mmap_arrays(path)
        return cls(
            Matcher(*(arrays[f].to_numpy() for f in Matcher._fields)), arrays["holders"]
        )


class _WindowMatches(NamedTuple):
    """The matches against one index shard, with the text index and word range of each."""

    holders: pa.ListArray
    windows: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _NormalisedTexts(NamedTuple):
    """Texts in one buffer, with one space between words and at least two between texts.

    ``gaps`` holds the byte offset of the space before each word. Text ``i`` contains the words from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    gaps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NormalisedTexts:
        padded = pc.binary_join_element_wise("", texts.cast("string"), "", " ")
        raw, sizes = ragged.from_binary(padded)
        normalised = np.frombuffer(
            raw.tobytes().translate(_NORMALISATION_TABLE) + b" " * PADDING, np.uint8
        )
        keep_mask = normalised != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[ragged.bounds(sizes)] = keep_mask[-PADDING:] = True
        data = normalised[keep_mask]
        gaps = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] != _SPACE))
        starts = ragged.bounds(sizes)
        starts -= np.searchsorted(np.flatnonzero(~keep_mask), starts)
        return cls(data, gaps, np.searchsorted(gaps, starts))

    def occurrences(self, shard: _WindowIndex) -> _WindowMatches:
        positions, window_ids = shard.matcher.find(self.data)
        starts = np.searchsorted(self.gaps, positions)
        ends = np.searchsorted(
            self.gaps, positions + shard.matcher.lengths[window_ids] - 1
        )
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        return _WindowMatches(shard.holders, window_ids, text_idx, starts, ends)

    def coverage(self, matches: list[_WindowMatches]) -> dict:
        """Return ``n_words``, ``n_hit`` and ``spans``, merging overlapping or adjacent ranges."""
        ranges = np.hstack(
            [np.empty((3, 0), np.int64), *(np.stack(match[2:]) for match in matches)]
        )
        text_idx, starts, ends = ranges[:, np.argsort(ranges[1])]
        max_ends = np.maximum.accumulate(ends)
        is_new_span = ragged.run_start_mask(text_idx) | (starts > np.roll(max_ends, 1))
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        text_idx = text_idx[is_new_span]
        counts = np.bincount(text_idx, minlength=len(self.bounds) - 1)
        spans = {
            "start": starts - self.bounds[text_idx],
            "end": ends - self.bounds[text_idx],
        }
        return {
            "n_words": np.diff(self.bounds),
            "n_hit": ragged.sums(ends - starts, counts),
            "spans": ragged.to_lists(spans, counts),
        }


def _build_window_indexes(items: pa.RecordBatch, window: int) -> Iterator[dict]:
    """Yield the arrays of each :class:`_WindowIndex` shard for these items."""
    data, gaps, bounds = _NormalisedTexts.of(items["text"])
    word_ends = np.flatnonzero((data[:-1] != _SPACE) & (data[1:] == _SPACE)) + 2
    word_counts = np.diff(bounds)
    widths = np.minimum(word_counts, window)
    window_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = ragged.concat_ranges(bounds[:-1], window_counts)
    item_idx = ragged.parent_indices(window_counts)
    starts = gaps[first_words]
    ends = word_ends[first_words + widths[item_idx] - 1]

    buffer = data.tobytes()
    windows = pa.array(
        map(buffer.__getitem__, map(slice, starts, ends)), pa.large_binary()
    )
    codes = windows.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first_idx = np.unique(codes, return_index=True)
    pairs = np.unique(codes << 32 | item_idx)
    postings = ragged.to_lists(
        items["item_id"].take(pairs & 0xFFFFFFFF), np.bincount(pairs >> 32)
    )
    for matcher, window_ids in build_matchers(
        data, starts[first_idx], (ends - starts)[first_idx]
    ):
        yield {**matcher._asdict(), "holders": postings.take(window_ids)}


def _iter_matched_items(
    matches: list[_WindowMatches], num_texts: int, id_type: pa.DataType
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield the matched item ids of each text, in chunks of texts to bound memory use."""
    shard_text_idx = []
    shard_postings = []
    item_counts = np.zeros(num_texts, np.int64)
    for match in matches:
        pairs = np.unique(match.texts << 32 | match.windows)
        offsets = match.holders.offsets.to_numpy()
        window_ids = pairs & 0xFFFFFFFF
        np.add.at(
            item_counts, pairs >> 32, offsets[window_ids + 1] - offsets[window_ids]
        )
        shard_text_idx.append(pairs >> 32)
        shard_postings.append((match.holders, window_ids))
    for chunk in ragged.chunk_slices(item_counts, _MAX_ITEMS_PER_BATCH):
        row_idx = [np.empty(0, np.int64)]
        ids = [pa.array([], id_type)]
        for text_idx, (postings, window_ids) in zip(shard_text_idx, shard_postings):
            in_chunk = slice(*np.searchsorted(text_idx, [chunk.start, chunk.stop]))
            flat_ids, lengths = ragged.from_lists(postings.take(window_ids[in_chunk]))
            row_idx.append(np.repeat(text_idx[in_chunk] - chunk.start, lengths))
            ids.append(flat_ids.cast(id_type))
        row_idx = np.concatenate(row_idx)
        lengths = np.bincount(row_idx, minlength=chunk.stop - chunk.start)
        yield chunk, ragged.to_lists(
            pa.concat_arrays(ids).take(np.argsort(row_idx)), lengths
        )

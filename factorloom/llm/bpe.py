"""Byte-level BPE encoding and decoding using a file of merge ranks.

Each pre-tokenized piece has a segment tree over its byte positions. A leaf holds the rank of the
pair that starts there, with the position in its low bits, so the root is the leftmost lowest-rank
pair. A merge relinks the remaining neighbours and updates three leaves, each in logarithmic time.

Encoding and decoding are both narrow transformations; only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from factorloom.llm import ragged
from factorloom.llm.corpus import (
    BATCH_BYTES,
    Corpus,
    map_batches,
    map_texts,
    share,
    slice_by_size,
)
from factorloom.llm.pieces import PreTokenizer
from factorloom.sources import files

# Standard pre-tokenization pattern. Byte pairs merge only within the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_NO_RANK = 2**31 - 1
_LOCKSTEP_WIDTH = 128
_LOCKSTEP_LEAVES = 2**16


class BytePairCodec:
    """A BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._splitter = PreTokenizer(pattern)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_RANK])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Read a ``.tiktoken`` file, which has one base64 token and its rank on each line."""
        lines = filter(None, map(str.split, files.read_text(spark, path).splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Duplicate pieces are merged only once."""
        all_pieces, piece_counts = self._splitter.split(texts)
        pieces = all_pieces.dictionary_encode()
        ids, lengths = ragged.from_lists(
            self._piece_ids(pieces.dictionary).take(pieces.indices)
        )
        return ragged.to_lists(ids, ragged.sums(lengths, piece_counts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises on out-of-vocabulary ids."""
        ids, counts = ragged.from_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError(
                "cannot decode an id that is null or outside the vocabulary"
            )
        data, lengths = ragged.from_binary(tokens)
        return ragged.to_binary(data, ragged.sums(lengths, counts))

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. A piece in the vocabulary gets that id, even if merges cannot reach it."""
        vocab_ids = pc.index_in(pieces.cast(pa.binary()), self._tokens)
        singleton_lists = ragged.to_lists(
            vocab_ids.fill_null(0), np.ones(len(pieces), np.int64)
        )
        return pc.if_else(
            vocab_ids.is_valid(), singleton_lists, self._merge_all(pieces)
        )

    def _merge_all(self, pieces: pa.Array) -> pa.ListArray:
        """Apply merges to all pieces. Each tree has a padding leaf as a sentinel for both ends."""
        data, lengths = ragged.from_binary(pieces)
        ids = self._byte_ids[data]
        starts = ragged.bounds(lengths)[:-1]
        widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = _LOCKSTEP_LEAVES // width if width <= _LOCKSTEP_WIDTH else 1
            merge = (
                self._merge_in_lockstep if width <= _LOCKSTEP_WIDTH else self._merge_one
            )
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                positions = ragged.concat_ranges(starts[batch], lengths[batch])
                leaves = ragged.concat_ranges(
                    np.arange(len(batch)) * width, lengths[batch]
                )
                tokens = np.full(len(batch) * width, _NO_TOKEN)
                tokens[leaves] = ids[positions]
                ids[positions] = merge(tokens, width)[leaves]
        is_token = ids != _NO_TOKEN
        return ragged.to_lists(
            ids[is_token].astype(np.int32), ragged.sums(is_token, lengths)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer((left << 32) + right)]

    def _forest(self, tokens: np.ndarray, width: int) -> np.ndarray:
        """Build ``n`` segment trees as the lower levels of one heap; roots start at index ``n``."""
        level = len(tokens)
        tree = np.empty(2 * level, np.int64)
        for start in range(0, level, _LOCKSTEP_LEAVES):
            leaves = np.arange(start, min(start + _LOCKSTEP_LEAVES, level))
            ranks = self._rank(tokens[leaves], tokens.take(leaves + 1, mode="wrap"))
            tree[level + leaves] = (ranks << 32) + leaves
        while level > len(tokens) // width:
            children = tree[level : 2 * level]
            tree[level // 2 : level] = np.minimum(children[::2], children[1::2])
            level //= 2
        return tree

    def _merge_in_lockstep(self, tokens: np.ndarray, width: int) -> np.ndarray:
        """Merge a batch of short pieces, applying one merge per unfinished tree at each step."""
        size = len(tokens)
        tree = self._forest(tokens, width)
        next_pos = np.roll(np.arange(size), -1)
        prev_pos = np.roll(np.arange(size), 1)
        roots = np.arange(size // width, 2 * size // width)
        while len(roots := roots[tree[roots] >> 32 != _NO_RANK]):
            rank = tree[roots] >> 32
            pos = tree[roots] & 0xFFFFFFFF
            before, removed = prev_pos[pos], next_pos[pos]
            after = next_pos[removed]
            tokens[pos], tokens[removed], next_pos[pos], prev_pos[after] = (
                rank,
                _NO_TOKEN,
                after,
                pos,
            )
            leaves = np.concatenate([before, pos, removed])
            nodes = leaves + size
            tree[nodes] = (
                self._rank(tokens[leaves], tokens[next_pos[leaves]]) << 32
            ) + leaves
            for _ in range(width.bit_length() - 1):
                min_key = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = min_key
        return tokens

    def _merge_one(self, padded: np.ndarray, width: int) -> np.ndarray:
        """Merge one long piece. Memoryviews give plain ints without storing an object per leaf."""
        tokens = memoryview(padded)
        tree = memoryview(self._forest(padded, width))
        next_pos, prev_pos = (
            memoryview(np.roll(np.arange(width, dtype=np.uint32), shift))
            for shift in (-1, 1)
        )
        while (rank := tree[1] >> 32) != _NO_RANK:
            pos = tree[1] & 0xFFFFFFFF
            before, removed = prev_pos[pos], next_pos[pos]
            after = next_pos[removed]
            tokens[pos], tokens[removed], next_pos[pos], prev_pos[after] = (
                rank,
                _NO_TOKEN,
                after,
                pos,
            )
            for leaf in (before, pos, removed):
                pair = (tokens[leaf] << 32) + tokens[next_pos[leaf]]
                node = leaf + width
                min_key = (self._merges.get(pair, _NO_RANK) << 32) + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return padded


def encode(
    docs: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, which are empty for null or empty text.

    Special tokens are not supported and are encoded as ordinary text. ``and_decode`` gives the same
    result as chaining :func:`decode`, without a second Python worker per task.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> dict:
        ids = broadcast_codec.value.encode(texts)
        return (
            {"ids": ids, "decoded": broadcast_codec.value.decode(ids)}
            if and_decode
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded binary" if and_decode else "ids array<int>"
    return map_texts(Corpus(docs).texts(), encode_batch, schema)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes, which are empty if ``ids`` is null."""
    broadcast_codec = share(encoded.sparkSession, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, ragged.from_lists(batch["ids"])[1], BATCH_BYTES // 4
            ):
                decoded = broadcast_codec.value.decode(chunk["ids"])
                yield {
                    "doc_id": chunk["doc_id"],
                    "ids": chunk["ids"],
                    "decoded": decoded,
                }

    typed_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return map_batches(
        typed_df, decode_batches, "doc_id long, ids array<int>, decoded binary"
    )

"""Batch text encoding with a ``tokenizers`` tokenizer.

Between steps, each text's token ids are packed into one binary value, which Arrow copies in bulk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm import ragged
from factorloom.llm.words import TokenizedTexts, split_words

_WORDS_PER_CALL = 256
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = (
    f" It's  12 Words,\tor\x0bFEWER:\x0cÉa b?!\r\n(c) . d;%&*$# {_LOWERCASE_LETTERS}"
)

# Latin letters followed by punctuation. Excludes İ, whose lowercase ends in a combining mark.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſ]+)(?P<marks>[.,;:!?%&*$#]*)$"


class TextEncoder:
    """Encode texts to the tokenizer's ids without adding special tokens, padding or truncating.

    Many tokenizers encode each word independently. Some also ignore case and split off punctuation,
    and some pass lowercase words straight to their model. A probe text detects which of these
    properties hold. The tokenizer is then called only on cache misses. Each cache is cleared once
    it holds more than ``memory`` word forms.
    """

    def __init__(self, tokenizer_json: str, memory: int = 2_000_000) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.id_limit = max(tokenizer.get_vocab().values()) + 1

        def with_normalisation(encoder: _CachingWordEncoder) -> _CachingWordEncoder:
            return _CachingWordEncoder(
                lambda words: encoder(_normalise_plain_words(words)), memory
            )

        full_encoder = partial(_encode_full_texts, tokenizer)
        word_encoder = _CachingWordEncoder(partial(_encode_words, tokenizer), memory)
        fast_encoder = _CachingWordEncoder(_FastPathEncoder(tokenizer), memory)
        candidates = (
            with_normalisation(fast_encoder),
            with_normalisation(word_encoder),
            word_encoder,
            full_encoder,
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self._encode = next(
            encoder
            for encoder in candidates
            if encoder(probe).equals(full_encoder(probe))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return ragged.from_binary(self._encode(texts), np.uint32)


class _FastPathEncoder:
    """Encode words, skipping expensive normalisation and splitting for all-lowercase ones."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._full = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def __call__(self, words: pa.Array) -> pa.Array:
        is_lowercase = pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$")
        lowercase_ids = _encode_words(self._bare, words.filter(is_lowercase))
        other_ids = _encode_words(self._full, words.filter(pc.invert(is_lowercase)))
        return pa.concat_arrays([other_ids, lowercase_ids]).take(
            np.argsort(pc.sort_indices(is_lowercase))
        )


class _CachingWordEncoder:
    """Encode texts word by word, calling the wrapped encoder only on cache misses."""

    def __init__(
        self, encode_uncached: Callable[[pa.Array], pa.Array], size: int
    ) -> None:
        self._encode_new = encode_uncached
        self._size = size
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._hashes) > self._size:
            self._forget()
        words = split_words(texts)
        codes, unique_hashes = pd.factorize(words.hashes(), sort=True)
        slots = np.searchsorted(self._hashes, unique_hashes)
        is_miss = slots == len(self._hashes)
        is_miss[~is_miss] = self._hashes[slots[~is_miss]] != unique_hashes[~is_miss]
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        new_ids = self._encode_new(_take_as_strings(words, word_indices[is_miss]))
        self._hashes = np.insert(self._hashes, slots[is_miss], unique_hashes[is_miss])
        self._rows = np.insert(
            self._rows, slots[is_miss], len(self._ids) + np.arange(len(new_ids))
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        rows = self._rows[slots + ragged.bounds(is_miss)[:-1]]
        ids, lengths = ragged.from_binary(self._ids.take(rows).take(codes))
        return ragged.to_binary(ids, ragged.sums(lengths, words.counts))

    def _forget(self) -> None:
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids = pa.array([], pa.binary())


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    return ragged.to_binary(
        ids, np.array([len(encoding) for encoding in encodings], np.int64)
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids, lengths = [], np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        word_ids = np.array(encoding.word_ids, np.int64)
        lengths[start : start + len(chunk)] = np.bincount(
            word_ids, minlength=len(chunk)
        )
    return ragged.to_binary(np.array(ids, np.uint32), lengths)


def _take_as_strings(words: TokenizedTexts, indices: np.ndarray) -> pa.Array:
    """Return the words at ``indices`` as strings, at a cost independent of the total word count."""
    lengths = words.ends[indices] - words.starts[indices]
    word_bytes = np.frombuffer(words.data, np.uint8)[
        ragged.concat_ranges(words.starts[indices], lengths)
    ]
    return ragged.to_binary(word_bytes, lengths).cast(pa.string())


def _normalise_plain_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain words and split off trailing punctuation. Leave other words unchanged."""
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " "), words
    )

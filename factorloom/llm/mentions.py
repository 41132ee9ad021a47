"""Extraction of candidate PII tokens, with their features and graph edges, from a batch of texts.

Most tokens are plain lower-case words in ordinary contexts. Fixing their label splits the linear
chain at those positions, so only the remaining tokens, the *mentions*, enter the graph: capitalised
tokens, tokens with a digit, values after ``:`` or ``=``, lower-case words that match a trigger
learned from tagged training data, and repeats of those.

Features are hashes of the words, affixes, shapes and punctuation around a mention. There are no
hard-coded word lists; the relevant words are learned in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm import ragged
from factorloom.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from factorloom.llm.words import WHITE_SPACE, hash_columns, split_words

LABELS = ("other", *PATTERN_KINDS, "name", "secret", "account", "address")

# The (min, max) entity weight for each feature template. Repeat and shape weights are non-positive,
# and context weights are non-negative. Affixes get a narrow symmetric range and words a wide one.
FEATURE_LIMITS = np.array([*[(-12, 0)] * 3, *[(-1, 1)] * 2, (-12, 12), *[(0, 24)] * 12])
ABSENT = 0

_SEPARATORS = WHITE_SPACE + b"\"'`=,;:<>[]{}()|!?"
# Separator classes by increasing precedence. A gap with several separators takes the highest class.
_SEPARATOR_CLASSES = (b" \t", b"\"'`<>[]{}()|", b",;", b".!?", b"\n\r\x0b\x0c", b":=")
_SPACE, _BRACKET, _COMMA, _STOP, _LINE, _ASSIGNMENT, _EDGE = range(7)
_SEPARATOR_CLASS_BY_BYTE = bytes(
    sum(i for i, chars in enumerate(_SEPARATOR_CLASSES) if byte in chars)
    for byte in range(256)
)
_PLAIN, _CAPITALISED, _CAPITALS, _NUMBER, _CODE = range(5)
_LENGTH_BINS = [2, 3, 5, 8, 12, 20]
_DIGIT_COUNT_BINS = [1, 5, 7, 9, 10, 13, 20]


class Tokens:
    """A tokenised batch of texts. ``patterns`` maps text indices to their pattern spans."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, _SEPARATORS)
        self._data = data = np.frombuffer(words.data, np.uint8)
        ends_with_period = (data[words.ends - 1] == ord(".")) & (
            words.ends - words.starts > 1
        )
        self.words = words = replace(words, ends=words.ends - ends_with_period)
        self.texts = ragged.parent_indices(words.counts)
        self.hashes = words.hashes(lower=True)
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
        self.patterns = {
            i: find_pattern_spans(texts[i].as_py()) for i in candidate_indices
        }

        sep_classes = np.frombuffer(
            words.data.translate(_SEPARATOR_CLASS_BY_BYTE), np.uint8
        )
        sep_offsets = np.flatnonzero(sep_classes)
        next_tokens = np.searchsorted(words.ends, sep_offsets, "right")
        in_gap = sep_offsets < np.append(words.starts, len(data))[next_tokens]
        self.gaps = np.zeros(len(self.hashes) + 1, np.uint8)
        np.maximum.at(self.gaps, next_tokens[in_gap], sep_classes[sep_offsets[in_gap]])
        self.gaps[words.bounds] = _EDGE

        digit_tokens = (
            np.searchsorted(words.starts, np.flatnonzero(data - 48 < 10), "right") - 1
        )
        self.digits = np.bincount(digit_tokens, minlength=len(self.hashes))
        self.is_plain = (self.digits == 0) & ~self._starts_with_capital()

    def signs(self) -> np.ndarray:
        """Return two rows of mention trigger hashes: each token and its preceding bigram."""
        prev_bigrams = hash_columns([np.roll(self.hashes, 1), np.roll(self.hashes, 2)])
        in_sentence = np.maximum(self.gaps, np.roll(self.gaps, 1))[:-1] < _STOP
        return np.stack([self.hashes, np.where(in_sentence, prev_bigrams, self.hashes)])

    def labels(self, spans_by_text: Mapping[int, Iterable[Span]]) -> np.ndarray:
        """Convert spans, keyed by text index, to a label ID for each token."""
        labels = np.zeros(len(self.hashes), np.int8)
        for text_idx, spans in spans_by_text.items():
            byte_offsets = self.character_starts(text_idx) if spans else None
            for kind, start, end in spans:
                token_start = np.searchsorted(
                    self.words.ends, byte_offsets[start], "right"
                )
                token_end = np.searchsorted(self.words.starts, byte_offsets[end])
                labels[token_start:token_end] = LABELS.index(kind)
        return labels

    def character_starts(self, text_idx: int) -> np.ndarray:
        """Return the byte offset of each code point in a text, then the offsets just past it."""
        start, end = np.append(
            self.words.text_starts[text_idx : text_idx + 2], len(self._data)
        )[:2]
        return start + np.flatnonzero(self._data[start:end] & 0xC0 != 0x80)

    def _starts_with_capital(self) -> np.ndarray:
        """Flag capitalised tokens. Handles 1- and 2-byte UTF-8 only (e.g. Latin, Greek, Cyrillic)."""
        first, second = (
            self._data[self.words.starts + offset].astype(np.int32) for offset in (0, 1)
        )
        two_byte_codes = (first & 31) << 6 | second & 63
        code_points = np.select(
            [first < 128, first >> 5 == 0b110], [first, two_byte_codes]
        )
        return np.array([chr(code).isupper() for code in range(2**11)])[code_points]


class Mentions:
    """Candidate mentions with their token indices (``places``), ``features`` and graph edges.

    ``triggers`` holds the hashes from :meth:`Tokens.signs` that make a plain word a mention.
    """

    def __init__(self, tokens: Tokens, triggers: pd.Index) -> None:
        self._tokens = tokens
        pattern_labels = tokens.labels(tokens.patterns)
        has_trigger = (
            (triggers.get_indexer(tokens.signs().ravel()) >= 0)
            .reshape(2, -1)
            .any(axis=0)
        )
        is_candidate = tokens.is_plain & (
            has_trigger | (tokens.gaps[:-1] == _ASSIGNMENT)
        )
        token_keys = tokens.hashes + tokens.texts.astype(np.uint64)
        is_long = tokens.words.ends - tokens.words.starts >= 6
        is_repeat = pd.Index(token_keys).isin(token_keys[is_candidate & is_long])
        self.places = positions = np.flatnonzero(
            ~tokens.is_plain | is_candidate | is_repeat | (pattern_labels > 0)
        )
        self.matched = pattern_labels[positions]
        digit_counts = tokens.digits[positions]

        stripped = pc.replace_substring_regex(tokens.words.take(positions), "[.-]", "")
        lengths = pc.utf8_length(stripped).to_numpy()
        is_plain = tokens.is_plain[positions]
        is_upper = np.asarray(pc.utf8_is_upper(stripped))
        conditions = [
            is_plain,
            (digit_counts == 0) & is_upper,
            digit_counts == 0,
            digit_counts >= lengths - 1,
        ]
        shapes = np.select(
            conditions, [_PLAIN, _CAPITALS, _CAPITALISED, _NUMBER], _CODE
        )

        gaps = tokens.gaps[positions]
        after_initial = np.roll(is_upper & (lengths == 1), 1)
        in_number = (shapes == _NUMBER) & (np.roll(shapes, 1) == _NUMBER)
        can_join = (
            (gaps == _SPACE)
            | (gaps == _STOP) & after_initial
            | (gaps == _BRACKET) & in_number
        )
        is_adjacent = (np.diff(positions, prepend=-2) == 1) & ragged.run_start_mask(
            tokens.hashes[positions]
        )
        self._continues = can_join & is_adjacent
        self.chain = np.flatnonzero(self._continues) - np.array([[1], [0]])

        word_ids = pc.utf8_lower(stripped).dictionary_encode().indices.to_numpy()
        linkable = np.flatnonzero(lengths >= np.where(shapes == _CAPITALISED, 3, 6))
        group_keys = tokens.texts[positions[linkable]] << 32 | word_ids[linkable]
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        first_mentions = np.arange(len(positions))
        first_mentions[linkable] = linkable[first_indices[group_ids]]
        repeats = np.flatnonzero(first_mentions != np.arange(len(positions)))
        self.skips = np.stack([first_mentions[repeats], repeats])

        length_bins = np.digitize(
            np.where(digit_counts > 0, lengths, lengths.clip(max=12)), _LENGTH_BINS
        )
        self.features = self._features(
            shapes, length_bins, digit_counts, first_mentions
        )

    def spans(self, labels: np.ndarray) -> list[tuple[int, Span, slice]]:
        """Merge adjacent mentions with the same entity label into (text index, span, mention slice)."""
        first = np.flatnonzero(~self._continues | ragged.run_start_mask(labels))
        last = np.append(first, len(labels))[1:] - 1
        first, last = first[labels[first] > 0], last[labels[first] > 0]
        entities = []
        words = self._tokens.words
        text_indices = self._tokens.texts[self.places[first]]
        for text_idx in np.unique(text_indices).tolist():
            runs = slice(*np.searchsorted(text_indices, [text_idx, text_idx + 1]))
            byte_offsets = [
                words.starts[self.places[first[runs]]],
                words.ends[self.places[last[runs]]],
            ]
            starts, ends = np.searchsorted(
                self._tokens.character_starts(text_idx), byte_offsets
            ).tolist()
            for first_idx, last_idx, start, end in zip(
                first[runs], last[runs], starts, ends
            ):
                entities.append(
                    (
                        text_idx,
                        Span(LABELS[labels[first_idx]], start, end),
                        slice(first_idx, last_idx + 1),
                    )
                )
        return entities

    def _features(
        self,
        shapes: np.ndarray,
        length_bins: np.ndarray,
        digit_counts: np.ndarray,
        first_mentions: np.ndarray,
    ) -> np.ndarray:
        """Return one row of feature hashes per template, with ``ABSENT`` where it does not apply.

        Skip edges pool evidence across a word's mentions. All features except the first are
        therefore deduplicated per word and text, so that repetition alone cannot produce an entity
        or outweigh a single informative context.
        """
        tokens, positions = self._tokens, self.places
        word = {
            offset: tokens.hashes.take(positions + offset, mode="clip")
            for offset in range(-3, 3)
        }
        gap = {
            offset: tokens.gaps.take(positions + offset, mode="clip")
            for offset in range(-2, 3)
        }
        in_text = {offset: gaps != _EDGE for offset, gaps in gap.items()}
        in_sentence = {
            offset: (gaps < _STOP) | (gaps == _ASSIGNMENT)
            for offset, gaps in gap.items()
        }
        is_first = first_mentions == np.arange(len(positions))

        starts = tokens.words.starts[positions]
        ends = tokens.words.ends[positions]
        prefixes = replace(
            tokens.words, starts=starts, ends=np.minimum(starts + 3, ends)
        )
        suffixes = replace(tokens.words, starts=np.maximum(ends - 3, starts), ends=ends)
        # A multi-token number uses its total digit count and the words before its first token.
        run_starts = np.flatnonzero(
            ~self._continues
            | ragged.run_start_mask(digit_counts > 0)
            | (digit_counts == 0)
        )
        run_lengths = np.diff(run_starts, append=len(positions))
        digit_bins = np.digitize(
            np.repeat(ragged.sums(digit_counts, run_lengths), run_lengths),
            _DIGIT_COUNT_BINS,
        )
        run_start = np.repeat(run_starts, run_lengths)
        is_value = gap[0] == _ASSIGNMENT
        has_context = np.logical_and.accumulate(
            [in_sentence[-lag][run_start] & (digit_counts > 0) for lag in range(3)]
        )
        last_key_part, prev_key_part = self._key_parts(is_value)
        prev_shape = np.where(self._continues, np.roll(shapes, 1), _PLAIN)

        templates = [
            (~is_first, [word[0]]),
            (is_first, []),
            (
                is_first,
                [length_bins, np.isin(gap[0], (_STOP, _LINE, _EDGE)), self._continues],
            ),
            (is_first, [word[0]]),
            (is_first & (digit_counts == 0), [prefixes.hashes(lower=True)]),
            (is_first & (digit_counts == 0), [suffixes.hashes(lower=True)]),
            (self.matched > 0, [self.matched]),
            (in_text[0], [word[-1], gap[0], self._continues & (gap[0] == _STOP)]),
            (in_text[0] & in_text[-1], [word[-2], word[-1], gap[0]]),
            (self._continues & in_text[-1], [word[-2], gap[-1], prev_shape]),
            (in_sentence[1], [word[1], gap[1]]),
            (in_sentence[1] & in_sentence[2], [word[1], word[2]]),
            (is_value, [last_key_part]),
            (is_value, [last_key_part, length_bins]),
            (is_value, [prev_key_part, last_key_part]),
            *(
                (has_context[lag - 1], [word[-lag][run_start], digit_bins])
                for lag in (1, 2, 3)
            ),
        ]
        features = np.zeros((len(templates), len(positions)), np.uint64)
        for i, (mask, columns) in enumerate(templates):
            indices = np.flatnonzero(mask)
            hashes = hash_columns(
                [8 * i + shapes[indices], *(column[indices] for column in columns)]
            )
            is_duplicate = pd.Index(
                hashes + first_mentions[indices].astype(np.uint64)
            ).duplicated() & (i > 0)
            features[i, indices[~is_duplicate]] = hashes[~is_duplicate]
        return features

    def _key_parts(self, is_value: np.ndarray) -> np.ndarray:
        """Hash the last two parts of the key preceding each value, e.g. in ``db_adminPass``."""
        keys = self._tokens.words.take(self.places[is_value] - 1)
        parts = split_words(
            pc.replace_substring_regex(keys, "([a-z])([A-Z])", r"\1 \2"), b" _-./$"
        )
        hashes = parts.hashes(lower=True)
        result = np.zeros((2, len(is_value)), np.uint64)
        for offset, row in enumerate(result, start=1):
            has_part = parts.counts >= offset
            row[np.flatnonzero(is_value)[has_part]] = hashes[
                parts.bounds[1:][has_part] - offset
            ]
        return result

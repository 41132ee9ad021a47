"""Pre-tokenization: split texts into the pieces within which BPE merges apply."""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Unicode guarantees that this code point will never be assigned.
_NONCHARACTER = "\uffff"


class PreTokenizer:
    """Splits texts into regex matches, classifying letters and numbers as tiktoken does.

    The ``regex`` package often supports a newer Unicode version. Characters unknown to tiktoken are
    treated as unassigned, so a model served through tiktoken sees the token ids it was trained on.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        unsupported_chars = _find_unsupported_characters()
        self._too_new = f"[{unsupported_chars}{_NONCHARACTER}]"
        self._masks = dict.fromkeys(map(ord, unsupported_chars), _NONCHARACTER)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pieces of all texts and the number of pieces per text."""
        needs_masking = pc.match_substring_regex(texts, self._too_new).to_pylist()
        pieces = list(map(self._pieces, texts.to_pylist(), needs_masking))
        counts = np.array([len(text_pieces) for text_pieces in pieces], np.int64)
        return pa.array(list(chain.from_iterable(pieces)), pa.string()), counts

    def _pieces(self, text: str, needs_masking: bool) -> list[str]:
        if needs_masking or self._pattern.groups:
            matches = self._pattern.finditer(text.translate(self._masks))
            return [text[match.start() : match.end()] for match in matches]
        return self._pattern.findall(text)


def _find_unsupported_characters() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in tiktoken.

    This relies on a tiktoken encoding dropping any input that its pattern does not match.
    """
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(assigned_chars)).decode()

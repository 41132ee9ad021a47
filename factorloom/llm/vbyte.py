"""Stream VByte codec: one to four data bytes per 32-bit integer, with lengths stored separately.

A control byte encodes the lengths of four integers in two bits each, lowest bits first. Every list
is zero-padded to a multiple of four, so it starts on a control byte and can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorloom.llm import ragged

# For each control byte: which of the 16 little-endian bytes of its four integers are stored.
_STORED_BYTE_MASKS = np.array(
    [
        [byte <= (control >> 2 * slot) & 3 for slot in range(4) for byte in range(4)]
        for control in range(256)
    ]
)
_DATA_BYTES_BY_CONTROL = _STORED_BYTE_MASKS.sum(axis=1)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list and return its control bytes and data bytes as two binary columns."""
    control_lengths = (lengths + 3) // 4
    padded = np.zeros(4 * control_lengths.sum(), "<u4")
    padded[_non_padding_mask(lengths)] = values
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        extra_bytes[::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    data_lengths = ragged.sums(_DATA_BYTES_BY_CONTROL[control], control_lengths)
    return ragged.to_binary(control, control_lengths), ragged.to_binary(
        data, data_lengths
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive lists into a flat array, using one table lookup per control byte."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[_non_padding_mask(lengths)]


def _non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    padding = -lengths % 4
    ends = np.cumsum(lengths + padding)
    mask = np.ones((lengths + padding).sum(), bool)
    mask[ragged.concat_ranges(ends - padding, padding)] = False
    return mask

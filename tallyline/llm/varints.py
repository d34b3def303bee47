"""Unsigned varint (LEB128) encoding: seven bits per byte, least significant first, with the high bit as continuation."""

import numpy as np
import pyarrow as pa

from tallyline.llm.texts import binary_array, sizes_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode `values` as varints, returning one binary element per range between consecutive `offsets`."""
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    byte_offsets = sizes_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(positions):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return binary_array(data, byte_offsets[offsets])


def unpack(data: np.ndarray) -> np.ndarray:
    """Decode all varints in a byte array."""
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = (data[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 127)
    shift = 7
    while len(pending):
        next_bytes = data[starts[pending] + shift // 7]
        values[pending] |= (next_bytes & 127).astype(np.int64) << shift
        pending = pending[next_bytes > 127]
        shift = shift + 7
    return values

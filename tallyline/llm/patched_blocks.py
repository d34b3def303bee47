"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores `BLOCK_SIZE` values as differences from the block minimum, bit-packed at the width needed for a given
percentile of the differences. The high bits of outliers that exceed this width are stored in an exception list. The
block layout is little-endian:

=====================  =================================================================
minimum                4 bytes
width                  1 byte
exceptions             1 byte: number of exceptions
patch size             1 byte: bytes needed for the largest exception's high bits
differences            `BLOCK_SIZE` * width bits, least significant bit first
exception list         per exception: position (1 byte), high bits (patch size bytes)
=====================  =================================================================
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.texts import sizes_to_offsets

BLOCK_SIZE = 256

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's byte size. A partial final block is padded with its last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    differences = blocks - minima[:, None]
    percentile_index = math.ceil(percentile / 100 * BLOCK_SIZE) - 1
    widths = _bit_length(np.sort(differences, axis=1)[:, percentile_index])
    high_bits = differences >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    counts = np.bincount(block_ids, minlength=len(blocks))
    patch_sizes = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = _HEADER.itemsize + widths * (BLOCK_SIZE // 8) + counts * (1 + patch_sizes)
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays([minima, widths, counts, patch_sizes], dtype=_HEADER)
    _sliding_windows(data, _HEADER.itemsize)[starts] = np.frombuffer(
        headers.tobytes(), np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        _sliding_windows(data, width * BLOCK_SIZE // 8)[
            starts[mask] + _HEADER.itemsize
        ] = _pack_bits(differences[mask], width)

    offsets = _exception_offsets(starts, headers)
    patches = high_bits[block_ids, positions]
    data[offsets] = positions
    for byte in range(patch_sizes.max()):
        has_byte = patch_sizes[block_ids] > byte
        data[offsets[has_byte] + 1 + byte] = (patches[has_byte] >> 8 * byte).astype(
            np.uint8
        )
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets `starts` in `data` into a flat array of values."""
    headers = _sliding_windows(data, _HEADER.itemsize)[starts].view(_HEADER)[:, 0]
    widths = headers["width"]
    values = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        values[mask] = _unpack_bits(
            _sliding_windows(data, width * BLOCK_SIZE // 8)[
                starts[mask] + _HEADER.itemsize
            ],
            width,
        )

    offsets = _exception_offsets(starts, headers)
    block_ids = np.repeat(np.arange(len(starts)), headers["exceptions"])
    patches = np.zeros(len(offsets), np.uint32)
    for byte in range(headers["patch_size"].max()):
        has_byte = headers["patch_size"][block_ids] > byte
        patches[has_byte] |= (
            data[offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_ids, data[offsets]] |= patches << widths[block_ids]
    return (values + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row i holds the `size` bytes starting at offset i."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _exception_offsets(starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    widths, counts, patch_sizes = (
        headers[field].astype(np.int64)
        for field in ("width", "exceptions", "patch_size")
    )
    entry_indices = np.arange(counts.sum()) - np.repeat(
        sizes_to_offsets(counts)[:-1], counts
    )
    list_starts = starts + _HEADER.itemsize + widths * (BLOCK_SIZE // 8)
    return np.repeat(list_starts, counts) + entry_indices * np.repeat(
        1 + patch_sizes, counts
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value, vectorized over groups of 32 values that each fill `width` words."""
    groups = np.ascontiguousarray((blocks & np.uint32(2**width - 1)).reshape(-1, 32).T)
    words = np.zeros((width, groups.shape[1]), "<u4")
    for position, values in enumerate(groups):
        word, bit = divmod(position * width, 32)
        words[word] |= values << bit
        if bit + width > 32:
            words[word + 1] |= values >> 32 - bit
    return words.T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    groups = np.empty((32, words.shape[1]), np.uint32)
    for position in range(32):
        word, bit = divmod(position * width, 32)
        groups[position] = words[word] >> bit
        if bit + width > 32:
            groups[position] |= words[word + 1] << 32 - bit
    return (groups & np.uint32(2**width - 1)).T.reshape(-1, BLOCK_SIZE)

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block occupies a whole number of little-endian 64-bit words:

====================  ==================================================================
1 word                minimum (32 bits), width, number of exceptions, bytes per high part
2 * width words       the low ``width`` bits of each value's delta from the minimum
the rest, zero-padded per exception: its position (1 byte), then its remaining high bits
====================  ==================================================================
"""

import math

import numpy as np

from windtally.llm.arrays import offsets_of, concat_ranges

BLOCK_SIZE = 128
WORD_DTYPE = np.dtype("<u8")

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "<u2")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded words and the word offsets of the blocks.

    Each block uses the smallest bit width that fits ``percentile`` percent of the deltas from its
    minimum. A partial final block is padded with its minimum.
    """
    if remainder := len(values) % BLOCK_SIZE:
        values = np.pad(
            values,
            (0, BLOCK_SIZE - remainder),
            constant_values=values[-remainder:].min(),
        )
    blocks = values.reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_length(
        sorted_deltas[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1]
    )
    high_bytes = (_bit_length(sorted_deltas[:, -1]) - widths + 7) // 8
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_indices, positions = np.divmod(np.flatnonzero(deltas > masks), BLOCK_SIZE)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    offsets = offsets_of(
        1 + 2 * widths + (exception_counts * (1 + high_bytes) + 7) // 8
    )
    starts = offsets[:-1]
    words = np.zeros(offsets[-1], WORD_DTYPE)
    headers = np.rec.fromarrays(
        [minima, widths, exception_counts, high_bytes], dtype=_HEADER_DTYPE
    )
    words[starts] = headers.view(WORD_DTYPE)
    low_bits = deltas & masks
    for width in map(int, np.unique(widths[widths > 0])):
        has_width = widths == width
        words[starts[has_width, None] + 1 + np.arange(2 * width)] = _pack_bits(
            low_bits[has_width], width
        )

    raw_bytes = words.view(np.uint8)
    exception_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    raw_bytes[exception_offsets] = positions
    high_bits = deltas[block_indices, positions] >> widths[block_indices]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        raw_bytes[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return words, offsets


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the word offsets in ``starts``, returning 128 values per block."""
    headers = words[starts].view(_HEADER_DTYPE)
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in map(int, np.unique(widths[widths > 0])):
        has_width = widths == width
        deltas[has_width] = _unpack(
            words[starts[has_width, None] + 1 + np.arange(2 * width)], width
        )

    raw_bytes = words.view(np.uint8)
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    exception_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    high_bits = np.zeros(len(exception_offsets), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        high_bits[has_byte] |= (
            raw_bytes[exception_offsets[has_byte] + 1 + byte].astype(np.int64)
            << 8 * byte
        )
    deltas[block_indices, raw_bytes[exception_offsets]] |= (
        high_bits << widths[block_indices]
    ).astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _exception_offsets(
    starts: np.ndarray,
    widths: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> np.ndarray:
    """Return the byte offset of each exception in each block."""
    base_offsets = 8 * (starts + 1 + 2 * widths)
    ranks = concat_ranges(np.zeros_like(exception_counts), exception_counts)
    return np.repeat(base_offsets, exception_counts) + ranks * np.repeat(
        1 + high_bytes, exception_counts
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 values into ``width`` words, vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 64).T, dtype=WORD_DTYPE)
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= values << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.reshape(-1, 2 * width)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane in range(64):
        word_index, shift = divmod(lane * width, 64)
        values = words[word_index] >> shift
        if shift + width > 64:
            values |= words[word_index + 1] << (64 - shift)
        lanes[lane] = values & ((1 << width) - 1)
    return lanes.T.reshape(-1, BLOCK_SIZE)

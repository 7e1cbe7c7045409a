"""Vectorized ASCII whitespace tokenization and word hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = np.frombuffer(
        b"".join((b"\0", text.translate(_IS_WORD_BYTE), b"\0")), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def word_hashes(texts: pa.Array) -> pa.ListArray:
    """Compute a 64-bit hash for every word in each binary text.

    A word of up to 16 bytes is fully determined by its length and its first and last eight bytes, so
    these are hashed in bulk. Longer words are hashed individually.
    """
    rows = texts.to_pylist()
    data = b" ".join([*rows, b" " * 8])
    starts, ends = word_spans(data)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _mix_bits(
        (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * _STEP
    )
    over_8_indices = np.flatnonzero(lengths > 8)
    hashes[over_8_indices] = _mix_bits(
        hashes[over_8_indices] ^ uint64_view[ends[over_8_indices] - 8]
    )
    over_16_indices = over_8_indices[lengths[over_8_indices] > 16]
    long_words = (
        data[start:end]
        for start, end in zip(
            starts[over_16_indices].tolist(), ends[over_16_indices].tolist()
        )
    )
    hashes[over_16_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    )
    return pa.ListArray.from_arrays(
        starts.searchsorted(np.cumsum([0, *(len(row) + 1 for row in rows)])), hashes
    )

"""Whole-batch text primitives on NumPy arrays.

An Arrow batch of texts is one byte buffer plus offsets. The functions here
find words in that buffer and hash them without a Python loop over words.
Hashes are 64 bits wide, so different words share a hash with a chance of
about ``n * n / 2**65`` among ``n`` distinct words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds memory
# whatever the batch size; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
# Bytes hashed at a time; keeps the temporary arrays in the CPU cache.
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def freeing(batches: Iterator) -> Iterator:
    """``batches`` of one task; at its end, freed memory goes back to the system.
    Python workers live on between tasks, and would keep it from other stages."""
    try:
        yield from batches
    finally:
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory otherwise
            trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive slices; NULL is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    payload = column.buffers()[2]
    data = np.frombuffer(payload, np.uint8) if payload is not None and payload.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        step = np.full(size, _BASE, np.uint64)
        back = np.full(size, _BASE_INVERSE, np.uint64)
        step[0] = back[0] = 1
        _powers = np.multiply.accumulate(step), np.multiply.accumulate(back)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span; spans are sorted and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        power, inverse = _power_table(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[low:high]] * power[:high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        first = last
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first
    word (one more entry closes the last text). ``is_word`` says for each of
    the 256 byte values whether it belongs to words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A text's end also ends its last word, even if the next text begins with one.
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return s, e, np.searchsorted(s, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count] * _PLACE[0]
    for i in range(1, size):
        total += words[i:i + count] * _PLACE[i]
    return mix(total + np.uint64(size))

"""Hashed word shingles of many texts at once, with numpy.

A word is a run of bytes other than ASCII white space. A shingle is ``width``
successive words; a text of fewer words is one shingle, and a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
# Bytes hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, base))))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial sums over the bytes before each place, and the factors that
    move a difference of two sums back to place 0: equal strings then give
    equal numbers wherever they stand."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUE[data] * _powers(_STEP, len(data))[:-1])))
    return sums, _powers(_BACK, len(data))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) for successive stretches of texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text."""
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, back = prefix_sums(data)
    hashes = mixed((sums[end] - sums[start]) * back[start])
    return hashes, np.searchsorted(start, offsets)


def shingle_counts(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count), sorted by text and hash."""
    words, before = word_hashes(data, offsets)
    n = np.diff(before)
    shingles = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), shingles)
    at = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles) + before[:-1][text]
    padded, stop = np.concatenate((words, np.zeros(width, np.uint64))), before[1:][text]
    value = np.zeros(len(at), np.uint64)
    for j in range(width):
        value = value * _STEP + np.where(at + j < stop, padded[at + j], np.uint64(0))
    value = mixed(value)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(fresh)
    return text[first], value[first], np.diff(np.append(first, len(text)))


def similarity(left: pa.Array, right: pa.Array, repeats: bool = False, width: int = WIDTH) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: shared shingle
    weight over all. A shingle weighs 1, or as often as it occurs with
    ``repeats``. Two texts without shingles score 1."""
    out = np.ones(len(left))
    both = pa.concat_arrays([left.cast(pa.large_binary()), right.cast(pa.large_binary())])
    # Interleaved, so that the two texts of a pair are neighbours.
    both = both.take(pa.array(np.arange(2 * len(left)).reshape(2, -1).T.ravel()))
    for pair in range(0, len(left), 256):
        chunk = pa.concat_arrays([both.slice(2 * pair, 512)])
        texts, values, counts = [], [], []
        for first, data, offsets in blocks(chunk):
            text, value, count = shingle_counts(data, offsets, width)
            texts.append(text + first)
            values.append(value)
            counts.append(count if repeats else np.ones_like(count))
        text, value, count = map(np.concatenate, (texts, values, counts))
        order = np.lexsort((value, text // 2))
        pairs, value, count = text[order] // 2, value[order], count[order]
        met = np.flatnonzero((pairs[1:] == pairs[:-1]) & (value[1:] == value[:-1]))
        size = len(chunk) // 2
        shared = np.bincount(pairs[met], np.minimum(count[met], count[met + 1]), size)
        total = np.bincount(pairs, count, size) - shared
        out[pair : pair + size] = np.where(total > 0, shared / np.maximum(total, 1), 1.0)
    return out

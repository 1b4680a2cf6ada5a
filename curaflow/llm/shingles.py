"""Sets of word shingles, computed over whole batches of texts with NumPy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text's
set holds a 64-bit hash of every five consecutive words; a shorter text has one shingle
of all its words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20  # the arrays made for a slice take some fifty times as much
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, length: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64; kept for later slices."""
    table = _powers.get(name)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = table = np.cumprod(table, dtype=np.uint64)
    return table[:length]


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the joined texts, and where each word starts."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = edge[-1] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    last = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", BASE, len(data)), out=sums[1:])
    back = _power("down", pow(BASE, -1, 1 << 64), len(data))
    return mix((sums[last] - sums[first]) * back[first]), first


def _sets_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS if len(runs) else 0):
        runs = mix(runs + words[k:len(runs) + k])
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= WORDS:
            yield np.unique(runs[start:end - WORDS + 1])
        else:
            whole = np.full(1 if end > start else 0, end - start, dtype=np.uint64)
            for word in words[start:end]:
                whole = mix(whole + word)
            yield whole


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the joined texts, and where each text's words begin and end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    words, at = _words(data, offsets[:-1][offsets[:-1] < len(data)])
    return words, np.searchsorted(at, offsets)


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes and their offsets, some megabytes at a time; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        yield data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, in order; a null text has none."""
    for data, offsets in text_slices(texts):
        yield from _sets_of(data, offsets)

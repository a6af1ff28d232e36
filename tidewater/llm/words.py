"""Words and word shingles of many texts at once, hashed with numpy array operations."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 2**64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


class SpanHasher:
    """Hashes of any byte span of ``data`` in constant time from one prefix sum.

    Equal spans hash alike wherever they stand, also in other texts."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(len(data)), out=self.sums[1:])
        self.back = powers(len(data) + 1, inverse(_BASE))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without bytes marked in ``gaps``, by default
    ASCII white space) of all texts, and the index of each text's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = gaps[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = ~space[edges]
    last[edges[1:] - 1] = ~space[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as its one shingle; a text without
    words has none."""
    starts, ends, first = word_spans(data, offsets)
    words = SpanHasher(data, _LOWER)(starts, ends)
    joined = words.copy()
    for k in range(1, width):
        joined[:-k] += words[k:] * np.uint64(2 * k + 1) * _BASE
    joined = mix(joined)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            whole = (words[a:b] * (2 * np.arange(b - a, dtype=np.uint64) + np.uint64(1))).sum(dtype=np.uint64)
            out.append(mix(np.array([whole + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

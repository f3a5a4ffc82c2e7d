"""64-bit hashes of words and word n-grams for many texts at once.

A word's hash is a polynomial in its bytes, so the difference of two prefix
sums gives it for any stretch of the buffer without a loop over words. Only
NumPy runs here; Spark deals out the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64


def byte_mask(codes: list[int]) -> np.ndarray:
    """Which of the 256 byte values are among ``codes``."""
    out = np.zeros(256, bool)
    out[codes] = True
    return out


#: Bytes that end a word: the six ASCII white-space characters.
SPACES = byte_mask([9, 10, 11, 12, 13, 32])
#: Bytes that end a word made of letters: all of ASCII but its letters.
NOT_LETTERS = byte_mask([b for b in range(128) if not chr(b).isalpha()])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of each number (the finaliser of SplitMix64)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache
def _byte_values(seed: int) -> np.ndarray:
    values = mix(np.arange(1 + 256 * seed, 257 + 256 * seed, dtype=np.uint64) * U(0xD1342543DE82EF95))
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


def _powers(n: int, base: int) -> np.ndarray:
    out = np.ones(max(n, 1), np.uint64)
    done, factor = 1, base
    while done < n:
        out[done : 2 * done] = out[: min(done, n - done)] * U(factor)
        done, factor = 2 * done, factor * factor % 2**64
    return out


class Words:
    """The words of a batch: where they begin and end, and whose they are.

    ``first[i]`` is the number of words before text ``i``; ASCII upper case
    counts as lower case. Another ``seed`` gives other hashes.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, separators: np.ndarray = SPACES, seed: int = 0):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = ends[:-1]
        begins[edge] = inside[edge]  # a text's first byte never continues a word
        stops = np.zeros(len(data) + 1, bool)
        stops[1:] = inside[:-1]
        stops[:-1] &= ~inside[:-1] | begins[:-1]
        self.start = np.flatnonzero(begins)
        self.stop = np.flatnonzero(stops)
        self.first = np.searchsorted(self.start, ends)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(seed)[data] * _powers(len(data), _BASE), out=self._sums[1:])
        self._shift = _powers(len(data) + 1, _INVERSE)[self.start]

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``letters`` bytes (0 where it has no more than those)."""
        stop = self.stop if letters is None else np.minimum(self.start + letters, self.stop)
        size = (stop - self.start).astype(np.uint64)
        found = mix((self._sums[stop] - self._sums[self.start]) * self._shift + size * U(0xA0761D6478BD642F))
        return found if letters is None else np.where(self.stop - self.start > letters, found, U(0))


def shingle_sets(data: np.ndarray, ends: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams of words, as sorted hashes.

    A text with fewer than ``n`` words has one: its whole word sequence. A
    text without words has none.
    """
    words = Words(data, ends)
    hashes, first = words.hashes(), words.first
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n if len(grams) else 0):
        grams = mix(grams * U(_BASE) + hashes[i : i + len(grams)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for i in range(a, b):
                short = mix(short * U(_BASE) + hashes[i])
            out.append(short)
    return out

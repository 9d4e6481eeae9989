"""Vectorised 64-bit fingerprints of runs of symbols.

A run's fingerprint is a polynomial in an odd base modulo 2**64, taken from
prefix sums, so that the fingerprints of all windows of a text cost a few
array operations.  Symbols are 64-bit codes: random ones for bytes, the
word's own fingerprint for words.

Two regular patterns of 1,024 symbols or more can share such a fingerprint.
Windows are shorter; words may not be, so long ones are hashed one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; one-to-one."""
    for factor in (0xD6E8FEB86659FD93, 0xD6E8FEB86659FD93):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


#: A random 64-bit code for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Runs:
    """Fingerprints of any runs of one code array."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, int(len(codes) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(raw + (end - start).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """The fingerprint of every run of ``length`` codes, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:n])


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word and the words' offsets per row.

    ``is_word`` tells for each byte value whether it belongs to words; words
    never cross rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    last = first[1:] - 1
    closes[last] = inside[last]
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


#: Bytes of a word from which on it is hashed on its own.
LONG_WORD = 64


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word, the same wherever the word stands."""
    codes = Runs(BYTE_CODES[data])(starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        codes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return codes


#: Bytes outside white space (space and 0x09-0x0D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

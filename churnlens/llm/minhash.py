"""MinHash signatures of byte and word shingles, for numpy arrays of hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_WORDS_KEPT = 500_000

#: Lower-cases A to Z and turns every other ASCII character but digits into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """Random odd 32-bit factors, one per hash function."""
    return np.random.default_rng(seed).integers(0, 1 << 31, n, dtype="u4") * np.uint32(2) + np.uint32(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits and keep 32 of them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype("u4")


class WordHashes(dict):
    """Remembers the hashes of recent words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; a shorter text is one shingle, a wordless one has none."""
    words = text.translate(WORD_BYTES).split()
    h = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    if not len(h):
        return np.zeros(0, "u4")
    size = min(size, len(h))
    total = np.zeros(len(h) - size + 1, "u8")
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + h[i : i + len(total)]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the shingles."""
    least = np.full(len(factors), 0xFFFFFFFF, "u4")
    for i in range(0, len(shingles), 512):
        x = shingles[i : i + 512, None] * factors
        np.minimum(least, (x ^ (x >> np.uint32(15))).min(axis=0), out=least)
    return least

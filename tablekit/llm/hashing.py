"""64-bit hashes of words and of runs of words, computed in bulk inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """Remembers the hashes of words; forgets them all when there are more than ``most``."""

    def __init__(self, most: float = 300_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` (up to five) neighbouring words, given the words' hashes."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + n] * FACTORS[i]
    return mixed(total)

"""Hashed terms of whole texts, as NumPy arrays, for the linear and factorised text models.

Everything here runs inside Spark tasks on one text at a time; memory is bound
by the longest text and by the size limit of the word memo.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np

WORDS_AND_MARKS = re.compile(r"\w+|[^\w\s]+")
WORDS = re.compile(r"\w+")

#: Odd multiplier that mixes neighbouring word hashes into one n-gram hash.
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the 32-bit hash of each word; forgets everything once ``limit`` words are held."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: Iterable[str]) -> np.ndarray:
        """Hashes of the words, in order."""
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64)


def ngram_buckets(word_hashes: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Distinct buckets of the word n-grams of one to ``longest`` words, sorted.

    A word that follows itself forms the same pair whichever word it is, so
    that a model can learn that stuttering texts are poor ones.
    """
    shift = np.uint64(64 - bits)
    rolled = word_hashes * _MIX
    found = [rolled >> shift]
    for n in range(2, longest + 1):
        if len(word_hashes) < n:
            break
        rolled = (rolled[:-1] ^ word_hashes[n - 1 :]) * _MIX
        if n == 2:
            rolled[word_hashes[:-1] == word_hashes[1:]] = _MIX
        found.append(rolled >> shift)
    return np.unique(np.concatenate(found)).astype(np.int64)

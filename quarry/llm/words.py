"""Words of a text as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)
KNOWN_WORDS = 250_000  # some 50 MB


class WordHashes(dict):
    """Hash of each word, the same in every process; remembers words, as most recur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh3_64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if len(self) > KNOWN_WORDS:
            self.clear()
        return found


def combined(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash for the words at ``places`` from each start at which all of them are in the text."""
    n = max(len(hashes) - max(places), 0)
    total = np.zeros(n, np.uint64)
    for place in places:
        total = (total ^ (total >> np.uint64(29))) * MIX + hashes[place : place + n]
    return (total ^ (total >> np.uint64(32))) * MIX

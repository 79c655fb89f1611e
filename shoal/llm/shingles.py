"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are the runs between ASCII white space after lower-casing A-Z only. A text's set holds
its distinct shingles of `width` words; a text with fewer words has one shingle, all its words;
a null or blank text has none.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """Hashes of words seen so far; forgets them all when `limit` words are held."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(text: str | None, seen: WordHashes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` words, in text order (see the module for short texts)."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ words[k:len(words) - width + 1 + k]) * _MIX
        runs ^= runs >> _SHIFT
    runs *= _STEP
    return runs ^ (runs >> _SHIFT)


def shingle_set(text: str | None, width: int, seen: WordHashes) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    runs = np.sort(shingle_hashes(word_hashes(text, seen), width))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs


def set_digest(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set: equal sets, equal digest."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()

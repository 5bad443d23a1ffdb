"""Word shingles and MinHash signatures of texts, on numpy arrays.

A word is a run of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash

ROLL = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for offset in range(1, width):
        out *= ROLL
        out += hashes[offset : offset + count]
    out ^= out >> np.uint64(32)
    out *= MIX
    out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    return np.unique(rolled(word_hashes(words), width))


class MinHasher:
    """Signatures of ``slots`` 16-bit values; two sets agree in a slot with their Jaccard similarity."""

    def __init__(self, slots: int, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.factor = (rng.integers(0, 2**31, (slots, 1), dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
        self.shift = rng.integers(0, 2**32, (slots, 1), dtype=np.uint32)

    def signature(self, hashes: np.ndarray, step: int = 8192) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), step):
            np.minimum(least, (short[start : start + step] * self.factor + self.shift).min(axis=1), out=least)
        return (least & np.uint32(0xFFFF)).astype(np.uint16)

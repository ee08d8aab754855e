"""Words of a text and their hashes, shared by the operators on word sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def lower_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def spaced_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash of the words at the offsets, for every place where all of them fit."""
    places = max(0, len(hashes) - offsets[-1])
    out = np.full(places, len(offsets), np.uint64)
    for offset in offsets:
        out = out * _STEP + hashes[offset : offset + places]
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of `width` words.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    hashes = word_hashes(lower_words(text or ""))
    if not len(hashes):
        return hashes
    return np.unique(spaced_hashes(hashes, range(min(width, len(hashes)))))


def bitmap(traces: np.ndarray, bits: int) -> np.ndarray:
    """A set of numbers below 2**bits in a memory of fixed size."""
    found = np.zeros(1 << bits, bool)
    found[traces] = True
    return np.packbits(found, bitorder="little")


def in_bitmap(packed: np.ndarray, traces: np.ndarray) -> np.ndarray:
    """Which of the numbers (unsigned) are in the bitmap."""
    return ((packed[traces >> np.uint64(3)] >> (traces & np.uint64(7)).astype(np.uint8)) & 1) == 1

"""Hashed word shingles of whole texts, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes that separate words: space and 0x09 to 0x0D.
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# A random factor for each byte (A-Z as a-z, white space none) and for each place in a word.
_BYTE = np.random.default_rng(3).integers(1, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_IS_SPACE] = 0
_PLACE = np.random.default_rng(5).integers(0, 2**64, 1 << 16, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z lower-cased."""
    return word_places(text)[0]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the byte it starts at."""
    raw = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], _IS_SPACE[raw], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts
    ends = np.flatnonzero(~space[:-1] & space[1:])
    begun = np.zeros(len(raw), np.int64)
    begun[starts] = starts
    place = np.arange(len(raw)) - np.maximum.accumulate(begun)
    values = _BYTE[raw] * _PLACE[place & 0xFFFF]
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64)), starts


def shingle_set(text: bytes, words: int = 5) -> np.ndarray:
    """The sorted distinct shingles; a shorter text is one shingle, a text without words has none."""
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = mix(joined * _MULTIPLIER + hashes[i:i + count])
    return np.unique(joined)

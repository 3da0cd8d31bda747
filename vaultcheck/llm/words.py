"""Words and word shingles of whole texts, for the Python side of the text operators.

A word is a run of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Odd, so that multiplying by them loses nothing.
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def words(text: str | None) -> list[bytes]:
    """The words of a text in order; none for NULL."""
    return text.encode().translate(LOWER).split() if text else []


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, each scattered over the whole range; no two become equal."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(count: int) -> np.ndarray:
    """Powers of the step and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < count:
        steps = np.array([[_STEP], [pow(_STEP, -1, 2**64)]], np.uint64).repeat(2 * count, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order.

    Sums of byte values times powers of a step run over the whole text at once; a word's hash is
    the difference of two such sums, moved to the word's start.
    """
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    powers = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[0, :len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words, from the words' own hashes.

    Fewer words than that count as one shingle; no words give none.
    """
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for offset in range(width):
        out += hashes[offset:offset + count] * _BYTE_VALUES[offset]
    return np.unique(mixed(out))

"""The binary Golay code [23, 12] as a fuzzy index of short bit strings.

Every 23-bit word lies within 3 bits of exactly one of 4,096 codewords, so a
word's nearest codeword is a 12-bit index that survives small errors.  Two
words that differ in one bit may still fall to different codewords; then the
codeword of one is among the few codewords that the other one and its
one-bit neighbours decode to.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator of the code.
GENERATOR = 0b110001110101


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit head, and the error pattern of each remainder."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    heads = np.array([remainder(head << 11) for head in range(4096)], np.int64)
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return heads, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    heads, errors = _tables()
    return (words ^ errors[heads[words >> 11] ^ (words & 2047)]) >> 11


def nearby(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices that each ``width``-bit word or a one-bit neighbour of it decodes to.

    Returns ``(row, index)`` pairs, 1 to 6 for each word, without repeats.
    """
    flips = np.concatenate([[0], 1 << np.arange(width)])
    found = np.sort(nearest(words[:, None] ^ flips[None, :]), axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    row, place = np.nonzero(first)
    return row, found[row, place]

"""Fuzzy hash keys from the binary Golay code.

The perfect [23, 12] Golay code puts every 23-bit word within three bits of exactly
one codeword.  A word is given that codeword as its key and, if it is the full three
bits away, also the codewords four bits away: one key or six.  Two words that
differ in at most two bits always have a key in common.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK = 23, 11


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders (11 bits) of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK), 0)
    return rest


@cache
def _errors() -> np.ndarray:
    """For each of the 2,048 remainders, the error patterns that lead to its nearest codewords.

    Six patterns a row; words at up to two bits have one, repeated."""
    patterns = {n: np.array([sum(1 << b for b in bits) for bits in combinations(range(LENGTH), n)]) for n in range(5)}
    table = np.zeros((1 << CHECK, 6), dtype=np.int64)
    for n in range(4):
        table[_remainder(patterns[n])] = patterns[n][:, None]
    far = np.bincount(_remainder(patterns[3]), minlength=1 << CHECK) > 0
    rest = _remainder(patterns[4])
    order = np.argsort(rest, kind="stable")
    order = order[far[rest[order]]]
    table[far, 1:] = patterns[4][order].reshape(-1, 5)
    return table


def keys(words: np.ndarray) -> np.ndarray:
    """The key codewords' 12-bit indices, six a row; a word with a single key repeats it."""
    words = words.astype(np.int64)
    return (words[:, None] ^ _errors()[_remainder(words)]) >> CHECK

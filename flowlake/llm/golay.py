"""Keys from the binary Golay code: words of up to 23 bits that differ little share a codeword.

The [23, 12] Golay code is perfect: every 23-bit word lies within three bits of exactly one codeword.
If two words differ in at most one bit, the codeword next to the first lies within four bits of the
second. So one word looks itself up under its own codeword and the other is filed under all codewords
within four bits (one, or six for most words), and the two meet.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
REACH = 4


def _syndromes() -> np.ndarray:
    """Remainder of each single bit modulo the generator polynomial."""
    out, r = [], 1
    for _ in range(BITS):
        out.append(r)
        r <<= 1
        if r >> CHECK_BITS:
            r ^= GENERATOR
    return np.array(out, np.int64)


@cache
def _corrections() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits with it: the lightest first, repeated to six."""
    single, found = _syndromes(), [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(REACH + 1):
        for bits in combinations(range(BITS), weight):
            found[int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0].append(sum(1 << b for b in bits))
    width = max(map(len, found))
    return np.array([(p + [p[0]] * width)[:width] for p in found], np.int64)


def syndrome(words: np.ndarray) -> np.ndarray:
    out = np.zeros_like(words)
    for bit, s in enumerate(_syndromes()):
        out ^= ((words >> bit) & 1) * s
    return out


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords within four bits of each word, one row a word.

    The first column is the closest one; a word with fewer than six repeats it.
    """
    return (words[:, None] ^ _corrections()[syndrome(words)]) >> CHECK_BITS

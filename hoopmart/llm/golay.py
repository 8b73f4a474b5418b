"""Fuzzy hashing of 23-bit words with the perfect Golay code (Berkovich and El-Qawasmeh, 2000).

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word and
its 23 neighbours gives either one codeword or six. Two words within Hamming distance 2 are either
neighbours or have a common neighbour, so they share at least one of these codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the remainders of ``words`` modulo the generator polynomial (zero for codewords)."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(compute_syndromes(patterns))]


def decode_neighborhood(words: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Decode each word and its neighbours, returning one row of codeword indices per word."""
    flip_masks = np.append(0, 1 << np.arange(WORD_BITS))
    corrections = syndrome_table[
        compute_syndromes(words)[:, None] ^ compute_syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ corrections) >> CHECK_BITS

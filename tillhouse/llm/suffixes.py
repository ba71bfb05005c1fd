"""Suffix array construction by prefix doubling (Manber and Myers), limited to a given prefix length."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions of ``symbols`` sorted by their first ``depth`` symbols, and each position's rank.

    Symbols are non-negative integers, and the input is treated as zero-padded. Two positions have the same rank if
    and only if their first ``depth`` symbols match. Each pass packs as many previous ranks as fit into one sort key.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(1, int(ranks.max(initial=0)).bit_length())
        next_length = min(depth, prefix_length * (63 // rank_bits))
        keys = np.zeros(len(ranks), np.int64)
        for offset in range(0, next_length, prefix_length):
            shifted_ranks = ranks[min(offset, next_length - prefix_length) :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)
        prefix_length = next_length
        if prefix_length == depth:
            return order, ranks

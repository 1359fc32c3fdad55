"""Signature trees and a dual-tree traversal for set similarity joins.

Each leaf encodes one set as a bitmap, with a bit per token that occurs in at least two sets. An
internal node stores the OR of its children's bitmaps and their minimum and maximum set sizes. The
overlap of two nodes is an upper bound on the overlap of any two sets below them, so node pairs with
too little overlap are pruned. At the leaves the bound is exact.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillwatch.llm.arrays import parent_indices

_FAN_OUT = 4
_WORDS_PER_BATCH = 2**18


def build_shared_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, omitting tokens that occur in only one set."""
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    has_bit = is_shared[inverse]
    bit_idx = (np.cumsum(is_shared) - 1)[inverse[has_bit]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    word_idx = parent_indices(offsets)[has_bit] * width + (bit_idx >> 6)
    np.add.at(bitmaps, word_idx, 1 << (bit_idx & 63).astype(np.uint64))
    return bitmaps.reshape(-1, width)


@dataclass(frozen=True)
class Level:
    """One level of a signature tree. Sets that share a ``barred`` bit are never paired."""

    tokens: np.ndarray
    barred: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    def parents(self) -> "Level":
        """Build the parent level by merging each group of ``_FAN_OUT`` consecutive nodes."""
        starts = np.arange(0, len(self), _FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.tokens, starts),
            np.bitwise_and.reduceat(self.barred, starts),
            np.minimum.reduceat(self.min_size, starts),
            np.maximum.reduceat(self.max_size, starts),
        )


def find_similar_pairs(
    left: Level, right: Level, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of node pairs whose Jaccard similarity may reach ``threshold``.

    The result is exact for leaves. A self-join returns each unordered pair once and includes
    self-pairs.
    """
    if max(len(left), len(right)) <= _FAN_OUT:
        parent_pairs = np.zeros((2, 1), np.int64)
    else:
        parents = left.parents()
        parent_pairs = find_similar_pairs(
            parents, parents if right is left else right.parents(), threshold
        )
    left_idx, right_idx = (
        (_FAN_OUT * nodes[:, None] + children).ravel()
        for nodes, children in zip(
            parent_pairs, np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        )
    )
    is_valid = (
        (left_idx < len(left))
        & (right_idx < len(right))
        & ((left_idx <= right_idx) | (right is not left))
    )
    left_idx = left_idx[is_valid]
    right_idx = right_idx[is_valid]

    # Solve overlap / (size_sum - overlap) >= threshold for the overlap, rounding up.
    size_sum = left.min_size[left_idx] + right.min_size[right_idx]
    min_overlap = -(
        -size_sum * threshold.numerator // (threshold.numerator + threshold.denominator)
    )
    is_candidate = (
        np.minimum(left.max_size[left_idx], right.max_size[right_idx]) >= min_overlap
    )
    is_candidate &= (
        _count_common_bits(left.barred, right.barred, left_idx, right_idx) == 0
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    is_match = (
        _count_common_bits(left.tokens, right.tokens, left_idx, right_idx)
        >= min_overlap[is_candidate]
    )
    return left_idx[is_match], right_idx[is_match]


def _count_common_bits(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left_idx), np.int64)
    batch_size = _WORDS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[left_idx[batch]] & right[right_idx[batch]]
        ).sum(axis=1)
    return counts

"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are sorted by ascending frequency. A set can miss only a bounded number of a similar set's
tokens, so their prefixes must share a token. Frequent tokens are not selective, so the prefix is
extended and they are indexed only in combinations of two or three.

Each class of frequent tokens is hash-partitioned into groups, and combinations are formed within
a group, which keeps their number linear in the set size. If another set shares no
``k``-combination of a group's ``n`` tokens, it is missing at least ``n - k + 1`` of them. The
prefix ends once the total exceeds the number of tokens a similar set may be missing.

See Wang et al., "Local similarity search for unstructured text" (SIGMOD 2016).
"""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

# Tokens in more than 2**3 sets are indexed in pairs, and those in more than 2**10 sets in triples.
PAIR_MAGNITUDE_THRESHOLD = 3
TRIPLE_MAGNITUDE_THRESHOLD = 10
_TOKENS_PER_GROUP = 3


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return the maximum number of a set's tokens that a similar set can be missing."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def build_prefix_signatures(
    tokens: np.ndarray, magnitudes: np.ndarray, threshold: Fraction
) -> dict[int, int]:
    """Build the signatures for a set of ascending token hashes, given ``ceil(log2(frequency))`` of each.

    Each signature maps to an upper bound on the overlap with a set that shares no earlier signature.
    Tokens unique to this set count towards the prefix length but produce no signature.
    """
    size = len(tokens)
    max_missing = max_missing_tokens(len(tokens), threshold)
    order = np.argsort(magnitudes, kind="stable")
    tokens = tokens[order]
    magnitudes = magnitudes[order]
    unique_end, rare_end = np.searchsorted(
        magnitudes, [0, PAIR_MAGNITUDE_THRESHOLD], side="right"
    ).tolist()
    signatures = dict(
        zip(
            tokens[unique_end : min(rare_end, max_missing + 1)].tolist(),
            range(size - unique_end, 0, -1),
        )
    )
    if rare_end <= max_missing:
        frequent_tokens = list(
            zip(
                tokens[rare_end:].tolist(),
                (2 + (magnitudes[rare_end:] > TRIPLE_MAGNITUDE_THRESHOLD)).tolist(),
            )
        )
        # Two sets are matched using the group count for the smaller set's size.
        size_bands = range((size - max_missing).bit_length(), size.bit_length() + 1)
        for num_groups in {
            _group_count(1 << band - 1, threshold) for band in size_bands
        }:
            signatures |= _build_combination_signatures(
                frequent_tokens, num_groups, size - rare_end, size - max_missing
            )
    return signatures


def _group_count(size: int, threshold: Fraction) -> int:
    """Return the groups per class for sets of at least ``size`` tokens, or 0 if they might not fill a prefix."""
    num_groups = max(1, max_missing_tokens(size, threshold) // _TOKENS_PER_GROUP)
    return num_groups if math.ceil(size * threshold) > 3 * num_groups else 0


def _build_combination_signatures(
    frequent_tokens: list[tuple[int, int]],
    num_groups: int,
    max_overlap: int,
    min_overlap: int,
) -> dict[int, int]:
    """Extend a prefix over (token, combination size) pairs until the overlap bound drops below ``min_overlap``."""
    signatures = {}
    tokens_by_group = defaultdict(list)
    for token, combination_size in frequent_tokens:
        if max_overlap < min_overlap:
            break
        combination_size, group = (
            (combination_size, (token >> 32) % num_groups) if num_groups else (1, token)
        )
        group_tokens = tokens_by_group[combination_size, group]
        for other_tokens in combinations(group_tokens, combination_size - 1):
            signatures[sum(other_tokens, token + num_groups) % 2**64] = max_overlap
        max_overlap -= len(group_tokens) >= combination_size - 1
        group_tokens.append(token)
    return signatures

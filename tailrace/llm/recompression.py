"""Recompression: a locally consistent parsing that gives equal substrings equal symbols, except near their ends.

Each level first compresses every run of one symbol, and then every pair of a "left" and a "right"
symbol. Symbol names and the left/right partition are content hashes, so they are consistent across
tasks without a shared dictionary. Each symbol also records its *context*, the words that determined
how it was formed: the same symbol is produced wherever those words occur. A window's *anchor* is the
longest symbol whose entire context lies within the window. Equal windows always have equal anchors.

See Jeż, "Recompression: a simple and powerful technique for word equations" (2016).
"""

import math
from typing import NamedTuple

import numpy as np

from tailrace.llm.arrays import make_hash_multipliers

# An anchor depends only on its window, so long inputs are parsed in overlapping chunks that fit the CPU cache.
_STRETCH = 32_768
_FIRST, _SECOND, _COUNT, _SCRAMBLE = make_hash_multipliers(4)
_FIELD_BITS = 24


class Symbols(NamedTuple):
    """A parsed sequence. Symbol ``n`` covers words ``start[n]:end[n]``, and its context covers ``low[n]:high[n]``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all anchor occurrences in a sequence of word hashes, and each window's anchor index."""
    anchor_hashes = [np.zeros(0, np.uint64)]
    anchor_indices = [np.zeros(0, np.int32)]
    num_anchors = 0
    for start in range(0, len(words) - window + 1, _STRETCH):
        chunk_hashes, chunk_indices = _find_chunk_anchors(
            words[start : start + _STRETCH + window - 1], window
        )
        anchor_hashes.append(chunk_hashes)
        anchor_indices.append(chunk_indices + num_anchors)
        num_anchors += len(chunk_hashes)
    return np.concatenate(anchor_hashes), np.concatenate(anchor_indices)


def _find_chunk_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    symbols_by_pass = [symbols]
    # Pair compression makes symbols a third longer on average; beyond half a window, few contexts still fit.
    for sides in make_hash_multipliers(max(1, math.ceil(math.log(window / 2, 4 / 3)))):
        symbols, run_indices = _compress_runs(symbols, words)
        symbols_by_pass.append(Symbols(*(column[run_indices] for column in symbols)))
        symbols, pair_indices = _compress_pairs(symbols, sides)
        symbols_by_pass.append(Symbols(*(column[pair_indices] for column in symbols)))
    all_symbols = Symbols(*map(np.concatenate, zip(*symbols_by_pass)))
    anchor_indices = _find_longest_symbol_per_window(all_symbols, len(words), window)
    is_anchor = np.zeros(len(all_symbols.name), bool)
    is_anchor[anchor_indices] = True
    return (
        all_symbols.name[is_anchor],
        (np.cumsum(is_anchor, dtype=np.int32) - 1)[anchor_indices],
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each run of identical symbols into one. Return the sequence and the indices of the new symbols."""
    hashes, start, end, low, high = symbols
    prev_low, next_high = _get_neighbour_context(symbols)
    # One differing adjacent word is enough to prove that the neighbouring symbol is different.
    low = np.minimum(
        low,
        np.where(
            words.take(start - 1, mode="clip") != words.take(end - 1),
            start - 1,
            prev_low,
        ),
    )
    high = np.maximum(
        high,
        np.where(words.take(end, mode="clip") != words.take(start), end + 1, next_high),
    )
    run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    run_lengths = np.diff(run_starts, append=len(hashes))
    new_indices = np.flatnonzero(run_lengths > 1)
    if len(new_indices):
        hashes = hashes[run_starts]
        start = start[run_starts]
        end = end[run_starts + run_lengths - 1]
        low = np.minimum.reduceat(low, run_starts)
        high = np.maximum.reduceat(high, run_starts)
        hashes[new_indices] = _mix_hashes(
            hashes[new_indices] * _FIRST
            + run_lengths[new_indices].astype(np.uint64) * _COUNT
        )
    return Symbols(hashes, start, end, low, high), new_indices


def _compress_pairs(symbols: Symbols, sides: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol. Return the sequence and the indices of the new symbols."""
    hashes, start, end, low, high = symbols
    prev_low, next_high = _get_neighbour_context(symbols)
    is_left = (hashes * sides).view(np.int64) < 0
    low = np.where(is_left, low, np.minimum(low, prev_low))
    high = np.where(is_left, np.maximum(high, next_high), high)
    first_indices = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
    last_indices = np.append(first_indices[1:], len(hashes)) - 1
    new_indices = np.flatnonzero(last_indices > first_indices)
    merged_hashes = hashes[first_indices]
    merged_hashes[new_indices] = _mix_hashes(
        merged_hashes[new_indices] * _FIRST
        + hashes[last_indices[new_indices]] * _SECOND
    )
    return (
        Symbols(
            merged_hashes,
            start[first_indices],
            end[last_indices],
            low[last_indices],
            high[first_indices],
        ),
        new_indices,
    )


def _get_neighbour_context(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next symbol's context end, out of bounds if there is none."""
    return np.append(np.int32(-1), symbols.low[:-1]), np.append(
        symbols.high[1:], symbols.end[-1] + 1
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 32)) * _SCRAMBLE
    return hashes ^ (hashes >> 29)


def _find_longest_symbol_per_window(
    symbols: Symbols, n_words: int, window: int
) -> np.ndarray:
    """Return the index of the longest symbol whose context lies within each window, breaking ties by hash."""
    hashes, start, end, low, high = symbols
    candidates = np.flatnonzero((low >= 0) & (high <= n_words) & (high - low <= window))
    tiebreaker = (hashes[candidates] >> (64 - _FIELD_BITS)).astype(np.int64)
    priority = (
        (end - start)[candidates].astype(np.int64) << _FIELD_BITS | tiebreaker
    ) << _FIELD_BITS | candidates
    priority_by_context = np.zeros((window, n_words), np.int64)
    np.maximum.at(
        priority_by_context.ravel(),
        (high - low - 1)[candidates] * n_words + low[candidates],
        priority,
    )
    max_priority = priority_by_context[0]
    for width in range(1, window):
        max_priority = np.maximum(
            np.maximum(max_priority[:-1], max_priority[1:]),
            priority_by_context[width, :-width],
        )
    return max_priority & (1 << _FIELD_BITS) - 1

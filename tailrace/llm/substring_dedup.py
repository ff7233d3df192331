"""Substring deduplication, using recompression to find candidate duplicates.

1. Assign each word window an anchor, a high-level symbol that identical windows always share.
2. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
3. Verify the remaining windows with a 128-bit fingerprint of all their words and find the first
   occurrence of each. Windows are partitioned by fingerprint rather than by anchor, so a common
   phrase that appears in many contexts is distributed across all shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tailrace.llm.arrays import (
    find_first_per_group,
    make_hash_multipliers,
    sizes_to_offsets,
    split_words,
    hash_words,
)
from tailrace.llm.blocks import (
    Block,
    Columns,
    KeyQuery,
    WordBlocks,
    build_frequency_query,
)
from tailrace.llm.recompression import find_anchors
from tailrace.session import new_work_dir

MAX_WINDOW = 500
_WORDS_PER_SHARD = 1_000_000
_OCCURRENCE_LAYOUT = {
    "high": np.uint64,
    "low": np.uint64,
    "doc": np.int64,
    "start": np.int32,
}


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window``
    consecutive words of one document. Occurrences are ordered by ``doc_id``, then by position, and
    all windows are evaluated against the original input. Returns one row per input row, with
    ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces).

    Null text has no words, and no words are removed from text shorter than a window. Null ids sort
    last. Rows that share an id are ordered by position only, so duplicate rows get the same result.
    The returned DataFrame reads from a table that persists in the shared directory.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words")
    blocks = WordBlocks.store(
        docs, split_words, new_work_dir(docs.sparkSession, "substring-dedup")
    )
    n_shards = blocks.n_words / _WORDS_PER_SHARD
    anchor_frequency_query = build_frequency_query(
        partial(_compute_anchor_hashes, window=window), "magnitude"
    )
    duplicate_query = KeyQuery(
        partial(_find_first_occurrences, window=window),
        _OCCURRENCE_LAYOUT,
        _flag_duplicate_windows,
        {"preceded": np.bool_},
    )
    flagged_blocks = blocks.consult(anchor_frequency_query, n_shards).consult(
        duplicate_query, n_shards
    )
    return flagged_blocks.map(
        partial(_remove_duplicate_windows, window=window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _compute_anchor_hashes(block: Block, window: int) -> np.ndarray:
    return find_anchors(hash_words(block.words)[0][block.slots], window)[0]


def _find_candidate_windows(
    block: Block, magnitude: np.ndarray, window: int
) -> tuple[np.ndarray, Columns]:
    """Return the block offsets, fingerprints and document positions of windows with a repeated anchor."""
    high, low = (hashes[block.slots] for hashes in hash_words(block.words))
    anchor_hashes, anchor_indices = find_anchors(high, window)
    is_repeated = magnitude[np.unique(anchor_hashes, return_inverse=True)[1]] > 0
    positions = np.flatnonzero(is_repeated[anchor_indices])
    doc_indices = np.searchsorted(block.bounds, positions, side="right") - 1
    fits_in_doc = positions + window <= block.bounds[doc_indices + 1]
    positions, doc_indices = positions[fits_in_doc], doc_indices[fits_in_doc]
    multipliers = make_hash_multipliers(window)
    return positions, {
        "high": sum(
            high[offset:][positions] * multipliers[offset] for offset in range(window)
        ),
        "low": sum(
            low[offset:][positions] * multipliers[offset] for offset in range(window)
        ),
        "doc": block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[doc_indices],
        "start": positions - block.bounds[doc_indices],
    }


def _group_equal_windows(
    high: np.ndarray, low: np.ndarray, doc: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group windows by fingerprint.

    Returns the index of each group's first occurrence, each window's group id, and a mask of the
    windows that come after their group's first occurrence.
    """
    first_indices, group_ids = find_first_per_group([high, low], [doc, start])
    return (
        first_indices,
        group_ids,
        (doc != doc[first_indices][group_ids])
        | (start != start[first_indices][group_ids]),
    )


def _find_first_occurrences(
    block: Block, magnitude: np.ndarray, window: int
) -> tuple[np.ndarray, Columns]:
    _, occurrences = _find_candidate_windows(block, magnitude, window)
    first_indices, _, _ = _group_equal_windows(**occurrences)
    return occurrences["high"][first_indices], {
        name: values[first_indices] for name, values in occurrences.items()
    }


def _flag_duplicate_windows(**places: np.ndarray) -> Columns:
    return {"preceded": _group_equal_windows(**places)[2]}


def _remove_duplicate_windows(
    block: Block, magnitude: np.ndarray, preceded: np.ndarray, window: int
) -> pa.Table:
    positions, occurrences = _find_candidate_windows(block, magnitude, window)
    _, group_ids, preceded_in_block = _group_equal_windows(**occurrences)
    duplicate_starts = positions[preceded_in_block | preceded[group_ids]]
    coverage_deltas = np.zeros(len(block.slots) + 1, np.int8)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + window] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
    doc_offsets = sizes_to_offsets(keep_mask)[block.bounds]
    words = pa.ListArray.from_arrays(
        doc_offsets, block.words.cast(pa.string()).take(block.slots[keep_mask])
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": np.diff(block.bounds),
            "n_removed": np.diff(block.bounds - doc_offsets),
            "text": pc.binary_join(words, " "),
        }
    )

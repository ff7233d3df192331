"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Added to each row's text size so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``target_bytes`` of ``text`` each, without splitting any text value."""
    buffered_batches = []
    remaining_bytes = target_bytes
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered_batches.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
                remaining_bytes = target_bytes
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap a NumPy buffer as an Arrow binary array, split at ``offsets`` (in elements, not bytes)."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def binary_to_matrix(rows: Sequence[bytes], dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_values(values: Iterable[bytes | np.ndarray]) -> np.ndarray:
    """Compute a 128-bit hash of each value, returning a ``(2, n)`` array of high and low 64-bit halves."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8")
        .reshape(-1, 2)
        .T.copy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return hash_values(words.cast(pa.binary()).to_numpy(zero_copy_only=False))


def make_hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit multipliers for combining hashes as a weighted sum."""
    return hash_values(str(i).encode() for i in range(count))[0] | np.uint64(1)


def find_first_per_group(
    group_keys: Sequence[np.ndarray], sort_keys: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each group's first row by ``sort_keys``, in group key order, and each row's group id."""
    sorted_indices = np.lexsort([*group_keys, *sort_keys][::-1])
    is_group_start = np.zeros(len(sorted_indices), bool)
    is_group_start[:1] = True
    for key in group_keys:
        sorted_values = key[sorted_indices]
        is_group_start[1:] |= sorted_values[1:] != sorted_values[:-1]
    group_ids = np.empty(len(sorted_indices), np.int64)
    group_ids[sorted_indices] = np.cumsum(is_group_start) - 1
    return sorted_indices[is_group_start], group_ids

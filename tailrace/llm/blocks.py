"""Store a corpus as a bucketed table of dictionary-encoded blocks for word-level processing.

One Spark row per word would make shuffles many times larger than the corpus. Instead, documents
are stored once in blocks of bounded size. When a block needs corpus-wide statistics for its words,
shingles or windows, it sends each *distinct* key to the shard that owns the key's hash range, and
the responses are joined back to the block. Even a hot key that makes up a third of the corpus
costs only one request per block, and the texts themselves are never shuffled.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from tailrace.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from tailrace.llm.frames import shuffle_partitions, select_texts

BLOCK_BYTES = 12 * 1024 * 1024
_MOST_BUCKETS = 100_000
_BLOCK_SCHEMA = (
    "doc_ids array<long>, bounds binary, slots binary, words binary, words_sizes binary"
)
# Write one block per row group so that readers hold only one block in memory at a time.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": "1048576",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Columns = Mapping[str, np.ndarray | pa.Array]
# The NumPy type of each column, or ``bytes`` for an Arrow array of strings or binary values.
Layout = Mapping[str, type]
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


class Block(NamedTuple):
    """A batch of whole documents. The words of document ``n`` are ``words[slots[bounds[n]:bounds[n + 1]]]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    slots: np.ndarray
    words: pa.Array


class KeyQuery(NamedTuple):
    """A corpus-wide lookup that every block runs for some of its keys.

    ``ask(block, **prior_responses)`` returns 64-bit hashes in ascending order and one request row
    per hash, in the ``questions`` layout. ``answer(**requests)`` receives the requests of all blocks
    for one hash range and returns one response row per request, in the ``answers`` layout.
    """

    ask: Callable[..., tuple[np.ndarray, Columns]]
    questions: Layout
    answer: Callable[..., Columns]
    answers: Layout


@dataclass(frozen=True)
class WordBlocks:
    """The stored blocks, their total counts, and the query responses accumulated so far."""

    table: DataFrame
    n_docs: int
    n_words: int
    n_entries: int
    replies: DataFrame | None = None
    known: Layout = field(default_factory=dict)

    @staticmethod
    def store(docs: DataFrame, tokenize: Splitter, path: str) -> "WordBlocks":
        """Tokenize the texts and write the blocks to a new directory shared by all executors."""
        schema = f"{_BLOCK_SCHEMA}, n_docs long, n_words long, n_entries long"
        encoded = select_texts(docs).mapInArrow(
            lambda batches: _encode_blocks(batches, tokenize), schema
        )
        table = _write_bucketed(
            encoded.withColumn("block", monotonically_increasing_id()), path
        )
        totals = table.agg(
            *[
                coalesce(F.sum(name), lit(0))
                for name in ("n_docs", "n_words", "n_entries")
            ]
        )
        return WordBlocks(table, *totals.first())

    def consult(self, query: KeyQuery, min_shards: float) -> "WordBlocks":
        """Distribute ``query`` over at least ``min_shards`` shards and return a copy with its responses added."""
        n_shards = max(
            math.ceil(min_shards), shuffle_partitions(self.table.sparkSession)
        )

        def build_requests(
            block_id: int, block: Block, prior_responses: Columns
        ) -> pa.Table:
            hashes, requests = query.ask(block, **prior_responses)
            shard_ids, sizes = np.unique(
                ((hashes >> 32) * n_shards >> 32).astype(np.int64), return_counts=True
            )
            routing = {
                "block": np.full(len(shard_ids), block_id),
                "shard": shard_ids,
                "size": sizes,
            }
            return pa.table(
                routing
                | _pack_columns(requests, query.questions, sizes_to_offsets(sizes))
            )

        def build_responses(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("block")
            results = query.answer(**_unpack_columns(cells, query.questions))
            routing = {name: cells[name] for name in ("block", "shard", "size")}
            return pa.table(
                routing
                | _pack_columns(
                    results, query.answers, sizes_to_offsets(cells["size"].to_numpy())
                )
            )

        requests_df = self._each(build_requests, _build_cell_schema(query.questions))
        responses_df = requests_df.groupBy("shard").applyInArrow(
            build_responses, _build_cell_schema(query.answers)
        )
        if self.replies is not None:
            responses_df = self.replies.unionByName(
                responses_df, allowMissingColumns=True
            )
        return replace(
            self, replies=responses_df, known={**self.known, **query.answers}
        )

    def map(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block, **responses)`` to each block. Responses are in the order of the block's requests."""
        return self._each(lambda _, block, responses: func(block, **responses), schema)

    def _each(
        self, func: Callable[[int, Block, Columns], pa.Table], schema: str
    ) -> DataFrame:
        layout = self.known

        def apply_without_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from func(
                        *_decode_block(batch.slice(row, 1)), {}
                    ).to_batches()

        def apply_with_responses(block_row: pa.Table, cells: pa.Table) -> pa.Table:
            return func(
                *_decode_block(block_row),
                _unpack_columns(cells.sort_by("shard"), layout),
            )

        if self.replies is None:
            return self.table.mapInArrow(apply_without_responses, schema)
        blocks = self.table.toDF(*self.table.columns).groupBy("block")
        return blocks.cogroup(self.replies.groupBy("block")).applyInArrow(
            apply_with_responses, schema
        )


def build_frequency_query(keys: Callable[..., np.ndarray], name: str) -> KeyQuery:
    """Build a query for the corpus frequency of each of a block's distinct ``keys``, in ascending key order.

    The response is the log-scaled count, ``ceil(log2(count))``. Only the low 32 bits of each key
    are shuffled, so collisions within a shard can inflate a count, though equally for all blocks.
    A response of 0 therefore guarantees that the key occurs exactly once.
    """

    def count_block_keys(
        block: Block, **prior_responses: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        distinct_keys, counts = np.unique(
            keys(block, **prior_responses), return_counts=True
        )
        return distinct_keys, {"key": distinct_keys, "count": counts}

    def aggregate_counts(key: np.ndarray, count: np.ndarray) -> Columns:
        _, group_ids = np.unique(key, return_inverse=True)
        return {name: np.ceil(np.log2(np.bincount(group_ids, count)))[group_ids]}

    return KeyQuery(
        count_block_keys,
        {"key": np.uint32, "count": np.uint32},
        aggregate_counts,
        {name: np.uint8},
    )


def _write_bucketed(blocks: DataFrame, path: str) -> DataFrame:
    """Write blocks bucketed by id, so that joining responses to them shuffles only the responses."""
    spark = blocks.sparkSession
    name = f"word_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.format("parquet").options(**_WRITE_OPTIONS)
    writer.bucketBy(min(shuffle_partitions(spark), _MOST_BUCKETS), "block").saveAsTable(
        name, path=path
    )
    table = spark.table(name)
    # This drops only the catalog entry. The files remain, and the DataFrame retains the bucketing metadata.
    spark.sql(f"DROP TABLE {name}")
    return table


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenize: Splitter
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches, BLOCK_BYTES):
        words, bounds = tokenize(docs["text"].combine_chunks())
        words = words.dictionary_encode()
        # Give frequent words small indices, which compress well when split into byte planes.
        indices = words.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(indices), kind="stable")
        byte_planes = (
            np.argsort(by_frequency)
            .astype("<u4")[indices]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        vocab_offsets = np.array([0, len(by_frequency)])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(docs)], docs["doc_id"].combine_chunks()
                ),
                "bounds": [bounds.tobytes()],
                "slots": [byte_planes.tobytes()],
                **_pack_columns(
                    {"words": words.dictionary.take(by_frequency)},
                    {"words": bytes},
                    vocab_offsets,
                ),
                "n_docs": [len(docs)],
                "n_words": [len(indices)],
                "n_entries": [len(by_frequency)],
            }
        )


def _decode_block(row: pa.Table | pa.RecordBatch) -> tuple[int, Block]:
    columns = _unpack_columns(
        row, {"bounds": np.int64, "slots": np.uint8, "words": bytes}
    )
    indices = np.stack(np.split(columns["slots"], 4), axis=1).view("<i4").ravel()
    return row["block"][0].as_py(), Block(
        row["doc_ids"][0].values, columns["bounds"], indices, columns["words"]
    )


def _build_cell_schema(layout: Layout) -> str:
    fields = [
        f"{name} binary" + (f", {name}_sizes binary" if dtype is bytes else "")
        for name, dtype in layout.items()
    ]
    return ", ".join(["block long", "shard long", "size long", *fields])


def _pack_columns(
    columns: Columns, layout: Layout, run_offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize each run of rows to one binary value per column, compressing ``bytes`` columns (words and ids)."""
    cells = {}
    for name, dtype in layout.items():
        if dtype is bytes:
            data, offsets = flatten_binary(columns[name])
            cells[name] = _compress_runs(data, offsets[run_offsets])
            cells[f"{name}_sizes"] = _compress_runs(
                np.diff(offsets).astype(np.int32), run_offsets
            )
        else:
            cells[name] = to_binary_array(
                columns[name].astype(dtype, copy=False), run_offsets
            )
    return cells


def _unpack_columns(cells: pa.Table | pa.RecordBatch, layout: Layout) -> Columns:
    """Deserialize packed runs and concatenate them into columns."""
    columns = {}
    for name, dtype in layout.items():
        if dtype is bytes:
            sizes = _decompress_runs(cells[f"{name}_sizes"], np.int32)
            columns[name] = to_binary_array(
                _decompress_runs(cells[name], np.uint8), sizes_to_offsets(sizes)
            )
        else:
            columns[name] = flatten_binary(cells[name])[0].view(dtype)
    return columns


def _compress_runs(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(values[start:end]) for start, end in pairwise(run_offsets.tolist())],
        pa.binary(),
    )


def _decompress_runs(runs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, runs.drop_null().to_pylist())), dtype)

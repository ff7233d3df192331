"""A sink that passes rows to a user-defined writer on the executors."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tailrace.session import pickle_by_value
from tailrace.sinks.base import Writer
from tailrace.storage.commits import Batch

ROWS_PER_CHUNK = 600

ChunkWriter = Callable[[str, pa.Table, Mapping[str, Any]], None]


@dataclass(frozen=True)
class CustomSink:
    """Call ``writer(chunk_id, rows, settings)`` with Arrow tables of at most ``rows_per_chunk`` rows.

    Only the last chunk of a task can be smaller. An error in the writer fails the job. If ``keys`` is
    set, a retried task produces the same rows with the same chunk IDs, so a writer that overwrites by
    ID stores every row exactly once.
    """

    writer: ChunkWriter
    settings: Mapping[str, Any] = field(default_factory=dict)
    keys: Sequence[str] = ()
    rows_per_chunk: int = ROWS_PER_CHUNK

    def open(self, spark: SparkSession) -> Writer:
        writer = pickle_by_value(self.writer)
        settings = dict(self.settings)
        chunk_size = self.rows_per_chunk
        if chunk_size < 1:
            raise ValueError("a chunk holds at least one row")

        def iter_chunks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            remainder: list[pa.RecordBatch] = []
            for record_batch in record_batches:
                table = pa.Table.from_batches([*remainder, record_batch])
                full_chunks_end = table.num_rows - table.num_rows % chunk_size
                yield from (
                    table.slice(start, chunk_size)
                    for start in range(0, full_chunks_end, chunk_size)
                )
                remainder = [
                    part
                    for part in table.slice(full_chunks_end).to_batches()
                    if part.num_rows
                ]
            if remainder:
                yield pa.Table.from_batches(remainder)

        def write(df: DataFrame, batch: Batch | None) -> None:
            prefix = f"{batch.writer}-{batch}" if batch else uuid.uuid4().hex

            def write_partition(
                record_batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk_index, chunk in enumerate(iter_chunks(record_batches)):
                    writer(
                        f"{prefix}-{TaskContext.get().partitionId()}-{chunk_index}",
                        chunk,
                        settings,
                    )
                return iter(())

            sorted_df = df.sortWithinPartitions(*self.keys) if self.keys else df
            sorted_df.mapInArrow(write_partition, "delivered int").write.format(
                "noop"
            ).mode("append").save()

        return write

"""Parquet tables that batch and streaming jobs append to or overwrite."""

import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property
from itertools import islice, takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StringType, StructField, StructType

from tailrace.functions.columns import all_of, quoted
from tailrace.functions.schemas import as_struct, conform_to_schema, merge_fields
from tailrace.functions.times import utc_day
from tailrace.model import ARRIVAL_TIME_COL
from tailrace.operators.projection import union_sources
from tailrace.session import copy_session, bind_to_session
from tailrace.storage.commits import (
    WRITE_LEVEL,
    Batch,
    Commit,
    CommitLog,
    Part,
    schema_of,
)
from tailrace.storage.folders import (
    is_verbatim_label,
    partition_may_contain,
    read_files,
    restore_partition_values,
)

# Number of similarly sized parts that triggers compaction. Keeps the part count logarithmic in the table size.
MERGE_WIDTH = 16

# Optional column that subpartitions each day of a journal by source.
JOURNAL_SOURCE = "_journal_source"

_DAY_LEVEL, _SOURCE_LEVEL = "_day", "_source"
# A task keeps one writer open per output partition. Their combined buffers fit in one default 128 MiB row group.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "parquet.block.size": str(32 * 1024 * 1024),
}


class Table:
    """A Parquet table at a path, optionally partitioned by the ``partition_by`` columns."""

    # Optional partition level above ``partition_by`` whose partitions can be overwritten individually.
    _slot_level: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.root = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._log = CommitLog(spark, self.root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.latest().number > 0

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch has been committed."""
        return self._log.latest().includes(batch)

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata committed with the latest write."""
        return self._log.latest().notes

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the committed rows.

        If ``schema`` is given, the result conforms to it, and a table with no commits reads as empty.
        """
        commit = self._log.latest()
        if not commit.number and schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        df = self._read(self._current(commit), schema_of(commit))
        return df if schema is None else conform_to_schema(df, as_struct(schema))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories, which are safe to delete while the table has no active writer."""
        return self._log.unused_folders([self._log.latest()])

    def _current(self, commit: Commit) -> Sequence[Part]:
        return commit.parts

    def _levels(self) -> dict[str, Column]:
        return {name: col(quoted(name)) for name in self.partition_by}

    def _read(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        parts_by_schema = defaultdict(list)
        for part in parts:
            parts_by_schema[part.schema].append(part)
        scans = [
            scan for group in parts_by_schema.values() for scan in self._scans(group)
        ]
        return union_sources(
            [
                conform_to_schema(scan, schema)
                for scan in scans or [self.spark.range(0).select()]
            ]
        )

    def _scans(self, parts: Sequence[Part]) -> list[DataFrame]:
        """Build the scans for parts that share a schema.

        Partition values come from directory names to enable partition pruning. Values that a directory
        name cannot represent are read from the files instead.
        """
        paths = [f"{self._log.data.path}/{part.folder}" for part in parts]
        if not self.partition_by:
            return [read_files(self.spark, schema_of(parts[0]), *paths)]
        df = self._with_levels(paths, schema_of(parts[0]))
        is_verbatim = all_of(
            is_verbatim_label(col(quoted(name))) for name in self.partition_by
        )
        return [
            df.filter(is_verbatim),
            restore_partition_values(df.filter(~is_verbatim)),
        ]

    def _with_levels(self, paths: Sequence[str], file_schema: StructType) -> DataFrame:
        """Read files with their directory levels as string partition columns."""
        partition_names = filter(None, [WRITE_LEVEL, self._slot_level, *self._levels()])
        partition_fields = [StructField(name, StringType()) for name in partition_names]
        reader = self.spark.read.schema(StructType([*file_schema, *partition_fields]))
        return (
            reader.option("basePath", self._log.data.path) if paths else reader
        ).parquet(*paths)


class CompactingTable(Table):
    """A table that adds parts for each batch and merges them using size-tiered compaction."""

    def _write(self, df: DataFrame) -> list[Part]:
        return self._log.write(df, self._levels())

    def _add(
        self,
        df: DataFrame,
        batch: Batch | None,
        write: Callable[[DataFrame], list[Part]],
        should_replace: Callable[[Part], bool] = lambda part: False,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        if self.has(batch):
            return
        size_tiers = defaultdict(list)
        for part in self._mergeable():
            size_tiers[
                part.slot, part.size.bit_length() // (MERGE_WIDTH.bit_length() - 1)
            ].append(part)
        for tier in size_tiers.values():
            if len(tier) >= MERGE_WIDTH:
                self._merge(tier, self._write)
        new_parts = write(df)

        def build_commit(base: Commit) -> Commit:
            retained_parts = [part for part in base.parts if not should_replace(part)]
            schema = merge_fields([*schema_of(base), *df.schema])
            return replace(
                base,
                parts=retained_parts + new_parts,
                schema=schema.json(),
                notes=notes or {},
            )

        self._log.commit(batch, build_commit)

    def _mergeable(self) -> list[Part]:
        """Return the compaction candidates, excluding parts that their writer may still overwrite."""
        return [part for part in self._log.latest().parts if not part.notes]

    def _merge(
        self, parts: Sequence[Part], write: Callable[[DataFrame], list[Part]]
    ) -> None:
        """Compact parts, preserving concurrent commits, including another writer's compaction of the same parts."""
        compacted_parts = write(self._read(parts, schema_of(self._log.latest())))

        def build_commit(base: Commit) -> Commit:
            other_parts = [part for part in base.parts if part not in parts]
            return (
                replace(base, parts=compacted_parts + other_parts)
                if len(other_parts) + len(parts) == len(base.parts)
                else base
            )

        self._log.commit(None, build_commit)

    def _added_by(self, batch: Batch) -> list[Part]:
        *_, batch_commit = takewhile(
            lambda commit: commit.includes(batch), self._log.newest_first()
        )
        return [
            part for part in batch_commit.parts if part.folder in batch_commit.added
        ]


class AppendTable(CompactingTable):
    """An append-only table whose schema may gain columns between batches."""

    def append(self, df: DataFrame, batch: Batch | None = None, **notes: Any) -> None:
        """Append rows unless the batch is already committed. A daily batch overwrites its writer's rows for that day."""
        if batch is None or batch.day is None:
            self._add(df, batch, self._write, notes=notes)
            return
        day = batch.day.isoformat()
        owner = {"writer": batch.writer}

        def write_day(day_df: DataFrame) -> list[Part]:
            return [
                replace(part, slot=day, notes=owner) for part in self._write(day_df)
            ]

        self._add(
            df,
            batch,
            write_day,
            lambda part: (part.slot, part.notes) == (day, owner),
            notes,
        )

    def replace_days(
        self, df: DataFrame, day_col: Column, days: Sequence[date], batch: Batch
    ) -> None:
        """Like :meth:`append`, but overwrite several days in one write. Not supported with ``partition_by``."""
        if self.partition_by:
            raise ValueError("a partitioned table takes its days one by one")
        day_partitions = {day.isoformat() for day in days}
        owner = {"writer": batch.writer}

        def write_days(days_df: DataFrame) -> list[Part]:
            return [
                replace(part, notes=owner)
                for part in self._log.write(
                    days_df, {_DAY_LEVEL: day_col}, slotted=True
                )
            ]

        self._add(
            df,
            batch,
            write_days,
            lambda part: part.slot in day_partitions and part.notes == owner,
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows appended by a recently committed batch."""
        return self._read(self._added_by(batch), schema_of(self._log.latest()))

    def fold(self) -> None:
        """Compact all non-daily parts into a single directory that any Parquet reader can load directly."""
        if len(parts := self._mergeable()) > 1:
            self._merge(parts, self._write)


class Journal(CompactingTable):
    """A stream's input, partitioned by UTC arrival date so a day can be reprocessed when more data arrives."""

    def reopen(self, df: DataFrame, batch: Batch) -> list[date]:
        """Append a micro-batch and return the days to reprocess: its earliest day and all later days with data."""
        if JOURNAL_SOURCE in df.columns:
            # Hash the source name to keep rows narrow in the write's sort. Colliding sources just share a partition.
            df = df.withColumn(JOURNAL_SOURCE, crc32(JOURNAL_SOURCE))
        self._add(df, batch, self._write)
        earliest_day = min((part.slot for part in self._added_by(batch)), default=None)
        day_partitions = {
            part.slot
            for part in self._log.latest().parts
            if earliest_day and part.slot >= earliest_day
        }
        return sorted(map(date.fromisoformat, day_partitions))

    def read_days(self, *days: date, source: str | None = None) -> DataFrame:
        """Read the given days. If ``source`` is set, prune the partitions of other sources."""
        commit = self._log.latest()
        day_partitions = {day.isoformat() for day in days}
        parts = [part for part in commit.parts if part.slot in day_partitions]
        if source is not None:
            parts = [
                replace(part, folder=folder)
                for part in parts
                for folder in self._folders_of(source, part)
            ]
        return self._read(parts, schema_of(commit)).drop(JOURNAL_SOURCE)

    def _folders_of(self, source: str, part: Part) -> list[str]:
        subfolders = [
            f"{part.folder}/{name}"
            for name in self._log.data.names(part.folder)
            if "=" in name
        ]
        checksum = str(zlib.crc32(source.encode()))
        return (
            [folder for folder in subfolders if partition_may_contain(folder, checksum)]
            if subfolders
            else [part.folder]
        )

    def _write(self, df: DataFrame) -> list[Part]:
        partition_cols = {_DAY_LEVEL: utc_day(ARRIVAL_TIME_COL)}
        if JOURNAL_SOURCE in df.columns:
            return self._log.write_typed(
                df, {**partition_cols, _SOURCE_LEVEL: col(JOURNAL_SOURCE)}
            )
        return self._log.write(df, partition_cols, slotted=True)


class StateTable(Table):
    """Streaming state that persists between batches and is fully overwritten by each one.

    A snapshot is retained for each day so the stream can reprocess from that point.
    """

    def rows_before(self, batch: Batch) -> DataFrame | None:
        """Return the state before the batch, even if it has already partially run, or None for the first batch."""
        parts = self._before(batch)
        return self._read(parts[-1:], schema_of(parts[-1])) if parts else None

    def notes_before(self, batch: Batch) -> Mapping[str, Any]:
        return next((part.notes for part in reversed(self._before(batch))), {})

    def replace(self, df: DataFrame, batch: Batch, **notes: Any) -> None:
        if self.has(batch):
            return
        (new_part,) = self._log.write(df, self._levels())
        snapshot = replace(
            new_part, slot=batch.day and batch.day.isoformat(), notes=notes
        )
        parts = [*self._before(batch), snapshot] if batch.day else [snapshot]
        schema = df.schema.toNullable().json()
        self._log.commit(
            batch, lambda base: replace(base, parts=parts, schema=schema, notes=notes)
        )

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the last two commits, since retrying the last batch needs its prior state."""
        return self._log.unused_folders(list(islice(self._log.newest_first(), 2)))

    def _before(self, batch: Batch) -> list[Part]:
        parts = next(
            commit.parts
            for commit in self._log.newest_first()
            if not commit.includes(batch)
        )
        return [
            part
            for part in parts
            if not (batch.day and part.slot and part.slot >= batch.day.isoformat())
        ]

    def _current(self, commit: Commit) -> Sequence[Part]:
        return commit.parts[-1:]


class PartitionedBatch(Table):
    """A stream's latest batch, partitioned by a low-cardinality column."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str) -> None:
        super().__init__(spark, path)
        self._column = partition_col

    def replace(self, df: DataFrame, batch: Batch) -> None:
        if self.has(batch):
            return
        partition_cols = {self._column: col(self._column)}
        parts = self._log.write(
            bind_to_session(df, self._write_session), partition_cols, slotted=True
        )
        schema = df.schema.toNullable().json()
        self._log.commit(batch, lambda base: replace(base, parts=parts, schema=schema))

    def rows_with(self, value: str) -> DataFrame:
        """Read the rows with the given partition value, pruning other partitions and dropping the partition column."""
        commit = self._log.latest()
        parts = [
            part
            for part in commit.parts
            if part.slot is None or partition_may_contain(part.folder, value)
        ]
        return (
            self._read(parts, schema_of(commit))
            .filter(col(self._column) == value)
            .drop(self._column)
        )

    @cached_property
    def _write_session(self) -> SparkSession:
        """A session configured to write without sorting by partition.

        The sort would buffer each task's rows in addition to the memory used by its joins.
        """
        return copy_session(self.spark, _UNSORTED_WRITE_SETTINGS)

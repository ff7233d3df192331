"""Batch and streaming table sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tailrace.model import ARRIVAL_TIME_COL, MESSAGE_SCHEMA
from tailrace.operators.projection import union_sources
from tailrace.storage.folders import Folder

MAX_BATCH_BYTES = 256 * 1024**3


class Readable(Protocol):
    """A table that can be re-read on demand: a :class:`TableSource` or another job's table sink."""

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class TableSource:
    """A table backed by any Spark data source."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, **self.options)


@dataclass(frozen=True)
class FileSource:
    """A streaming Parquet source. Uses the raw message schema by default."""

    path: str
    schema: str = MESSAGE_SCHEMA
    max_bytes_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, self.schema, self.max_bytes_per_batch)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a directory that receives new files. A backlog is read in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch or MAX_BATCH_BYTES
    )
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def merge_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams of typed rows so that they share micro-batches and a checkpoint.

    Each stream's rows are nested in a struct column named after the stream, alongside their arrival time.
    """
    nested_dfs = [
        df.select(ARRIVAL_TIME_COL, struct("*").alias(name))
        for name, df in streams.items()
    ]
    return union_sources(nested_dfs, fill=True)

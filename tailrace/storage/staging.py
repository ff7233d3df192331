"""Temporary staging tables for intermediate results read by multiple Spark jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailrace.storage.folders import Folder, read_files

# Small row groups let Spark split even a single staged file across multiple tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
_PART_COLUMN = "_part"


class Parts:
    """Staged rows in numbered partitions that can be read independently."""

    def __init__(
        self, spark: SparkSession, schema: StructType, path: str, level: int = 0
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._path = path
        self._level = level
        names = Folder(spark, path).names()
        prefix = f"{_PART_COLUMN}{level}="
        self.numbers = sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def whole(self) -> DataFrame:
        return read_files(self._spark, self._schema, self._path)

    def part(self, *partition_ids: int) -> DataFrame:
        """Read one or more partitions. Missing partitions yield no rows."""
        paths = [
            self._path_of(partition_id)
            for partition_id in self.numbers
            if partition_id in partition_ids
        ]
        return read_files(self._spark, self._schema, *paths)

    def within(self, partition_id: int) -> "Parts":
        """Return the subpartitions of a partition."""
        return Parts(
            self._spark, self._schema, self._path_of(partition_id), self._level + 1
        )

    def _path_of(self, partition_id: int) -> str:
        return f"{self._path}/{_PART_COLUMN}{self._level}={partition_id}"


class Staging:
    """Context manager that writes temporary tables under a job's home directory and deletes them on exit.

    Unlike a cache, a staged table survives executor loss, truncates lineage, gives downstream
    plans accurate size statistics, and supports column pruning for each reader.
    """

    def __init__(self, spark: SparkSession, home: str) -> None:
        self._folder = Folder(spark, f"{home}/staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove_own_subfolders()

    def new_path(self) -> str:
        """Allocate a unique staging path for the caller to write to directly."""
        return f"{self._folder.path}/{self._folder.new_subfolder()}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame so that it is computed only once."""
        return read_files(df.sparkSession, df.schema, self._write(df))

    def split(self, df: DataFrame, *partition_exprs: Column) -> Parts:
        """Eagerly materialize a DataFrame, partitioned by one non-null integer expression per nesting level."""
        partition_cols = {
            f"{_PART_COLUMN}{level}": expr for level, expr in enumerate(partition_exprs)
        }
        return Parts(
            df.sparkSession,
            df.schema,
            self._write(df.withColumns(partition_cols), *partition_cols),
        )

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        path = self.new_path()
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *partition_cols
        ).parquet(path)
        return path

"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

import json
import threading
import uuid
from collections.abc import Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, md5, when
from pyspark.sql.types import StructField, StructType

from tailrace.session import new_work_dir

EXACT_PREFIX = "_exact_"
_NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A directory that may not exist yet. An instance can delete only the subdirectories it allocated."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def _at(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> str:
        """Create the directory if it does not exist, and return its fully qualified URI."""
        self._files.mkdirs(self._at())
        return self._files.makeQualified(self._at()).toUri().toString()

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._at())

    def names(self, subdir: str = "") -> list[str]:
        statuses = self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def load(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, name: str, value: Any) -> bool:
        """Atomically create a small JSON file. Return False and change nothing if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self.has(name) and self._files.rename(
                temp_path, self._at(name)
            )
        if not published:
            self._files.delete(temp_path, False)
            if not self.has(name):
                raise OSError(f"cannot write {self.path}/{name}")
        return published

    def remember(self, name: str, value: Any) -> Any:
        """Store ``value`` under ``name`` if absent, and return the stored value."""
        if not self.has(name):
            self.publish(name, value)
        return self.load(name)

    def new_subfolder(self, prefix: str = "") -> str:
        """Allocate a unique subdirectory name."""
        name = prefix + uuid.uuid4().hex
        self._own.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a directory if this instance allocated it or one of its ancestors."""
        if name.partition("/")[0] in self._own:
            self._files.delete(self._at(name), True)

    def remove_own_subfolders(self) -> None:
        """Recursively delete all subdirectories allocated by :meth:`new_subfolder`."""
        while self._own:
            self._files.delete(self._at(self._own.pop()), True)


def partition_label(value: Column) -> Column:
    """Encode a partition value for a directory name: keep path-safe values, map ``*`` to ``all``, hash the rest."""
    text = value.cast("string")
    is_path_safe = text.rlike(r"^[A-Za-z0-9_.-]{1,100}\z")
    return (
        when(is_path_safe, text)
        .when(text == "*", "all")
        .otherwise(concat(lit("~"), md5(text)))
    )


def is_verbatim_label(label: Column) -> Column:
    """Check whether a :func:`partition_label` is guaranteed to equal its original value as a string."""
    return label.isNotNull() & (label != "all") & ~label.startswith("~")


def partition_may_contain(partition_dir: str, value: str) -> bool:
    """Return False only if a ``name=label`` partition definitely holds another value. Null is treated as unknown."""
    label = partition_dir.rpartition("=")[2]
    return label in (value, "all", _NULL_PARTITION_LABEL) or label.startswith("~")


def restore_partition_values(df: DataFrame) -> DataFrame:
    """Replace partition columns parsed from directory names with the original values stored in the files."""
    renames = {
        name: name.removeprefix(EXACT_PREFIX)
        for name in df.columns
        if name.startswith(EXACT_PREFIX)
    }
    return df.drop(*renames.values()).withColumnsRenamed(renames)


def write_files(
    df: DataFrame, path: str, partition_cols: Mapping[str, Column] | None = None
) -> StructType:
    """Write Parquet to a new path with Hive-style ``name=value`` partitioning, and return the file schema.

    Directory names cannot represent every value (an empty string would be read back as null), so
    input columns used for partitioning are also stored in the files.
    """
    partition_cols = partition_cols or {}
    labels = [
        partition_label(value).alias(name) for name, value in partition_cols.items()
    ]
    stored_names = [
        EXACT_PREFIX + name if name in partition_cols else name for name in df.columns
    ]
    labelled_df = (
        df.select("*", *labels).toDF(*stored_names, *partition_cols)
        if partition_cols
        else df
    )
    labelled_df.write.partitionBy(*partition_cols).parquet(path)
    return StructType(
        [StructField(name, f.dataType) for name, f in zip(stored_names, df.schema)]
    ).toNullable()


def read_files(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read files written by :func:`write_files` without triggering a schema inference job."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    names = [name.removeprefix(EXACT_PREFIX) for name in schema.names]
    return df if names == schema.names else df.toDF(*names)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    return read_files(df.sparkSession, write_files(df, path), path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Truncate lineage by writing to the shared work directory, which also gives join planning an accurate size."""
    return write_and_reload(df, new_work_dir(df.sparkSession, name))

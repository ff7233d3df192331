"""Raw message archive that supports replaying any time range.

Messages are stored under a single partitioned root::

    data/_write=/arrival_day=/db=/table_name=/version=/db_shard=/table_shard=/protocol=/verdict=

A commit marker lists the active day partitions of each write, which makes appends and compactions
atomic. Each write also has a manifest with the event-time range of its files.
A replay lists only the table's directories for days that may overlap the requested range, applies
partition pruning, and skips row groups by event time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tailrace.functions.namespaces import (
    is_plain_json_namespace,
    extract_database,
    logical_table,
    segment,
    extract_segment,
    extract_table,
)
from tailrace.functions.schemas import as_struct, conform_to_schema
from tailrace.functions.times import TimeRange, utc_day
from tailrace.model import (
    ARRIVAL_TIME_COL,
    CHANGE_PROTOCOLS,
    MESSAGE_ID_COLUMNS,
    MESSAGE_SCHEMA,
)
from tailrace.operators.lookups import lookup
from tailrace.operators.messages import (
    select_globs,
    select_protocols,
    tag_messages,
    with_event_time_range,
)
from tailrace.operators.scaling import is_broadcastable
from tailrace.storage.commits import Batch, Part, write_of
from tailrace.storage.folders import (
    EXACT_PREFIX,
    partition_label,
    read_files,
    restore_partition_values,
)
from tailrace.storage.tables import CompactingTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

_ARCHIVE_BASE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, namespace string, min_ts timestamp, max_ts timestamp"
)
_TAGGED_SCHEMA = f"{_ARCHIVE_BASE_SCHEMA}, protocol string"
_STORED_SCHEMA = f"{_ARCHIVE_BASE_SCHEMA}, {EXACT_PREFIX}protocol string"
_MANIFEST_SCHEMA = (
    "path string, namespace string, protocol string, verdict string, arrival_day date, "
    "bytes bigint, messages bigint, min_ts timestamp, max_ts timestamp"
)
_PARTITION_COLUMNS = ["namespace", "protocol", "verdict", "arrival_day"]
_VARIANT_SEGMENTS = ("version", "db_shard", "table_shard")


def archive_partition_columns() -> dict[str, Column]:
    """Return the partition columns below arrival day. Messages without valid event times get verdict ``wrong``."""
    namespace = col("namespace")
    return {
        "db": extract_database(namespace),
        "table_name": segment(namespace, "table"),
        **{name: segment(namespace, name) for name in _VARIANT_SEGMENTS},
        "protocol": col("protocol"),
        "verdict": expr("if(min_ts IS NULL, 'wrong', 'right')"),
    }


def select_archivable_messages(
    messages_df: DataFrame, globs: Sequence[str] = ("*",)
) -> DataFrame:
    """Select initial and increment messages whose namespace matches a glob, and add their event-time range."""
    return with_event_time_range(
        select_globs(
            select_protocols(tag_messages(messages_df), CHANGE_PROTOCOLS), globs
        )
    )


class Archive(CompactingTable):
    """A message archive stored under one root directory."""

    _slot_level = "arrival_day"

    def append(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Append the output of :func:`select_archivable_messages`, unless the batch is already committed."""
        self._add(
            conform_to_schema(messages_df, as_struct(_TAGGED_SCHEMA)),
            batch,
            self._write,
        )

    def read(self, schema: StructType | str | None = _TAGGED_SCHEMA) -> DataFrame:
        """Read all messages with their protocol, namespace and event-time range."""
        return super().read(schema)

    def manifest(self) -> DataFrame:
        """Return one row per archive file: path, partition values, size, message count and event-time range."""
        return self._manifest_of(self._log.latest().parts)

    def files_of(self, batch: Batch) -> DataFrame:
        """Return the manifest rows added by a recently committed batch."""
        return self._manifest_of(self._added_by(batch))

    def replay(
        self, namespace: str, protocols: Sequence[str], window: TimeRange
    ) -> DataFrame:
        """Return a table version's tagged messages that have a valid event-time range overlapping ``window``.

        Version ``*`` selects the highest numeric version, or all versions for a plain JSON source
        that has no numeric ones. Shard ``*`` selects all shards.
        """
        parts = self._log.latest().parts
        namespace_col = col("namespace")
        in_range = window.overlaps(col("min_ts"), col("max_ts"))
        is_valid_for_table = (
            logical_table(namespace_col) == extract_table(namespace)
        ) & (col("verdict") == "right")
        table_folder = substring_index("path", "/", 4)
        versions = (
            self._manifest_of(parts)
            .filter(is_valid_for_table)
            .groupBy(segment(namespace_col, "version").alias("name"))
        )
        versions = versions.agg(
            bool_or(is_plain_json_namespace(namespace_col)).alias("is_plain"),
            collect_set(
                when(in_range & col("protocol").isin(*protocols), table_folder)
            ).alias("folders"),
        ).collect()

        filters = {
            name: [value]
            for name in _VARIANT_SEGMENTS
            if (value := extract_segment(namespace.lower(), name) or "*") != "*"
        }
        version_numbers = {
            v.name: int(v.name)
            for v in versions
            if v.name.isascii() and v.name.isdigit()
        }
        latest_versions = [
            name
            for name, number in version_numbers.items()
            if number == max(version_numbers.values())
        ]
        filters.setdefault(
            "version", latest_versions or [v.name for v in versions if v.is_plain]
        )
        folders = sorted(
            {
                folder
                for v in versions
                if v.name in filters["version"]
                for folder in v.folders
            }
        )

        df = self._with_levels(
            [f"{self._log.data.path}/{folder}" for folder in folders],
            as_struct(_STORED_SCHEMA),
        )
        for name, values in filters.items():
            labels = [partition_label(lit(value)) for value in values]
            df = df.filter(
                col(name).isin(labels) & segment(namespace_col, name).isin(values)
            )
        df = restore_partition_values(
            df.filter(is_valid_for_table & in_range & col("protocol").isin(*protocols))
        )
        return conform_to_schema(df, as_struct(_TAGGED_SCHEMA)).withColumn(
            "logical_table", logical_table(namespace_col)
        )

    def compact(self, today: date, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact each past day that has a partition with excess files, and return the number of files replaced.

        Replaced directories are deleted if this instance wrote them. :meth:`unused_folders` lists the others.
        """
        closed_parts = [
            part for part in self._log.latest().parts if part.slot < today.isoformat()
        ]
        target_file_count = least(
            ceil(F.sum("bytes") / target_bytes), count("*")
        ).alias("_pieces")
        stats_df = (
            self._manifest_of(closed_parts)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(target_file_count, count("*").alias("_files"))
        )
        daily_counts = (
            stats_df.groupBy("arrival_day")
            .agg(F.sum("_files"), F.sum("_pieces"))
            .collect()
        )
        fragmented_days = {
            day.isoformat(): file_count
            for day, file_count, target_count in daily_counts
            if file_count > target_count
        }

        def write_compacted(df: DataFrame) -> list[Part]:
            partition_cols = self._folder_of_message()
            salt = pmod(xxhash64(*MESSAGE_ID_COLUMNS), col("_pieces"))
            num_tasks = (
                sum(part.size for part in old_parts) // target_bytes
                + self.spark.sparkContext.defaultParallelism
            )
            joined_df = lookup(df, stats_df, partition_cols, ["_pieces"], unique=True)
            return self._write_as_is(
                joined_df.repartition(num_tasks, *partition_cols.values(), salt).drop(
                    "_pieces"
                )
            )

        if old_parts := [part for part in closed_parts if part.slot in fragmented_days]:
            self._merge(old_parts, write_compacted)
            self._log.remove_retired()
        return sum(fragmented_days.values())

    def _levels(self) -> dict[str, Column]:
        return archive_partition_columns()

    def _folder_of_message(self) -> dict[str, Column]:
        partition_cols = {
            "namespace": col("namespace"),
            "arrival_day": utc_day(ARRIVAL_TIME_COL),
            **self._levels(),
        }
        return {name: partition_cols[name] for name in _PARTITION_COLUMNS}

    def _write(self, df: DataFrame) -> list[Part]:
        df = df.withColumn("_day", utc_day(ARRIVAL_TIME_COL))
        if is_broadcastable(df):
            clustered_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, "_day"
            )
        else:
            # Rebalancing coalesces small partitions and splits skewed ones across as many tasks as needed.
            clustered_df = df.hint("rebalance", "namespace", "protocol", "_day")
        return self._write_as_is(clustered_df.drop("_day"))

    def _write_as_is(self, df: DataFrame) -> list[Part]:
        """Write messages without repartitioning, then write their file manifest."""
        parts = self._log.write(
            df,
            {self._slot_level: utc_day(ARRIVAL_TIME_COL), **self._levels()},
            slotted=True,
        )
        for write_dir in {write_of(part.folder) for part in parts}:
            by_file = read_files(
                self.spark,
                as_struct(_STORED_SCHEMA),
                f"{self._log.data.path}/{write_dir}",
            ).groupBy(
                substring_index(
                    "_metadata.file_path", "/", -len(self._levels()) - 3
                ).alias("path"),
                *[
                    value.alias(column)
                    for column, value in self._folder_of_message().items()
                ],
                col("_metadata.file_size").alias("bytes"),
            )
            time_bounds = F.min("min_ts").alias("min_ts"), F.max("max_ts").alias(
                "max_ts"
            )
            by_file.agg(count("*").alias("messages"), *time_bounds).write.parquet(
                f"{self.root}/manifest/{write_dir}"
            )
        return parts

    def _manifest_of(self, parts: Sequence[Part]) -> DataFrame:
        paths = sorted(
            {f"{self.root}/manifest/{write_of(part.folder)}" for part in parts}
        )
        manifest_df = read_files(self.spark, as_struct(_MANIFEST_SCHEMA), *paths)
        return manifest_df.filter(
            substring_index("path", "/", 2).isin([part.folder for part in parts])
        )

"""Parquet and catalog sinks. Tables from :mod:`tailrace.storage` commit each batch exactly once."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tailrace.functions.columns import require_columns
from tailrace.functions.schemas import conform_to_schema
from tailrace.model import (
    ACTIVE_COL,
    DELETE,
    EVENT_TIME_COL,
    OP_COL,
    POSITION_COL,
    UID_COL,
    VERSION_COL,
)
from tailrace.operators.changes import has_op, with_active_flag
from tailrace.operators.documents import delete_where, update_where
from tailrace.sinks.base import Writer
from tailrace.storage.commits import Batch
from tailrace.storage.folders import Folder, write_files
from tailrace.storage.keyed import MIN_BUCKETS, KeyedTable, PlainTable
from tailrace.storage.staging import Staging
from tailrace.storage.tables import AppendTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParquetFolder:
    """A plain Parquet directory for one job's output. It must be new or empty (e.g. after a failed run)."""

    path: str
    keys = ()

    def open(self, spark: SparkSession) -> Writer:
        folder = Folder(spark, self.path)
        return lambda df, batch: df.write.parquet(
            self.path, "error" if folder.names() else "append"
        )


@dataclass(frozen=True)
class TableAppend:
    """An append-only table. Adds a ``batch_day`` column in streams with daily batches."""

    path: str
    partition_by: Sequence[str] = ()
    keys = ()

    def table(self, spark: SparkSession) -> AppendTable:
        return AppendTable(spark, self.path, self.partition_by)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return self.table(spark).read(schema)

    def open(self, spark: SparkSession) -> Writer:
        table = self.table(spark)

        def write(df: DataFrame, batch: Batch | None) -> None:
            table.append(
                (
                    df.withColumn("batch_day", lit(batch.day))
                    if batch and batch.day
                    else df
                ),
                batch,
            )

        return write


@dataclass(frozen=True)
class TableUpsert:
    """A keyed table that keeps the highest version per key and retains deletes as tombstones."""

    path: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    min_buckets: int = MIN_BUCKETS
    takes_position = True

    def table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            spark, self.path, self.keys, self.partition_by, self.min_buckets
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return self.table(spark).read(schema)

    def open(self, spark: SparkSession) -> Writer:
        table = self.table(spark)
        return lambda latest_df, batch: table.merge(with_active_flag(latest_df), batch)


@dataclass(frozen=True)
class SplitTableUpsert:
    """A data table with hard deletes and no system columns, plus a version ledger to filter out stale changes.

    The data table is written first. If the job fails before the ledger is updated, the batch's changes
    still pass the version check on retry, and only the ledger write remains to be applied.
    """

    path: str
    keys: Sequence[str]
    takes_position = True

    def data(self, spark: SparkSession) -> PlainTable:
        return PlainTable(spark, f"{self.path}/rows", self.keys)

    def ledger(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.path}/ledger", self.keys)

    def open(self, spark: SparkSession) -> Writer:
        data_table = self.data(spark)
        ledger = self.ledger(spark)

        def write(latest_df: DataFrame, batch: Batch | None) -> None:
            if ledger.has(batch):
                return
            ledger_columns = [
                name
                for name in (VERSION_COL, EVENT_TIME_COL, UID_COL, POSITION_COL)
                if name in latest_df.columns
            ]
            with Staging(spark, self.path) as staging:
                newer_df = staging.keep(ledger.winners(latest_df, batch))
                data_df = newer_df.withColumn("_deleted", has_op(DELETE)).drop(
                    *ledger_columns, OP_COL, "_is_new"
                )
                data_table.put(data_df, batch, removed="_deleted")
                ledger.merge(
                    with_active_flag(newer_df).select(
                        *self.keys, *ledger_columns, ACTIVE_COL
                    ),
                    batch,
                )

        return write


def create_table(df: DataFrame, name: str, path: str) -> None:
    """Create a catalog table at ``path`` from a DataFrame. Fails if the table already exists."""
    df.write.format("parquet").option("path", path).saveAsTable(name)


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name and filling missing columns with nulls."""
    table = df.sparkSession.table(name)
    require_columns(table, df.columns, f"inserting into {name}")
    conform_to_schema(df, table.schema).write.insertInto(name)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create a catalog view and return it as a DataFrame."""
    spark.sql(f"CREATE VIEW {name} AS {query}")
    return spark.table(name)


def write_updated(
    documents: DataFrame, predicate: Column, values: Mapping[str, object], path: str
) -> int:
    """Write all documents to a new directory, setting ``values`` on those that match. Return the updated count."""
    observed_df, observation = _observe_match_count(documents, predicate)
    write_files(update_where(observed_df, predicate, values), path)
    return _report(documents.sparkSession, path, "updated", observation)


def write_excluding_matches(documents: DataFrame, predicate: Column, path: str) -> int:
    """Write the documents that do not match ``predicate`` to a new directory. Return the excluded count."""
    observed_df, observation = _observe_match_count(documents, predicate)
    write_files(delete_where(observed_df, predicate), path)
    return _report(documents.sparkSession, path, "deleted", observation)


def _observe_match_count(
    documents: DataFrame, predicate: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        documents.observe(observation, F.count(when(predicate, 1)).alias("matches")),
        observation,
    )


def _report(
    spark: SparkSession, path: str, action: str, observation: Observation
) -> int:
    count = observation.get["matches"]
    Folder(spark, path).publish("_report.json", {action: count})
    log.info("%s %d documents in %s", action, count, path)
    return count

"""Mutations for external stores, as DataFrames that the store's Spark connector or a custom writer can apply.

Each store type converts ``latest_df`` (one change per key) to its own mutation format. Changes that
are not newer than ``stored_df`` (the keys and versions already in the store) are dropped, so replays
are idempotent. Without keys, a store is insert-only and documents get random IDs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, unix_millis, when
from pyspark.sql.types import StringType, StructField, TimestampType

from tailrace.functions.cells import format_cell
from tailrace.functions.columns import quoted, with_columns_evaluated_once
from tailrace.functions.keys import KeyPattern, build_document_id, build_storage_key
from tailrace.functions.text import trim_columns, trimmed
from tailrace.model import EVENT_TIME_COL, OP_COL
from tailrace.operators.changes import filter_effective_changes, with_active_flag
from tailrace.sinks.base import Sink, Writer
from tailrace.sinks.encoding import to_json_document, nest_rows
from tailrace.sources.tables import Readable
from tailrace.storage.commits import Batch


def _action_column(insert_action: str, update_action: str) -> Column:
    return when(col("_is_new"), insert_action).otherwise(update_action).alias("action")


def _filter_newer_changes(
    latest_df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    return filter_effective_changes(
        with_active_flag(latest_df) if OP_COL in latest_df.columns else latest_df,
        stored_df,
        keys,
    )


@dataclass(frozen=True)
class SearchIndex:
    """Builds ``create`` and partial ``update`` actions with a JSON ``doc``, flat or nested per the ``document`` schema.

    ``index`` may contain ``strftime`` directives for daily index rollover. They are formatted with
    ``clock``, which defaults to the current UTC date.
    """

    index: str
    clock: date | None = None
    document: str | None = None

    def mutations(
        self, latest_df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str]
    ) -> DataFrame:
        df = _filter_newer_changes(latest_df, stored_df, keys).withColumn(
            "_doc_id", build_document_id(keys)
        )
        if self.document:
            df = nest_rows(df, self.document, ["_doc_id", "_is_new"])
        return df.select(
            col("_doc_id").alias("doc_id"),
            lit((self.clock or datetime.now(UTC)).strftime(self.index)).alias(
                "index_name"
            ),
            _action_column("create", "update"),
            to_json_document(df, df.drop("_doc_id", "_is_new").columns).alias("doc"),
        )


@dataclass(frozen=True)
class DocumentStore:
    """Builds ``insert`` and ``replace`` actions, each with a full document in the ``document`` schema."""

    document: str

    def mutations(
        self, latest_df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str]
    ) -> DataFrame:
        metadata_columns = [
            build_document_id(keys).alias("doc_id"),
            _action_column("insert", "replace"),
        ]
        return nest_rows(
            _filter_newer_changes(latest_df, stored_df, keys),
            self.document,
            metadata_columns,
        )


@dataclass(frozen=True)
class WideColumnStore:
    """Builds one string cell per column of each change, under a computed row key.

    The event time is written as epoch milliseconds. Strings are trimmed, and blank strings become a
    single space because wide-column stores cannot distinguish an empty cell from a missing one.
    """

    row_key: KeyPattern
    family: str

    def mutations(
        self, latest_df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str]
    ) -> DataFrame:
        df = _filter_newer_changes(latest_df, stored_df, keys).drop("_is_new")
        cells = inline(array(*map(self._cell, df.schema)))
        return with_columns_evaluated_once(
            df, _row_key=build_storage_key(self.row_key)
        ).select(col("_row_key").alias("row_key"), cells)

    def _cell(self, column: StructField) -> Column:
        value = col(quoted(column.name))
        if column.name == EVENT_TIME_COL:
            cell_value = unix_millis(value).cast("string")
        elif isinstance(column.dataType, StringType):
            cell_value = when(trimmed(value) == "", " ").otherwise(trimmed(value))
        else:
            cell_value = format_cell(value, column.dataType)
        cell_fields = {
            "qualifier": lit(column.name),
            "family": lit(self.family),
            "cell_value": cell_value,
        }
        return struct(*[expr.alias(name) for name, expr in cell_fields.items()])


@dataclass(frozen=True)
class KeyedStore:
    """Builds full rows with an ``action``: ``upsert``, or ``insert`` and ``update`` if upserts are unsupported."""

    guarded: bool = True
    has_upsert: bool = True
    trims_text: bool = True
    times_as_millis: bool = False
    upper_case_names: bool = False

    def mutations(
        self, latest_df: DataFrame, stored_df: DataFrame | None, keys: Sequence[str]
    ) -> DataFrame:
        df = _filter_newer_changes(
            latest_df, stored_df, keys if self.guarded or not self.has_upsert else ()
        )
        action = (
            lit("upsert") if self.has_upsert else _action_column("insert", "update")
        )
        df = df.withColumn("action", action).drop("_is_new")
        if self.trims_text:
            df = trim_columns(df)
        if self.times_as_millis:
            timestamp_columns = [
                column.name
                for column in df.schema
                if isinstance(column.dataType, TimestampType)
            ]
            df = df.withColumns(
                {name: unix_millis(quoted(name)) for name in timestamp_columns}
            )
        return df.toDF(*map(str.upper, df.columns)) if self.upper_case_names else df


KEYED_STORES = {
    "row_store": KeyedStore(),
    "column_store": KeyedStore(
        has_upsert=False, trims_text=False, times_as_millis=True
    ),
    "unguarded": KeyedStore(guarded=False, upper_case_names=True),
}


@dataclass(frozen=True)
class StoreSink:
    """Write each batch's mutations to ``output``. The ``stored`` versions are reloaded for every batch."""

    store: SearchIndex | DocumentStore | WideColumnStore | KeyedStore
    output: Sink
    keys: Sequence[str] = ()
    stored: Readable | None = None

    def open(self, spark: SparkSession) -> Writer:
        write_mutations = self.output.open(spark)

        def write(latest_df: DataFrame, batch: Batch | None) -> None:
            write_mutations(
                self.store.mutations(
                    latest_df, self.stored and self.stored.read(spark), self.keys
                ),
                batch,
            )

        return write


@dataclass(frozen=True)
class Connector:
    """Append rows to any Spark data source."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    keys: Sequence[str] = ()

    def open(self, spark: SparkSession) -> Writer:
        return (
            lambda df, batch: df.write.format(self.format)
            .options(**self.options)
            .mode("append")
            .save()
        )

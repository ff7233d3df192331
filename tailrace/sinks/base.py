"""Sink interfaces and shared preprocessing for keyed sinks."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailrace.functions.columns import require_columns
from tailrace.model import BEFORE, CHANGE_COLUMNS, KEY_CELLS_COL, POSITION_COL
from tailrace.operators.changes import compact_changes, has_key_and_version, has_op
from tailrace.session import run_concurrently
from tailrace.storage.commits import Batch
from tailrace.storage.tables import AppendTable

Writer = Callable[[DataFrame, Batch | None], None]


class Sink(Protocol):
    """An output destination. Receives the latest change per key if ``keys`` is set, otherwise every row.

    Rows include their log position only if the sink sets ``takes_position`` to true.
    """

    keys: Sequence[str]

    def open(self, spark: SparkSession) -> Writer:
        """Return a function that writes one batch. Non-streaming jobs pass None as the batch."""


@runtime_checkable
class RewindableSink(Protocol):
    """A sink that is read by its own flow and must therefore be rolled back before a day is reprocessed."""

    def rewind(self, spark: SparkSession, day: date) -> None:
        """Roll back the writes of all batches on or after ``day``."""


class SinkWriter:
    """Writes rows to a sink. For keyed sinks, compacts changes and quarantines rows missing a key or version."""

    def __init__(self, spark: SparkSession, sink: Sink, home: str) -> None:
        self.keys = tuple(sink.keys)
        self.null_keys = AppendTable(spark, f"{home}/null_keys")
        self._write = sink.open(spark)
        self._with_position = getattr(sink, "takes_position", False)

    def __call__(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write one batch; ``finalize`` is applied after compaction, just before writing."""
        df = df.drop(KEY_CELLS_COL)
        if not self.keys:
            self._write(finalize(df).drop(POSITION_COL), batch)
            return
        require_columns(df, (*self.keys, *CHANGE_COLUMNS), "a keyed sink")
        null_key_df = df.filter(
            ~has_key_and_version(self.keys) & ~has_op(BEFORE)
        ).withColumn("_reason", lit("null_key"))
        run_concurrently(
            df.sparkSession,
            [
                lambda: self._write(
                    finalize(compact_changes(df, self.keys, self._with_position)), batch
                ),
                lambda: self.null_keys.append(null_key_df, batch),
            ],
        )

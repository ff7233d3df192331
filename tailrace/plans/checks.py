"""Data check job that reconciles a source table with its target over a time window."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailrace.functions.times import TimeRange
from tailrace.model import EVENT_TIME_COL
from tailrace.operators.reconcile import (
    filter_active_rows_in_range,
    reconcile,
    summarize,
)
from tailrace.storage.folders import write_and_reload


@dataclass(frozen=True)
class DataCheck:
    """Compare ``columns`` and the last-modified time, joining on ``keys``, for rows changed in ``window``.

    Each side's last-modified time is the first non-null value among its timestamp columns.
    """

    keys: Sequence[str]
    columns: Sequence[str]
    window: TimeRange
    source_times: Sequence[str] = ("update_ts", "create_ts")
    sink_times: Sequence[str] = (EVENT_TIME_COL,)


def run_data_check(
    source: DataFrame, sink: DataFrame, check: DataCheck, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Reconcile the tables in one join, write ``differences`` and ``summary`` under ``output_dir``, and return both."""
    source = filter_active_rows_in_range(source, check.source_times, check.window)
    sink = filter_active_rows_in_range(sink, check.sink_times, check.window)
    diff_df = write_and_reload(
        reconcile(source, sink, check.keys, [*check.columns, "changed_at"]),
        f"{output_dir}/differences",
    )
    return diff_df, write_and_reload(
        summarize(source, sink, diff_df), f"{output_dir}/summary"
    )

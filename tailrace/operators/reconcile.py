"""Reconciliation of a target table against its source or change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, StringType, TimestampType

from tailrace.functions.times import TimeRange, truncate_to_seconds
from tailrace.model import ACTIVE_COL, DELETE, VERSION_COL
from tailrace.operators.changes import compact_changes, has_op

COMPARISON_SCALE = 3
ERROR_TYPES = ("missing", "unexpected", "mismatch")


def normalize_for_comparison(value: Column, data_type: DataType) -> Column:
    """Normalize storage-specific differences in string padding, numeric precision and fractional seconds."""
    if isinstance(data_type, StringType):
        return trim(value)
    if isinstance(data_type, TimestampType):
        return truncate_to_seconds(value)
    if isinstance(data_type, FractionalType):
        return bround(value, COMPARISON_SCALE)
    return value


def _normalize_row(df: DataFrame, columns: Sequence[str]) -> Column:
    return struct(
        *[
            normalize_for_comparison(col(name), df.schema[name].dataType).alias(name)
            for name in columns
        ]
    )


def filter_active_rows_in_range(
    df: DataFrame, time_columns: Sequence[str], window: TimeRange
) -> DataFrame:
    """Return non-tombstone rows whose ``changed_at`` (the first non-null time column) is within ``window``."""
    active_df = df.filter(col(ACTIVE_COL) != 0) if ACTIVE_COL in df.columns else df
    return active_df.withColumn("changed_at", coalesce(*time_columns)).filter(
        window.contains(col("changed_at"))
    )


def reconcile(
    source: DataFrame, sink: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff two tables by key, returning one normalized row per differing key and ``side`` that has it.

    The ``error_type`` is ``missing`` (source only), ``unexpected`` (sink only) or ``mismatch``.
    """
    normalized_source_df = source.select(
        *keys, _normalize_row(source, columns).alias("source")
    )
    normalized_sink_df = sink.select(*keys, _normalize_row(sink, columns).alias("sink"))
    error_type = (
        when(isnull("sink"), "missing")
        .when(isnull("source"), "unexpected")
        .otherwise("mismatch")
    )
    diff_df = normalized_source_df.join(normalized_sink_df, list(keys), "full").filter(
        "source IS DISTINCT FROM sink"
    )
    unpivoted_df = diff_df.withColumn("error_type", error_type).unpivot(
        [*keys, "error_type"], ["source", "sink"], "side", "_row"
    )
    return unpivoted_df.filter(isnotnull("_row")).select(
        *keys, "side", "error_type", "_row.*"
    )


def summarize(source: DataFrame, sink: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Summarize :func:`reconcile` output in one row: row counts per side and key counts per error type."""
    errors_df = diff_df.filter(
        "side = 'source' OR error_type = 'unexpected'"
    ).selectExpr("error_type AS item")
    items_df = errors_df.union(source.selectExpr("'source_rows'")).union(
        sink.selectExpr("'sink_rows'")
    )
    metric_names = ("source_rows", "sink_rows", *ERROR_TYPES)
    return items_df.agg(
        *[count_if(col("item") == name).alias(name) for name in metric_names]
    )


def audit_target(
    changes_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the latest change for each key, with a ``finding`` from comparing it to the target row.

    ``ahead``: the target has a higher version than the log. ``missing``: the row is active only in
    the log. ``unexpected``: it is active only in the target. ``mismatch``: it is active in both, but
    the values differ. Otherwise ``match``.
    """
    target_state_df = target_df.select(
        *keys,
        col(VERSION_COL).alias("_stored_version"),
        when(col(ACTIVE_COL) != 0, _normalize_row(target_df, columns)).alias("_found"),
    )
    should_exist = ~has_op(DELETE)
    target_row = col("_found")
    finding = (
        when(col("_stored_version") > col(VERSION_COL), "ahead")
        .when(should_exist & target_row.isNull(), "missing")
        .when(~should_exist & target_row.isNotNull(), "unexpected")
        .when(target_row != _normalize_row(changes_df, columns), "mismatch")
        .otherwise("match")
    )
    joined_df = compact_changes(changes_df, keys).join(
        target_state_df, list(keys), "left"
    )
    return joined_df.withColumn("finding", finding).drop("_stored_version", "_found")

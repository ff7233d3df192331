"""Monitoring queries over the statistics, error and offset reports that streams emit.

Reports are skewed toward a few busy streams, so these queries aggregate before shuffling or joining.
The latest report is the one with the highest report time, with ties broken by the highest ID.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    split,
    struct,
    timestamp_millis,
)
from pyspark.sql.types import LongType

from tailrace.functions.cells import parse_cell
from tailrace.functions.columns import all_of
from tailrace.functions.namespaces import to_wildcard_namespace, logical_table
from tailrace.functions.times import utc, utc_day
from tailrace.model import ERROR_REPORT, EVENT_TIME_COL, OFFSET_REPORT, STATS_REPORT
from tailrace.operators.lookups import lookup
from tailrace.operators.scaling import first_per_key

# Stage timestamp columns of a statistics report, in epoch milliseconds.
STAGE_TIMES = (
    "data_generated_ts",
    "rdd_generated_ts",
    "directive_process_start_ts",
    "data_process_start_ts",
    "transform_start_ts",
    "sink_start_ts",
    "done_ts",
)
# Maps each monitored interval to its start and end timestamp columns.
INTERVALS = {
    "event_to_process": ("data_generated_ts", "data_process_start_ts"),
    "process_to_batch": ("data_process_start_ts", "rdd_generated_ts"),
    "process_to_transform": ("data_process_start_ts", "transform_start_ts"),
    "process_to_sink": ("data_process_start_ts", "sink_start_ts"),
    "process_to_done": ("data_process_start_ts", "done_ts"),
    "event_to_done": ("data_generated_ts", "done_ts"),
    "batch_to_done": ("rdd_generated_ts", "done_ts"),
    "transform_to_sink": ("transform_start_ts", "sink_start_ts"),
    "sink_to_done": ("sink_start_ts", "done_ts"),
}
BATCH_INTERVAL = timedelta(seconds=30)

_LATEST_REPORT_ORDER = (EVENT_TIME_COL, "report_id")
_FLOW_KEYS = ["stream_id", "source_table", "sink_table"]


def _filter_by_protocol(reports_df: DataFrame, protocol: str) -> DataFrame:
    return reports_df.filter(col("protocol") == protocol)


def _interval_seconds_sql(interval: str) -> str:
    start, end = INTERVALS[interval]
    return f"(({end} - {start}) DIV 1000)"


def _throughput() -> Column:
    return expr(
        f"rdd_count DIV nvl(nullif({_interval_seconds_sql('batch_to_done')}, 0), 1)"
    )


def _with_flow_keys(df: DataFrame) -> DataFrame:
    """Add the logical table columns that join reports to rules. An empty sink defaults to the source."""
    source_table = logical_table(col("source_namespace"))
    return df.withColumns(
        {"source_table": source_table, "sink_table": logical_table(_sink_namespace())}
    )


def _sink_namespace() -> Column:
    return expr("if(sink_namespace = '', source_namespace, sink_namespace)")


def _failed_range_aggregates() -> list[Column]:
    return [
        F.min("error_min_ts").alias("failed_from"),
        F.max("error_max_ts").alias("failed_to"),
        F.sum("error_count").alias("failed_rows"),
    ]


def split_statistics_by_validity(reports_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statistics reports into (valid, invalid) by whether all :func:`flow_metrics` inputs are present."""
    stats_df = _filter_by_protocol(reports_df, STATS_REPORT)
    is_valid = all_of(
        map(
            isnotnull, ("source_namespace", "sink_namespace", "rdd_count", *STAGE_TIMES)
        )
    )
    return stats_df.filter(is_valid), stats_df.filter(~is_valid)


def flow_metrics(stats_df: DataFrame) -> DataFrame:
    """Compute stage durations (whole seconds) and throughput (rows/second) per valid statistics report."""
    flow_name = concat_ws(
        "_",
        to_wildcard_namespace(col("source_namespace")),
        to_wildcard_namespace(_sink_namespace()),
    )
    return stats_df.select(
        "report_id",
        "stream_id",
        flow_name.alias("flow_name"),
        "rdd_count",
        *[
            expr(f"{_interval_seconds_sql(interval)} AS {interval}")
            for interval in INTERVALS
        ],
        _throughput().alias("throughput"),
    )


def latency_series(reports_df: DataFrame) -> DataFrame:
    """Aggregate row count, throughput and end-to-end latency per stream and day. The p95 is approximate."""
    required_columns = ("rdd_count", "data_generated_ts", "rdd_generated_ts", "done_ts")
    latency = expr(_interval_seconds_sql("event_to_done"))
    return (
        _filter_by_protocol(reports_df, STATS_REPORT)
        .filter(all_of(map(isnotnull, required_columns)))
        .groupBy("stream_id", utc_day(EVENT_TIME_COL).alias("report_day"))
        .agg(
            count("*").alias("reports"),
            F.sum("rdd_count").alias("total_rows"),
            avg(_throughput()).alias("avg_throughput"),
            F.max(latency).alias("max_delay"),
            percentile_approx(latency, 0.95).alias("p95_delay"),
        )
    )


def error_ranges(reports_df: DataFrame) -> DataFrame:
    """Return the event-time range and count of failed rows per stream, source and sink."""
    grouped_errors = _filter_by_protocol(reports_df, ERROR_REPORT).groupBy(
        "stream_id", "source_namespace", "sink_namespace"
    )
    return grouped_errors.agg(count("*").alias("reports"), *_failed_range_aggregates())


def with_failures(rules_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Add each rule's backfill scope as ``failed_from``, ``failed_to`` and ``failed_rows``."""
    failures_df = (
        _with_flow_keys(_filter_by_protocol(reports_df, ERROR_REPORT))
        .groupBy(*_FLOW_KEYS)
        .agg(*_failed_range_aggregates())
    )
    return (
        _with_flow_keys(rules_df)
        .join(failures_df, _FLOW_KEYS, "left")
        .fillna(0, "failed_rows")
    )


def _get_latest_watermarks(reports_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the watermark from each group's latest report. It moves backward when a stream reprocesses."""
    timestamped_df = _filter_by_protocol(reports_df, STATS_REPORT).filter(
        isnotnull("data_generated_ts")
    )
    watermark_ms = max_by("data_generated_ts", struct(*_LATEST_REPORT_ORDER))
    return timestamped_df.groupBy(*group_by).agg(
        timestamp_millis(watermark_ms).alias("watermark")
    )


def flow_health(
    rules_df: DataFrame,
    reports_df: DataFrame,
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Return each flow's watermark, its source's safe archive watermark, and its failure summary."""
    watermarks_df = _get_latest_watermarks(_with_flow_keys(reports_df), _FLOW_KEYS)
    archives_df = (
        _with_flow_keys(rules_df.filter("stream_kind = 'archive'"))
        .join(watermarks_df, _FLOW_KEYS, "left")
        .groupBy("source_table")
        .agg(
            (min_by("watermark", "flow_id") - lit(batch_interval)).alias(
                "archive_watermark"
            )
        )
    )
    flows_df = with_failures(rules_df.filter("stream_kind = 'flow'"), reports_df).join(
        watermarks_df, _FLOW_KEYS, "left"
    )
    return flows_df.join(archives_df, "source_table", "left").selectExpr(
        "flow_id",
        "stream_id",
        "watermark AS flow_watermark",
        "archive_watermark",
        "failed_from",
        "failed_to",
        "failed_rows",
    )


def latest_offset_reports(reports_df: DataFrame) -> DataFrame:
    """Return the latest offset report for each stream and topic."""
    offsets_df = _filter_by_protocol(reports_df, OFFSET_REPORT).filter(
        isnotnull("topic")
    )
    return first_per_key(
        offsets_df, ["stream_id", "topic"], _LATEST_REPORT_ORDER, descending=True
    )


def latest_offsets(reports_df: DataFrame) -> DataFrame:
    """Return the next offset to read per stream, topic and partition, with no fallback to older reports."""
    latest_df = latest_offset_reports(
        reports_df.select(
            "protocol", "stream_id", "topic", *_LATEST_REPORT_ORDER, "partition_offsets"
        )
    )
    entries_df = latest_df.withColumn("entry", explode(split("partition_offsets", ",")))
    partition, offset = (
        parse_cell(get(split("entry", ":", 2), index), LongType()) for index in (0, 1)
    )
    return (
        entries_df.filter(partition.isNotNull() & offset.isNotNull())
        .groupBy("stream_id", "topic", partition.alias("partition_no"))
        .agg(
            F.max(offset).alias("next_offset"),
            F.max(EVENT_TIME_COL).alias("reported_at"),
        )
    )


def stream_health(
    offsets_df: DataFrame, messages_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Add per-partition consumer lag (``backlog``) and the stream watermark to :func:`latest_offsets` output."""
    partition_keys = ["stream_id", "topic", "partition_no"]
    message_offsets_df = messages_df.select("topic", "partition_no", "msg_offset")
    joined_df = lookup(
        message_offsets_df,
        offsets_df,
        ["topic", "partition_no"],
        ["stream_id", "next_offset"],
        "inner",
    )
    backlog_df = (
        joined_df.filter("msg_offset >= next_offset")
        .groupBy(*partition_keys)
        .agg(count("*").alias("backlog"))
    )
    watermarks_df = _get_latest_watermarks(reports_df, ["stream_id"]).withColumnRenamed(
        "watermark", "stream_watermark"
    )
    return (
        offsets_df.join(backlog_df, partition_keys, "left")
        .fillna(0, "backlog")
        .join(watermarks_df, "stream_id", "left")
    )


def prune_history(
    reports_df: DataFrame,
    rules_df: DataFrame,
    now: datetime | str,
    retention: timedelta,
) -> DataFrame:
    """Return reports within the ``retention`` period, plus expired ones needed for a restart or backfill.

    The latest offsets of each configured stream and the latest error of each rule are always retained.
    """
    is_recent = col(EVENT_TIME_COL) > utc(now) - retention
    offsets_df = latest_offset_reports(reports_df).join(
        rules_df, "stream_id", "left_semi"
    )
    errors_df = first_per_key(
        _with_flow_keys(_filter_by_protocol(reports_df, ERROR_REPORT)),
        _FLOW_KEYS,
        _LATEST_REPORT_ORDER,
        descending=True,
    )
    errors_df = errors_df.join(
        _with_flow_keys(rules_df), _FLOW_KEYS, "left_semi"
    ).select(*reports_df.columns)
    return reports_df.filter(is_recent).unionByName(
        offsets_df.unionByName(errors_df).filter(~is_recent)
    )

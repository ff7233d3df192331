"""Stream monitoring queries based on feedback reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tailrace.model import EVENT_TIME_COL
from tailrace.operators import monitoring
from tailrace.queries.lender import read, stream
from tailrace.session import new_work_dir
from tailrace.storage.folders import materialize, write_and_reload
from tailrace.storage.tables import AppendTable
from tailrace.streaming.progress import track_metrics
from tailrace.streaming.runner import Stream

_METRICS = "report_id bigint, stream_id bigint, flow_name string, " + ", ".join(
    f"{name} bigint" for name in ("rdd_count", *monitoring.INTERVALS, "throughput")
)


def feedback_flow_metrics(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the statistics reports into a table of per-stage latency and throughput."""
    stream_config = Stream(home or new_work_dir(spark, "flow_metrics"))
    metrics_table = AppendTable(spark, f"{stream_config.home}/metrics")
    track_metrics(
        stream(spark, data_dir, "feedback_reports"), metrics_table, stream_config
    )
    return metrics_table.read(_METRICS)


def flow_error_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed event-time range that a backfill must cover for each stream, source and sink."""
    return monitoring.error_ranges(read(spark, data_dir, "feedback_reports"))


def flow_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's watermark, its source's archive watermark and a summary of its failures."""
    return monitoring.flow_health(
        read(spark, data_dir, "flow_rules"), read(spark, data_dir, "feedback_reports")
    )


def stream_health_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's next offset and consumer lag per topic partition, along with its watermark."""
    reports = read(spark, data_dir, "feedback_reports")
    # Materialize the offsets so Spark sees they are small enough to broadcast, which avoids shuffling the messages.
    offsets = materialize(monitoring.latest_offsets(reports), "offsets")
    return monitoring.stream_health(
        offsets, read(spark, data_dir, "topic_messages"), reports
    )


def flow_latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts, throughput and end-to-end latency per stream and day for a dashboard."""
    return monitoring.latency_series(read(spark, data_dir, "feedback_reports"))


def prune_feedback_history(
    spark: SparkSession,
    data_dir: str,
    now: str = "2025-03-09",
    retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """Write a copy of the report table without expired rows, except those needed for a restart or backfill."""
    reports = read(spark, data_dir, "feedback_reports")
    rules = read(spark, data_dir, "flow_rules")
    retained_reports = write_and_reload(
        monitoring.prune_history(reports, rules, now, retention),
        new_work_dir(spark, "pruned_reports"),
    )
    return retained_reports.select(
        "report_id",
        "protocol",
        EVENT_TIME_COL,
        "stream_id",
        "source_namespace",
        "sink_namespace",
        "topic",
    )

"""Streaming queries that monitor the progress of other streams and their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    timestamp_seconds,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tailrace.functions.namespaces import is_complete, logical_table
from tailrace.functions.times import parse_time, utc_day
from tailrace.model import (
    ARRIVAL_TIME_COL,
    BODY_COL,
    CONTROL_PROTOCOLS,
    DATA_PROTOCOLS,
    EVENT_TIME_COL,
    HEARTBEAT_PROTOCOL,
    KEY,
    MESSAGE_ID_COLUMNS,
    STATS_REPORT,
)
from tailrace.operators.envelopes import DecimalTypes, cell, extract_valid_tuples
from tailrace.operators.lookups import lookup, unmatched
from tailrace.operators.messages import (
    select_envelopes,
    select_protocols,
    tag_messages,
    with_event_time_range,
)
from tailrace.operators.monitoring import (
    STAGE_TIMES,
    flow_metrics,
    split_statistics_by_validity,
)
from tailrace.operators.projection import union_sources
from tailrace.session import run_concurrently
from tailrace.storage.commits import Batch
from tailrace.storage.tables import AppendTable, Journal
from tailrace.streaming.runner import Stream, run_stream

_FLOW_COLUMNS = ("flow_id", "stream_id", "sink_namespace")


def _envelopes_by_day(messages: DataFrame) -> DataFrame:
    envelopes_df = select_envelopes(tag_messages(messages)).filter(
        is_complete(col("namespace"))
    )
    return envelopes_df.withColumn("batch_day", utc_day(ARRIVAL_TIME_COL))


def daily_watermarks(
    messages: DataFrame, decimal_types: DecimalTypes | None = None
) -> DataFrame:
    """Compute the count and event-time range of valid tuples by arrival date, protocol and namespace."""
    tuples_df = extract_valid_tuples(
        select_protocols(_envelopes_by_day(messages), DATA_PROTOCOLS), decimal_types
    )
    event_times_df = tuples_df.select(
        "batch_day", "protocol", "namespace", cell(EVENT_TIME_COL).alias("text")
    )
    return (
        event_times_df.withColumn(EVENT_TIME_COL, parse_time(col("text")))
        .groupBy("batch_day", "protocol", "namespace")
        .agg(
            count("*").alias("row_count"),
            F.min(EVENT_TIME_COL).alias("min_ts"),
            F.max(EVENT_TIME_COL).alias("max_ts"),
        )
    )


def control_messages(messages: DataFrame) -> DataFrame:
    """Return the heartbeat and termination messages that have an event time, exposed as ``first_ts``."""
    control_df = with_event_time_range(
        select_protocols(_envelopes_by_day(messages), CONTROL_PROTOCOLS)
    )
    return control_df.filter(isnotnull("first_ts")).drop(
        KEY, BODY_COL, "min_ts", "max_ts"
    )


def build_control_reports(
    control_df: DataFrame, watermarks_df: DataFrame, flows_df: DataFrame
) -> DataFrame:
    """Build a progress report for each row of :func:`control_messages`, plus zero-count statistics for idle sources.

    A namespace is idle on a day if ``watermarks_df`` has no row for it. Each of its heartbeats then
    also produces a report for every flow in ``flows_df`` that reads its table. Monitoring treats these as
    regular statistics, so a flow's watermark advances even when it has no data to process.
    """
    idle_df = unmatched(
        control_df.filter(col("protocol") == HEARTBEAT_PROTOCOL),
        watermarks_df,
        ["batch_day", "namespace"],
    )
    consumers_df = flows_df.withColumn(
        "logical_table", logical_table(col("source_namespace"))
    )
    idle_flows_df = lookup(
        idle_df, consumers_df, ["logical_table"], _FLOW_COLUMNS, "inner"
    )

    common_cols = [
        *MESSAGE_ID_COLUMNS,
        "batch_day",
        "namespace AS source_namespace",
        f"first_ts AS {EVENT_TIME_COL}",
    ]
    latest_event_col, *stage_cols = STAGE_TIMES
    stats_df = idle_flows_df.selectExpr(
        *common_cols,
        *_FLOW_COLUMNS,
        f"'{STATS_REPORT}' AS protocol",
        "0L AS rdd_count",
        f"unix_millis(first_ts) AS {latest_event_col}",
        *[
            f"unix_millis({ARRIVAL_TIME_COL}) AS {stage_col}"
            for stage_col in stage_cols
        ],
    )
    progress_df = control_df.selectExpr(
        *common_cols, "'feedback_' || protocol AS protocol"
    )
    return union_sources([stats_df, progress_df], fill=True).withColumn(
        "report_id", xxhash64(*MESSAGE_ID_COLUMNS, "flow_id")
    )


def track_watermarks(
    messages: DataFrame,
    table: AppendTable,
    stream: Stream,
    decimal_types: DecimalTypes | None = None,
) -> StreamingQuery:
    """Maintain a table of :func:`daily_watermarks`, overwriting a day's rows when more data arrives for it."""
    journal = Journal(messages.sparkSession, f"{stream.home}/journal")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Watermarks can be re-aggregated, so the journal only needs each micro-batch's partial aggregates.
        days = journal.reopen(_journalled_watermarks(batch_df, decimal_types), batch)
        grouped = journal.read_days(*days).groupBy("batch_day", "protocol", "namespace")
        time_aggs = F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")
        table.replace_days(
            grouped.agg(F.sum("row_count").alias("row_count"), *time_aggs),
            col("batch_day"),
            days,
            batch,
        )

    return run_stream(messages, process_batch, stream)


def track_control(
    messages: DataFrame,
    flows_df: DataFrame,
    table: AppendTable,
    stream: Stream,
    decimal_types: DecimalTypes | None = None,
) -> StreamingQuery:
    """Write :func:`build_control_reports` output to a table, overwriting a day's rows when more data arrives for it."""
    journal = Journal(messages.sparkSession, f"{stream.home}/journal")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        entries_df = union_sources(
            [
                control_messages(batch_df),
                _journalled_watermarks(batch_df, decimal_types),
            ],
            fill=True,
        )
        days = journal.reopen(entries_df, batch)
        journal_df = journal.read_days(*days)
        is_control = col("protocol").isin(*CONTROL_PROTOCOLS)
        reports_df = build_control_reports(
            journal_df.filter(is_control), journal_df.filter(~is_control), flows_df
        )
        table.replace_days(reports_df, col("batch_day"), days, batch)

    return run_stream(messages, process_batch, stream)


def _journalled_watermarks(
    messages: DataFrame, decimal_types: DecimalTypes | None
) -> DataFrame:
    midnight = timestamp_seconds(unix_date("batch_day").cast("long") * 86_400)
    return daily_watermarks(messages, decimal_types).withColumn(
        ARRIVAL_TIME_COL, midnight
    )


def track_metrics(
    reports_df: DataFrame, table: AppendTable, stream: Stream
) -> StreamingQuery:
    """Append stage latency and throughput metrics from statistics reports, quarantining incomplete reports."""
    quarantine = AppendTable(reports_df.sparkSession, f"{stream.home}/quarantine")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        complete_df, incomplete_df = split_statistics_by_validity(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: table.append(flow_metrics(complete_df), batch),
                lambda: quarantine.append(incomplete_df, batch),
            ],
        )

    return run_stream(reports_df, process_batch, stream)

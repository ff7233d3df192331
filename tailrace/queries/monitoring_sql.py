"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.monitoring`.

The approximate percentile cannot be reproduced exactly, so that column is omitted.
"""

from tailrace.queries.lender_sql import (
    FLOW_REPORTS_CTE,
    LATEST_OFFSETS_CTE,
    day,
    from_micros,
    timestamp_literal,
    extract_logical_table,
)

_LATEST_FIRST_ORDER = "ums_ts_ DESC, report_id DESC"
_WATERMARK = from_micros("data_generated_ts * 1000")
_HAS_WATERMARK = "protocol = 'feedback_flow_stats' AND data_generated_ts IS NOT NULL"


def _wildcard_namespace_sql(namespace: str) -> str:
    return f"array_to_string(string_split({namespace}, '.')[1:4], '.') || '.*.*.*'"


FEEDBACK_FLOW_METRICS = f"""
WITH complete AS (
    SELECT *, data_generated_ts AS g, rdd_generated_ts AS r, data_process_start_ts AS p, transform_start_ts AS t,
           sink_start_ts AS s, done_ts AS d, if(sink_namespace = '', source_namespace, sink_namespace) AS sink
    FROM feedback_reports
    WHERE protocol = 'feedback_flow_stats'
      AND COLUMNS('_namespace$|^rdd_|_start_ts$|generated_ts$|^done_ts') IS NOT NULL)
SELECT report_id, stream_id, {_wildcard_namespace_sql("source_namespace")} || '_' || {_wildcard_namespace_sql("sink")} AS flow_name, rdd_count,
       (p - g) // 1000 AS event_to_process, (r - p) // 1000 AS process_to_batch,
       (t - p) // 1000 AS process_to_transform, (s - p) // 1000 AS process_to_sink, (d - p) // 1000 AS process_to_done,
       (d - g) // 1000 AS event_to_done, (d - r) // 1000 AS batch_to_done, (s - t) // 1000 AS transform_to_sink,
       (d - s) // 1000 AS sink_to_done, if(batch_to_done = 0, rdd_count, rdd_count // batch_to_done) AS throughput
FROM complete"""

FLOW_ERROR_RANGES = """
SELECT stream_id, source_namespace, sink_namespace, count(*) AS reports, min(error_min_ts) AS failed_from,
       max(error_max_ts) AS failed_to, sum(error_count)::BIGINT AS failed_rows
FROM feedback_reports WHERE protocol = 'feedback_flow_error' GROUP BY ALL"""

FLOW_HEALTH = f"""
WITH {FLOW_REPORTS_CTE},
watermarks AS (
    SELECT flow_id, {_WATERMARK} AS watermark FROM belonging WHERE {_HAS_WATERMARK}
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY {_LATEST_FIRST_ORDER}) = 1),
rules AS (
    SELECT *, {extract_logical_table("source_namespace")} AS source_table FROM flow_rules LEFT JOIN watermarks USING (flow_id)),
archives AS (
    SELECT * FROM rules WHERE stream_kind = 'archive'
    QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY flow_id) = 1)
SELECT r.flow_id, r.stream_id, r.watermark AS flow_watermark, a.watermark - INTERVAL 30 SECOND AS archive_watermark,
       failed_from, failed_to, coalesce(failed_rows, 0)::BIGINT AS failed_rows
FROM rules r LEFT JOIN failures USING (flow_id) LEFT JOIN archives a USING (source_table)
WHERE r.stream_kind = 'flow'"""

STREAM_HEALTH_OFFSETS = f"""
WITH {LATEST_OFFSETS_CTE},
watermarks AS (
    SELECT stream_id, {_WATERMARK} AS stream_watermark FROM feedback_reports WHERE {_HAS_WATERMARK}
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)
SELECT o.stream_id, topic, partition_no, next_offset, reported_at,
       (SELECT count(*) FROM topic_messages m
        WHERE m.topic = o.topic AND m.partition_no = o.partition_no AND msg_offset >= next_offset) AS backlog,
       stream_watermark
FROM next_offsets o LEFT JOIN watermarks USING (stream_id)"""

REPORT_DELAYS = f"""
SELECT stream_id, {day("ums_ts_")} AS report_day, rdd_count, (done_ts - data_generated_ts) // 1000 AS delay,
       (done_ts - rdd_generated_ts) // 1000 AS duration
FROM feedback_reports
WHERE protocol = 'feedback_flow_stats' AND rdd_count IS NOT NULL AND delay IS NOT NULL AND duration IS NOT NULL"""

FLOW_LATENCY_SERIES = f"""
SELECT stream_id, report_day, count(*) AS reports, sum(rdd_count)::BIGINT AS total_rows,
       avg(if(duration = 0, rdd_count, rdd_count // duration)) AS avg_throughput, max(delay) AS max_delay
FROM ({REPORT_DELAYS}) GROUP BY ALL"""

PRUNE_FEEDBACK_HISTORY = f"""
WITH {FLOW_REPORTS_CTE}, {LATEST_OFFSETS_CTE},
spared AS (
    SELECT report_id FROM latest_offsets WHERE stream_id IN (SELECT stream_id FROM flow_rules)
    UNION
    SELECT report_id FROM belonging WHERE protocol = 'feedback_flow_error'
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)
SELECT report_id, protocol, ums_ts_, stream_id, source_namespace, sink_namespace, topic
FROM feedback_reports WHERE ums_ts_ > {timestamp_literal("2025-03-02 00:00")} OR report_id IN (SELECT report_id FROM spared)"""

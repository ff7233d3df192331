"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.backfills`.

The number of files per partition cannot be derived in SQL, so that column is omitted.
"""

from tailrace.queries.lender_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CELLS,
    ACTIVE_FLAG,
    FLOW_REPORTS_CTE,
    IS_CONSUMED_PROTOCOL,
    ENVELOPE_FLOWS_CTE,
    IS_CHANGE,
    IS_INCREMENT,
    LOG_ORDER,
    MESSAGE_ID,
    MESSAGE_CTES,
    TUPLE_CTES,
    day,
    fields,
    timestamp_literal,
)

_ARCHIVED_CTES = f"""{TUPLE_CTES},
archived AS (SELECT * FROM sound SEMI JOIN dated USING ({MESSAGE_ID}) WHERE complete AND {IS_CHANGE}),
versions AS (
    SELECT logical_table, max(TRY_CAST(segments[5] AS HUGEINT)) AS highest FROM messages JOIN dated USING ({MESSAGE_ID})
    WHERE complete AND {IS_CHANGE} AND regexp_full_match(segments[5], '[0-9]+') GROUP BY ALL),
newest_version AS (
    SELECT * FROM archived JOIN versions USING (logical_table) WHERE TRY_CAST(segments[5] AS HUGEINT) = highest)"""
_ACCOUNT_TABLE_FILTER = "logical_table = 'mysql.east.bank.account'"

REPLAY_ARCHIVE = f"""
WITH {_ARCHIVED_CTES}
SELECT namespace, ums_id_, ums_ts_, ums_op_, ums_uid_, {ACCOUNT_CELLS} FROM newest_version
WHERE {_ACCOUNT_TABLE_FILTER} AND {IS_INCREMENT}
  AND ums_ts_ BETWEEN {timestamp_literal("2025-03-02 12:00")} AND {timestamp_literal("2025-03-05 00:00")}"""

ARCHIVE_MANIFEST = f"""
WITH {TUPLE_CTES}
SELECT namespace, protocol, {day("arrived_at")} AS arrival_day, count(*) AS messages,
       min(min_ts) AS min_ts, max(max_ts) AS max_ts,
       max(max_ts) >= {timestamp_literal("2025-03-03 00:00")} AND min(min_ts) <= {timestamp_literal("2025-03-04 12:00")} AS needed
FROM messages JOIN dated USING ({MESSAGE_ID}) WHERE complete AND {IS_CHANGE} GROUP BY 1, 2, 3"""

COMPACT_ARCHIVE = f"""
WITH {MESSAGE_CTES}
SELECT namespace, protocol, {day("arrived_at")} AS arrival_day, arrival_day < DATE '2025-03-08' AS closed,
       count(*) AS messages, sum(coalesce(strlen(msg_value), 0))::BIGINT AS body_bytes,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM messages WHERE complete AND {IS_CHANGE} GROUP BY 1, 2, 3"""

BACKFILL_SNAPSHOT_TO_FILES = f"""
WITH {_ARCHIVED_CTES},
changes AS (
    SELECT *, {ACCOUNT_CELLS} FROM newest_version
    WHERE {_ACCOUNT_TABLE_FILTER} AND ums_ts_ BETWEEN {timestamp_literal("2025-03-03 00:00")} AND {timestamp_literal("2025-03-07 12:00")})
SELECT account_id, status, balance, ums_id_, ums_ts_, ums_op_, ums_uid_
FROM changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1
    AND lower(ums_op_) <> 'd' AND balance > 0"""

BACKFILL_INTO_TARGET = f"""
WITH {_ARCHIVED_CTES},
candidates AS (
    SELECT {ACCOUNT_CELLS}, ums_id_, ums_ts_, {ACTIVE_FLAG} AS ums_active_, {LOG_ORDER} FROM archived
    WHERE {_ACCOUNT_TABLE_FILTER} AND {IS_INCREMENT} AND segments[5] = '9' AND lower(ums_op_) <> 'b'
      AND ums_ts_ BETWEEN {timestamp_literal("1970-01-01 00:00")} AND {timestamp_literal("2025-03-09 00:00")}
    UNION ALL BY NAME SELECT * FROM account_store)
SELECT {ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, ums_active_ FROM candidates WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, topic IS NOT NULL, {LOG_ORDER}) = 1"""

BACKFILL_SQL_REPORT = f"""
WITH {_ARCHIVED_CTES},
changes AS (
    SELECT *, {fields(payment_id="BIGINT", account_id="BIGINT", amount="DECIMAL(38,18)")},
           {fields(settled="BOOLEAN", value_date="DATE")}
    FROM newest_version WHERE logical_table = 'oracle.west.pay.payment' AND lower(ums_op_) <> 'b'),
payments AS (
    SELECT * FROM changes WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1
        AND lower(ums_op_) <> 'd'),
levels AS (SELECT *, unnest(['detail', 'day', 'total']) AS level FROM payments)
SELECT level, if(level = 'total', NULL, value_date) AS value_date, if(level = 'detail', settled, NULL) AS settled,
       count(*) AS payments, count(DISTINCT account_id) AS accounts, sum(amount) AS amount
FROM levels GROUP BY 1, 2, 3"""

BACKFILL_CUSTOM_SOURCE = f"""
WITH seeds AS (
    SELECT {ACCOUNT_SELECT_LIST}, 0 AS ums_id_, coalesce(update_ts, create_ts) AS ums_ts_, 1 AS ums_active_ FROM account_dump
    WHERE ums_ts_ BETWEEN {timestamp_literal("2025-02-08 00:00")} AND {timestamp_literal("2025-02-28 00:00")}
      AND account_id NOT IN (SELECT account_id FROM account_store WHERE ums_id_ >= 0))
SELECT * FROM account_store ANTI JOIN seeds USING (account_id) UNION ALL SELECT * FROM seeds"""

REPLAY_FAILED_RANGES = f"""
WITH {_ARCHIVED_CTES}, {ENVELOPE_FLOWS_CTE}, {FLOW_REPORTS_CTE}
SELECT r.flow_id, namespace, ums_id_, ums_ts_, ums_op_
FROM flows r JOIN failures USING (flow_id) JOIN newest_version ON logical_table = source_table
WHERE {IS_CONSUMED_PROTOCOL} AND ums_ts_ BETWEEN failed_from AND failed_to"""

STREAM_OUTAGE_BACKFILL = f"""
WITH {_ARCHIVED_CTES},
streamed AS (
    SELECT *, {day("arrived_at")} = DATE '2025-03-04' AS failed FROM sound WHERE {_ACCOUNT_TABLE_FILTER} AND {IS_CHANGE}),
lost AS (SELECT min(ums_ts_) AS lost_from, max(ums_ts_) AS lost_to FROM streamed WHERE failed),
written AS (
    SELECT *, 'stream' AS written_by FROM streamed WHERE NOT failed
    UNION ALL BY NAME
    SELECT *, 'job' AS written_by FROM newest_version JOIN lost ON ums_ts_ BETWEEN lost_from AND lost_to
    WHERE {_ACCOUNT_TABLE_FILTER})
SELECT account_id, holder_id, status, balance, city, ums_id_, ums_ts_, {ACTIVE_FLAG} AS ums_active_, written_by
FROM (SELECT *, {ACCOUNT_CELLS} FROM written) LEFT JOIN holders USING (holder_id)
WHERE account_id IS NOT NULL AND lower(ums_op_) <> 'b'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, written_by DESC, {LOG_ORDER}) = 1"""

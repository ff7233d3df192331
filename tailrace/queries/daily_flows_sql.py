"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.daily_flows`.

The streaming queries carry state across batches. The reference SQL instead uses a single statement to
compute which batches retain each side stream row and which batch releases each held row.
"""

from tailrace.queries.lender_sql import (
    ACCOUNT_CELLS,
    IS_CHANGE,
    IS_CONTROL,
    IS_INCREMENT,
    LOG_ORDER,
    MESSAGE_ID,
    TUPLE_CTES,
    cut,
    day,
    fields,
    extract_logical_table,
)

_BATCH_CTES = f"""changes AS (SELECT *, {day("arrived_at")} AS arrival_day FROM account_changes),
batches AS (SELECT arrival_day AS batch_day, epoch_us(min(ums_ts_)) AS earliest FROM changes GROUP BY ALL)"""


def _retained_reviews_cte(retention_seconds: int) -> str:
    """Build CTEs that pair each batch with its visible reviews: those not evicted by the previous batch."""
    return f"""clocks AS (
    SELECT batch_day, lag(batch_day) OVER w AS last_day, max(earliest) OVER w AS last_clock
    FROM batches WINDOW w AS (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
retained AS (
    SELECT batch_day, r.* FROM clocks JOIN risk_reviews r ON {day("arrived_at")} <= batch_day
    WHERE last_day IS NULL OR {day("arrived_at")} > last_day OR epoch_us(ums_ts_) >= last_clock - {retention_seconds * 10**6})"""


def _expiry_batch_sql(timeout_seconds: int) -> str:
    """Build a subquery for the first batch in which a held change has timed out."""
    return f"""(SELECT min(batch_day) FROM batches
        WHERE batch_day >= c.arrival_day AND epoch_us(c.ums_ts_) // 1000000 <= earliest // 1000000 - {timeout_seconds})"""


STREAM_JOIN_HOLD_RETRY = f"""
WITH {_BATCH_CTES}, {_retained_reviews_cte(3600)},
settled AS (
    SELECT *, least({_expiry_batch_sql(3600)}, (
        SELECT min(batch_day) FROM retained r WHERE r.account_id = c.account_id AND batch_day >= c.arrival_day
    )) AS batch_day FROM changes c)
SELECT s.ums_uid_, s.account_id,
       CASE WHEN s.batch_day IS NULL THEN 'held' WHEN r.ums_uid_ IS NULL THEN 'timed_out' ELSE 'joined' END AS outcome,
       s.batch_day, r.ums_uid_ AS review_uid, verdict
FROM settled s LEFT JOIN retained r USING (batch_day, account_id)"""

STREAM_LOOKUP_RIGHT_JOIN = f"""
WITH {_BATCH_CTES}, {_retained_reviews_cte(86400)}
SELECT batch_day, r.ums_uid_ AS review_uid, r.account_id, score, c.ums_uid_, balance
FROM retained r LEFT JOIN changes c ON c.account_id = r.account_id AND arrival_day = batch_day
WHERE verdict = 'block'"""

STREAM_LOOKUP_TWO_FEEDS = f"""
WITH {_BATCH_CTES}, {_retained_reviews_cte(86400)},
scores AS (
    SELECT batch_day, account_id, max(score) FILTER (feed = 'fraud') AS fraud_score,
           max(score) FILTER (feed = 'credit') AS credit_score
    FROM retained GROUP BY ALL HAVING bool_or(feed = 'fraud') AND bool_or(feed = 'credit'))
SELECT batch_day, ums_uid_, c.account_id, fraud_score, credit_score
FROM changes c JOIN scores s ON c.account_id = s.account_id AND arrival_day = batch_day"""

STREAM_EXPIRE_INVALID_ROWS = f"""
WITH {_BATCH_CTES},
judged AS (
    SELECT c.*, phone <> '' AND city <> '' AS valid, {_expiry_batch_sql(60)} AS expires
    FROM changes c LEFT JOIN holders USING (holder_id))
SELECT ums_uid_, account_id, ums_ts_,
       CASE WHEN valid THEN 'sent' WHEN expires IS NULL THEN 'held' ELSE 'alerted' END AS outcome,
       if(valid, arrival_day, expires) AS batch_day
FROM judged"""

STREAM_BATCH_WINDOW_TOTALS = f"""
SELECT {day("arrived_at")} AS batch_day, {cut("ums_ts_", 3600 * 10**6)} AS window_start, branch, count(*) AS changes,
       count(DISTINCT account_id) AS accounts, max(balance) AS max_balance
FROM account_changes WHERE lower(ums_op_) IN ('i', 'u') GROUP BY ALL"""

STREAM_BATCH_WATERMARKS = f"""
WITH {TUPLE_CTES}
SELECT {day("arrived_at")} AS batch_day, protocol, namespace, count(*) AS row_count,
       min(ums_ts_) AS min_ts, max(ums_ts_) AS max_ts
FROM sound WHERE complete GROUP BY ALL"""

STREAM_CONTROL_PROGRESS = f"""
WITH {TUPLE_CTES},
control AS (SELECT * FROM messages JOIN dated USING ({MESSAGE_ID}) WHERE {IS_CONTROL} AND complete AND NOT plain)
SELECT {MESSAGE_ID}, flow_id, 'feedback_flow_stats' AS report, namespace, first_ts AS ums_ts_, 0::BIGINT AS rdd_count
FROM control c JOIN flow_rules ON stream_kind = 'flow' AND {extract_logical_table("source_namespace")} = logical_table
WHERE protocol = 'data_increment_heartbeat' AND NOT EXISTS (
    SELECT 1 FROM sound s WHERE s.namespace = c.namespace AND {day("s.arrived_at")} = {day("c.arrived_at")})
UNION ALL
SELECT {MESSAGE_ID}, NULL, 'feedback_' || protocol, namespace, first_ts, NULL FROM control"""

STREAM_MESSAGE_SIDE_JOIN = f"""
WITH {TUPLE_CTES},
payments AS (
    SELECT {MESSAGE_ID}, tuple_no, {day("arrived_at")} AS batch_day, ums_id_, ums_ts_,
           {fields(payment_id="BIGINT", account_id="BIGINT", amount="DECIMAL(38,18)")}
    FROM sound WHERE logical_table = 'oracle.west.pay.payment' AND {IS_CHANGE}),
clocks AS (
    SELECT batch_day, lag(batch_day) OVER w AS last_day, max(epoch_us(min(ums_ts_))) OVER w AS last_clock
    FROM payments GROUP BY batch_day WINDOW w AS (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
partners AS (
    SELECT batch_day, {ACCOUNT_CELLS}, ums_id_ AS side_id, ums_op_
    FROM clocks JOIN sound ON {day("arrived_at")} <= batch_day
    WHERE logical_table = 'mysql.east.bank.account' AND lower(ums_op_) <> 'b'
      AND (last_day IS NULL OR {day("arrived_at")} > last_day OR epoch_us(ums_ts_) >= last_clock - {86400 * 10**6})
    QUALIFY row_number() OVER (PARTITION BY batch_day, account_id ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1)
SELECT p.* EXCLUDE (ums_ts_), side_id, status, branch
FROM payments p LEFT JOIN (SELECT * FROM partners WHERE lower(ums_op_) <> 'd') USING (batch_day, account_id)"""

STREAM_CHANGE_AUDIT = f"""
WITH {TUPLE_CTES},
changes AS (
    SELECT {LOG_ORDER}, {day("arrived_at")} AS batch_day, ums_id_, ums_ts_, ums_op_, {ACCOUNT_CELLS}
    FROM sound WHERE logical_table = 'mysql.east.bank.account' AND {IS_INCREMENT}),
images AS (
    SELECT batch_day, ums_id_, 'u' AS op, true AS paired, status AS ums_b_status, balance AS ums_b_balance
    FROM changes WHERE lower(ums_op_) = 'b'
    QUALIFY row_number() OVER (PARTITION BY batch_day, ums_id_ ORDER BY {LOG_ORDER}) = 1)
SELECT {MESSAGE_ID}, tuple_no, batch_day, ums_id_, ums_ts_, ums_op_, account_id, status, balance,
       ums_b_status, ums_b_balance
FROM (SELECT *, lower(ums_op_) AS op FROM changes) LEFT JOIN images USING (batch_day, ums_id_, op)
WHERE op IN ('i', 'd') OR paired AND status IS DISTINCT FROM ums_b_status"""

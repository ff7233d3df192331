"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.changes`."""

from tailrace.queries.lender_sql import (
    ACCOUNT_SELECT_LIST,
    ACTIVE_FLAG,
    LATEST_CHANGE_CTES,
    cut,
    day,
    timestamp_literal,
)

_VALID_CHANGE_FILTER = "lower(ums_op_) <> 'b' AND account_id IS NOT NULL"
_LATEST_FIRST_ORDER = "ums_id_ DESC, arrived_at, ums_uid_"


def _deduplicate_op_sql(op: str) -> str:
    return f"""SELECT * FROM account_changes WHERE lower(ums_op_) = '{op}'
    QUALIFY row_number() OVER (PARTITION BY ums_id_ ORDER BY arrived_at, ums_uid_) = 1"""


def _normalized_fields_sql(alias: str) -> str:
    round_half_even = f"if(abs({alias}.balance) % 0.002 = 0.0005, trunc({alias}.balance, 3), round({alias}.balance, 3))"
    return f"""holder_id := {alias}.holder_id, branch := trim({alias}.branch, ' '), status := trim({alias}.status, ' '),
        balance := {round_half_even}::DECIMAL(18,3), note := trim({alias}.note, ' ')"""


COMPACT_CHANGES = f"""
SELECT {ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, ums_op_, ums_uid_ FROM account_changes WHERE {_VALID_CHANGE_FILTER} AND branch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, branch ORDER BY {_LATEST_FIRST_ORDER}) = 1"""

SNAPSHOT_TIME_RANGE = f"""
SELECT {ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, ums_op_ FROM account_changes
WHERE {_VALID_CHANGE_FILTER} AND ums_ts_ BETWEEN {timestamp_literal("2025-03-02 00:00")} AND {timestamp_literal("2025-03-06 12:00")}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_LATEST_FIRST_ORDER}) = 1 AND lower(ums_op_) <> 'd'"""

LATEST_BY_EVENT_TIME = f"""
SELECT {ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, ums_op_ FROM account_changes
WHERE {_VALID_CHANGE_FILTER} AND {cut("ums_ts_", 10**6)} BETWEEN {timestamp_literal("2025-03-02 00:00")} AND {timestamp_literal("2025-03-06 12:00")}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_ts_ DESC, {_LATEST_FIRST_ORDER}) = 1"""

CLASSIFY_CHANGES = f"""
WITH {LATEST_CHANGE_CTES}
SELECT n.account_id, n.ums_id_, n.ums_op_, s.ums_id_ AS stored_id,
       CASE WHEN s.account_id IS NULL THEN 'insert' WHEN n.ums_id_ > s.ums_id_ THEN 'update' ELSE 'stale' END AS action
FROM newest n LEFT JOIN account_store s USING (account_id)"""

APPLY_CHANGES_FIXED_PARTITION = f"""
WITH {LATEST_CHANGE_CTES}
SELECT * FROM account_store ANTI JOIN fresh USING (account_id)
UNION ALL
SELECT f.account_id, f.holder_id, if(is_new, f.branch, s.branch), f.status, f.balance, f.note, f.ums_id_, f.ums_ts_,
       {ACTIVE_FLAG}
FROM fresh f LEFT JOIN account_store s USING (account_id)"""

PAIR_BEFORE_AFTER = f"""
WITH images AS ({_deduplicate_op_sql("b")})
SELECT c.* EXCLUDE (arrived_at), {", ".join(f"b.{name} AS ums_b_{name}" for name in ACCOUNT_SELECT_LIST.split(", "))}
FROM account_changes c LEFT JOIN images b ON b.ums_id_ = CASE WHEN lower(c.ums_op_) = 'u' THEN c.ums_id_ END
WHERE lower(c.ums_op_) IN ('i', 'd') OR b.ums_id_ IS NOT NULL"""

CURRENT_STATE_ENRICHED = f"""
WITH {LATEST_CHANGE_CTES}
SELECT account_id, ums_id_, n.holder_id, status, balance, name AS holder_name, city
FROM newest n LEFT JOIN holders USING (holder_id) WHERE lower(ums_op_) <> 'd'"""

BALANCE_MOVEMENTS = f"""
WITH moves AS (
    SELECT {day("u.ums_ts_")} AS event_day, u.holder_id, u.balance::DECIMAL(38,4) - b.balance AS movement
    FROM ({_deduplicate_op_sql("u")}) u JOIN ({_deduplicate_op_sql("b")}) b USING (ums_id_))
SELECT event_day, city, count(*) AS updates, sum(if(movement > 0, movement, 0)) AS inflow,
       sum(if(movement < 0, -movement, 0)) AS outflow
FROM moves LEFT JOIN holders USING (holder_id) WHERE movement IS NOT NULL GROUP BY ALL"""

VERIFY_TARGET_AGAINST_LOG = f"""
WITH {LATEST_CHANGE_CTES},
judged AS (
    SELECT n.branch, lower(n.ums_op_) <> 'd' AS expected, coalesce(s.ums_active_ <> 0, false) AS found,
           s.ums_id_ > n.ums_id_ AS ahead,
           struct_pack({_normalized_fields_sql("n")}) IS DISTINCT FROM struct_pack({_normalized_fields_sql("s")}) AS differs
    FROM newest n LEFT JOIN account_store s USING (account_id))
SELECT branch, CASE WHEN ahead THEN 'ahead' WHEN expected AND NOT found THEN 'missing'
                    WHEN found AND NOT expected THEN 'unexpected' WHEN found AND differs THEN 'mismatch'
                    ELSE 'match' END AS finding, count(*) AS accounts
FROM judged GROUP BY ALL"""

DATA_CHECK_JOB = f"""
WITH sides AS (
    SELECT account_id, 'source' AS side, struct_pack({_normalized_fields_sql("d")}) AS row,
           coalesce(update_ts, create_ts) AS moment
    FROM account_dump d
    UNION ALL
    SELECT account_id, 'sink', struct_pack({_normalized_fields_sql("s")}), ums_ts_ FROM account_store s WHERE ums_active_ <> 0),
in_window AS (
    SELECT *, {cut("moment", 10**6)} AS changed_at FROM sides
    WHERE moment >= {timestamp_literal("2025-02-08 00:00")} AND moment < {timestamp_literal("2025-03-06 00:00")})
SELECT account_id, side,
       CASE WHEN count(*) OVER (PARTITION BY account_id) = 2 THEN 'mismatch'
            WHEN side = 'source' THEN 'missing' ELSE 'unexpected' END AS error_type,
       row.holder_id, row.branch, row.status, row.balance, row.note, changed_at
FROM in_window QUALIFY count(*) OVER (PARTITION BY account_id, row, changed_at) = 1"""

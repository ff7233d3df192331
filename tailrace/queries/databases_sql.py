"""DuckDB reference SQL for the expected results of :mod:`tailrace.queries.databases`."""

from tailrace.queries.exports_sql import TRIMMED_ACCOUNT_SELECT_LIST
from tailrace.queries.lender_sql import (
    ACTIVE_FLAG,
    IS_CHANGE,
    LOG_ORDER,
    LATEST_CHANGE_CTES,
    TUPLE_CTES,
    day,
    fields,
)

LOOKUP_DATABASE_FETCH = """
SELECT * FROM holder_cards SEMI JOIN account_changes USING (holder_id, branch) WHERE credit_limit IS NOT NULL"""

DATABASE_APPEND = f"""
SELECT {TRIMMED_ACCOUNT_SELECT_LIST}, ums_id_ AS row_version, ums_ts_ AS changed_at, {ACTIVE_FLAG} AS is_active FROM account_changes"""

DATABASE_UPSERT = f"""
WITH {LATEST_CHANGE_CTES}
SELECT * FROM account_store ANTI JOIN fresh USING (account_id)
UNION ALL SELECT {TRIMMED_ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, {ACTIVE_FLAG} FROM fresh"""

STREAM_DATABASE_FLOW = f"""
WITH {TUPLE_CTES},
changes AS (
    SELECT {fields(desk="VARCHAR", code="VARCHAR", cap="INTEGER")}, {day("arrived_at")} AS batch_day, ums_id_, ums_ts_,
           {ACTIVE_FLAG} AS ums_active_, row_number() OVER (ORDER BY ums_id_ DESC, {LOG_ORDER}) AS rank
    FROM sound WHERE logical_table = 'mysql.east.bank.quota' AND {IS_CHANGE} AND lower(ums_op_) <> 'b'),
winners AS (
    SELECT * FROM changes WHERE desk IS NOT NULL AND code IS NOT NULL
    QUALIFY rank = min(rank) OVER (PARTITION BY desk, code))
SELECT w.desk, w.code, w.cap, p.ums_id_ AS previous_id, p.cap AS previous_cap, w.batch_day, w.ums_id_, w.ums_ts_,
       w.ums_active_
FROM winners w LEFT JOIN changes p ON p.desk = w.desk AND p.code = w.code AND p.batch_day < w.batch_day
QUALIFY row_number() OVER (PARTITION BY w.desk, w.code ORDER BY p.rank) = 1"""

"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.lookups`."""

from tailrace.queries.lender_sql import json_object, try_cast_cell

HOLDER_ID_STRING = "coalesce(c.holder_id::VARCHAR, 'N/A')"
LIMITS_JOIN = f"""LEFT JOIN (SELECT cache_key, {json_object("cache_value")} AS limits FROM cache_entries) l
    ON l.cache_key = 'limits:' || {HOLDER_ID_STRING} || ':' || coalesce(c.branch, 'N/A')"""
DAILY_LIMIT = try_cast_cell("(limits ->> 'daily')", "BIGINT")

_CHANGE_SELECT_LIST = "c.ums_uid_, c.account_id, c.holder_id"

LOOKUP_INNER = f"""
SELECT {_CHANGE_SELECT_LIST}, c.branch, card_no, bank, credit_limit
FROM account_changes c JOIN holder_cards USING (holder_id, branch)"""

LOOKUP_LEFT = f"""
SELECT {_CHANGE_SELECT_LIST}, c.branch, card_no, bank, credit_limit
FROM account_changes c LEFT JOIN holder_cards USING (holder_id, branch)"""

LOOKUP_AGGREGATE = f"""
WITH totals AS (
    SELECT holder_id, count(*) AS cards, count(DISTINCT bank) AS banks,
           sum(credit_limit)::DECIMAL(22,2) AS total_limit, max(issued_on) AS last_issued
    FROM holder_cards GROUP BY holder_id)
SELECT {_CHANGE_SELECT_LIST}, cards, banks, total_limit, last_issued FROM account_changes c LEFT JOIN totals USING (holder_id)"""

LOOKUP_PRIMARY_KEY = f"""
WITH chosen AS (
    SELECT * FROM holder_cards QUALIFY row_number() OVER (
        PARTITION BY holder_id ORDER BY issued_on DESC NULLS LAST, card_no DESC NULLS LAST, bank DESC NULLS LAST) = 1)
SELECT {_CHANGE_SELECT_LIST}, card_no, bank, issued_on FROM account_changes c LEFT JOIN chosen USING (holder_id)"""

LOOKUP_ROW_KEY = f"""
WITH newest_cells AS (
    SELECT * FROM profile_cells WHERE family = 'cf'
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY cell_ts DESC) = 1),
profiles AS (
    SELECT row_key, max(cell_value) FILTER (qualifier = 'score') AS score,
           max(cell_value) FILTER (qualifier = 'vip') AS flag, max(cell_value) FILTER (qualifier = 'segment') AS segment
    FROM newest_cells GROUP BY row_key),
keyed AS (SELECT *, md5({HOLDER_ID_STRING})[1:4] || '_' || reverse({HOLDER_ID_STRING}) AS row_key FROM account_changes c)
SELECT ums_uid_, account_id, row_key, {try_cast_cell("score", "INTEGER")} AS credit_score, {try_cast_cell("flag", "BOOLEAN")} AS vip,
       segment
FROM keyed LEFT JOIN profiles USING (row_key)"""

LOOKUP_KEY_VALUE = f"""
SELECT {_CHANGE_SELECT_LIST}, t.cache_value AS tier, {DAILY_LIMIT} AS daily_limit, limits ->> 'mode' AS limit_mode
FROM account_changes c LEFT JOIN cache_entries t ON t.cache_key = 'tier:' || {HOLDER_ID_STRING} {LIMITS_JOIN}"""

LOOKUP_UNION = """
SELECT * EXCLUDE (arrived_at) FROM account_changes
UNION ALL
SELECT 0, NULL, 'i', NULL, account_id, 0, branch, status, balance, NULL
FROM account_dump SEMI JOIN account_changes USING (account_id)"""

LOOKUP_DOCUMENT_STORE = f"""
WITH late AS (
    SELECT holder_id, count(*) AS late_loans, sum(amount) AS late_amount
    FROM loan_docs WHERE list_contains([r.state FOR r IN repayments], 'late') GROUP BY holder_id)
SELECT {_CHANGE_SELECT_LIST}, late_loans, late_amount FROM account_changes c LEFT JOIN late USING (holder_id)"""

"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.steps`.

Hash buckets and random IDs cannot be reproduced, so those columns are omitted.
"""

SQL_STEP_PROJECTION = """
SELECT account_id AS acct, balance AS amount, if(balance < 0, 'debit', 'credit') AS side, ums_id_, ums_ts_, ums_op_
FROM account_changes WHERE status IN ('open', 'overdue') AND balance IS NOT NULL"""

CHAINED_FLOW_STEPS = """
SELECT ums_id_, ums_ts_, ums_op_, account_id, holder_id, city, cache_value AS tier,
       (floor(age / 10) * 10)::INTEGER AS age_band
FROM account_changes JOIN holders USING (holder_id) LEFT JOIN cache_entries ON cache_key = 'tier:' || holder_id
WHERE lower(ums_op_) <> 'b' AND (tier = 'gold' OR age_band >= 60)"""

UNION_SOURCES = """
SELECT ums_id_, ums_ts_, ums_op_, account_id, status AS flag FROM account_changes WHERE status = 'frozen' OR balance < 0
UNION
SELECT ums_id_, ums_ts_, ums_op_, account_id, verdict FROM risk_reviews WHERE verdict = 'block'"""

ASSIGN_ROW_KEYS = """
SELECT ums_uid_, account_id,
       concat_ws('_', md5(account)[1:4], reverse(account), right(coalesce(branch, 'N/A'), 3), abs(ums_id_ % 97))
           AS row_key
FROM (SELECT *, coalesce(account_id::VARCHAR, 'N/A') AS account FROM account_changes)"""

ASSIGN_DOCUMENT_IDS = """
SELECT ums_uid_, account_id, branch, coalesce(account_id::VARCHAR, 'null') || '_' || coalesce(branch, 'null') AS doc_id
FROM account_changes"""

CHECK_VALIDITY = """
SELECT ums_uid_, account_id, status, phone, city,
       coalesce(status <> '' AND phone <> '' AND city <> '', false) AS valid_all,
       coalesce(status <> '' OR phone <> '' OR city <> '', false) AS valid_any
FROM account_changes LEFT JOIN holders USING (holder_id)"""

UDF_SQL_STEP = """
SELECT ums_uid_, account_id, repeat('*', greatest(length(note) - 4, 0)) || right(note, 4) AS masked_note,
       round(balance::DECIMAL(38,4) * 100)::BIGINT AS cents
FROM account_changes"""

CUSTOM_TRANSFORM_STEP = """
WITH once AS (SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY ums_uid_ ORDER BY arrived_at) = 1)
SELECT ums_uid_, account_id, ums_id_, balance,
       lag(balance) OVER (PARTITION BY account_id ORDER BY ums_id_, ums_uid_) AS previous_balance,
       (balance::DECIMAL(38,4) - previous_balance)::DECIMAL(19,4) AS jump
FROM once WHERE lower(ums_op_) IN ('i', 'u') AND account_id IS NOT NULL AND balance IS NOT NULL
QUALIFY abs(jump) >= 10000"""

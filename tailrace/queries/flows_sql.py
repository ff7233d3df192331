"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.flows`.

Measured timings, salts and the grouping of rows into messages are not reproducible, so those columns are omitted.
"""

from tailrace.queries.ingestion_sql import (
    INSTALMENT_CTES,
    is_null_or_castable,
    extract_json_value,
)
from tailrace.queries.lender_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CELLS,
    ACTIVE_FLAG,
    IS_CONSUMED_PROTOCOL,
    ENVELOPE_FLOWS_CTE,
    FLOW_RULES,
    IS_CHANGE,
    IS_INCREMENT,
    LOG_ORDER,
    MESSAGE_ID,
    MESSAGE_CTES,
    LATEST_CHANGE_CTES,
    TUPLE_CTES,
    cut,
    day,
)

_DELIVERED_CTES = f"""{TUPLE_CTES}, {ENVELOPE_FLOWS_CTE},
delivered AS (
    SELECT *, [cells[list_position(names, k)] FOR k IN keys] AS key_cells
    FROM flows r JOIN sound ON logical_table = source_table WHERE {IS_CONSUMED_PROTOCOL})"""

STREAM_FLOW_UPSERT = f"""
WITH {TUPLE_CTES},
changes AS (
    SELECT {ACCOUNT_CELLS}, ums_id_, ums_ts_, {ACTIVE_FLAG} AS ums_active_, {LOG_ORDER} FROM sound
    WHERE logical_table = 'mysql.east.bank.account' AND {IS_CHANGE} AND lower(ums_op_) <> 'b'),
candidates AS (
    SELECT c.*, name AS holder_name FROM changes c LEFT JOIN holders USING (holder_id) WHERE account_id IS NOT NULL
    UNION ALL BY NAME SELECT * FROM account_store)
SELECT {ACCOUNT_SELECT_LIST}, holder_name, ums_id_, ums_ts_, ums_active_ FROM candidates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, topic IS NOT NULL, {LOG_ORDER}) = 1"""

STREAM_JSON_FLOW_APPEND = f"""
WITH {MESSAGE_CTES},
visitors AS (
    SELECT {MESSAGE_ID}, {extract_json_value("id", "BIGINT")} AS id, {extract_json_value("name")} AS name, {extract_json_value("phone")} AS phone,
           {extract_json_value("time", "TIMESTAMP")} AS ums_ts_
    FROM messages WHERE {IS_INCREMENT} AND logical_table = 'kafka.hub.signups.visitor')
SELECT v.*, card_no, bank FROM visitors v LEFT JOIN holder_cards ON id = holder_id
WHERE id IS NOT NULL AND ums_ts_ IS NOT NULL"""

STREAM_JSON_FLOW_UPSERT = f"""
WITH {INSTALMENT_CTES}
SELECT loan_id, plan_no, city, due, principal, slot_period, slot_desk, ums_id_, ums_ts_, {ACTIVE_FLAG} AS ums_active_
FROM instalments WHERE loan_id IS NOT NULL AND plan_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id, plan_no ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1"""

STREAM_FAN_OUT = f"""
WITH {_DELIVERED_CTES}
SELECT flow_id, sink_namespace, if(insert_only, NULL, array_to_string(key_cells, '|')) AS key_text, ums_id_, ums_ts_,
       {ACTIVE_FLAG} AS ums_active_
FROM delivered WHERE insert_only OR len(keys) > 0 AND list_count(key_cells) = len(keys) AND lower(ums_op_) <> 'b'
QUALIFY insert_only OR row_number() OVER (PARTITION BY flow_id, key_cells ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1"""

STREAM_MIXED_RULE_FLOWS = f"""
WITH {MESSAGE_CTES}, rules AS ({FLOW_RULES}),
bodies AS (SELECT *, {extract_json_value("time", "TIMESTAMP")} AS ums_ts_ FROM messages WHERE plain AND {IS_INCREMENT}),
elements AS (
    SELECT *, generate_subscripts(body -> '$.plan[*]', 1) AS tuple_no, unnest(body -> '$.plan[*]') AS item
    FROM bodies WHERE logical_table = 'kafka.hub.lending.loan'),
decoded AS (
    SELECT logical_table, protocol, {LOG_ORDER}, ums_ts_, {extract_json_value("seq", "BIGINT")} AS ums_id_,
           CASE {extract_json_value("action")} WHEN 'open' THEN 'i' WHEN 'amend' THEN 'u' WHEN 'close' THEN 'd' END AS ums_op_,
           {extract_json_value("loan.id", "BIGINT")} AS loan_id, {extract_json_value("no", "BIGINT", "item")} AS plan_no
    FROM elements WHERE ums_id_ IS NOT NULL AND ums_op_ IS NOT NULL
      AND {is_null_or_castable("loan.id", "BIGINT")} AND {is_null_or_castable("no", "BIGINT", "item")}
    UNION ALL BY NAME
    SELECT logical_table, protocol, ums_ts_ FROM bodies
    WHERE logical_table = 'kafka.hub.signups.visitor' AND {is_null_or_castable("id", "BIGINT")}),
taken AS (
    SELECT *, [CASE k WHEN 'loan_id' THEN loan_id WHEN 'plan_no' THEN plan_no END FOR k IN keys] AS key_values
    FROM rules r JOIN decoded ON logical_table = source_table WHERE {IS_CONSUMED_PROTOCOL} AND ums_ts_ IS NOT NULL)
SELECT flow_id, sink_namespace, if(insert_only, NULL, array_to_string(key_values, '|')) AS key_text, ums_id_, ums_ts_,
       {ACTIVE_FLAG} AS ums_active_
FROM taken WHERE insert_only OR len(keys) > 0 AND list_count(key_values) = len(keys)
QUALIFY insert_only OR row_number() OVER (PARTITION BY flow_id, key_values ORDER BY ums_id_ DESC, {LOG_ORDER}) = 1
UNION ALL SELECT * FROM ({STREAM_FAN_OUT})"""

STREAM_FLOW_FEEDBACK = f"""
WITH {_DELIVERED_CTES}
SELECT flow_id, {day("arrived_at")} AS batch_day, protocol, namespace, count(*) AS rdd_count, min(ums_ts_) AS min_ts,
       max(ums_ts_) AS max_ts, bool_or(NOT insert_only AND (len(keys) = 0 OR NOT list_has_all(names, keys))) AS failed
FROM delivered GROUP BY ALL"""

STREAM_FLOW_TO_TOPIC = f"""
SELECT 'account_feed' AS out_topic, 'data_increment_data.kafka.relay.account_feed.account.*.*.*' AS key_stem,
       ums_id_, {cut("ums_ts_", 1000)} AS ums_ts_, ums_op_, {ACCOUNT_SELECT_LIST}
FROM account_changes"""

STREAM_SPLIT_TABLE_UPSERT = f"""
WITH {LATEST_CHANGE_CTES},
plain_rows AS (
    SELECT {ACCOUNT_SELECT_LIST} FROM account_dump ANTI JOIN fresh USING (account_id)
    UNION ALL SELECT {ACCOUNT_SELECT_LIST} FROM fresh WHERE lower(ums_op_) <> 'd'),
ledger AS (
    SELECT account_id, ums_id_, ums_ts_, ums_uid_, {ACTIVE_FLAG} AS ums_active_ FROM fresh
    UNION ALL
    SELECT account_id, ums_id_, ums_ts_, NULL, ums_active_ FROM account_store ANTI JOIN fresh USING (account_id))
SELECT account_id, p.account_id IS NOT NULL AS in_data, holder_id, branch, status, balance, note,
       ums_id_, ums_ts_, ums_uid_, ums_active_
FROM plain_rows p FULL JOIN ledger USING (account_id)"""

STREAM_FLOW_RENEWAL = f"""
WITH {LATEST_CHANGE_CTES}, staged AS (SELECT *, if({day("arrived_at")} < DATE '2025-03-05', 1, 2) AS step_version FROM newest)
SELECT account_id, s.holder_id, balance, if(step_version = 2, city, NULL) AS city, step_version, ums_id_, ums_ts_,
       {ACTIVE_FLAG} AS ums_active_
FROM staged s LEFT JOIN holders USING (holder_id)"""

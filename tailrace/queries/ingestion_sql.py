"""DuckDB reference SQL for the queries in :mod:`tailrace.queries.ingestion`."""

from tailrace.queries.lender_sql import (
    IS_CONTROL,
    IS_DATA,
    IS_INCREMENT,
    MESSAGE_ID,
    MESSAGE_CTES,
    TUPLE_CTES,
    cell,
    time,
    trim,
    try_cast_cell,
)

_PAYMENT_COLUMN_TYPES = {
    "ums_id_": "BIGINT",
    "ums_ts_": "TIMESTAMP",
    "ums_op_": "VARCHAR",
    "payment_id": "BIGINT",
    "account_id": "BIGINT",
    "amount": "DECIMAL(38,18)",
    "fee": "DOUBLE",
    "rate": "FLOAT",
    "tries": "INTEGER",
    "settled": "BOOLEAN",
    "value_date": "DATE",
    "paid_at": "TIMESTAMP",
    "receipt": "BLOB",
    "memo": "VARCHAR",
}
_LOAN_MESSAGES_SQL = f"""
    SELECT * FROM messages WHERE {IS_INCREMENT} AND logical_table = 'kafka.hub.lending.loan' AND body IS NOT NULL"""


def extract_json_value(path: str, sql_type: str = "VARCHAR", of: str = "body") -> str:
    return try_cast_cell(f"({of} ->> '$.{path}')", sql_type)


def is_null_or_castable(path: str, sql_type: str, of: str = "body") -> str:
    return f"({extract_json_value(path, of=of)} IS NULL OR {extract_json_value(path, sql_type, of)} IS NOT NULL)"


def _lenient_cast_sql(name: str, sql_type: str) -> str:
    cast_expr = try_cast_cell(
        cell(name) if sql_type == "VARCHAR" else trim(cell(name)), sql_type
    )
    return f"CASE WHEN {trim(cell(name))} <> '_NULL_' THEN {cast_expr} END AS {name}"


def _strict_cast_sql(name: str, sql_type: str) -> str:
    return f"CASE WHEN reason IS NULL THEN {try_cast_cell(cell(name), sql_type)} END AS {name}"


TAG_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT {MESSAGE_ID}, protocol, namespace, logical_table,
       CASE WHEN {IS_DATA} THEN 'data'
            WHEN starts_with(protocol, 'directive_') OR ends_with(protocol, '_heartbeat')
                 OR ends_with(protocol, '_termination') THEN 'control' ELSE 'other' END AS category
FROM messages"""

DECODE_ENVELOPE_CELLS = f"""
WITH {TUPLE_CTES}
SELECT {MESSAGE_ID}, tuple_no, field_no, logical_table, field_name, field_type, cell, present
FROM all_cells WHERE {IS_DATA}"""

CAST_STRICT = f"""
WITH {TUPLE_CTES}
SELECT {MESSAGE_ID}, tuple_no, reason IS NULL AS accepted, bad_field,
       {", ".join(_strict_cast_sql(name, sql_type) for name, sql_type in _PAYMENT_COLUMN_TYPES.items())}
FROM checked WHERE logical_table = 'oracle.west.pay.payment'"""

CAST_LENIENT = f"""
WITH {TUPLE_CTES}
SELECT {MESSAGE_ID}, tuple_no, {", ".join(_lenient_cast_sql(name, sql_type) for name, sql_type in _PAYMENT_COLUMN_TYPES.items())}
FROM tuples WHERE {IS_DATA} AND logical_table = 'oracle.west.pay.payment'"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {TUPLE_CTES},
judged AS (
    SELECT {MESSAGE_ID}, 0 AS tuple_no, logical_table,
           CASE WHEN NOT coalesce({IS_DATA} OR {IS_CONTROL}, false) THEN 'bad_protocol'
                WHEN NOT complete THEN 'bad_namespace' WHEN body IS NULL THEN 'unreadable' END AS reason
    FROM messages
    UNION ALL SELECT {MESSAGE_ID}, tuple_no, logical_table, reason FROM checked WHERE complete)
SELECT * FROM judged WHERE reason IS NOT NULL"""

DISCOVER_SCHEMAS = f"""
WITH {MESSAGE_CTES},
signed AS (
    SELECT *, lower(array_to_string([concat(f ->> 'name', ':', f ->> 'type', ':', coalesce(f ->> 'nullable', 'false'))
                                     FOR f IN declared], ',')) AS signature
    FROM messages WHERE {IS_DATA} AND complete AND NOT plain AND len(declared) > 0)
SELECT protocol, namespace, signature, count(*) AS messages, sum(len(payload))::BIGINT AS tuples,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM signed GROUP BY ALL"""

INFER_JSON_FIELDS = f"""
WITH RECURSIVE {MESSAGE_CTES},
nodes(logical_table, id, prefix, path, node) AS (
    SELECT logical_table, ({MESSAGE_ID})::VARCHAR, '', NULL::VARCHAR, body
    FROM messages WHERE {IS_INCREMENT} AND plain AND body IS NOT NULL
    UNION ALL
    SELECT logical_table, id, coalesce(prefix || name || '#', prefix), prefix || name, child
    FROM (SELECT *, unnest(json_keys(node)) AS name,
                 unnest(CASE WHEN json_type(node) = 'OBJECT' THEN node -> '$.*' ELSE node -> '$[*]' END) AS child
          FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))),
members AS (
    SELECT *, json_type(node) = 'ARRAY' AS listed,
           CASE WHEN listed THEN [e FOR e IN json_extract(node, '$[*]') IF json_type(e) <> 'NULL'][1]
                ELSE node END AS sample
    FROM nodes WHERE path IS NOT NULL)
SELECT logical_table, path,
       CASE WHEN json_type(sample) IN ('OBJECT', 'ARRAY') THEN if(listed, 'json', 'jsonobject')
            WHEN json_type(sample) = 'VARCHAR' THEN 'string' WHEN json_type(sample) = 'BOOLEAN' THEN 'boolean'
            WHEN sample::DOUBLE = floor(sample::DOUBLE) THEN 'long' ELSE 'double' END
       || if(listed, 'array', '') AS field_type,
       count(DISTINCT id) AS messages
FROM members WHERE json_type(sample) <> 'NULL' GROUP BY ALL"""

FLATTEN_JSON = f"""
WITH {MESSAGE_CTES}, loans AS ({_LOAN_MESSAGES_SQL})
SELECT {MESSAGE_ID}, {extract_json_value("loan.id", "BIGINT")} AS loan_id, {extract_json_value("loan.amount", "DECIMAL(18,2)")} AS amount,
       {extract_json_value("loan.insured", "BOOLEAN")} AS insured, {extract_json_value("loan.borrower.id", "BIGINT")} AS borrower_id,
       {extract_json_value("loan.borrower.city")} AS city, pieces[1] AS channel, pieces[2] AS branch, pieces[3] AS tier
FROM (SELECT *, string_split(rtrim({extract_json_value("route")}, '|'), '|') AS pieces FROM loans)
WHERE {is_null_or_castable("loan.id", "BIGINT")} AND {is_null_or_castable("loan.amount", "DECIMAL(18,2)")} AND {is_null_or_castable("loan.insured", "BOOLEAN")}
  AND {is_null_or_castable("loan.borrower.id", "BIGINT")} AND coalesce(len(pieces), 3) >= 3"""

EXPLODE_JSON_VALUES = f"""
WITH {MESSAGE_CTES}, loans AS ({_LOAN_MESSAGES_SQL} AND {is_null_or_castable("loan.id", "BIGINT")})
SELECT {MESSAGE_ID}, generate_subscripts(body -> '$.tags[*]', 1)::INTEGER AS tag_no,
       {extract_json_value("loan.id", "BIGINT")} AS loan_id, unnest(body ->> '$.tags[*]') AS tag
FROM loans
UNION ALL
SELECT {MESSAGE_ID}, 0, {extract_json_value("loan.id", "BIGINT")}, NULL
FROM loans WHERE json_type(body, '$.tags') IS DISTINCT FROM 'ARRAY'"""

INSTALMENT_CTES = f"""{MESSAGE_CTES}, loans AS ({_LOAN_MESSAGES_SQL}),
elements AS (
    SELECT *, generate_subscripts(body -> '$.plan[*]', 1)::INTEGER AS tuple_no, unnest(body -> '$.plan[*]') AS item
    FROM loans),
split AS (
    SELECT *, string_split(rtrim({extract_json_value("slot", of="item")}, ':'), ':') AS pieces FROM elements
    QUALIFY coalesce(min(len(pieces)) OVER (PARTITION BY {MESSAGE_ID}), 2) >= 2),
instalments AS (
    SELECT arrived_at, {MESSAGE_ID}, tuple_no, {extract_json_value("seq", "BIGINT")} AS ums_id_,
           {extract_json_value("time", "TIMESTAMP")} AS ums_ts_,
           CASE {extract_json_value("action")} WHEN 'open' THEN 'i' WHEN 'amend' THEN 'u' WHEN 'close' THEN 'd' END AS ums_op_,
           {extract_json_value("loan.id", "BIGINT")} AS loan_id, {extract_json_value("loan.borrower.city")} AS city,
           {extract_json_value("no", "INTEGER", "item")} AS plan_no, {extract_json_value("due", "DATE", "item")} AS due,
           {extract_json_value("money.principal", "DECIMAL(18,2)", "item")} AS principal,
           pieces[1] AS slot_period, pieces[2] AS slot_desk
    FROM split
    WHERE ums_id_ IS NOT NULL AND ums_ts_ IS NOT NULL AND ums_op_ IS NOT NULL AND {is_null_or_castable("loan.id", "BIGINT")}
      AND {is_null_or_castable("no", "INTEGER", "item")} AND {is_null_or_castable("due", "DATE", "item")}
      AND {is_null_or_castable("money.principal", "DECIMAL(18,2)", "item")})"""

EXPLODE_JSON_OBJECTS = f"""
WITH {INSTALMENT_CTES}
SELECT * EXCLUDE (arrived_at) RENAME (tuple_no AS element_no) FROM instalments"""

NORMALIZE_EVENT_TIME = f"""
WITH {MESSAGE_CTES}
SELECT {MESSAGE_ID}, {extract_json_value("time")} AS raw_time, {time("raw_time")} AS ums_ts_
FROM messages WHERE {IS_INCREMENT} AND plain AND body IS NOT NULL"""

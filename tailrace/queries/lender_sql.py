"""Shared DuckDB SQL fragments that cast cells, parse timestamps, decode messages and select the latest changes."""

ACCOUNT_SELECT_LIST = "account_id, holder_id, branch, status, balance, note"
MESSAGE_ID = "topic, partition_no, msg_offset"
LOG_ORDER = f"arrived_at, {MESSAGE_ID}, tuple_no"
ACTIVE_FLAG = "CASE WHEN lower(ums_op_) = 'd' THEN 0 ELSE 1 END"
IS_DATA = "protocol IN ('data_initial_data', 'data_increment_data', 'data_batch_data')"
IS_CHANGE = "protocol IN ('data_initial_data', 'data_increment_data')"
IS_INCREMENT = "protocol = 'data_increment_data'"
IS_CONTROL = "protocol IN ('data_increment_heartbeat', 'data_increment_termination', 'data_batch_termination')"
IS_CONSUMED_PROTOCOL = """(r.consumed_protocol IN ('all', 'initial') AND protocol = 'data_initial_data'
    OR r.consumed_protocol IN ('all', 'increment') AND protocol = 'data_increment_data')"""


def timestamp_literal(text: str) -> str:
    return f"TIMESTAMPTZ '{text}:00+00'"


def day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def from_micros(micros: str) -> str:
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"


def cut(timestamp: str, unit_micros: int) -> str:
    return from_micros(f"epoch_us({timestamp}) // {unit_micros} * {unit_micros}")


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def extract_logical_table(namespace: str) -> str:
    segments = f"string_split({namespace}, '.')"
    return f"CASE WHEN len({segments}) >= 4 THEN lower(array_to_string({segments}[1:4], '.')) END"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def time(expr: str) -> str:
    datetime_pattern = (
        r"\d{4}(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?)?"
    )
    digits = f"rpad(regexp_replace({expr}, '[^0-9]', '', 'g'), 17, '0')"
    return rf"""timezone('UTC', CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}|\d{{8}}|\d{{14}}|\d{{17}}') THEN try_strptime(
            regexp_replace({digits}, '(....)(..)(..)(..)(..)(..)(...)', '\1-\2-\3 \4:\5:\6.\7'), '%Y-%m-%d %H:%M:%S.%g')
        WHEN regexp_full_match({expr}, '\d{{10}}|\d{{13}}|\d{{16}}') THEN epoch_ms(rpad({expr}, 13, '0')::BIGINT)
    END)"""


def try_cast_cell(expr: str, sql_type: str) -> str:
    """Build a SQL expression that casts a cell to ``sql_type``, or yields null if it is invalid for that type."""
    if sql_type == "VARCHAR":
        return f"({expr})"
    if sql_type in ("TIMESTAMP", "DATE"):
        return time(expr) if sql_type == "TIMESTAMP" else day(time(expr))
    if sql_type == "BLOB":
        pattern = "([A-Za-z0-9+/]{4})*[A-Za-z0-9+/]{2}([A-Za-z0-9+/][A-Za-z0-9+/=]|==)"
        return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN from_base64({expr}) END"
    patterns = {
        "BIGINT": r"[+-]?\d+",
        "INTEGER": r"[+-]?\d+",
        "BOOLEAN": "(?i)true|false",
    }
    pattern = patterns.get(sql_type, r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


def cell(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def fields(**column_types: str) -> str:
    return ", ".join(
        f"{try_cast_cell(cell(name), sql_type)} AS {name}"
        for name, sql_type in column_types.items()
    )


ACCOUNT_CELLS = fields(
    account_id="BIGINT",
    holder_id="BIGINT",
    branch="VARCHAR",
    status="VARCHAR",
    balance="DECIMAL(18,4)",
    note="VARCHAR",
)

_WIRE_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "long": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "decimal": "DECIMAL(38,18)",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "datetime": "TIMESTAMP",
    "binary": "BLOB",
}
_TYPE_CHECK_CASES = " ".join(
    f"WHEN field_type = '{wire_type}' THEN {try_cast_cell('cell', sql_type)} IS NOT NULL"
    for wire_type, sql_type in _WIRE_TYPES.items()
)

LATEST_CHANGE_CTES = """newest AS (
    SELECT * FROM account_changes WHERE lower(ums_op_) <> 'b' AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ums_id_ DESC, arrived_at, ums_uid_) = 1),
fresh AS (
    SELECT n.*, s.account_id IS NULL AS is_new FROM newest n LEFT JOIN account_store s USING (account_id)
    WHERE s.account_id IS NULL OR n.ums_id_ > s.ums_id_)"""

MESSAGE_CTES = f"""keyed AS (
    SELECT *, {json_object("msg_value")} AS body, coalesce(replace(msg_key, ' ', ''), '') = '' AS blank,
           string_split(lower(msg_key), '.') AS parts
    FROM topic_messages),
named AS (
    SELECT *, CASE WHEN blank THEN lower(body ->> '$.protocol.type') ELSE parts[1] END AS protocol,
           CASE WHEN blank THEN lower(body ->> '$.schema.namespace')
                WHEN len(parts) >= 8 THEN array_to_string(parts[2:8], '.') ELSE '' END AS namespace
    FROM keyed),
messages AS (
    SELECT *, {extract_logical_table("namespace")} AS logical_table, string_split(namespace, '.') AS segments,
           coalesce(len(segments) = 7, false) AS complete, coalesce(segments[1] = 'kafka', false) AS plain,
           coalesce(json_extract(body, '$.schema.fields[*]'), []) AS declared,
           coalesce(json_extract(body, '$.payload[*]'), []) AS payload,
           [lower(f ->> 'name') FOR f IN declared] AS names, [lower(f ->> 'type') FOR f IN declared] AS types
    FROM named)"""

TUPLE_CTES = f"""{MESSAGE_CTES},
tuples AS (
    SELECT {MESSAGE_ID}, arrived_at, protocol, namespace, logical_table, segments, complete, names, types,
           generate_subscripts(payload, 1)::INTEGER AS tuple_no,
           coalesce(json_extract_string(unnest(payload), '$.tuple[*]'), []) AS cells
    FROM messages WHERE NOT plain),
all_cells AS (
    SELECT *, names[field_no] AS field_name, types[field_no] AS field_type, cells[field_no] AS cell,
           field_no <= len(cells) AS present
    FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS field_no FROM tuples)),
faults AS (
    SELECT {MESSAGE_ID}, tuple_no, bool_or(NOT present) AS short, bool_or(NOT valid) AS invalid,
           arg_min(field_name, field_no) AS bad_field
    FROM (SELECT *, CASE WHEN cell IS NULL THEN true
                         WHEN logical_table = 'mysql.east.bank.account' AND field_name = 'balance'
                              AND field_type = 'decimal' THEN {try_cast_cell("cell", "DECIMAL(18,4)")} IS NOT NULL
                         {_TYPE_CHECK_CASES} ELSE false END AS valid
          FROM all_cells)
    WHERE NOT present OR NOT valid OR cell IS NULL AND field_name IN ('ums_id_', 'ums_ts_', 'ums_op_')
    GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN short THEN 'short_tuple' WHEN invalid THEN 'bad_cell'
                   WHEN {cell("ums_id_")} IS NULL OR {cell("ums_ts_")} IS NULL OR {cell("ums_op_")} IS NULL
                   THEN 'no_system_value' END AS reason
    FROM tuples LEFT JOIN faults USING ({MESSAGE_ID}, tuple_no) WHERE {IS_DATA}),
sound AS (
    SELECT *, {fields(ums_id_="BIGINT", ums_ts_="TIMESTAMP", ums_op_="VARCHAR", ums_uid_="VARCHAR")}
    FROM checked WHERE reason IS NULL),
event_times AS (
    SELECT {MESSAGE_ID}, tuple_no, {time(cell("ums_ts_"))} AS ts FROM tuples
    UNION ALL SELECT {MESSAGE_ID}, 1, {time("(body ->> 'time')")} FROM messages WHERE plain),
dated AS (
    SELECT {MESSAGE_ID}, min(ts) AS min_ts, max(ts) AS max_ts, arg_min(ts, tuple_no) AS first_ts
    FROM event_times GROUP BY ALL HAVING count(ts) = count(*))"""

FLOW_RULES = f"""
    SELECT *, {extract_logical_table("source_namespace")} AS source_table,
           coalesce(mutation_type = 'i', lower(split_part(sink_namespace, '.', 1)) = 'kafka') AS insert_only,
           [trim(k) FOR k IN string_split(lower(coalesce(table_keys, '')), ',') IF trim(k) <> ''] AS keys
    FROM flow_rules WHERE stream_kind = 'flow'"""
ENVELOPE_FLOWS_CTE = f"flows AS ({FLOW_RULES} AND lower(split_part(source_namespace, '.', 1)) <> 'kafka')"

_SINK_NAMESPACE_TEMPLATE = "CASE WHEN {0}.sink_namespace = '' THEN {0}.source_namespace ELSE {0}.sink_namespace END"
FLOW_REPORTS_CTE = f"""belonging AS (
    SELECT r.flow_id, f.* FROM flow_rules r JOIN feedback_reports f ON r.stream_id = f.stream_id
     AND {extract_logical_table("r.source_namespace")} = {extract_logical_table("f.source_namespace")}
     AND {extract_logical_table(_SINK_NAMESPACE_TEMPLATE.format("r"))} = {extract_logical_table(_SINK_NAMESPACE_TEMPLATE.format("f"))}),
failures AS (
    SELECT flow_id, min(error_min_ts) AS failed_from, max(error_max_ts) AS failed_to, sum(error_count) AS failed_rows
    FROM belonging WHERE protocol = 'feedback_flow_error' GROUP BY flow_id)"""

LATEST_OFFSETS_CTE = r"""latest_offsets AS (
    SELECT * FROM feedback_reports WHERE protocol = 'feedback_stream_topic_offset' AND topic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_id, topic ORDER BY ums_ts_ DESC, report_id DESC) = 1),
next_offsets AS (
    SELECT stream_id, topic, TRY_CAST(split_part(entry, ':', 1) AS BIGINT) AS partition_no, ums_ts_ AS reported_at,
           max(TRY_CAST(split_part(entry, ':', 2) AS BIGINT)) AS next_offset
    FROM (SELECT *, unnest(string_split(partition_offsets, ',')) AS entry FROM latest_offsets)
    WHERE regexp_full_match(entry, '[+-]?\d+:[+-]?\d+')
    GROUP BY ALL HAVING partition_no IS NOT NULL AND next_offset IS NOT NULL)"""

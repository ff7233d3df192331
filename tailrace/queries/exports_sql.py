"""DuckDB reference SQL for the expected results of :mod:`tailrace.queries.exports`.

Salts, chunk IDs and exact JSON formatting cannot be reproduced here, so those columns are omitted.
"""

from tailrace.queries.lender_sql import (
    ACCOUNT_SELECT_LIST,
    ACTIVE_FLAG,
    LATEST_CHANGE_CTES,
    trim,
)
from tailrace.queries.lookups_sql import DAILY_LIMIT, LIMITS_JOIN

_STRING_COLUMNS = ("branch", "status", "note")
_NULL_NORMALIZED_COLUMNS = ", ".join(
    f"CASE WHEN {trim(name)} <> '_NULL_' THEN {name} END AS {name}"
    for name in _STRING_COLUMNS
)
TRIMMED_ACCOUNT_SELECT_LIST = ", ".join(
    f"{trim(name)} AS {name}" if name in _STRING_COLUMNS else name
    for name in ACCOUNT_SELECT_LIST.split(", ")
)


def _members(*required_keys: str) -> str:
    key_exprs = [
        f"CASE WHEN {name} IS NOT NULL THEN '{name}' END"
        for name in ACCOUNT_SELECT_LIST.split(", ")
    ]
    return f"array_to_string(list_sort([{', '.join([*key_exprs, *map(repr, required_keys)])}]), ',')"


def _cell(col_name: str) -> str:
    return f"if({trim(col_name)} = '', ' ', {trim(col_name)})"


FLAT_JSON_MESSAGES = f"""
SELECT variant, 'data_increment_data.kafka.relay.account_json.account.*.*.*' AS key_stem,
       if(variant = 'plain', {_members()}, {_members("ums_id_", "ums_ts_", "ums_op_", "namespace", "protocol")})
           AS members,
       account_id, balance, note, if(variant = 'system', ums_id_, NULL) AS ums_id_,
       if(variant = 'system', ums_op_, NULL) AS ums_op_
FROM (SELECT * REPLACE ({_NULL_NORMALIZED_COLUMNS}), unnest(['plain', 'system']) AS variant FROM account_changes)"""

NESTED_JSON_MESSAGES = f"""
SELECT account_id, ums_id_, {ACTIVE_FLAG} AS ums_active_, holder_id, branch, status, balance,
       limits IS NOT NULL AS has_limits, {DAILY_LIMIT} AS daily, limits ->> 'mode' AS mode
FROM account_changes c {LIMITS_JOIN} WHERE lower(ums_op_) <> 'b'"""

SEARCH_INDEX_ACTIONS = f"""
WITH {LATEST_CHANGE_CTES}
SELECT account_id::VARCHAR AS doc_id, 'accounts_2025-03-09' AS index_name, if(is_new, 'create', 'update') AS action,
       {_members("ums_id_", "ums_ts_", "ums_active_")} AS members, ums_id_, {ACTIVE_FLAG} AS ums_active_, status, balance
FROM (SELECT * REPLACE ({_NULL_NORMALIZED_COLUMNS}) FROM fresh)"""

DOCUMENT_STORE_UPSERTS = f"""
WITH {LATEST_CHANGE_CTES}
SELECT account_id::VARCHAR AS doc_id, if(is_new, 'insert', 'replace') AS action,
       struct_pack(holder_id, branch) AS owner, struct_pack(status, balance, note) AS state,
       ums_id_, ums_ts_, {ACTIVE_FLAG} AS ums_active_
FROM fresh"""

WIDE_COLUMN_CELLS = f"""
WITH {LATEST_CHANGE_CTES}
SELECT md5(account_id::VARCHAR)[1:4] || '_' || account_id AS row_key,
       unnest(string_split('{ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, ums_active_', ', ')) AS qualifier, 'cf' AS family,
       unnest([account_id::VARCHAR, holder_id::VARCHAR, {_cell("branch")}, {_cell("status")}, balance::VARCHAR,
               {_cell("note")}, ums_id_::VARCHAR, epoch_ms(ums_ts_)::VARCHAR, ({ACTIVE_FLAG})::VARCHAR]) AS cell_value
FROM fresh"""

KEYED_STORE_MUTATIONS = f"""
WITH {LATEST_CHANGE_CTES},
mutations AS (
    SELECT 'row_store' AS profile, 'upsert' AS action, {TRIMMED_ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, NULL AS ums_ts_ms, ums_op_
    FROM fresh
    UNION ALL
    SELECT 'column_store', if(is_new, 'insert', 'update'), {ACCOUNT_SELECT_LIST}, ums_id_, NULL, epoch_ms(ums_ts_), ums_op_
    FROM fresh
    UNION ALL
    SELECT 'unguarded', 'upsert', {TRIMMED_ACCOUNT_SELECT_LIST}, ums_id_, ums_ts_, NULL, ums_op_ FROM newest)
SELECT profile, account_id, * EXCLUDE (profile, account_id, ums_op_), {ACTIVE_FLAG} AS ums_active_ FROM mutations"""

CUSTOM_SINK_WRITER = f"WITH {LATEST_CHANGE_CTES} SELECT account_id, ums_id_, ums_ts_, ums_op_, status, balance, note FROM newest"

"""Edge-case variants of the lender tables, built from the smallest provided dataset."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tailrace.model import HEARTBEAT_PROTOCOL, INCREMENT_PROTOCOL, INITIAL_PROTOCOL
from tailrace.queries.lender import ACCOUNTS, LOANS, SCHEMAS
from tests.support import NOON, SYSTEM_FIELDS, envelope

# All texts and messages below are synthetic; some are intentionally malformed.
_EDGE_CASE_TEXTS = [
    "",
    " ",
    " north\t",
    "NORTH",
    "_NULL_",
    'a"b\\c\nd',
    "żółć/日本=😀",
    "x" * 400,
]
_FIXED_COLUMNS = {
    "account_changes": {"ums_id_", "ums_ts_", "ums_op_", "ums_uid_", "arrived_at"},
    "account_store": {"account_id", "ums_id_", "ums_ts_", "ums_active_"},
    "account_dump": {"account_id"},
    "risk_reviews": {"ums_id_", "ums_ts_", "ums_op_", "ums_uid_", "feed", "arrived_at"},
    "topic_messages": {"topic", "partition_no", "msg_offset", "arrived_at"},
    "holders": {"holder_id"},
    "holder_cards": set(),
    "loan_docs": {"doc_id"},
    "feedback_reports": {"report_id", "protocol", "stream_id", "ums_ts_"},
}
_TABLES_ALLOWING_DUPLICATES = {"account_changes", "risk_reviews", "holder_cards"}

_ACCOUNT_FIELDS = (
    f"{SYSTEM_FIELDS},ums_uid_:string,account_id:long,balance:decimal,branch:string"
)
_SYSTEM_VALUES = ("99999999999999", "2025/03/04 10", "U", "uid")
_LOAN_KEY = f"{INCREMENT_PROTOCOL}.{LOANS}.*.*.*"
_SAMPLE_LOAN = {
    "seq": 5,
    "time": 1741082400,
    "action": "open",
    "loan": {"id": "+7", "amount": 1.005},
}
_EDGE_CASE_MESSAGES = [
    (
        f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.10.0.0",
        envelope(
            _ACCOUNT_FIELDS,
            (*_SYSTEM_VALUES, "007", "1.00005", ""),
            (*_SYSTEM_VALUES, "7", "1e15", "x"),
        ),
    ),
    (
        f"{INITIAL_PROTOCOL}.{ACCOUNTS}.10.a b.é",
        envelope(
            _ACCOUNT_FIELDS,
            (*_SYSTEM_VALUES, "-1", "-0.00005", "a|b"),
            (*_SYSTEM_VALUES, "2"),
        ),
    ),
    (
        f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.beta.0.0",
        envelope(
            f"{_ACCOUNT_FIELDS},shape:polygon", (*_SYSTEM_VALUES, "3", None, None, "x")
        ),
    ),
    (
        f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.11.0.0",
        envelope(_ACCOUNT_FIELDS, ("1", "2025-02-30", "i", "uid", "4", "1", "x")),
    ),
    (
        f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.10.0.0",
        json.dumps({"payload": {}, "schema": {"fields": 3, "namespace": "n"}}),
    ),
    (
        f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.10.0.0",
        envelope(_ACCOUNT_FIELDS, (*_SYSTEM_VALUES, "5", "1", "x")) + " trailing",
    ),
    (f"{INCREMENT_PROTOCOL}.{ACCOUNTS}.10.0.0", "[]"),
    (
        None,
        envelope(
            _ACCOUNT_FIELDS,
            (*_SYSTEM_VALUES, "6", "1", "x"),
            namespace=ACCOUNTS.upper(),
        ),
    ),
    (
        f"{HEARTBEAT_PROTOCOL}.{ACCOUNTS}.12.0.0",
        envelope("UMS_TS_:datetime", ["20250302"], ["20250301"]),
    ),
    (
        _LOAN_KEY,
        json.dumps(
            {
                **_SAMPLE_LOAN,
                "route": "a|b||",
                "tags": [None, "a", "a"],
                "plan": [{"no": 1}],
            }
        ),
    ),
    (
        _LOAN_KEY,
        json.dumps(
            {
                **_SAMPLE_LOAN,
                "route": "||c|d",
                "tags": {},
                "plan": [{"no": 2, "slot": "a:"}],
            }
        ),
    ),
    (
        _LOAN_KEY,
        json.dumps(
            {
                **_SAMPLE_LOAN,
                "loan": "none",
                "plan": [{"no": "x"}, {"no": 3, "money": []}],
            }
        ),
    ),
]
_EDGE_CASE_RULES = [
    (
        101,
        1,
        "flow",
        f"{ACCOUNTS.upper()}.*.*.*",
        "mysql.a.b.by_branch.*.*.*",
        "all",
        "iud",
        " Branch ,account_id",
    ),
    (
        102,
        1,
        "flow",
        f"{ACCOUNTS}.*.*.*",
        "mysql.a.b.keyless.*.*.*",
        "increment",
        "iud",
        None,
    ),
    (103, 1, "flow", f"{ACCOUNTS}.*.*.*", "mysql.a.b.nothing.*.*.*", "none", "i", None),
]


def write_odd(source: Path, target: Path) -> Path:
    """Write shuffled tables with nulls, duplicates, a day without changes, and edge-case texts and messages."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = parquet.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        for field in table.schema if name in _FIXED_COLUMNS else ():
            for row in rows if field.name not in _FIXED_COLUMNS[name] else ():
                if rng.random() < 0.08:
                    row[field.name] = (
                        rng.choice([None, *_EDGE_CASE_TEXTS])
                        if field.type == pa.string()
                        else None
                    )
        if name == "account_changes":
            rows = [row for row in rows if row["arrived_at"].day != 4]
            for row in rows:
                row["ums_ts_"] += timedelta(microseconds=row["ums_id_"] % 7)
            rows = list(
                {(row["ums_uid_"], row["arrived_at"]): row for row in rows}.values()
            )
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        if name == "topic_messages":
            extra_messages = [
                ("cdc_east", 9, offset, *message, NOON)
                for offset, message in enumerate(_EDGE_CASE_MESSAGES)
            ]
            rows += [
                dict(zip(table.column_names, message)) for message in extra_messages
            ]
        if name == "flow_rules":
            rows += [dict(zip(table.column_names, rule)) for rule in _EDGE_CASE_RULES]
        rng.shuffle(rows)
        parquet.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return target


def write_empty(source: Path, target: Path) -> Path:
    """Copy ``flow_rules`` and write every other table with its schema but no rows."""
    for name in SCHEMAS:
        table = parquet.read_table(source / f"{name}.parquet")
        parquet.write_table(
            table if name == "flow_rules" else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return target

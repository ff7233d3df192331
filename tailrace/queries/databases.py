"""Queries that read from and write to a relational database over JDBC.

The JDBC URL comes from the session config ``spark.tailrace.jdbc.url``. If it is unset, the queries
use a database embedded in the driver process, which remote executors cannot access. Each query
creates its own tables and materializes the result outside the database. Batch jobs then drop their
tables; the streaming job keeps them so that it can resume.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailrace.functions.times import utc
from tailrace.model import (
    ACTIVE_COL,
    ARRIVAL_TIME_COL,
    EVENT_TIME_COL,
    POSITION_COL,
    VERSION_COL,
)
from tailrace.plans.flow import Flow
from tailrace.plans.steps import DatabaseLookup
from tailrace.queries.lender import ACCOUNT_KEY, QUOTAS, read_change_log, read, stream
from tailrace.session import new_work_dir
from tailrace.sinks.base import SinkWriter
from tailrace.sinks.database import (
    DatabaseAppend,
    DatabaseDailyUpsert,
    DatabaseUpsert,
    insert_rows,
)
from tailrace.sources.database import Database, embedded_database
from tailrace.sources.feeds import EnvelopeFeed
from tailrace.storage.folders import Folder, materialize
from tailrace.streaming.flows import run_flows
from tailrace.streaming.runner import Stream

URL_SETTING = "spark.tailrace.jdbc.url"

_TEXT, _KEY_TEXT = "TEXT", "KEY TEXT"
_ACCOUNT = {
    "account_id": "BIGINT",
    "holder_id": "BIGINT",
    "branch": _TEXT,
    "status": _TEXT,
    "balance": "DECIMAL(18,4)",
    "note": _TEXT,
}
_HISTORY_TABLE = {
    **_ACCOUNT,
    "row_version": "BIGINT",
    "changed_at": "TIMESTAMP",
    "is_active": "INTEGER",
}
_ACCOUNT_TABLE = {
    **_ACCOUNT,
    "account_id": "BIGINT NOT NULL PRIMARY KEY",
    VERSION_COL: "BIGINT",
    EVENT_TIME_COL: "TIMESTAMP",
    ACTIVE_COL: "INTEGER",
}
_CARD_TABLE = {
    "holder_id": "BIGINT",
    "branch": _TEXT,
    "card_no": _TEXT,
    "bank": _TEXT,
    "credit_limit": "DECIMAL(12,2)",
    "issued_on": "DATE",
}
_QUOTA_TABLE = {
    "desk": _KEY_TEXT,
    "code": _KEY_TEXT,
    "cap": "INTEGER",
    "previous_id": "BIGINT",
    "previous_cap": "INTEGER",
    "batch_day": "DATE",
    VERSION_COL: "BIGINT",
    EVENT_TIME_COL: "TIMESTAMP",
    ACTIVE_COL: "INTEGER",
}
QUOTA_KEY = ["desk", "code"]
HISTORY_NAMES = {
    VERSION_COL: "row_version",
    EVENT_TIME_COL: "changed_at",
    ACTIVE_COL: "is_active",
}


def _open_database(
    spark: SparkSession, home: str | None = None
) -> AbstractContextManager[Database]:
    """Open the configured database, or fall back to an embedded one that persists under a local ``home`` if given."""
    if url := spark.conf.get(URL_SETTING, None):
        return nullcontext(Database(url))
    if home and urlparse(home).scheme not in ("", "file"):
        raise ValueError(
            f"an embedded database cannot live in {home}; set {URL_SETTING}"
        )
    return embedded_database(spark, home and f"{urlparse(home).path}/database")


def _build_create_table_sql(
    database: Database, table: str, columns: Mapping[str, str]
) -> str:
    dialect_types = (
        {_TEXT: "CLOB", _KEY_TEXT: database.key_text}
        if database.is_derby
        else {_KEY_TEXT: _TEXT}
    )
    column_defs = ", ".join(
        f"{database.quote(name)} {dialect_types.get(dtype, dtype)}"
        for name, dtype in columns.items()
    )
    return f"CREATE TABLE {table} ({column_defs})"


@contextmanager
def _temporary_table(
    spark: SparkSession, columns: Mapping[str, str]
) -> Iterator[tuple[Database, str]]:
    with _open_database(spark) as database:
        table = f"tailrace_{uuid.uuid4().hex[:12]}"
        database.execute(spark, _build_create_table_sql(database, table, columns))
        try:
            yield database, table
        finally:
            database.execute(spark, f"DROP TABLE {table}")


@contextmanager
def _open_card_database(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[Database, str]]:
    """Load the cards into a temporary table and yield the database and a query for cards with a credit limit."""
    with _temporary_table(spark, _CARD_TABLE) as (database, table):
        insert_rows(read(spark, data_dir, "holder_cards"), database, table)
        database.execute(
            spark,
            f"CREATE INDEX {table}_holder ON {table} ({database.quote('holder_id')})",
        )
        yield database, f"SELECT * FROM {table} WHERE {database.quote('credit_limit')} IS NOT NULL"


def lookup_database_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch from the database only the cards whose holder and branch occur in the changes."""
    with _open_card_database(spark, data_dir) as (database, query):
        changes_df = read(spark, data_dir, "account_changes")
        return materialize(
            database.fetch(query, changes_df, ["holder_id", "branch"]), "fetched_cards"
        )


def database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every change to a history table with custom system column names."""
    with _temporary_table(spark, _HISTORY_TABLE) as (database, table):
        history_sink = DatabaseAppend(database, table, HISTORY_NAMES)
        SinkWriter(spark, history_sink, new_work_dir(spark, "database_append"))(
            read_change_log(spark, data_dir)
        )
        return materialize(
            database.read(spark, f"SELECT * FROM {table}", "row_version"),
            "account_history",
        )


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of changes into the account table, then replay the first to demonstrate idempotency."""
    changes_df = read_change_log(spark, data_dir)
    in_first_batch = col(POSITION_COL)[ARRIVAL_TIME_COL] < utc("2025-03-05")
    with _temporary_table(spark, _ACCOUNT_TABLE) as (database, table):
        insert_rows(read(spark, data_dir, "account_store"), database, table)
        write_batch = SinkWriter(
            spark,
            DatabaseUpsert(database, table, ACCOUNT_KEY),
            new_work_dir(spark, "database_upsert"),
        )
        for batch_filter in (in_first_batch, ~in_first_batch, in_first_batch):
            write_batch(changes_df.filter(batch_filter))
        return materialize(
            database.read(spark, f"SELECT * FROM {table}", "account_id"), "accounts"
        )


def _ensure_quota_target(
    spark: SparkSession, database: Database, home: str
) -> DatabaseDailyUpsert:
    """Return the quota sink for the stream at ``home``, creating its target and undo tables on the first run."""
    folder = Folder(spark, home)
    if not folder.has("table.json"):
        table = f"tailrace_{uuid.uuid4().hex[:12]}"
        undo_ddl = _build_create_table_sql(
            database, f"{table}_undo", {**_QUOTA_TABLE, "replaced_on": "DATE"}
        )
        index_ddl = (
            f"CREATE INDEX {table}_key ON {table} ({database.listed(QUOTA_KEY)})"
        )
        database.execute(
            spark,
            _build_create_table_sql(database, table, _QUOTA_TABLE),
            undo_ddl,
            index_ddl,
        )
        folder.publish("table.json", table)
    table = folder.load("table.json")
    return DatabaseDailyUpsert(database, table, f"{table}_undo", QUOTA_KEY)


def stream_database_flow(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream quota upserts to a database, looking up previous values because the source sends no before-images."""
    stream_config = Stream(home or new_work_dir(spark, "quota_flow"))
    with _open_database(spark, home) as database:
        sink = _ensure_quota_target(spark, database, stream_config.home)
        lookup_sql = f"SELECT {database.listed([*QUOTA_KEY, VERSION_COL, 'cap'])} FROM {sink.table}"
        lookup_step = DatabaseLookup(
            database,
            lookup_sql,
            QUOTA_KEY,
            [f"{VERSION_COL} AS previous_id", "cap AS previous_cap"],
        )
        flow = Flow(
            1,
            EnvelopeFeed(QUOTAS, "desk string, code string, cap int"),
            sink,
            [lookup_step],
        )
        run_flows(
            stream(spark, data_dir, "topic_messages"), [flow], stream_config, daily=True
        )
        return materialize(
            database.read(spark, f"SELECT * FROM {sink.table}", VERSION_COL), "quotas"
        )

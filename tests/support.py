"""Helpers for building small test inputs and inspecting results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import utc
from tailrace.model import INCREMENT_PROTOCOL, MESSAGE_SCHEMA
from tailrace.operators.changes import with_log_position
from tailrace.sources.tables import stream_files
from tailrace.storage.folders import Folder

NOON = utc("2025-03-01 12:00")
TABLE = "mysql.test.shop.item"
NAMESPACE = f"{TABLE}.1.0.0"
SYSTEM_FIELDS = "ums_id_:long,ums_ts_:datetime,ums_op_:string"
CHANGE_SCHEMA = "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string, ums_uid_ string, k int, v string, arrived_at timestamp"
TARGET_SCHEMA = "k int, v string, ums_id_ bigint, ums_active_ int"


def envelope(
    field_spec: str,
    *tuples: Sequence,
    namespace: str = NAMESPACE,
    protocol: str = INCREMENT_PROTOCOL,
) -> str:
    """Build a JSON message envelope with fields specified as ``name:type,name:type``."""
    fields = [
        dict(zip(("name", "type"), field.split(":"))) for field in field_spec.split(",")
    ]
    payload = [{"tuple": list(cells)} for cells in tuples]
    schema = {"namespace": namespace, "fields": fields}
    return json.dumps(
        {"protocol": {"type": protocol}, "schema": schema, "payload": payload}
    )


def item_changes(
    *changes: tuple[int, str, int | None, str | None], at: str = "2025-03-01 12:00"
) -> str:
    """Build an envelope from ``(version, op, k, v)`` change records."""
    tuples = [
        (str(version), at, op, None if k is None else str(k), v)
        for version, op, k, v in changes
    ]
    return envelope(f"{SYSTEM_FIELDS},k:int,v:string", *tuples)


def messages(
    spark: SparkSession,
    bodies: Iterable[str | None | tuple[str | None, str | None]],
    first_offset: int = 0,
    arrived_at: datetime = NOON,
    partition: int = 0,
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets from bodies or ``(key, body)`` pairs."""
    pairs = [
        body if isinstance(body, tuple) else (f"{INCREMENT_PROTOCOL}.{NAMESPACE}", body)
        for body in bodies
    ]
    rows = [
        ("shared", partition, offset, *pair, arrived_at)
        for offset, pair in enumerate(pairs, first_offset)
    ]
    return create_literal_df(spark, MESSAGE_SCHEMA, rows)


def changes(
    spark: SparkSession, rows: Iterable[tuple[int, str, int | None, str | None]]
) -> DataFrame:
    """Build a changelog DataFrame from ``(version, op, k, v)`` tuples, with log positions in input order."""
    records = [
        (version, NOON, op, f"{n:06d}", k, v, NOON)
        for n, (version, op, k, v) in enumerate(rows)
    ]
    return with_log_position(create_literal_df(spark, CHANGE_SCHEMA, records)).drop(
        "arrived_at", "ums_uid_"
    )


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, (dict, list)):
        return tuple(
            map(_to_comparable, value.values() if isinstance(value, dict) else value)
        )
    return value


def listed(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with UTC timestamps, nested values as tuples, and floats to 11 significant digits."""
    if isinstance(data, DataFrame):
        table = (data.selectExpr(*columns) if columns else data).toArrow()
    else:
        table = data.select(columns) if columns else data
    return list(
        zip(*[map(_to_comparable, column.to_pylist()) for column in table.columns])
    )


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(listed(data, *columns))


def values(data: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in listed(data, column)]


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


class StreamInputDir:
    """A directory that tests append rows to and read as a streaming file source."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._offset = 0
        Path(path).mkdir()

    def deliver(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self._path)

    def send(self, *bodies: str | None | tuple) -> None:
        self.deliver(messages(self._spark, bodies, self._offset))
        self._offset += len(bodies)

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self._path, self._schema)


@contextmanager
def crash_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash between writing and committing a batch to the table whose path ends with ``table``."""
    original_publish = Folder.publish
    commit_counter = count()

    def publish_or_fail(folder: Folder, name: str, value: object) -> bool:
        if folder.path.endswith(f"{table}/commits") and next(commit_counter) == after:
            raise OSError("simulated crash")
        return original_publish(folder, name, value)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield

"""Job definitions that can be configured in a JSON file and run from the command line.

In a job file, an object with a ``"$type"`` key is deserialized into the named class, with its other
keys passed as constructor arguments. ``{"$python": "module:name"}`` resolves to a user-defined
function and ``{"$env": "NAME"}`` to an environment variable, which keeps passwords out of the file.
Job files can execute arbitrary code, so treat them with the same care as source code.
"""

import json
import os
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from typing import Any, Protocol, runtime_checkable

from pyspark.sql import SparkSession

from tailrace.functions.keys import KeyPart
from tailrace.functions.registry import (
    JavaFunction,
    PythonFunction,
    SqlFunction,
    UserFunction,
)
from tailrace.functions.times import TimeRange
from tailrace.operators import plain_json
from tailrace.operators.routing import Route
from tailrace.operators.validity import Validity
from tailrace.plans import steps
from tailrace.plans.backfill import Backfill, CustomSource, Replay, run_backfill
from tailrace.plans.checks import DataCheck, run_data_check
from tailrace.plans.flow import Flow, SideStream
from tailrace.sinks.custom import CustomSink
from tailrace.sinks.database import (
    DatabaseAppend,
    DatabaseDailyUpsert,
    DatabaseSplitUpsert,
    DatabaseUpsert,
)
from tailrace.sinks.stores import (
    Connector,
    DocumentStore,
    KeyedStore,
    SearchIndex,
    StoreSink,
    WideColumnStore,
)
from tailrace.sinks.tables import (
    ParquetFolder,
    SplitTableUpsert,
    TableAppend,
    TableUpsert,
)
from tailrace.sinks.topics import FileTopics, KafkaTopics, Publish, Topics
from tailrace.sources.database import Database
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed, RowFeed
from tailrace.sources.tables import FileSource, Readable, TableSource
from tailrace.sources.topics import KafkaSource
from tailrace.storage.archive import TARGET_FILE_BYTES, Archive
from tailrace.streaming.flows import ErrorTolerance, run_flows
from tailrace.streaming.relays import run_archiver, run_router
from tailrace.streaming.runner import Stream


@runtime_checkable
class Job(Protocol):
    def run(self, spark: SparkSession) -> None:
        """Run the job. A streaming job with a trigger interval runs until it is stopped."""


@dataclass(frozen=True)
class FlowJob:
    """Run flows in a streaming query. Lookup tables are reloaded for every micro-batch."""

    source: FileSource | KafkaSource
    stream: Stream
    flows: Sequence[Flow]
    tables: Mapping[str, Readable] = field(default_factory=dict)
    functions: Sequence[UserFunction] = ()
    daily: bool = False
    continue_on_error: ErrorTolerance = False
    retries: int = 0

    def run(self, spark: SparkSession) -> None:
        for function in self.functions:
            function.register(spark)
        table_loaders = {
            name: partial(table.read, spark) for name, table in self.tables.items()
        }
        source_df = self.source.stream(spark)
        query = run_flows(
            source_df,
            self.flows,
            self.stream,
            table_loaders,
            self.daily,
            self.continue_on_error,
            self.retries,
        )
        query.awaitTermination()


@dataclass(frozen=True)
class ArchiveJob:
    """Archive messages whose namespace matches any of the glob patterns."""

    source: FileSource | KafkaSource
    stream: Stream
    archive: str
    globs: Sequence[str] = ("*",)

    def run(self, spark: SparkSession) -> None:
        run_archiver(
            self.source.stream(spark), self.globs, self.archive, self.stream
        ).awaitTermination()


@dataclass(frozen=True)
class RouterJob:
    """Copy messages to other topics."""

    source: FileSource | KafkaSource
    stream: Stream
    routes: Sequence[Route]
    topics: Topics

    def run(self, spark: SparkSession) -> None:
        run_router(
            self.source.stream(spark), self.routes, self.topics, self.stream
        ).awaitTermination()


@dataclass(frozen=True)
class BackfillJob:
    """Reprocess data for a time range."""

    backfill: Backfill
    home: str
    tables: Mapping[str, Readable] = field(default_factory=dict)
    functions: Sequence[UserFunction] = ()

    def run(self, spark: SparkSession) -> None:
        for function in self.functions:
            function.register(spark)
        run_backfill(
            spark,
            self.backfill,
            self.home,
            {name: table.read(spark) for name, table in self.tables.items()},
        )


@dataclass(frozen=True)
class CompactionJob:
    """Compact small archive files for dates before ``today``, which defaults to the current UTC date."""

    archive: str
    today: str | None = None
    target_bytes: int = TARGET_FILE_BYTES

    def run(self, spark: SparkSession) -> None:
        today = (
            date.fromisoformat(self.today) if self.today else datetime.now(UTC).date()
        )
        Archive(spark, self.archive).compact(today, self.target_bytes)


@dataclass(frozen=True)
class DataCheckJob:
    """Compare a source table with its target."""

    source: Readable
    sink: Readable
    check: DataCheck
    output: str

    def run(self, spark: SparkSession) -> None:
        run_data_check(
            self.source.read(spark), self.sink.read(spark), self.check, self.output
        )


_CONFIG_TYPES: dict[str, Callable[..., Any]] = {
    config_type.__name__: config_type
    for group in (
        (FlowJob, ArchiveJob, RouterJob, BackfillJob, CompactionJob, DataCheckJob),
        (
            Stream,
            Flow,
            SideStream,
            Validity,
            Route,
            Backfill,
            DataCheck,
            TimeRange,
            KeyPart,
        ),
        (
            FileSource,
            KafkaSource,
            TableSource,
            Database,
            Replay,
            CustomSource,
            EnvelopeFeed,
            JsonFeed,
            RowFeed,
        ),
        (
            plain_json.JsonSchema,
            plain_json.Leaf,
            plain_json.Delimited,
            plain_json.OpCode,
        ),
        (plain_json.ValueArray, plain_json.ObjectArray),
        (
            steps.Select,
            steps.Query,
            steps.Lookup,
            steps.DatabaseLookup,
            steps.KeyValueLookup,
            steps.CellLookup,
        ),
        (
            steps.Union,
            steps.UnionLookup,
            steps.Custom,
            SqlFunction,
            PythonFunction,
            JavaFunction,
        ),
        (steps.PairBeforeAfter, steps.UnpairedUpdates),
        (ParquetFolder, TableAppend, TableUpsert, SplitTableUpsert),
        (DatabaseAppend, DatabaseUpsert, DatabaseDailyUpsert, DatabaseSplitUpsert),
        (Publish, FileTopics, KafkaTopics, Connector, CustomSink),
        (StoreSink, SearchIndex, DocumentStore, WideColumnStore, KeyedStore),
    )
    for config_type in group
}


def load_job(text: str) -> Job:
    """Parse the JSON text of a job file into a job."""
    job = json.loads(text, object_hook=_declared)
    if not isinstance(job, Job):
        raise ValueError(
            "a job file declares one job, such as a FlowJob or a BackfillJob"
        )
    return job


def _declared(members: dict[str, Any]) -> Any:
    match members:
        case {"$env": name}:
            return os.environ[name]
        case {"$python": name}:
            return pkgutil.resolve_name(name)
        case {"$type": name, **arguments}:
            if name not in _CONFIG_TYPES:
                raise ValueError(
                    f"unknown $type {name!r}; choose from {sorted(_CONFIG_TYPES)}"
                )
            return _CONFIG_TYPES[name](**arguments)
    return members

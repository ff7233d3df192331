"""Sinks that publish records to Kafka topics or to a table partitioned by topic."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tailrace.model import BODY_COL, INCREMENT_PROTOCOL, KEY
from tailrace.sinks.base import Writer
from tailrace.sinks.encoding import (
    ROWS_PER_ENVELOPE,
    pack_envelopes,
    to_flat_json,
    to_nested_json,
)
from tailrace.storage.commits import Batch
from tailrace.storage.tables import AppendTable

RECORD_SCHEMA = f"topic string, {KEY} string, {BODY_COL} string"


@dataclass(frozen=True)
class FileTopics:
    """File-backed topics, stored as partitions of one table. Each batch is written exactly once."""

    path: str

    def table(self, spark: SparkSession) -> AppendTable:
        return AppendTable(spark, self.path, ["topic"])

    def open(self, spark: SparkSession) -> Writer:
        return self.table(spark).append


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics, written through Spark's connector. Delivery is at-least-once: a retried batch is resent."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(self, spark: SparkSession) -> Writer:
        def write(records: DataFrame, batch: Batch | None) -> None:
            writer = records.selectExpr(
                "topic", f"{KEY} AS key", f"{BODY_COL} AS value"
            ).write.format("kafka")
            writer.option("kafka.bootstrap.servers", self.servers).options(
                **self.options
            ).save()

        return write


Topics = FileTopics | KafkaTopics


@dataclass(frozen=True)
class Publish:
    """Publish rows under a namespace. If ``keys`` is set, only the latest change per key in each batch is sent.

    ``layout`` is ``envelope`` (up to ``rows_per_message`` rows each), ``flat``, ``flat_with_system``,
    or ``nested`` (using the schema in ``document``).
    """

    topics: Topics
    namespace: str
    layout: str = "envelope"
    rows_per_message: int = ROWS_PER_ENVELOPE
    document: str | None = None
    protocol: str = INCREMENT_PROTOCOL
    keys: Sequence[str] = ()

    def encode(self, df: DataFrame) -> DataFrame:
        match self.layout:
            case "envelope":
                return pack_envelopes(
                    df, self.namespace, self.protocol, self.rows_per_message
                )
            case "flat" | "flat_with_system":
                return to_flat_json(
                    df, self.namespace, self.protocol, self.layout == "flat_with_system"
                )
            case "nested" if self.document:
                return to_nested_json(df, self.namespace, self.document, self.protocol)
        raise ValueError(
            f"unknown layout {self.layout!r}, or a nested one without a document schema"
        )

    def open(self, spark: SparkSession) -> Writer:
        publish = self.topics.open(spark)
        return lambda df, batch: publish(self.encode(df), batch)

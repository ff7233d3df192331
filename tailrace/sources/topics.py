"""Read Kafka topics as streams of raw messages."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailrace.functions.columns import create_literal_df
from tailrace.model import ARRIVAL_TIME_COL, BODY_COL, KEY

# The next offset to read, by topic and partition.
Offsets = Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class KafkaSource:
    """A streaming source of raw Kafka messages. Requires Spark's Kafka connector on the classpath.

    ``start`` applies only to a stream's first run and must list every partition of the topics.
    """

    servers: str
    topics: Sequence[str]
    start: Offsets | None = None
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            if self.max_messages_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": json.dumps(self.start) if self.start else "earliest",
            **rate_limit,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the raw message schema."""
    return records_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS msg_offset",
        f"string(key) AS {KEY}",
        f"string(value) AS {BODY_COL}",
        f"timestamp AS {ARRIVAL_TIME_COL}",
    )


def create_offsets_df(
    spark: SparkSession, offsets: Offsets, offset_col: str
) -> DataFrame:
    """Create a DataFrame with one row per topic partition and its offset in ``offset_col``."""
    rows = [
        (topic, int(partition), offset)
        for topic, by_partition in offsets.items()
        for partition, offset in by_partition.items()
    ]
    return create_literal_df(
        spark, f"topic string, partition_no bigint, {offset_col} bigint", rows
    )


def filter_from_offsets(
    messages_df: DataFrame, topics: Sequence[str], start_offsets: Offsets
) -> DataFrame:
    """Keep messages from ``topics`` at or after the start offsets. Unlisted partitions are read from the beginning."""
    offsets_df = create_offsets_df(messages_df.sparkSession, start_offsets, "_start")
    subscribed_df = messages_df.filter(col("topic").isin(list(topics))).join(
        offsets_df, ["topic", "partition_no"], "left"
    )
    return subscribed_df.filter("_start IS NULL OR msg_offset >= _start").select(
        *messages_df.columns
    )

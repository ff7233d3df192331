"""Streaming queries that forward raw messages to the archive, other topics, or a consumer.

Each query resumes where a previous run stopped when given that run's ``home`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tailrace.functions.columns import with_columns_evaluated_once
from tailrace.functions.json_text import parse_json_object
from tailrace.functions.schemas import as_struct
from tailrace.model import BODY_COL, KEY, MESSAGE_ID_COLUMNS
from tailrace.operators.messages import tag_messages
from tailrace.plans.rules import read_rules
from tailrace.queries.lender import MESSAGE_ID_FIELDS, read, stream
from tailrace.session import new_work_dir
from tailrace.sinks.encoding import key_stem
from tailrace.sinks.topics import RECORD_SCHEMA, FileTopics
from tailrace.storage.archive import Archive, archive_partition_columns
from tailrace.storage.commits import Batch
from tailrace.storage.tables import AppendTable
from tailrace.streaming.relays import (
    MAX_MESSAGES_PER_PARTITION,
    get_reported_offsets,
    run_archiver,
    run_consumer,
    run_router,
)
from tailrace.streaming.runner import Stream


def stream_archive(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Archive messages that match the archive rules, quarantining those without valid event times."""
    home = home or new_work_dir(spark, "archiver")
    namespace_globs = [
        rule.source_namespace
        for rule in read_rules(read(spark, data_dir, "flow_rules"), "archive")
    ]
    run_archiver(
        stream(spark, data_dir, "topic_messages"),
        namespace_globs,
        f"{home}/archive",
        Stream(home),
    )
    partition_columns = [
        column.alias(name) for name, column in archive_partition_columns().items()
    ]
    return (
        Archive(spark, f"{home}/archive")
        .read()
        .select(*MESSAGE_ID_COLUMNS, *partition_columns, "min_ts", "max_ts", BODY_COL)
    )


def stream_router(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Route messages to topics according to the router rules and return one row per routed record."""
    home = home or new_work_dir(spark, "router")
    rules = read_rules(read(spark, data_dir, "flow_rules"), "router")
    topics = FileTopics(f"{home}/topics")
    messages = stream(spark, data_dir, "topic_messages")
    run_router(messages, [rule.route() for rule in rules], topics, Stream(home))

    routed_df = topics.table(spark).read(
        f"{RECORD_SCHEMA}, route_id bigint, origin struct<{MESSAGE_ID_FIELDS}>"
    )
    envelope_schema = as_struct(
        "schema struct<namespace: string>, payload array<struct<tuple: array<string>>>"
    )
    is_envelope = col("route_id").isin(
        [rule.flow_id for rule in rules if rule.reads_envelopes]
    )
    return with_columns_evaluated_once(
        routed_df,
        envelope=when(is_envelope, parse_json_object(col(BODY_COL), envelope_schema)),
    ).select(
        col("route_id").alias("flow_id"),
        "origin.*",
        col("topic").alias("out_topic"),
        key_stem(col(KEY)).alias("key_stem"),
        col(KEY).alias("out_key"),
        col(BODY_COL).alias("out_value"),
        expr("envelope.schema.namespace AS out_namespace"),
        expr(
            "nvl2(envelope, nvl(array_size(envelope.payload), 0), NULL) AS tuple_count"
        ),
    )


def stream_resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    max_per_partition: int = MAX_MESSAGES_PER_PARTITION,
) -> DataFrame:
    """Resume the first router stream from its last reported offsets and return the consumed messages."""
    home = home or new_work_dir(spark, "resumed")
    router_stream_ids = [
        rule.stream_id
        for rule in read_rules(read(spark, data_dir, "flow_rules"), "router")
    ]
    start_offsets = (
        get_reported_offsets(
            read(spark, data_dir, "feedback_reports"), min(router_stream_ids)
        )
        if router_stream_ids
        else {}
    )
    consumed_table = AppendTable(spark, f"{home}/consumed")

    def append_batch(messages: DataFrame, batch: Batch) -> None:
        consumed_table.append(
            tag_messages(messages).select(*MESSAGE_ID_COLUMNS, "protocol", "namespace"),
            batch,
        )

    stream_config = Stream(home, min(router_stream_ids, default=0))
    run_consumer(
        stream(spark, data_dir, "topic_messages"),
        list(start_offsets),
        start_offsets,
        append_batch,
        stream_config,
        max_per_partition,
    )
    return consumed_table.read(
        f"{MESSAGE_ID_FIELDS}, protocol string, namespace string"
    )

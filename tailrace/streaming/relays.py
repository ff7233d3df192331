"""Streams that process raw messages: the archiver, the router and the generic consumer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr
from pyspark.sql.streaming import StreamingQuery

from tailrace.model import CHANGE_PROTOCOLS
from tailrace.operators.messages import tag_messages
from tailrace.operators.monitoring import latest_offset_reports, latest_offsets
from tailrace.operators.routing import Route, route_messages
from tailrace.operators.scaling import collect_bounded
from tailrace.session import run_concurrently
from tailrace.sinks.topics import Topics
from tailrace.sources.topics import Offsets, filter_from_offsets, create_offsets_df
from tailrace.storage.archive import Archive, select_archivable_messages
from tailrace.storage.commits import Batch
from tailrace.storage.folders import Folder
from tailrace.storage.staging import Staging
from tailrace.streaming.feedback import (
    MAX_PARTITIONS,
    FeedbackTable,
    FlowOutcome,
    build_flow_reports,
    now_millis,
    partitions_read,
)
from tailrace.streaming.runner import Handler, Stream, run_stream

MAX_MESSAGES_PER_PARTITION = 1_000_000


def run_archiver(
    messages: DataFrame, globs: Sequence[str], root: str, stream: Stream
) -> StreamingQuery:
    """Archive change messages whose namespace matches a glob, and report progress per namespace."""
    spark = messages.sparkSession
    archive = Archive(spark, root)
    feedback = FeedbackTable(spark, stream)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if feedback.is_done(batch):
            return
        start_ts = now_millis()
        partition_reads, _ = run_concurrently(
            spark,
            [
                lambda: partitions_read(batch_df),
                lambda: archive.append(
                    select_archivable_messages(batch_df, globs), batch
                ),
            ],
        )
        grouped_files = archive.files_of(batch).groupBy("protocol", "namespace")
        totals_df = grouped_files.agg(
            F.sum("messages").alias("rdd_count"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
            array().alias("lacks"),
        )
        outcome = FlowOutcome(
            None,
            stream.stream_id,
            "",
            CHANGE_PROTOCOLS,
            (),
            start_ts,
            start_ts,
            start_ts,
            now_millis(),
        )
        feedback.finish(
            batch, partition_reads, [build_flow_reports(totals_df, [outcome])]
        )

    return run_stream(messages, process_batch, stream)


def _with_offset_reports(handler: Handler, feedback: FeedbackTable) -> Handler:
    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not feedback.is_done(batch):
            partition_reads, _ = run_concurrently(
                batch_df.sparkSession,
                [lambda: partitions_read(batch_df), lambda: handler(batch_df, batch)],
            )
            feedback.finish(batch, partition_reads)

    return process_batch


def run_router(
    messages: DataFrame, routes: Sequence[Route], topics: Topics, stream: Stream
) -> StreamingQuery:
    """Publish each message to the topic of every route matching its table. Unmatched messages are dropped."""
    send = topics.open(messages.sparkSession)

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        send(route_messages(tag_messages(batch_df), routes), batch)

    return run_stream(
        messages,
        _with_offset_reports(route_batch, FeedbackTable(messages.sparkSession, stream)),
        stream,
    )


def get_reported_offsets(reports_df: DataFrame, stream_id: int) -> Offsets:
    """Return a stream's latest reported offsets for every topic it has reported on."""
    stream_reports_df = reports_df.filter(col("stream_id") == stream_id)
    topics_df = latest_offset_reports(stream_reports_df).select("topic")
    offsets: dict[str, dict[int, int]] = {}
    for row in collect_bounded(
        topics_df.join(latest_offsets(stream_reports_df), "topic", "left"),
        MAX_PARTITIONS,
        "topic partitions",
    ):
        partition_offsets = offsets.setdefault(row.topic, {})
        if row.partition_no is not None:
            partition_offsets[row.partition_no] = row.next_offset
    return offsets


def run_consumer(
    messages: DataFrame,
    topics: Sequence[str],
    start_offsets: Offsets,
    handler: Handler,
    stream: Stream,
    max_per_partition: int = MAX_MESSAGES_PER_PARTITION,
) -> StreamingQuery:
    """Consume the given topics from ``start_offsets`` and pass each batch to a handler.

    Batches are limited to ``max_per_partition`` messages per partition; a backlog is split into
    consecutive offset ranges. Offsets are reported after each batch. ``start_offsets`` applies to
    the first run only; later runs resume from the checkpoint.
    """
    if max_per_partition < 1:
        raise ValueError("a batch holds at least one message per partition")
    spark = messages.sparkSession
    checkpoint = Folder(spark, f"{stream.home}/checkpoint")
    initial_offsets = checkpoint.remember("start_offsets.json", start_offsets)
    feedback = FeedbackTable(spark, stream, initial_offsets)
    reporting_handler = _with_offset_reports(handler, feedback)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A replayed micro-batch must be split at the same offsets, even if the limit has changed.
        limit = checkpoint.remember(f"cap-{batch}.json", max_per_partition)
        partition_reads = partitions_read(batch_df)
        if all(read.messages <= limit for read in partition_reads):
            if not feedback.is_done(batch):
                handler(batch_df, batch)
                feedback.finish(batch, partition_reads)
            return
        first_offsets: dict[str, dict[int, int]] = {}
        for read in partition_reads:
            first_offsets.setdefault(read.topic, {})[
                read.partition_no
            ] = read.first_offset
        with_first_offset_df = batch_df.join(
            create_offsets_df(spark, first_offsets, "_first"), ["topic", "partition_no"]
        )
        with Staging(spark, stream.home) as staging:
            offset_ranges = staging.split(
                with_first_offset_df, expr(f"(msg_offset - _first) DIV {limit}")
            )
            for range_id in offset_ranges.numbers:
                reporting_handler(
                    offset_ranges.part(range_id).drop("_first"), batch.part(range_id)
                )

    return run_stream(
        filter_from_offsets(messages, topics, initial_offsets), process_batch, stream
    )

"""Run multiple flows in a single streaming query.

Each micro-batch is read once, and each distinct feed is decoded once. The flows then run concurrently,
rejected rows are quarantined, and reports are written last. Layout of the stream's home directory::

    checkpoint/  feedback/  quarantine/  journal/
    flows/<flow_id>/null_keys/  judged/  held/  alerts/  retained/<side>/  excused/
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailrace.operators.projection import union_sources
from tailrace.plans.flow import Flow
from tailrace.session import run_concurrently
from tailrace.sources.feeds import Feed
from tailrace.storage.commits import Batch
from tailrace.storage.staging import Staging
from tailrace.storage.tables import AppendTable, Journal
from tailrace.streaming.feedback import (
    FeedbackTable,
    FlowOutcome,
    PartitionRead,
    build_flow_reports,
    now_millis,
    partitions_read,
)
from tailrace.streaming.inputs import (
    Input,
    find_input_for_feed,
    read_input,
    split_records_by_feed,
    source_of,
    select_journal_records,
)
from tailrace.streaming.runner import Stream, run_stream
from tailrace.streaming.running_flow import RunningFlow

# Lookup tables by name. Tables passed as callables are reloaded for every batch.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]
# Which flow failures the stream tolerates: all, none, or only non-retryable configuration errors.
ErrorTolerance = bool | Literal["configuration"]


class FlowError(RuntimeError):
    """Raised when flows fail in a batch. Flows that completed the batch skip it on restart."""


def run_flows(
    records: DataFrame,
    flows: Sequence[Flow],
    stream: Stream,
    tables: Tables | None = None,
    daily: bool = False,
    continue_on_error: ErrorTolerance = False,
    retries: int = 0,
) -> StreamingQuery:
    """Run flows over a stream of raw messages or typed rows.

    With ``daily``, the input is stored in a journal and each UTC arrival date is processed in order as
    a separate batch. When more data arrives for a day, that day and all later days are reprocessed from
    the preceding state. Their rows are overwritten in stored tables and redelivered to other sinks. The
    result is independent of micro-batch boundaries, but a longer trigger interval reduces reprocessing.

    A failing flow never blocks the others. It is retried up to ``retries`` times, except on
    configuration errors. The failure is then reported and the stream stops so that a restart can retry
    the batch. If ``continue_on_error`` tolerates the failure, the stream continues and the reported
    range needs a backfill. To change flows, stop the stream and restart it with the same home directory.
    """
    host = FlowHost(
        records.sparkSession, flows, stream, tables or {}, continue_on_error, retries
    )
    return run_stream(records, host.by_day if daily else host.as_one_batch, stream)


class FlowHost:
    """Micro-batch handlers for :func:`run_flows`."""

    def __init__(
        self,
        spark: SparkSession,
        flows: Sequence[Flow],
        stream: Stream,
        tables: Tables,
        continue_on_error: ErrorTolerance,
        retries: int,
    ) -> None:
        if len({flow.flow_id for flow in flows}) < len(flows):
            raise ValueError("the flows of a stream need distinct ids")
        self._spark, self._home = spark, stream.home
        self._tables = tables
        self._continue_on_error = continue_on_error
        self._flows = list(flows)
        self._running = [RunningFlow(spark, flow, stream, retries) for flow in flows]
        self._feedback = FeedbackTable(spark, stream)
        self._quarantine = AppendTable(spark, f"{stream.home}/quarantine")
        self._journal = Journal(spark, f"{stream.home}/journal")
        self._uses = [
            (consumer.feed, consumer.protocols)
            for flow in flows
            for consumer in (flow, *flow.sides.values())
        ]
        all_feeds = [feed for feed, _ in self._uses]
        self._feeds = [
            feed
            for index, feed in enumerate(all_feeds)
            if feed not in all_feeds[:index]
        ]

    def as_one_batch(self, records: DataFrame, batch: Batch) -> None:
        if self._feedback.is_done(batch):
            return
        start_ms = now_millis()
        with Staging(self._spark, self._home) as staging:
            actions = [
                partial(partitions_read, records),
                partial(self._decode, records, staging),
            ]
            partition_reads, inputs = run_concurrently(self._spark, actions)
            self._run_batch(inputs, partition_reads, batch, start_ms, staging)

    def by_day(self, records: DataFrame, batch: Batch) -> None:
        completion_batch = batch.part(date.max.toordinal() + 1)
        if self._feedback.is_done(completion_batch):
            return
        write_journal = partial(
            self._journal.reopen, select_journal_records(records, self._feeds), batch
        )
        partition_reads, days = run_concurrently(
            self._spark, [partial(partitions_read, records), write_journal]
        )
        with Staging(self._spark, self._home) as staging:
            readers = [
                partial(self._decode_days, feed, days, staging) for feed in self._feeds
            ]
            inputs = run_concurrently(self._spark, readers)
            for day in days:
                day_batch = batch.part(day.toordinal(), day)
                if not self._feedback.is_done(day_batch):
                    self._run_batch(
                        [feed_input.of_day(day) for feed_input in inputs],
                        [],
                        day_batch,
                        now_millis(),
                        staging,
                    )
        self._feedback.finish(completion_batch, partition_reads)

    def _decode(self, records: DataFrame, staging: Staging) -> list[Input]:
        feed_records = zip(
            self._feeds, split_records_by_feed(records, self._feeds, staging)
        )
        readers = [
            partial(read_input, feed, feed_df, self._protocols(feed), staging, None)
            for feed, feed_df in feed_records
        ]
        return run_concurrently(self._spark, readers)

    def _decode_days(self, feed: Feed, days: Sequence[date], staging: Staging) -> Input:
        read_days = partial(self._journal.read_days, source=source_of(feed))
        (feed_df,) = split_records_by_feed(read_days(*days), [feed], staging)
        return read_input(feed, feed_df, self._protocols(feed), staging, read_days)

    def _protocols(self, feed: Feed) -> list[str]:
        return sorted(
            {
                protocol
                for used_feed, protocols in self._uses
                if used_feed == feed
                for protocol in protocols
            }
        )

    def _run_batch(
        self,
        inputs: Sequence[Input],
        partition_reads: Sequence[PartitionRead],
        batch: Batch,
        start_ms: int,
        staging: Staging,
    ) -> None:
        tables = {
            name: table() if callable(table) else table
            for name, table in self._tables.items()
        }
        attempts = [
            partial(running_flow.attempt, inputs, tables, batch, start_ms, staging)
            for running_flow in self._running
        ]
        _, *outcomes = run_concurrently(
            self._spark, [partial(self._set_aside, inputs, batch), *attempts]
        )

        reports = self._reports(inputs, outcomes)
        failures = self._stopping_failures(inputs, outcomes)
        if failures:
            for running_flow, outcome in zip(self._running, outcomes):
                if not outcome.error:
                    running_flow.excuse_from(batch)
            self._feedback.fail(batch, reports)
            raise FlowError(f"flows failed in batch {batch}: {failures}")
        self._feedback.finish(batch, partition_reads, reports)

    def _set_aside(self, inputs: Sequence[Input], batch: Batch) -> None:
        if rejected_dfs := [
            feed_input.rejected() for feed_input in inputs if feed_input.has_rejects()
        ]:
            self._quarantine.append(union_sources(rejected_dfs), batch)

    def _reports(
        self, inputs: Sequence[Input], outcomes: Sequence[FlowOutcome]
    ) -> list[DataFrame]:
        reports = []
        for feed_input in inputs:
            if feed_outcomes := [
                outcome
                for flow, outcome in zip(self._flows, outcomes)
                if flow.feed == feed_input.feed
            ]:
                reports.append(
                    build_flow_reports(
                        feed_input.totals.filter("NOT rejected").drop(
                            "day", "rejected"
                        ),
                        feed_outcomes,
                    )
                )
        return reports

    def _stopping_failures(
        self, inputs: Sequence[Input], outcomes: Sequence[FlowOutcome]
    ) -> dict[int, str]:
        failures = {}
        for flow, outcome in zip(self._flows, outcomes):
            missing_fields = find_input_for_feed(inputs, flow.feed).lacking_fields(
                flow.protocols
            ) & set(flow.required_fields)
            is_retryable = outcome.error and not outcome.misconfigured
            is_tolerated = (
                not is_retryable
                if self._continue_on_error == "configuration"
                else self._continue_on_error
            )
            if (outcome.error or missing_fields) and not is_tolerated:
                failures[flow.flow_id] = (
                    outcome.error
                    or f"messages lack the key fields {sorted(missing_fields)}"
                )
        return failures

"""Per-batch execution of a single flow, and the state it persists between batches."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailrace.functions.columns import require_columns
from tailrace.functions.schemas import conform_to_schema, union_widened
from tailrace.functions.times import utc
from tailrace.model import EVENT_TIME_COL, POSITION_COL
from tailrace.operators.lookups import fetch_matching
from tailrace.operators.projection import project_output
from tailrace.operators.validity import ALERT, HOLD, SEND
from tailrace.plans.flow import Flow
from tailrace.plans.steps import apply_steps, only_adds_columns
from tailrace.session import run_concurrently
from tailrace.sinks.base import SinkWriter, RewindableSink
from tailrace.sinks.tables import TableAppend
from tailrace.storage.commits import Batch
from tailrace.storage.folders import Folder
from tailrace.storage.staging import Staging
from tailrace.storage.tables import PartitionedBatch, StateTable
from tailrace.streaming.feedback import FlowOutcome, is_misconfiguration, now_millis
from tailrace.streaming.inputs import Input, find_input_for_feed
from tailrace.streaming.runner import Stream

log = logging.getLogger(__name__)

_DISPOSITION = "_disposition"


class FlowState:
    """The tables a flow persists, excluding its target."""

    def __init__(self, spark: SparkSession, flow: Flow, stream: Stream) -> None:
        self.home = f"{stream.home}/flows/{flow.flow_id}"
        self.judged = PartitionedBatch(spark, f"{self.home}/judged", _DISPOSITION)
        self.held = StateTable(spark, f"{self.home}/held")
        self.alerts = TableAppend(f"{self.home}/alerts")
        self.retained = {
            name: StateTable(spark, f"{self.home}/retained/{name}")
            for name in flow.sides
        }


class RunningFlow:
    """A flow with its open sink and state tables."""

    def __init__(
        self, spark: SparkSession, flow: Flow, stream: Stream, retries: int = 0
    ) -> None:
        self.flow = flow
        self._spark, self._retries = spark, retries
        self._stream_id = stream.stream_id if flow.stream_id is None else flow.stream_id
        self._state = FlowState(spark, flow, stream)
        self._deliver = SinkWriter(spark, flow.sink, self._state.home)
        self._alert = self._state.alerts.open(spark)
        self._excused = Folder(spark, f"{self._state.home}/excused")

    def excuse_from(self, batch: Batch) -> None:
        """Mark a batch as done so that this flow skips it when it is replayed for other flows."""
        self._excused.publish(f"{batch.writer}-{batch}", True)

    def attempt(
        self,
        inputs: Sequence[Input],
        tables: Mapping[str, DataFrame],
        batch: Batch,
        start_ts: int,
        staging: Staging,
    ) -> FlowOutcome:
        """Process a batch with retries. If it still fails, record the error in the outcome instead of raising."""
        flow = self.flow
        outcome = FlowOutcome(
            flow.flow_id,
            self._stream_id,
            flow.sink_namespace,
            flow.protocols,
            flow.required_fields,
            rdd_generated_ts=start_ts,
            transform_start_ts=now_millis(),
        )
        for _ in range(1 + self._retries):
            try:
                if not self._excused.has(f"{batch.writer}-{batch}"):
                    self._process(inputs, tables, batch, outcome, staging)
                outcome.error = None
            except Exception as error:
                log.exception("flow %s failed in batch %s", flow.flow_id, batch)
                outcome.error, outcome.misconfigured = (
                    f"{type(error).__name__}: {error}",
                    is_misconfiguration(error),
                )
            if not outcome.error or outcome.misconfigured:
                break
        outcome.done_ts = max(now_millis(), start_ts)
        return outcome

    def _process(
        self,
        inputs: Sequence[Input],
        tables: Mapping[str, DataFrame],
        batch: Batch,
        outcome: FlowOutcome,
        staging: Staging,
    ) -> None:
        """Add new side-input rows to state, process any main-input rows, and evict expired side-input rows."""
        flow = self.flow
        main_input = find_input_for_feed(inputs, self.flow.feed)
        input_df = main_input.accepted(flow.protocols)
        min_event_time = main_input.earliest_event(flow.protocols)
        if batch.day and isinstance(flow.sink, RewindableSink):
            flow.sink.rewind(self._spark, batch.day)
        lookup_tables, actions = dict(tables), []
        for name, side in flow.sides.items():
            side_df = find_input_for_feed(inputs, side.feed).accepted(side.protocols)
            lookup_tables[name] = union_widened(
                side_df, self._state.retained[name].rows_before(batch)
            )
            actions.append(
                partial(self._retain, name, lookup_tables[name], min_event_time, batch)
            )
        if min_event_time is not None:
            steps = partial(
                apply_steps, steps=flow.steps, tables=lookup_tables, staging=staging
            )
            actions.append(
                partial(self._run, input_df, min_event_time, steps, batch, outcome)
            )
        run_concurrently(self._spark, actions)

    def _retain(
        self,
        side_name: str,
        side_df: DataFrame,
        min_event_time: datetime | None,
        batch: Batch,
    ) -> None:
        watermark = self._state.retained[side_name].notes_before(batch).get("clock")
        if min_event_time is not None:
            new_watermark = (
                max(min_event_time, utc(watermark)) if watermark else min_event_time
            )
            retention_cutoff = new_watermark - timedelta(
                seconds=self.flow.sides[side_name].retention_seconds
            )
            side_df = side_df.filter(col(EVENT_TIME_COL) >= retention_cutoff)
            watermark = new_watermark.isoformat()
        self._state.retained[side_name].replace(side_df, batch, clock=watermark)

    def _run(
        self,
        input_df: DataFrame,
        min_event_time: datetime,
        steps: Callable[..., DataFrame],
        batch: Batch,
        outcome: FlowOutcome,
    ) -> None:
        flow = self.flow
        if flow.validity:
            input_df = union_widened(input_df, self._state.held.rows_before(batch))
        transform = partial(steps, preview_rows=flow.preview_rows, entry=input_df)

        def prepare_output(transformed_df: DataFrame) -> DataFrame:
            outcome.sink_start_ts = now_millis()
            return project_output(transformed_df, flow.output, flow.keep_uid)

        if flow.compact_first:
            self._deliver(
                input_df,
                batch,
                lambda compacted_df: prepare_output(transform(compacted_df)),
            )
        elif flow.validity:
            self._send_or_hold(
                input_df, transform(input_df), min_event_time, batch, prepare_output
            )
        else:
            self._deliver(prepare_output(transform(input_df)), batch)

    def _send_or_hold(
        self,
        input_df: DataFrame,
        transformed_df: DataFrame,
        min_event_time: datetime,
        batch: Batch,
        prepare_output: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Route rows by disposition, persisting it first so that a restart reuses it even if a lookup has changed."""
        require_columns(
            transformed_df,
            (POSITION_COL, EVENT_TIME_COL),
            "holding rows for a later batch",
        )
        classified_df = transformed_df.withColumn(
            _DISPOSITION, self.flow.validity.disposition(min_event_time)
        )
        self._state.judged.replace(classified_df, batch)
        read_partition = self._state.judged.rows_with

        writes = [lambda: self._deliver(prepare_output(read_partition(SEND)), batch)]
        if self.flow.validity.on_timeout == ALERT:
            writes.append(
                lambda: self._alert(read_partition(ALERT).drop(POSITION_COL), batch)
            )
        run_concurrently(self._spark, writes)
        self._state.held.replace(
            self._as_they_entered(read_partition(HOLD), input_df), batch
        )

    def _as_they_entered(
        self, transformed_df: DataFrame, input_df: DataFrame
    ) -> DataFrame:
        """Recover the original input rows, so that held rows rerun all steps with fresh lookups on retry."""
        if all(map(only_adds_columns, self.flow.steps)):
            return conform_to_schema(transformed_df, input_df.schema.toNullable())
        join_keys = [
            f"{POSITION_COL}.{name}"
            for name in input_df.schema[POSITION_COL].dataType.names
        ]
        return fetch_matching(input_df, transformed_df, dict(zip(join_keys, join_keys)))

"""Batch jobs that reprocess a time range using the same steps and sinks as streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tailrace.functions.columns import require_columns
from tailrace.functions.times import TimeRange, from_micros
from tailrace.model import CHANGE_COLUMNS, CHANGE_PROTOCOLS, ERROR_REPORT
from tailrace.operators.changes import build_snapshot, filter_by_event_time
from tailrace.operators.envelopes import DecimalTypes
from tailrace.operators.monitoring import with_failures
from tailrace.operators.projection import project_output
from tailrace.operators.scaling import collect_bounded
from tailrace.plans.rules import MAX_RULES, Rule
from tailrace.plans.steps import Step, apply_steps
from tailrace.session import run_concurrently
from tailrace.sinks.base import SinkWriter, Sink
from tailrace.sources.feeds import (
    EnvelopeFeed,
    JsonFeed,
    accepted,
    rejected,
    valid_rows_with_namespace,
)
from tailrace.storage.archive import Archive
from tailrace.storage.folders import write_and_reload
from tailrace.storage.staging import Staging
from tailrace.storage.tables import AppendTable


@dataclass(frozen=True)
class Replay:
    """Source that replays a feed from the archive. The feed's namespace selects the version; ``*`` is the highest."""

    archive: str
    feed: EnvelopeFeed | JsonFeed
    protocols: Sequence[str] = CHANGE_PROTOCOLS

    def __post_init__(self) -> None:
        if not self.protocols or not set(self.protocols) <= set(CHANGE_PROTOCOLS):
            raise ValueError(
                f"a replay selects one or both of the protocols {CHANGE_PROTOCOLS}, not {self.protocols}"
            )

    def decode(self, spark: SparkSession, window: TimeRange) -> DataFrame:
        """Decode the messages that overlap ``window``. The result includes rejected rows.

        Other versions, protocols and days are pruned, and messages outside the range are not parsed.
        """
        messages_df = Archive(spark, self.archive).replay(
            self.feed.namespace, self.protocols, window
        )
        return self.feed.decode(messages_df, self.protocols)

    def load(
        self, spark: SparkSession, window: TimeRange, home: str, staging: Staging
    ) -> DataFrame:
        decoded_df = staging.keep(self.decode(spark, window))
        AppendTable(spark, f"{home}/quarantine").append(rejected(decoded_df))
        return filter_by_event_time(accepted(decoded_df), window)


@dataclass(frozen=True)
class CustomSource:
    """Source backed by a user-defined ``read(spark, window, settings)`` that returns the window's change rows."""

    read: Callable[[SparkSession, TimeRange, Mapping[str, Any]], DataFrame]
    settings: Mapping[str, Any] = field(default_factory=dict)

    def load(
        self, spark: SparkSession, window: TimeRange, home: str, staging: Staging
    ) -> DataFrame:
        df = self.read(spark, window, self.settings)
        require_columns(df, CHANGE_COLUMNS, "a job's source")
        return df


@dataclass(frozen=True)
class Backfill:
    """Read a time range, build a snapshot if ``snapshot_keys`` are given, run the steps, project and write."""

    source: Replay | CustomSource
    sink: Sink
    window: TimeRange = field(default_factory=TimeRange.until)
    snapshot_keys: Sequence[str] = ()
    steps: Sequence[Step] = ()
    output: str | None = None


def run_backfill(
    spark: SparkSession,
    job: Backfill,
    home: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Run a backfill, quarantining rejected rows under ``home``.

    A keyed target only upserts newer versions, so the job is safe to rerun and the target may be live.
    """
    with Staging(spark, home) as staging:
        source_df = job.source.load(spark, job.window, home, staging)
        df = (
            build_snapshot(source_df, job.snapshot_keys)
            if job.snapshot_keys
            else source_df
        )
        df = apply_steps(df, job.steps, tables, entry=source_df, staging=staging)
        SinkWriter(spark, job.sink, home)(
            project_output(df, job.output, keep_uid=not job.sink.keys)
        )


def get_failed_ranges(
    rules_df: DataFrame, reports_df: DataFrame
) -> dict[Rule, TimeRange]:
    """Return the event-time range covering all reported errors for each envelope flow that has any."""
    failures_df = with_failures(
        rules_df.filter("stream_kind = 'flow'"), reports_df
    ).filter("failed_from <= failed_to")
    bounds_df = failures_df.withColumns(
        {name: unix_micros(name) for name in ("failed_from", "failed_to")}
    )
    ranges = {
        Rule.from_row(row): TimeRange(
            from_micros(row.failed_from), from_micros(row.failed_to)
        )
        for row in collect_bounded(bounds_df, MAX_RULES, "rules")
    }
    return {
        rule: window
        for rule, window in ranges.items()
        if rule.reads_envelopes and rule.protocols
    }


def get_flow_error_range(reports_df: DataFrame, flow_id: int) -> TimeRange | None:
    """Return the event-time range covering a flow's errors in its stream's reports, or None if there are none."""
    errors_df = reports_df.filter(
        (col("protocol") == ERROR_REPORT) & (col("flow_id") == flow_id)
    )
    start, end = errors_df.agg(
        unix_micros(F.min("error_min_ts")), unix_micros(F.max("error_max_ts"))
    ).first()
    return None if start is None else TimeRange(from_micros(start), from_micros(end))


def replay_ranges(
    spark: SparkSession,
    archive_path: str,
    ranges: Mapping[Rule, TimeRange],
    output_dir: str,
    decimals: DecimalTypes | None = None,
) -> dict[int, DataFrame]:
    """Write each flow's time range as typed rows under ``output_dir/<flow_id>`` and return the tables by flow ID.

    Flows with the same source table share one archive scan.
    """

    def replay_table(table: str) -> dict[int, DataFrame]:
        rules = [rule for rule in ranges if rule.table == table]
        feed = EnvelopeFeed(table, decimals=(decimals or {}).get(table, {}))
        replay = Replay(
            archive_path,
            feed,
            sorted({protocol for rule in rules for protocol in rule.protocols}),
        )
        scan_range = TimeRange(
            min(ranges[rule].start for rule in rules),
            max(ranges[rule].end for rule in rules),
        )
        outputs = {}
        with Staging(spark, output_dir) as staging:
            decoded_df = staging.keep(replay.decode(spark, scan_range))
            for rule in rules:
                df = filter_by_event_time(
                    valid_rows_with_namespace(decoded_df, rule.protocols), ranges[rule]
                )
                outputs[rule.flow_id] = write_and_reload(
                    df, f"{output_dir}/{rule.flow_id}"
                )
        return outputs

    table_outputs = run_concurrently(
        spark,
        [partial(replay_table, table) for table in {rule.table for rule in ranges}],
    )
    return {flow_id: df for outputs in table_outputs for flow_id, df in outputs.items()}

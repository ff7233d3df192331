"""Statistics, error and offset reports emitted by a stream.

Reports contain the columns read by :mod:`tailrace.operators.monitoring`, plus metadata columns
that identify the batch and the flow.
"""

import json
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    from_json,
    inline,
    lit,
    xxhash64,
)

from tailrace.functions.columns import create_literal_df
from tailrace.model import ERROR_REPORT, EVENT_TIME_COL, OFFSET_REPORT, STATS_REPORT
from tailrace.operators.monitoring import STAGE_TIMES
from tailrace.operators.projection import union_sources
from tailrace.operators.scaling import collect_bounded
from tailrace.sources.topics import Offsets
from tailrace.storage.commits import Batch
from tailrace.storage.tables import AppendTable
from tailrace.streaming.runner import Stream

MAX_PARTITIONS = 100_000

REPORT_SCHEMA = (
    "report_id bigint, protocol string, ums_ts_ timestamp, stream_id bigint, "
    "source_namespace string, sink_namespace string, rdd_count bigint, "
    + "".join(f"{name} bigint, " for name in STAGE_TIMES)
    + "error_count bigint, error_min_ts timestamp, error_max_ts timestamp, error_info string, "
    "topic string, partition_offsets string"
)
_DETAILS_SCHEMA = "batch_id string, batch_day date, flow_id bigint, data_protocol string, min_ts timestamp, max_ts timestamp"
_OUTCOMES_SCHEMA = (
    "array<struct<flow_id: bigint, stream_id: bigint, sink_namespace: string, protocols: array<string>, "
    "required_fields: array<string>, rdd_generated_ts: bigint, transform_start_ts: bigint, "
    "sink_start_ts: bigint, done_ts: bigint, error: string>>"
)


def now_millis() -> int:
    return time.time_ns() // 1_000_000


@dataclass
class FlowOutcome:
    """The result of running one flow on one batch. Timestamps are epoch milliseconds."""

    flow_id: int | None
    stream_id: int
    sink_namespace: str
    protocols: Sequence[str]
    required_fields: Sequence[str]
    rdd_generated_ts: int
    transform_start_ts: int | None = None
    sink_start_ts: int | None = None
    done_ts: int | None = None
    error: str | None = None
    misconfigured: bool = False


def is_misconfiguration(error: Exception) -> bool:
    """Return whether the error is a non-retryable mismatch between a flow's configuration and its data."""
    if isinstance(error, AnalysisException):
        return error.getCondition() != "PATH_NOT_FOUND"
    return isinstance(error, ValueError)


def build_flow_reports(
    totals_df: DataFrame, outcomes: Sequence[FlowOutcome]
) -> DataFrame:
    """Build a statistics or error report for each row of ``totals_df`` and each flow that consumes its protocol.

    ``totals_df`` has the columns ``protocol, namespace, rdd_count, min_ts, max_ts`` and ``lacks`` (missing key fields).
    """
    outcomes_col = from_json(
        lit(json.dumps([asdict(outcome) for outcome in outcomes])), _OUTCOMES_SCHEMA
    )
    missing_fields_sql = (
        "nullif(array_join(array_intersect(required_fields, lacks), ', '), '')"
    )
    flow_totals_df = (
        totals_df.select("*", inline(outcomes_col))
        .filter("array_contains(protocols, protocol)")
        .selectExpr(
            "*",
            f"coalesce(error, 'messages lack the key fields ' || {missing_fields_sql}) AS error_info",
        )
    )
    return flow_totals_df.selectExpr(
        f"if(error_info IS NULL, '{STATS_REPORT}', '{ERROR_REPORT}') AS protocol",
        "protocol AS data_protocol",
        "namespace AS source_namespace",
        "unix_millis(max_ts) AS data_generated_ts",
        "rdd_generated_ts AS directive_process_start_ts",
        "rdd_generated_ts AS data_process_start_ts",
        "nvl2(error_info, rdd_count, NULL) AS error_count",
        "nvl2(error_info, min_ts, NULL) AS error_min_ts",
        "nvl2(error_info, max_ts, NULL) AS error_max_ts",
        "* EXCEPT (protocol, namespace, protocols, lacks, required_fields, error)",
    )


@dataclass(frozen=True)
class PartitionRead:
    """The offset range and message count that a batch consumed from one topic partition."""

    topic: str
    partition_no: int
    first_offset: int
    last_offset: int
    messages: int


def partitions_read(messages: DataFrame) -> list[PartitionRead]:
    """Return the offset range of each partition in a batch, or an empty list for a stream of typed rows."""
    if "msg_offset" not in messages.columns:
        return []
    ranges_df = messages.groupBy("topic", "partition_no").agg(
        F.min("msg_offset"), F.max("msg_offset"), count("*")
    )
    return [
        PartitionRead(*row)
        for row in collect_bounded(ranges_df, MAX_PARTITIONS, "topic partitions")
    ]


def _format_offsets(offsets: Mapping[str, int]) -> str:
    return ",".join(
        f"{partition}:{offsets[partition]}" for partition in sorted(offsets, key=int)
    )


class FeedbackTable:
    """A stream's report table. It is written last in each batch, so its commit also marks the batch as complete."""

    def __init__(
        self, spark: SparkSession, stream: Stream, start: Offsets | None = None
    ) -> None:
        self._spark = spark
        self._start = start or {}
        self._stream_id = stream.stream_id
        self._table = AppendTable(spark, f"{stream.home}/feedback")

    def read(self) -> DataFrame:
        return self._table.read(f"{REPORT_SCHEMA}, {_DETAILS_SCHEMA}")

    def is_done(self, batch: Batch) -> bool:
        return self._table.has(batch)

    def finish(
        self,
        batch: Batch,
        partition_reads: Sequence[PartitionRead],
        reports: Sequence[DataFrame] = (),
    ) -> None:
        """Write a batch's reports, plus one offset report per consumed topic.

        Each offset report has the batch's message count and lists every partition consumed so far,
        including idle ones, so a restart only needs the topic's latest report.
        """
        offsets = {
            topic: dict(committed)
            for topic, committed in self._table.notes()
            .get("offsets", self._start)
            .items()
        }
        counts: Counter = Counter()
        for read in partition_reads:
            topic_offsets = offsets.setdefault(read.topic, {})
            partition = str(read.partition_no)
            topic_offsets[partition] = max(
                read.last_offset + 1, topic_offsets.get(partition, read.first_offset)
            )
            counts[read.topic] += read.messages
        offset_reports_df = create_literal_df(
            self._spark,
            "protocol string, stream_id bigint, topic string, rdd_count bigint, partition_offsets string",
            [
                (
                    OFFSET_REPORT,
                    self._stream_id,
                    topic,
                    counts[topic],
                    _format_offsets(offsets[topic]),
                )
                for topic in counts
            ],
        )
        self._table.append(
            _add_batch_metadata([offset_reports_df, *reports], batch),
            batch,
            offsets=offsets,
        )

    def fail(self, batch: Batch, reports: Sequence[DataFrame]) -> None:
        """Write only the error reports, leaving the batch uncommitted so it can be retried."""
        errors_df = _add_batch_metadata(reports, batch).filter(
            col("protocol") == ERROR_REPORT
        )
        self._table.append(errors_df, None, **self._table.notes())


def _add_batch_metadata(reports: Sequence[DataFrame], batch: Batch) -> DataFrame:
    metadata_cols = {
        "report_id": xxhash64(lit(f"{batch.writer} {batch}"), "*"),
        EVENT_TIME_COL: current_timestamp(),
        "batch_id": lit(str(batch)),
        "batch_day": lit(batch.day).cast("date"),
    }
    return union_sources(reports, fill=True).withColumns(metadata_cols)

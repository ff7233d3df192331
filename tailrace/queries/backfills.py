"""Queries that archive topic messages, compact the archive, and backfill past time ranges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import TimeRange, utc_day
from tailrace.model import (
    ARRIVAL_TIME_COL,
    BODY_COL,
    CHANGE_COLUMNS,
    EVENT_TIME_COL,
    INCREMENT_PROTOCOL,
    INSERT,
    OP_COL,
    ORIGIN_COL,
    VERSION_COL,
    Origin,
)
from tailrace.operators.changes import filter_by_event_time
from tailrace.operators.messages import select_envelopes
from tailrace.operators.projection import union_sources
from tailrace.plans.backfill import (
    Backfill,
    CustomSource,
    Replay,
    get_failed_ranges,
    replay_ranges,
    get_flow_error_range,
    run_backfill,
)
from tailrace.plans.flow import Flow
from tailrace.plans.steps import Lookup, Query, Select
from tailrace.queries.lender import (
    ACCOUNT_COLUMNS,
    ACCOUNT_FIELDS,
    ACCOUNT_KEY,
    ACCOUNTS,
    CHANGE_FIELDS,
    DECIMALS,
    PAYMENTS,
    STORED_ACCOUNT_SCHEMA,
    STORED_FIELDS,
    read,
    stream,
)
from tailrace.session import run_concurrently, new_work_dir
from tailrace.sinks.base import Writer
from tailrace.sinks.tables import ParquetFolder, TableUpsert
from tailrace.sources.feeds import EnvelopeFeed, valid_rows_with_namespace
from tailrace.storage.archive import Archive, select_archivable_messages
from tailrace.storage.commits import Batch
from tailrace.streaming.feedback import FeedbackTable
from tailrace.streaming.flows import run_flows
from tailrace.streaming.relays import run_archiver
from tailrace.streaming.runner import Stream

PAYMENT_REPORT_STEP = """
    SELECT CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'day' ELSE 'total' END AS level,
           value_date, settled, count(*) AS payments, count(DISTINCT account_id) AS accounts, sum(amount) AS amount
    FROM increment
    GROUP BY ROLLUP (value_date, settled)
"""


def _read_timestamped_messages(
    spark: SparkSession, data_dir: str, globs: Sequence[str] = ("*",)
) -> DataFrame:
    return select_archivable_messages(
        read(spark, data_dir, "topic_messages"), globs
    ).filter(isnotnull("min_ts"))


def _write_archive(messages: DataFrame) -> Archive:
    archive = Archive(
        messages.sparkSession, new_work_dir(messages.sparkSession, "archive")
    )
    archive.append(messages)
    return archive


def _build_table_archive(spark: SparkSession, data_dir: str, table: str) -> str:
    return _write_archive(
        _read_timestamped_messages(spark, data_dir, [f"{table}.*"])
    ).root


def _backfill_account_store(
    spark: SparkSession, data_dir: str, source: Replay | CustomSource, window: TimeRange
) -> DataFrame:
    work_dir = new_work_dir(spark, "backfill")
    target = TableUpsert(f"{work_dir}/accounts", ACCOUNT_KEY)
    target.table(spark).merge(read(spark, data_dir, "account_store"))
    run_backfill(spark, Backfill(source, target, window), work_dir)
    return target.read(spark, STORED_ACCOUNT_SCHEMA)


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    window: TimeRange = TimeRange("2025-03-02 12:00", "2025-03-05 00:00"),
) -> DataFrame:
    """Replay incremental account changes in a time range from all shards of the latest archived table version."""
    feed = EnvelopeFeed(
        f"{ACCOUNTS}.*.*.*", f"{CHANGE_FIELDS}, ums_uid_ string, {ACCOUNT_FIELDS}"
    )
    decoded = Replay(
        _build_table_archive(spark, data_dir, ACCOUNTS), feed, [INCREMENT_PROTOCOL]
    ).decode(spark, window)
    return filter_by_event_time(valid_rows_with_namespace(decoded), window).selectExpr(
        "namespace", "* EXCEPT (namespace)"
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    window: TimeRange = TimeRange("2025-03-03 00:00", "2025-03-04 12:00"),
) -> DataFrame:
    """Aggregate the archive manifest by namespace, protocol and day, flagging the partitions a replay would need."""
    manifest = _write_archive(_read_timestamped_messages(spark, data_dir)).manifest()
    return manifest.groupBy("namespace", "protocol", "arrival_day").agg(
        F.sum("messages").alias("messages"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        window.overlaps(F.min("min_ts"), F.max("max_ts")).alias("needed"),
        count("*").alias("files"),
    )


def compact_archive(
    spark: SparkSession, data_dir: str, today: date = date(2025, 3, 8)
) -> DataFrame:
    """Compact an archive that is appended to twice a day, and return statistics for each partition."""
    messages = read(spark, data_dir, "topic_messages")
    is_morning = utc_day(col(ARRIVAL_TIME_COL) + lit(timedelta(hours=12))) == utc_day(
        ARRIVAL_TIME_COL
    )
    archive = _write_archive(select_archivable_messages(messages.filter(is_morning)))
    archive.append(select_archivable_messages(messages.filter(~is_morning)))
    archive.compact(today)

    archived_messages = archive.read().withColumn(
        "arrival_day", utc_day(ARRIVAL_TIME_COL)
    )
    partition_cols = ["namespace", "protocol", "arrival_day"]
    partition_stats = archived_messages.groupBy(*partition_cols).agg(
        (col("arrival_day") < today).alias("closed"),
        count("*").alias("messages"),
        F.sum(zeroifnull(octet_length(BODY_COL))).alias("body_bytes"),
        F.min(ARRIVAL_TIME_COL).alias("first_arrival"),
        F.max(ARRIVAL_TIME_COL).alias("last_arrival"),
    )
    return partition_stats.join(
        archive.manifest().groupBy(*partition_cols).agg(count("*").alias("files")),
        partition_cols,
    )


def backfill_snapshot_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts with a positive balance at the end of a time range from the archive to Parquet."""
    work_dir = new_work_dir(spark, "backfill")
    feed = EnvelopeFeed(
        f"{ACCOUNTS}.*.*.*",
        "account_id bigint, status string, balance decimal(18,4), ums_uid_ string",
    )
    job = Backfill(
        Replay(_build_table_archive(spark, data_dir, ACCOUNTS), feed),
        ParquetFolder(f"{work_dir}/accounts_in_credit"),
        window=TimeRange("2025-03-03 00:00", "2025-03-07 12:00"),
        snapshot_keys=ACCOUNT_KEY,
        steps=[Select("SELECT * FROM increment WHERE balance > 0")],
        output="account_id,status,balance",
    )
    run_backfill(spark, job, work_dir)
    return spark.read.parquet(job.sink.path)


def backfill_into_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental changes of table version 9 into a copy of the target without overwriting newer rows."""
    feed = EnvelopeFeed(f"{ACCOUNTS}.9.*.*", ACCOUNT_FIELDS)
    source = Replay(
        _build_table_archive(spark, data_dir, ACCOUNTS), feed, [INCREMENT_PROTOCOL]
    )
    return _backfill_account_store(
        spark, data_dir, source, TimeRange.until("2025-03-09")
    )


def backfill_sql_report(
    spark: SparkSession, data_dir: str, sql: str = PAYMENT_REPORT_STEP
) -> DataFrame:
    """Recompute the payment report, with daily subtotals and a grand total, from all archived changes."""
    work_dir = new_work_dir(spark, "backfill")
    fields = "payment_id bigint, account_id bigint, amount decimal(38,18), settled boolean, value_date date"
    job = Backfill(
        Replay(
            _build_table_archive(spark, data_dir, PAYMENTS),
            EnvelopeFeed(f"{PAYMENTS}.*.*.*", fields),
        ),
        ParquetFolder(f"{work_dir}/payment_report"),
        window=TimeRange(),
        snapshot_keys=["payment_id"],
        steps=[Query(sql)],
    )
    run_backfill(spark, job, work_dir)
    return spark.read.parquet(job.sink.path)


def read_extract(
    spark: SparkSession, window: TimeRange, settings: Mapping[str, Any]
) -> DataFrame:
    """Read extract rows last modified in the time range, for use as a custom backfill source.

    Rows are returned as inserts with version 0, so any logged change takes precedence.
    """
    inserts = read(spark, settings["data_dir"], "account_dump").selectExpr(
        *ACCOUNT_KEY,
        *ACCOUNT_COLUMNS,
        f"0L AS {VERSION_COL}",
        f"coalesce(update_ts, create_ts) AS {EVENT_TIME_COL}",
        f"'{INSERT}' AS {OP_COL}",
    )
    return filter_by_event_time(inserts, window)


def backfill_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing accounts from the extract into a copy of the target."""
    source = CustomSource(read_extract, {"data_dir": data_dir})
    return _backfill_account_store(
        spark, data_dir, source, TimeRange("2025-02-08", "2025-02-28")
    )


def replay_failed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from failures by replaying the time range covered by each flow's error reports."""
    archive = _write_archive(
        select_envelopes(_read_timestamped_messages(spark, data_dir))
    )
    failed_ranges = get_failed_ranges(
        read(spark, data_dir, "flow_rules"), read(spark, data_dir, "feedback_reports")
    )
    replayed_by_flow = replay_ranges(
        spark, archive.root, failed_ranges, new_work_dir(spark, "replayed"), DECIMALS
    )
    flow_dfs = [
        df.selectExpr(f"{flow_id}L AS flow_id", "namespace", *CHANGE_COLUMNS)
        for flow_id, df in replayed_by_flow.items()
    ]
    return union_sources(
        flow_dfs
        or [
            create_literal_df(
                spark, f"flow_id bigint, namespace string, {CHANGE_FIELDS}", []
            )
        ]
    )


@dataclass(frozen=True)
class _TargetWithOutage(TableUpsert):
    """An upsert sink that simulates an outage by failing one day's batch, to exercise recovery."""

    outage: date | None = None

    def open(self, spark: SparkSession) -> Writer:
        write = super().open(spark)

        def write_or_fail(df: DataFrame, batch: Batch | None) -> None:
            if batch and batch.day == self.outage:
                raise ConnectionError(f"{self.path} cannot be reached on {self.outage}")
            write(df, batch)

        return write_or_fail


def stream_outage_backfill(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    outage: date = date(2025, 3, 4),
) -> DataFrame:
    """Simulate a one-day sink outage, then backfill the failed range from an archive written alongside the flow."""
    home = home or new_work_dir(spark, "outage")
    fields = "account_id bigint, holder_id bigint, status string, balance decimal(18,4)"
    archive_path = f"{home}/archive"
    flow = Flow(
        1,
        EnvelopeFeed(f"{ACCOUNTS}.*.*.*", fields),
        _TargetWithOutage(f"{home}/accounts", ACCOUNT_KEY, outage=outage),
        steps=[Lookup("holders", ["holder_id"], ["city"], unique=True)],
        compact_first=True,
    )
    messages = stream(spark, data_dir, "topic_messages")
    tables = {"holders": read(spark, data_dir, "holders")}
    settings = Stream(f"{home}/flow")
    archiver_task = partial(
        run_archiver,
        messages,
        [f"{ACCOUNTS}.*"],
        archive_path,
        Stream(f"{home}/archiver"),
    )
    flow_task = partial(
        run_flows,
        messages,
        [flow],
        settings,
        tables,
        daily=True,
        continue_on_error=True,
    )
    run_concurrently(spark, [archiver_task, flow_task])

    if failed_range := get_flow_error_range(
        FeedbackTable(spark, settings).read(), flow.flow_id
    ):
        job = Backfill(
            Replay(archive_path, flow.feed), flow.sink, failed_range, steps=flow.steps
        )
        run_backfill(spark, job, f"{home}/repair", tables)
    accounts = flow.sink.read(
        spark, f"{fields}, city string, {STORED_FIELDS}, {ORIGIN_COL} int"
    )
    written_by = when(col(ORIGIN_COL) == Origin.JOB.value, "job").otherwise("stream")
    return accounts.withColumn("written_by", written_by).drop(ORIGIN_COL)

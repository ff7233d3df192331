"""Account change log queries: current and historical snapshots, balance movements, and target reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tailrace.functions.times import TimeRange, utc_day
from tailrace.model import (
    BEFORE_PREFIX,
    CHANGE_COLUMNS,
    EVENT_TIME_COL,
    OP_COL,
    POSITION_COL,
    UID_COL,
    VERSION_COL,
)
from tailrace.operators import changes
from tailrace.operators.lookups import lookup
from tailrace.operators.reconcile import ERROR_TYPES, audit_target
from tailrace.plans.checks import DataCheck, run_data_check
from tailrace.queries.lender import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    STORED_ACCOUNT_SCHEMA,
    read_change_log,
    read,
)
from tailrace.session import new_work_dir
from tailrace.sinks.base import SinkWriter
from tailrace.sinks.tables import TableUpsert
from tailrace.storage.folders import write_and_reload, write_files

_ACCOUNT_CHANGE = (*ACCOUNT_KEY, *ACCOUNT_COLUMNS, *CHANGE_COLUMNS)
_REVIEW_PERIOD = TimeRange("2025-03-02 00:00", "2025-03-06 12:00")


def _read_change_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the change log, pruning unused columns up front because compaction keeps whole rows."""
    return read_change_log(spark, data_dir).select(
        *ACCOUNT_KEY, *columns, *CHANGE_COLUMNS, POSITION_COL
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest change per account and branch, including deletes."""
    latest_changes = changes.compact_changes(
        read_change_log(spark, data_dir), ["account_id", "branch"]
    )
    return latest_changes.select(*_ACCOUNT_CHANGE, UID_COL)


def snapshot_time_range(
    spark: SparkSession, data_dir: str, window: TimeRange = _REVIEW_PERIOD
) -> DataFrame:
    """Build a snapshot of the account table from the changes in a time range."""
    return changes.build_snapshot(
        _read_change_log(spark, data_dir, *ACCOUNT_COLUMNS), ACCOUNT_KEY, window
    )


def latest_by_event_time(
    spark: SparkSession, data_dir: str, window: TimeRange = _REVIEW_PERIOD
) -> DataFrame:
    """Return each account's latest change in a time range, by event time rather than version."""
    return changes.get_latest_by_event_time(
        _read_change_log(spark, data_dir, *ACCOUNT_COLUMNS), ACCOUNT_KEY, window
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account's latest change against the target as insert, update or stale, without applying it."""
    latest_changes = changes.compact_changes(
        _read_change_log(spark, data_dir), ACCOUNT_KEY
    )
    classified = changes.classify_changes(
        latest_changes, read(spark, data_dir, "account_store"), ACCOUNT_KEY
    )
    return classified.select("account_id", VERSION_COL, OP_COL, "stored_id", "action")


def apply_changes_fixed_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full log into a copy of the target partitioned by branch. Rows never move between partitions."""
    work_dir = new_work_dir(spark, "apply_changes")
    target = TableUpsert(f"{work_dir}/accounts", ACCOUNT_KEY, partition_by=["branch"])
    target.table(spark).merge(read(spark, data_dir, "account_store"))
    SinkWriter(spark, target, work_dir)(
        _read_change_log(spark, data_dir, *ACCOUNT_COLUMNS)
    )
    return target.read(spark, STORED_ACCOUNT_SCHEMA)


def pair_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each update to its before-image, returning the old and new values in one row."""
    columns = [*ACCOUNT_KEY, *ACCOUNT_COLUMNS]
    paired = changes.pair_before_after(read_change_log(spark, data_dir), columns)
    return paired.select(
        *CHANGE_COLUMNS, UID_COL, *columns, *[BEFORE_PREFIX + name for name in columns]
    )


def current_state_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each non-deleted account, enriched with its holder's name and city."""
    change_log = _read_change_log(spark, data_dir, "holder_id", "status", "balance")
    snapshot = changes.build_snapshot(change_log, ACCOUNT_KEY).select(
        "account_id", VERSION_COL, "holder_id", "status", "balance"
    )
    holders = read(spark, data_dir, "holders")
    return lookup(
        snapshot,
        holders,
        ["holder_id"],
        ["name AS holder_name", "city"],
        probe=change_log,
        unique=True,
    )


def balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflows and outflows by day and city from each update's balance delta."""
    update_pairs = changes.deduplicate_updates(
        read_change_log(spark, data_dir), [EVENT_TIME_COL, "holder_id", "balance"]
    )
    movements = update_pairs.select(
        utc_day(f"after.{EVENT_TIME_COL}").alias("event_day"),
        "after.holder_id",
        expr("after.balance - before.balance AS movement"),
    ).filter("movement IS NOT NULL")
    # Pre-aggregate to limit join skew: even a high-volume holder contributes only one row per day.
    holder_totals = movements.groupBy("event_day", "holder_id").agg(
        expr("count(*) AS updates"),
        expr("sum(greatest(movement, 0)) AS inflow"),
        expr("sum(greatest(-movement, 0)) AS outflow"),
    )
    enriched = holder_totals.join(read(spark, data_dir, "holders"), "holder_id", "left")
    sum_exprs = [
        F.sum(name).cast("decimal(38,4)").alias(name) for name in ("inflow", "outflow")
    ]
    return enriched.groupBy("event_day", "city").agg(
        F.sum("updates").alias("updates"), *sum_exprs
    )


def verify_target_against_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target with the change log, write out the failing keys, and count findings per branch."""
    work_dir = new_work_dir(spark, "verify_target")
    change_log = _read_change_log(spark, data_dir, *ACCOUNT_COLUMNS)
    target = read(spark, data_dir, "account_store")
    audited = audit_target(change_log, target, ACCOUNT_KEY, ACCOUNT_COLUMNS)
    findings = write_and_reload(
        audited.select("account_id", "branch", "finding"), f"{work_dir}/findings"
    )
    write_files(
        findings.filter(col("finding").isin(*ERROR_TYPES)), f"{work_dir}/keys_at_fault"
    )
    return findings.groupBy("branch", "finding").agg(count("*").alias("accounts"))


def data_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source extract with the target for accounts that changed in a time range."""
    check = DataCheck(
        ACCOUNT_KEY, ACCOUNT_COLUMNS, TimeRange.half_open("2025-02-08", "2025-03-06")
    )
    source = read(spark, data_dir, "account_dump")
    sink = read(spark, data_dir, "account_store")
    differences, _ = run_data_check(
        source, sink, check, new_work_dir(spark, "data_check")
    )
    return differences

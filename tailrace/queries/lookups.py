"""Lookup queries that enrich account changes from each type of data store."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.functions.keys import KeyPart, build_storage_key
from tailrace.model import ARRIVAL_TIME_COL, UID_COL
from tailrace.operators import lookups
from tailrace.operators.documents import filter_nested
from tailrace.queries.lender import LIMITS_KEY, TIER_KEY, read

PROFILE_KEY = (
    KeyPart("holder_id", ["md5", ("sub", 4)]),
    "_",
    KeyPart("holder_id", ["reverse"]),
)


def _read_changes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read(spark, data_dir, "account_changes").select(
        UID_COL, "account_id", "holder_id", *columns
    )


def _join_cards(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    changes = _read_changes(spark, data_dir, "branch")
    cards = read(spark, data_dir, "holder_cards")
    return lookups.lookup(
        changes,
        cards,
        ["holder_id", "branch"],
        ["card_no", "bank", "credit_limit"],
        how,
    )


def lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join changes to cards on holder and branch, dropping unmatched changes."""
    return _join_cards(spark, data_dir, "inner")


def lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join changes to cards on holder and branch, keeping unmatched changes."""
    return _join_cards(spark, data_dir, "left")


def lookup_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with aggregates over its holder's cards."""
    aggregations = [
        "count(*) AS cards",
        "count(DISTINCT bank) AS banks",
        "sum(credit_limit) AS total_limit",
        "max(issued_on) AS last_issued",
    ]
    cards = read(spark, data_dir, "holder_cards")
    return lookups.lookup_aggregate(
        _read_changes(spark, data_dir), cards, ["holder_id"], aggregations
    )


def lookup_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its holder's most recently issued card."""
    return lookups.lookup_one(
        _read_changes(spark, data_dir),
        read(spark, data_dir, "holder_cards"),
        on=["holder_id"],
        select=["card_no", "bank", "issued_on"],
        prefer=["issued_on", "card_no", "bank"],
    )


def lookup_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its holder's profile from the wide-column store."""
    profile_fields = {
        "score": "credit_score int",
        "vip": "vip boolean",
        "segment": "segment string",
    }
    changes = (
        _read_changes(spark, data_dir)
        .withColumn("row_key", build_storage_key(PROFILE_KEY))
        .drop("holder_id")
    )
    return lookups.lookup_cells(
        changes,
        read(spark, data_dir, "profile_cells"),
        [KeyPart("row_key")],
        "cf",
        profile_fields,
    )


def lookup_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its holder's tier and branch-specific limits from the key-value store."""
    changes = _read_changes(spark, data_dir, "branch")
    cache_entries = read(spark, data_dir, "cache_entries")
    changes_with_tier = lookups.lookup_key_value(
        changes, cache_entries, TIER_KEY, "tier string"
    )
    limit_fields = {"daily": "daily_limit bigint", "mode": "limit_mode string"}
    return lookups.lookup_key_value(
        changes_with_tier, cache_entries, LIMITS_KEY, limit_fields, probe=changes
    ).drop("branch")


def lookup_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the changes with the ``account_dump`` row of each changed account."""
    accounts = read(spark, data_dir, "account_dump").select(
        "account_id", "branch", "status", "balance", "create_ts"
    )
    return lookups.lookup_union(
        read(spark, data_dir, "account_changes").drop(ARRIVAL_TIME_COL),
        accounts,
        ["account_id"],
    )


def lookup_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with the count and total amount of its holder's loans that have a late repayment."""
    late_loans = filter_nested(
        read(spark, data_dir, "loan_docs"),
        "repayments.state",
        lambda state: state == "late",
    )
    aggregations = ["count(*) AS late_loans", "sum(amount) AS late_amount"]
    return lookups.lookup_aggregate(
        _read_changes(spark, data_dir), late_loans, ["holder_id"], aggregations
    )

"""Schemas, keys and readers for the lender's tables and feeds, shared by all queries."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.functions.keys import KeyPart
from tailrace.model import ARRIVAL_TIME_COL, MESSAGE_SCHEMA
from tailrace.operators.changes import compact_changes, with_log_position
from tailrace.operators.messages import tag_messages
from tailrace.sources.tables import stream_files
from tailrace.streaming.feedback import REPORT_SCHEMA

ACCOUNTS = "mysql.east.bank.account"
QUOTAS = "mysql.east.bank.quota"
PAYMENTS = "oracle.west.pay.payment"
LOANS = "kafka.hub.lending.loan"
VISITORS = "kafka.hub.signups.visitor"

ACCOUNT_KEY = ["account_id"]
ACCOUNT_COLUMNS = ["holder_id", "branch", "status", "balance", "note"]
ACCOUNT_FIELDS = "account_id bigint, holder_id bigint, branch string, status string, balance decimal(18,4), note string"
CHANGE_FIELDS = "ums_id_ bigint, ums_ts_ timestamp, ums_op_ string"
STORED_FIELDS = "ums_id_ bigint, ums_ts_ timestamp, ums_active_ int"
STORED_ACCOUNT_SCHEMA = f"{ACCOUNT_FIELDS}, {STORED_FIELDS}"
PAYMENT_FIELDS = (
    "payment_id bigint, account_id bigint, amount decimal(38,18), fee double, rate float, tries int, "
    "settled boolean, value_date date, paid_at timestamp, receipt binary, memo string"
)
MESSAGE_ID_FIELDS = "topic string, partition_no bigint, msg_offset bigint"
DECIMALS = {ACCOUNTS: {"balance": "decimal(18,4)"}}

# Key templates for the key-value store.
TIER_KEY = ("tier:", KeyPart("holder_id"))
LIMITS_KEY = ("limits:", KeyPart("holder_id"), ":", KeyPart("branch"))

SCHEMAS = {
    "account_changes": f"{CHANGE_FIELDS}, ums_uid_ string, {ACCOUNT_FIELDS}, arrived_at timestamp",
    "account_store": STORED_ACCOUNT_SCHEMA,
    "account_dump": f"{ACCOUNT_FIELDS}, create_ts timestamp, update_ts timestamp",
    "risk_reviews": (
        f"{CHANGE_FIELDS}, ums_uid_ string, feed string, account_id bigint, verdict string, score int, "
        "arrived_at timestamp"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "holders": "holder_id bigint, name string, phone string, address string, city string, age int",
    "holder_cards": (
        "holder_id bigint, branch string, card_no string, bank string, credit_limit decimal(12,2), issued_on date"
    ),
    "profile_cells": "row_key string, family string, qualifier string, cell_ts timestamp, cell_value string",
    "cache_entries": "cache_key string, cache_value string",
    "loan_docs": (
        "doc_id string, holder_id bigint, product string, channel string, amount double, rate double, "
        "term_months int, insured boolean, opened_at timestamp, "
        "borrower struct<age: int, address: struct<city: string, zone: string>>, tags array<string>, "
        "repayments array<struct<seq: int, amount: double, state: string, "
        "fees: array<struct<kind: string, amount: double>>>>, summary string"
    ),
    "flow_rules": (
        "flow_id bigint, stream_id bigint, stream_kind string, source_namespace string, sink_namespace string, "
        "consumed_protocol string, mutation_type string, table_keys string"
    ),
    "feedback_reports": REPORT_SCHEMA,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream. File order is not guaranteed."""
    return stream_files(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table])


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account changes and add their log position."""
    return with_log_position(read(spark, data_dir, "account_changes")).drop(
        ARRIVAL_TIME_COL
    )


def read_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each account, without the ``ums_uid_`` column."""
    return compact_changes(
        read_change_log(spark, data_dir).drop("ums_uid_"), ACCOUNT_KEY
    )


def read_tagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages and tag each with its protocol and namespace."""
    return tag_messages(read(spark, data_dir, "topic_messages"))

"""Ingestion queries for the shared topics: message profiling, decoding and quarantine of invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from tailrace.functions.namespaces import is_complete
from tailrace.functions.schemas import as_struct
from tailrace.model import (
    DATA_PROTOCOLS,
    EVENT_TIME_COL,
    INCREMENT_PROTOCOL,
    KEY,
    MESSAGE_ID_COLUMNS,
    POSITION_COL,
)
from tailrace.operators import envelopes, json_inference, messages
from tailrace.operators.plain_json import (
    Delimited,
    JsonSchema,
    Leaf,
    ObjectArray,
    OpCode,
    ValueArray,
    with_event_time,
)
from tailrace.queries.lender import (
    CHANGE_FIELDS,
    DECIMALS,
    LOANS,
    PAYMENT_FIELDS,
    PAYMENTS,
    read_tagged_messages,
)
from tailrace.session import new_work_dir
from tailrace.sources.feeds import JsonFeed, accepted, rejected
from tailrace.storage.folders import write_and_reload, write_files

TUPLE_ID = (*MESSAGE_ID_COLUMNS, "tuple_no")

LOAN_SUMMARY = JsonSchema(
    [
        Leaf("loan.id", "loan_id bigint"),
        Leaf("loan.amount", "amount decimal(18,2)"),
        Leaf("loan.insured", "insured boolean"),
        Leaf("loan.borrower.id", "borrower_id bigint"),
        Leaf("loan.borrower.city", "city string"),
        Delimited("route", "|", "channel string, branch string, tier string"),
    ]
)
LOAN_TAGS = JsonSchema(
    [Leaf("loan.id", "loan_id bigint")], ValueArray("tags", "tag string")
)
LOAN_INSTALMENTS = JsonSchema(
    [
        Leaf("seq", "ums_id_ bigint"),
        Leaf("time", "ums_ts_ timestamp"),
        OpCode("action", {"open": "i", "amend": "u", "close": "d"}),
        Leaf("loan.id", "loan_id bigint"),
        Leaf("loan.borrower.city", "city string"),
    ],
    ObjectArray(
        "plan",
        [
            Leaf("no", "plan_no int"),
            Leaf("due", "due date"),
            Leaf("money.principal", "principal decimal(18,2)"),
            Delimited("slot", ":", "slot_period string, slot_desk string"),
        ],
    ),
)


def _read_data_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.select_envelopes(
        messages.select_protocols(read_tagged_messages(spark, data_dir), DATA_PROTOCOLS)
    )


def _read_json_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.select_plain_json(
        messages.select_protocols(
            read_tagged_messages(spark, data_dir), [INCREMENT_PROTOCOL]
        )
    )


def _read_payment_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = messages.select_table(_read_data_envelopes(spark, data_dir), PAYMENTS)
    return envelopes.explode_tuples(envelopes.parse_envelopes(payments))


def _decode_loans(spark: SparkSession, data_dir: str, schema: JsonSchema) -> DataFrame:
    return JsonFeed(LOANS, schema).decode(
        read_tagged_messages(spark, data_dir), [INCREMENT_PROTOCOL]
    )


def tag_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each message with its protocol, namespace and category (data, control or other)."""
    category = messages.message_category(col("protocol")).alias("category")
    return read_tagged_messages(spark, data_dir).select(
        *MESSAGE_ID_COLUMNS, "protocol", "namespace", "logical_table", category
    )


def decode_envelope_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the envelopes of all tables into named string cells, without a predefined schema."""
    tuples = envelopes.explode_tuples(
        envelopes.parse_envelopes(_read_data_envelopes(spark, data_dir))
    )
    return envelopes.explode_cells(tuples).select(
        *TUPLE_ID,
        "field_no",
        "logical_table",
        "field_name",
        "field_type",
        "cell",
        "present",
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payments to their schema, writing rows with any invalid cell to a rejects table with their raw cells."""
    work_dir = new_work_dir(spark, "cast_strict")
    schema = as_struct(f"{CHANGE_FIELDS}, {PAYMENT_FIELDS}")
    tuples = _read_payment_tuples(spark, data_dir)
    raw_col = when(isnotnull("reason"), struct(KEY, "field_names", "cells")).alias(
        "raw"
    )
    typed_df = write_and_reload(
        envelopes.cast_strict(
            tuples, schema, [*TUPLE_ID, "reason", "bad_field", raw_col]
        ),
        f"{work_dir}/typed",
    )
    write_files(
        typed_df.filter("reason IS NOT NULL").select(
            *TUPLE_ID, "reason", "bad_field", "raw.*"
        ),
        f"{work_dir}/rejects",
    )
    return typed_df.select(
        *TUPLE_ID, isnull("reason").alias("accepted"), "bad_field", *schema.names
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast payments to their schema, keeping every row. Null markers and unparseable cells become null."""
    schema = as_struct(f"{CHANGE_FIELDS}, {PAYMENT_FIELDS}")
    return envelopes.cast_lenient(
        _read_payment_tuples(spark, data_dir), schema, TUPLE_ID
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message and tuple rejected during ingestion, so that nothing is dropped silently."""
    rejects = envelopes.find_rejected_records(
        read_tagged_messages(spark, data_dir), DECIMALS
    )
    return write_and_reload(rejects, new_work_dir(spark, "quarantine")).select(
        *TUPLE_ID, "logical_table", "reason"
    )


def discover_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct schemas per protocol and namespace to show schema drift within and between versions."""
    return envelopes.discover_schemas(
        _read_data_envelopes(spark, data_dir).filter(is_complete(col("namespace")))
    )


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field paths and types for the plain JSON sources, with a message count for each path and type."""
    return json_inference.infer_json_fields(_read_json_increments(spark, data_dir))


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loan messages into typed columns, split the route field and quarantine rejected records."""
    work_dir = new_work_dir(spark, "flatten_json")
    decoded_df = write_and_reload(
        _decode_loans(spark, data_dir, LOAN_SUMMARY), f"{work_dir}/decoded"
    )
    write_files(rejected(decoded_df), f"{work_dir}/quarantine")
    return _flatten_log_position(accepted(decoded_df)).drop("row_no")


def explode_json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each loan message into one row per tag."""
    tags = _flatten_log_position(accepted(_decode_loans(spark, data_dir, LOAN_TAGS)))
    return tags.withColumnRenamed("row_no", "tag_no")


def explode_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each loan message into one change row per instalment, mapping source action codes to CDC operations."""
    instalments = _flatten_log_position(
        accepted(_decode_loans(spark, data_dir, LOAN_INSTALMENTS))
    )
    return instalments.withColumnRenamed("row_no", "element_no")


def _flatten_log_position(df: DataFrame) -> DataFrame:
    return df.select(
        *[f"{POSITION_COL}.{name}" for name in (*MESSAGE_ID_COLUMNS, "row_no")], "*"
    ).drop(POSITION_COL)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse plain JSON event times in dash-separated, slash-separated, compact or epoch format into timestamps."""
    return with_event_time(_read_json_increments(spark, data_dir), "time").select(
        *MESSAGE_ID_COLUMNS, "raw_time", EVENT_TIME_COL
    )

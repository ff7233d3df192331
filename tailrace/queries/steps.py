"""Example queries that apply each type of flow step to the account changes."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tailrace.functions.keys import (
    KeyPart,
    KeyPattern,
    build_document_id,
    build_storage_key,
)
from tailrace.functions.registry import PythonFunction, SqlFunction
from tailrace.model import (
    ARRIVAL_TIME_COL,
    CHANGE_COLUMNS,
    INSERT,
    OP_COL,
    UID_COL,
    UPDATE,
    VERSION_COL,
)
from tailrace.operators import projection
from tailrace.operators.changes import has_op
from tailrace.operators.lookups import lookup
from tailrace.operators.ordering import build_skew_chunk_column, with_lag_lead
from tailrace.operators.scaling import first_per_key
from tailrace.operators.validity import Validity
from tailrace.plans.steps import (
    Custom,
    KeyValueLookup,
    Lookup,
    Select,
    Step,
    Union,
    apply_steps,
)
from tailrace.queries.lender import ACCOUNT_KEY, TIER_KEY, read
from tailrace.queries.user_functions import mask_text, show_text

BOOKING_SIDE_STEP = """
    SELECT account_id, status, balance, CASE WHEN balance < 0 THEN 'debit' ELSE 'credit' END AS side
    FROM account
    WHERE status IN ('open', 'overdue') AND balance IS NOT NULL
"""
WARNING_SIGNS_STEP = Union(
    [
        "SELECT account_id, status AS flag FROM increment WHERE status = 'frozen'",
        "SELECT account_id, status AS flag FROM increment WHERE balance < 0",
    ],
    others={
        "reviews": "SELECT account_id, verdict AS flag FROM reviews WHERE verdict = 'block'"
    },
    distinct=True,
)
SALTED_ACCOUNT_KEY = (
    KeyPart("account_id", ["md5", ("sub", 4)]),
    "_",
    KeyPart("account_id", ["reverse"]),
    "_",
    KeyPart("branch", [("sub", -3)]),
    "_",
    KeyPart(VERSION_COL, [("mod", 97), "abs"]),
)


def add_age_band(rows: DataFrame, settings: Mapping[str, Any]) -> DataFrame:
    """Custom step that adds ``age_band``, the age rounded down to a multiple of ``settings["years"]``."""
    return rows.withColumn("age_band", col("age") - pmod("age", lit(settings["years"])))


def flag_balance_jumps(changes: DataFrame, settings: Mapping[str, Any]) -> DataFrame:
    """Custom step that returns changes whose absolute balance delta is at least ``settings["threshold"]``."""
    projected_df = changes.select(
        UID_COL, "account_id", VERSION_COL, "balance", OP_COL, ARRIVAL_TIME_COL
    )
    deduplicated_df = first_per_key(projected_df, [UID_COL], [ARRIVAL_TIME_COL])
    balances_df = (
        deduplicated_df.filter(has_op(INSERT, UPDATE))
        .dropna(subset=["account_id", "balance"])
        .drop(OP_COL, ARRIVAL_TIME_COL)
    )
    skew_chunk = build_skew_chunk_column(changes, ACCOUNT_KEY, VERSION_COL)
    lagged_df = with_lag_lead(
        balances_df,
        "balance",
        {"previous_balance": -1},
        [VERSION_COL, UID_COL],
        skew_chunk,
        ACCOUNT_KEY,
    )
    deltas_df = lagged_df.withColumn("jump", expr("balance - previous_balance"))
    return deltas_df.filter(F.abs("jump") >= settings["threshold"])


PRIORITY_CUSTOMER_STEPS = (
    Select(
        "SELECT account_id, holder_id FROM account WHERE ums_op_ NOT IN ('b', 'B')",
        "account",
    ),
    Lookup("holders", ["holder_id"], ["city", "age"], how="inner", unique=True),
    KeyValueLookup("cache_entries", TIER_KEY, "tier string"),
    Custom(add_age_band, {"years": 10}),
    Select(
        "SELECT * EXCEPT (age) FROM account WHERE tier = 'gold' OR age_band >= 60",
        "account",
    ),
)


def sql_step_projection(
    spark: SparkSession,
    data_dir: str,
    sql: str = BOOKING_SIDE_STEP,
    output: str = "account_id:acct,balance:amount,side",
) -> DataFrame:
    """Run a SQL step that references no system columns, then select and rename its output fields."""
    selected_df = projection.sql_step(
        read(spark, data_dir, "account_changes"), sql, "account"
    )
    return projection.project_output(selected_df, output)


def chained_flow_steps(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[Step] = PRIORITY_CUSTOMER_STEPS,
    preview_rows: int = 0,
) -> DataFrame:
    """Find changes for gold-tier and senior holders using a chain of SQL, lookup and custom steps."""
    lookup_tables = {
        name: read(spark, data_dir, name) for name in ("holders", "cache_entries")
    }
    result_df = apply_steps(
        read(spark, data_dir, "account_changes"), steps, lookup_tables, preview_rows
    )
    return result_df.select(
        *CHANGE_COLUMNS, *result_df.drop(*CHANGE_COLUMNS, UID_COL).columns
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate risk flags from frozen accounts, overdrafts and blocking reviews."""
    changes = read(spark, data_dir, "account_changes")
    reviews = read(spark, data_dir, "risk_reviews")
    flagged_df = apply_steps(changes, [WARNING_SIGNS_STEP], {"reviews": reviews})
    return flagged_df.select(*CHANGE_COLUMNS, "account_id", "flag")


def assign_row_keys(
    spark: SparkSession, data_dir: str, pattern: KeyPattern = SALTED_ACCOUNT_KEY
) -> DataFrame:
    """Assign each change a salted row key and one of 16 buckets to avoid write hotspots."""
    bucket = KeyPart("account_id", ["hash", ("mod", 16), "abs"]).text().cast("int")
    return read(spark, data_dir, "account_changes").select(
        UID_COL,
        "account_id",
        build_storage_key(pattern).alias("row_key"),
        bucket.alias("bucket"),
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each change two document IDs: one derived from its account and branch, and one random."""
    return read(spark, data_dir, "account_changes").select(
        UID_COL,
        "account_id",
        "branch",
        build_document_id(["account_id", "branch"]).alias("doc_id"),
        build_document_id([]).alias("random_id"),
    )


def check_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each enriched change passes the ``all`` and ``any`` completeness rules."""
    columns_to_validate = ["status", "phone", "city"]
    changes = read(spark, data_dir, "account_changes").select(
        UID_COL, "account_id", "status", "holder_id"
    )
    enriched_df = lookup(
        changes,
        read(spark, data_dir, "holders"),
        ["holder_id"],
        ["phone", "city"],
        unique=True,
    )
    validity_flags = {
        f"valid_{rule}": Validity(columns_to_validate, rule).holds()
        for rule in ("all", "any")
    }
    return enriched_df.drop("holder_id").withColumns(validity_flags)


def udf_sql_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask notes and convert balances to cents with UDFs. The second ``mask_text`` overrides the first."""
    PythonFunction("mask_text", show_text, "string", vectorized=True).register(spark)
    PythonFunction("mask_text", mask_text, "string", vectorized=True).register(spark)
    SqlFunction(
        "to_cents", "amount decimal(18,4)", "bigint", "bigint(round(amount * 100))"
    ).register(spark)
    sql = "SELECT ums_uid_, account_id, mask_text(note, 4) AS masked_note, to_cents(balance) AS cents FROM account"
    return projection.sql_step(
        read(spark, data_dir, "account_changes"), sql, "account"
    ).drop(*CHANGE_COLUMNS)


def custom_transform_step(
    spark: SparkSession,
    data_dir: str,
    step: Custom = Custom(flag_balance_jumps, {"threshold": 10_000}),
) -> DataFrame:
    """Run a user-defined transform with its settings. The default flags large balance changes."""
    return apply_steps(read(spark, data_dir, "account_changes"), [step])

"""Queries, searches and updates over the nested loan documents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    try_divide,
    try_mod,
    year,
)

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import utc, utc_day
from tailrace.operators import documents, search
from tailrace.operators.documents import is_not_true, number
from tailrace.operators.ordering import top_rows, with_lag_lead
from tailrace.queries.lender import read
from tailrace.session import new_work_dir
from tailrace.sinks.tables import (
    create_table,
    create_view,
    insert_into,
    write_updated,
    write_excluding_matches,
)
from tailrace.storage.folders import read_files

CITY = "borrower.address.city"
ZONE = "borrower.address.zone"
_REPAYMENT_COUNT = "array_size(repayments) AS repayment_count"
_VOLUME = ("count(*) AS docs", "count(rate) AS priced", "sum(amount) AS total_amount")


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "loan_docs")


def filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-sized secured loans, insured loans with a null city, and two loans selected by ID.

    The secured-loan filter excludes the web channel and rates above 12; null channels and rates pass.
    """
    secured_filter = (
        col("product").isin("auto", "home")
        & col("amount").between(5000, 20000)
        & is_not_true(col("channel") == "web")
        & is_not_true(col("rate") > 12)
    )
    predicate = (
        secured_filter
        | (isnull(CITY) & col("insured"))
        | col("doc_id").isin("L00-000017", "L00-000042")
    )
    fields = ["doc_id", "product", "channel", "amount", "rate", CITY]
    return documents.filter_documents(_read_loans(spark, data_dir), predicate, fields)


def filter_nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with at least one late repayment above 300, with the count of matching repayments."""

    def is_large_and_late(repayment: Column) -> Column:
        return (repayment["state"] == "late") & (repayment["amount"] > 300)

    # Reference only these two nested fields so the scan can prune the other repayment fields.
    loans_df = _read_loans(spark, data_dir).withColumn(
        "due", arrays_zip("repayments.state", "repayments.amount")
    )
    matched_df = documents.filter_nested(
        loans_df, "due", is_large_and_late, count_as="matches"
    )
    return matched_df.select("doc_id", "holder_id", "product", "matches")


def match_text(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (
        "collateral",
        "café",
        "late payment",
        "refinanc%",
        "l_an",
    ),
) -> DataFrame:
    """Return the loans whose summary matches each term, phrase or wildcard pattern."""
    return search.match_text(_read_loans(spark, data_dir), "summary", patterns).select(
        "pattern", "doc_id"
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("overdue", "collateral", "guarantor"),
    count: int = 20,
) -> DataFrame:
    """Search loan summaries by keyword and return the most relevant loans with highlighted excerpts."""
    return search.search_documents(
        _read_loans(spark, data_dir), "doc_id", "summary", terms, count
    )


def lateral_view_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each loan's repayments and their fees into flat rows, keeping parent rows with no children."""
    exploded_df = documents.lateral_view(
        _read_loans(spark, data_dir),
        {"repayment": "repayments", "fee": "repayment.fees"},
    )
    field_paths = (
        "repayment.seq",
        "repayment.amount",
        "repayment.state",
        "fee.kind",
        "fee.amount",
    )
    flattened_cols = [col(path).alias(path.replace(".", "_")) for path in field_paths]
    return exploded_df.select(
        "doc_id", "repayment_no", "fee_no", "product", *flattened_cols
    )


def compute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived columns for each loan. A null operand or division by a zero term yields null."""
    amount = number("amount")
    term = number("term_months")
    return _read_loans(spark, data_dir).select(
        "doc_id",
        CITY,
        try_divide(amount, term).alias("monthly"),
        (amount * number("rate") / 100).alias("interest"),
        try_mod(amount, term).alias("odd_amount"),
        (number("borrower.age") + term / 12).alias("age_at_end"),
        (-amount * (1 - number("insured"))).alias("exposure"),
    )


def aggregate_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all insured loans into a single summary row."""
    measures = [
        *_VOLUME,
        "avg(rate) AS avg_rate",
        "min(borrower.age) AS min_age",
        "max(opened_at) AS last_opened",
    ]
    return documents.aggregate_documents(
        _read_loans(spark, data_dir).filter("insured"), measures
    )


def aggregate_groups_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by product and city.

    Keep groups of three or more loans where at least one has a null rate or an amount above 20,000.
    """
    return documents.aggregate_documents(
        _read_loans(spark, data_dir),
        [*_VOLUME, "max(amount) AS max_amount", "avg(rate) AS avg_rate"],
        by=["product", f"{CITY} AS city"],
        having="docs >= 3 AND (priced < docs OR max_amount > 20000)",
    )


def distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product, channel, city and zone."""
    return documents.select_distinct(
        _read_loans(spark, data_dir), ["product", "channel", CITY, ZONE]
    )


def count_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and approximate distinct holder count per product."""
    measures = [
        "count(*) AS docs",
        documents.estimate_distinct("holder_id").alias("approx_holders"),
    ]
    return documents.aggregate_documents(
        _read_loans(spark, data_dir), measures, by=["product"]
    )


def row_offset_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's new-loan count with the previous row, the next row and seven rows earlier.

    Days with fewer than two loans are excluded first. A metric is NaN if its offset row does not exist.
    """
    daily_counts_df = documents.aggregate_documents(
        _read_loans(spark, data_dir).filter("opened_at IS NOT NULL"),
        ["count(*) AS docs"],
        by=[utc_day("opened_at").alias("opened_day")],
        having="docs >= 2",
    )
    offsets = {"previous": -1, "next": 1, "week_ago": -7}
    growth_exprs = {
        "diff_prev": "docs - previous",
        "diff_next": "next - docs",
        "ratio_week": "docs / week_ago",
    }
    return with_lag_lead(
        daily_counts_df, "docs", offsets, ["opened_day"], chunk=year("opened_day")
    ).selectExpr(
        "opened_day",
        "docs",
        *[
            f"nvl(double({expr}), double('NaN')) AS {name}"
            for name, expr in growth_exprs.items()
        ],
    )


def top_documents(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the top ``count`` loans by amount, breaking ties by shortest term, then document ID."""
    sort_order = [
        desc_nulls_last("amount"),
        asc_nulls_last("term_months"),
        asc("doc_id"),
    ]
    loans_df = _read_loans(spark, data_dir).select(
        "doc_id", "amount", "term_months", "product"
    )
    return top_rows(loans_df, sort_order, count).select(
        "doc_id", "rank", "amount", "term_months", "product"
    )


def save_query_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list as a catalog table from two queries and a literal row, and read it through a view."""
    table_name = f"watched_loans_{uuid.uuid4().hex[:12]}"
    loans_df = _read_loans(spark, data_dir).select("doc_id", "product", "amount", CITY)
    create_table(
        loans_df.filter("amount >= 20000"),
        table_name,
        new_work_dir(spark, "watched_loans"),
    )
    insert_into(loans_df.filter("product = 'home'"), table_name)
    insert_into(
        create_literal_df(
            spark, loans_df.schema.toDDL(), [("manual-1", "home", 1000.0, "Velmora")]
        ),
        table_name,
    )
    return create_view(
        spark,
        f"{table_name}_located",
        f"SELECT * FROM {table_name} WHERE city IS NOT NULL",
    )


def update_documents_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rate and zone of auto loans with a non-web or null channel, in a copy of the documents."""
    loans_df = _read_loans(spark, data_dir)
    path = new_work_dir(spark, "updated_loans")
    is_non_web_auto_loan = (col("product") == "auto") & is_not_true(
        col("channel") == "web"
    )
    write_updated(loans_df, is_non_web_auto_loan, {"rate": 4.5, ZONE: "z"}, path)
    return read_files(spark, loans_df.schema, path).selectExpr(
        "doc_id",
        "product",
        "channel",
        "rate",
        "borrower.age",
        CITY,
        ZONE,
        _REPAYMENT_COUNT,
    )


def delete_documents_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete loans below 8,000 opened before 2025-01-15 from a copy of the documents."""
    loans_df = _read_loans(spark, data_dir)
    path = new_work_dir(spark, "remaining_loans")
    write_excluding_matches(
        loans_df, (col("opened_at") < utc("2025-01-15")) & (col("amount") < 8000), path
    )
    remaining_df = read_files(spark, loans_df.schema, path)
    return remaining_df.selectExpr(
        "doc_id", "opened_at", "amount", "product", _REPAYMENT_COUNT
    )

"""Streaming queries that write changes to tables and topics.

Each query processes all available data and then stops. Pass the ``home`` directory of an earlier run
to resume from its checkpoint; otherwise the query starts in a new directory on shared storage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, size

from tailrace.functions.columns import create_literal_df
from tailrace.functions.schemas import as_struct
from tailrace.functions.times import utc
from tailrace.model import (
    ACTIVE_COL,
    ARRIVAL_TIME_COL,
    ERROR_REPORT,
    EVENT_TIME_COL,
    KEY,
    UID_COL,
    VERSION_COL,
)
from tailrace.operators import envelopes
from tailrace.operators.changes import with_active_flag
from tailrace.operators.plain_json import JsonSchema, Leaf, ObjectArray, OpCode
from tailrace.operators.projection import union_sources
from tailrace.plans.flow import Flow
from tailrace.plans.rules import flows_from_rules, read_rules
from tailrace.plans.steps import Lookup, Select
from tailrace.queries.ingestion import LOAN_INSTALMENTS
from tailrace.queries.lender import (
    ACCOUNT_COLUMNS,
    ACCOUNT_FIELDS,
    ACCOUNT_KEY,
    ACCOUNTS,
    CHANGE_FIELDS,
    DECIMALS,
    LOANS,
    MESSAGE_ID_FIELDS,
    STORED_FIELDS,
    VISITORS,
    read,
    stream,
)
from tailrace.session import run_concurrently, new_work_dir
from tailrace.sinks.encoding import ROWS_PER_ENVELOPE, key_stem
from tailrace.sinks.tables import SplitTableUpsert, TableAppend, TableUpsert
from tailrace.sinks.topics import RECORD_SCHEMA, FileTopics, Publish
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed, RowFeed
from tailrace.sources.tables import stream_files
from tailrace.storage.commits import INITIAL_LOAD
from tailrace.streaming.feedback import FeedbackTable
from tailrace.streaming.flows import run_flows
from tailrace.streaming.runner import Stream

VISITOR = JsonSchema(
    [
        Leaf("id", "id bigint"),
        Leaf("name", "name string"),
        Leaf("phone", "phone string"),
        Leaf("time", "ums_ts_ timestamp"),
    ]
)
JSON_SOURCES = {
    VISITORS: JsonSchema([Leaf("id", "id bigint"), Leaf("time", "ums_ts_ timestamp")]),
    LOANS: JsonSchema(
        [
            Leaf("seq", "ums_id_ bigint"),
            Leaf("time", "ums_ts_ timestamp"),
            OpCode("action", {"open": "i", "amend": "u", "close": "d"}),
            Leaf("loan.id", "loan_id bigint"),
        ],
        ObjectArray("plan", [Leaf("no", "plan_no bigint")]),
    ),
}
KNOWN_VISITORS_STEP = """
    SELECT ums_position_.topic, ums_position_.partition_no, ums_position_.msg_offset, id, name, phone, card_no, bank
    FROM visitor
    WHERE id IS NOT NULL
"""
ORIGINAL_STEPS = (
    Select("SELECT account_id, holder_id, balance, 1 AS step_version FROM increment"),
)
EDITED_STEPS = (
    Select("SELECT account_id, holder_id, balance, 2 AS step_version FROM increment"),
    Lookup("holders", ["holder_id"], ["city"], unique=True),
)


def stream_flow_upsert(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the main job: enrich changes from the shared topics with holder names and upsert into the account table."""
    home = home or new_work_dir(spark, "account_flow")
    sink = TableUpsert(f"{home}/accounts", ACCOUNT_KEY)
    sink.table(spark).merge(read(spark, data_dir, "account_store"), INITIAL_LOAD)
    flow = Flow(
        1,
        EnvelopeFeed(ACCOUNTS, ACCOUNT_FIELDS),
        sink,
        steps=[Lookup("holders", ["holder_id"], ["name AS holder_name"], unique=True)],
        compact_first=True,
    )
    lookup_tables = {"holders": read(spark, data_dir, "holders")}
    run_flows(
        stream(spark, data_dir, "topic_messages"), [flow], Stream(home), lookup_tables
    )
    return sink.read(spark, f"{ACCOUNT_FIELDS}, holder_name string, {STORED_FIELDS}")


def stream_json_flow_append(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Enrich each sign-up with the visitor's cards and write it to an append-only table."""
    home = home or new_work_dir(spark, "visitor_flow")
    sink = TableAppend(f"{home}/visitors")
    steps = [
        Lookup("cards", {"holder_id": "id"}, ["card_no", "bank"]),
        Select(KNOWN_VISITORS_STEP, "visitor"),
    ]
    flow = Flow(1, JsonFeed(VISITORS, VISITOR), sink, steps)
    lookup_tables = {"cards": read(spark, data_dir, "holder_cards")}
    run_flows(
        stream(spark, data_dir, "topic_messages"), [flow], Stream(home), lookup_tables
    )
    return sink.read(
        spark,
        f"{MESSAGE_ID_FIELDS}, id bigint, name string, phone string, ums_ts_ timestamp, card_no string, bank string",
    )


def stream_json_flow_upsert(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert loan instalments from nested JSON messages with custom op codes."""
    home = home or new_work_dir(spark, "instalment_flow")
    sink = TableUpsert(f"{home}/instalments", ["loan_id", "plan_no"])
    flow = Flow(1, JsonFeed(LOANS, LOAN_INSTALMENTS), sink)
    run_flows(stream(spark, data_dir, "topic_messages"), [flow], Stream(home))
    return sink.read(
        spark,
        "loan_id bigint, plan_no int, city string, due date, principal decimal(18,2), slot_period string, "
        f"slot_desk string, {STORED_FIELDS}",
    )


def _build_envelope_flows(spark: SparkSession, data_dir: str, home: str) -> list[Flow]:
    rules = [
        rule
        for rule in read_rules(read(spark, data_dir, "flow_rules"), "flow")
        if rule.reads_envelopes
    ]
    return flows_from_rules(rules, f"{home}/targets", DECIMALS)


def _run_flows(
    spark: SparkSession,
    data_dir: str,
    flows: Sequence[Flow],
    home: str,
    daily: bool = False,
) -> None:
    """Run the flows, reporting configuration errors without stopping the stream.

    Other failures are retried and stop the stream once retries are exhausted.
    """
    messages_df = stream(spark, data_dir, "topic_messages")
    run_flows(
        messages_df,
        flows,
        Stream(home),
        daily=daily,
        continue_on_error="configuration",
        retries=2,
    )


def _read_all_targets(spark: SparkSession, flows: Sequence[Flow]) -> DataFrame:
    def read_target(flow: Flow) -> DataFrame:
        table = flow.sink.table(spark)
        key_cols = flow.sink.keys
        if key_cols:
            target_df = table.read(
                ", ".join([STORED_FIELDS, *[f"{name} string" for name in key_cols]])
            )
        else:
            target_df = with_active_flag(table.read(CHANGE_FIELDS))
        return target_df.select(
            lit(flow.flow_id).alias("flow_id"),
            lit(flow.sink_namespace).alias("sink_namespace"),
            (concat_ws("|", *key_cols) if key_cols else lit(None)).alias("key_text"),
            VERSION_COL,
            EVENT_TIME_COL,
            ACTIVE_COL,
        )

    empty_df = create_literal_df(
        spark,
        f"flow_id bigint, sink_namespace string, key_text string, {STORED_FIELDS}",
        [],
    )
    return union_sources([empty_df, *map(read_target, flows)])


def stream_fan_out(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run all configured envelope flows in one stream and return the union of their target tables."""
    home = home or new_work_dir(spark, "fan_out")
    flows = _build_envelope_flows(spark, data_dir, home)
    _run_flows(spark, data_dir, flows, home)
    return _read_all_targets(spark, flows)


def stream_mixed_rule_flows(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    json_schemas: Mapping[str, JsonSchema] = JSON_SOURCES,
) -> DataFrame:
    """Run the configured plain JSON and envelope flows in one stream and return the union of their target tables."""
    home = home or new_work_dir(spark, "mixed_flows")
    rules = read_rules(read(spark, data_dir, "flow_rules"), "flow")
    flows = flows_from_rules(rules, f"{home}/targets", DECIMALS, json_schemas)
    _run_flows(spark, data_dir, flows, home)
    return _read_all_targets(spark, flows)


def stream_flow_feedback(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the configured flows in daily batches and return their reports. A misconfigured flow fails in isolation."""
    home = home or new_work_dir(spark, "flow_feedback")
    _run_flows(
        spark, data_dir, _build_envelope_flows(spark, data_dir, home), home, daily=True
    )
    reports_df = FeedbackTable(spark, Stream(home)).read().filter("flow_id IS NOT NULL")
    return reports_df.selectExpr(
        "flow_id",
        "batch_day",
        "data_protocol AS protocol",
        "source_namespace AS namespace",
        "rdd_count",
        "min_ts",
        "max_ts",
        f"protocol = '{ERROR_REPORT}' AS failed",
        "done_ts - rdd_generated_ts AS duration_ms",
    )


def stream_flow_to_topic(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    namespace: str = "kafka.relay.account_feed.account.*.*.*",
    rows_per_message: int = ROWS_PER_ENVELOPE,
) -> DataFrame:
    """Publish the account changes as envelopes, then read and decode the messages as a consumer would."""
    home = home or new_work_dir(spark, "account_feed")
    topics = FileTopics(f"{home}/topics")
    sink = Publish(topics, namespace, rows_per_message=rows_per_message)
    flow = Flow(1, RowFeed(ACCOUNTS), sink, sink_namespace=namespace)
    run_flows(stream(spark, data_dir, "account_changes"), [flow], Stream(home))

    parsed_df = envelopes.parse_envelopes(topics.table(spark).read(RECORD_SCHEMA))
    annotated_df = parsed_df.withColumns(
        {"key_stem": key_stem(col(KEY)), "msg_tuples": size("tuples")}
    )
    return envelopes.cast_strict(
        envelopes.explode_tuples(annotated_df),
        as_struct(f"{CHANGE_FIELDS}, {ACCOUNT_FIELDS}"),
        [col("topic").alias("out_topic"), "key_stem", KEY, "msg_tuples"],
    )


def stream_split_table_upsert(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Apply upserts and hard deletes to an account table that has no system columns.

    Return its full outer join with the version table, which guards against stale changes.
    """
    home = home or new_work_dir(spark, "split_table_flow")
    sink = SplitTableUpsert(f"{home}/accounts", ACCOUNT_KEY)
    data_table = sink.data(spark)
    version_table = sink.ledger(spark)
    snapshot_df = read(spark, data_dir, "account_dump").select(
        *ACCOUNT_KEY, *ACCOUNT_COLUMNS
    )
    initial_versions_df = read(spark, data_dir, "account_store").drop(*ACCOUNT_COLUMNS)
    run_concurrently(
        spark,
        [
            lambda: data_table.put(snapshot_df, INITIAL_LOAD),
            lambda: version_table.merge(initial_versions_df, INITIAL_LOAD),
        ],
    )

    flow = Flow(1, RowFeed(ACCOUNTS), sink, keep_uid=True)
    run_flows(stream(spark, data_dir, "account_changes"), [flow], Stream(home))
    versions_df = version_table.read(
        f"account_id bigint, {STORED_FIELDS}, {UID_COL} string"
    )
    joined_df = (
        data_table.read()
        .withColumn("in_data", lit(True))
        .join(versions_df, "account_id", "full")
        .fillna(False, "in_data")
    )
    return joined_df.select(
        "account_id",
        "in_data",
        *ACCOUNT_COLUMNS,
        VERSION_COL,
        EVENT_TIME_COL,
        UID_COL,
        ACTIVE_COL,
    )


def stream_flow_renewal(
    spark: SparkSession, data_dir: str, edited_at: str = "2025-03-05"
) -> DataFrame:
    """Run a flow on changes that arrived before ``edited_at``, then add a lookup and restart it to process the rest."""
    home = new_work_dir(spark, "renewed_flow")
    changes_df = read(spark, data_dir, "account_changes").drop(
        "branch", "status", "note"
    )
    sink = TableUpsert(f"{home}/accounts", ACCOUNT_KEY)
    original_flow = Flow(1, RowFeed(ACCOUNTS), sink, ORIGINAL_STEPS, compact_first=True)
    lookup_tables = {"holders": read(spark, data_dir, "holders")}

    before_edit = col(ARRIVAL_TIME_COL) < utc(edited_at)
    for flow, arrival_filter in (
        (original_flow, before_edit),
        (replace(original_flow, steps=EDITED_STEPS), ~before_edit),
    ):
        changes_df.filter(arrival_filter).write.mode("append").parquet(f"{home}/inbox")
        run_flows(
            stream_files(spark, f"{home}/inbox", changes_df.schema),
            [flow],
            Stream(home),
            lookup_tables,
        )
    return sink.read(
        spark,
        f"account_id bigint, holder_id bigint, balance decimal(18,4), city string, step_version int, {STORED_FIELDS}",
    )

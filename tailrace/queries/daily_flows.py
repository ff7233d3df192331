"""Streaming queries that use one batch per UTC arrival day, because their results depend on batch boundaries.

Passing the ``home`` directory of an earlier run resumes a query with its held and retained rows, even
if that run stopped partway through a day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tailrace.model import DATA_PROTOCOLS, INCREMENT_PROTOCOL
from tailrace.operators.projection import union_sources
from tailrace.operators.validity import ALERT, SEND, Validity
from tailrace.plans.flow import Flow, SideStream
from tailrace.plans.steps import (
    Lookup,
    PairBeforeAfter,
    Query,
    Select,
    Step,
    UnpairedUpdates,
)
from tailrace.queries.lender import (
    ACCOUNT_KEY,
    ACCOUNTS,
    DECIMALS,
    MESSAGE_ID_FIELDS,
    PAYMENTS,
    read,
    stream,
)
from tailrace.session import new_work_dir
from tailrace.sinks.tables import TableAppend
from tailrace.sources.feeds import EnvelopeFeed, RowFeed
from tailrace.sources.tables import merge_streams
from tailrace.storage.tables import AppendTable
from tailrace.streaming.flows import run_flows
from tailrace.streaming.progress import track_control, track_watermarks
from tailrace.streaming.runner import Stream
from tailrace.streaming.running_flow import FlowState

HOUR, DAY = 3_600, 86_400

HOURLY_TOTALS_STEP = """
    SELECT window.start AS window_start, branch,
           count(*) AS changes, count(DISTINCT account_id) AS accounts, max(balance) AS max_balance
    FROM account
    WHERE ums_op_ IN ('i', 'u', 'I', 'U')
    GROUP BY window(ums_ts_, '1 hour'), branch
"""
BLOCKING_REVIEWS = "SELECT * FROM reviews WHERE verdict = 'block'"
SCORES_IN_BOTH_FEEDS = """
    SELECT *
    FROM (SELECT account_id, max(score) AS fraud_score FROM fraud GROUP BY account_id)
    JOIN (SELECT account_id, max(score) AS credit_score FROM credit GROUP BY account_id) USING (account_id)
"""
NEWEST_LIVE_ACCOUNTS = """
    SELECT account_id, newest.ums_id_ AS side_id, newest.status, newest.branch
    FROM (SELECT account_id, min(struct(~ums_id_, ums_position_, ums_id_, ums_op_, status, branch)) AS newest
          FROM side WHERE lower(ums_op_) <> 'b' GROUP BY account_id)
    WHERE lower(newest.ums_op_) <> 'd'
"""
STATUS_AUDIT_STEPS = (
    PairBeforeAfter(["status", "balance"]),
    Select(
        "SELECT * FROM increment WHERE lower(ums_op_) <> 'u' OR status IS DISTINCT FROM ums_b_status"
    ),
)

_WITH_PLACE_IN_LOG = Select(
    "SELECT ums_position_.*, ums_position_.row_no AS tuple_no, * FROM increment"
)
_PLACED = f"{MESSAGE_ID_FIELDS}, tuple_no int, batch_day date, ums_id_ bigint"
_CHANGES = RowFeed(ACCOUNTS, stream="changes")


def _build_review_stream(retention_seconds: int, where: str = "true") -> SideStream:
    return SideStream(
        RowFeed("kafka.hub.risk.review", stream="reviews", where=where),
        retention_seconds,
    )


def _run_with_reviews(
    spark: SparkSession, data_dir: str, flow: Flow, home: str, *columns: str
) -> None:
    """Run a flow over the risk reviews and the given columns of the account change stream."""
    changes = stream(spark, data_dir, "account_changes").select(
        "arrived_at", "ums_ts_", "ums_uid_", *columns
    )
    merged_stream = merge_streams(
        {"changes": changes, "reviews": stream(spark, data_dir, "risk_reviews")}
    )
    run_flows(merged_stream, [flow], Stream(home), daily=True)


def stream_join_hold_retry(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    timeout_seconds: int = HOUR,
    retention_seconds: int = HOUR,
) -> DataFrame:
    """Join changes to risk reviews by account. Unmatched changes are held for retry and emitted as is on timeout."""
    home = home or new_work_dir(spark, "reviewed_changes")
    review_cols = ["ums_id_ AS review_id", "ums_uid_ AS review_uid", "verdict"]
    flow = Flow(
        1,
        _CHANGES,
        TableAppend(f"{home}/reviewed"),
        steps=[Lookup("reviews", ACCOUNT_KEY, review_cols)],
        sides={"reviews": _build_review_stream(retention_seconds)},
        validity=Validity(
            ["review_id"], timeout_seconds=timeout_seconds, on_timeout=SEND
        ),
        keep_uid=True,
    )
    _run_with_reviews(spark, data_dir, flow, home, "account_id")

    schema = "ums_uid_ string, account_id bigint, outcome string, batch_day date, review_uid string, verdict string"
    emitted_rows = flow.sink.read(spark, schema)
    held_rows = FlowState(spark, flow, Stream(home)).held.read(schema)
    emitted_rows = emitted_rows.withColumn(
        "outcome", expr("nvl2(review_uid, 'joined', 'timed_out')")
    )
    return emitted_rows.union(held_rows.withColumn("outcome", lit("held")))


def stream_lookup_right_join(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Right join each day's changes to recent blocking reviews by account, keeping unmatched reviews."""
    home = home or new_work_dir(spark, "blocked_accounts")
    review_cols = ["ums_uid_ AS review_uid", "account_id AS blocked_id", "score"]
    flow = Flow(
        1,
        _CHANGES,
        TableAppend(f"{home}/blocked"),
        steps=[Lookup(BLOCKING_REVIEWS, ACCOUNT_KEY, review_cols, how="right")],
        sides={"reviews": _build_review_stream(DAY)},
        output="review_uid,blocked_id:account_id,score,ums_uid_,balance",
    )
    _run_with_reviews(spark, data_dir, flow, home, "account_id", "balance")
    return flow.sink.read(
        spark,
        "batch_day date, review_uid string, account_id bigint, score int, ums_uid_ string, balance decimal(18,4)",
    )


def stream_lookup_two_feeds(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Emit changes for accounts with a recent score in both the fraud and credit feeds."""
    home = home or new_work_dir(spark, "scored_changes")
    flow = Flow(
        1,
        _CHANGES,
        TableAppend(f"{home}/scored"),
        steps=[Lookup(SCORES_IN_BOTH_FEEDS, ACCOUNT_KEY, how="inner", unique=True)],
        sides={
            feed: _build_review_stream(DAY, f"feed = '{feed}'")
            for feed in ("fraud", "credit")
        },
        keep_uid=True,
    )
    _run_with_reviews(spark, data_dir, flow, home, "account_id")
    return flow.sink.read(
        spark,
        "batch_day date, ums_uid_ string, account_id bigint, fraud_score int, credit_score int",
    )


def stream_message_side_join(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    namespace: str = PAYMENTS,
    side_namespace: str = ACCOUNTS,
    side_query: str = NEWEST_LIVE_ACCOUNTS,
    retention_seconds: int = DAY,
) -> DataFrame:
    """Enrich each payment with its account's state, where available from recent messages on the same topics."""
    home = home or new_work_dir(spark, "payments_with_accounts")
    account_feed = EnvelopeFeed(
        side_namespace,
        "account_id bigint, status string, branch string, balance decimal(18,4)",
    )
    fields = "payment_id bigint, account_id bigint, amount decimal(38,18)"
    flow = Flow(
        1,
        EnvelopeFeed(namespace, fields),
        TableAppend(f"{home}/payments"),
        steps=[Lookup(side_query, ACCOUNT_KEY), _WITH_PLACE_IN_LOG],
        sides={"side": SideStream(account_feed, retention_seconds, DATA_PROTOCOLS)},
    )
    run_flows(
        stream(spark, data_dir, "topic_messages"), [flow], Stream(home), daily=True
    )
    return flow.sink.read(
        spark, f"{_PLACED}, {fields}, side_id bigint, status string, branch string"
    )


def stream_change_audit(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    steps: Sequence[Step] = STATUS_AUDIT_STEPS,
) -> DataFrame:
    """Write an audit trail of inserts, deletes and status changes, including each update's previous values.

    A second flow writes updates with no before-image in the same daily batch to the ``unpaired`` table.
    """
    home = home or new_work_dir(spark, "change_audit")
    fields = "account_id bigint, status string, balance decimal(18,4)"
    feed = EnvelopeFeed(ACCOUNTS, fields)
    audit_flow = Flow(
        1,
        feed,
        TableAppend(f"{home}/trail"),
        [*steps, _WITH_PLACE_IN_LOG],
        [INCREMENT_PROTOCOL],
    )
    unpaired_flow = Flow(
        2,
        feed,
        TableAppend(f"{home}/unpaired"),
        [UnpairedUpdates(), _WITH_PLACE_IN_LOG],
        [INCREMENT_PROTOCOL],
    )
    run_flows(
        stream(spark, data_dir, "topic_messages"),
        [audit_flow, unpaired_flow],
        Stream(home),
        daily=True,
    )
    before_fields = "ums_b_status string, ums_b_balance decimal(18,4)"
    return audit_flow.sink.read(
        spark,
        f"{_PLACED}, ums_ts_ timestamp, ums_op_ string, {fields}, {before_fields}",
    )


def stream_expire_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    validity: Validity = Validity(
        ("phone", "city"), "all", timeout_seconds=60, on_timeout=ALERT
    ),
) -> DataFrame:
    """Emit changes whose holder has contact details. Hold the rest for retry and alert when they time out."""
    settings = Stream(home or new_work_dir(spark, "contactable_changes"))
    steps = [Lookup("holders", ["holder_id"], ["phone", "city"], unique=True)]
    flow = Flow(
        1,
        RowFeed(ACCOUNTS),
        TableAppend(f"{settings.home}/sent"),
        steps,
        validity=validity,
        keep_uid=True,
    )
    tables = {"holders": read(spark, data_dir, "holders")}
    run_flows(
        stream(spark, data_dir, "account_changes"), [flow], settings, tables, daily=True
    )

    state = FlowState(spark, flow, settings)
    outcome_tables = {
        "sent": flow.sink.table(spark),
        "alerted": state.alerts.table(spark),
        "held": state.held,
    }
    schema = "ums_uid_ string, account_id bigint, ums_ts_ timestamp, outcome string, batch_day date"
    return union_sources(
        [
            table.read(schema).withColumn("outcome", lit(outcome))
            for outcome, table in outcome_tables.items()
        ]
    )


def stream_batch_window_totals(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append hourly totals per branch for each batch. Late changes are counted in the batch they arrive in."""
    home = home or new_work_dir(spark, "hourly_totals")
    flow = Flow(
        1,
        RowFeed(ACCOUNTS),
        TableAppend(f"{home}/totals"),
        [Query(HOURLY_TOTALS_STEP, "account")],
    )
    changes = stream(spark, data_dir, "account_changes").drop(
        "holder_id", "status", "note"
    )
    run_flows(changes, [flow], Stream(home), daily=True)
    return flow.sink.read(
        spark,
        "batch_day date, window_start timestamp, branch string, changes bigint, accounts bigint, "
        "max_balance decimal(18,4)",
    )


def stream_batch_watermarks(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Track the daily row count and event-time range of each source."""
    home = home or new_work_dir(spark, "watermarks")
    progress_table = AppendTable(spark, f"{home}/progress")
    track_watermarks(
        stream(spark, data_dir, "topic_messages"),
        progress_table,
        Stream(home),
        DECIMALS,
    )
    return progress_table.read(
        "batch_day date, protocol string, namespace string, row_count bigint, min_ts timestamp, max_ts timestamp"
    )


def stream_control_progress(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Convert heartbeat and termination messages to feedback reports, so idle sources do not appear to lag."""
    home = home or new_work_dir(spark, "control_progress")
    feedback_table = AppendTable(spark, f"{home}/feedback")
    flow_rules = read(spark, data_dir, "flow_rules").filter("stream_kind = 'flow'")
    track_control(
        stream(spark, data_dir, "topic_messages"),
        flow_rules,
        feedback_table,
        Stream(home),
        DECIMALS,
    )
    reports = feedback_table.read(
        f"{MESSAGE_ID_FIELDS}, flow_id bigint, protocol string, source_namespace string, ums_ts_ timestamp, "
        "rdd_count bigint"
    )
    return reports.withColumnsRenamed(
        {"protocol": "report", "source_namespace": "namespace"}
    )

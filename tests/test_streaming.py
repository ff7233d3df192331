"""Multi-batch streaming tests covering restarts, crash recovery and configuration changes."""

import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, lit, sort_array

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import utc
from tailrace.model import ERROR_REPORT, INCREMENT_PROTOCOL, STATS_REPORT
from tailrace.operators import monitoring
from tailrace.operators.routing import Route
from tailrace.operators.validity import Validity
from tailrace.plans.flow import Flow, SideStream
from tailrace.plans.steps import Custom, Lookup, Query, Select
from tailrace.sinks.stores import Connector
from tailrace.sinks.tables import SplitTableUpsert, TableAppend, TableUpsert
from tailrace.sinks.topics import FileTopics
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed, RowFeed
from tailrace.sources.tables import merge_streams, stream_files
from tailrace.storage.archive import Archive
from tailrace.storage.tables import AppendTable
from tailrace.streaming.feedback import FeedbackTable
from tailrace.streaming.flows import run_flows
from tailrace.streaming.progress import track_watermarks
from tailrace.streaming.relays import (
    get_reported_offsets,
    run_archiver,
    run_consumer,
    run_router,
)
from tailrace.streaming.runner import Stream
from tailrace.streaming.running_flow import FlowState
from tests.support import (
    CHANGE_SCHEMA,
    NOON,
    TABLE,
    TARGET_SCHEMA,
    StreamInputDir,
    to_multiset,
    crash_before_commit,
    item_changes,
    listed,
    messages,
    values,
)

ITEM_FEED = EnvelopeFeed(TABLE, "k int, v string")


@pytest.fixture
def inbox(spark, home):
    return StreamInputDir(spark, f"{home}/inbox")


@pytest.fixture
def stream(home):
    return Stream(f"{home}/stream", stream_id=4)


def make_typed_rows(spark, *rows):
    """Build a DataFrame from ``(v, k, event time, arrival day)`` tuples, with dates in March 2025."""
    change_rows = [
        (1, utc(f"2025-03-{event_time}"), "u", v, k, v, utc(f"2025-03-{day:02d} 18:00"))
        for v, k, event_time, day in rows
    ]
    return create_literal_df(spark, CHANGE_SCHEMA, change_rows)


def test_replayed_batch_is_written_and_reported_exactly_once(
    spark, inbox, stream, home
):
    upsert_sink = TableUpsert(f"{home}/keyed", ["k"])
    append_sink = TableAppend(f"{home}/log")
    flows = [
        Flow(1, ITEM_FEED, upsert_sink, sink_namespace="kudu.lake.shop.item"),
        Flow(2, ITEM_FEED, append_sink),
    ]
    inbox.send(item_changes((7, "d", 1, "gone"), (1, "i", 2, "A")))
    inbox.deliver(messages(spark, [None], partition=1))
    run_flows(inbox.stream(), flows, stream)

    inbox.send(
        item_changes((6, "u", 1, "late"), (1, "u", 2, "tie"), (2, "i", 3, "B")),
        "cut off",
    )
    with crash_before_commit("feedback"):
        run_flows(inbox.stream(), flows, stream)
    for _ in range(2):
        run_flows(inbox.stream(), flows, stream)

    assert sorted(listed(upsert_sink.read(spark, TARGET_SCHEMA))) == [
        (1, "gone", 7, 0),
        (2, "A", 1, 1),
        (3, "B", 2, 1),
    ]
    assert append_sink.read(spark).count() == 5
    assert to_multiset(
        AppendTable(spark, f"{stream.home}/quarantine").read(), "content"
    ) == Counter([(None,), ("cut off",)])

    reports_df = FeedbackTable(spark, stream).read()
    valid_df, invalid_df = monitoring.split_statistics_by_validity(reports_df)
    assert sorted(values(monitoring.flow_metrics(valid_df), "rdd_count")) == [
        2,
        2,
        3,
        3,
    ]
    assert invalid_df.isEmpty()
    assert get_reported_offsets(reports_df, 4) == {"shared": {0: 3, 1: 1}}
    assert reports_df.select("report_id").distinct().count() == reports_df.count() == 6


@pytest.mark.parametrize("continue_on_error", [False, True])
def test_flow_failure_is_reported_and_isolated(
    spark, inbox, stream, home, continue_on_error
):
    healthy_flow = Flow(1, ITEM_FEED, Connector("parquet", {"path": f"{home}/healthy"}))
    failing_flow = Flow(
        2,
        ITEM_FEED,
        TableAppend(f"{home}/broken"),
        [Select("SELECT int(raise_error(v)) AS k FROM increment")],
    )
    inbox.send(item_changes((1, "i", 1, "bad luck")))
    if continue_on_error:
        run_flows(
            inbox.stream(), [failing_flow, healthy_flow], stream, continue_on_error=True
        )
    else:
        with pytest.raises(StreamingQueryException, match="FlowError"):
            run_flows(inbox.stream(), [failing_flow, healthy_flow], stream)
    assert spark.read.parquet(f"{home}/healthy").count() == 1

    run_flows(inbox.stream(), [replace(failing_flow, steps=()), healthy_flow], stream)
    assert spark.read.parquet(f"{home}/healthy").count() == 1
    assert failing_flow.sink.read(spark, "k int").count() == (
        0 if continue_on_error else 1
    )
    reports_df = FeedbackTable(spark, stream).read()
    assert listed(
        monitoring.error_ranges(reports_df), "failed_from", "failed_to", "failed_rows"
    ) == [(NOON, NOON, 1)]
    assert (
        "bad luck"
        in reports_df.filter(col("protocol") == ERROR_REPORT).first().error_info
    )
    assert (
        reports_df.filter(
            (col("protocol") == STATS_REPORT) & (col("flow_id") == 1)
        ).count()
        == 1
    )


def test_stream_with_trigger_interval_keeps_running(spark, inbox, stream, home):
    flow = Flow(1, EnvelopeFeed(TABLE), TableAppend(f"{home}/log"))
    query = run_flows(
        inbox.stream(), [flow], replace(stream, interval="100 milliseconds")
    )
    try:
        for version in (1, 2):
            inbox.send(item_changes((version, "i", 1, "A")))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(listed(flow.sink.read(spark), "ums_id_", "k")) == [(1, 1), (2, 1)]


def test_stopping_mid_batch_is_not_reported_as_flow_failure(spark, inbox, stream, home):
    batch_started = threading.Event()

    def slow_transform(df, settings):
        batch_started.set()
        return df.filter("java_method('java.lang.Thread', 'sleep', 5000L) IS NOT NULL")

    flow = Flow(1, ITEM_FEED, TableAppend(f"{home}/log"))
    inbox.send(item_changes((1, "i", 1, "A")))
    slow_flow = replace(flow, steps=[Custom(slow_transform)])
    interval_stream = replace(stream, interval="1 second")
    query = run_flows(
        inbox.stream(), [slow_flow], interval_stream, continue_on_error=True
    )
    assert batch_started.wait(120)
    time.sleep(2)
    query.stop()

    run_flows(inbox.stream(), [flow], stream, continue_on_error=True)
    assert flow.sink.read(spark).count() == 1
    assert monitoring.error_ranges(FeedbackTable(spark, stream).read()).isEmpty()


def test_pending_row_survives_crash_and_is_emitted_when_lookup_matches(
    spark, inbox, stream, home
):
    lookup_rows = []
    tables = {
        "names": lambda: create_literal_df(spark, "k int, name string", lookup_rows)
    }
    flow = Flow(
        1,
        ITEM_FEED,
        TableAppend(f"{home}/out"),
        [Lookup("names", ["k"])],
        validity=Validity(["name"], "all", 60),
    )
    inbox.send(item_changes((1, "i", 1, "waits"), (2, "i", 2, "expires")))
    with crash_before_commit("held"):
        run_flows(inbox.stream(), [flow], stream, tables)

    lookup_rows.append((1, "found"))
    inbox.send(item_changes((3, "i", 3, "young"), at="2025-03-01 12:01"))
    run_flows(inbox.stream(), [flow], stream, tables)
    assert listed(flow.sink.read(spark), "v", "name") == [("waits", "found")]
    pending_df = FlowState(spark, flow, stream).held.read()
    assert values(pending_df, "v") == ["young"] and "name" not in pending_df.columns


def test_side_stream_can_read_another_table_from_same_topic(spark, inbox, stream, home):
    price_table = "mysql.test.shop.price"
    steps = [Lookup("prices", ["k"], ["v AS price"], how="inner")]
    side_streams = {"prices": SideStream(replace(ITEM_FEED, namespace=price_table), 60)}
    flow = Flow(1, ITEM_FEED, TableAppend(f"{home}/out"), steps, sides=side_streams)
    for message in [
        (
            f"{INCREMENT_PROTOCOL}.{price_table}.1.0.0",
            item_changes((1, "i", 1, "9.99")),
        ),
        item_changes((2, "i", 1, "A")),
    ]:
        inbox.send(message)
        run_flows(inbox.stream(), [flow], stream)
    assert listed(flow.sink.read(spark), "v", "price") == [("A", "9.99")]


def test_pending_rows_and_side_state_survive_crash_during_multi_day_backlog(
    spark, stream, home
):
    main_input = StreamInputDir(spark, f"{home}/main", CHANGE_SCHEMA)
    side_input = StreamInputDir(spark, f"{home}/side", CHANGE_SCHEMA)
    main_input.deliver(
        make_typed_rows(
            spark,
            *[("joins later", 1, "01 10:00", 1)] * 2,
            ("times out", None, "01 10:00", 1),
            ("sets the clock", 9, "03 10:01", 3),
            ("partner kept", 2, "01 00:00", 4),
            ("partner gone", 3, "01 00:00", 4),
        )
    )
    side_input.deliver(
        make_typed_rows(spark, ("late", 1, "01 09:00", 2), ("kept", 2, "03 10:00", 3))
    )
    side_input.deliver(make_typed_rows(spark, ("gone", 3, "03 09:59:59", 3)))
    flow = Flow(
        1,
        RowFeed(TABLE, stream="main"),
        TableAppend(f"{home}/out"),
        [Lookup("side", ["k"], ["v AS partner"])],
        sides={"side": SideStream(RowFeed(TABLE, stream="side"), 60)},
        validity=Validity(["partner"], "all", 60, "send"),
    )

    def run_stream():
        run_flows(
            merge_streams({"main": main_input.stream(), "side": side_input.stream()}),
            [flow],
            stream,
            daily=True,
        )

    with crash_before_commit("held", after=1):
        run_stream()
    run_stream()
    assert to_multiset(
        flow.sink.read(spark), "v", "partner", "day(batch_day)"
    ) == Counter(
        [
            *[("joins later", "late", 3)] * 2,
            ("times out", None, 3),
            ("partner kept", "kept", 4),
        ]
    )
    assert sorted(values(FlowState(spark, flow, stream).held.read(), "v")) == [
        "partner gone",
        "sets the clock",
    ]


def test_day_is_processed_as_single_batch_across_restarts(spark, stream, home):
    input_dir = StreamInputDir(spark, f"{home}/inbox", CHANGE_SCHEMA)
    flow = Flow(
        1,
        RowFeed(TABLE),
        TableAppend(f"{home}/out"),
        [Query("SELECT count(DISTINCT k) AS n FROM increment")],
    )
    input_dir.deliver(
        make_typed_rows(spark, ("a", 1, "01", 1), ("b", 1, "02", 2), ("c", 2, "02", 2))
    )
    run_flows(input_dir.stream(), [flow], stream, daily=True)
    assert sorted(listed(flow.sink.read(spark))) == [
        (1, date(2025, 3, 1)),
        (2, date(2025, 3, 2)),
    ]

    input_dir.deliver(make_typed_rows(spark, ("d", 3, "01", 2), ("e", 2, "02", 2)))
    with crash_before_commit("feedback"):
        run_flows(input_dir.stream(), [flow], stream, daily=True)
    run_flows(input_dir.stream(), [flow], stream, daily=True)
    assert sorted(listed(flow.sink.read(spark))) == [
        (1, date(2025, 3, 1)),
        (3, date(2025, 3, 2)),
    ]


def test_daily_mode_includes_rows_arriving_today_or_later(spark, inbox, stream, home):
    flow = Flow(1, ITEM_FEED, TableAppend(f"{home}/out"))
    now = datetime.now(UTC)
    for offset, arrival_time in enumerate([now, now + timedelta(days=2)]):
        inbox.deliver(
            messages(spark, [item_changes((offset, "i", 1, "A"))], offset, arrival_time)
        )
    run_flows(inbox.stream(), [flow], stream, daily=True)
    assert sorted(values(flow.sink.read(spark), "ums_id_")) == [0, 1]


def test_version_ties_resolve_to_earliest_log_position_with_one_file_per_batch(
    spark, stream, home
):
    input_dir = StreamInputDir(spark, f"{home}/inbox", CHANGE_SCHEMA)
    sink = SplitTableUpsert(f"{home}/split", ["k"])
    for uid in "zam":
        input_dir.deliver(make_typed_rows(spark, (uid, 1, "01", 1)))
    rate_limited_df = stream_files(
        spark, f"{home}/inbox", CHANGE_SCHEMA, max_bytes_per_batch=1
    )
    assert (
        run_flows(
            rate_limited_df, [Flow(1, RowFeed(TABLE), sink, keep_uid=True)], stream
        ).lastProgress.batchId
        == 2
    )
    assert (
        values(sink.data(spark).read(), "v")
        == values(sink.ledger(spark).read(), "ums_uid_")
        == ["a"]
    )


def test_watermarks_are_written_once_per_day(spark, inbox, stream, home):
    table = AppendTable(spark, f"{home}/progress")
    for event_time in ("2025-02-27", "1740830400"):
        inbox.send(item_changes((1, "i", 1, "A"), at=event_time))
        track_watermarks(inbox.stream(), table, stream)
    assert listed(table.read(), "row_count", "min_ts", "max_ts") == [
        (2, utc("2025-02-27"), NOON)
    ]


def test_misconfigured_feed_is_isolated_and_transient_failure_is_retried_not_skipped(
    spark, inbox, stream, home
):
    failures = iter([True, True, True])

    def flaky_transform(df, settings):
        if next(failures, False):
            raise OSError("the store is busy")
        return df

    schemaless_table = "kafka.test.shop.event"
    flaky_flow = Flow(
        1, ITEM_FEED, TableAppend(f"{home}/out"), [Custom(flaky_transform)]
    )
    flows = [
        Flow(2, JsonFeed(schemaless_table, None), TableAppend(f"{home}/events")),
        flaky_flow,
    ]
    inbox.send(
        item_changes((1, "i", 1, "A")),
        (f"{INCREMENT_PROTOCOL}.{schemaless_table}.*.*.*", '{"time":"20250301120000"}'),
    )
    with pytest.raises(StreamingQueryException, match="the store is busy"):
        run_flows(
            inbox.stream(), flows, stream, continue_on_error="configuration", retries=1
        )
    run_flows(
        inbox.stream(), flows, stream, continue_on_error="configuration", retries=1
    )
    assert flaky_flow.sink.read(spark).count() == 1
    reported_errors = listed(
        FeedbackTable(spark, stream).read().filter("flow_id = 2"),
        "error_min_ts",
        "error_info",
    )
    assert set(reported_errors) == {
        (NOON, f"ValueError: no JSON schema is declared for {schemaless_table}")
    }


@pytest.mark.parametrize("crashing", ["archive", "feedback"])
def test_archiver_writes_messages_exactly_once(spark, inbox, stream, home, crashing):
    inbox.send(item_changes((1, "i", 1, "A")), None)
    with crash_before_commit(crashing):
        run_archiver(inbox.stream(), ["mysql.*"], f"{home}/archive", stream)
    inbox.send(item_changes((1, "i", 1, "A")))
    run_archiver(inbox.stream(), ["mysql.*", "*.item.*"], f"{home}/archive", stream)

    assert sorted(values(Archive(spark, f"{home}/archive").read(), "msg_offset")) == [
        0,
        1,
        2,
    ]
    reports_df = FeedbackTable(spark, stream).read()
    assert sorted(
        values(monitoring.split_statistics_by_validity(reports_df)[0], "rdd_count")
    ) == [1, 2]
    assert get_reported_offsets(reports_df, 4) == {"shared": {0: 3}}


def test_router_copies_each_message_once_per_route(spark, inbox, stream, home):
    topics = FileTopics(f"{home}/topics")
    routes = [Route(n, TABLE, f"kafka.relay.out{n}.item.*.*.*") for n in (1, 2)]
    inbox.send("first")
    with crash_before_commit("feedback"):
        run_router(inbox.stream(), routes, topics, stream)
    inbox.send("second")
    run_router(inbox.stream(), routes, topics, stream)
    expected = [
        (topic, body) for topic in ("out1", "out2") for body in ("first", "second")
    ]
    assert to_multiset(topics.table(spark).read(), "topic", "msg_value") == Counter(
        expected
    )


def test_consumer_limits_batch_size_and_saved_offsets_override_start_offsets(
    spark, inbox, stream, home
):
    table = AppendTable(spark, f"{home}/consumed")

    def write_batch(df, batch):
        table.append(df.withColumn("batch", lit(str(batch))), batch)

    inbox.send(*["x"] * 7)
    inbox.deliver(messages(spark, ["y"], first_offset=50, partition=1))
    inbox.deliver(messages(spark, ["z"]).withColumn("topic", lit("unsubscribed")))
    with crash_before_commit("consumed", after=1):
        run_consumer(
            inbox.stream(),
            ["shared"],
            {"shared": {0: 2, 3: 77}},
            write_batch,
            stream,
            max_per_partition=2,
        )
    inbox.send("x")
    run_consumer(
        inbox.stream(),
        ["shared"],
        {"shared": {0: 100}},
        write_batch,
        stream,
        max_per_partition=3,
    )

    batch_offsets_df = (
        table.read().groupBy("batch").agg(sort_array(collect_list("msg_offset")))
    )
    assert dict(listed(batch_offsets_df)) == {
        "0.0": (2, 3, 50),
        "0.1": (4, 5),
        "0.2": (6,),
        "1": (7,),
    }
    assert get_reported_offsets(FeedbackTable(spark, stream).read(), 4) == {
        "shared": {0: 8, 1: 51, 3: 77}
    }


def test_invalid_flow_configurations_are_rejected(inbox, stream, home):
    flow = Flow(1, ITEM_FEED, TableAppend(home))
    with pytest.raises(ValueError, match="distinct ids"):
        run_flows(inbox.stream(), [flow, flow], stream)
    with pytest.raises(ValueError, match="keyed sink"):
        replace(flow, compact_first=True)

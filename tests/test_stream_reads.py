"""Tests that streams scan only the stored rows they need, without losing rows to pruning.

All messages and rows, including the corrupt ones, are synthetic test data.
"""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyarrow import parquet

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import utc
from tailrace.model import INCREMENT_PROTOCOL, INITIAL_PROTOCOL
from tailrace.operators.validity import ALERT, SEND, Validity
from tailrace.plans.flow import Flow, SideStream
from tailrace.plans.steps import Lookup
from tailrace.sinks.tables import TableAppend
from tailrace.sources.feeds import EnvelopeFeed, RowFeed
from tailrace.sources.tables import merge_streams
from tailrace.storage import tables
from tailrace.storage.tables import AppendTable
from tailrace.streaming.flows import run_flows
from tailrace.streaming.runner import Stream
from tailrace.streaming.running_flow import FlowState
from tests.support import (
    CHANGE_SCHEMA,
    NAMESPACE,
    TABLE,
    StreamInputDir,
    to_multiset,
    item_changes,
    values,
)

ITEM_FEED = EnvelopeFeed(TABLE, "k int, v string")


@pytest.fixture
def stream(home):
    return Stream(f"{home}/stream")


@pytest.fixture
def appends():
    """Count the rows scanned by appends to each table, keyed by the table's directory name."""
    scan_counts = Counter()
    original_append = AppendTable.append

    def append_spy(table, df, *args, **kwargs):
        scan_counts[table.root.rpartition("/")[2]] += count_scanned_rows(df)
        original_append(table, df, *args, **kwargs)

    with patch.object(AppendTable, "append", append_spy):
        yield scan_counts


def count_scanned_rows(df) -> int:
    return sum(parquet.read_metadata(path).num_rows for path in df.inputFiles())


def make_typed_rows(spark, *rows):
    """Build a DataFrame from ``(uid, k, v, day)`` tuples, with event and arrival times at noon that day in March 2025."""
    timestamps = [utc(f"2025-03-{day:02d} 12:00") for *_, day in rows]
    return create_literal_df(
        spark,
        CHANGE_SCHEMA,
        [(1, ts, "u", *row[:3], ts) for row, ts in zip(rows, timestamps)],
    )


def test_daily_feed_decodes_only_files_for_its_table(spark, stream, home):
    price_table = "mysql.test.shop.price"
    idle_table = "mysql.test.shop.idle"
    input_dir = StreamInputDir(spark, f"{home}/inbox")
    body = item_changes((1, "i", 1, "A"))
    input_dir.send(
        body,
        body,
        (None, body),
        (None, None),
        (f"{INCREMENT_PROTOCOL}.{price_table.upper()}.1.0.0", body),
    )
    feeds = [
        replace(ITEM_FEED, namespace=table)
        for table in (TABLE, price_table, idle_table)
    ]
    flows = [
        Flow(n, feed, TableAppend(f"{home}/out{n}")) for n, feed in enumerate(feeds)
    ]
    scan_counts = {}
    original_decode = EnvelopeFeed.decode

    def decode_spy(feed, tagged_df, protocols):
        scan_counts[feed.namespace] = count_scanned_rows(tagged_df)
        return original_decode(feed, tagged_df, protocols)

    with patch.object(EnvelopeFeed, "decode", decode_spy):
        run_flows(input_dir.stream(), flows, stream, daily=True)
    assert [flow.sink.read(spark, "k int").count() for flow in flows] == [3, 1, 0]
    assert scan_counts == {TABLE: 3, price_table: 1, idle_table: 0}


def test_daily_flow_scans_only_its_protocols_and_quarantine_scans_only_rejected_rows(
    spark, stream, home, appends
):
    input_dir = StreamInputDir(spark, f"{home}/inbox")
    duplicate_message = item_changes((2, "u", None, None))
    input_dir.send(
        (f"{INITIAL_PROTOCOL}.{NAMESPACE}", item_changes((1, "i", 1, "A"))),
        duplicate_message,
        duplicate_message,
        "cut off",
        None,
    )
    flow_protocols = {
        "initial": [INITIAL_PROTOCOL],
        "increments": [INCREMENT_PROTOCOL],
        "both": [INITIAL_PROTOCOL, INCREMENT_PROTOCOL],
        "neither": [],
    }
    flows = [
        Flow(
            n, ITEM_FEED, TableAppend(f"{home}/{name}"), protocols=flow_protocols[name]
        )
        for n, name in enumerate(flow_protocols)
    ]
    run_flows(input_dir.stream(), flows, stream, daily=True)

    initial_rows = Counter([(1, "A")])
    incremental_rows = Counter([(None, None)] * 2)
    written_rows = [
        to_multiset(flow.sink.read(spark, "k int, v string")) for flow in flows
    ]
    assert written_rows == [
        initial_rows,
        incremental_rows,
        initial_rows + incremental_rows,
        Counter(),
    ]
    assert to_multiset(
        AppendTable(spark, f"{stream.home}/quarantine").read(), "content"
    ) == Counter([(None,), ("cut off",)])
    assert [appends[name] for name in (*flow_protocols, "quarantine")] == [
        1,
        2,
        3,
        0,
        2,
    ]


def test_output_and_alert_rows_are_each_scanned_once(spark, stream, home, appends):
    input_dir = StreamInputDir(spark, f"{home}/inbox", CHANGE_SCHEMA)
    duplicate_rows = [("a", 1, "valid", 1), ("b", 2, "empty", 1)] * 2
    input_dir.deliver(
        make_typed_rows(
            spark,
            *duplicate_rows,
            ("c", 3, None, 1),
            (None, None, "no key", 1),
            ("e", 9, "young", 2),
        )
    )
    names_df = create_literal_df(
        spark,
        "k int, name string",
        [(1, "found"), (2, ""), (3, None), (None, "nobody")],
    )
    steps = [Lookup("names", ["k"], unique=True)]
    validation_rule = Validity(["name"], "all", 60, ALERT)
    flow = Flow(
        1, RowFeed(TABLE), TableAppend(f"{home}/sent"), steps, validity=validation_rule
    )
    run_flows(input_dir.stream(), [flow], stream, {"names": names_df}, daily=True)

    state = FlowState(spark, flow, stream)
    assert to_multiset(flow.sink.read(spark), "v", "name") == Counter(
        [("valid", "found")] * 2
    )
    assert Counter(values(state.alerts.read(spark), "v")) == Counter(
        ["empty", "empty", None, "no key"]
    )
    assert values(state.held.read(), "v") == ["young"]
    assert (appends["sent"], appends["alerts"]) == (2, 4)


def test_merged_streams_are_scanned_independently(spark, stream, home):
    main_input = StreamInputDir(spark, f"{home}/main", CHANGE_SCHEMA)
    side_input = StreamInputDir(spark, f"{home}/side", CHANGE_SCHEMA)
    duplicate_rows = [("a", 1, "waits", 1)] * 2
    main_input.deliver(
        make_typed_rows(
            spark, *duplicate_rows, ("b", None, None, 1), ("a", 9, "young", 3)
        )
    )
    side_input.deliver(
        make_typed_rows(spark, ("x", None, "nobody", 1), *[("y", 1, "late", 2)] * 2)
    )
    flow = Flow(
        1,
        RowFeed(TABLE, stream="main"),
        TableAppend(f"{home}/out"),
        [Lookup("side", ["k"], ["v AS partner"])],
        sides={"side": SideStream(RowFeed(TABLE, stream="Side"), 60)},
        validity=Validity(["partner"], "all", 60, SEND),
    )
    max_scan_counts = Counter()
    original_select = RowFeed.select

    def select_spy(feed, df):
        max_scan_counts[feed.stream] = max(
            max_scan_counts[feed.stream], count_scanned_rows(df)
        )
        return original_select(feed, df)

    with patch.object(RowFeed, "select", select_spy):
        run_flows(
            merge_streams({"main": main_input.stream(), "side": side_input.stream()}),
            [flow],
            stream,
            daily=True,
        )
    assert to_multiset(flow.sink.read(spark), "v", "partner") == Counter(
        [*[("waits", "late")] * 4, (None, None)]
    )
    assert values(FlowState(spark, flow, stream).held.read(), "v") == ["young"]
    assert max_scan_counts == {"main": 4, "Side": 3}


def test_newly_added_flow_backfills_open_day_from_its_stream(spark, stream, home):
    input_dirs = {
        name: StreamInputDir(spark, f"{home}/{name}", CHANGE_SCHEMA)
        for name in ("first", "second")
    }
    flows = [
        Flow(n, RowFeed(TABLE, stream=name), TableAppend(f"{home}/out{n}"))
        for n, name in enumerate(input_dirs)
    ]
    for uid, active_flows in (("early", flows[:1]), ("late", flows)):
        for name, input_dir in input_dirs.items():
            input_dir.deliver(make_typed_rows(spark, (uid, 1, name, 1)))
        run_flows(
            merge_streams(
                {name: input_dir.stream() for name, input_dir in input_dirs.items()}
            ),
            active_flows,
            stream,
            daily=True,
        )
    assert [values(flow.sink.read(spark), "v") for flow in flows] == [
        ["first"] * 2,
        ["second"] * 2,
    ]


def test_row_shared_by_two_streams_is_written_to_both_sinks(spark, stream, home):
    input_dir = StreamInputDir(spark, f"{home}/inbox", CHANGE_SCHEMA)
    input_dir.deliver(make_typed_rows(spark, ("a", 1, "shared", 1)))
    flows = [
        Flow(n, RowFeed(TABLE, stream=name), TableAppend(f"{home}/{name}"))
        for n, name in enumerate("ab")
    ]
    run_flows(
        input_dir.stream().selectExpr("arrived_at", "struct(*) AS a", "struct(*) AS b"),
        flows,
        stream,
        daily=True,
    )
    assert [values(flow.sink.read(spark), "v") for flow in flows] == [["shared"]] * 2

from datetime import timedelta

from tailrace.functions.columns import create_literal_df
from tailrace.functions.schemas import as_struct
from tailrace.functions.times import utc
from tailrace.model import ERROR_REPORT, OFFSET_REPORT, STATS_REPORT
from tailrace.operators import monitoring
from tailrace.queries.lender import SCHEMAS
from tailrace.streaming.feedback import REPORT_SCHEMA
from tailrace.streaming.relays import get_reported_offsets
from tests.support import NAMESPACE, NOON, TABLE, listed, values

SINK_NAMESPACE = "kudu.lake.shop.item.*.*.*"
EARLIER = utc("2025-01-01")


def reports(spark, protocol, *overrides):
    defaults = {"protocol": protocol, "ums_ts_": NOON, "stream_id": 1}
    defaults |= {"source_namespace": NAMESPACE, "sink_namespace": SINK_NAMESPACE}
    rows = [
        {"report_id": report_id, **defaults, **override}
        for report_id, override in enumerate(overrides)
    ]
    return create_literal_df(
        spark,
        REPORT_SCHEMA,
        [list(map(row.get, as_struct(REPORT_SCHEMA).names)) for row in rows],
    )


def rules(spark):
    source = f"{TABLE.upper()}.*.*.*"
    rows = [
        (1, 1, "flow", source, SINK_NAMESPACE),
        (3, 2, "archive", source, "other.a.b.c"),
        (2, 2, "archive", source, source),
    ]
    return create_literal_df(
        spark, SCHEMAS["flow_rules"], [(*rule, "all", None, None) for rule in rows]
    )


def test_intervals_and_throughput_are_truncated_towards_zero(spark):
    base_stats = dict.fromkeys(monitoring.STAGE_TIMES, 0) | {"rdd_count": 100}
    reports_df = reports(
        spark,
        STATS_REPORT,
        *[base_stats | {"done_ts": done_ts} for done_ts in (900, 3900, -3900, None)],
    )
    valid_df, invalid_df = monitoring.split_statistics_by_validity(reports_df)
    assert listed(monitoring.flow_metrics(valid_df), "batch_to_done", "throughput") == [
        (0, 100),
        (3, 33),
        (-3, -33),
    ]
    assert values(invalid_df, "report_id") == [3]


def test_reported_offsets_use_only_valid_entries_from_latest_report(spark):
    reports_df = reports(
        spark,
        OFFSET_REPORT,
        {"topic": "a", "partition_offsets": "7:1"},
        {"topic": "a", "partition_offsets": "0:5,0:9,1:x, 2:1,3:1:1,4,+5:3"},
        {"topic": "a", "partition_offsets": "8:1", "ums_ts_": EARLIER},
        {"topic": "b"},
        {"partition_offsets": "0:1"},
        {"topic": "c", "partition_offsets": "0:1", "stream_id": 2},
    )
    assert get_reported_offsets(reports_df, 1) == {"a": {0: 9, 5: 3}, "b": {}}


def test_watermark_uses_latest_report_instead_of_max_value(spark):
    reports_df = reports(
        spark,
        STATS_REPORT,
        {"data_generated_ts": 9_000, "ums_ts_": EARLIER},
        {"data_generated_ts": 1_000},
        {"data_generated_ts": None},
        {"data_generated_ts": 60_000, "stream_id": 2, "sink_namespace": ""},
    )
    health_df = monitoring.flow_health(rules(spark), reports_df)
    expected = (1, utc("1970-01-01 00:00:01"), utc("1970-01-01 00:00:30"), 0)
    assert listed(
        health_df, "flow_id", "flow_watermark", "archive_watermark", "failed_rows"
    ) == [expected]


def test_prune_history_retains_only_latest_reports_for_configured_flows_and_streams(
    spark,
):
    expired = {"ums_ts_": EARLIER}
    offset_report = {"protocol": OFFSET_REPORT}
    reports_df = reports(
        spark,
        ERROR_REPORT,
        expired,
        expired,
        expired | {"sink_namespace": "gone.a.b.c"},
        expired | offset_report | {"topic": "quiet"},
        expired | offset_report | {"topic": "busy"},
        offset_report | {"topic": "busy"},
        expired | offset_report | {"topic": "quiet", "stream_id": 9},
        expired | {"protocol": STATS_REPORT},
    )
    pruned_df = monitoring.prune_history(
        reports_df, rules(spark), NOON, timedelta(days=7)
    )
    assert sorted(values(pruned_df, "report_id")) == [1, 3, 5]
    assert (
        monitoring.prune_history(
            pruned_df, rules(spark), NOON, timedelta(days=7)
        ).count()
        == 3
    )

"""Verify that each built-in streaming query gives the same result when restarted between two input batches.

The first batch ends at midday, and the second also contains late-arriving data from the previous morning.
"""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest
from pyarrow import parquet

from tailrace.functions.times import utc
from tailrace.operators.monitoring import flow_health
from tailrace.plans.backfill import get_failed_ranges
from tailrace.queries.catalog import all_queries, get_reference_sql
from tailrace.queries.lender import SCHEMAS, read
from tailrace.streaming.feedback import FeedbackTable
from tailrace.streaming.runner import Stream
from tests.support import to_multiset, listed, connect_duckdb

STREAMING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if "home" in inspect.signature(query).parameters
}
STREAMING_TABLES = {"topic_messages", "account_changes", "risk_reviews"}
STOP, DELAYED_FROM, DELAYED_TO = map(
    utc, ["2025-03-07 12:30", "2025-03-06", "2025-03-06 12:30"]
)


@pytest.fixture(scope="module")
def homes(tmp_path_factory):
    return tmp_path_factory.mktemp("homes")


@pytest.fixture(scope="module")
def resumed(spark, data_root, homes, tmp_path_factory):
    source_dir = data_root / "sf0.001"
    input_dir = tmp_path_factory.mktemp("growing")
    for name in SCHEMAS.keys() - STREAMING_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", input_dir / f"{name}.parquet")

    arrived_at = pc.field("arrived_at")
    is_late = (arrived_at >= STOP) | (
        (arrived_at >= DELAYED_FROM) & (arrived_at < DELAYED_TO)
    )
    for batch_name, batch_filter in (("early", ~is_late), ("late", is_late)):
        for name in STREAMING_TABLES:
            table = parquet.read_table(source_dir / f"{name}.parquet")
            table_dir = input_dir / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            parquet.write_table(
                table.filter(batch_filter), table_dir / f"{batch_name}.parquet"
            )
        with ThreadPoolExecutor(6) as pool:
            futures = {
                name: pool.submit(query, spark, str(input_dir), str(homes / name))
                for name, query in STREAMING_QUERIES.items()
            }
        results = {name: future.result() for name, future in futures.items()}
    return results


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_resumed_stream_matches_uninterrupted_result(resumed, data_root, name):
    expected = (
        connect_duckdb(data_root / "sf0.001")
        .sql(get_reference_sql(STREAMING_QUERIES[name]))
        .to_arrow_table()
    )
    assert to_multiset(resumed[name], *expected.column_names) == to_multiset(expected)


@pytest.mark.usefixtures("resumed")
def test_monitoring_and_recovery_process_reports_from_real_stream(
    spark, data_root, homes
):
    rules_df = read(spark, str(data_root / "sf0.001"), "flow_rules")
    reports_df = FeedbackTable(spark, Stream(str(homes / "stream_fan_out"))).read()
    (failed_range,) = get_failed_ranges(rules_df, reports_df)
    assert failed_range.table_keys == "voucher_no"
    health_rows = listed(
        flow_health(rules_df, reports_df),
        "flow_id",
        "flow_watermark IS NOT NULL",
        "failed_rows > 0",
    )
    assert {(1, True, False), (failed_range.flow_id, False, True)} <= set(health_rows)


@pytest.mark.usefixtures("resumed")
def test_heartbeats_set_watermark_for_idle_flow(spark, data_root, homes):
    idle_rules_df = read(spark, str(data_root / "sf0.001"), "flow_rules").filter(
        "source_namespace LIKE '%.holiday.%'"
    )
    reports_df = FeedbackTable(
        spark, Stream(str(homes / "stream_control_progress"))
    ).read()
    assert listed(
        flow_health(idle_rules_df, reports_df), "flow_watermark IS NOT NULL"
    ) == [(True,)]

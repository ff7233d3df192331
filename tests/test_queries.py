"""Compare every query with its reference SQL on the base dataset and its edge-case and empty variants."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tailrace.queries.catalog import all_queries, get_reference_sql
from tailrace.queries.monitoring_sql import REPORT_DELAYS
from tests.datasets import write_empty, write_odd
from tests.support import to_multiset, listed, connect_duckdb, values

QUERIES = all_queries()
COLUMN_TYPES = json.loads(Path(__file__).with_name("column_types.json").read_text())
UNCHECKED_COLUMNS = {
    "archive_manifest": {"files"},
    "assign_document_ids": {"random_id"},
    "assign_row_keys": {"bucket"},
    "compact_archive": {"files"},
    "count_distinct_approx": {"approx_holders"},
    "custom_sink_writer": {"chunk_id", "chunk_rows"},
    "flat_json_messages": {"msg_key", "msg_value"},
    "flow_latency_series": {"p95_delay"},
    "nested_json_messages": {"doc"},
    "search_documents": {"fragment"},
    "search_index_actions": {"doc"},
    "stream_flow_feedback": {"duration_ms"},
    "stream_flow_to_topic": {"msg_key", "msg_tuples"},
    "stream_router": {"out_key", "out_value"},
}


@dataclass
class QueryRunner:
    """Results of all queries on one dataset. Queries run concurrently because each is too small to saturate Spark."""

    connection: duckdb.DuckDBPyConnection
    results: dict[str, Future]

    def __getitem__(self, name: str) -> pa.Table:
        return self.results[name].result()

    def sql(self, statement: str) -> pa.Table:
        return self.connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def run(request, spark, data_root, tmp_path_factory) -> Iterator[QueryRunner]:
    data_dir = data_root / "sf0.01"
    if write_variant := {"odd": write_odd, "empty": write_empty}.get(request.param):
        data_dir = write_variant(
            data_root / "sf0.001", tmp_path_factory.mktemp(request.param)
        )

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(6)
    yield QueryRunner(
        connect_duckdb(data_dir),
        {name: pool.submit(run_query, name) for name in QUERIES},
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(run, name):
    expected = run.sql(get_reference_sql(QUERIES[name]))
    result = run[name]
    checked_columns = [
        column
        for column in result.column_names
        if column not in UNCHECKED_COLUMNS.get(name, ())
    ]
    assert checked_columns == expected.column_names
    assert to_multiset(result, *checked_columns) == to_multiset(expected)


@pytest.mark.parametrize("name", COLUMN_TYPES)
def test_query_matches_expected_schema(run, name):
    schema = from_arrow_schema(run[name].schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == COLUMN_TYPES[name]
    )


def test_closed_day_partitions_compact_to_one_file_per_validation_status(run):
    assert all(
        file_count >= 1 for file_count in values(run["archive_manifest"], "files")
    )
    for is_closed, file_count in listed(run["compact_archive"], "closed", "files"):
        assert 1 <= file_count <= (2 if is_closed else 4)


def test_random_ids_are_distinct_uuids(run):
    ids = values(run["assign_document_ids"], "random_id")
    assert [str(uuid.UUID(random_id)) for random_id in ids] == ids
    assert len(set(ids)) == len(ids)


def test_each_account_maps_to_one_bucket_without_skew(run):
    account_buckets = set(listed(run["assign_row_keys"], "account_id", "bucket"))
    bucket_sizes = Counter(bucket for _, bucket in account_buckets)
    assert len(account_buckets) == len(dict(account_buckets))
    assert set(bucket_sizes) <= set(range(16))
    assert all(size < len(account_buckets) / 8 for size in bucket_sizes.values())


def test_approx_distinct_counts_are_within_tolerance(run):
    exact_counts = dict(
        listed(
            run.sql(
                "SELECT product, count(DISTINCT holder_id) FROM loan_docs GROUP BY 1"
            )
        )
    )
    for product, estimate in listed(
        run["count_distinct_approx"], "product", "approx_holders"
    ):
        assert estimate == pytest.approx(exact_counts[product], rel=0.03)


def test_custom_sink_writes_at_most_one_partial_chunk_per_task(spark, run):
    chunk_sizes = to_multiset(run["custom_sink_writer"], "chunk_id", "chunk_rows")
    assert all(
        reported_size == actual_size <= 600
        for (_, reported_size), actual_size in chunk_sizes.items()
    )
    assert (
        sum(actual_size < 600 for actual_size in chunk_sizes.values())
        <= spark.sparkContext.defaultParallelism
    )


def test_p95_is_an_observed_delay_within_rank_tolerance(run):
    delays = listed(run.sql(REPORT_DELAYS), "stream_id", "report_day", "delay")
    for stream_id, day, p95 in listed(
        run["flow_latency_series"], "stream_id", "report_day", "p95_delay"
    ):
        group_delays = [delay for *key, delay in delays if key == [stream_id, day]]
        assert p95 in group_delays
        assert sum(delay <= p95 for delay in group_delays) >= 0.94 * len(group_delays)
        assert sum(delay < p95 for delay in group_delays) <= 0.96 * len(group_delays)


@pytest.mark.parametrize(
    ("name", "column"),
    [("flat_json_messages", "msg_value"), ("search_index_actions", "doc")],
)
def test_flat_documents_contain_expected_fields_and_preserve_precision(
    run, name, column
):
    for json_text, field_names, balance in listed(
        run[name], column, "members", "balance"
    ):
        document = json.loads(json_text, parse_float=lambda literal: [literal])
        assert ",".join(sorted(document)) == field_names
        assert document.get("balance") == (None if balance is None else [str(balance)])


def test_nested_documents_contain_required_objects(run):
    for json_text, has_limits in listed(
        run["nested_json_messages"], "doc", "has_limits"
    ):
        document = json.loads(json_text)
        assert isinstance(document["owner"], dict) and isinstance(
            document["state"], dict
        )
        assert ("limits" in document) == has_limits
        assert set(document.get("limits", ())) <= {"daily", "mode"}


def test_fragments_are_short_highlighted_excerpts(run):
    summaries = dict(listed(run.sql("SELECT doc_id, summary FROM loan_docs")))
    for doc_id, fragment in listed(run["search_documents"], "doc_id", "fragment"):
        excerpt = re.sub("</?em>", "", fragment)
        highlighted_terms = {
            term.lower() for term in re.findall("<em>(.*?)</em>", fragment)
        }
        assert excerpt in summaries[doc_id] and len(excerpt) <= 110
        assert highlighted_terms and highlighted_terms <= {
            "overdue",
            "collateral",
            "guarantor",
        }


def test_durations_are_not_negative(run):
    assert all(
        duration >= 0 for duration in values(run["stream_flow_feedback"], "duration_ms")
    )


def test_published_envelopes_batch_rows_under_unique_keys(run):
    row_counts = to_multiset(
        run["stream_flow_to_topic"], "key_stem", "msg_key", "msg_tuples"
    )
    assert all(
        key.startswith(f"{prefix}...") and size == count <= 50
        for (prefix, key, size), count in row_counts.items()
    )
    assert row_counts.total() >= 45 * len(row_counts)


def test_router_rewrites_only_namespace_in_message_body(run):
    bodies = {
        row[:3]: row[3]
        for row in listed(run.sql("SELECT * EXCLUDE (msg_key) FROM topic_messages"))
    }
    routed_messages = run["stream_router"].to_pylist()
    for message in routed_messages:
        body = bodies[message["topic"], message["partition_no"], message["msg_offset"]]
        if message["out_namespace"] is None:
            assert message["out_value"] == body
        else:
            expected = json.loads(body)
            expected["schema"]["namespace"] = message["out_namespace"]
            assert json.loads(message["out_value"]) == expected
        assert message["out_key"].startswith(message["key_stem"] + "...")
    assert len({message["out_key"] for message in routed_messages}) == len(
        routed_messages
    )

"""Tests for data skew handling and the query plans required at scale."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, lag, spark_partition_id

from tailrace.functions.columns import create_literal_df
from tailrace.operators.lookups import fetch_matching, lookup, unmatched
from tailrace.operators.ordering import build_skew_chunk_column, with_lag_lead
from tailrace.operators.scaling import collect_bounded
from tailrace.queries.catalog import all_queries
from tailrace.session import get_shared_dir, new_work_dir
from tests.support import to_multiset, listed, get_query_plan, values


def make_skewed_df(spark, hot_key: str):
    """Return 120,000 rows, half with ``hot_key`` and the rest evenly distributed across other keys."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "id", f"int(if(id % 2 = 0, {hot_key}, id % 5000)) AS k"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("hot", "how"), [("6", "inner"), ("6", "left"), ("NULL", "left"), ("-1", "left")]
)
def test_lookup_distributes_hot_key_across_partitions(spark, hot, how):
    df = make_skewed_df(spark, hot)
    lookup_df = spark.range(4000).selectExpr("id AS k", "-id AS found")
    joined_df = lookup(df, lookup_df, ["k"], how=how)
    assert to_multiset(joined_df, "id", "found") == to_multiset(
        df.join(lookup_df, "k", how), "id", "found"
    )
    assert largest_partition_fraction(joined_df) < 0.35


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_handles_different_hot_keys_on_each_side(spark, how):
    df = make_skewed_df(spark, "-1").union(
        create_literal_df(spark, "id bigint, k int", [(-5, 6), (-6, None)])
    )
    lookup_df = spark.range(60_000, numPartitions=3).selectExpr(
        "if(id < 50000, 6, id - 50000) AS k", "id AS found"
    )
    joined_df = lookup(df, lookup_df, ["k"], how=how)
    assert "_table_salt" in get_query_plan(joined_df)
    assert to_multiset(joined_df, "id", "found") == to_multiset(
        df.join(lookup_df, "k", how), "id", "found"
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_semi_and_anti_joins_split_hot_key_without_losing_rows(spark):
    skewed_df = make_skewed_df(spark, "6")
    keys_df = create_literal_df(spark, "k bigint", [(6,), (6,), (7,), (None,)])
    matched_df = fetch_matching(skewed_df, keys_df, ["k"])
    unmatched_df = unmatched(skewed_df, keys_df, ["k"])
    assert (matched_df.count(), unmatched_df.count()) == (60_024, 59_976)
    assert largest_partition_fraction(matched_df) < 0.6


def test_large_lookup_table_is_prefiltered_with_broadcast_semi_join(spark):
    df = create_literal_df(spark, "k bigint", [(1,), (1,), (-1,)])
    joined_df = lookup(
        df,
        spark.range(3_000_000).selectExpr("id AS k", "id * 2 AS found"),
        ["k"],
        unique=True,
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == Counter([(1, 2), (1, 2), (-1, None)])


@pytest.mark.parametrize("chunk_size", [1, 3, 10])
def test_lag_and_lead_cross_chunk_boundaries(spark, chunk_size):
    rng = random.Random(chunk_size)
    groups = {
        g: [(n, rng.choice([None, n])) for n in sorted(rng.sample(range(90), 40))]
        for g in "ab"
    }
    offsets = {"back": -1, "far_back": -4, "ahead": 2}
    expected = [
        (
            g,
            n,
            v,
            *[
                rows[i + offset][1] if 0 <= i + offset < len(rows) else None
                for offset in offsets.values()
            ],
        )
        for g, rows in groups.items()
        for i, (n, v) in enumerate(rows)
    ]
    input_df = create_literal_df(
        spark, "g string, n int, v int", [row[:3] for row in expected]
    )
    chunk_col = expr(f"if(g = 'a', n DIV {chunk_size}, NULL)")
    assert to_multiset(
        with_lag_lead(input_df, "v", offsets, ["n"], chunk_col, ["g"])
    ) == Counter(expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_group_is_sorted_in_small_chunks(spark):
    df = make_skewed_df(spark, "6").withColumn("n", expr("id * id"))
    chunk_col = build_skew_chunk_column(df, ["k"], "n")
    chunk_sizes = dict(listed(df.groupBy(chunk_col).count()))
    assert chunk_sizes.pop(None) == 60_000 and max(chunk_sizes.values()) < 3_000
    expected_df = df.withColumn(
        "previous", lag("id").over(Window.partitionBy("k").orderBy("n"))
    )
    assert to_multiset(
        with_lag_lead(df, "id", {"previous": -1}, ["n"], chunk_col, ["k"])
    ) == to_multiset(expected_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_work_dir_uses_shared_storage_and_rejects_local_disk_on_cluster(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://cluster/tables"},
        sparkContext=cluster_context,
    )
    assert get_shared_dir(cluster_session).startswith("hdfs://cluster/tables/")
    cluster_session.conf["spark.sql.warehouse.dir"] = "file:/local/disk"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_query_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def test_snapshot_pushes_down_filters_and_preaggregates_before_single_shuffle(plan):
    query_plan = plan("snapshot_time_range")
    assert "GreaterThanOrEqual(ums_ts_" in query_plan and "Not(In(ums_op_" in query_plan
    assert "partial_min" in query_plan and query_plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["cast_lenient", "decode_envelope_cells", "explode_json_objects"]
)
def test_decoding_parses_body_once_without_shuffle_or_python_udf(plan, name):
    query_plan = plan(name)
    assert "Exchange" not in query_plan and "Python" not in query_plan
    # One from_json call parses the body; the other parses the header of messages with a blank key.
    assert query_plan.count("from_json(") == 2


def test_scans_prune_columns_and_nested_fields(plan):
    assert "note" not in plan("current_state_enriched")
    assert "repayments:array<struct<state:string>>" in plan("lookup_document_store")
    assert "StringStartsWith(cache_key,tier:)" in plan("lookup_key_value")


@pytest.mark.parametrize("name", ["top_documents", "search_documents"])
def test_ranking_queries_avoid_global_sort(plan, name):
    query_plan = plan(name)
    assert (
        "TakeOrderedAndProject" in query_plan
        and "rangepartitioning" not in query_plan
        and "NestedLoop" not in query_plan
    )

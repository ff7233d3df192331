import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from tailrace.functions.columns import create_literal_df
from tailrace.operators.changes import filter_effective_changes
from tailrace.session import run_concurrently
from tailrace.storage import keyed, tables
from tailrace.storage.keyed import KeyedTable, PlainTable
from tailrace.storage.staging import Staging
from tailrace.storage.tables import AppendTable
from tests.support import (
    NOON,
    TARGET_SCHEMA,
    to_multiset,
    changes,
    listed,
    get_query_plan,
    values,
)


def list_data_folders(path: str) -> set[Path]:
    return set(Path(path, "data").iterdir())


def make_large_target(spark):
    return spark.range(20_000).selectExpr(
        "int(id) AS k", "md5(string(id)) AS v", "1L AS ums_id_", "1 AS ums_active_"
    )


def test_concurrent_appends_do_not_lose_rows(spark, home):
    run_concurrently(
        spark,
        [
            partial(AppendTable(spark, home).append, spark.range(n, n + 1))
            for n in range(12)
        ],
    )
    assert sorted(values(AppendTable(spark, home).read(), "id")) == list(range(12))


def test_timestamp_and_binary_widen_to_string_using_cell_encoding(spark, home):
    table = AppendTable(spark, home)
    table.append(create_literal_df(spark, "v timestamp", [(NOON,)]))
    table.append(create_literal_df(spark, "v binary", [(b"\xff",)]))
    assert sorted(values(table.read(), "v")) == ["/w==", "2025-03-01 12:00:00"]


def test_arbitrary_partition_values_round_trip(spark, home):
    partition_values = [
        "north",
        "007",
        "",
        None,
        " a/b=c% ",
        "日本",
        "x" * 500,
        "*",
        "all",
    ]
    table = AppendTable(spark, home, ["v"])
    table.append(
        create_literal_df(spark, "v string", [(value,) for value in partition_values])
    )
    assert Counter(values(table.read(), "v")) == Counter(partition_values)
    assert list(Path(home).glob("data/*/v=north/*.parquet"))


def test_merge_rewrites_only_affected_buckets_and_read_needs_no_shuffle_or_sort(
    spark, home
):
    table = KeyedTable(spark, home, ["k"], min_buckets=16)
    table.merge(make_large_target(spark))
    files_before = set(table.read().inputFiles())
    for version in (2, 3, 4):
        table.merge(
            create_literal_df(
                spark, TARGET_SCHEMA, [(0, "tie", 1, 1), (1, "newer", version, 1)]
            )
        )
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 16
        and len(files_after - files_before) == 2
    )
    assert not re.search("Exchange|Sort", get_query_plan(table.read()))
    assert listed(table.read().filter("v IN ('tie', 'newer')")) == [(1, "newer", 4, 1)]
    assert table.read().count() == 20_000 and len(table.unused_folders()) == 1


def test_bucket_count_grows_with_table_size(spark, home, monkeypatch):
    table = KeyedTable(spark, home, ["k"], min_buckets=1)
    table.merge(make_large_target(spark))
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 200_000)
    for key in (1, 2):
        table.merge(create_literal_df(spark, TARGET_SCHEMA, [(key, "newer", 2, 1)]))
    assert table.notes()["buckets"] > 2 and to_multiset(
        table.read(), "ums_id_"
    ) == Counter({(1,): 19_998, (2,): 2})


def test_numeric_key_widens_without_duplicates_but_cannot_become_string(spark, home):
    def make_df(key_type, balance_type, version):
        columns = (
            f"CAST(id AS {key_type}) AS k",
            f"CAST(1.5 AS {balance_type}) AS balance",
            f"{version}L AS ums_id_",
        )
        return spark.range(10 // version).selectExpr(*columns, "1 AS ums_active_")

    table = KeyedTable(spark, home, ["k"])
    table.merge(make_df("bigint", "decimal(18,4)", 1))
    table.merge(make_df("decimal(38,18)", "decimal(38,18)", 2))
    assert sorted(listed(table.read(), "k", "balance", "ums_id_")) == [
        (k, 1.5, 1 + (k < 5)) for k in range(10)
    ]
    with pytest.raises(ValueError, match="the key k cannot change"):
        table.merge(make_df("string", "double", 3))


def test_small_batch_is_broadcast_to_avoid_shuffling_large_target(spark, home):
    table = KeyedTable(spark, home, ["k"])
    table.merge(make_large_target(spark))
    table.merge(create_literal_df(spark, TARGET_SCHEMA, [(1, "pending", 5, 1)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        effective_df = filter_effective_changes(
            changes(spark, [(3, "u", 1, "stale"), (3, "u", 2, "fresh")]),
            table.read(),
            ["k"],
        )
        assert get_query_plan(effective_df).count("BroadcastHashJoin LeftSemi") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert values(effective_df, "v") == ["fresh"]


def test_row_keeps_original_partition_across_merges(spark, home):
    table = KeyedTable(spark, home, ["k"], ["v"])
    for version, partition in enumerate(["", "b", "c"]):
        table.merge(
            create_literal_df(spark, TARGET_SCHEMA, [(1, partition, version, 1)])
        )
    assert listed(table.read()) == [(1, "", 2, 1)]
    with pytest.raises(ValueError, match="ums_active_"):
        table.merge(create_literal_df(spark, "k int, v string, ums_id_ bigint", []))


def test_key_is_stored_in_one_partition_and_filter_prunes_partitions(spark, home):
    table = KeyedTable(spark, home, ["k"], ["v"], min_buckets=1)
    table.merge(
        make_large_target(spark).selectExpr(
            "k", "if(k < 9, 'mill', 'quay') AS v", "ums_id_", "ums_active_"
        )
    )
    table.merge(create_literal_df(spark, TARGET_SCHEMA, [(1, "moved", 2, 1)]))
    assert {path.name for path in Path(home).rglob("v=*")} == {"v=mill", "v=quay"}
    filtered_df = table.read().filter("v = 'mill'")
    assert re.search(r"PartitionFilters: .*v#\d+ = mill", get_query_plan(filtered_df))
    assert to_multiset(filtered_df, "ums_id_") == Counter({(1,): 8, (2,): 1})


def test_plain_table_applies_last_write_wins_and_hard_deletes(spark, home):
    table = PlainTable(spark, home, ["k"])
    schema = "k int, v string, gone boolean"
    table.put(
        create_literal_df(
            spark, schema, [(1, "z", False), (2, "z", False), (3, "z", True)]
        ),
        removed="gone",
    )
    table.put(
        create_literal_df(spark, schema, [(1, "a", False), (2, "a", True)]),
        removed="gone",
    )
    assert listed(table.read()) == [(1, "a")]


def test_staging_partitions_rows_and_cleans_up_only_its_own_files(spark, home):
    Path(home, "staging", "foreign").mkdir(parents=True)
    df = spark.range(-2, 12)
    with Staging(spark, home) as staging:
        partitions = staging.split(df, df.id)
        assert partitions.numbers == list(range(-2, 12))
        assert (
            values(partitions.part(-1), "id"),
            partitions.part(99).count(),
            partitions.whole().count(),
        ) == ([-1], 0, 14)
    assert [path.name for path in Path(home, "staging").iterdir()] == ["foreign"]

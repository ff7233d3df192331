import logging
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tailrace.functions.columns import create_literal_df
from tailrace.functions.keys import KeyPart
from tailrace.functions.times import utc
from tailrace.operators import lookups
from tailrace.operators.projection import project_output, run_sql, sql_step
from tailrace.operators.validity import Validity
from tailrace.plans.steps import (
    CellLookup,
    Custom,
    KeyValueLookup,
    Lookup,
    Query,
    Select,
    Union,
    UnionLookup,
    apply_steps,
)
from tests.support import NOON, to_multiset, changes, listed, values


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, "k int", [(1,), (2,), (None,)])


@pytest.fixture
def table(spark):
    records = [(1, "a", None), (1, "b", 0), (3, "c", 1), (None, "d", 1)]
    return create_literal_df(spark, "k bigint, name string, rank int", records)


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [(2, None), (None, None)]),
        ("right", [(None, "c"), (None, "d")]),
    ],
)
def test_lookup_returns_one_row_per_match_and_never_matches_null_keys(
    rows, table, how, unmatched
):
    assert to_multiset(lookups.lookup(rows, table, ["k"], ["name"], how)) == Counter(
        [(1, "a"), (1, "b"), *unmatched]
    )


def test_ranked_and_aggregate_lookups_preserve_row_count(rows, table):
    unmatched = [(2, None), (None, None)]
    best_match_df = apply_steps(
        rows, [Lookup("names", ["k"], ["name"], prefer=["rank"])], {"names": table}
    )
    assert to_multiset(best_match_df) == Counter([(1, "b"), *unmatched])
    assert to_multiset(
        lookups.lookup_aggregate(rows, table, ["k"], ["count(*) AS n"])
    ) == Counter([(1, 2), *unmatched])


def test_fetch_matching_does_not_fan_out_on_duplicate_input_keys(rows, table):
    matched_df = lookups.fetch_matching(table, rows.union(rows), {"k": "k * 2 - 1"})
    assert sorted(values(matched_df, "name")) == ["a", "b", "c"]


def test_lookup_rejects_invalid_configuration(rows, table):
    with pytest.raises(ValueError, match="rename"):
        lookups.lookup(rows, table, ["k"], ["name AS K"])
    with pytest.raises(ValueError, match="at least one key"):
        lookups.lookup(rows, table, [])
    with pytest.raises(ValueError, match="unknown table"):
        apply_steps(rows, [Lookup("absent", ["k"])], {"names": table})


@pytest.mark.parametrize(("zero_numbers", "version"), [(True, 0), (False, None)])
def test_union_lookup_fills_missing_columns(spark, table, zero_numbers, version):
    union_df = apply_steps(
        changes(spark, [(5, "u", 3, "x")]),
        [UnionLookup("t", ["k"], zero_numbers)],
        {"t": table},
    )
    expected = [(5, NOON, "u", 3, "x"), (version, None, "i", 3, None)]
    assert to_multiset(union_df.drop("ums_position_")) == Counter(expected)


def test_cell_lookup_uses_latest_cell_in_column_family(spark, rows):
    earlier = utc("2025-01-01")
    cells_df = create_literal_df(
        spark,
        "row_key string, family string, qualifier string, cell_ts timestamp, cell_value string",
        [
            ("r1", "cf", "n", earlier, "1"),
            ("r1", "cf", "n", NOON, "n/a"),
            ("r2", "old", "n", NOON, "2"),
            ("rN/A", "cf", "n", NOON, "3"),
        ],
    )
    result_df = apply_steps(
        rows,
        [CellLookup("cells", ["r", KeyPart("k")], "cf", {"n": "number int"})],
        {"cells": cells_df},
    )
    assert dict(listed(result_df)) == {1: None, 2: None, None: 3}


def test_key_value_lookup_casts_json_fields_independently(spark, rows):
    entries = [
        ("j:1", '{"n":"x","s":"a"}'),
        ("j:2", '{"n":2,"s":"b"'),
        ("j:N/A", '{"n":"3"}'),
        ("1", '{"n":4}'),
    ]
    tables = {"cache": create_literal_df(spark, "key string, value string", entries)}
    result_df = apply_steps(
        rows,
        [
            KeyValueLookup(
                "cache", ["j:", KeyPart("k")], {"n": "n int", "s": "s string"}
            )
        ],
        tables,
    )
    assert to_multiset(result_df) == Counter(
        [(1, None, "a"), (2, None, None), (None, 3, None)]
    )


def test_sql_step_propagates_system_columns_but_run_sql_does_not(spark):
    changes_df = changes(spark, [(1, "i", 1, "{a}"), (2, "u", 1, "b")])
    sql = "-- shout\nselect distinct upper(v) AS big, ums_op_ from t where v = '{a}' -- braces\n;"
    selected_df = sql_step(changes_df, sql, "t")
    assert selected_df.columns == [
        "big",
        "ums_op_",
        "ums_id_",
        "ums_ts_",
        "ums_position_",
    ]
    assert listed(selected_df, "big", "ums_id_") == [("{A}", 1)]
    assert listed(
        run_sql(
            "WITH u AS (SELECT * FROM t) SELECT k, count(*) FROM u GROUP BY 1",
            {"t": changes_df},
        )
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "sql",
    [
        "WITH u AS (SELECT k FROM t) SELECT * FROM u",
        "SELECT k, count(*) FROM t GROUP BY k",
        "SELECT k, count(*) FROM t GROUP BY ALL",
        "SELECT v FROM t ORDER BY 1 LIMIT 1",
        "SELECT v FROM t UNION SELECT v FROM t",
    ],
)
def test_sql_step_raises_when_adding_system_columns_would_change_semantics(spark, sql):
    with pytest.raises(ValueError, match="must select"):
        sql_step(changes(spark, []), sql, "t")


def test_union_preserves_system_columns_in_each_branch(spark):
    changes_df = changes(spark, [(1, "i", 1, "a"), (2, "u", 2, "a")])
    branches = ["SELECT v FROM increment WHERE k = 1", "SELECT v FROM increment"]
    assert sorted(values(apply_steps(changes_df, [Union(branches)]), "ums_id_")) == [
        1,
        1,
        2,
    ]
    assert sorted(
        values(apply_steps(changes_df, [Union(branches, distinct=True)]), "ums_id_")
    ) == [1, 2]


def test_project_output_renames_fields_and_rejects_unknown_or_duplicate_names(spark):
    changes_df = (
        changes(spark, []).drop("ums_position_").withColumn("ums_uid_", lit("u"))
    )
    assert project_output(changes_df, " K : key,v").columns == [
        "key",
        "v",
        "ums_id_",
        "ums_ts_",
        "ums_op_",
    ]
    assert "ums_uid_" not in project_output(changes_df, None).columns
    assert "ums_uid_" in project_output(changes_df, "k", keep_uid=True).columns
    with pytest.raises(ValueError, match="unknown field 'missing'"):
        project_output(changes_df, "k,missing")
    with pytest.raises(ValueError, match="two fields"):
        project_output(changes_df, "k:x,v:x")


def test_preview_logs_each_step_without_changing_result(rows, table, caplog):
    steps = [
        Select("SELECT k + 1 AS k FROM increment"),
        Custom(
            lambda df, settings: df.filter(col("k") > settings["above"]), {"above": 2}
        ),
        Query("SELECT name FROM increment JOIN names USING (k)"),
    ]
    with caplog.at_level(logging.INFO, "tailrace"):
        previewed_df = apply_steps(rows, steps, {"names": table}, preview_rows=2)
    assert (
        listed(previewed_df)
        == listed(apply_steps(rows, steps, {"names": table}))
        == [("c",)]
    )
    assert len(caplog.messages) == 3 and "name='c'" in caplog.messages[-1]


def test_invalid_rows_are_held_until_timeout_at_second_precision(spark):
    timestamps = [utc("2025-03-01 10:00:00.900"), utc("2025-03-01 10:00:01")]
    records = [
        (timestamps[0], "", 0),
        (timestamps[1], None, 0),
        (timestamps[0], " ", 0),
        (timestamps[0], None, None),
    ]
    df = create_literal_df(spark, "ums_ts_ timestamp, s string, n int", records)
    reference_time = utc("2025-03-01 10:01:00.500")
    dispositions = [
        Validity(["s", "n"], mode, 60, "alert").disposition(reference_time).alias(mode)
        for mode in ("all", "any")
    ]
    expected = [
        ("alert", "send"),
        ("hold", "send"),
        ("send", "send"),
        ("alert", "alert"),
    ]
    assert listed(df.select(*dispositions)) == expected
    with pytest.raises(ValueError, match="timeout"):
        Validity(["s"], on_timeout="retry")


def test_distinct_union_deduplicates_redelivered_records(spark):
    changes_df = changes(spark, [(1, "i", 1, "A"), (1, "i", 1, "A")]).withColumn(
        "ums_uid_", col("ums_position_.ums_uid_")
    )
    assert listed(
        apply_steps(changes_df, [Union(["SELECT k FROM increment"], distinct=True)]),
        "ums_uid_",
    ) == [("000000",)]

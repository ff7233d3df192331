from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tailrace.functions.columns import create_literal_df
from tailrace.functions.times import TimeRange, utc
from tailrace.operators import changes as ops
from tailrace.operators.reconcile import audit_target
from tailrace.plans.checks import DataCheck, run_data_check
from tests.support import TARGET_SCHEMA, to_multiset, changes, listed

KEY = ["k"]
INT64_BOUNDS = (-(2**63), 2**63 - 1)


def test_compaction_keeps_deletes_and_snapshot_drops_them(spark):
    changes_df = changes(
        spark,
        [
            (1, "i", 1, "A"),
            (3, "u", 1, "C"),
            (2, "u", 1, "B"),
            (1, "i", 2, "A"),
            (2, "D", 2, "A"),
            (9, "u", None, "X"),
        ],
    )
    assert to_multiset(
        ops.compact_changes(changes_df, KEY), "k", "ums_id_", "v"
    ) == Counter([(1, 3, "C"), (2, 2, "A")])
    assert listed(ops.build_snapshot(changes_df, KEY), "k", "v") == [(1, "C")]


def test_compaction_ignores_before_images_and_breaks_ties_by_earliest_log_position(
    spark,
):
    changes_df = changes(
        spark,
        [
            (2, "B", 1, "old"),
            (2, "u", 1, "z first"),
            (2, "u", 1, "a second"),
            (5, "b", 2, "alone"),
        ],
    )
    assert listed(ops.compact_changes(changes_df, KEY), "k", "v") == [(1, "z first")]


def test_compaction_handles_extreme_versions_and_unorderable_columns(spark):
    changes_df = changes(
        spark, [(version, "u", 1, "x") for version in (0, *INT64_BOUNDS)]
    )
    changes_df = changes_df.withColumn("m", expr("map(1, ums_id_)"))
    assert listed(ops.compact_changes(changes_df, KEY), "m[1]") == [
        (max(INT64_BOUNDS),)
    ]


def test_composite_keys_do_not_collide(spark):
    changes_df = changes(spark, [(1, "i", 1, "1_2"), (2, "i", 11, "2")])
    assert ops.compact_changes(changes_df, ["k", "v"]).count() == 2


def test_compaction_requires_key_and_system_columns(spark):
    changes_df = changes(spark, [])
    with pytest.raises(ValueError, match="ums_op_"):
        ops.compact_changes(changes_df.drop("ums_op_"), KEY)
    with pytest.raises(ValueError, match="at least one key"):
        ops.compact_changes(changes_df, [])


def test_upsert_replaces_entire_row_only_for_strictly_higher_version(spark):
    target_df = create_literal_df(
        spark,
        TARGET_SCHEMA,
        [(1, "A", 5, 1), (2, "A", 7, 0), (3, "A", 5, 1), (5, "A", 5, 1)],
    )
    changes_df = changes(
        spark,
        [
            (5, "u", 1, "B"),
            (8, "i", 2, "C"),
            (6, "u", 3, None),
            (7, "d", 4, "A"),
            (6, "u", 4, "B"),
        ],
    )
    assert sorted(listed(ops.apply_changes(target_df, changes_df, KEY))) == [
        (1, "A", 5, 1),
        (2, "C", 8, 1),
        (3, None, 6, 1),
        (4, "A", 7, 0),
        (5, "A", 5, 1),
    ]
    actions_df = ops.classify_changes(
        ops.compact_changes(changes_df, KEY), target_df, KEY
    )
    assert dict(listed(actions_df, "k", "action")) == {
        1: "stale",
        2: "update",
        3: "update",
        4: "insert",
    }


def test_insert_only_columns_keep_existing_value_even_if_null(spark):
    target_df = create_literal_df(spark, TARGET_SCHEMA, [(1, None, 1, 1)])
    merged_df = ops.apply_changes(
        target_df,
        changes(spark, [(2, "u", 1, "B"), (2, "i", 2, "B")]),
        KEY,
        fixed=["v"],
    )
    assert sorted(listed(merged_df)) == [(1, None, 2, 1), (2, "B", 2, 1)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    history=st.lists(
        st.tuples(
            st.sampled_from("iudb"),
            st.integers(0, 3),
            st.none() | st.text("ab", max_size=2),
        )
    ),
    chance=st.randoms(use_true_random=False),
)
def test_upsert_is_idempotent_and_independent_of_order_and_batching(
    spark, history, chance
):
    changelog = [(version, *change) for version, change in enumerate(history)]
    expected = {
        k: (k, v, version, int(op != "d"))
        for version, op, k, v in changelog
        if op != "b"
    }

    events = changelog * 2
    chance.shuffle(events)
    split_index = chance.randint(0, len(events))
    target_df = create_literal_df(spark, TARGET_SCHEMA, [])
    for batch in (events[:split_index], events[split_index:]):
        target_df = ops.apply_changes(target_df, changes(spark, batch), KEY)
    assert to_multiset(target_df) == Counter(expected.values())


def test_updates_pair_with_their_first_before_image_or_are_dropped(spark):
    changes_df = changes(
        spark,
        [
            (1, "i", 1, "A"),
            (2, "u", 1, "B"),
            (2, "b", 1, "A"),
            (2, "b", 1, "?"),
            (2, "d", 1, "B"),
            (3, "u", 1, "C"),
        ],
    )
    paired_df = ops.pair_before_after(changes_df, ["v"])
    assert to_multiset(paired_df, "ums_op_", "v", "ums_b_v") == Counter(
        [("i", "A", None), ("u", "B", "A"), ("d", "B", None)]
    )
    assert listed(
        ops.deduplicate_updates(changes_df.union(changes_df), ["v"]),
        "before.v",
        "after.v",
    ) == [("A", "B")]


def test_audit_reports_first_applicable_finding(spark):
    changes_df = changes(
        spark, [(5, "d" if k in (3, 6) else "u", k, " A") for k in range(1, 8)]
    )
    target_rows = [
        (1, "?", 6, 0),
        (2, "A", 5, 0),
        (3, "A", 4, 1),
        (4, "a", 5, 1),
        (5, "A ", 4, 2),
    ]
    findings_df = audit_target(
        changes_df, create_literal_df(spark, TARGET_SCHEMA, target_rows), KEY, ["v"]
    )
    expected = [
        "ahead",
        "missing",
        "unexpected",
        "mismatch",
        "match",
        "match",
        "missing",
    ]
    assert sorted(listed(findings_df, "k", "finding")) == list(enumerate(expected, 1))


def test_data_check_reports_only_differences_beyond_tolerance(spark, home):
    start_ts = utc("2025-03-01")
    jittered_ts = utc("2025-03-01 00:00:00.9")
    end_ts = utc("2025-03-02")
    source_df = create_literal_df(
        spark,
        "k int, d decimal(9,4), create_ts timestamp, update_ts timestamp",
        [
            (1, None, start_ts, None),
            (2, None, start_ts, None),
            (4, Decimal("1.0025"), end_ts, start_ts),
            (5, None, start_ts, end_ts),
        ],
    )
    sink_df = create_literal_df(
        spark,
        "k int, d decimal(9,4), ums_ts_ timestamp, ums_active_ int",
        [
            (1, None, start_ts, 0),
            (2, Decimal(0), start_ts, 1),
            (3, None, start_ts, 1),
            (4, Decimal("1.0015"), jittered_ts, 1),
        ],
    )
    diff_df, summary_df = run_data_check(
        source_df,
        sink_df,
        DataCheck(KEY, ["d"], TimeRange.half_open(start_ts, end_ts)),
        home,
    )
    assert sorted(listed(diff_df, "k", "side", "error_type")) == [
        (1, "source", "missing"),
        (2, "sink", "mismatch"),
        (2, "source", "mismatch"),
        (3, "sink", "unexpected"),
    ]
    assert summary_df.first().asDict() == {
        "source_rows": 3,
        "sink_rows": 3,
        "missing": 1,
        "unexpected": 1,
        "mismatch": 1,
    }

import re
from datetime import date
from pathlib import Path

import pytest

from tailrace.functions.times import TimeRange, utc
from tailrace.model import INCREMENT_PROTOCOL, INITIAL_PROTOCOL
from tailrace.operators.plain_json import JsonSchema, Leaf
from tailrace.plans.backfill import Backfill, CustomSource, Replay, run_backfill
from tailrace.sinks.tables import ParquetFolder, TableUpsert
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed, accepted
from tailrace.storage.archive import Archive, select_archivable_messages
from tailrace.storage.tables import AppendTable
from tests.support import (
    NAMESPACE,
    TABLE,
    TARGET_SCHEMA,
    to_multiset,
    crash_before_commit,
    item_changes,
    listed,
    messages,
    get_query_plan,
    values,
)

ITEM_SCHEMA = "k int, v string"


@pytest.fixture
def archive(spark, home):
    return Archive(spark, f"{home}/archive")


def make_change_message(
    variant: str, event_time: str, protocol: str = INCREMENT_PROTOCOL
) -> tuple[str, str]:
    return f"{protocol}.{TABLE}.{variant}", item_changes(
        (1, "i", 1, variant), at=event_time
    )


def test_messages_are_partitioned_by_table_protocol_and_verdict(spark, archive):
    archive.append(
        select_archivable_messages(
            messages(spark, [item_changes((1, "i", 1, "A")), "unreadable"])
        )
    )
    partitions = {
        "/".join(path.parts[-9:-1])
        for path in Path(archive.root, "data").rglob("*.parquet")
    }
    table_path = f"db=mysql.test.shop/table_name=item/version=1/db_shard=0/table_shard=0/protocol={INCREMENT_PROTOCOL}"
    assert partitions == {
        f"arrival_day=2025-03-01/{table_path}/verdict={verdict}"
        for verdict in ("right", "wrong")
    }


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        ("*.*.*", ["10.0.0", "10.0.1"]),
        ("9.*.*", ["9.0.0"]),
        ("*.0.1", ["10.0.1"]),
        ("beta.*.*", ["beta.0.0"]),
    ],
)
def test_replay_prunes_files_by_version_protocol_and_time_range(
    spark, archive, variant, expected
):
    candidates = [
        make_change_message(name, "2025-03-02")
        for name in ("9.0.0", "10.0.0", "10.0.1", "beta.0.0")
    ]
    excluded = [
        make_change_message("10.1.0", "2025-03-03"),
        make_change_message("10.0.0", "2025-03-02", INITIAL_PROTOCOL),
        make_change_message("11.0.0", "undated"),
    ]
    archive.append(select_archivable_messages(messages(spark, candidates + excluded)))
    replay = Replay(
        archive.root,
        EnvelopeFeed(f"{TABLE}.{variant}", ITEM_SCHEMA),
        [INCREMENT_PROTOCOL],
    )
    for path in Path(archive.root, "data").rglob("*.parquet"):
        if not {
            f"version={expected[0].split('.')[0]}",
            f"protocol={INCREMENT_PROTOCOL}",
        } <= set(path.parts):
            path.write_text("corrupted on purpose, so that opening it fails")
    replayed_df = accepted(replay.decode(spark, TimeRange("2025-03-01", "2025-03-02")))
    assert re.search(
        r"PartitionFilters: .*version.*\nPushedFilters: .*min_ts",
        get_query_plan(replayed_df),
    )
    assert sorted(values(replayed_df, "v")) == expected
    assert not replay.decode(spark, TimeRange("2025-03-04", "2025-03-05")).inputFiles()


def test_plain_json_is_replayed_without_version_filtering(spark, archive):
    namespace = "kafka.test.shop.event.*.*.*"
    archive.append(
        select_archivable_messages(
            messages(
                spark,
                [(f"{INCREMENT_PROTOCOL}.{namespace}", '{"id":1,"time":"20250301"}')],
            )
        )
    )
    feed = JsonFeed(
        namespace, JsonSchema([Leaf("id", "id int"), Leaf("time", "ums_ts_ timestamp")])
    )
    assert values(
        accepted(Replay(archive.root, feed).decode(spark, TimeRange())), "id"
    ) == [1]


def test_compaction_preserves_data_recovers_from_crash_and_skips_current_day(
    spark, archive
):
    for offset, day in enumerate(
        ["2025-03-01", "2025-03-01", "2025-03-01", "2025-03-02", "2025-03-02"]
    ):
        archive.append(
            select_archivable_messages(
                messages(spark, [item_changes((1, "i", 1, "A"))], offset, utc(day))
            )
        )
    today = date(2025, 3, 2)
    expected_rows = to_multiset(archive.read())
    files_before = dict(listed(archive.manifest(), "path", "arrival_day"))

    with crash_before_commit("archive"):
        archive.compact(today)
    assert to_multiset(archive.read()) == expected_rows
    assert [archive.compact(today), archive.compact(today)] == [3, 0]

    assert to_multiset(archive.read()) == expected_rows
    files_after = dict(listed(archive.manifest(), "path", "messages"))
    assert sorted(files_after.values()) == [1, 1, 3]
    assert {path for path, day in files_before.items() if day == today} < set(
        files_after
    )
    assert {
        path for path in files_before if Path(archive.root, "data", path).exists()
    } < set(files_after)


def test_compaction_lists_but_does_not_delete_replaced_directories_from_earlier_runs(
    spark, archive
):
    for offset in (0, 1):
        archive.append(
            select_archivable_messages(
                messages(spark, [item_changes((1, "i", 1, "A"))], offset)
            )
        )
    assert Archive(spark, archive.root).compact(date(2025, 3, 2)) == 2
    assert [Path(folder).exists() for folder in archive.unused_folders()] == [
        True,
        True,
    ]
    assert sorted(values(archive.read(), "msg_offset")) == [0, 1]


@pytest.mark.usefixtures("no_broadcasts")
def test_large_partition_is_compacted_into_multiple_files(spark, archive):
    for start_offset in range(0, 120, 20):
        archive.append(
            select_archivable_messages(
                messages(spark, [item_changes((1, "i", 1, "A"))] * 20, start_offset)
            )
        )
    total_bytes = sum(values(archive.manifest(), "bytes"))
    archive.compact(date(2025, 3, 2), target_bytes=total_bytes * 2 // 5)
    assert 1 < archive.manifest().count() <= 3
    assert sorted(values(archive.read(), "msg_offset")) == list(range(120))


def test_backfill_quarantines_invalid_tuples_and_is_idempotent(spark, archive, home):
    body = item_changes(
        (1, "i", 1, "A"), (2, "d", 1, "B"), (3, "i", 2**40, "too large")
    )
    archive.append(select_archivable_messages(messages(spark, [body])))
    job = Backfill(
        Replay(archive.root, EnvelopeFeed(NAMESPACE, ITEM_SCHEMA)),
        TableUpsert(f"{home}/target", ["k"]),
    )
    for attempt in ("first", "second"):
        run_backfill(spark, job, f"{home}/{attempt}")
        assert listed(job.sink.read(spark, TARGET_SCHEMA)) == [(1, "B", 2, 0)]
    assert listed(
        AppendTable(spark, f"{home}/first/quarantine").read(), "reason", "bad_field"
    ) == [("bad_cell", "k")]


def test_rejects_invalid_backfill_jobs(spark, archive, home):
    with pytest.raises(ValueError, match="protocols"):
        Replay(archive.root, EnvelopeFeed(TABLE), [])
    job = Backfill(
        CustomSource(lambda session, time_range, settings: session.range(1)),
        ParquetFolder(f"{home}/out"),
    )
    with pytest.raises(ValueError, match="ums_id_"):
        run_backfill(spark, job, home)

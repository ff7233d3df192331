"""Compact change logs and apply them to keyed tables.

For each key, the row with the highest version is kept in full, and deletes are retained as
tombstones. Duplicate, late and out-of-order changes therefore produce the same table.
Version ties are broken by log position, if available, and then by row content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from tailrace.functions.columns import all_of, quoted, require_columns
from tailrace.functions.times import TimeRange
from tailrace.model import (
    ACTIVE_COL,
    ARRIVAL_TIME_COL,
    BEFORE,
    BEFORE_PREFIX,
    CHANGE_COLUMNS,
    DELETE,
    EVENT_TIME_COL,
    INSERT,
    OP_COL,
    POSITION_COL,
    UID_COL,
    UPDATE,
    VERSION_COL,
)
from tailrace.operators.projection import union_sources
from tailrace.operators.scaling import first_per_key, prefilter_by_keys, skew_safe_join


def has_op(*ops: str) -> Column:
    """Match rows with one of the given ops, in lowercase or uppercase. Supports Parquet predicate pushdown."""
    return col(OP_COL).isin(*ops, *[op.upper() for op in ops])


def has_key_and_version(keys: Sequence[str]) -> Column:
    """Match rows whose key columns and version are all non-null."""
    return all_of(isnotnull(quoted(name)) for name in (*keys, VERSION_COL))


def with_log_position(
    changes: DataFrame, order_by: Sequence[str] = (ARRIVAL_TIME_COL, UID_COL)
) -> DataFrame:
    """Add a log position to typed change rows, like the one decoded messages derive from their offsets."""
    return changes.withColumn(POSITION_COL, struct(*order_by))


def filter_by_event_time(changes: DataFrame, window: TimeRange) -> DataFrame:
    """Return the changes whose event time is within ``window``, regardless of arrival time."""
    return changes.filter(window.contains(col(EVENT_TIME_COL)))


def compact_changes(
    changes: DataFrame, keys: Sequence[str], keep_position: bool = False
) -> DataFrame:
    """Return the latest change per key, keeping deletes and dropping before-images and rows with null keys."""
    latest_changes = _select_top_change_per_key(
        changes, keys, [bitwise_not(VERSION_COL)]
    )
    return latest_changes if keep_position else latest_changes.drop(POSITION_COL)


def get_latest_by_event_time(
    changes: DataFrame, keys: Sequence[str], window: TimeRange
) -> DataFrame:
    """Return the latest change per key by event time, breaking ties by highest version. Deletes are kept.

    The range is extended to include the whole of its last second.
    """
    in_range = filter_by_event_time(changes, window.through_last_second())
    sort_keys = [bitwise_not(unix_micros(EVENT_TIME_COL)), bitwise_not(VERSION_COL)]
    return _select_top_change_per_key(in_range, keys, sort_keys).drop(POSITION_COL)


def _select_top_change_per_key(
    changes: DataFrame, keys: Sequence[str], sort_keys: list[Column]
) -> DataFrame:
    """Return the first valid change per key, ordered by ``sort_keys`` and then by log position.

    Callers sort descending with bitwise complements, which reverse the order of longs without overflow.
    """
    if not keys:
        raise ValueError("reducing changes needs at least one key column")
    require_columns(changes, (*keys, *CHANGE_COLUMNS), "reducing changes")
    valid_changes = changes.filter(~has_op(BEFORE) & has_key_and_version(keys))
    return first_per_key(
        valid_changes, keys, sort_keys + _get_log_order_columns(changes)
    )


def _get_log_order_columns(changes: DataFrame) -> list[str]:
    return [POSITION_COL] if POSITION_COL in changes.columns else []


def build_snapshot(
    changes: DataFrame, keys: Sequence[str], window: TimeRange | None = None
) -> DataFrame:
    """Build a table snapshot from the changes in a range. Deleted keys never fall back to an older row."""
    in_range = changes if window is None else filter_by_event_time(changes, window)
    return compact_changes(in_range, keys).filter(~has_op(DELETE))


def with_active_flag(changes: DataFrame) -> DataFrame:
    """Convert changes to target rows by replacing the op with an active flag: 0 for deletes, otherwise 1."""
    return changes.withColumn(ACTIVE_COL, when(has_op(DELETE), 0).otherwise(1)).drop(
        OP_COL
    )


def classify_changes(
    latest_changes: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``stored_id`` and ``action`` to compacted changes, reading only the target's keys and versions.

    The action is ``insert`` for a new key, even for a delete, ``update`` for a strictly higher
    version, and ``stale`` otherwise. Both sides have one row per key, so the join cannot be skewed.
    """
    action = (
        when(isnull("stored_id"), "insert")
        .when(col(VERSION_COL) > col("stored_id"), "update")
        .otherwise("stale")
    )
    return _with_stored_version(latest_changes, target, keys, "stored_id").withColumn(
        "action", action
    )


def filter_effective_changes(
    latest_changes: DataFrame, target: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the compacted changes that would modify the target; ``_is_new`` flags keys not yet in it.

    A target without keys is insert-only, so every row is flagged as new.
    """
    if not keys:
        return latest_changes.withColumn("_is_new", lit(True))
    flagged_changes = _with_stored_version(
        latest_changes, target, keys, "_stored"
    ).withColumn("_is_new", isnull("_stored"))
    effective_changes = flagged_changes.filter(
        col("_is_new") | (col(VERSION_COL) > col("_stored"))
    )
    return effective_changes.select(*map(quoted, latest_changes.columns), "_is_new")


def _with_stored_version(
    latest_changes: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    if not keys or target is None:
        raise ValueError(
            "comparing versions needs at least one key column and the stored versions"
        )
    stored_versions = target.select(*keys, col(VERSION_COL).alias(output_col))
    return latest_changes.join(
        prefilter_by_keys(stored_versions, latest_changes.select(*keys)),
        list(keys),
        "left",
    )


def merge_by_version(
    layers: Sequence[DataFrame], keys: Sequence[str], fixed: Sequence[str] = ()
) -> DataFrame:
    """Merge tables with one row per key, keeping the highest version and breaking ties by earliest layer.

    ``fixed`` columns keep the value from the earliest layer that has the key. Requires one shuffle,
    with at most one row per key and layer. Filters and semi joins on the keys are pushed down to
    the layers.
    """
    aggregates = {
        VERSION_COL: F.max(VERSION_COL),
        **{name: min_by(quoted(name), "_layer") for name in fixed},
    }
    order_by = [bitwise_not(VERSION_COL), "_layer"]
    unioned = union_sources(
        [layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)],
        fill=True,
    )
    return first_per_key(unioned, keys, order_by, aggregates=aggregates).drop("_layer")


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Return the target with a batch of changes upserted. The operation is idempotent.

    An update replaces the whole row, including nulls, except for the ``fixed`` columns.
    """
    latest_changes = with_active_flag(compact_changes(changes, keys))
    return merge_by_version([target, latest_changes], keys, fixed).select(
        *map(quoted, target.columns)
    )


def pair_before_after(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each update's before-image values as ``ums_b_<column>`` columns.

    An update is joined to the first before-image with the same version, anywhere in the log, and
    is dropped if there is none. Inserts and deletes get nulls.
    """
    order_by = _get_log_order_columns(changes)
    before_images = changes.filter(has_op(BEFORE)).select(
        col(VERSION_COL).alias("_version"), *order_by, struct(*columns).alias("_before")
    )
    before_images = first_per_key(before_images, ["_version"], order_by).drop(*order_by)
    updates = changes.filter(has_op(UPDATE))
    paired_updates = skew_safe_join(
        updates, before_images, [col(VERSION_COL)], ["_version"], "inner", unique=True
    )
    unioned = paired_updates.unionByName(
        changes.filter(has_op(INSERT, DELETE)), allowMissingColumns=True
    )
    return unioned.withColumns(
        {BEFORE_PREFIX + name: col("_before")[name] for name in columns}
    ).drop("_before")


def find_unpaired_updates(changes: DataFrame) -> DataFrame:
    """Return the updates with no before-image of the same version, which :func:`pair_before_after` drops."""
    before_versions = (
        changes.filter(has_op(BEFORE))
        .select(col(VERSION_COL).alias("_version"))
        .distinct()
    )
    updates = changes.filter(has_op(UPDATE))
    return skew_safe_join(
        updates,
        before_versions,
        [col(VERSION_COL)],
        ["_version"],
        "left_anti",
        unique=True,
    )


def deduplicate_updates(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``after`` and ``before`` structs per version with both an update and a before-image.

    Redeliveries are deduplicated in a single aggregation that keeps the first of each in log order.
    """
    row_image = struct(*_get_log_order_columns(changes), *columns)
    pairs = (
        changes.filter(has_op(UPDATE, BEFORE))
        .groupBy(VERSION_COL)
        .agg(
            F.min(when(has_op(UPDATE), row_image)).alias("after"),
            F.min(when(has_op(BEFORE), row_image)).alias("before"),
        )
    )
    return pairs.filter(isnotnull("after") & isnotnull("before"))

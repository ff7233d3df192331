"""Size estimation and data skew utilities shared by the other operators.

Change logs are skewed: a single account, or the null key, may hold a third of all rows.
Aggregations here reduce hot keys before the shuffle, and joins salt them across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
    VariantType,
)

from tailrace.functions.columns import all_of, quoted

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 20_000
# A key outside the 500 most frequent holds under 0.2% of the rows and is not salted.
MAX_HOT_KEYS = 500

# Spark assigns at least 4 MiB of file input per task, which can take seconds to parse.
_REPARTITION_THRESHOLD_BYTES = 16 * 1024 * 1024
_TARGET_PARTITION_BYTES = 256 * 1024
_UNKNOWN_BYTES = 2**55


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the plan's inputs. Unlike the optimizer's estimate, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as rules or field names to the driver, raising if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def repartition_small_input(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    if df.isStreaming or (size := estimated_bytes(df)) >= _REPARTITION_THRESHOLD_BYTES:
        return df
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _TARGET_PARTITION_BYTES
    )
    return (
        df.repartition(num_tasks, partition_column)
        if num_tasks > 1 and num_tasks > len(df.inputFiles())
        else df
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    descending: bool = False,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Nulls sort lowest, and row content breaks ties.

    This is an aggregation, so each map task shuffles at most one row per key.
    Columns named in ``aggregates`` are computed by those expressions instead of taken from the first row.
    """
    aggs = {name: expr for name, expr in (aggregates or {}).items() if name not in keys}
    used_names = {*keys, *aggs, *[col for col in order_by if isinstance(col, str)]}
    sort_cols = [
        quoted(col) if isinstance(col, str) else col.alias(f"_rank{i}")
        for i, col in enumerate(order_by)
    ]
    other_fields = [field for field in df.schema if field.name not in used_names]
    row_struct = struct(*sort_cols, *[quoted(field.name) for field in other_fields])
    if all(_is_sortable(field.dataType) for field in other_fields):
        first_row = (F.max if descending else F.min)(row_struct)
    else:
        first_row = (max_by if descending else min_by)(row_struct, struct(*sort_cols))
    agg_df = df.groupBy(*map(quoted, keys)).agg(
        first_row.alias("_winner"), *[aggs[name].alias(name) for name in aggs]
    )
    return agg_df.select(
        *[
            ("" if name in (*keys, *aggs) else "_winner.") + quoted(name)
            for name in df.columns
        ]
    )


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def detect_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to its row count in a sample. Reads only the key columns."""
    counts_df = (
        df.sample(SAMPLE_FRACTION, 0).groupBy(xxhash64(*keys).alias("hash")).count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return {
        row["hash"]: row["count"]
        for row in hot_keys_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    }


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table with a broadcastable key set, so a later outer join does not shuffle all of it."""
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        if not is_broadcastable(df) and is_broadcastable(keys_df)
        else df
    )


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_keys: Sequence[Column],
    right_keys: Sequence[str],
    how: str,
    probe_df: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, spreading each hot key across multiple tasks.

    * A small right side is broadcast automatically by Spark.
    * If only the left side is small, the right side is prefiltered by its keys to avoid a full shuffle.
    * If a key is hot on one side, its rows on that side are salted, and its rows on the other side
      are replicated once per salt.

    Hot keys are sampled from ``probe_df``, which defaults to ``left_df``. Pass a cheaper DataFrame
    with similar keys when ``left_df`` is expensive to compute; this never affects the result.
    ``right_df`` is also sampled unless its keys are declared ``unique``, which semi and anti joins
    require. ``right_keys`` must not be columns of ``left_df``, and are dropped from the result.
    """
    join_condition = all_of(
        key == F.col(name) for key, name in zip(left_keys, right_keys)
    )
    if is_broadcastable(right_df):
        return left_df.join(right_df, join_condition, how).drop(*right_keys)

    # Cast the join keys to common types so that equal keys have the same hash on both sides.
    left_keys_df = left_df.select(*left_keys).toDF(*right_keys)
    key_schema = left_keys_df.union(right_df.select(*right_keys)).schema
    left_exprs = [key.cast(field.dataType) for key, field in zip(left_keys, key_schema)]
    right_exprs = [F.col(field.name).cast(field.dataType) for field in key_schema]

    left_counts = (
        {}
        if is_broadcastable(left_df)
        else detect_hot_keys(left_df if probe_df is None else probe_df, left_exprs)
    )
    right_counts = (
        {}
        if unique
        else detect_hot_keys(right_df.dropna(subset=list(right_keys)), right_exprs)
    )
    right_df = prefilter_by_keys(right_df, left_keys_df)
    if not left_counts and not right_counts:
        return left_df.join(right_df, join_condition, how).drop(*right_keys)

    right_hot_keys = {
        key for key, count in right_counts.items() if count > left_counts.get(key, 0)
    }
    left_hot_keys = left_counts.keys() - right_hot_keys
    left_df = _add_salt(
        left_df, xxhash64(*left_exprs), left_hot_keys, right_hot_keys, "_row_salt"
    )
    right_df = _add_salt(
        right_df, xxhash64(*right_exprs), right_hot_keys, left_hot_keys, "_table_salt"
    )
    joined_df = left_df.join(
        right_df, join_condition & (F.col("_row_salt") == F.col("_table_salt")), how
    )
    if right_hot_keys and how == "left":
        # A replicated left row matches under at least one salt, so drop its unmatched replicas.
        joined_df = joined_df.filter(
            isnotnull("_table_salt") | ~xxhash64(*left_exprs).isin(*right_hot_keys)
        )
    return joined_df.drop(*right_keys, "_row_salt", "_table_salt")


def _add_salt(
    df: DataFrame,
    key_hash: Column,
    to_salt: set[int],
    to_replicate: set[int],
    salt_col: str,
) -> DataFrame:
    """Add a salt column: spread ``to_salt`` keys across salts, replicate ``to_replicate`` keys per salt, else use 0."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The partition ID spreads even exact duplicates, and the numeric hash spreads a key colocated by a shuffle.
    # Both are stable across task retries.
    numeric_cols = [
        quoted(f.name)
        for f in df.schema
        if isinstance(f.dataType, (NumericType, TimestampType))
    ]
    seed = spark_partition_id().cast("long") + F.hash(lit(0), *numeric_cols)
    salt = (
        when(key_hash.isin(*to_salt), pmod(seed, lit(num_salts)).cast("int")).otherwise(
            0
        )
        if to_salt
        else lit(0)
    )
    if not to_replicate:
        return df.withColumn(salt_col, salt)
    all_salts = when(key_hash.isin(*to_replicate), sequence(lit(0), lit(num_salts - 1)))
    return df.withColumn(salt_col, salt).withColumn(
        salt_col, explode(all_salts.otherwise(array(salt_col)))
    )

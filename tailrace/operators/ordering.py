"""Order-dependent operators that avoid sorting all rows of a hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from tailrace.operators.scaling import (
    SAMPLE_FRACTION,
    detect_hot_keys,
    is_broadcastable,
)

_QUANTILES = 16
_CHUNKS_PER_QUANTILE = 256


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``rank``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def with_lag_lead(
    df: DataFrame,
    column: str,
    offsets: Mapping[str, int],
    order_by: Sequence[str],
    chunk: Column | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a lag or lead of ``column`` for each output name and offset in ``offsets``.

    Positive offsets lead and negative offsets lag; outside the window partition the value is null.
    ``chunk`` splits a partition into ranges that are sorted by separate tasks. It must be
    non-decreasing along ``order_by``, and is null for partitions (or None for DataFrames) that need
    no splitting. Only the few rows at chunk boundaries are reshuffled to resolve values across chunks.
    """
    partition_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    if chunk is None:
        return df.withColumns(
            {
                name: lead(column, offset).over(partition_window)
                for name, offset in offsets.items()
            }
        )

    chunk_window = Window.partitionBy(*partition_by, "_chunk").orderBy(*order_by)
    max_offset = max(abs(offset) for offset in offsets.values())
    is_near_boundary = (
        lag("_chunk", max_offset).over(chunk_window).isNull()
        | lead("_chunk", max_offset).over(chunk_window).isNull()
    )
    # Wrap the value in a struct to distinguish a null value from a missing row.
    wrapped_value = struct(col(column).alias("value"))
    chunked_df = df.withColumn("_chunk", chunk).withColumns(
        {
            "_at_cut": isnotnull("_chunk") & is_near_boundary,
            **{
                name: lead(wrapped_value, offset).over(chunk_window)
                for name, offset in offsets.items()
            },
        }
    )
    boundary_df = chunked_df.filter("_at_cut").withColumns(
        {
            name: coalesce(name, lead(wrapped_value, offset).over(partition_window))
            for name, offset in offsets.items()
        }
    )
    combined_df = chunked_df.filter("NOT _at_cut").unionByName(boundary_df)
    return combined_df.withColumns({name: col(name)["value"] for name in offsets}).drop(
        "_chunk", "_at_cut"
    )


def build_skew_chunk_column(
    df: DataFrame, partition_by: Sequence[str], leading_sort_column: str
) -> Column | None:
    """Build a ``chunk`` for :func:`with_lag_lead` that range-partitions hot keys by a numeric column.

    Range bounds are estimated from a sample; they affect only load balancing, not the result.
    """
    hot_keys = {} if is_broadcastable(df) else detect_hot_keys(df, partition_by)
    if not hot_keys:
        return None
    is_hot_key = xxhash64(*partition_by).isin(*hot_keys)
    value = col(leading_sort_column).cast("double")
    probabilities = [step / _QUANTILES for step in range(_QUANTILES + 1)]
    sample_df = (
        df.filter(is_hot_key).select(value.alias("value")).sample(SAMPLE_FRACTION, 0)
    )
    bounds = sorted(set(sample_df.approxQuantile("value", probabilities, 0.001)))

    chunk = when(~is_hot_key, None).when(value.isNull(), -1)
    stride = _CHUNKS_PER_QUANTILE + 2
    for index, (low, high) in enumerate(pairwise(bounds)):
        bucket = width_bucket(value, lit(low), lit(high), _CHUNKS_PER_QUANTILE)
        chunk = chunk.when(value < high, bucket + index * stride)
    return chunk.otherwise(len(bounds) * stride)

"""Pairwise comparison within buckets, split into tiles of bounded size regardless of bucket size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tailrace.storage.staging import Staging

TILE_SIZE = 256
_OUTPUT_BATCH_ROWS = 100_000

Side = Mapping[str, np.ndarray]


def compare_in_tiles(
    members: DataFrame,
    details: DataFrame,
    compare: Callable[[Side, Side], Side],
    schema: str,
    scratch: Staging,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Call ``compare(members, targets)`` per tile, covering each member-target pair in a bucket exactly once.

    ``members`` has a ``bucket``, an ``id``, a boolean ``target`` and any additional columns. Each
    bucket is split into a grid of tiles with about ``tile_side`` members and targets each, which
    are distributed across tasks. The large ``details`` columns are joined on ``id``, and only for
    buckets with pairs to compare. Both inputs and the result of ``compare`` map column names to arrays.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("members"), count_if("target").alias("targets")
    )
    grid_shapes = bucket_sizes.filter("members > 1 AND targets > 0").select(
        "bucket",
        ceil(col("members") / tile_side).alias("rows"),
        ceil(col("targets") / tile_side).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row_index = pmod(xxhash64("id"), n_rows)
    column_index = pmod(xxhash64("id"), n_columns)
    row_tile_ids = sequence(row_index * n_columns, (row_index + 1) * n_columns - 1)
    column_tile_ids = sequence(column_index, n_rows * n_columns - 1, n_columns)
    tiled_members = (
        members.join(scratch.keep(grid_shapes), "bucket")
        .withColumn("target", explode(array_distinct(array(lit(False), "target"))))
        .withColumn(
            "tile",
            explode(when(col("target"), column_tile_ids).otherwise(row_tile_ids)),
        )
        .drop("rows", "columns")
        .join(details, "id")
    )
    member_struct = struct(
        *[
            name
            for name in tiled_members.columns
            if name not in ("bucket", "tile", "target")
        ]
    )
    side_aggregates = [
        collect_list(when(col("target") == is_target, member_struct))
        for is_target in (False, True)
    ]
    tiles = (
        tiled_members.repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(*side_aggregates)
        .drop("bucket", "tile")
    )
    return tiles.toDF("members", "targets").mapInArrow(
        lambda batches: _compare_tile_batches(batches, compare), schema
    )


def _compare_tile_batches(
    batches: Iterator[pa.RecordBatch], compare: Callable[[Side, Side], Side]
) -> Iterator[pa.RecordBatch]:
    def concat_results(results: list[Side]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )

    results, buffered_size = [], 0
    for batch in batches:
        for members, targets in zip(*map(_iter_sides, batch.columns)):
            if len(members["id"]) and len(targets["id"]):
                results.append(compare(members, targets))
                buffered_size += 1 + len(next(iter(results[-1].values())))
            if buffered_size >= _OUTPUT_BATCH_ROWS:
                yield concat_results(results)
                results, buffered_size = [], 0
    if results:
        yield concat_results(results)


def _iter_sides(tiles: pa.ListArray) -> Iterator[Side]:
    fields = tiles.type.value_type
    columns = {
        field.name: tiles.values.field(field.name).to_numpy(zero_copy_only=False)
        for field in fields
    }
    for start, end in pairwise(tiles.offsets.to_numpy()):
        yield {name: values[start:end] for name, values in columns.items()}

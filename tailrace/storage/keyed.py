"""Stored tables with one row per key.

Rows are bucketed into directories by key hash. A batch rewrites only the affected buckets
(copy-on-write), so the files always hold exactly the current table state and a read is a plain scan.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tailrace.functions.columns import quoted, require_columns
from tailrace.functions.schemas import (
    conform_to_schema,
    is_lossless_widening,
    merge_fields,
)
from tailrace.model import ACTIVE_COL, ORIGIN_COL, POSITION_COL, VERSION_COL, Origin
from tailrace.operators.scaling import prefilter_by_keys, scanned_bytes
from tailrace.storage.commits import INITIAL_LOAD, Batch, Commit, schema_of
from tailrace.storage.staging import Staging
from tailrace.storage.tables import Table

# A table is rebucketed once its average bucket size exceeds twice this value.
BUCKET_BYTES = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 4, 65_536


class _BucketedTable(Table):
    _slot_level = "_bucket"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        min_buckets: int = MIN_BUCKETS,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.keys = tuple(keys)
        self._min_buckets = min_buckets

    def _rewrite(
        self,
        df: DataFrame,
        batch: Batch | None,
        merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> None:
        """Replace the rows for the batch's keys with ``merge_fn(incoming rows, stored rows in their buckets)``."""
        if self.has(batch):
            return
        with Staging(self.spark, self.root) as staging:
            # Stage the batch so that it is computed once and join planning knows its actual size.
            df = staging.keep(df) if self._log.latest().parts else df
            self._log.commit(batch, lambda base: self._revised(base, df, merge_fn))

    def _revised(
        self,
        base: Commit,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    ) -> Commit:
        stored_schema = schema_of(base)
        schema = self._widened(stored_schema, df.schema)
        df, buckets = conform_to_schema(df, schema), base.notes.get("buckets", 0)
        target_buckets = min(
            (sum(part.size for part in base.parts) + scanned_bytes(df)) / BUCKET_BYTES,
            MAX_BUCKETS,
        )
        if (
            not base.parts
            or target_buckets > 2 * buckets
            or any(stored_schema[k].dataType != schema[k].dataType for k in self.keys)
        ):
            buckets, affected_buckets = max(
                self._min_buckets, math.ceil(target_buckets)
            ), {part.slot for part in base.parts}
        else:
            affected_buckets = {
                str(bucket_id)
                for (bucket_id,) in df.select(self._bucket(buckets))
                .distinct()
                .collect()
            }

        if old_parts := [part for part in base.parts if part.slot in affected_buckets]:
            stored_df = self._read(old_parts, schema)
            merged_df = merge_fn(df, stored_df)
            merged_df = merged_df.union(
                conform_to_schema(
                    stored_df.join(df, list(self.keys), "left_anti"), merged_df.schema
                )
            )
        else:
            merged_df = merge_fn(df, None)
        partition_cols = {self._slot_level: self._bucket(buckets), **self._levels()}
        clustered_df = merged_df.withColumn(
            self._slot_level, self._bucket(buckets)
        ).hint("rebalance", *map(quoted, partition_cols))
        new_parts = self._log.write(
            clustered_df.drop(self._slot_level), partition_cols, slotted=True
        )
        unchanged_parts = [
            part for part in base.parts if part.slot not in affected_buckets
        ]
        return replace(
            base,
            parts=unchanged_parts + new_parts,
            schema=merged_df.schema.toNullable().json(),
            notes={"buckets": buckets},
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*map(quoted, self.keys)), lit(buckets))

    def _widened(self, known: StructType, incoming: StructType) -> StructType:
        """Merge the stored and incoming schemas. Key types may only widen losslessly, preserving equality and uniqueness."""
        schema = merge_fields([*known, *incoming])
        for field in (*known, *incoming):
            if field.name in self.keys and not is_lossless_widening(
                schema[field.name].dataType, field.dataType
            ):
                types = [
                    struct[field.name].dataType.simpleString()
                    for struct in (known, incoming)
                ]
                raise ValueError(
                    f"the key {field.name} cannot change from {' to '.join(types)}"
                )
        return schema


class KeyedTable(_BucketedTable):
    """A target table with system columns that keeps the highest version per key and stores deletes as tombstones.

    Version ties are broken by origin (seed, then stream, then job), then by earliest log position,
    regardless of batch. Origin and position are hidden columns, returned only if the read schema
    includes them. A row keeps the ``partition_by`` values that it was inserted with.
    """

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return (
            super().read().drop(ORIGIN_COL, POSITION_COL)
            if schema is None
            else super().read(schema)
        )

    def merge(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert target rows, which must be unique by key. Jobs omit ``batch``."""
        require_columns(
            df,
            (*self.keys, VERSION_COL, ACTIVE_COL, *self.partition_by),
            "a keyed table",
        )

        def resolve_conflicts(
            incoming_df: DataFrame, stored_df: DataFrame | None
        ) -> DataFrame:
            if stored_df is None:
                return incoming_df
            joined_df, should_upsert = self._contest(incoming_df, stored_df, batch)
            is_new = isnull("_stored")
            stored_row = col("_stored")
            merged_cols = {
                name: when(
                    is_new if name in self.partition_by else should_upsert,
                    col(quoted(name)),
                ).otherwise(stored_row[name])
                for name in incoming_df.columns
            }
            return joined_df.select(
                *[value.alias(name) for name, value in merged_cols.items()]
            )

        self._rewrite(self._with_origin(df, batch), batch, resolve_conflicts)

    def winners(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Return the input rows that a merge would upsert. The input must be unique by key."""
        if not self.exists():
            return df
        stored_df = super().read()
        self._widened(stored_df.schema, df.schema)
        joined_df, should_upsert = self._contest(
            self._with_origin(df, batch), stored_df, batch
        )
        return joined_df.filter(should_upsert).drop("_stored", ORIGIN_COL)

    def _with_origin(self, df: DataFrame, batch: Batch | None) -> DataFrame:
        stored_schema = schema_of(self._log.latest())
        if POSITION_COL in stored_schema.names and POSITION_COL in df.columns:
            if (
                stored_schema[POSITION_COL].simpleString()
                != df.schema[POSITION_COL].simpleString()
            ):
                # Positions from different log types are not comparable.
                df = df.drop(POSITION_COL)
        is_seed = batch == INITIAL_LOAD or (
            batch is None and POSITION_COL not in df.columns and not self.exists()
        )
        return df.withColumn(
            ORIGIN_COL,
            lit(
                int(Origin.SEED if is_seed else Origin.STREAM if batch else Origin.JOB)
            ),
        )

    def _contest(
        self, df: DataFrame, stored_df: DataFrame, batch: Batch | None
    ) -> tuple[DataFrame, Column]:
        """Left-join each row to the ``_stored`` row for its key, and return the result with the upsert condition."""
        keys = list(map(quoted, self.keys))
        stored_row = col("_stored")
        candidates_df = prefilter_by_keys(stored_df, df.select(*keys)).select(
            *keys, F.struct("*").alias("_stored")
        )
        is_earlier = lit(False)
        if POSITION_COL in df.columns and POSITION_COL in stored_df.columns:
            # Rerunning a day may enrich the same change differently, so daily batches also overwrite on equal positions.
            is_earlier = (
                col(POSITION_COL) <= stored_row[POSITION_COL]
                if batch and batch.day
                else col(POSITION_COL) < stored_row[POSITION_COL]
            )
        has_precedence = (col(ORIGIN_COL) < stored_row[ORIGIN_COL]) | (
            (col(ORIGIN_COL) == stored_row[ORIGIN_COL]) & is_earlier
        )
        should_upsert = (
            stored_row.isNull()
            | (col(VERSION_COL) > stored_row[VERSION_COL])
            | ((col(VERSION_COL) == stored_row[VERSION_COL]) & has_precedence)
        )
        return df.join(candidates_df, list(self.keys), "left"), should_upsert


class PlainTable(_BucketedTable):
    """A last-write-wins keyed table without system columns or tombstones."""

    def put(
        self, df: DataFrame, batch: Batch | None = None, removed: str | None = None
    ) -> None:
        """Upsert rows, which must be unique by key. Keys are deleted where the column named by ``removed`` is true."""
        require_columns(df, self.keys, "a keyed table")

        def drop_deleted_rows(
            incoming_df: DataFrame, stored_df: DataFrame | None
        ) -> DataFrame:
            return (
                incoming_df.filter(~col(removed).eqNullSafe(True)).drop(removed)
                if removed
                else incoming_df
            )

        self._rewrite(df, batch, drop_deleted_rows)

"""Lookup joins that enrich a DataFrame from tables, wide-column stores and key-value stores.

Every lookup is a typed equi-join in which null keys never match. ``on`` is either a list of join
columns present on both sides, or a mapping from lookup table columns to expressions over the input.
All lookups use :func:`tailrace.operators.scaling.skew_safe_join`, which documents ``probe`` and ``unique``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substr, when
from pyspark.sql.types import NumericType, StringType

from tailrace.functions.cells import parse_cell
from tailrace.functions.columns import as_column, quoted, with_columns_evaluated_once
from tailrace.functions.json_text import (
    parse_json_preserving_numbers,
    build_nested_schema,
)
from tailrace.functions.keys import KeyPattern, split_prefix, build_storage_key
from tailrace.functions.schemas import as_struct, conform_to_schema
from tailrace.model import INSERT, OP_COL
from tailrace.operators.scaling import (
    first_per_key,
    skew_safe_join,
    repartition_small_input,
)

JoinKeys = Sequence[str] | Mapping[str, str | Column]


def _normalize_join_keys(on: JoinKeys) -> dict[str, Column]:
    if not on:
        raise ValueError("a lookup needs at least one key")
    pairs = (
        on.items() if isinstance(on, Mapping) else [(name, quoted(name)) for name in on]
    )
    return {name: as_column(value) for name, value in pairs}


def _make_key_aliases(join_keys: Mapping[str, Column]) -> list[str]:
    return [f"_lookup_key{index}" for index in range(len(join_keys))]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    select: Sequence[str | Column] | None = None,
    how: str = "left",
    probe: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` and add its ``select`` expressions (by default, all non-key columns).

    ``inner`` drops unmatched input rows and ``left`` keeps them with nulls. ``right`` returns the
    inner result plus the unmatched lookup rows, with nulls for the input columns.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"a lookup is inner, left or right, not {how!r}")
    join_keys = _normalize_join_keys(on)
    key_aliases = _make_key_aliases(join_keys)
    if select is None:
        select = [quoted(name) for name in lookup_df.columns if name not in join_keys]
    right_df = lookup_df.select(
        *[col(key).alias(name) for key, name in zip(join_keys, key_aliases)],
        *map(as_column, select),
    )
    conflicting_columns = {name.lower() for name in right_df.columns} & {
        name.lower() for name in df.columns
    }
    if conflicting_columns:
        raise ValueError(
            f"rename the looked-up columns {sorted(conflicting_columns)}; the rows already have them"
        )

    joined_df = skew_safe_join(
        df,
        right_df,
        list(join_keys.values()),
        key_aliases,
        "inner" if how == "right" else how,
        probe,
        unique,
    )
    if how != "right":
        return joined_df
    return joined_df.unionByName(
        unmatched(lookup_df, df, on).select(*map(as_column, select)),
        allowMissingColumns=True,
    )


def fetch_matching(lookup_df: DataFrame, df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the lookup rows whose join key is in ``df``, preserving duplicates (left semi join)."""
    return _filter_by_key_presence(lookup_df, df, _normalize_join_keys(on), "left_semi")


def unmatched(lookup_df: DataFrame, df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the lookup rows whose join key is not in ``df`` (left anti join)."""
    return _filter_by_key_presence(lookup_df, df, _normalize_join_keys(on), "left_anti")


def _filter_by_key_presence(
    lookup_df: DataFrame, df: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    key_aliases = _make_key_aliases(join_keys)
    distinct_keys_df = df.select(*join_keys.values()).toDF(*key_aliases).distinct()
    return skew_safe_join(
        lookup_df,
        distinct_keys_df,
        [col(key) for key in join_keys],
        key_aliases,
        how,
        unique=True,
    )


def lookup_aggregate(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    measures: Sequence[str | Column],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates of the matching lookup rows. The lookup table is aggregated before the join."""
    aggregated_df = lookup_df.groupBy(*_normalize_join_keys(on)).agg(
        *map(as_column, measures)
    )
    return lookup(df, aggregated_df, on, how=how, probe=probe, unique=True)


def lookup_one(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    select: Sequence[str],
    prefer: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add columns from at most one matching lookup row, preserving the input row count.

    The lookup table is deduplicated by join key, ordered by ``prefer`` descending with nulls last.
    """
    join_keys = list(_normalize_join_keys(on))
    values = struct(*map(as_column, select)).alias("_values")
    deduplicated_df = first_per_key(
        lookup_df.select(*join_keys, *prefer, values),
        join_keys,
        prefer,
        descending=True,
    )
    return lookup(df, deduplicated_df, on, ["_values.*"], probe=probe, unique=True)


def lookup_cells(
    df: DataFrame,
    cells_df: DataFrame,
    key_pattern: KeyPattern,
    family: str,
    columns: Mapping[str, str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add typed cell values from a wide-column store, joined on a computed row key.

    ``cells_df`` has ``row_key, family, qualifier, cell_ts, cell_value``. ``columns`` maps each
    qualifier to an output column definition, such as ``credit_score int``. Only the latest version
    of a cell is used; if it is invalid, the value is null.
    """
    output_fields = {
        qualifier: as_struct(column)[0] for qualifier, column in columns.items()
    }
    qualifier = col("qualifier")
    version = struct("cell_ts", "cell_value")
    latest_df = (
        cells_df.filter((col("family") == family) & qualifier.isin(*output_fields))
        .groupBy("row_key")
        .agg(
            *[
                F.max(when(qualifier == name, version)).alias(field.name)
                for name, field in output_fields.items()
            ]
        )
    )
    typed_columns = [
        parse_cell(col(field.name)["cell_value"], field.dataType).alias(field.name)
        for field in output_fields.values()
    ]
    return lookup(
        df,
        latest_df,
        {"row_key": build_storage_key(key_pattern)},
        typed_columns,
        probe=probe,
        unique=True,
    )


def lookup_key_value(
    df: DataFrame,
    entries_df: DataFrame,
    key_pattern: KeyPattern,
    columns: str | Mapping[str, str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add values from a key-value store. ``entries_df`` has two columns: unique key and string value.

    ``columns`` is either one column definition for the whole value, such as ``tier string``, or a
    mapping from JSON fields to column definitions. Values are parsed once per entry, before the
    join, and only entries matching the key pattern's prefix are read.
    """
    prefix, suffix_pattern = split_prefix(key_pattern)
    entries_df = entries_df.toDF("_key", "_value").filter(
        col("_key").startswith(prefix)
    )
    # Strip the common prefix to reduce shuffle size and speed up sorting.
    entries_df = entries_df.withColumn("_key", substr("_key", lit(len(prefix) + 1)))
    if isinstance(columns, str):
        raw_values = [(as_struct(columns)[0], col("_value"))]
    else:
        parse_schema = build_nested_schema({(name,): StringType() for name in columns})
        entries_df = with_columns_evaluated_once(
            repartition_small_input(entries_df, "_key"),
            _members=parse_json_preserving_numbers(col("_value"), parse_schema),
        )
        raw_values = [
            (as_struct(column)[0], col("_members")[name])
            for name, column in columns.items()
        ]
    typed_columns = [
        parse_cell(text, field.dataType).alias(field.name) for field, text in raw_values
    ]
    return lookup(
        df,
        entries_df,
        {"_key": build_storage_key(suffix_pattern)},
        typed_columns,
        probe=probe,
        unique=True,
    )


def lookup_union(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, zero_fill_numeric: bool = True
) -> DataFrame:
    """Append the lookup rows whose join key is in ``df``, conformed to the schema of ``df``.

    Columns missing from the lookup table get defaults: insert for the op, 0 for numeric columns
    (null if ``zero_fill_numeric`` is false) and null otherwise. Extra lookup columns are dropped.
    """
    missing_fields = [
        field for field in df.schema if field.name not in lookup_df.columns
    ]
    defaults = {
        f.name: lit(0)
        for f in missing_fields
        if zero_fill_numeric and isinstance(f.dataType, NumericType)
    }
    defaults.update({f.name: lit(INSERT) for f in missing_fields if f.name == OP_COL})
    return df.unionByName(
        conform_to_schema(
            fetch_matching(lookup_df, df, on).withColumns(defaults),
            df.schema.toNullable(),
        )
    )

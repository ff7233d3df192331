"""Queries and updates over nested documents, with search engine semantics for missing values.

Predicates are ordinary columns. The only difference from SQL is that a comparison with a missing
value is false rather than unknown, so its negation is true: use ``is_not_true(p)`` instead of ``~p``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tailrace.functions.columns import as_column

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def is_not_true(predicate: Column) -> Column:
    """Negate a predicate null-safely, so documents missing the compared field also match."""
    return ~predicate.eqNullSafe(True)


def filter_documents(
    documents: DataFrame, predicate: Column, columns: Sequence[str | Column]
) -> DataFrame:
    """Select fields from the matching documents. Only the required leaf fields are read from the files."""
    return documents.filter(predicate).select(*map(as_column, columns))


def filter_nested(
    documents: DataFrame,
    path: str,
    predicate: Callable[[Column], Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the documents in which at least one array element satisfies the entire predicate."""
    matching = documents.filter(exists(path, predicate))
    return (
        matching.withColumn(count_as, size(F.filter(path, predicate)))
        if count_as
        else matching
    )


def lateral_view(documents: DataFrame, arrays: Mapping[str, str]) -> DataFrame:
    """Explode arrays into rows, in order; a later array may be nested in an earlier array's elements.

    Each entry adds the element as ``<name>`` and its 1-based position as ``<name>_no``. A parent
    with no elements is kept, with a null element at position 0.
    """
    for name, path in arrays.items():
        position_col = f"{name}_no"
        documents = documents.select(
            "*", posexplode_outer(path).alias(position_col, name)
        )
        documents = documents.withColumn(
            position_col, coalesce(col(position_col) + 1, lit(0))
        )
    return documents


def number(path: str) -> Column:
    """Cast a field to double for use in arithmetic. Booleans become 0 and 1."""
    return col(path).cast("double")


def aggregate_documents(
    documents: DataFrame,
    measures: Sequence[str | Column],
    by: Sequence[str | Column] = (),
    having: str | Column | None = None,
) -> DataFrame:
    """Aggregate documents globally or by group. Nulls form their own group, and there is no group limit."""
    aggregated = documents.groupBy(*map(as_column, by)).agg(*map(as_column, measures))
    return aggregated if having is None else aggregated.filter(having)


def select_distinct(documents: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given fields."""
    return documents.select(*paths).distinct()


def estimate_distinct(path: str) -> Column:
    """Return an approximate distinct count aggregate, using a fixed-size, mergeable HyperLogLog sketch."""
    hashed = when(isnotnull(path), xxhash64(path))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))


def update_where(
    documents: DataFrame, predicate: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set top-level or nested fields to constants on the matching documents, creating missing parents."""
    updated = documents.withColumn("_matches", predicate)
    for path, value in values.items():
        head, *rest = path.split(".")
        new_value = _set_nested_field(
            col(head), documents.schema[head].dataType, rest, lit(value)
        )
        updated = updated.withColumn(
            head, when(col("_matches"), new_value).otherwise(col(head))
        )
    return updated.drop("_matches")


def _set_nested_field(
    current: Column, data_type: DataType, path: Sequence[str], value: Column
) -> Column:
    if not path:
        return value.cast(data_type)
    head, *rest = path
    if not isinstance(data_type, StructType) or head not in data_type.names:
        raise ValueError(f"{data_type.simpleString()} has no field {head!r}")
    fields = {name: current[name] for name in data_type.names}
    fields[head] = _set_nested_field(
        current[head], data_type[head].dataType, rest, value
    )
    return struct(*[column.alias(name) for name, column in fields.items()])


def delete_where(documents: DataFrame, predicate: Column) -> DataFrame:
    """Return the documents that do not match. Documents missing a compared field are kept."""
    return documents.filter(is_not_true(predicate))

"""Helpers for quoting column names, validating columns and reusing expressions."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, get, lit, struct, transform
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema


def quoted(name: str) -> str:
    """Backtick-quote a top-level column name so it resolves even if it contains special characters."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: str | Column) -> Column:
    """Convert to a Column, parsing strings as SQL expressions such as names, nested paths or ``x AS y``."""
    return expr(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, in code the JVM can JIT-compile.

    This avoids two problems with a plain ``withColumns``. First, predicate pushdown copies the
    expression into every downstream filter, so a message body would be parsed several times;
    filters cannot be pushed through the generator used here. Second, whole-stage code generation
    puts all columns into one method, which runs several times slower once it exceeds 8 KB; the
    no-op lambda forces Spark to split this projection instead.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    struct_df = df.select(
        "*",
        struct(
            *aliased_columns, expr("exists(array(true), yes -> yes) AS _split")
        ).alias("_pinned"),
    )
    return struct_df.selectExpr("* EXCEPT (_pinned)", "inline(array(_pinned))").drop(
        "_split"
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], operation: str
) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{operation} needs the columns {missing_columns}; the rows have {df.columns}"
        )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of configuration rows that has size statistics and needs no Python worker."""
    struct_type = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)

"""User-defined SQL transforms over change records, and output column projection."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.functions.columns import quoted
from tailrace.model import CHANGE_COLUMNS, POSITION_COL, UID_COL

_PASSTHROUGH_COLUMNS = (*CHANGE_COLUMNS, UID_COL, POSITION_COL)
# Match a statement up to the start of its select list, and clauses whose meaning depends on that list.
_SELECT_PREFIX_PATTERN = re.compile(
    r"(?is)(\s|--[^\n]*\n|/\*.*?\*/)*+select\b(\s*/\*\+.*?\*/)?(\s+(distinct|all)\b)?"
)
_POSITIONAL_REFERENCE_PATTERN = re.compile(
    r"(?i)\b(group|order|sort)\s+by\s+(\d|all\b)"
)


def run_sql(sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a SQL query with the given table names bound to DataFrames.

    The names are scoped to this query, so concurrent flows cannot see each other's data.
    """
    spark = next(iter(tables.values())).sparkSession
    referenced_tables = [name for name in tables if name.lower() in sql.lower()]
    if not referenced_tables:
        return spark.sql(sql)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table{n}}})"
        for n, name in enumerate(referenced_tables)
    )
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    bindings = {f"table{n}": tables[name] for n, name in enumerate(referenced_tables)}
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **bindings)


def sql_step(df: DataFrame, sql: str, view: str) -> DataFrame:
    """Run a row-level ``SELECT`` over ``view``, passing through any system columns it omits.

    Use :func:`run_sql` for aggregates, unions and self-joins, whose rows do not map one-to-one to changes.
    """
    result_df = run_sql(sql, {view: df})
    missing_columns = [
        name
        for name in _PASSTHROUGH_COLUMNS
        if name in df.columns and name not in result_df.columns
    ]
    if not missing_columns:
        return result_df
    prefix_match = _SELECT_PREFIX_PATTERN.match(sql)
    unsupported_query_error = ValueError(
        f"a step that is not a plain row-by-row SELECT must select {missing_columns} itself"
    )
    if prefix_match is None or _POSITIONAL_REFERENCE_PATTERN.search(sql):
        raise unsupported_query_error
    try:
        passthrough_df = run_sql(
            f"{prefix_match.group()} {', '.join(missing_columns)}, {sql[prefix_match.end():]}",
            {view: df},
        )
    except AnalysisException as error:
        raise unsupported_query_error from error
    return passthrough_df.select(*map(quoted, result_df.columns), *missing_columns)


def project_output(
    df: DataFrame, fields: str | None, keep_uid: bool = False
) -> DataFrame:
    """Select and rename columns from a list such as ``account_id:acct,balance``, or keep all if it is empty.

    Version, event time and op are always included. The row UID is passed through only with ``keep_uid``.
    """
    if not fields:
        return df if keep_uid else df.drop(UID_COL)
    columns_by_lowercase = {name.lower(): name for name in df.columns}
    projection: dict[str, str] = {}
    for entry in fields.split(","):
        source_name, _, alias = (part.strip() for part in entry.partition(":"))
        if source_name.lower() not in columns_by_lowercase:
            raise ValueError(
                f"the output list names the unknown field {source_name!r}; there are {df.columns}"
            )
        column = columns_by_lowercase[source_name.lower()]
        if projection.setdefault(alias or column, column) != column:
            raise ValueError(
                f"the output list gives two fields the name {alias or column!r}"
            )
    for name in _PASSTHROUGH_COLUMNS:
        if name in df.columns and (keep_uid or name != UID_COL):
            projection.setdefault(name, name)
    return df.select(
        *[
            col(quoted(source_name)).alias(alias)
            for alias, source_name in projection.items()
        ]
    )


def union_sources(
    branches: Sequence[DataFrame], distinct: bool = False, fill: bool = False
) -> DataFrame:
    """Union branches by column name. With ``fill``, columns missing from a branch are filled with nulls."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), branches
    )
    return union_df.distinct() if distinct else union_df

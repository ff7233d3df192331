"""Transformation steps that a flow or job applies in sequence.

Steps reference lookup tables by name, and the caller supplies them. The whole chain is a single
Spark plan; nothing is materialized or cached between steps.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace.functions.cells import format_cell
from tailrace.functions.columns import quoted, require_columns
from tailrace.functions.keys import KeyPart, KeyPattern
from tailrace.model import KEY_CELLS_COL, POSITION_COL, UID_COL
from tailrace.operators import lookups
from tailrace.operators.changes import pair_before_after, find_unpaired_updates
from tailrace.operators.projection import run_sql, sql_step, union_sources
from tailrace.operators.scaling import first_per_key
from tailrace.sources.database import Database
from tailrace.storage.staging import Staging

log = logging.getLogger(__name__)

JoinKeySpec = Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class StepContext:
    """Context shared by all steps: the named tables, the chain's input DataFrame and the staging area."""

    tables: Mapping[str, DataFrame]
    entry: DataFrame
    staging: Staging | None = None

    def table(self, name_or_query: str) -> DataFrame:
        """Return a table by name, or run a query over the named tables."""
        if name_or_query in self.tables:
            return self.tables[name_or_query]
        if name_or_query.isidentifier() or not self.tables:
            raise ValueError(
                f"unknown table {name_or_query!r}; there are {sorted(self.tables)}"
            )
        return run_sql(name_or_query, self.tables)

    def probe(self, columns: Iterable[str]) -> DataFrame | None:
        """Return the chain's input, which is cheapest to sample for hot keys, or None if it lacks any of the columns."""
        return self.entry if set(columns) <= set(self.entry.columns) else None


class Step(Protocol):
    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame: ...


def _left_join_columns(on: JoinKeySpec) -> Iterable[str]:
    return on.values() if isinstance(on, Mapping) else on


def _key_columns(key_pattern: KeyPattern) -> list[str]:
    return [part.column for part in key_pattern if isinstance(part, KeyPart)]


@dataclass(frozen=True)
class Select:
    """Run a row-level ``SELECT`` over ``view``. System columns are preserved automatically."""

    sql: str
    view: str = "increment"

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return sql_step(rows, self.sql, self.view)


@dataclass(frozen=True)
class Union:
    """Union several row-level ``SELECT`` statements over ``view``, preserving system columns.

    ``others`` adds statements over named tables. With ``distinct``, rows that differ only in their
    UID or log position are deduplicated, keeping the earliest in the log.
    """

    branches: Sequence[str]
    view: str = "increment"
    distinct: bool = False
    others: Mapping[str, str] = field(default_factory=dict)

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        branch_dfs = [sql_step(rows, sql, self.view) for sql in self.branches]
        df = union_sources(
            branch_dfs
            + [
                sql_step(context.table(name), sql, name)
                for name, sql in self.others.items()
            ]
        )
        metadata_cols = [name for name in (POSITION_COL, UID_COL) if name in df.columns]
        if self.distinct and metadata_cols:
            return first_per_key(
                df,
                [name for name in df.columns if name not in metadata_cols],
                metadata_cols,
            )
        return df.distinct() if self.distinct else df


@dataclass(frozen=True)
class PairBeforeAfter:
    """See :func:`tailrace.operators.changes.pair_before_after`. Changes are only paired within a batch."""

    columns: Sequence[str]

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return pair_before_after(rows, self.columns)


@dataclass(frozen=True)
class UnpairedUpdates:
    """Keep only the updates that :class:`PairBeforeAfter` would drop, so that a flow can report them."""

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return find_unpaired_updates(rows)


@dataclass(frozen=True)
class Query:
    """Run an arbitrary Spark SQL query, unmodified, over ``view`` and the named tables."""

    sql: str
    view: str = "increment"

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return run_sql(self.sql, {**context.tables, self.view: rows})


@dataclass(frozen=True)
class Lookup:
    """Join a table, a retained side stream, or a query over several of them.

    With ``prefer``, only the match ranked highest by those columns is used, and all input rows are kept.
    ``unique`` declares that the table has no duplicate join keys, which skips hot key detection on it.
    """

    table: str
    on: JoinKeySpec
    select: Sequence[str] | None = None
    how: str = "left"
    prefer: Sequence[str] | None = None
    unique: bool = False

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        lookup_df = context.table(self.table)
        probe_df = context.probe(_left_join_columns(self.on))
        if self.prefer is None:
            return lookups.lookup(
                rows, lookup_df, self.on, self.select, self.how, probe_df, self.unique
            )
        select_cols = self.select or [
            name for name in lookup_df.columns if name not in self.on
        ]
        return lookups.lookup_one(
            rows, lookup_df, self.on, select_cols, self.prefer, probe_df
        )


@dataclass(frozen=True)
class DatabaseLookup:
    """Join a database query, fetching only the rows that match the batch's join keys."""

    database: Database
    query: str
    on: JoinKeySpec
    select: Sequence[str] | None = None
    how: str = "left"

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        lookup_df = self.database.fetch(self.query, rows, self.on, context.staging)
        return lookups.lookup(
            rows,
            lookup_df,
            self.on,
            self.select,
            self.how,
            context.probe(_left_join_columns(self.on)),
        )


@dataclass(frozen=True)
class KeyValueLookup:
    """See :func:`tailrace.operators.lookups.lookup_key_value`."""

    table: str
    key: KeyPattern
    columns: str | Mapping[str, str]

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        probe_df = context.probe(_key_columns(self.key))
        return lookups.lookup_key_value(
            rows, context.table(self.table), self.key, self.columns, probe_df
        )


@dataclass(frozen=True)
class CellLookup:
    """See :func:`tailrace.operators.lookups.lookup_cells`."""

    table: str
    key: KeyPattern
    family: str
    columns: Mapping[str, str]

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        probe_df = context.probe(_key_columns(self.key))
        return lookups.lookup_cells(
            rows,
            context.table(self.table),
            self.key,
            self.family,
            self.columns,
            probe_df,
        )


@dataclass(frozen=True)
class UnionLookup:
    """See :func:`tailrace.operators.lookups.lookup_union`."""

    table: str
    on: JoinKeySpec
    zero_numbers: bool = True

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return lookups.lookup_union(
            rows, context.table(self.table), self.on, self.zero_numbers
        )


@dataclass(frozen=True)
class Custom:
    """Apply a user-defined ``transform(rows, settings)`` function."""

    transform: Callable[[DataFrame, Mapping[str, Any]], DataFrame]
    settings: Mapping[str, Any] = field(default_factory=dict)

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        return rows.transform(self.transform, self.settings)


@dataclass(frozen=True)
class RawStringKeys:
    """Add string key columns, using raw cell values for envelopes, so that keys are stable across type changes."""

    fields: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [f"ums_key{i}_" for i in range(1, len(self.fields) + 1)]

    def apply(self, rows: DataFrame, context: StepContext) -> DataFrame:
        if not self.fields:
            raise ValueError("a keyed flow needs table keys")
        if KEY_CELLS_COL in rows.columns:
            key_exprs = [col(KEY_CELLS_COL)[name] for name in self.fields]
        else:
            require_columns(rows, self.fields, "a keyed flow")
            key_exprs = [
                format_cell(col(quoted(name)), rows.schema[name].dataType)
                for name in self.fields
            ]
        return rows.withColumns(dict(zip(self.columns, key_exprs)))


def only_adds_columns(step: Step) -> bool:
    """Return whether a step is guaranteed to emit each row at most once, with existing columns unchanged."""
    if isinstance(step, Lookup):
        return step.prefer is not None or (step.unique and step.how != "right")
    return isinstance(step, (KeyValueLookup, CellLookup))


def apply_steps(
    rows: DataFrame,
    steps: Sequence[Step],
    tables: Mapping[str, DataFrame] | None = None,
    preview_rows: int = 0,
    entry: DataFrame | None = None,
    staging: Staging | None = None,
) -> DataFrame:
    """Apply steps in order. If ``preview_rows`` is set, log that many rows after each step.

    Pass an upstream DataFrame as ``entry`` if it is cheaper than ``rows`` to sample for hot keys.
    """
    context = StepContext(tables or {}, rows if entry is None else entry, staging)
    for step_number, step in enumerate(steps, 1):
        rows = step.apply(rows, context)
        if preview_rows:
            log.info(
                "after step %d (%s): %s",
                step_number,
                type(step).__name__,
                rows.take(preview_rows),
            )
    return rows

"""Feeds that select a table from a batch and decode it into typed change rows for a flow or job.

Every feed adds the same metadata columns: log position, source (protocol, namespace and
arrival day), and rejection details for invalid rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tailrace.functions.schemas import as_struct
from tailrace.functions.times import to_epoch_day
from tailrace.model import (
    ARRIVAL_TIME_COL,
    EVENT_TIME_COL,
    INCREMENT_PROTOCOL,
    KEY_CELLS_COL,
    OP_COL,
    POSITION_COL,
    REJECT_COL,
    SOURCE_COL,
    UID_COL,
    VERSION_COL,
)
from tailrace.operators import envelopes
from tailrace.operators.changes import with_log_position
from tailrace.operators.messages import (
    log_position,
    build_rejection,
    select_protocols,
    select_table,
)
from tailrace.operators.plain_json import JsonSchema, decode_json

_CHANGE_FIELDS = {
    VERSION_COL: LongType(),
    EVENT_TIME_COL: TimestampType(),
    OP_COL: StringType(),
}
_NULL_REJECT_EXPR = f"CAST(NULL AS struct<reason: string, bad_field: string, msg_key: string, content: string>) AS {REJECT_COL}"


def _source(
    protocol: Column, namespace: Column, missing_keys: Column | None = None
) -> Column:
    fields = {
        "protocol": protocol,
        "namespace": namespace,
        "day": to_epoch_day(ARRIVAL_TIME_COL),
        "lacks": (
            lit(None).cast("array<string>") if missing_keys is None else missing_keys
        ),
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        SOURCE_COL
    )


@dataclass(frozen=True)
class EnvelopeFeed:
    """Feed of envelope messages for one logical table, across all versions and shards.

    ``schema`` lists the fields to select in addition to version, event time and op. If omitted, all
    fields declared in the batch are selected. ``decimals`` overrides the types of the named decimal
    fields. For ``key_fields``, the raw cell values are also preserved and missing fields are recorded.
    """

    namespace: str
    schema: str | None = None
    decimals: Mapping[str, str] = field(default_factory=dict)
    key_fields: Sequence[str] = ()
    reads_messages = True

    def decode(self, tagged_df: DataFrame, protocols: Sequence[str]) -> DataFrame:
        parsed_df = envelopes.parse_envelopes(
            select_table(select_protocols(tagged_df, protocols), self.namespace)
        )
        schema = self._output(
            envelopes.declared_schema(parsed_df)
            if self.schema is None
            else as_struct(self.schema)
        )

        keys = list(self.key_fields)
        missing_keys = array_except(lit(keys), "field_names") if keys else None
        metadata_cols = [
            log_position(col("tuple_no")).alias(POSITION_COL),
            _source(col("protocol"), col("namespace"), missing_keys),
            build_rejection(
                col("reason"), col("bad_field"), envelopes.raw_content()
            ).alias(REJECT_COL),
        ]
        if keys:
            metadata_cols.append(
                struct(*[envelopes.cell(name).alias(name) for name in keys]).alias(
                    KEY_CELLS_COL
                )
            )
        return envelopes.cast_strict(
            envelopes.explode_tuples(parsed_df, envelopes.unreadable()),
            schema,
            metadata_cols,
        )

    def _output(self, declared_schema: StructType) -> StructType:
        types = {f.name: f.dataType for f in declared_schema} | _CHANGE_FIELDS
        for name, decimal_ddl in self.decimals.items():
            if isinstance(types.get(name), DecimalType):
                types[name] = DataType.fromDDL(decimal_ddl)
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


@dataclass(frozen=True)
class JsonFeed:
    """Feed of plain JSON messages for one logical table, parsed with a declared schema. Reads increments only."""

    namespace: str
    schema: JsonSchema | None
    reads_messages = True

    def decode(self, tagged_df: DataFrame, protocols: Sequence[str]) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"no JSON schema is declared for {self.namespace}")
        messages_df = select_table(
            select_protocols(tagged_df, {INCREMENT_PROTOCOL} & set(protocols)),
            self.namespace,
        )
        return decode_json(
            messages_df, self.schema, [_source(col("protocol"), col("namespace"))]
        )


@dataclass(frozen=True)
class RowFeed:
    """Feed of already typed change rows, treated as increments of ``namespace``.

    ``order`` defines the log order; rows that tie on it must be duplicates. ``stream`` selects one of
    the streams combined by :func:`tailrace.sources.tables.merge_streams`, and ``where`` filters it.
    """

    namespace: str
    order: Sequence[str] = (ARRIVAL_TIME_COL, UID_COL)
    stream: str | None = None
    where: str = "true"
    reads_messages = False

    def select(self, records_df: DataFrame) -> DataFrame:
        """Select the stream records that belong to this feed."""
        df = (
            records_df.filter(isnotnull(self.stream)).select(f"{self.stream}.*")
            if self.stream
            else records_df
        )
        return df.filter(self.where)

    def decode(self, selected_df: DataFrame, protocols: Sequence[str]) -> DataFrame:
        metadata_cols = [
            _source(lit(INCREMENT_PROTOCOL), lit(self.namespace)),
            expr(_NULL_REJECT_EXPR),
        ]
        return (
            with_log_position(selected_df, self.order)
            .select("*", *metadata_cols)
            .drop(ARRIVAL_TIME_COL)
        )


Feed = EnvelopeFeed | JsonFeed | RowFeed


def accepted(
    decoded_df: DataFrame, protocols: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid rows of a decoded feed, optionally filtered by protocol."""
    df = (
        decoded_df
        if protocols is None
        else decoded_df.filter(col(f"{SOURCE_COL}.protocol").isin(list(protocols)))
    )
    return df.filter(isnull(f"{REJECT_COL}.reason")).drop(SOURCE_COL, REJECT_COL)


def valid_rows_with_namespace(
    decoded_df: DataFrame, protocols: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid rows of a decoded feed, replacing the common metadata with the message's ``namespace``."""
    return accepted(
        decoded_df.withColumn("namespace", col(f"{SOURCE_COL}.namespace")), protocols
    ).drop(POSITION_COL)


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return a decoded message feed's rejected rows for quarantine, with their log position, reason and content."""
    rejected_df = decoded_df.filter(isnotnull(f"{REJECT_COL}.reason"))
    return rejected_df.select(
        f"{POSITION_COL}.*",
        f"{SOURCE_COL}.protocol",
        f"{SOURCE_COL}.namespace",
        f"{REJECT_COL}.*",
    )

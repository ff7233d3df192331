"""Decoding of plain JSON messages into typed rows using a declared schema.

Paths are dot-separated field names. Every leaf is read as a string, quoted or not, and then parsed
like an envelope cell. Fields not declared in the schema are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    replace,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tailrace.functions.cells import parse_cell
from tailrace.functions.columns import with_columns_evaluated_once
from tailrace.functions.json_text import (
    member,
    parse_json_preserving_numbers,
    build_nested_schema,
)
from tailrace.functions.schemas import as_struct
from tailrace.functions.text import regex_literal
from tailrace.functions.times import parse_time
from tailrace.model import (
    BODY_COL,
    EVENT_TIME_COL,
    OP_COL,
    POSITION_COL,
    REJECT_COL,
    VERSION_COL,
)
from tailrace.operators.messages import log_position, build_rejection
from tailrace.operators.scaling import repartition_small_input

# Columns that must be non-null when declared, mapped to their rejection reason.
_REQUIRED_FIELD_REASONS = {EVENT_TIME_COL: "undated", VERSION_COL: "no_system_value"}

_Cells = list[tuple[StructField, Column]]


@dataclass(frozen=True)
class Leaf:
    """The value at ``path`` as one ``column``, declared like ``loan_id bigint``."""

    path: str
    column: str

    def cells(self, text: Column) -> _Cells:
        return [(as_struct(self.column)[0], text)]

    def fault(self, text: Column) -> Column | None:
        return None


@dataclass(frozen=True)
class Delimited:
    """Splits the delimited string at ``path`` into several ``columns``.

    Extra tokens are ignored. The message is rejected if there are too few, excluding trailing empty ones.
    """

    path: str
    separator: str
    columns: str

    def cells(self, text: Column) -> _Cells:
        tokens = split(text, regex_literal(self.separator))
        return [
            (field, get(tokens, index))
            for index, field in enumerate(as_struct(self.columns))
        ]

    def fault(self, text: Column) -> Column | None:
        expected_count = len(as_struct(self.columns))
        remainder = get(
            split(text, regex_literal(self.separator), expected_count),
            expected_count - 1,
        )
        has_enough_tokens = (
            replace(coalesce(remainder, lit("")), lit(self.separator)) != ""
        )
        return when(text.isNotNull() & ~has_enough_tokens, "too_few_pieces")


@dataclass(frozen=True)
class OpCode:
    """Maps the source-specific CDC code at ``path`` to an op. Messages with unknown codes are rejected."""

    path: str
    codes: Mapping[str, str]

    def cells(self, text: Column) -> _Cells:
        return [(StructField(OP_COL, StringType()), self._op(text))]

    def fault(self, text: Column) -> Column | None:
        return when(self._op(text).isNull(), "unknown_op")

    def _op(self, text: Column) -> Column:
        op_by_code = create_map(
            *[lit(item) for pair in self.codes.items() for item in pair]
        )
        return try_element_at(op_by_code, text)


Member = Leaf | Delimited | OpCode


@dataclass(frozen=True)
class ValueArray:
    """Explodes the scalar array at ``path``. A missing array yields one null row; an empty one yields none."""

    path: str
    column: str
    required = False

    @property
    def members(self) -> Sequence[Member]:
        return [Leaf("", self.column)]


@dataclass(frozen=True)
class ObjectArray:
    """Explodes the object array at ``path``. A missing array rejects the message; an empty one yields no rows."""

    path: str
    members: Sequence[Member]
    required = True


@dataclass(frozen=True)
class JsonSchema:
    """Declares the fields to extract from each message and at most one array to explode."""

    members: Sequence[Member]
    array: ValueArray | ObjectArray | None = None


def decode_json(
    messages_df: DataFrame,
    schema: JsonSchema,
    passthrough_columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Decode messages into ``passthrough_columns``, declared columns, log position and rejection details.

    An error in a message-level field or in the structure of any array element rejects the whole
    message, which then yields a single row numbered 0. An invalid leaf inside an element rejects
    only that row. The event time and version must be non-null if the schema declares them.
    """
    parsed_df = with_columns_evaluated_once(
        repartition_small_input(messages_df, BODY_COL),
        _document=parse_json_preserving_numbers(
            col(BODY_COL), _build_parse_schema(schema)
        ),
    )
    document = col("_document")
    typed_df, value_error, bad_field = _with_typed_values(
        parsed_df, "_own", schema.members, document
    )
    message_error = coalesce(
        when(document.isNull(), "unreadable"),
        *_get_member_errors(schema.members, document),
        value_error,
    )
    if schema.array is not None:
        return _explode_array(
            typed_df.withColumn("_bad_field", bad_field),
            schema.array,
            message_error,
            [*passthrough_columns, "_own.*"],
        )
    rejection = build_rejection(message_error, bad_field, col(BODY_COL))
    return typed_df.select(
        *passthrough_columns,
        "_own.*",
        log_position(lit(0)).alias(POSITION_COL),
        rejection.alias(REJECT_COL),
    )


def _explode_array(
    parsed_df: DataFrame,
    array_spec: ValueArray | ObjectArray,
    message_error: Column,
    passthrough_columns: list[str | Column],
) -> DataFrame:
    """Emit one row per array element, or one row per rejected message. Only the latter retains the body."""
    elements = member(col("_document"), _split_path(array_spec.path))
    is_rejected = isnotnull("_fault")
    exploded_df = (
        parsed_df.withColumn(
            "_fault", coalesce(message_error, *_get_array_errors(array_spec, elements))
        )
        .withColumn(BODY_COL, when(is_rejected, col(BODY_COL)))
        .filter(~array_size(elements).eqNullSafe(0) | is_rejected)
        .select(
            "*",
            posexplode_outer(when(~is_rejected, elements)).alias("_index", "_element"),
        )
    )
    typed_df, value_error, bad_field = _with_typed_values(
        exploded_df, "_inner", array_spec.members, col("_element")
    )
    rejection = coalesce(
        build_rejection(col("_fault"), col("_bad_field"), col(BODY_COL)),
        build_rejection(value_error, bad_field, to_json("_inner_text")),
    )
    position = log_position(coalesce(col("_index") + 1, lit(0)))
    return typed_df.select(
        *passthrough_columns,
        "_inner.*",
        position.alias(POSITION_COL),
        rejection.alias(REJECT_COL),
    )


def with_event_time(messages_df: DataFrame, path: str) -> DataFrame:
    """Add ``raw_time`` (the string at ``path``) and the parsed event time, dropping malformed messages."""
    parse_schema = build_nested_schema({_split_path(path): StringType()})
    parsed_df = with_columns_evaluated_once(
        repartition_small_input(messages_df, BODY_COL),
        _document=parse_json_preserving_numbers(col(BODY_COL), parse_schema),
    )
    return (
        parsed_df.filter(isnotnull("_document"))
        .withColumn("raw_time", member(col("_document"), _split_path(path)))
        .withColumn(EVENT_TIME_COL, parse_time(col("raw_time")))
        .drop("_document")
    )


def _split_path(path: str) -> tuple[str, ...]:
    return tuple(path.split(".")) if path else ()


def _build_parse_schema(schema: JsonSchema) -> StructType:
    def build_string_types(
        members: Sequence[Member],
    ) -> dict[tuple[str, ...], DataType]:
        return {_split_path(spec.path): StringType() for spec in members}

    types_by_path = build_string_types(schema.members)
    if schema.array is not None:
        is_scalar_array = isinstance(schema.array, ValueArray)
        element_type = (
            StringType()
            if is_scalar_array
            else build_nested_schema(build_string_types(schema.array.members))
        )
        types_by_path[_split_path(schema.array.path)] = ArrayType(element_type)
    return build_nested_schema(types_by_path)


def _with_typed_values(
    df: DataFrame, struct_name: str, members: Sequence[Member], parent: Column
) -> tuple[DataFrame, Column, Column]:
    """Add typed values as ``struct_name``. Return the DataFrame, rejection reason and first invalid field."""
    cells = [
        pair
        for spec in members
        for pair in spec.cells(member(parent, _split_path(spec.path)))
    ]
    df = df.withColumn(
        f"{struct_name}_text",
        struct(*[text.alias(field.name) for field, text in cells]),
    )
    raw_values = [(field, col(f"{struct_name}_text")[field.name]) for field, _ in cells]
    typed_values = struct(
        *[
            parse_cell(text, field.dataType).alias(field.name)
            for field, text in raw_values
        ]
    )

    invalid_conditions = {
        field.name: isnull(col(struct_name)[field.name])
        & (text.isNotNull() | lit(field.name in _REQUIRED_FIELD_REASONS))
        for field, text in raw_values
    }
    null_string = lit(None).cast("string")
    reason = coalesce(
        *[
            when(is_invalid, _REQUIRED_FIELD_REASONS.get(column, "bad_leaf"))
            for column, is_invalid in invalid_conditions.items()
        ],
        null_string,
    )
    bad_field = coalesce(
        *[
            when(is_invalid, column)
            for column, is_invalid in invalid_conditions.items()
        ],
        null_string,
    )
    return (
        with_columns_evaluated_once(df, **{struct_name: typed_values}),
        reason,
        bad_field,
    )


def _get_member_errors(members: Sequence[Member], parent: Column) -> list[Column]:
    errors = [spec.fault(member(parent, _split_path(spec.path))) for spec in members]
    return [error for error in errors if error is not None]


def _get_array_errors(
    array_spec: ValueArray | ObjectArray, elements: Column
) -> list[Column]:
    errors = [when(elements.isNull(), "missing_array")] if array_spec.required else []
    if not all(isinstance(spec, Leaf) for spec in array_spec.members):
        element_errors = transform(
            elements,
            lambda element: coalesce(*_get_member_errors(array_spec.members, element)),
        )
        errors.append(array_min(element_errors))
    return errors

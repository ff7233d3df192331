"""Serialize change rows as outgoing messages: envelopes, flat JSON or nested JSON.

Each encoder returns records of ``topic``, key and body. The topic is the third segment of the
sink's namespace, and the key is ``protocol.namespace...salt``.
"""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tailrace.functions.cells import format_cell, parse_cell, get_wire_type
from tailrace.functions.columns import quoted, with_columns_evaluated_once
from tailrace.functions.json_text import parse_json_preserving_numbers
from tailrace.functions.namespaces import extract_segment
from tailrace.functions.schemas import as_struct
from tailrace.functions.text import unless_null_marker
from tailrace.model import (
    BODY_COL,
    CHANGE_COLUMNS,
    INCREMENT_PROTOCOL,
    KEY,
    SYSTEM_PREFIX,
)

ROWS_PER_ENVELOPE = 50

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _to_topic_records(
    df: DataFrame, body: Column, namespace: str, protocol: str
) -> DataFrame:
    return df.select(
        lit(extract_segment(namespace, "database")).alias("topic"),
        concat(lit(f"{protocol}.{namespace}..."), expr("uuid()")).alias(KEY),
        body.alias(BODY_COL),
    )


def key_stem(key: Column) -> Column:
    """Strip the salt suffix from an outgoing message key."""
    return left(key, length(key) - length(substring_index(key, ".", -1)) - len("..."))


def pack_envelopes(
    df: DataFrame,
    namespace: str,
    protocol: str = INCREMENT_PROTOCOL,
    size: int = ROWS_PER_ENVELOPE,
) -> DataFrame:
    """Pack up to ``size`` consecutive rows, along with their schema, into each message.

    Rows are packed within each partition, which avoids a shuffle and preserves their order within a task.
    """
    if size < 1:
        raise ValueError("an envelope holds at least one row")
    fields = [
        {
            "name": field.name,
            "type": get_wire_type(field.dataType),
            "nullable": field.name not in CHANGE_COLUMNS,
        }
        for field in df.schema
    ]
    empty_envelope = {
        "protocol": {"type": protocol},
        "schema": {"namespace": namespace, "fields": fields},
        "payload": [],
    }
    json_prefix = json.dumps(empty_envelope, separators=(",", ":")).removesuffix("]}")
    cells = array(
        *[format_cell(col(quoted(field.name)), field.dataType) for field in df.schema]
    )
    tuples_df = df.select(to_json(struct(cells.alias("tuple"))).alias("tuple"))

    def chunk_tuples(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            offsets = pa.array(
                [*range(0, record_batch.num_rows, size), record_batch.num_rows],
                pa.int32(),
            )
            yield pa.record_batch(
                [pa.ListArray.from_arrays(offsets, record_batch.column(0))], ["tuples"]
            )

    body = concat(lit(json_prefix), array_join("tuples", ","), lit("]}"))
    return _to_topic_records(
        tuples_df.mapInArrow(chunk_tuples, "tuples array<string>"),
        body,
        namespace,
        protocol,
    )


def to_json_document(
    df: DataFrame, column_names: Sequence[str], **constants: str
) -> Column:
    """Serialize columns as a JSON object, omitting nulls and null markers and preserving numeric precision."""
    fields = []
    for name in column_names:
        value = col(quoted(name))
        is_string = isinstance(df.schema[name].dataType, StringType)
        fields.append(unless_null_marker(value).alias(name) if is_string else value)
    fields += [lit(value).alias(name) for name, value in constants.items()]
    return to_json(struct(*fields), _JSON_OPTIONS)


def to_flat_json(
    df: DataFrame,
    namespace: str,
    protocol: str = INCREMENT_PROTOCOL,
    keep_system: bool = False,
) -> DataFrame:
    """Encode each row as a flat JSON message. ``keep_system`` includes system columns, namespace and protocol."""
    if keep_system:
        body = to_json_document(df, df.columns, namespace=namespace, protocol=protocol)
    else:
        body = to_json_document(
            df, [name for name in df.columns if not name.startswith(SYSTEM_PREFIX)]
        )
    return _to_topic_records(df, body, namespace, protocol)


def nest_rows(
    df: DataFrame,
    schema: StructType | str,
    passthrough_columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Reshape flat rows to a nested schema, retaining ``passthrough_columns``.

    A leaf field takes its value from the column of the same name. A struct or array with a matching
    string column is parsed from that column's JSON, and is null if the JSON is malformed. A struct
    with no matching column is built recursively from its fields.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    parsed_columns: dict[str, Column] = {}

    def build_column(field: StructField) -> Column:
        name, target_type = field.name, field.dataType
        if isinstance(target_type, (StructType, ArrayType)) and isinstance(
            column_types.get(name), StringType
        ):
            parsed_columns[f"_json_{name}"] = _read_json(
                col(quoted(name)), _with_string_leaves(target_type)
            )
            return _cast_leaves(col(quoted(f"_json_{name}")), target_type).alias(name)
        if name in column_types:
            return col(quoted(name)).cast(target_type).alias(name)
        if isinstance(target_type, StructType):
            return struct(*map(build_column, target_type)).alias(name)
        raise ValueError(
            f"the document schema names the unknown column {name!r}; there are {df.columns}"
        )

    output_columns = [build_column(field) for field in as_struct(schema)]
    return (
        with_columns_evaluated_once(df, **parsed_columns) if parsed_columns else df
    ).select(*passthrough_columns, *output_columns)


def _read_json(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return parse_json_preserving_numbers(text, data_type)
    return parse_json_preserving_numbers(
        concat(lit('{"items":'), text, lit("}")), StructType().add("items", data_type)
    )["items"]


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _cast_leaves(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_leaves(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_leaves(element, data_type.elementType)
        )
    return parse_cell(value, data_type)


def to_nested_json(
    df: DataFrame,
    namespace: str,
    schema: StructType | str,
    protocol: str = INCREMENT_PROTOCOL,
) -> DataFrame:
    """Encode each row as a nested JSON message. See :func:`nest_rows` for the schema mapping."""
    return _to_topic_records(
        nest_rows(df, schema), to_json(struct("*"), _JSON_OPTIONS), namespace, protocol
    )

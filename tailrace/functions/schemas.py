"""Schema evolution and type widening."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date
from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tailrace.functions.cells import format_cell
from tailrace.functions.columns import quoted

_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38


def as_struct(schema: StructType | str) -> StructType:
    """A schema given as a struct or as DDL text such as ``id bigint, name string``."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def merge_fields(fields: Iterable[StructField]) -> StructType:
    """Merge fields by name into a nullable schema, widening conflicting types.

    Numeric types widen to a common numeric type, dates to timestamps, and everything else to strings.
    """
    merged_types: dict[str, DataType] = {}
    for field in fields:
        existing_type = merged_types.setdefault(field.name, field.dataType)
        if existing_type.simpleString() != field.dataType.simpleString():
            merged_types[field.name] = _widen_type(existing_type, field.dataType)
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    ).toNullable()


def _widen_type(left: DataType, right: DataType) -> DataType:
    input_types = (left, right)
    if NullType() in input_types:
        return right if left == NullType() else left
    if {left, right} == {DateType(), TimestampType()}:
        return TimestampType()
    if not all(isinstance(t, NumericType) for t in input_types):
        return StringType()
    if all(t in _INTEGER_PRECISION for t in input_types):
        return max(input_types, key=_INTEGER_PRECISION.get)
    if any(isinstance(t, (FloatType, DoubleType)) for t in input_types):
        return DoubleType()
    decimal_types = [
        DecimalType(_INTEGER_PRECISION[t]) if t in _INTEGER_PRECISION else t
        for t in input_types
    ]
    scale = max(t.scale for t in decimal_types)
    precision = scale + max(t.precision - t.scale for t in decimal_types)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_PRECISION
        else DoubleType()
    )


def is_lossless_widening(widened_type: DataType, original_type: DataType) -> bool:
    """Check whether a type widened by :func:`merge_fields` preserves the values of the original type."""
    if isinstance(widened_type, DoubleType):
        return isinstance(
            original_type, (DoubleType, FloatType, IntegerType, ShortType, ByteType)
        )
    return isinstance(original_type, StringType) or not isinstance(
        widened_type, StringType
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, casting mismatched types and filling missing columns with null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *[
            _cast_field(field, source_types.get(field.name)).alias(field.name)
            for field in schema
        ]
    )


def _cast_field(target_field: StructField, source_type: DataType | None) -> Column:
    value = lit(None) if source_type is None else col(quoted(target_field.name))
    # A plain cast would use the session time zone and leave bytes unencoded; cells use UTC and base64.
    if isinstance(target_field.dataType, StringType) and isinstance(
        source_type, (TimestampType, BinaryType)
    ):
        return format_cell(value, source_type)
    if isinstance(target_field.dataType, TimestampType) and isinstance(
        source_type, DateType
    ):
        return timestamp_seconds(unix_date(value).cast("long") * 86_400)
    return value.cast(target_field.dataType)


def union_widened(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Union new rows with existing rows, if any, widening both to a common schema."""
    if existing_df is None:
        return df
    merged_schema = merge_fields([*df.schema, *existing_df.schema])
    return conform_to_schema(df, merged_schema).union(
        conform_to_schema(existing_df, merged_schema)
    )

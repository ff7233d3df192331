"""Parsing and formatting of cells (string-serialized values) for the ten supported wire types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    length,
    lit,
    lower,
    octet_length,
    replace,
    substring_index,
    unbase64,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from tailrace.functions.text import trimmed, unless_null_marker
from tailrace.functions.times import format_time, parse_time, utc_day

# Maps wire types to Spark types. The wire format does not specify decimal precision.
WIRE_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "long": LongType(),
    "datetime": TimestampType(),
    "decimal": DecimalType(38, 18),
    "int": IntegerType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "binary": BinaryType(),
}

# Cell validation patterns. Spark's casts alone would also accept ' 1', 'yes', 'NaN' and '1f'.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"
_BASE64_PATTERN = r"^[A-Za-z0-9+/]++={0,2}\z"
_CAST_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "long": _INTEGER_PATTERN,
    "float": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}

_WIRE_TYPE_NAMES = {type(spark_type): name for name, spark_type in WIRE_TYPES.items()}
_WIRE_TYPE_NAMES.update({ByteType: "int", ShortType: "int"})


def get_wire_type(data_type: DataType) -> str:
    """Return the wire type name for a Spark type."""
    if type(data_type) not in _WIRE_TYPE_NAMES:
        raise ValueError(f"no wire type carries {data_type.simpleString()}")
    return _WIRE_TYPE_NAMES[type(data_type)]


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is null or invalid for that type."""
    wire_type = get_wire_type(data_type)
    if wire_type == "string":
        return text
    if wire_type == "datetime":
        return parse_time(text)
    if wire_type == "date":
        return utc_day(parse_time(text))
    if wire_type == "binary":
        return when(
            text.rlike(_BASE64_PATTERN) & (octet_length(text) % 4 == 0), unbase64(text)
        )
    if wire_type == "decimal":
        return when(text.rlike(_NUMBER_PATTERN), _parse_decimal(text, data_type))
    return when(text.rlike(_CAST_PATTERNS[wire_type]), text.try_cast(data_type))


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, short-circuiting extreme exponents to zero or null (overflow).

    A plain cast would first expand the number to all of its digits.
    """
    exponent = substring_index(lower(text), "e", -1).try_cast("double")
    has_extreme_exponent = (text.contains("e") | text.contains("E")) & (
        F.abs(exponent) > length(text) + 40
    )
    is_zero = (exponent < 0) | text.rlike(r"^[+-]?[0.]+[eE]")
    return (
        when(has_extreme_exponent, when(is_zero, "0"))
        .otherwise(text)
        .try_cast(data_type)
    )


def clean_cell(text: Column, data_type: DataType) -> Column:
    """Normalize a cell for lenient parsing: convert null markers to null for strings, and trim other types."""
    return (
        unless_null_marker(text) if isinstance(data_type, StringType) else trimmed(text)
    )


def format_cell(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a cell that round-trips through :func:`parse_cell`."""
    wire_type = get_wire_type(data_type)
    if wire_type == "datetime":
        return format_time(value)
    if wire_type == "binary":
        return replace(base64(value), lit("\r\n"), lit(""))
    return value.cast("string")

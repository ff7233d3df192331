"""Strict JSON object parsing that runs in the JVM."""

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tailrace.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Captures everything before the next unquoted number with a fraction or exponent, then the number itself.
_UNQUOTED_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Randomly generated per process so that it does not occur in any message body.
_SENTINEL = f"m{secrets.token_hex(8)}"
# Matches up to the closing quote of the next object key, or to the end of the input.
_UP_TO_KEY_END_PATTERN = r'(?s)\G(?!\z)"?(?:[^"]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"(?!\s*+:))*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+)?'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the fields in ``schema``, returning null unless the text is exactly one JSON object.

    A field that does not match its declared type becomes null without affecting the other fields.

    ``from_json`` is the fast path, but it cannot distinguish a type mismatch from malformed JSON,
    so the few records it flags as corrupt are reparsed as variants. Variants reject duplicate keys,
    so well-formed JSON with both a type mismatch and duplicate keys keeps the ``from_json`` result.
    """
    schema_with_sentinel = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(schema_with_sentinel))
        .add("misfit", StringType())
    )

    def extract_fields(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        fast_result = when(
            (size(values) == 2) & get(values, 1)[_SENTINEL],
            get(values, 0).dropFields(_SENTINEL),
        )
        fallback = when(
            fast_result.isNotNull()
            & _try_parse_variant(_number_member_names(text)).isNotNull(),
            fast_result,
        )
        return when(parsed["misfit"].isNull(), fast_result).otherwise(
            coalesce(_try_parse_variant(text).try_cast(schema), fallback)
        )

    return let(
        from_json(_wrap_json(text), wrapper_schema, _STRICT_JSON_OPTIONS),
        extract_fields,
    )


def parse_json_variant(text: Column) -> Column:
    """Parse any JSON object as a variant, returning null unless the text is exactly one object.

    If there are duplicate keys, every key gets a numbered suffix so that no member is lost.
    Use :func:`get_member_name` to recover the original keys.
    """
    return coalesce(
        _try_parse_variant(text), _try_parse_variant(_number_member_names(text))
    )


def get_member_name(key: Column) -> Column:
    """Return the original member name, stripping any suffix added by :func:`parse_json_variant`."""
    return substring_index(key, _SENTINEL, 1)


def _wrap_json(text: Column) -> Column:
    """Wrap JSON in sentinels the input cannot forge, to detect trailing content that Spark's parsers would ignore."""
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}'))


def _try_parse_variant(text: Column) -> Column:
    def extract_single_object(values: Column) -> Column:
        has_end_sentinel = try_variant_get(get(values, 1), f"$.{_SENTINEL}", "boolean")
        return when(
            (size(values) == 2) & has_end_sentinel & text.rlike(r"^\s*\{"),
            get(values, 0),
        )

    return let(
        try_variant_get(
            try_parse_json(_wrap_json(text)), f"$.{_SENTINEL}", "array<variant>"
        ),
        extract_single_object,
    )


def _number_member_names(text: Column) -> Column:
    chunks = regexp_extract_all(text, lit(_UP_TO_KEY_END_PATTERN), 0)
    numbered = transform(
        chunks,
        lambda chunk, i: when(i > 0, concat(lit(_SENTINEL), i, chunk)).otherwise(chunk),
    )
    return array_join(numbered, "")


def parse_json_preserving_numbers(text: Column, schema: StructType) -> Column:
    """Parse like :func:`parse_json_object`, preserving the exact text of unquoted numbers.

    If left unquoted, fractional numbers would be parsed as doubles and could lose precision.
    """
    return parse_json_object(
        regexp_replace(text, _UNQUOTED_FLOAT_PATTERN, '$1"$2"'), schema
    )


def build_nested_schema(types_by_path: Mapping[Sequence[str], DataType]) -> StructType:
    """Build a nested schema from a mapping of field paths to data types."""
    schema = StructType()
    for name in dict.fromkeys(path[0] for path in types_by_path):
        child_types = {
            tuple(path[1:]): data_type
            for path, data_type in types_by_path.items()
            if path[0] == name
        }
        if () in child_types and len(child_types) > 1:
            raise ValueError(
                f"member {name!r} is declared both as a value and as an object"
            )
        schema.add(
            name,
            child_types[()] if () in child_types else build_nested_schema(child_types),
        )
    return schema


def member(value: Column, path: Iterable[str]) -> Column:
    """Return the nested field at ``path``, or null if any parent is null."""
    for name in path:
        value = value[name]
    return value

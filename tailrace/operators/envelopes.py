"""Decode self-describing message envelopes.

An envelope contains a field list and any number of tuples of string cells. Each tuple is decoded
with its own message's field list, so fields can be added or reordered without coordination. The
stages are :func:`parse_envelopes`, :func:`explode_tuples`, and then a cast or
:func:`validate_tuples`; all operate row by row. Large expressions are cached because a stream
reuses them in every micro-batch.
"""

from collections.abc import Mapping, Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from tailrace.functions.cells import WIRE_TYPES, clean_cell, parse_cell, get_wire_type
from tailrace.functions.columns import any_of, with_columns_evaluated_once
from tailrace.functions.json_text import parse_json_object, build_nested_schema
from tailrace.functions.namespaces import is_plain_json_namespace, is_complete
from tailrace.functions.schemas import merge_fields
from tailrace.model import (
    ARRIVAL_TIME_COL,
    BODY_COL,
    INTERNAL_COLUMNS,
    CHANGE_COLUMNS,
    CONTROL_PROTOCOLS,
    DATA_PROTOCOLS,
    KEY,
    MESSAGE_ID_COLUMNS,
)
from tailrace.operators.scaling import collect_bounded, repartition_small_input

MAX_FIELDS = 10_000

# Output types such as "decimal(18,4)", by logical table and field. A cell must fit its output type.
DecimalTypes = Mapping[str, Mapping[str, str]]


@cache
def _envelope(*field_members: str) -> Column:
    string_type = StringType()
    fields_type = ArrayType(
        build_nested_schema({(name,): string_type for name in field_members})
    )
    payload_type = ArrayType(build_nested_schema({("tuple",): ArrayType(string_type)}))
    return parse_json_object(
        col(BODY_COL),
        build_nested_schema(
            {("schema", "fields"): fields_type, ("payload",): payload_type}
        ),
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each body once, adding ``readable``, ``tuples``, ``field_names`` and ``field_types``.

    Names and types are lowercased. Arrays missing from the body default to empty.
    """
    return with_columns_evaluated_once(
        repartition_small_input(messages, BODY_COL), _envelope=_envelope("name", "type")
    ).selectExpr(
        "* EXCEPT (_envelope)",
        "_envelope IS NOT NULL AS readable",
        "coalesce(_envelope.payload.tuple, array()) AS tuples",
        "coalesce(transform(_envelope.schema.fields, field -> lower(field.name)), array()) AS field_names",
        "coalesce(transform(_envelope.schema.fields, field -> lower(field.type)), array()) AS field_types",
    )


def explode_tuples(
    envelopes: DataFrame, reject_reason: Column | None = None
) -> DataFrame:
    """Explode envelopes into one row per tuple, with a 1-based ``tuple_no`` and its ``cells``.

    A non-null ``reject_reason`` rejects the entire message. A rejected message becomes one row with
    ``tuple_no`` 0, its ``message_fault`` and its body. The body is set to null on all other rows to
    avoid copying it for every tuple.
    """
    message_error = lit(None).cast("string") if reject_reason is None else reject_reason
    flagged_envelopes = envelopes.withColumn(
        "message_fault", message_error
    ).withColumns(
        {
            BODY_COL: expr(f"if(message_fault IS NULL, NULL, {BODY_COL})"),
            "tuples": expr("if(message_fault IS NULL, tuples, array(NULL))"),
        }
    )
    return flagged_envelopes.selectExpr(
        "* EXCEPT (tuples)", "posexplode(tuples) AS (_index, _cells)"
    ).selectExpr(
        "* EXCEPT (_index, _cells)",
        "if(message_fault IS NULL, _index + 1, 0) AS tuple_no",
        "coalesce(_cells, array()) AS cells",
    )


def unreadable() -> Column:
    """Return the reject reason for a parsed message whose body is not a single JSON object."""
    return when(~col("readable"), "unreadable")


@cache
def _get_field_index(name: str) -> Column:
    """Return a field's index in its message's field list, or -1 if it is missing."""
    return array_position("field_names", name.lower()).cast("int") - 1


def cell(name: str) -> Column:
    """Return a tuple's raw string value for a field, or null if the field or the cell is missing."""
    return get("cells", _get_field_index(name))


def validate_tuples(
    tuples: DataFrame, decimals: DecimalTypes | None = None
) -> DataFrame:
    """Add ``reason`` and ``bad_field``, both null for a valid tuple.

    A tuple is valid if it has a cell for every field, every cell parses as its declared type, and
    its version, event time and op are non-null. ``reason`` is the message-level error or the first
    that applies of ``short_tuple``, ``bad_cell`` and ``no_system_value``; ``bad_field`` is the first
    declared field that fails any of these checks.
    """
    decimal_specs = [
        (table, *field_spec)
        for table, types_by_field in (decimals or {}).items()
        for field_spec in types_by_field.items()
    ]
    return _with_validation_result(
        with_columns_evaluated_once(
            tuples, _first_invalid=_first_invalid(*decimal_specs)
        )
    )


@cache
def _first_invalid(*decimals: tuple[str | None, str, str]) -> Column:
    """Return the 1-based position of the first invalid cell, or 0 if there is none.

    A decimal output type with no table applies to all tables.
    """

    def is_invalid(field_type: Column, index: Column) -> Column:
        raw_value = get("cells", index)
        invalid_expr = when((field_type == "string") | raw_value.isNull(), False)
        for table, name, output_type in decimals:
            applies = (field_type == "decimal") & (get("field_names", index) == name)
            applies = applies & (col("logical_table") == table) if table else applies
            invalid_expr = invalid_expr.when(
                applies, isnull(parse_cell(raw_value, DataType.fromDDL(output_type)))
            )
        for wire_type, data_type in WIRE_TYPES.items():
            invalid_expr = invalid_expr.when(
                field_type == wire_type, isnull(parse_cell(raw_value, data_type))
            )
        return invalid_expr.otherwise(True)

    return array_position(transform("field_types", is_invalid), True).cast("int")


def _with_validation_result(tuples: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(tuples, _verdict=_verdict()).selectExpr(
        "* EXCEPT (_first_invalid, _verdict)", "_verdict.*"
    )


@cache
def _verdict() -> Column:
    is_short = size("cells") < size("field_names")
    has_invalid_cell = col("_first_invalid") > 0
    null_checks = {name: cell(name).isNull() for name in CHANGE_COLUMNS}
    reason = (
        when(is_short, "short_tuple")
        .when(has_invalid_cell, "bad_cell")
        .otherwise("no_system_value")
    )
    first_error_index = least(
        when(is_short, size("cells")),
        when(has_invalid_cell, col("_first_invalid") - 1),
        *[
            when(is_null & (_get_field_index(name) >= 0), _get_field_index(name))
            for name, is_null in null_checks.items()
        ],
    )
    tuple_error = struct(
        reason.alias("reason"), get("field_names", first_error_index).alias("bad_field")
    )
    message_error = expr(
        "named_struct('reason', message_fault, 'bad_field', string(NULL))"
    )
    return when(isnotnull("message_fault"), message_error).when(
        any_of([is_short, has_invalid_cell, *null_checks.values()]), tuple_error
    )


def raw_content() -> Column:
    """Return a rejected row's raw content: the body for a whole message, or the cells as JSON for a tuple."""
    return expr(f"if(tuple_no = 0, {BODY_COL}, to_json(cells))")


def extract_valid_tuples(
    messages: DataFrame, decimals: DecimalTypes | None = None
) -> DataFrame:
    """Return the valid tuples of tagged messages, with their cells still as strings."""
    return validate_tuples(explode_tuples(parse_envelopes(messages)), decimals).filter(
        isnull("reason")
    )


def cast_strict(
    tuples: DataFrame, schema: StructType, passthrough_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and each tuple's typed fields; all fields are null for an invalid tuple.

    ``passthrough_cols`` may reference ``reason`` and ``bad_field`` as defined by
    :func:`validate_tuples`. Decimal values must fit their column's type in ``schema``.
    """
    values, first_invalid = _build_strict_columns(
        *[(field.name, field.dataType) for field in schema]
    )
    validated = _with_validation_result(
        with_columns_evaluated_once(
            tuples, _values=values, _first_invalid=first_invalid
        )
    )
    return validated.withColumn(
        "_values", expr("if(reason IS NULL, _values, NULL)")
    ).select(*passthrough_cols, "_values.*")


@lru_cache(maxsize=256)
def _build_strict_columns(*fields: tuple[str, DataType]) -> tuple[Column, Column]:
    """Build expressions for the struct of typed values and the position of the first invalid cell.

    A successful cast to the declared type also validates a cell, so most tuples skip a second pass.
    """
    values = {name: parse_cell(cell(name), data_type) for name, data_type in fields}
    cast_checks = [
        get("field_types", _get_field_index(name)).eqNullSafe(get_wire_type(data_type))
        & (isnull(cell(name)) | isnotnull(values[name]))
        for name, data_type in fields
        if get_wire_type(data_type) != "string"
    ]
    all_validated = size(array_remove(array(*cast_checks), False)) == size(
        array_remove("field_types", "string")
    )
    decimal_specs = [
        (None, name.lower(), data_type.simpleString())
        for name, data_type in fields
        if isinstance(data_type, DecimalType)
    ]
    values_struct = struct(*[value.alias(name) for name, value in values.items()])
    return values_struct, when(all_validated, 0).otherwise(
        _first_invalid(*decimal_specs)
    )


def cast_lenient(
    tuples: DataFrame, schema: StructType, passthrough_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and each tuple's typed fields; only the invalid cells become null."""
    cleaned_cells = array(
        *[clean_cell(cell(field.name), field.dataType) for field in schema]
    )
    values = [
        parse_cell(get("_texts", i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return with_columns_evaluated_once(
        with_columns_evaluated_once(tuples, _texts=cleaned_cells),
        _values=struct(*values),
    ).select(*passthrough_cols, "_values.*")


def explode_cells(tuples: DataFrame) -> DataFrame:
    """Return one row per tuple and declared field, for inspecting feeds with an unknown schema."""
    fields = tuples.selectExpr("*", "posexplode(field_names) AS (_index, field_name)")
    return fields.selectExpr(
        "* EXCEPT (_index)",
        "_index + 1 AS field_no",
        "get(field_types, _index) AS field_type",
        "get(cells, _index) AS cell",
        "_index < size(cells) AS present",
    )


def discover_schemas(tagged_messages: DataFrame) -> DataFrame:
    """Return the distinct schemas per protocol and namespace, with usage counts and first and last arrival times."""
    parsed = with_columns_evaluated_once(
        repartition_small_input(tagged_messages, BODY_COL),
        _envelope=_envelope("name", "type", "nullable"),
    )
    field_signature_sql = (
        "concat_ws(':', nvl(f.name, ''), nvl(f.type, ''), nvl(f.nullable, 'false'))"
    )
    signature = expr(
        f"lower(array_join(transform(_envelope.schema.fields, f -> {field_signature_sql}), ','))"
    )
    return (
        parsed.filter("array_size(_envelope.schema.fields) > 0")
        .groupBy("protocol", "namespace", signature.alias("signature"))
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(array_size("_envelope.payload"))).alias("tuples"),
            F.min(ARRIVAL_TIME_COL).alias("first_seen"),
            F.max(ARRIVAL_TIME_COL).alias("last_seen"),
        )
    )


def declared_schema(envelopes: DataFrame) -> StructType:
    """Merge all fields declared by the envelopes into one schema, sorted by name."""
    field_lists = envelopes.select("field_names", "field_types")
    name_type_pairs = field_lists.selectExpr(
        "inline(arrays_zip(field_names, field_types)) AS (name, kind)"
    )
    valid_fields = name_type_pairs.filter(
        ~col("name").isin("", *INTERNAL_COLUMNS) & col("kind").isin(*WIRE_TYPES)
    ).distinct()
    declared_fields = sorted(
        collect_bounded(valid_fields, MAX_FIELDS, "fields in one table")
    )
    return merge_fields(
        StructField(name, WIRE_TYPES[wire_type]) for name, wire_type in declared_fields
    )


def find_rejected_records(
    tagged_messages: DataFrame, decimals: DecimalTypes | None = None
) -> DataFrame:
    """Return every message and tuple that cannot be ingested, with its reject reason and raw content."""
    protocol = col("protocol")
    namespace = col("namespace")
    reject_reason = (
        when(
            protocol.isNull() | ~protocol.isin(*DATA_PROTOCOLS, *CONTROL_PROTOCOLS),
            "bad_protocol",
        )
        .when(~is_complete(namespace), "bad_namespace")
        .otherwise(unreadable())
    )
    has_tuples = protocol.isin(*DATA_PROTOCOLS) & ~is_plain_json_namespace(namespace)
    candidates = parse_envelopes(tagged_messages).filter(
        has_tuples | reject_reason.isNotNull()
    )
    rejects = validate_tuples(
        explode_tuples(candidates, reject_reason), decimals
    ).filter(isnotnull("reason"))
    return rejects.select(
        *MESSAGE_ID_COLUMNS,
        "tuple_no",
        "logical_table",
        "reason",
        "bad_field",
        KEY,
        raw_content().alias("content"),
    )

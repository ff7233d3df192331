"""Schema inference for plain JSON, using all of a source's messages rather than a single sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    map_entries,
    regexp_count,
    rint,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from tailrace.functions.columns import let, with_columns_evaluated_once
from tailrace.functions.json_text import get_member_name, parse_json_variant
from tailrace.model import BODY_COL
from tailrace.operators.scaling import repartition_small_input

PATH_SEPARATOR = "#"
_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"
# Each node holds a path, a value, and whether it is an object member rather than an array element.
_NODES_SCHEMA = "array<struct<path: string, value: variant, named: boolean>>"
_FIELDS_SCHEMA = "array<struct<path: string, field_type: string>>"


def infer_json_fields(
    messages: DataFrame, by: str = "logical_table", body_col: str = BODY_COL
) -> DataFrame:
    """Count the parseable messages containing each field path and type, grouped by the ``by`` column.

    A path with multiple rows has conflicting types. Fields of objects inside an array are nested
    under the array's path. Each message is fully traversed breadth-first within its own row, so
    only counts are shuffled.
    """
    parsed = with_columns_evaluated_once(
        repartition_small_input(messages.select(by, body_col), body_col),
        _root=parse_json_variant(col(body_col)),
    )
    root = array(struct(lit(None), "_root", lit(False))).cast(_NODES_SCHEMA)
    initial_state = struct(
        root.alias("nodes"), array().cast(_FIELDS_SCHEMA).alias("fields")
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = array_repeat(lit(0), regexp_count(body_col, lit(r"[{\[]")))
    fields = aggregate(
        levels, initial_state, lambda state, _: _traverse_next_level(state)
    )["fields"]
    observed_fields = parsed.select(by, inline(array_distinct(fields))).filter(
        isnotnull("field_type")
    )
    return observed_fields.groupBy(by, "path", "field_type").agg(
        count("*").alias("messages")
    )


def _traverse_next_level(state: Column) -> Column:
    def build_next_state(nodes: Column) -> Column:
        members = F.filter(nodes, lambda node: node["named"])
        fields = transform(
            members, lambda node: struct(node["path"], _infer_type(node["value"]))
        ).cast(_FIELDS_SCHEMA)
        return struct(
            nodes.alias("nodes"), concat(state["fields"], fields).alias("fields")
        )

    child_nodes = flatten(transform(state["nodes"], _get_child_nodes))
    return when(size(state["nodes"]) > 0, let(child_nodes, build_next_state)).otherwise(
        state
    )


def _get_child_nodes(node: Column) -> Column:
    def member_to_node(member: Column) -> Column:
        path = concat_ws(PATH_SEPARATOR, node["path"], get_member_name(member["key"]))
        return struct(path, member["value"], lit(True))

    members = transform(map_entries(node["value"].try_cast(_MEMBERS)), member_to_node)
    elements = transform(
        node["value"].try_cast(_ELEMENTS),
        lambda value: struct(node["path"], value, lit(False)),
    )
    return coalesce(
        *[nodes.cast(_NODES_SCHEMA) for nodes in (members, elements, array())]
    )


def _infer_type(value: Column) -> Column:
    def infer_array_type(first_element: Column) -> Column:
        is_nested = (
            first_element.try_cast(_MEMBERS).isNotNull()
            | first_element.try_cast(_ELEMENTS).isNotNull()
        )
        return concat(
            when(is_nested, "json").otherwise(_infer_scalar_type(first_element)),
            lit("array"),
        )

    def resolve_type(elements: Column) -> Column:
        first_non_null = get(
            F.filter(elements, lambda element: ~is_variant_null(element)), 0
        )
        return (
            when(elements.isNotNull(), let(first_non_null, infer_array_type))
            .when(value.try_cast(_MEMBERS).isNotNull(), "jsonobject")
            .otherwise(_infer_scalar_type(value))
        )

    return let(value.try_cast(_ELEMENTS), resolve_type)


def _infer_scalar_type(value: Column) -> Column:
    """Return a scalar's type name, or null for JSON null. Whole numbers are ``long`` regardless of notation."""

    def to_field_type(variant_type: Column) -> Column:
        is_whole_double = let(
            value.try_cast("double"), lambda number: number == rint(number)
        )
        is_whole = (
            (variant_type == "BIGINT")
            | variant_type.endswith(",0)")
            | ((variant_type == "DOUBLE") & is_whole_double)
        )
        number_type = when(is_whole, "long").otherwise("double")
        return when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type)).when(
            variant_type != "VOID", number_type
        )

    return let(schema_of_variant(value), to_field_type)

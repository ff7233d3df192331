"""Message routing from shared topics to destination topics, with namespace rewriting."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tailrace.functions.columns import create_literal_df, with_columns_evaluated_once
from tailrace.functions.json_text import parse_json_object, build_nested_schema
from tailrace.functions.namespaces import (
    is_plain_json_namespace,
    extract_segment,
    extract_table,
)
from tailrace.model import BODY_COL, KEY, MESSAGE_ID_COLUMNS
from tailrace.operators.scaling import repartition_small_input

_NAMESPACE_SCHEMA = build_nested_schema({("schema", "namespace"): StringType()})
# Matches an envelope with the standard field order, through its namespace value.
_ENVELOPE_PREFIX_PATTERN = r'^(\s*\{\s*(?:"protocol"\s*:\s*\{[^{}\\]*\}\s*,\s*)?"schema"\s*:\s*\{\s*"namespace"\s*:\s*)"[^"\\]*"'


@dataclass(frozen=True)
class Route:
    """Routes all messages of the source's logical table to the topic in the sink namespace's third segment."""

    route_id: int
    source_namespace: str
    sink_namespace: str


def route_messages(tagged_df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return one record per message and matching route: ``topic``, key, body, ``route_id`` and ``origin``.

    Parseable envelopes are rewritten with the sink namespace; other bodies are copied unchanged. The
    key's salt is derived from the origin, so replaying a batch produces identical records.
    """
    routes_df = create_literal_df(
        tagged_df.sparkSession,
        "route_id bigint, logical_table string, sink string, out_topic string, replacement string",
        [
            (
                route.route_id,
                extract_table(route.source_namespace),
                route.sink_namespace,
                extract_segment(route.sink_namespace, "database"),
                "$1" + re.sub(r"[\\$]", r"\\\g<0>", json.dumps(route.sink_namespace)),
            )
            for route in routes
        ],
    )
    routed_df = tagged_df.filter(
        col("logical_table").isin(
            [extract_table(route.source_namespace) for route in routes]
        )
    )
    body = col(BODY_COL)
    has_namespace = parse_json_object(body, _NAMESPACE_SCHEMA)["schema"][
        "namespace"
    ].isNotNull()
    routed_df = with_columns_evaluated_once(
        repartition_small_input(routed_df, BODY_COL),
        _rename=~is_plain_json_namespace(col("namespace")) & has_namespace,
    )
    rewritten_body = (
        when(~col("_rename"), body)
        .when(
            body.rlike(_ENVELOPE_PREFIX_PATTERN),
            regexp_replace(body, _ENVELOPE_PREFIX_PATTERN, col("replacement")),
        )
        .otherwise(_rebuild_envelope(body, col("sink")))
    )
    key = concat(
        "protocol", lit("."), "sink", lit("..."), F.hex(xxhash64(*MESSAGE_ID_COLUMNS))
    )
    return routed_df.join(routes_df, "logical_table").select(
        col("out_topic").alias("topic"),
        key.alias(KEY),
        rewritten_body.alias(BODY_COL),
        "route_id",
        struct(*MESSAGE_ID_COLUMNS).alias("origin"),
    )


def _rebuild_envelope(body: Column, namespace: Column) -> Column:
    """Set an envelope's namespace, regardless of field order, by parsing and reserializing it."""

    def update_field(
        value: Column, name: str, transform: Callable[[Column], Column]
    ) -> Column:
        fields = value.try_cast("map<string, variant>")
        updated_fields = transform_values(
            fields,
            lambda key, old_value: when(key == name, transform(old_value)).otherwise(
                old_value
            ),
        )
        return to_variant_object(updated_fields)

    def set_namespace(schema: Column) -> Column:
        return update_field(schema, "namespace", lambda _: namespace.cast("variant"))

    return coalesce(
        to_json(update_field(try_parse_json(body), "schema", set_namespace)), body
    )

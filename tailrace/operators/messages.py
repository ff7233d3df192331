"""Tagging, filtering and event-time extraction for raw messages. Filters use the key, before body parsing."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    get,
    instr,
    lower,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tailrace.functions.columns import any_of, let, with_columns_evaluated_once
from tailrace.functions.json_text import parse_json_object, build_nested_schema
from tailrace.functions.namespaces import (
    SEGMENTS,
    is_plain_json_namespace,
    is_complete,
    logical_table,
    matches_glob,
    extract_table,
)
from tailrace.functions.times import parse_time
from tailrace.model import (
    ARRIVAL_TIME_COL,
    BODY_COL,
    DATA_PROTOCOLS,
    EVENT_TIME_COL,
    KEY,
    MESSAGE_ID_COLUMNS,
)
from tailrace.operators.scaling import repartition_small_input

_HEADER_SCHEMA = build_nested_schema(
    {("protocol", "type"): StringType(), ("schema", "namespace"): StringType()}
)
_EVENT_TIME_SCHEMA = build_nested_schema(
    {
        ("time",): StringType(),
        ("schema", "fields"): ArrayType(build_nested_schema({("name",): StringType()})),
        ("payload",): ArrayType(
            build_nested_schema({("tuple",): ArrayType(StringType())})
        ),
    }
)


def tag_messages(messages_df: DataFrame) -> DataFrame:
    """Add lowercase ``protocol``, ``namespace`` and ``logical_table`` columns.

    They are extracted from the message key, ``protocol.namespace[...salt]``. The body is parsed
    only as a fallback when the key is blank.
    """
    tagged_df = with_columns_evaluated_once(messages_df, _tag=_tag())
    table = logical_table(col("_tag.namespace")).alias("logical_table")
    return tagged_df.select(
        *messages_df.columns, "_tag.protocol", "_tag.namespace", table
    )


@cache
def _tag() -> Column:
    def build_lowercase_tag(protocol: Column, namespace: Column) -> Column:
        return struct(
            lower(protocol).alias("protocol"), lower(namespace).alias("namespace")
        )

    unsalted_key = substring_index(KEY, ".", 1 + len(SEGMENTS))
    is_incomplete_key = substring_index(KEY, ".", len(SEGMENTS)) == col(KEY)
    key_namespace = when(is_incomplete_key, "").otherwise(
        substr(unsalted_key, instr(KEY, ".") + 1)
    )
    key_tag = build_lowercase_tag(substring_index(KEY, ".", 1), key_namespace)
    body_tag = let(
        parse_json_object(col(BODY_COL), _HEADER_SCHEMA),
        lambda header: build_lowercase_tag(
            header["protocol"]["type"], header["schema"]["namespace"]
        ),
    )
    return when(trim(KEY) != "", key_tag).otherwise(body_tag)


def message_category(protocol: Column) -> Column:
    """Classify a protocol as ``data``, ``control`` (directives, heartbeats and terminations) or ``other``."""
    is_control = protocol.rlike(r"^directive_|_(?:heartbeat|termination)\z")
    return (
        when(protocol.isin(*DATA_PROTOCOLS), "data")
        .when(is_control, "control")
        .otherwise("other")
    )


def select_protocols(tagged_df: DataFrame, protocols: Iterable[str]) -> DataFrame:
    """Filter messages to the given protocols."""
    return tagged_df.filter(col("protocol").isin(list(protocols)))


def select_table(tagged_df: DataFrame, namespace: str) -> DataFrame:
    """Filter messages to one logical table, including all its versions and shards."""
    table = extract_table(namespace)
    if table is None:
        raise ValueError(f"{namespace!r} names no table; that takes four segments")
    return tagged_df.filter(col("logical_table") == table)


def select_globs(tagged_df: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Filter to messages whose complete namespace matches any glob. Overlapping globs add no duplicates."""
    namespace = col("namespace")
    return tagged_df.filter(
        is_complete(namespace) & any_of(matches_glob(namespace, glob) for glob in globs)
    )


def select_envelopes(tagged_df: DataFrame) -> DataFrame:
    """Filter to messages whose namespace indicates the envelope format."""
    return tagged_df.filter(~is_plain_json_namespace(col("namespace")))


def select_plain_json(tagged_df: DataFrame) -> DataFrame:
    """Filter to messages whose namespace indicates plain JSON."""
    return tagged_df.filter(is_plain_json_namespace(col("namespace")))


def with_event_time_range(tagged_df: DataFrame) -> DataFrame:
    """Add ``first_ts``, ``min_ts`` and ``max_ts`` computed from each message's event times.

    Event times come from an envelope's tuples, or from the ``time`` field of plain JSON. All three
    columns are null if the message has no event times, or if any is missing or invalid.
    """
    parsed_df = with_columns_evaluated_once(
        repartition_small_input(tagged_df, BODY_COL),
        _body=parse_json_object(col(BODY_COL), _EVENT_TIME_SCHEMA),
    )
    time_index_sql = f"int(array_position(transform(_body.schema.fields, f -> lower(f.name)), '{EVENT_TIME_COL}')) - 1"
    envelope_times = let(
        expr(time_index_sql),
        lambda index: transform("_body.payload.tuple", lambda cells: get(cells, index)),
    )
    raw_times = when(
        is_plain_json_namespace(col("namespace")), array("_body.time")
    ).otherwise(envelope_times)
    timestamped_df = with_columns_evaluated_once(
        parsed_df, _times=transform(raw_times, parse_time)
    )
    event_times = expr("if(exists(_times, moment -> moment IS NULL), NULL, _times)")
    range_columns = {
        "first_ts": get(event_times, 0),
        "min_ts": array_min(event_times),
        "max_ts": array_max(event_times),
    }
    return timestamped_df.withColumns(range_columns).drop("_body", "_times")


def log_position(row_no: Column) -> Column:
    """Build a struct that sorts decoded rows in log order: arrival time, message ID, then row number."""
    return struct(ARRIVAL_TIME_COL, *MESSAGE_ID_COLUMNS, row_no.alias("row_no"))


def build_rejection(reason: Column, field: Column, content: Column) -> Column:
    """Build the quarantine record for an invalid message or row, or null if ``reason`` is null."""
    details = struct(
        reason.alias("reason"), field.alias("bad_field"), KEY, content.alias("content")
    )
    return when(reason.isNotNull(), details)

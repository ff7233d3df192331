"""Helpers for namespaces of the form ``system.instance.database.table.version.db_shard.table_shard``.

The first four segments identify a logical table, whose versions and shards share one flow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

from tailrace.functions.text import regex_literal
from tailrace.model import PLAIN_JSON_SYSTEM

SEGMENTS = (
    "system",
    "instance",
    "database",
    "table",
    "version",
    "db_shard",
    "table_shard",
)
_TABLE_SEGMENT_COUNT = 4


def extract_table(namespace: str) -> str | None:
    """Return the logical table of a configured namespace, or None if it has fewer than four segments."""
    segments = namespace.lower().split(".")
    return (
        ".".join(segments[:_TABLE_SEGMENT_COUNT])
        if len(segments) >= _TABLE_SEGMENT_COUNT
        else None
    )


def extract_segment(namespace: str, name: str) -> str | None:
    """Return the named segment of a configured namespace, or None if it is missing."""
    return dict(zip(SEGMENTS, namespace.split("."))).get(name)


def _has_more_segments_than(namespace: Column, count: int) -> Column:
    return substring_index(namespace, ".", count) != namespace


def logical_table(namespace: Column) -> Column:
    """Return the first four segments in lowercase, or null if there are fewer than four."""
    table = lower(substring_index(namespace, ".", _TABLE_SEGMENT_COUNT))
    return when(_has_more_segments_than(namespace, _TABLE_SEGMENT_COUNT - 1), table)


def is_complete(namespace: Column) -> Column:
    """Check whether the namespace has exactly seven segments. Never returns null."""
    dot_count = octet_length(namespace) - octet_length(replace(namespace, lit(".")))
    return dot_count.eqNullSafe(len(SEGMENTS) - 1)


def segment(namespace: Column, name: str) -> Column:
    """Return the named segment, or null if the namespace has too few segments."""
    return get(split(namespace, r"\."), SEGMENTS.index(name))


def extract_database(namespace: Column) -> Column:
    """Return the first three segments, which identify a connection."""
    return substring_index(namespace, ".", 3)


def to_wildcard_namespace(namespace: Column) -> Column:
    """Replace the version and shard segments with wildcards, preserving case."""
    return concat(substring_index(namespace, ".", _TABLE_SEGMENT_COUNT), lit(".*.*.*"))


def is_plain_json_namespace(namespace: Column) -> Column:
    """Check whether a lowercase namespace uses plain JSON messages rather than envelopes. Never returns null."""
    return substring_index(namespace, ".", 1).eqNullSafe(PLAIN_JSON_SYSTEM)


def matches_glob(namespace: Column, glob: str) -> Column:
    """Match a lowercase namespace against a glob, where ``*`` matches any characters, including dots."""
    pattern = ".*".join(regex_literal(part) for part in glob.lower().split("*"))
    return namespace.rlike(rf"(?s)^{pattern}\z")

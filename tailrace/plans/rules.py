"""Table-driven configuration for flows, archive globs and routes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tailrace.functions.namespaces import extract_segment, extract_table
from tailrace.model import (
    CHANGE_PROTOCOLS,
    INCREMENT_PROTOCOL,
    INITIAL_PROTOCOL,
    PLAIN_JSON_SYSTEM,
)
from tailrace.operators.envelopes import DecimalTypes
from tailrace.operators.plain_json import JsonSchema
from tailrace.operators.routing import Route
from tailrace.operators.scaling import collect_bounded
from tailrace.plans.flow import Flow
from tailrace.plans.steps import RawStringKeys
from tailrace.sinks.tables import TableAppend, TableUpsert
from tailrace.sources.feeds import EnvelopeFeed, JsonFeed

MAX_RULES = 10_000

_CONSUMED_PROTOCOLS = {
    "initial": (INITIAL_PROTOCOL,),
    "increment": (INCREMENT_PROTOCOL,),
    "all": CHANGE_PROTOCOLS,
}


@dataclass(frozen=True)
class Rule:
    """One row of a rule table. Its ``stream_kind`` is ``flow``, ``archive`` or ``router``."""

    flow_id: int
    stream_id: int
    stream_kind: str
    source_namespace: str
    sink_namespace: str
    consumed_protocol: str
    mutation_type: str | None
    table_keys: str | None

    @classmethod
    def from_row(cls, row: Row) -> "Rule":
        return cls(*[row[column.name] for column in fields(cls)])

    @property
    def table(self) -> str | None:
        return extract_table(self.source_namespace)

    @property
    def reads_envelopes(self) -> bool:
        return (
            self.table is not None
            and extract_segment(self.table, "system") != PLAIN_JSON_SYSTEM
        )

    @property
    def protocols(self) -> Sequence[str]:
        return _CONSUMED_PROTOCOLS.get(self.consumed_protocol, ())

    @property
    def insert_only(self) -> bool:
        """Whether the sink is insert-only. By default, topics are insert-only and all other sinks are keyed."""
        is_topic_sink = (
            extract_segment(self.sink_namespace.lower(), "system") == PLAIN_JSON_SYSTEM
        )
        return self.mutation_type == "i" or (
            self.mutation_type is None and is_topic_sink
        )

    @property
    def keys(self) -> list[str]:
        names = [] if self.insert_only else (self.table_keys or "").lower().split(",")
        return [name.strip() for name in names if name.strip()]

    def route(self) -> Route:
        return Route(self.flow_id, self.source_namespace, self.sink_namespace)


def read_rules(rules_df: DataFrame, stream_kind: str) -> list[Rule]:
    """Return the rules for ``stream_kind``, sorted by flow ID."""
    rows = collect_bounded(
        rules_df.filter(col("stream_kind") == stream_kind), MAX_RULES, "rules"
    )
    return sorted(map(Rule.from_row, rows), key=lambda rule: rule.flow_id)


def flows_from_rules(
    rules: Sequence[Rule],
    target_dir: str,
    decimals: DecimalTypes | None = None,
    json_schemas: Mapping[str, JsonSchema] | None = None,
) -> list[Flow]:
    """Build a flow for each rule with a source table, writing to its own table under ``target_dir``.

    Flows with the same source table share a feed, so its messages are decoded once. Envelopes declare
    their own schema. Plain JSON is parsed with its table's entry in ``json_schemas``; a flow without
    one fails as misconfigured and is reported like any other failed flow.
    """
    flows = []
    for rule in (rule for rule in rules if rule.table is not None):
        if rule.reads_envelopes:
            key_fields = sorted(
                {
                    name
                    for other in rules
                    if other.table == rule.table
                    for name in other.keys
                }
            )
            feed = EnvelopeFeed(
                rule.table,
                decimals=(decimals or {}).get(rule.table, {}),
                key_fields=key_fields,
            )
        else:
            feed = JsonFeed(rule.table, (json_schemas or {}).get(rule.table))
        path = f"{target_dir}/{rule.flow_id}"
        key_step = RawStringKeys(rule.keys)
        flows.append(
            Flow(
                rule.flow_id,
                feed,
                (
                    TableAppend(path)
                    if rule.insert_only
                    else TableUpsert(path, key_step.columns)
                ),
                steps=() if rule.insert_only else (key_step,),
                protocols=rule.protocols,
                sink_namespace=rule.sink_namespace,
                stream_id=rule.stream_id,
                required_fields=rule.keys,
            )
        )
    return flows

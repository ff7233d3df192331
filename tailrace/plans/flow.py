"""Flow definitions. A flow reads one table from a stream, transforms it and writes it to a sink."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tailrace.model import CHANGE_PROTOCOLS
from tailrace.operators.validity import Validity
from tailrace.plans.steps import Step
from tailrace.sinks.base import Sink
from tailrace.sources.feeds import Feed


@dataclass(frozen=True)
class SideStream:
    """Another feed of the same stream, whose recent rows are retained for lookups by a flow's steps.

    After each batch, rows more than ``retention_seconds`` behind the flow's watermark are evicted.
    The watermark is the maximum of the flow's per-batch minimum event times, so it never decreases.
    """

    feed: Feed
    retention_seconds: int
    protocols: Sequence[str] = CHANGE_PROTOCOLS


@dataclass(frozen=True)
class Flow:
    """Per-batch pipeline for a feed: apply steps, validate, project the output and write to the sink.

    Attributes:
        flow_id: Identifies the flow in reports and its state in the stream's home directory.
        sides: Side streams, keyed by the table names that steps use to reference them.
        output: Fields to write, as in :func:`tailrace.operators.projection.project_output`.
        keep_uid: Whether to include the row UID in the output.
        sink_namespace: Identifies the sink in reports.
        stream_id: The stream to report the flow under, if different from the one that runs it.
        required_fields: Key fields of the feed; messages missing any of them are reported as failed.
        compact_first: Deduplicate to the latest change per key before the steps. This is cheaper, and
            gives the same result if the steps map rows one-to-one and do not modify the keys.
    """

    flow_id: int
    feed: Feed
    sink: Sink
    steps: Sequence[Step] = ()
    protocols: Sequence[str] = CHANGE_PROTOCOLS
    sides: Mapping[str, SideStream] = field(default_factory=dict)
    validity: Validity | None = None
    output: str | None = None
    keep_uid: bool = False
    sink_namespace: str = ""
    stream_id: int | None = None
    required_fields: Sequence[str] = ()
    compact_first: bool = False
    preview_rows: int = 0

    def __post_init__(self) -> None:
        if self.compact_first and (self.validity or not self.sink.keys):
            raise ValueError(
                "compact_first needs a keyed sink and cannot be combined with a validity rule"
            )

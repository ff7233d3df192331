"""Completeness validation and retry timeouts for enriched rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tailrace.functions.columns import all_of, any_of
from tailrace.model import EVENT_TIME_COL

SEND = "send"
HOLD = "hold"
DROP = "drop"
ALERT = "alert"
_RULES = {"all": all_of, "any": any_of}


@dataclass(frozen=True)
class Validity:
    """A row is valid if ``all`` or ``any`` of the columns are neither null nor empty.

    An invalid row is retried in each batch until it is ``timeout_seconds`` older than the batch's
    earliest event. It is then sent as is, dropped, or written to the alert table.
    If steps expand one row into several and only some are valid, those are resent on every retry.
    """

    columns: Sequence[str]
    rule: str = "all"
    timeout_seconds: int = 0
    on_timeout: str = DROP

    def __post_init__(self) -> None:
        if self.rule not in _RULES:
            raise ValueError(f"the validity rule is 'all' or 'any', not {self.rule!r}")
        if self.on_timeout not in (SEND, DROP, ALERT):
            raise ValueError(
                f"the action on timeout is 'send', 'drop' or 'alert', not {self.on_timeout!r}"
            )

    def holds(self) -> Column:
        """Return a non-null boolean column that is true for valid rows."""
        non_empty_checks = [
            coalesce(col(name).cast("string") != "", lit(False))
            for name in self.columns
        ]
        return _RULES[self.rule](non_empty_checks)

    def disposition(self, min_event_time: datetime) -> Column:
        """Return the action for each row: send, hold, drop or alert. Times are compared in whole seconds."""
        retry_cutoff = min_event_time.replace(microsecond=0) - timedelta(
            seconds=self.timeout_seconds - 1
        )
        return (
            when(self.holds(), SEND)
            .when(col(EVENT_TIME_COL) >= retry_cutoff, HOLD)
            .otherwise(self.on_timeout)
        )

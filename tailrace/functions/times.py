"""Event time helpers. All operations use UTC, regardless of the session or system time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    substr,
    substring,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The three supported timestamp formats. All-digit formats are distinguished by length.
CALENDAR_TIME_PATTERN = (
    r"^(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d(?:[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?\z"
)
COMPACT_TIME_PATTERN = r"^(?!0000)(?:\d{8}|\d{14}|\d{17})\z"
EPOCH_TIME_PATTERN = r"^(?:\d{10}|\d{13}|\d{16})\z"

_TIMESTAMP_PADDING = "0000-00-00 00:00:00.000"
_SECONDS_PER_DAY = 86_400


def utc(moment: str | datetime) -> datetime:
    """Convert an ISO string or datetime to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Collecting timestamps directly would return local time."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def parse_time(text: Column) -> Column:
    """Parse a dash-separated, slash-separated, compact or epoch timestamp, truncating to milliseconds.

    Returns null for invalid input.
    """
    calendar_text = concat(
        replace(substring(text, 1, len(_TIMESTAMP_PADDING)), lit("/"), lit("-")),
        substr(lit(_TIMESTAMP_PADDING), length(text) + 1),
        lit("Z"),
    )
    compact_text = regexp_replace(
        rpad(text, 17, "0"), "(....)(..)(..)(..)(..)(..)(...)", "$1-$2-$3 $4:$5:$6.$7Z"
    )
    return (
        when(text.rlike(CALENDAR_TIME_PATTERN), calendar_text.try_cast("timestamp_ltz"))
        .when(text.rlike(COMPACT_TIME_PATTERN), compact_text.try_cast("timestamp_ltz"))
        .when(
            text.rlike(EPOCH_TIME_PATTERN),
            timestamp_millis(rpad(text, 13, "0").try_cast("long")),
        )
    )


def format_time(moment: Column) -> Column:
    """Format a timestamp as a dash-separated UTC string, preserving fractional seconds."""
    epoch_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch_ntz).cast("string")


def to_epoch_day(moment: Column | str) -> Column:
    """Convert a timestamp to the number of UTC days since the epoch."""
    return floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_epoch_day(moment))


def truncate_to_seconds(moment: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(moment))


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. A bound of None leaves that side unbounded."""

    start: datetime | str | None = None
    end: datetime | str | None = None

    def __post_init__(self) -> None:
        for bound in ("start", "end"):
            if getattr(self, bound) is not None:
                object.__setattr__(self, bound, utc(getattr(self, bound)))

    @classmethod
    def until(cls, now: datetime | str | None = None) -> "TimeRange":
        """Create a range from the epoch to ``now``, the default for jobs that specify no range."""
        return cls(EPOCH, now or datetime.now(UTC))

    @classmethod
    def half_open(cls, start: datetime | str, stop: datetime | str) -> "TimeRange":
        """Create a range from ``start`` (inclusive) to ``stop`` (exclusive)."""
        return cls(start, utc(stop) - timedelta(microseconds=1))

    def through_last_second(self) -> "TimeRange":
        """Return a copy with the end extended to the last microsecond of its second."""
        return TimeRange(self.start, self.end and self.end.replace(microsecond=999_999))

    def contains(self, moment: Column) -> Column:
        """Check whether a timestamp is in range, using plain comparisons to allow Parquet predicate pushdown."""
        return self.overlaps(moment, moment)

    def overlaps(self, interval_start: Column, interval_end: Column) -> Column:
        """Check whether the closed interval from ``interval_start`` to ``interval_end`` overlaps this range."""
        after_start = (
            interval_end.isNotNull()
            if self.start is None
            else interval_end >= self.start
        )
        before_end = (
            interval_start.isNotNull()
            if self.end is None
            else interval_start <= self.end
        )
        return after_start & before_end

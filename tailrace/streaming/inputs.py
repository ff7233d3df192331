"""Per-feed batch inputs, decoded once and shared by all flows that consume the feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tailrace.functions.columns import quoted, require_columns
from tailrace.functions.namespaces import extract_table
from tailrace.functions.times import EPOCH, to_epoch_day, from_micros
from tailrace.model import (
    ARRIVAL_TIME_COL,
    EVENT_TIME_COL,
    INCREMENT_PROTOCOL,
    REJECT_COL,
    SOURCE_COL,
)
from tailrace.operators.messages import (
    select_protocols,
    select_table,
    tag_messages,
    with_event_time_range,
)
from tailrace.sources.feeds import Feed, accepted, rejected
from tailrace.storage.staging import Staging
from tailrace.storage.tables import JOURNAL_SOURCE
from tailrace.streaming.feedback import is_misconfiguration

# The kind assigned to invalid decoded rows. Valid rows use their protocol as their kind.
_REJECTED = "rejected"

DayReader = Callable[[date], DataFrame]
KindReader = Callable[[date, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Input:
    """A feed's decoded rows and their batch statistics.

    Attributes:
        totals: Row count and event-time range by day, protocol, namespace and rejection status.
        summary: The totals aggregated across namespaces, leaving only a few rows per day.
        rows_of_day: In daily mode, reads one day's rows of the given kinds. May also return other kinds.
        error: The decoding error, if any. Only flows that consume this feed fail.
        day: The arrival date that the input is filtered to, if any.
    """

    feed: Feed
    rows: DataFrame
    totals: DataFrame
    summary: Sequence[Row]
    rows_of_day: KindReader | None = None
    error: Exception | None = None
    day: date | None = None

    def of_day(self, day: date) -> "Input":
        epoch_day = _to_epoch_day(day)
        summary = [entry for entry in self.summary if entry.day == epoch_day]
        return replace(
            self,
            totals=self.totals.filter(f"day = {epoch_day}"),
            summary=summary,
            day=day,
        )

    def accepted(self, protocols: Sequence[str]) -> DataFrame:
        """Return the valid rows for the given protocols."""
        if self.error:
            raise self.error
        return accepted(self._rows_with(protocols), protocols)

    def rejected(self) -> DataFrame:
        """Return the quarantine records for the invalid rows."""
        return rejected(self._rows_with([_REJECTED]))

    def _rows_with(self, kinds: Sequence[str]) -> DataFrame:
        return self.rows_of_day(self.day, kinds) if self.day else self.rows

    def _usable(self, protocols: Sequence[str]) -> list[Row]:
        return [
            entry
            for entry in self.summary
            if entry.protocol in protocols and not entry.rejected
        ]

    def earliest_event(self, protocols: Sequence[str]) -> datetime | None:
        """Return the earliest event time among valid rows of these protocols, or None if there are none."""
        return from_micros(
            min((entry.earliest for entry in self._usable(protocols)), default=None)
        )

    def lacking_fields(self, protocols: Sequence[str]) -> set[str]:
        """Return the feed's key fields that are missing from the schema of at least one message of these protocols."""
        return {name for entry in self._usable(protocols) for name in entry.lacks}

    def has_rejects(self) -> bool:
        return any(entry.rejected for entry in self.summary)


def find_input_for_feed(inputs: Sequence[Input], feed: Feed) -> Input:
    return next(candidate for candidate in inputs if candidate.feed == feed)


def _tables(feeds: Sequence[Feed]) -> list[str]:
    return sorted(
        {extract_table(feed.namespace) for feed in feeds if feed.reads_messages}
    )


def source_of(feed: Feed) -> str | None:
    """Return the feed's source tag, as set by :func:`select_journal_records`, or None if any record may match."""
    if feed.reads_messages:
        return extract_table(feed.namespace)
    return feed.stream.lower() if feed.stream else None


def select_journal_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Tag records with their journal source and filter out messages for tables that no feed reads."""
    if not any(feed.reads_messages for feed in feeds):
        return _tag_source_stream(records, feeds)
    if not all(feed.reads_messages for feed in feeds):
        return records
    table_col = col("logical_table")
    return (
        tag_messages(records)
        .filter(table_col.isin(_tables(feeds)))
        .select(*records.columns, table_col.alias(JOURNAL_SOURCE))
    )


def _tag_source_stream(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Tag rows of merged streams with their source stream, or null unless exactly one of the feeds' streams matches."""
    source_names = set(map(source_of, feeds))
    stream_tags = [
        when(isnotnull(quoted(name)), name.lower())
        for name in records.columns
        if name.lower() in source_names
    ]
    if not stream_tags:
        return records
    first_match = coalesce(*stream_tags)
    last_match = coalesce(*reversed(stream_tags))
    return records.withColumn(
        JOURNAL_SOURCE, when(first_match == last_match, first_match)
    )


def split_records_by_feed(
    records: DataFrame, feeds: Sequence[Feed], staging: Staging
) -> list[DataFrame]:
    """Return a DataFrame of candidate records for each feed.

    Messages for multiple tables are partitioned in a single pass, so the cost of a batch does not grow
    with the number of tables that have flows.
    """
    tables = _tables(feeds)
    if len(tables) > 1:
        filtered_df = tag_messages(records).filter(col("logical_table").isin(tables))
        table_partitions = staging.split(
            filtered_df, array_position(lit(tables), col("logical_table"))
        )
        records_by_table = {
            table: table_partitions.part(index) for index, table in enumerate(tables, 1)
        }
    else:
        records_by_table = {table: tag_messages(records) for table in tables}
    return [
        (
            records_by_table[extract_table(feed.namespace)]
            if feed.reads_messages
            else records
        )
        for feed in feeds
    ]


def read_input(
    feed: Feed,
    share: DataFrame,
    protocols: Sequence[str],
    staging: Staging,
    records_of_day: DayReader | None,
) -> Input:
    """Decode a feed's records from a micro-batch and compute their statistics.

    If the feed is misconfigured, the returned input holds the error and totals for the undecoded records.
    """
    try:
        decoded_df, read_day = _decode(feed, share, protocols, staging, records_of_day)
        require_columns(decoded_df, [EVENT_TIME_COL], "a feed")
    except Exception as error:
        if not is_misconfiguration(error):
            raise
        stats = _compute_batch_stats(
            _describe_undecoded_records(feed, share, protocols),
            staging,
            records_of_day is not None,
        )
        return Input(feed, share, *stats, lambda day, kinds: share, error)
    time_cols = [col(EVENT_TIME_COL).alias(name) for name in ("min_ts", "max_ts")]
    metadata_df = decoded_df.select(
        f"{SOURCE_COL}.*",
        isnotnull(f"{REJECT_COL}.reason").alias("rejected"),
        *time_cols,
    )
    return Input(
        feed,
        decoded_df,
        *_compute_batch_stats(metadata_df, staging, records_of_day is not None),
        read_day,
    )


def _describe_undecoded_records(
    feed: Feed, share: DataFrame, protocols: Sequence[str]
) -> DataFrame:
    """Extract the metadata that is available without decoding a feed's records."""
    if feed.reads_messages:
        records = with_event_time_range(
            select_table(select_protocols(share, protocols), feed.namespace)
        )
    else:
        time_cols = dict.fromkeys(("min_ts", "max_ts"), lit(None).cast("timestamp"))
        records = share.withColumns(
            {
                "protocol": lit(INCREMENT_PROTOCOL),
                "namespace": lit(feed.namespace),
                **time_cols,
            }
        )
    empty_array = array().cast("array<string>")
    return records.withColumns(
        {
            "day": to_epoch_day(ARRIVAL_TIME_COL),
            "rejected": lit(False),
            "lacks": empty_array,
        }
    )


def _compute_batch_stats(
    metadata_df: DataFrame, staging: Staging, daily: bool
) -> tuple[DataFrame, list[Row]]:
    totals_df = staging.keep(
        metadata_df.groupBy(
            col("day") if daily else lit(0).alias("day"),
            "protocol",
            "namespace",
            "rejected",
        ).agg(
            expr("count(*) AS rdd_count"),
            expr("min(min_ts) AS min_ts"),
            expr("max(max_ts) AS max_ts"),
            expr("flatten(collect_set(lacks)) AS lacks"),
        )
    )
    summary_df = totals_df.groupBy("day", "protocol", "rejected").agg(
        expr("nvl(unix_micros(min(min_ts)), 0) AS earliest"),
        expr("array_distinct(flatten(collect_set(lacks))) AS lacks"),
    )
    return totals_df, summary_df.collect()


def _decode(
    feed: Feed,
    share: DataFrame,
    protocols: Sequence[str],
    staging: Staging,
    records_of_day: DayReader | None,
) -> tuple[DataFrame, KindReader | None]:
    """Decode and stage messages, partitioned by day and kind in daily mode. Typed rows are decoded without staging."""
    if not feed.reads_messages:
        typed_df = feed.decode(feed.select(share), protocols)
        return typed_df, records_of_day and (
            lambda day, _: feed.decode(feed.select(records_of_day(day)), protocols)
        )
    if records_of_day is None:
        return staging.keep(feed.decode(share, protocols)), None
    kinds = [_REJECTED, *protocols]
    kind_col = when(
        isnull(f"{REJECT_COL}.reason"), col(f"{SOURCE_COL}.protocol")
    ).otherwise(_REJECTED)
    kind_index = array_position(lit(kinds), kind_col) - 1
    partitions = staging.split(
        feed.decode(share, protocols), col(f"{SOURCE_COL}.day"), kind_index
    )
    return partitions.whole(), lambda day, requested: partitions.within(
        _to_epoch_day(day)
    ).part(*map(kinds.index, requested))


def _to_epoch_day(day: date) -> int:
    return (day - EPOCH.date()).days

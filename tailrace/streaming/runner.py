"""Run a handler on each micro-batch of a stream.

A handler takes a DataFrame and its :class:`~tailrace.storage.commits.Batch`. Spark replays a batch
with the same rows until the handler succeeds, and stored tables skip batches they have already
committed. Together, these give exactly-once writes.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tailrace.storage.commits import Batch
from tailrace.storage.folders import Folder

Handler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Stream:
    """Settings common to all streaming applications.

    Attributes:
        home: Shared directory for the checkpoint, state, quarantine and reports. Restarting with
            the same directory resumes from the checkpoint.
        stream_id: Identifies the stream in its reports.
        interval: Trigger interval, such as ``30 seconds``. If unset, the stream processes all
            available data and stops.
    """

    home: str
    stream_id: int = 0
    interval: str | None = None


def run_stream(
    source_df: DataFrame, handler: Handler, stream: Stream
) -> StreamingQuery:
    """Start a streaming query. Without a trigger interval, block until it has processed all available data."""
    checkpoint_dir = f"{stream.home}/checkpoint"
    # Batch IDs restart with a new checkpoint, so the writer ID is scoped to the checkpoint.
    writer_id = Folder(source_df.sparkSession, checkpoint_dir).remember(
        "writer.json", uuid.uuid4().hex
    )
    query = (
        source_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, Batch(writer_id, (batch_id,)))
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **(
                {"processingTime": stream.interval}
                if stream.interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    if not stream.interval:
        query.awaitTermination()
    return query

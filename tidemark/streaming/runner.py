"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CHECKPOINT_INTERVAL = "5 seconds"


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = CHECKPOINT_INTERVAL) -> DataStreamWriter:
    """``availableNow`` processes what has arrived and stops; otherwise a micro-batch (and a
    checkpoint) every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, available_now: bool = False,
                        name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch, with a checkpoint."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now).start()


def start_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file table.  The file sink's own log makes the output exactly
    once across restarts."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return with_trigger(writer, available_now).start()


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

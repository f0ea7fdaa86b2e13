"""Helpers for starting streaming queries that write micro-batches to stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class LiveTable(NamedTuple):
    """A running streaming query and a function that reads the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the final contents of the table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    With a trigger ``interval``, such as '1 minute', the query runs until stopped. Otherwise it processes all available
    data and terminates, which suits scheduled jobs. After a crash Spark replays the unfinished batch with the same ID,
    so ``process_batch`` must be idempotent, as upserts are. Together this gives exactly-once semantics.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()

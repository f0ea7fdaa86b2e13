"""Incremental stream aggregation without streaming state.

A streaming aggregation would either keep every group in state forever or, with a watermark, drop late rows. Instead,
each micro-batch is reduced to partial sums, which are merged into the affected daily partitions. Memory use does not
grow over time, and late rows are always counted. Each stored row records the ID of the last batch merged into it, so
a batch that is replayed after a crash is not double-counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.sources.store import StoredTable
from crowdtide.streaming.runner import LiveTable, start

_LAST_BATCH_COLUMN = "last_batch"

# Aggregates a DataFrame to one row of sums and counts per grouping key.
Summarize = Callable[[DataFrame, Sequence[str]], DataFrame]


def maintain_aggregates(
    stream: DataFrame,
    keys: Sequence[str],
    aggregate: Summarize,
    finalize: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``finalize(aggregate(stream, keys))`` in a table at ``path``, partitioned by day of the last key.

    Apart from the keys, ``aggregate`` must return only sums and counts. ``finalize`` adds columns derived from them.
    """

    def compute_partial_sums(batch: DataFrame, batch_id: int) -> DataFrame:
        return finalize(
            aggregate(batch, keys).withColumn(
                _LAST_BATCH_COLUMN, F.lit(batch_id).cast("long")
            )
        )

    def merge_sums(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unapplied = updates.join(existing, [*keys, _LAST_BATCH_COLUMN], "left_anti")
        return finalize(
            existing.unionByName(unapplied)
            .groupBy(*keys)
            .agg(*sum_exprs, F.max(_LAST_BATCH_COLUMN).alias(_LAST_BATCH_COLUMN))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with runtime.scratch_scope(stream.sparkSession):
            table.merge(compute_partial_sums(batch, batch_id), merge_sums)

    sum_exprs = [
        F.sum(name).alias(name)
        for name in aggregate(stream, keys).columns
        if name not in keys
    ]
    table = StoredTable(
        stream.sparkSession,
        path,
        compute_partial_sums(stream, 0).schema,
        tuple(keys),
        keys[-1],
    )
    return LiveTable(
        start(stream, process_batch, f"{path}/checkpoint", interval), table.read
    )

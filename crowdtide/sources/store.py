"""A Parquet table with partition-level updates and crash-safe atomic commits."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtide import schemas
from crowdtide.functions.times import utc_date
from crowdtide.operators.tables import empty_table, latest_by
from crowdtide.runtime import cached
from crowdtide.sources import filesystem, sinks

# Number of previous table versions to retain among those written by the current run. If unset, all are retained.
KEEP_VERSIONS_SETTING = "spark.crowdtide.keepVersions"

_PERIOD = "period"

# Length of the YYYY-MM-DD prefix that identifies a period at each granularity.
_PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}


@dataclass
class _Head:
    """The latest known commit, plus the folders this instance wrote and the commit that superseded each."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    own: dict[str, int | None] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A table that is unique on ``keys`` and partitioned by the day, month or year of the ``time`` column.

    An update writes new folders for the affected partitions only, then commits by adding a small file that lists the
    current folder of every partition. Readers see the previous version until then, so partial writes are never visible
    and an interrupted update is safe to retry. ``superseded`` lists the folders that can be deleted. With
    ``KEEP_VERSIONS_SETTING`` set, a long-running job deletes the superseded folders that it wrote itself.

    With multiple ``buckets``, a hash of the first key splits each period into independently rewritten partitions.
    Files are sorted by ``order``, which defaults to the keys. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    time: str | None = None
    period: str = "day"
    order: tuple[str, ...] = ()
    buckets: int = 1
    _head: _Head = field(default_factory=_Head, init=False, repr=False, compare=False)

    def folders(self) -> dict[str, str]:
        """Map each partition (``<period>`` or ``<period>_<bucket>``) to its current folder, relative to the table."""
        head, commit_id = self._head, self._last_commit()
        if commit_id != head.number:
            head.number, head.folders = commit_id, json.loads(
                filesystem.read_text(self.spark, self._commit_file(commit_id))
            )
        return head.folders

    def period_of(self, granularity: str | None = None) -> Column:
        """Return each row's period at the given granularity (default: the table's). Values sort chronologically."""
        if self.time is None:
            return F.lit("all")
        time_col = F.col(self.time)
        date = (
            time_col
            if self.schema[self.time].dataType == schemas.DATE
            else utc_date(time_col)
        )
        return F.substring(
            date.cast("string"), 1, _PERIOD_LENGTHS[granularity or self.period]
        )

    def periods_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct periods in ``df``. The result size is bounded by the date range, not the row count."""
        return sorted(
            row[0] for row in df.select(self.period_of()).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows of the given partitions, or of all partitions by default."""
        current_folders = self.folders()
        selected = (
            current_folders
            if partitions is None
            else current_folders.keys() & set(partitions)
        )
        paths = [
            f"{self.path}/{current_folders[partition]}"
            for partition in sorted(selected)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def upsert(self, incoming: DataFrame, version: str | None = None) -> list[str]:
        """Insert or replace rows, which must be unique by key, and return the periods written.

        On a key conflict, keep the row with the greater value in the ``version`` column, or the incoming row if unset.
        """

        def merge_by_key(existing: DataFrame, updates: DataFrame) -> DataFrame:
            if version:
                return latest_by(existing.unionByName(updates), self.keys, version)
            return existing.join(updates, list(self.keys), "left_anti").unionByName(
                updates
            )

        return self.merge(incoming, merge_by_key)

    def merge(
        self, incoming: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[str]:
        """Rewrite affected partitions as ``merge_fn(existing, incoming)``. For a new table, write the rows directly."""
        incoming = incoming.select(*self.schema.names)
        if not self.folders():
            return self._commit(incoming)
        with cached(incoming):
            affected_partitions = [
                row[0] for row in incoming.select(self._part()).distinct().collect()
            ]
            return (
                self._commit(merge_fn(self.read(affected_partitions), incoming))
                if affected_partitions
                else []
            )

    def superseded(self) -> list[str]:
        """List the folders not referenced by the latest commit. Call only while no update is running."""
        update_dirs = [
            f"data/{name}"
            for name in filesystem.list_names(self.spark, f"{self.path}/data")
        ]
        written = {
            folder
            for update_dir in update_dirs
            for folder in self._written(update_dir).values()
        }
        return sorted(
            f"{self.path}/{folder}" for folder in written - set(self.folders().values())
        )

    def _part(self) -> Column:
        bucket = (
            [F.pmod(F.hash(self.keys[0]), self.buckets)] if self.buckets > 1 else []
        )
        return F.concat_ws("_", self.period_of(), *bucket)

    def _commit(self, df: DataFrame) -> list[str]:
        commit_id = self._head.number + 1
        current_folders = self._head.folders
        update_dir = f"data/{uuid.uuid4().hex}"
        partitioned_df = sinks.repartition_for_write(
            df.withColumn(_PERIOD, self._part()), [_PERIOD]
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            _PERIOD, *self.order or self.keys
        )
        sorted_df.write.partitionBy(_PERIOD).parquet(f"{self.path}/{update_dir}")
        written = self._written(update_dir)
        if written:
            filesystem.create_text(
                self.spark,
                self._commit_file(commit_id),
                json.dumps(current_folders | written),
            )
            self._head.number, self._head.folders = commit_id, current_folders | written
            self._expire(
                written.values(),
                [
                    current_folders[partition]
                    for partition in written.keys() & current_folders.keys()
                ],
            )
        return sorted({partition_name.partition("_")[0] for partition_name in written})

    def _expire(self, written: Iterable[str], replaced: Iterable[str]) -> None:
        keep_versions = self.spark.conf.get(KEEP_VERSIONS_SETTING, None)
        head = self._head
        if keep_versions is None:
            return
        head.own |= dict.fromkeys(written) | {
            folder: head.number for folder in replaced if folder in head.own
        }
        for folder, replaced_by in list(head.own.items()):
            if replaced_by and replaced_by + int(keep_versions) <= head.number:
                filesystem.delete_temp_folder(self.spark, f"{self.path}/{folder}")
                del head.own[folder]

    def _written(self, update_dir: str) -> dict[str, str]:
        names = filesystem.list_names(self.spark, f"{self.path}/{update_dir}")
        return {
            name.partition("=")[2]: f"{update_dir}/{name}"
            for name in names
            if name.startswith(f"{_PERIOD}=")
        }

    def _last_commit(self) -> int:
        """Find the latest commit ID by probing from the last known one. IDs have no gaps, so no listing is needed."""
        commit_id, stride = self._head.number, 1
        while stride:
            if filesystem.exists(self.spark, self._commit_file(commit_id + stride)):
                commit_id, stride = commit_id + stride, 2 * stride
            else:
                stride //= 2
        return commit_id

    def _commit_file(self, commit_id: int) -> str:
        return f"{self.path}/commits/{commit_id:010d}.json"

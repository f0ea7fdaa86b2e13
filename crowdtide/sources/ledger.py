"""Track the processing state of snapshot files, so that each is scored once and none is lost.

A file is marked SEEN before it is read, then SCORED, REJECTED (invalid content) or FAILED (transient error).
"""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.sources.readings import SCORING_FAILED
from crowdtide.sources.store import StoredTable

SEEN = "seen"
SCORED = "scored"
REJECTED = "rejected"
FAILED = "failed"

# A running stream retries failed files with exponential backoff, starting at this delay and capped at one day.
RETRY_SECONDS = 60
_MAX_RETRY_SECONDS = 86_400

_ENTRY_SCHEMA = schemas.build_schema(
    {
        "file_path": schemas.STRING,
        "snap_date": schemas.DATE,
        "version": schemas.LONG,
        "state": schemas.STRING,
        "problem": schemas.STRING,
        "attempts": schemas.INT,
        "tried_at": schemas.TIMESTAMP,
    }
)


class FileLedger:
    """Processing state stored in ``table``, with one entry per file, partitioned by the date of the file's folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, f"{folder}/ledger", _ENTRY_SCHEMA, ("file_path",), "snap_date"
        )
        self._opened_at = time.time()

    def due(self, candidates_df: DataFrame) -> DataFrame:
        """Return the files to process, with ``attempts`` incremented to include the upcoming attempt.

        ``candidates_df`` has one row per ``file_path``, with its ``snap_date`` and a ``version`` that is null for
        immutable files. A file is due if it is new, modified or ``unfinished``.
        """
        dates = self.table.periods_in(candidates_df) if self.table.folders() else []
        ledger_df = (
            self.table.read(dates)
            .drop("snap_date")
            .withColumnRenamed("version", "known_version")
        )
        is_new_or_modified = F.col("state").isNull() | (
            F.col("version") != F.col("known_version")
        )
        due_df = candidates_df.join(ledger_df, "file_path", "left").filter(
            is_new_or_modified | self._is_unfinished()
        )
        return due_df.select(
            *candidates_df.columns,
            (F.coalesce("attempts", F.lit(0)) + 1).alias("attempts"),
        )

    def unfinished(self) -> DataFrame:
        """Return files interrupted by a crash, plus failures that predate this run or whose backoff has elapsed."""
        return (
            self.table.read()
            .filter(self._is_unfinished())
            .select("file_path", "snap_date", "version")
        )

    def mark_seen(self, due_df: DataFrame) -> None:
        """Record an attempt before processing starts, so that it is counted even if the job crashes."""
        self._record(
            due_df.withColumn("problem", F.lit(None).cast("string")), F.lit(SEEN)
        )

    def settle(self, due_df: DataFrame, problems_df: DataFrame) -> None:
        """Record the outcome of an attempt, given each ``file_path`` and its ``problem`` (null on success)."""
        problem = F.col("problem")
        # A file in a folder may be only temporarily unavailable, so retry it once before rejecting it.
        should_retry_read = (
            (problem == "unreadable")
            & F.col("version").isNotNull()
            & (F.col("attempts") == 1)
        )
        state = F.when(problem.isNull(), SCORED).when(
            (problem == SCORING_FAILED) | should_retry_read, FAILED
        )
        self._record(due_df.join(problems_df, "file_path"), state.otherwise(REJECTED))

    def _record(self, files_df: DataFrame, state: Column) -> None:
        self.table.upsert(
            files_df.withColumns(
                {"state": state, "tried_at": F.timestamp_seconds(F.lit(time.time()))}
            )
        )

    def _is_unfinished(self) -> Column:
        state = F.col("state")
        tried_at = F.col("tried_at").cast("double")
        backoff = F.least(
            RETRY_SECONDS * F.pow(2, F.col("attempts") - 1), F.lit(_MAX_RETRY_SECONDS)
        )
        return (state == SEEN) | (state == FAILED) & (
            (tried_at < self._opened_at) | (tried_at + backoff <= time.time())
        )

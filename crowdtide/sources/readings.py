"""Storage for sentiment readings: one row per snapshot file, partitioned by date and sorted by time."""

import contextlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import runtime, schemas
from crowdtide.models.text import Scorer
from crowdtide.operators.sentiment import READING_KEYS, file_sentiment
from crowdtide.operators.tables import empty_table, union_tables
from crowdtide.sources import filesystem, sinks, snapshots
from crowdtide.sources.store import StoredTable

TIME_ORDER = ("snap_date", "snap_time", "symbol", "file_name")

# Number of symbol buckets per date partition. An upsert rewrites only the affected buckets.
RESULT_BUCKETS = 8

SCORING_FAILED = "scoring_failed"

_PROBLEM_SCHEMA = "file_path string, problem string, record string"
_ID_FIELDS = {
    "symbol": schemas.STRING,
    "snap_date": schemas.DATE,
    "file_name": schemas.STRING,
    "snap_time": schemas.STRING,
}
_INDEX_FIELDS = dict.fromkeys(schemas.SENTIMENT_INDICES, schemas.DOUBLE)


def results_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of readings scored from batch folders, including their post counts."""
    schema = schemas.build_schema(
        {**_ID_FIELDS, "posts": schemas.LONG, **_INDEX_FIELDS}
    )
    return StoredTable(
        spark,
        f"{folder}/results",
        schema,
        READING_KEYS,
        "snap_date",
        "day",
        TIME_ORDER,
        RESULT_BUCKETS,
    )


def history_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the long-term history table of readings, including their ``origin``."""
    schema = schemas.build_schema(
        {**_ID_FIELDS, **_INDEX_FIELDS, "origin": schemas.STRING}
    )
    return StoredTable(
        spark, f"{folder}/history", schema, READING_KEYS, "snap_date", "day", TIME_ORDER
    )


def write_daily_results(readings_df: DataFrame, results: StoredTable) -> list[str]:
    """Upsert readings into the results table and return the affected dates. Other dates and buckets are unchanged."""
    return results.upsert(readings_df)


class ScoredFiles(NamedTuple):
    """The ``records`` parsed from the dated batch folders and the sentiment ``readings`` scored from them."""

    records: DataFrame
    readings: DataFrame

    def save(self, results: StoredTable, folder: str, repeated: bool) -> list[str]:
        """Upsert the successfully scored readings into the results table and return the dates written.

        Invalid files, malformed records and scoring failures are appended to ``quarantine`` first, so a date is never
        complete before its failures are logged. Set ``repeated`` when reprocessing files to avoid duplicate entries.
        """
        problems_df = union_tables(snapshots.rejects(self.records), self._failures())
        if repeated:
            problems_df = problems_df.exceptAll(
                _read_problem_log(results.spark, folder)
            )
        sinks.write_table(problems_df, f"{folder}/quarantine", append=True)
        return write_daily_results(self.readings.filter("failed_posts = 0"), results)

    def problems(self) -> DataFrame:
        """Return every ``file_path`` with the ``problem`` that prevented scoring, or null if there was none."""
        audit_df = snapshots.audit_files(self.records).join(
            self._failures(), "file_path", "left"
        )
        return audit_df.select(
            "file_path",
            F.coalesce("problem", F.nullif("status", F.lit("ok"))).alias("problem"),
        )

    def _failures(self) -> DataFrame:
        return self.readings.filter("failed_posts > 0").select(
            "file_path", F.lit(SCORING_FAILED).alias("problem")
        )


@contextlib.contextmanager
def score_files(files: DataFrame, scorer: Scorer) -> Iterator[ScoredFiles]:
    """Read and score files from the dated batch folders, caching the results until the context exits."""
    with (
        runtime.cached(
            snapshots.read_snapshots(files).drop("title", "flair")
        ) as records_df,
        runtime.cached(file_sentiment(records_df, scorer)) as readings_df,
    ):
        yield ScoredFiles(records_df, readings_df)


def get_completed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``symbol`` and ``snap_date`` pairs that have results and no files pending a scoring retry."""
    results = results_table(spark, folder)
    scored_df = results.read()
    if not results.folders():
        return scored_df
    failed_df = snapshots.filter_dated_files(
        _read_problem_log(spark, folder).filter(F.col("problem") == SCORING_FAILED)
    )
    pending_df = failed_df.join(scored_df, list(READING_KEYS), "anti")
    return runtime.materialize(
        scored_df.select("symbol", "snap_date").subtract(
            pending_df.select("symbol", "snap_date")
        )
    )


def write_merged(table: StoredTable, folder: str) -> DataFrame:
    """Export a table to ``merged/<run number>`` as one CSV dataset sorted by date and time, and return its rows."""
    df = table.read()
    sinks.write_table(
        df, sinks.next_run_folder(table.spark, f"{folder}/merged"), order=TIME_ORDER
    )
    return df


def _read_problem_log(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/quarantine"
    return (
        sinks.read_dataset(spark, path, _PROBLEM_SCHEMA)
        if filesystem.exists(spark, path)
        else empty_table(spark, _PROBLEM_SCHEMA)
    )

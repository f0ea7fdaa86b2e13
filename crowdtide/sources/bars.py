"""Storage for the latest version of each hourly bar."""

from pyspark.sql import DataFrame, SparkSession

from crowdtide import schemas
from crowdtide.operators.prices import normalize_bars
from crowdtide.operators.series import HOURLY
from crowdtide.sources.store import StoredTable


def hourly_bars_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of current hourly bars, partitioned by day to limit how much data an upsert rewrites."""
    return StoredTable(
        spark,
        f"{folder}/hourly_bars",
        schemas.TABLE_SCHEMAS["hourly_bars"],
        ("symbol", "ts"),
        "ts",
        "day",
    )


def upsert_bars(table: StoredTable, updates: DataFrame) -> list[str]:
    """Upsert a batch of fetched bars and return the affected day partitions.

    The row with the latest ``fetched_at`` is retained, so upserts are idempotent and batches may arrive out of order.
    """
    return table.upsert(normalize_bars(updates, HOURLY), version="fetched_at")

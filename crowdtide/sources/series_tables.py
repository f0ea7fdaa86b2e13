"""Tables of bars and sentiment readings, bucketed by symbol and sorted by time for the time series jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.operators.tables import latest_by
from crowdtide.sources.buckets import BucketedTable
from crowdtide.sources.tables import load_series

# Key columns that identify a row within a symbol. They also define the sort order within files.
SERIES_TABLES = {
    "hourly_bars": ("ts",),
    "daily_bars": ("bar_date",),
    "sentiment_history": ("snap_date", "file_name"),
}


def append_new_rows(
    batch_df: DataFrame, folder: str, table_name: str, buckets: int | None = None
) -> BucketedTable:
    """Append a batch's new rows to ``table_name`` in a data folder, and return the table.

    Only the latest fetch of each bar in the batch is kept. Readers also deduplicate to the latest fetch, so batches may
    arrive out of order and an interrupted batch can be retried. Existing data is never rewritten.
    """
    table = _open_table(batch_df.sparkSession, folder, table_name, buckets)
    keys = ["symbol", *SERIES_TABLES[table_name]]
    version_cols = [column for column in batch_df.columns if column == "fetched_at"]
    existing_df = table.read().filter(
        F.col(keys[1]) >= batch_df.agg(F.min(keys[1])).scalar()
    )
    table.append(
        _deduplicate(batch_df, table_name).join(
            existing_df, [*keys, *version_cols], "left_anti"
        )
    )
    return table


def compact(
    spark: SparkSession,
    source: str,
    folder: str,
    table_name: str,
    buckets: int | None = None,
) -> BucketedTable:
    """Deduplicate ``table_name`` from ``source`` into a new table in ``folder``, with one file per bucket.

    Unless ``buckets`` is given, a bucketed source keeps its bucket count and is rewritten without a shuffle.
    """
    source_table = BucketedTable.find(
        spark, f"{source}/{table_name}.parquet", schemas.TABLE_SCHEMAS[table_name]
    )
    deduplicated_df = _deduplicate(load_series(spark, source, table_name), table_name)
    target_table = _open_table(
        spark,
        folder,
        table_name,
        buckets or (source_table.buckets if source_table else None),
    )
    target_table.append(deduplicated_df)
    return target_table


def _open_table(
    spark: SparkSession, folder: str, table_name: str, buckets: int | None
) -> BucketedTable:
    path = f"{folder}/{table_name}.parquet"
    return BucketedTable.open(
        spark,
        path,
        schemas.TABLE_SCHEMAS[table_name],
        "symbol",
        SERIES_TABLES[table_name],
        buckets,
    )


def _deduplicate(df: DataFrame, table_name: str) -> DataFrame:
    """Keep the latest fetch of each bar, or one row per sentiment reading."""
    keys = ["symbol", *SERIES_TABLES[table_name]]
    return (
        latest_by(df, keys) if "fetched_at" in df.columns else df.dropDuplicates(keys)
    )

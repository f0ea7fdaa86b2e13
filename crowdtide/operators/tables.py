"""General DataFrame utilities shared across jobs."""

import datetime
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtide.functions.numbers import all_of, finite, is_finite


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often downstream filters reference them.

    Predicate pushdown inlines a projected expression at every reference, so a filter on 50 keywords would
    lowercase the text 50 times. Spark does not inline the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def latest_by(
    rows: DataFrame, keys: Sequence[str], version_column: str = "fetched_at"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_column``. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    latest_values = [
        F.max_by(name, version_column).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str = "_rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark also applies limits of up to 1,000 map-side, so a large group shuffles only its candidate rows.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, in which null keys match each other as they do in ``groupBy``."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys
    )
    return left.join(renamed, join_condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def null_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return rows.withColumns({name: finite(F.col(name)) for name in columns})


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns``."""
    return rows.filter(all_of(is_finite(F.col(name)) for name in columns))


def exclude_dates(
    rows: DataFrame, dates: Sequence[str | datetime.date], column: str = "snap_date"
) -> DataFrame:
    """Drop rows whose date is in ``dates``. Rows with a null date are kept."""
    excluded = [F.lit(str(date)).cast("date") for date in dates]
    return rows.filter(~F.col(column).isin(*excluded) | F.col(column).isNull())


def split_by_time_range(rows: DataFrame, time_column: str, n: int) -> list[DataFrame]:
    """Split rows into ``n`` batches covering equal time ranges, oldest first. Empty input returns an empty list."""
    if n < 1:
        raise ValueError("There must be at least one delivery.")
    min_ts, max_ts = rows.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    if min_ts is None:
        return []
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // n))
        for i in range(n + 1)
    ]
    return [
        rows.filter((F.col(time_column) >= start) & (F.col(time_column) < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``name`` and ``row_count``."""
    counts = (
        df.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_tables(*counts)


def common_timestamps(
    *tables: DataFrame, on: Sequence[str] = ("symbol", "ts")
) -> DataFrame:
    """Return the distinct key and timestamp combinations present in every table."""
    return functools.reduce(
        lambda left, right: left.intersect(right),
        (table.select(*on) for table in tables),
    )


def sort_for_display(
    rows: DataFrame, columns: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort and optionally limit rows for display. Prefix a column name with ``-`` for descending order."""
    rows = rows.orderBy(
        *(F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in columns)
    )
    return rows if limit is None else rows.limit(limit)

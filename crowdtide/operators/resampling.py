"""Resampling of fetched price bars to coarser intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide.functions.times import hour_timestamp
from crowdtide.operators.series import DAILY, HOURLY, Series
from crowdtide.schemas import BAR_VALUES

# Intervals that evenly divide a day (in seconds) are built from hourly bars, and calendar intervals from daily bars.
_INTERVAL_SECONDS = {f"{hours}h": 3600 * hours for hours in (1, 2, 3, 4, 6, 8, 12)}
_CALENDAR_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter", "1y": "year"}


def source_series(interval: str) -> Series:
    """Return the source series (hourly or daily) for an interval. Raise ``ValueError`` if it is unsupported."""
    supported = [*_INTERVAL_SECONDS, *_CALENDAR_UNITS]
    if interval not in supported:
        raise ValueError(
            f"The bars cannot give the interval {interval!r}; choose from {', '.join(supported)}."
        )
    return HOURLY if interval in _INTERVAL_SECONDS else DAILY


def resample(bars: DataFrame, interval: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one bar per symbol and non-empty period, with ``ts`` set to the period start in UTC.

    Weeks start on Monday. Nulls are ignored, so each period uses its first non-null open and last non-null close.
    ``source_bars`` counts all input bars in the period, and any ``extra_aggs`` are appended after it.
    """
    series = source_series(interval)
    if series is HOURLY:
        start = F.timestamp_seconds(
            F.floor(F.unix_seconds("ts") / _INTERVAL_SECONDS[interval])
            * _INTERVAL_SECONDS[interval]
        )
    else:
        start = hour_timestamp(F.trunc("bar_date", _CALENDAR_UNITS[interval]), 0)

    def time_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(series.time))

    resampled = bars.groupBy(
        "symbol", F.lit(interval).alias("bar_interval"), start.alias("period")
    ).agg(
        F.max_by("close_price", time_if_not_null("close_price")).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.min_by("open_price", time_if_not_null("open_price")).alias("open_price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("source_bars"),
        *extra_aggs,
    )
    return resampled.withColumnRenamed("period", "ts")


def resample_to_hourly(bars: DataFrame) -> DataFrame:
    """Resample bars of an hour or less to hourly bars, inferring the source interval from the timestamps.

    The input must be unique by symbol and timestamp. ``bar_minutes`` is the greatest common divisor of 60 and all of
    a symbol's minute-of-hour values. ``is_complete`` flags hours fully covered by their ``source_bars``; incomplete
    hours are retained.
    """
    minute = F.pmod(F.floor(F.unix_seconds("ts") / 60), 60).cast("int")
    minute_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), minute)
    ).alias("_minutes")
    hourly_bars = resample(bars, "1h", minute_bitmask).drop("bar_interval")
    # Observed minutes are encoded as a bitmask. An interval is a candidate if all of them are multiples of it.
    off_grid_masks = {
        step: sum(1 << n for n in range(60) if n % step)
        for step in range(60, 0, -1)
        if 60 % step == 0
    }
    candidates = [
        F.when(F.col("_minutes").bitwiseAND(mask) == 0, step)
        for step, mask in off_grid_masks.items()
    ]
    mask_df = HOURLY.with_totals(hourly_bars, {"_minutes": F.bit_or("_minutes")})
    result = mask_df.select(
        *HOURLY.row_key,
        *BAR_VALUES,
        F.coalesce(*candidates).alias("bar_minutes"),
        "source_bars",
    )
    return result.withColumn(
        "is_complete", F.col("source_bars") * F.col("bar_minutes") == 60
    )

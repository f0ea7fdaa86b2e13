"""Lead-lag analysis: cross-correlation between sentiment readings and hourly returns."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.functions.times import hour_timestamp
from crowdtide.operators import prices
from crowdtide.operators.hourly import hour_winners
from crowdtide.operators.series import Series

MAX_LAG_HOURS = 24

_HOUR = 3_600_000_000

# A correlation requires a minimum sample size and a standard deviation above rounding error for both variables.
_MIN_PAIRS, _MIN_DEVIATION = 3, 1e-12

# Timestamps within a partition are whole hours apart, so the date range bounds the partition size.
_ALIGNED_SERIES = Series(("symbol", "phase"), "micros")


def lead_lag(
    readings: DataFrame,
    bars: DataFrame,
    series: Series,
    zone: str = "UTC",
    max_lag: int = MAX_LAG_HOURS,
) -> DataFrame:
    """Correlate sentiment readings with the log return ``lag_hours`` later, per symbol, index and lag.

    Uses only observed readings and returns spanning exactly one hour. Readings are paired with returns in a single
    sorted pass, so the pairs are never shuffled.
    """
    micros = F.unix_micros("ts")
    diffs = series.with_nearby(
        prices.log_diffs(bars, series),
        lambda w: {"gap": micros - F.lag(micros).over(w)},
        1,
    )
    returns = (
        diffs.filter(F.col("gap") == _HOUR)
        .select("symbol", micros.alias("micros"), "log_close")
        .dropna()
    )
    reading_micros = F.unix_micros(
        hour_timestamp(F.col("snap_date"), F.col("_hour"), zone)
    ).alias("micros")
    observed = (
        hour_winners(readings)
        .filter("_hour >= 0")
        .select("symbol", reading_micros, "_won")
    )
    aligned = (
        returns.unionByName(observed, allowMissingColumns=True)
        .groupBy("symbol", F.pmod("micros", F.lit(_HOUR)).alias("phase"), "micros")
        .agg(F.max("log_close").alias("log_close"), F.max("_won").alias("reading"))
    )

    def collect_returns(window: WindowSpec) -> dict[str, Column]:
        return_struct = F.when(
            F.col("log_close").isNotNull(), F.struct("micros", "log_close")
        )
        return {
            "returns": F.collect_list(return_struct).over(
                window.rowsBetween(-max_lag, max_lag)
            )
        }

    windowed = _ALIGNED_SERIES.with_nearby(
        aligned, collect_returns, max_lag, max_lag
    ).filter("reading IS NOT NULL")
    lag = ((F.col("other.micros") - F.col("micros")) / _HOUR).cast("int")
    pairs = windowed.withColumn("other", F.explode("returns")).withColumn(
        "lag_hours", lag
    )
    pairs_by_lag = pairs.filter(F.abs("lag_hours") <= max_lag).groupBy(
        "symbol", "lag_hours"
    )
    index_stats = pairs_by_lag.agg(
        F.array(*map(_correlation, schemas.SENTIMENT_INDICES)).alias("indices")
    )
    correlations = index_stats.select(
        "symbol", "lag_hours", F.inline("indices")
    ).filter("pair_count > 0")
    return correlations.select(
        "symbol", "index_name", "lag_hours", "pair_count", "correlation"
    )


def _correlation(index: str) -> Column:
    sentiment = F.col("reading")[index]
    log_return = F.when(sentiment.isNotNull(), F.col("other.log_close"))
    count = F.count(sentiment)
    stddevs = (F.stddev_samp(sentiment), F.stddev_samp(log_return))
    is_defined = (count >= _MIN_PAIRS) & (F.least(*stddevs) >= _MIN_DEVIATION)
    correlation = F.when(
        is_defined, F.covar_samp(sentiment, log_return) / stddevs[0] / stddevs[1]
    )
    return F.struct(
        F.lit(index).alias("index_name"),
        count.alias("pair_count"),
        correlation.alias("correlation"),
    )

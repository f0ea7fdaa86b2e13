"""Data profiling for posts: value distributions and exact or approximate summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.functions.text import null_to_empty, word_count
from crowdtide.functions.times import (
    COLLECTOR_ZONE,
    date_from_filename,
    hour_from_hhmm,
    hour_timestamp,
    time_from_filename,
)
from crowdtide.operators.series import SUM, Series

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
# HyperLogLog with 2**14 registers gives distinct counts a 0.8% standard error.
SKETCH_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 14


def post_measures() -> dict[str, Column]:
    """Return the integer measures used to profile posts, keyed by name."""
    return {
        "score": F.col("score"),
        "text_word_count": word_count(F.col("selftext")).cast("long"),
        "title_word_count": word_count(F.col("title")).cast("long"),
    }


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct non-null values of a column."""
    return df.select(column).dropna().distinct().orderBy(column)


def value_distribution(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the count, share and rank of each non-null value per dimension in a single scan."""
    string_df = df.select(*(F.col(name).cast("string") for name in dimensions))
    unpivoted = string_df.unpivot(
        [], list(dimensions), "dimension", "dim_value"
    ).dropna()
    counts = unpivoted.groupBy("dimension", "dim_value").agg(
        F.count("*").alias("posts")
    )
    counts = _materialize_counts(
        counts.withColumn(
            "_order", F.struct((-F.col("posts")).alias("most"), "dim_value")
        )
    )
    rank_series = Series(("dimension",), "_order").sized_for(counts)
    ranked = rank_series.with_running(counts, SUM, {"value_rank": F.lit(1)})
    return rank_series.with_totals(ranked, {"_all": F.sum("posts")}).select(
        "dimension",
        "dim_value",
        "posts",
        (F.col("posts") / F.col("_all")).alias("post_share"),
        F.col("value_rank").cast("int"),
    )


def describe_posts(posts: DataFrame) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max and quartiles of each measure.

    Posts are first aggregated into a histogram of value counts, from which all statistics are derived.
    """
    measures = post_measures()
    value = F.col("value")
    frequency = F.col("count")
    n = F.col("n")
    unpivoted = (
        posts.withColumns(measures)
        .unpivot([], list(measures), "measure", "value")
        .dropna()
    )
    histogram = _materialize_counts(unpivoted.groupBy("measure", "value").count())
    value_series = Series(("measure",), "value").sized_for(histogram)
    cumulative = value_series.with_totals(
        value_series.with_running(histogram, SUM, {"_upto": frequency}),
        {"n": F.sum(frequency), "_sum": F.sum(value.cast("double") * frequency)},
    )
    mean = F.col("_sum") / n
    statistics = cumulative.groupBy("measure", "n").agg(
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(F.sum(frequency * (value - mean) ** 2), n - 1)).alias(
            "std_value"
        ),
        F.min(value).cast("double").alias("min_value"),
        *(
            _interpolate_at_position(quantile * (n - 1)).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(value).cast("double").alias("max_value"),
    )
    names = posts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(measures))).alias("measure")
    )
    return names.join(statistics, "measure", "left").fillna({"n": 0})


def approx_quartiles(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate quartiles per group and measure using a mergeable sketch. The count, min and max are exact."""
    measures = post_measures()
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.min(name).alias("min_value"),
            F.percentile_approx(name, list(QUARTILES.values()), SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max(name).alias("max_value"),
        )
        for name in measures
    ]
    grouped = (
        posts.withColumns(measures)
        .groupBy(*keys)
        .agg(F.array(*summaries).alias("_summaries"))
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    long_form = grouped.select(*keys, F.inline("_summaries")).filter(F.col("n") > 0)
    return long_form.select(*keys, "measure", "n", "min_value", *quartiles, "max_value")


def approx_distinct_posts(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct posts per group. Posts are hashed first, so no text is shuffled."""
    content_hash = F.xxhash64(
        null_to_empty(F.col("title")), null_to_empty(F.col("selftext")), "is_comment"
    )
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("_identity", DISTINCT_SKETCH_BITS)
    )
    grouped = posts.select(*keys, content_hash.alias("_identity")).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("snapshot_rows"),
        F.least(estimate, F.count("*")).alias("distinct_posts"),
    )


def snapshot_times(posts: DataFrame, zone: str = COLLECTOR_ZONE) -> DataFrame:
    """Return each snapshot's post count and the date and time parsed from its file name.

    ``hour_ts`` is the hour as written in the file name, and ``utc_ts`` is that hour converted from ``zone`` to UTC.
    """
    file_name, date, time, hour = map(
        F.col, ("file_name", "snap_date", "snap_time", "snap_hour")
    )
    files = posts.groupBy("source_path", file_name).agg(F.count("*").alias("posts"))
    parsed = files.withColumns(
        {
            "snap_date": date_from_filename(file_name),
            "snap_time": time_from_filename(file_name),
        }
    )
    return parsed.withColumn("snap_hour", hour_from_hhmm(time)).select(
        "source_path",
        file_name,
        date,
        time,
        hour,
        hour_timestamp(date, hour).alias("hour_ts"),
        hour_timestamp(date, hour, zone).alias("utc_ts"),
        "posts",
    )


def dataset_inventory(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the post count, file count, total score and total character count per group."""
    char_count = F.length(null_to_empty(F.col("title"))).cast("long") + F.length(
        null_to_empty(F.col("selftext"))
    )
    return posts.groupBy(*keys).agg(
        F.count("*").alias("posts"),
        F.count_distinct("source_path", "file_name").alias("files"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("total_score"),
        F.sum(char_count).alias("text_chars"),
    )


def _interpolate_at_position(position: Column) -> Column:
    """Interpolate the value at a zero-based fractional position in a histogram with cumulative counts ``_upto``."""
    lower, upper = (
        F.min(F.when(F.col("_upto") > index, F.col("value"))).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (position - F.floor(position)) * (upper - lower)


def _materialize_counts(counts: DataFrame) -> DataFrame:
    """Materialize counts from a large table so that sizing them does not rescan the source."""
    return counts if runtime.is_small(counts) else runtime.materialize(counts)

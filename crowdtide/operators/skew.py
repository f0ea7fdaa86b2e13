"""Joins and exact medians for data with heavily skewed keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.operators.tables import join_on_keys

# Row count above which a key is treated as a hot key.
HOT_KEY_ROWS = 100_000

# Maximum number of keys to salt, which bounds the broadcast size. Remaining keys are joined unsalted.
MAX_SALTED_KEYS = 10_000

# Maximum number of narrow rows, such as keys or dictionary entries, to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    salt_by: str,
    key_source: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting each hot key in proportion to its row count.

    ``key_source`` is a cheap-to-scan table that approximates the key distribution of ``many``. Rows with a hot key are
    salted by a hash of ``salt_by``, and only the hot keys' rows in ``one`` are replicated.
    """
    if runtime.is_small(key_source):
        return many.join(one, key, how)
    counts = key_source.groupBy(key).count().filter(F.col("count") > HOT_KEY_ROWS)
    top_keys = counts.orderBy(F.desc("count"), key).limit(MAX_SALTED_KEYS)
    hot_keys = F.broadcast(
        top_keys.select(
            key, F.ceil(F.col("count") / HOT_KEY_ROWS).cast("int").alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = many.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
    )
    replicated = one.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table as the right side of a join whose left side is large and may be skewed.

    The table is materialized and counted. If small enough, it is broadcast to avoid shuffling the left side. Otherwise
    both join inputs are plain shuffles, the plan shape that adaptive query execution needs to split skewed partitions.
    """
    materialized = runtime.materialize(rows.hint("rebalance"))
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table with one row per key, applying ``prepare_lookup`` unless ``rows`` is small."""
    return rows.join(
        lookup if runtime.is_small(rows) else prepare_lookup(lookup), list(keys), how
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, negate: bool = False) -> DataFrame:
    """Filter ``rows`` with a semi join on all columns of ``keys``, or an anti join if ``negate`` is set."""
    return join_lookup(
        rows, keys.distinct(), keys.columns, "left_anti" if negate else "left_semi"
    )


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    measures: Sequence[str],
    *,
    stored: bool = False,
) -> DataFrame:
    """Compute the given aggregates and each measure's exact ``<measure>_median`` per group.

    Spark's exact median holds every distinct value of a group in one task. For large groups, a first pass therefore
    bounds the median using a quantile sketch with bounded rank error, and a second clamps the values to those bounds.
    Clamping preserves order, and hence the median, while reducing n distinct values to roughly sqrt(n).

    The input is checkpointed for these passes unless ``stored`` indicates that it is already materialized.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    median_exprs = [F.median(name).alias(f"{name}_median") for name in measures]
    if runtime.is_small(rows):
        return rows.groupBy(*keys).agg(*agg_exprs, *median_exprs)
    rows = rows if stored else runtime.materialize(rows)
    max_group_rows = max_group_size(rows, keys)
    if max_group_rows <= HOT_KEY_ROWS:
        return rows.groupBy(*keys).agg(*agg_exprs, *median_exprs)

    # The sketch's rank error is at most n / accuracy. For n >= 2 * accuracy, this margin covers both middle values.
    accuracy = max(math.isqrt(max_group_rows), 10)
    quantiles = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    bounds = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        *(
            F.when(
                F.count(name) >= 2 * accuracy,
                F.percentile_approx(name, quantiles, accuracy),
            ).alias(f"_{name}")
            for name in measures
        ),
    )
    bounds = prepare_lookup(bounds.filter(F.col("_rows") >= 2 * accuracy))
    clamped_medians = [
        F.median(_clamp(F.col(name), F.col(f"_{name}"))).alias(f"{name}_median")
        for name in measures
    ]
    return (
        join_on_keys(rows, bounds, keys, "left")
        .groupBy(*keys)
        .agg(*agg_exprs, *clamped_medians)
    )


def _clamp(value: Column, bounds: Column) -> Column:
    """Clamp ``value`` to the ``[lower, upper]`` array ``bounds``. Return it unchanged if either argument is null."""
    return (
        F.when(value < bounds[0], bounds[0])
        .when(value > bounds[1], bounds[1])
        .otherwise(value)
    )

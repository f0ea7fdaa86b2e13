"""Lookback windows and training sets.

A sample's ``features`` is an array of time steps, oldest first, where each step is an array of feature values.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.functions.trends import is_valid_label, one_hot
from crowdtide.operators.scaling import MINMAX, Scaler
from crowdtide.operators.series import SUM, Series
from crowdtide.operators.tables import top_per_group

DAILY_LOOKBACK = 10
HOURLY_LOOKBACK = 24

TRAIN, VALIDATION = "train", "validation"
TRAIN_SHARE = 0.8


def lookback_windows(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    length: int,
    dtype: str = "float",
) -> DataFrame:
    """Replace ``columns`` with ``features``, an array of their values over the preceding ``length`` rows.

    Rows with insufficient history are dropped. Windows exclude the current row, whose label is the prediction target.
    """
    packed = df.withColumn("_values", _to_typed_array(columns, dtype)).drop(*columns)
    windows = series.with_nearby(
        packed,
        lambda w: {
            "features": F.collect_list("_values").over(w.rowsBetween(-length, -1))
        },
        before=length,
    )
    return windows.filter(F.size("features") == length).drop("_values")


def latest_window(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    length: int,
    dtype: str = "float",
) -> DataFrame:
    """Return the latest ``features`` window, with ``first_date`` and ``last_date``, for each series with enough rows.

    Unlike a training window, this includes the latest row, since it is used to predict the next step.
    """
    latest = top_per_group(df, series.keys, [F.desc(series.time)], length)
    steps = F.sort_array(
        F.collect_list(
            F.struct(series.time, _to_typed_array(columns, dtype).alias("values"))
        )
    )
    windows = latest.groupBy(*series.keys).agg(
        F.min(series.time).alias("first_date"),
        F.max(series.time).alias("last_date"),
        steps["values"].alias("features"),
    )
    return windows.filter(F.size("features") == length)


def chronological_split(
    df: DataFrame, series: Series, train_ratio: float = TRAIN_SHARE, warm_up: int = 0
) -> DataFrame:
    """Add ``split_name``: train for the first ``train_ratio`` of each series (rounded down), validation for the rest.

    The first ``warm_up`` rows do not count towards the ratio, so rows can be split before windows are built.
    """
    ratio = Fraction(train_ratio).limit_denominator()
    numbered = series.with_running(df, SUM, {"_position": F.lit(1)})
    counted = series.with_totals(numbered, {"_length": F.count("*")})
    is_train = (F.col("_position") - warm_up) * ratio.denominator <= (
        F.col("_length") - warm_up
    ) * ratio.numerator
    return counted.withColumn(
        "split_name", F.when(is_train, TRAIN).otherwise(VALIDATION)
    ).drop("_position", "_length")


def filter_split(samples: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return samples.filter(F.col("split_name") == split_name)


def build_training_set(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    length: int,
    *,
    scaler: Scaler = MINMAX,
    fit_on_train: bool = False,
) -> DataFrame:
    """Build scaled windows with ``one_hot`` targets and a chronological split from feature rows with a ``class_idx``.

    The scaler is fitted on all rows by default. Set ``fit_on_train`` to exclude validation rows from the fit.
    """
    with_split = chronological_split(df, series, warm_up=length)
    scaled = scaler.fit_apply(
        with_split,
        series,
        columns,
        F.col("split_name") == TRAIN if fit_on_train else None,
    )
    return lookback_windows(scaled, series, columns, length).withColumn(
        "one_hot", one_hot(F.col("class_idx"))
    )


def get_labelled_daily_features(features: DataFrame) -> DataFrame:
    """Return the daily feature rows with a valid trend label, replacing the label with its ``class_idx``."""
    label = F.col("train_label")
    return (
        features.filter(is_valid_label(label))
        .withColumn("class_idx", label - 1)
        .drop("train_label")
    )


def select_feature_set(
    available: Sequence[str], names: Sequence[str] = (), prefixes: Sequence[str] = ()
) -> tuple[str, ...]:
    """Select the five log returns plus the columns matching a name or prefix. Raise if any has no match."""
    unmatched = [name for name in names if name not in available]
    unmatched += [
        prefix
        for prefix in prefixes
        if not any(name.startswith(prefix) for name in available)
    ]
    if unmatched:
        raise ValueError(f"No feature column matches {', '.join(unmatched)}.")
    selected = [
        name for name in available if name in names or name.startswith(tuple(prefixes))
    ]
    return tuple(dict.fromkeys((*schemas.LOG_RETURNS, *selected)))


def _to_typed_array(columns: Sequence[str], dtype: str) -> Column:
    return F.array(*columns).cast(f"array<{dtype}>")

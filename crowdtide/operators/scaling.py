"""Feature scaling using per-series statistics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide.operators.series import Series


@dataclass(frozen=True)
class Scaler:
    """A feature scaler that derives a shift and divisor from per-feature statistics. Values are never clipped."""

    statistics: Mapping[str, Callable[[Column], Column]]
    terms: Callable[..., tuple[Column, Column]]

    def fit(
        self,
        rows: DataFrame,
        series: Series,
        columns: Sequence[str],
        *extra_aggs: Column,
    ) -> DataFrame:
        """Compute one row of ``<feature>_<statistic>`` columns per series, for reuse on other data.

        ``extra_aggs`` are additional aggregates computed in the same pass.
        """
        statistics = [
            aggregate.alias(name)
            for name, aggregate in self._aggregates(columns, None).items()
        ]
        return rows.groupBy(*series.keys).agg(*statistics, *extra_aggs)

    def apply(
        self,
        rows: DataFrame,
        series: Series,
        columns: Sequence[str],
        stats_df: DataFrame,
    ) -> DataFrame:
        """Scale ``columns`` using fitted statistics. Series missing from ``stats_df`` are dropped."""
        return self._scaled(series.with_attributes(rows, stats_df), columns).select(
            *rows.columns
        )

    def apply_to_windows(
        self,
        windows: DataFrame,
        series: Series,
        columns: Sequence[str],
        stats_df: DataFrame,
    ) -> DataFrame:
        """Like ``apply``, but for windows whose ``features`` array holds ``columns`` at each time step.

        This lets windows be built once and scaled with different fitted statistics without re-sorting the series.
        """

        @F.arrow_udf("array<array<double>>")
        def scale_batch(
            batch: pa.Array, shifts: pa.Array, divisors: pa.Array
        ) -> pa.Array:
            timesteps = batch.flatten()
            parent_indices = pc.list_parent_indices(batch)
            shifted = pc.subtract(
                timesteps.flatten(), shifts.take(parent_indices).flatten()
            ).cast(pa.float64())
            scaled = pc.divide(shifted, divisors.take(parent_indices).flatten())
            return _rebuild_list_array(batch, _rebuild_list_array(timesteps, scaled))

        shifts, divisors = (
            F.array(*terms) for terms in zip(*map(self._terms_of, columns))
        )
        joined = series.with_attributes(windows, stats_df)
        return joined.withColumn(
            "features", scale_batch("features", shifts, divisors)
        ).select(*windows.columns)

    def fit_apply(
        self,
        rows: DataFrame,
        series: Series,
        columns: Sequence[str],
        fit_on: Column | None = None,
    ) -> DataFrame:
        """Fit on rows matching ``fit_on`` and scale all rows of those series, without a second shuffle."""
        aggregates = self._aggregates(columns, fit_on)
        if fit_on is None:
            with_stats = series.with_totals(rows, aggregates)
        else:
            with_stats = series.with_totals(
                rows, {**aggregates, "_fitted": F.max(fit_on)}
            ).filter("_fitted")
        return self._scaled(with_stats, columns).select(*rows.columns)

    def _aggregates(
        self, columns: Sequence[str], fit_on: Column | None
    ) -> dict[str, Column]:
        values = {
            name: F.col(name) if fit_on is None else F.when(fit_on, F.col(name))
            for name in columns
        }
        return {
            f"{name}_{stat}": fn(value)
            for name, value in values.items()
            for stat, fn in self.statistics.items()
        }

    def _scaled(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.withColumns(
            {name: self._scaled_value(F.col(name), name) for name in columns}
        )

    def _scaled_value(self, value: Column, name: str) -> Column:
        shift, divisor = self._terms_of(name)
        return (value - shift) / divisor

    def _terms_of(self, name: str) -> tuple[Column, Column]:
        return self.terms(*(F.col(f"{name}_{stat}") for stat in self.statistics))


def _rebuild_list_array(list_array: pa.Array, values: pa.Array) -> pa.Array:
    offsets = pc.subtract(list_array.offsets, list_array.offsets[0])
    return pa.ListArray.from_arrays(offsets, values, mask=list_array.is_null())


def _minmax_params(least: Column, greatest: Column) -> tuple[Column, Column]:
    return least, F.when(greatest > least, greatest - least).otherwise(1.0)


def _standard_params(
    least: Column, greatest: Column, mean: Column, deviation: Column
) -> tuple[Column, Column]:
    # Detect constant features by min and max, since rounding error can make their standard deviation nonzero.
    has_variance = (greatest > least) & (deviation > 0)
    return F.when(has_variance, mean).otherwise(least), F.when(
        has_variance, deviation
    ).otherwise(1.0)


# Both scalers map a constant feature to 0.
MINMAX = Scaler({"min": F.min, "max": F.max}, _minmax_params)
STANDARD = Scaler(
    {"min": F.min, "max": F.max, "mean": F.avg, "std": F.stddev_pop}, _standard_params
)


def get_scaler(name: str) -> Scaler:
    """Look up a scaler by the name used in jobs and bundles: 'minmax' or 'standard'."""
    scalers = {"minmax": MINMAX, "standard": STANDARD}
    if name not in scalers:
        raise ValueError(f"Unknown scaler {name!r}; choose from {', '.join(scalers)}.")
    return scalers[name]


def minmax_scale(
    rows: DataFrame,
    series: Series,
    columns: Sequence[str],
    fit_on: Column | None = None,
) -> DataFrame:
    """Scale features so that the rows used for fitting span [0, 1]."""
    return MINMAX.fit_apply(rows, series, columns, fit_on)


def standard_scale(
    rows: DataFrame,
    series: Series,
    columns: Sequence[str],
    fit_on: Column | None = None,
) -> DataFrame:
    """Standardize features so that the rows used for fitting have mean 0 and population standard deviation 1."""
    return STANDARD.fit_apply(rows, series, columns, fit_on)

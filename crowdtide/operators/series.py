"""Window operations over ordered time series.

Operators never build windows over a series directly. They use a ``Series`` for bounded windows, running aggregates,
totals and moving averages. A plain ``Series`` uses one window partition per key, so a whole chain of operators needs
a single shuffle. This suits bars, whose count per coin is bounded by the calendar. ``sized_for`` checks for oversized
series and falls back to a ``SlicedSeries``, which gives the same results while splitting them across tasks.
Running a chain of operators through ``apply`` limits the slicing overhead to the series that need it.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.functions.numbers import total
from crowdtide.operators.skew import prepare_lookup
from crowdtide.operators.smoothing import Average, smooth
from crowdtide.operators.tables import join_on_keys, top_per_group, union_tables

Columns = Mapping[str, Column]

# Maximum series length for a single task: about two centuries of hourly bars, or four years of minute bars.
MAX_SERIES_ROWS = 2_000_000

# Number of timestamps to sample per slice when choosing slice boundaries.
_SAMPLES_PER_SLICE = 20


class RunningAggregate(NamedTuple):
    """A cumulative aggregate function, and a function that merges an earlier partial result with a later one."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, operator.add)
PRODUCT = RunningAggregate(F.product, operator.mul)
MAX = RunningAggregate(F.max, F.greatest)
LAST_NON_NULL = RunningAggregate(
    lambda value: F.last(value, ignorenulls=True), lambda earlier, later: later
)


@dataclass(frozen=True)
class Series:
    """A time series partitioned by ``keys`` and ordered by ``time``, which must be unique within each partition."""

    keys: tuple[str, ...]
    time: str

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    def within(self, *keys: str) -> "Series":
        """Return a copy of this series with additional partition keys."""
        return replace(self, keys=(*keys, *self.keys))

    def sized_for(self, rows: DataFrame) -> "Series":
        """Return ``self`` if every series in ``rows`` fits in one task, else a ``SlicedSeries`` with ``long_keys`` set.

        The check reads only the key and time columns, and is skipped for small tables and date-typed time columns.
        """
        if dict(rows.dtypes)[self.time] == "date" or runtime.is_small(rows):
            return self
        lengths = rows.groupBy(*self.keys).agg(
            F.approx_count_distinct(self.time).alias("_length")
        )
        with runtime.cached(
            lengths.filter(F.col("_length") > MAX_SERIES_ROWS)
        ) as long_series:
            total_rows = long_series.agg(F.sum("_length")).first()[0]
            if not total_rows:
                return self
            long_keys = prepare_lookup(long_series.select(*self.keys))
        num_slices = max(
            math.ceil(total_rows / MAX_SERIES_ROWS),
            4 * rows.sparkSession.sparkContext.defaultParallelism,
        )
        sliced = self.sliced(
            join_on_keys(rows, long_keys, self.keys, "left_semi"),
            num_slices,
            total_rows,
        )
        return replace(sliced, long_keys=long_keys)

    def sliced(
        self, rows: DataFrame, num_slices: int, length: int | None = None
    ) -> "SlicedSeries":
        """Range-partition the series into ``num_slices`` of similar size. ``length`` is the approximate row count."""
        sort_key = F.struct(*self.row_key)
        sample_interval = max(
            (length or rows.count()) // (num_slices * _SAMPLES_PER_SLICE), 1
        )
        sorted_keys = F.sort_array(F.collect_set(sort_key)).alias("places")
        sampled = rows.filter(F.pmod(F.xxhash64(sort_key), sample_interval) == 0).agg(
            sorted_keys
        )
        stride = F.ceil(F.size("places") / num_slices)
        split_keys = F.filter(
            "places", lambda _, index: (index > 0) & (index % stride == 0)
        )
        # A literal is shared by all rows in a task, whereas a joined array would be copied into every row.
        bounds = F.from_json(
            F.lit(sampled.select(F.to_json(split_keys)).first()[0]),
            sampled.schema["places"].dataType,
        )
        return SlicedSeries(
            self.keys,
            self.time,
            _bucket_index(sort_key, F.sort_array(bounds), num_slices),
        )

    def apply(
        self, transform: Callable[..., DataFrame], *tables: DataFrame
    ) -> DataFrame:
        """Return ``transform(*tables, series)``. The transform must process each series independently."""
        return transform(*tables, self)

    def with_nearby(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Columns],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add columns built over an ordered window, reading at most ``before`` rows back and ``after`` rows ahead."""
        return rows.withColumns(
            dict(build_columns(_ordered_window(self.keys, self.time)))
        )

    def with_running(
        self,
        rows: DataFrame,
        agg: RunningAggregate,
        values: Columns,
        backward: bool = False,
    ) -> DataFrame:
        """Add running aggregates up to the current row or, if ``backward``, from the current row to the end."""
        window = _ordered_window(self.keys, self.time, backward).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return rows.withColumns(
            {name: agg.aggregate(value).over(window) for name, value in values.items()}
        )

    def with_totals(self, rows: DataFrame, aggregates: Columns) -> DataFrame:
        """Add aggregates of the whole series to each of its rows."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_attributes(self, rows: DataFrame, attributes: DataFrame) -> DataFrame:
        """Inner join an attribute table with one row per series, dropping unmatched series."""
        return rows.join(attributes, list(self.keys))

    def joined(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join on keys and time with one shuffle by series key, so downstream windows reuse the partitioning."""
        unioned = union_tables(left, right).repartition(*self.keys)
        aggs = [
            F.max(name).alias(name)
            for name in unioned.columns
            if name not in self.row_key
        ]
        return (
            unioned.groupBy(*self.row_key)
            .agg(*aggs, F.count("*").alias("_sides"))
            .filter("_sides = 2")
            .drop("_sides")
        )

    def with_averages(self, rows: DataFrame, averages: Sequence[Average]) -> DataFrame:
        """Add exponential moving averages (EMAs) over the full history of each series."""
        return smooth(rows, self.keys, self.time, averages)


@dataclass(frozen=True, eq=False)
class SlicedSeries(Series):
    """Series split into contiguous slices. Boundaries are computed once, and ``slice_of`` maps each row to its slice.

    Each operation processes the slices in parallel and passes state between them through a summary with one row per
    slice. If set, ``long_keys`` distinguishes the series that are too long for one task from the rest.
    """

    slice_of: Column
    long_keys: DataFrame | None = None

    def apply(
        self, transform: Callable[..., DataFrame], *tables: DataFrame
    ) -> DataFrame:
        """Apply ``transform``, slicing only the long series. The rest use the unsliced plan, with no checkpoint."""
        if self.long_keys is None:
            return transform(*tables, self)
        short_dfs, long_dfs = (
            [
                join_on_keys(table, self.long_keys, self.long_keys.columns, how)
                for table in tables
            ]
            for how in ("left_anti", "left_semi")
        )
        return transform(*short_dfs, Series(self.keys, self.time)).unionByName(
            transform(*long_dfs, replace(self, long_keys=None))
        )

    def with_nearby(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Columns],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Pad each slice with overlap rows from its neighbours, add the window columns, then drop the overlap."""
        sliced_rows = self._cut(rows)
        padded = sliced_rows.withColumn("_own", F.lit(True))
        for count, backward in ((before, False), (after, True)):
            if count:
                padded = padded.unionByName(
                    self._borrowed(sliced_rows, count, backward).withColumn(
                        "_own", F.lit(False)
                    )
                )
        return (
            self._stretch.with_nearby(padded, build_columns)
            .filter("_own")
            .drop("_slice", "_own")
        )

    def with_running(
        self,
        rows: DataFrame,
        agg: RunningAggregate,
        values: Columns,
        backward: bool = False,
    ) -> DataFrame:
        """Compute running aggregates within each slice, then merge in the aggregate of the preceding slices."""
        partials = self._stretch.with_running(self._cut(rows), agg, values, backward)
        last_by = F.min_by if backward else F.max_by
        totals = partials.groupBy(*self._stretch.keys).agg(
            *(last_by(name, self.time).alias(name) for name in values)
        )
        preceding_slices = _ordered_window(self.keys, "_slice", backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix = F.struct(
            *(
                agg.aggregate(F.col(name)).over(preceding_slices).alias(name)
                for name in values
            )
        )
        joined = join_on_keys(
            partials,
            totals.select(*self._stretch.keys, prefix.alias("_carried")),
            self._stretch.keys,
        )
        pairs = {name: (F.col("_carried")[name], F.col(name)) for name in values}
        combined = {
            name: F.coalesce(agg.combine(*pair), *pair) for name, pair in pairs.items()
        }
        return joined.withColumns(combined).drop("_slice", "_carried")

    def with_totals(self, rows: DataFrame, aggregates: Columns) -> DataFrame:
        """Compute series totals separately, using partial aggregation, and join them back to the rows."""
        sliced_rows = self._cut(rows)
        totals = sliced_rows.groupBy(*self.keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
        return self._joined_by_slice(sliced_rows.drop(*aggregates), totals)

    def with_attributes(self, rows: DataFrame, attributes: DataFrame) -> DataFrame:
        """Join series attributes, replicating them to each slice to avoid hot keys."""
        return self._joined_by_slice(self._cut(rows), attributes)

    def joined(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join on keys and time. Including time in the join key distributes a long series across partitions."""
        return left.join(right, self.row_key)

    def with_averages(self, rows: DataFrame, averages: Sequence[Average]) -> DataFrame:
        """Add EMAs by chaining slices, each of which maps its incoming average to ``decay * average + inflow``."""
        output_names = {average.name for average in averages}
        independent = [
            average for average in averages if output_names.isdisjoint(average.inputs)
        ]
        seeds = {f"_entering_{average.name}": average for average in independent}
        sliced_rows = self._cut(rows)
        seeded = join_on_keys(
            sliced_rows, self._entering(sliced_rows, seeds), self._stretch.keys
        )
        seeded_averages = [
            average._replace(previous=seed) for seed, average in seeds.items()
        ]
        smoothed = self._stretch.with_averages(seeded, seeded_averages).drop(
            "_slice", *seeds
        )
        # An EMA of other EMAs needs its inputs fully computed, so it requires another pass.
        if dependent := [average for average in averages if average not in independent]:
            smoothed = self.with_averages(smoothed, dependent)
        return smoothed.select(*rows.columns, *(average.name for average in averages))

    @property
    def _stretch(self) -> Series:
        return Series((*self.keys, "_slice"), self.time)

    def _cut(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` and checkpoint the rows, since both the slice summaries and the final result read them."""
        return runtime.materialize(rows.withColumn("_slice", self.slice_of))

    def _joined_by_slice(
        self, sliced_rows: DataFrame, per_series: DataFrame
    ) -> DataFrame:
        per_slice = join_on_keys(
            sliced_rows.select(*self._stretch.keys).distinct(), per_series, self.keys
        )
        return join_on_keys(sliced_rows, per_slice, self._stretch.keys).drop("_slice")

    def _borrowed(
        self, sliced_rows: DataFrame, count: int, backward: bool
    ) -> DataFrame:
        """Return at least the ``count`` rows before each slice (after, if ``backward``), even across short slices."""
        keys = self._stretch.keys
        row = F.struct(*(name for name in sliced_rows.columns if name not in keys))
        boundary_rows = top_per_group(
            sliced_rows,
            keys,
            [F.asc(self.time) if backward else F.desc(self.time)],
            count,
        )
        per_slice = boundary_rows.groupBy(*keys).agg(F.collect_list(row).alias("_rows"))
        neighbour_window = _ordered_window(self.keys, "_slice", backward).rowsBetween(
            -count, -1
        )
        overlap = per_slice.withColumn(
            "_rows", F.flatten(F.collect_list("_rows").over(neighbour_window))
        )
        return overlap.select(*keys, F.inline("_rows"))

    def _entering(
        self, sliced_rows: DataFrame, seeds: Mapping[str, Average]
    ) -> DataFrame:
        """Compute the seed for each EMA and slice: the EMA's value just before the slice starts."""
        keys = self._stretch.keys
        slice_window = _ordered_window(self.keys, "_slice")

        def summarize_slice(average: Average) -> Column:
            decay_factor = F.lit(1 - average.alpha)
            value = total(
                F.col(name) * float(weight) for name, weight in average.inputs.items()
            )
            initial = F.coalesce(average.previous, value) if average.previous else value
            return F.struct(
                F.pow(decay_factor, F.count("*")).alias("decay"),
                F.sum(average.alpha * F.pow(decay_factor, "_age") * value).alias(
                    "inflow"
                ),
                F.min_by(initial, self.time).alias("initial"),
            )

        def compute_seed(summary: Column) -> Column:
            preceding = F.collect_list(summary).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.aggregate(
                preceding,
                F.first(summary.initial).over(slice_window),
                lambda acc, x: x.decay * acc + x.inflow,
            )

        with_age = sliced_rows.withColumn(
            "_age",
            F.row_number().over(_ordered_window(keys, self.time, backward=True)) - 1,
        )
        summaries = with_age.groupBy(*keys).agg(
            *(summarize_slice(average).alias(seed) for seed, average in seeds.items())
        )
        return summaries.withColumns(
            {seed: compute_seed(F.col(seed)) for seed in seeds}
        )


def _bucket_index(value: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are <= ``value`` by binary search, assuming at most ``max_bounds`` entries."""
    steps = F.lit([1 << bit for bit in reversed(range(max_bounds.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda rank, step: F.when(
            F.get(bounds, rank + step - 1) <= value, rank + step
        ).otherwise(rank),
    )


def _ordered_window(
    keys: Sequence[str], time: str, backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc(time) if backward else F.asc(time))


HOURLY = Series(("symbol",), "ts")
DAILY = Series(("symbol",), "bar_date")

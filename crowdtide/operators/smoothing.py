"""Exponential moving averages (EMAs), the only recurrence here that Spark window functions cannot express."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_FIRST = "_first_of_series"


class Average(NamedTuple):
    """Specification of an EMA with smoothing factor ``2 / (span + 1)``, seeded with its first input.

    The input is a weighted sum of non-null columns, which may include EMAs computed earlier in the same pass. If
    ``previous`` names a column that is non-null on the first row of a series, the EMA resumes from that value.
    """

    name: str
    span: int
    inputs: Mapping[str, float]
    previous: str | None = None

    @property
    def alpha(self) -> float:
        """The smoothing factor, i.e. the weight of the latest input."""
        return 2 / (self.span + 1)


def smooth(
    df: DataFrame, keys: Sequence[str], time_column: str, averages: Sequence[Average]
) -> DataFrame:
    """Add EMA columns for each series in a single pass over sorted Arrow batches.

    Only the last value of each EMA is kept between batches, so a series never has to fit in memory.
    """
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(time_column)) == 1
    schema = StructType(
        [*df.schema, *(StructField(ema.name, DoubleType()) for ema in averages)]
    )
    sorted_df = df.withColumn(_FIRST, is_first).sortWithinPartitions(*keys, time_column)
    return sorted_df.mapInArrow(partial(_smooth_batches, averages), schema)


def _smooth_batches(
    averages: Sequence[Average], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_values = {ema.name: 0.0 for ema in averages}
    for batch in batches:
        is_first = batch[_FIRST].to_numpy(zero_copy_only=False)
        # Group 0 starts with the previous batch's last EMA value, followed by any rows that continue that series.
        group_ids = np.r_[0, np.cumsum(is_first)]
        for ema in averages:
            values = sum(
                weight * _to_float_array(batch[name])
                for name, weight in ema.inputs.items()
            )
            if ema.previous:
                previous = _to_float_array(batch[ema.previous])
                resumed = (1 - ema.alpha) * previous + ema.alpha * values
                values = np.where(is_first & ~np.isnan(previous), resumed, values)
            grouped = pd.Series(np.r_[last_values[ema.name], values]).groupby(group_ids)
            smoothed = grouped.ewm(span=ema.span, adjust=False).mean().to_numpy()
            last_values[ema.name] = smoothed[-1]
            batch = batch.append_column(
                ema.name, pa.array(smoothed[1:], from_pandas=True)
            )
        yield batch.drop_columns(_FIRST)


def _to_float_array(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)

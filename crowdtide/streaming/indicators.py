"""Incrementally update indicators as hourly bars arrive.

A late or revised bar can change every later value, so bounded streaming state cannot give exact results. Each
micro-batch is therefore upserted into a stored table of bars, and the affected symbols are recomputed from that table.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crowdtide import schemas
from crowdtide.operators import indicators
from crowdtide.operators.series import HOURLY, SUM, Series
from crowdtide.sources.bars import upsert_bars, hourly_bars_table
from crowdtide.sources.store import StoredTable
from crowdtide.streaming.runner import LiveTable, start

_AVERAGES = [*indicators.hull_averages(), indicators.atr_average()]

# Maximum number of symbols to push down to the scan as an IN filter. Above this, a later join drops the other symbols.
_MAX_FILTER_SYMBOLS = 100

# Each entry in ``marks`` is a checkpoint: a symbol's indicator state at its last bar of a month, enough to resume from.
_CHECKPOINT_SCHEMA = schemas.build_schema(
    {
        "month": schemas.STRING,
        "ts": schemas.TIMESTAMP,
        "bars": schemas.LONG,
        **dict.fromkeys(
            ["close_price", "gradient", *(average.name for average in _AVERAGES)],
            schemas.DOUBLE,
        ),
    }
)
_INDICATOR_ROW_SCHEMA = schemas.build_schema(
    {"symbol": schemas.STRING, "marks": ArrayType(_CHECKPOINT_SCHEMA)}
)


def stream_bar_indicators(
    fetches: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each symbol's latest Hull average, gradient and ATR in a table under ``folder``."""
    bars = hourly_bars_table(fetches.sparkSession, folder)
    table = StoredTable(
        fetches.sparkSession, f"{folder}/indicators", _INDICATOR_ROW_SCHEMA, ("symbol",)
    )

    def read_latest() -> DataFrame:
        latest = (
            table.read()
            .filter(F.size("marks") > 0)
            .select("symbol", F.element_at("marks", -1).alias("mark"))
        )
        flattened = latest.select(
            "symbol",
            "mark.ts",
            "mark.bars",
            "mark.hull_sma",
            "mark.gradient",
            "mark.atr",
        )
        return flattened.withColumnRenamed("ts", "last_ts")

    query = start(
        fetches,
        lambda batch, _: _update_indicators(bars, table, batch),
        f"{table.path}/checkpoint",
        every,
    )
    return LiveTable(query, read_latest)


def _update_indicators(bars: StoredTable, table: StoredTable, batch: DataFrame) -> None:
    """Recompute each symbol from its earliest month in the batch, without reprocessing earlier history."""
    days = upsert_bars(bars, batch)
    if not days:
        return
    month = bars.period_of("month")
    restarts = batch.groupBy("symbol").agg(F.min(month).alias("restart"))
    valid_checkpoints = F.filter(
        F.coalesce("marks", F.array()),
        lambda checkpoint: checkpoint.month < F.col("restart"),
    )
    retained_state = restarts.join(table.read(), "symbol", "left").select(
        "symbol", "restart", valid_checkpoints.alias("intact")
    )

    recent_bars = _bars_since(bars, restarts, days)
    series = HOURLY.sized_for(recent_bars)
    priced_bars = indicators.filter_priced_bars(
        recent_bars.select(*series.row_key, *indicators.RANGE_PRICES)
    )
    resume_points = retained_state.select(
        "symbol", "restart", F.try_element_at("intact", F.lit(-1)).alias("at")
    )
    affected_bars = (
        series.with_attributes(priced_bars, resume_points)
        .filter(month >= F.col("restart"))
        .drop("restart")
    )
    new_state = _collect_monthly_checkpoints(
        _resume_indicators(affected_bars, series), month
    )
    checkpoints = F.concat("intact", F.coalesce("fresh", F.array()))
    table.upsert(
        retained_state.join(new_state, "symbol", "left").withColumn(
            "marks", checkpoints
        )
    )


def _bars_since(bars: StoredTable, restarts: DataFrame, days: list[str]) -> DataFrame:
    """Read all bars from the batch's latest month onward, plus older bars for symbols that restart earlier."""
    first_month, last_month = (day.rpartition("-")[0] for day in (days[0], days[-1]))
    latest_bars = bars.read(day for day in bars.folders() if day >= last_month)
    if first_month == last_month:
        return latest_bars
    older_bars = bars.read(
        day for day in bars.folders() if first_month <= day < last_month
    )
    late_symbols = [
        row.symbol
        for row in restarts.filter(F.col("restart") < last_month).take(
            _MAX_FILTER_SYMBOLS + 1
        )
    ]
    return latest_bars.union(
        older_bars.filter(F.col("symbol").isin(late_symbols))
        if len(late_symbols) <= _MAX_FILTER_SYMBOLS
        else older_bars
    )


def _resume_indicators(bars: DataFrame, series: Series) -> DataFrame:
    """Compute indicators starting from the checkpoint in ``at``, which is null if a series has no earlier bar."""

    def previous_value(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.lag(name).over(window), f"at_{name}")

    rows = bars.withColumns(
        {f"at_{name}": F.col("at")[name] for name in _CHECKPOINT_SCHEMA.names[2:]}
    ).drop("at")
    rows = series.with_nearby(
        rows,
        lambda w: {
            "true_range": indicators.true_range(previous_value("close_price", w))
        },
        before=1,
    )
    rows = series.with_averages(
        rows, [average._replace(previous=f"at_{average.name}") for average in _AVERAGES]
    )
    rows = series.with_nearby(
        rows,
        lambda w: {"gradient": F.col("hull_sma") - previous_value("hull_sma", w)},
        before=1,
    )
    rows = series.with_running(rows, SUM, {"bars": F.lit(1)})
    return rows.withColumn("bars", F.col("bars") + F.coalesce("at_bars", F.lit(0)))


def _collect_monthly_checkpoints(rows: DataFrame, month: Column) -> DataFrame:
    """Collect each symbol's month-end checkpoints into the array column ``fresh``, sorted by month."""
    month_end_values = [
        F.max_by(name, "ts").alias(name) for name in _CHECKPOINT_SCHEMA.names[1:]
    ]
    monthly = rows.groupBy("symbol", month.alias("month")).agg(*month_end_values)
    return monthly.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*_CHECKPOINT_SCHEMA.names))).alias("fresh")
    )

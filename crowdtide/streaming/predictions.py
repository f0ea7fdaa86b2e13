"""Incrementally update trend predictions as daily bars arrive.

Spark's keyed state holds each symbol's latest bars, which is normally all a micro-batch needs. However, revisions can
invalidate so many of them that the lookback window extends beyond the state. Every fetch is therefore also appended to
a log, so predictions stay exact. Log and predictions are bucketed by symbol, and a batch only touches affected buckets.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crowdtide import runtime, schemas
from crowdtide.models.bundle import Bundle, latest_prediction
from crowdtide.operators.prices import normalize_bars, price_features
from crowdtide.operators.series import DAILY
from crowdtide.operators.tables import null_non_finite
from crowdtide.sources import sinks
from crowdtide.sources.store import StoredTable
from crowdtide.streaming.runner import LiveTable, start

MAX_STATE_BARS = 40
LOG_BUCKETS = 32

# Dates and timestamps are passed to Python as integers to avoid time zone conversion.
_BAR_FIELDS = {
    "day": schemas.INT,
    **dict.fromkeys(schemas.BAR_VALUES, schemas.DOUBLE),
    "fetched": schemas.LONG,
}
_STATE_SCHEMA = schemas.build_schema(
    {name: ArrayType(data_type) for name, data_type in _BAR_FIELDS.items()}
)
_PREDICTION_SCHEMA = schemas.build_schema(
    {
        "symbol": schemas.STRING,
        "prediction_date": schemas.DATE,
        "pred_class": schemas.INT,
        "probability": schemas.DOUBLE,
        "stored_label": schemas.INT,
        "trend_name": schemas.STRING,
    }
)


def stream_latest_prediction(
    fetches: DataFrame, bundle: Bundle, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each symbol's next-day prediction in a table under ``folder``."""
    table = StoredTable(
        fetches.sparkSession,
        f"{folder}/predictions",
        _PREDICTION_SCHEMA,
        ("symbol",),
        buckets=LOG_BUCKETS,
    )
    bars = _with_state_bars(fetches)
    query = start(
        bars,
        lambda batch, _: _update_predictions(table, bundle, batch),
        f"{table.path}/checkpoint",
        interval,
    )
    return LiveTable(query, lambda: table.read().dropna(subset="pred_class"))


def _with_state_bars(fetches: DataFrame) -> DataFrame:
    """For each symbol in a micro-batch, emit its incoming bars and its latest bars in state, flagged ``remembered``."""
    epoch_cols = {
        "day": F.unix_date("bar_date"),
        "fetched": F.unix_micros("fetched_at"),
    }
    encoded = (
        null_non_finite(fetches, schemas.BAR_VALUES)
        .withColumns(epoch_cols)
        .select("symbol", *_BAR_FIELDS)
    )
    # A streaming aggregation is not allowed here, so repeated fetches of a bar are deduplicated per chunk instead.
    deduplicated = encoded.mapInPandas(
        lambda chunks: map(_get_latest_fetches, chunks), encoded.schema
    )
    output_schema = StructType(
        [*encoded.schema, StructField("remembered", schemas.BOOLEAN)]
    )
    by_symbol = deduplicated.groupBy("symbol")
    bars = by_symbol.applyInPandasWithState(
        _update_bar_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    datetime_cols = {
        "bar_date": F.date_from_unix_date("day"),
        "fetched_at": F.timestamp_micros("fetched"),
    }
    return bars.withColumns(datetime_cols).drop(*epoch_cols)


def _update_bar_state(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_bars = (
        [pd.DataFrame({"symbol": key[0], **dict(zip(_BAR_FIELDS, state.get))})]
        if state.exists
        else []
    )
    for chunk in chunks:
        state_bars = [
            _get_latest_fetches(pd.concat([*state_bars, chunk])).tail(MAX_STATE_BARS)
        ]
        yield chunk.assign(remembered=False)
    state.update(tuple(state_bars[0][name].tolist() for name in _BAR_FIELDS))
    yield state_bars[0].assign(remembered=True)


def _get_latest_fetches(fetches: pd.DataFrame) -> pd.DataFrame:
    return fetches.sort_values(["day", "fetched"]).drop_duplicates(
        ["symbol", "day"], keep="last", ignore_index=True
    )


def _update_predictions(table: StoredTable, bundle: Bundle, batch: DataFrame) -> None:
    log_path = f"{table.path}/fetch_log"
    with runtime.cached(batch):
        # A replayed batch is logged twice, which is harmless: only each bar's latest fetch is ever read.
        incoming = (
            batch.where("NOT remembered")
            .drop("remembered")
            .withColumn("bucket", _symbol_bucket())
        )
        sinks.write_table(incoming, log_path, "parquet", by=["bucket"], append=True)

        state_bars = batch.where("remembered")
        features, symbols = (
            price_features(state_bars),
            state_bars.groupBy("symbol").count(),
        )
        full_window_symbols = (
            features.groupBy("symbol")
            .count()
            .where(F.col("count") >= bundle.layout.steps)
        )
        backfill_symbols = symbols.where(F.col("count") == MAX_STATE_BARS).join(
            full_window_symbols, "symbol", "left_anti"
        )
        if buckets := [
            row[0]
            for row in backfill_symbols.select(_symbol_bucket()).distinct().collect()
        ]:
            reader = table.spark.read.schema(schemas.TABLE_SCHEMAS["daily_bars"])
            logged_bars = reader.parquet(
                *(f"{log_path}/bucket={bucket}" for bucket in buckets)
            ).drop("train_label")
            history = normalize_bars(
                logged_bars.join(backfill_symbols, "symbol", "left_semi"), DAILY
            )
            features = features.join(backfill_symbols, "symbol", "left_anti").union(
                price_features(history)
            )

        # A symbol that no longer has a full window gets a null prediction, which retracts the previous one.
        table.upsert(
            symbols.join(latest_prediction(features, bundle), "symbol", "left")
        )


def _symbol_bucket() -> Column:
    return F.pmod(F.xxhash64("symbol"), LOG_BUCKETS)

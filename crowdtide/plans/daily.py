"""Jobs on daily bars: exports, chart feeds, model features, the daily training set and serving."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import schemas
from crowdtide.errors import EmptyInputError
from crowdtide.functions.trends import CLASS_COUNT, class_to_position, is_valid_label
from crowdtide.models import bundle
from crowdtide.models.windows import TrendModel, predict_windows
from crowdtide.operators import datasets, indicators, prices, resampling, scaling
from crowdtide.operators.datasets import DAILY_LOOKBACK
from crowdtide.operators.recent import get_symbol_date_ranges, recent_features
from crowdtide.operators.series import DAILY, HOURLY
from crowdtide.operators.tables import union_tables
from crowdtide.operators.timeseries import trailing_range
from crowdtide.plans import inputs
from crowdtide.runtime import run_in_parallel, materialize, output_folder
from crowdtide.sources import market, sinks
from crowdtide.sources.tables import load_table

log = logging.getLogger(__name__)


def export_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    period_days: int = 1825,
    interval: str = "1d",
) -> DataFrame:
    """Export each coin's last ``period_days`` of deduplicated daily (1d) or hourly (1h) bars to CSV in ``prices``."""
    folder = output_folder(spark, output_dir, market.PRICE_ROOT)
    table, series = (
        ("daily_bars", DAILY) if inputs.is_daily(interval) else ("hourly_bars", HOURLY)
    )
    raw_bars = trailing_range(
        load_table(spark, data_dir, table), series, period_days, inclusive=False
    )
    recent_bars = materialize(
        prices.normalize_bars(raw_bars, series).select(
            *series.row_key, *schemas.BAR_VALUES
        )
    )
    row_count = recent_bars.count()
    if not row_count:
        raise EmptyInputError(f"There are no {interval} bars in {data_dir} to export.")
    market.write_bars(recent_bars, folder, series.time)
    log.info("Saved %d rows to %s.", row_count, folder)
    return recent_bars


def resample_price_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intervals: Sequence[str] = ("4h", "1wk", "1mo", "3mo"),
) -> DataFrame:
    """Resample hourly bars to multi-hour bars, and daily bars to weekly (1wk), monthly (1mo) or quarterly (3mo).

    Writes one CSV per coin to ``<interval>/prices`` and a ``rows`` report with the row count for each interval.
    """
    folder = output_folder(spark, output_dir, *intervals, "reports")
    sources = {interval: resampling.source_series(interval) for interval in intervals}
    if not sources:
        raise ValueError("Name at least one interval.")

    def resample_interval(interval: str) -> DataFrame:
        raw_bars = load_table(
            spark,
            data_dir,
            "daily_bars" if sources[interval] is DAILY else "hourly_bars",
        )
        return resampling.resample(
            prices.normalize_bars(raw_bars, sources[interval]), interval
        )

    resampled = materialize(union_tables(*map(resample_interval, sources)))
    if resampled.isEmpty():
        raise EmptyInputError(f"There are no bars in {data_dir} to resample.")

    def export_interval(interval: str) -> None:
        market.write_bars(
            resampled.filter(F.col("bar_interval") == interval),
            f"{folder}/{interval}",
            "ts",
        )

    run_in_parallel(
        spark, *(partial(export_interval, interval) for interval in sources)
    )
    sinks.write_reports(folder, {"rows": resampled.groupBy("bar_interval").count()})
    return resampled


def trailing_candles(
    spark: SparkSession, data_dir: str, *, days: int = 180
) -> DataFrame:
    """Return each coin's recent candles and their direction for a price chart."""
    raw_bars = trailing_range(load_table(spark, data_dir, "daily_bars"), DAILY, days)
    return prices.candle_direction(
        prices.normalize_bars(raw_bars, DAILY).select(
            *DAILY.row_key, *schemas.BAR_VALUES
        )
    )


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's current price from its live quote, falling back to its last close."""
    return prices.latest_price(
        inputs.daily_bars(spark, data_dir), load_table(spark, data_dir, "live_quotes")
    )


def label_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    atr_multiple: float = indicators.DEFAULT_REVERSAL.atr_multiple,
    bars_ahead: int = indicators.DEFAULT_REVERSAL.bars_ahead,
) -> DataFrame:
    """Derive indicators and trend labels from daily prices alone, for coins with unlabelled bars.

    Labels are null for the latest ``bars_ahead`` days because their outcome is not yet known.
    """
    bars = inputs.daily_bars(spark, data_dir).drop("train_label")
    labelled = indicators.settled_labels(
        bars, DAILY, indicators.ReversalRule(atr_multiple, bars_ahead)
    )
    return labelled.select(
        *bars.columns,
        "atr",
        "hull_sma",
        "gradient",
        "raw_label",
        "trend_label",
        "train_label",
    )


def daily_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine daily model features (log returns and candle shape), dropping days with missing features."""
    return inputs.daily_features(spark, data_dir).drop("close_price")


def relabelled_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a price-derived trend class to the daily features, keeping the original label.

    The class is null for the latest days, whose outcome is not yet known.
    """
    bars = inputs.daily_bars(spark, data_dir).select(
        *DAILY.row_key, *indicators.RANGE_PRICES
    )
    labels = indicators.settled_labels(bars, DAILY)
    return indicators.align_labels(daily_price_features(spark, data_dir), labels, DAILY)


def minmax_scale_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit each coin's min-max scaler on its labelled days, save it as ``scaler``, and apply it to all its days."""
    folder = output_folder(spark, output_dir, "scaler")
    path = f"{folder}/scaler"
    features = materialize(daily_price_features(spark, data_dir))
    scaler = scaling.MINMAX.fit(
        datasets.get_labelled_daily_features(features), DAILY, schemas.DAILY_FEATURES
    )
    sinks.write_table(scaler, path, "parquet")
    saved_scaler = sinks.read_dataset(spark, path, scaler.schema, "parquet")
    return scaling.MINMAX.apply(features, DAILY, schemas.DAILY_FEATURES, saved_scaler)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each coin's daily features using the mean and standard deviation of its labelled days."""
    features = daily_price_features(spark, data_dir)
    return scaling.standard_scale(
        features, DAILY, schemas.DAILY_FEATURES, is_valid_label(F.col("train_label"))
    )


def build_daily_training_set(
    spark: SparkSession, data_dir: str, *, lookback: int = DAILY_LOOKBACK
) -> DataFrame:
    """Build scaled feature windows from labelled daily bars and split them chronologically."""
    labelled_features = datasets.get_labelled_daily_features(
        daily_price_features(spark, data_dir)
    )
    samples = datasets.build_training_set(
        labelled_features, DAILY, schemas.DAILY_FEATURES, lookback
    )
    return samples.select(
        *DAILY.row_key, "features", "class_idx", "one_hot", "split_name"
    )


def latest_feature_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's latest window of scaled features as input for the next-day prediction."""
    return datasets.latest_window(
        _scaled_daily_features(spark, data_dir),
        DAILY,
        schemas.DAILY_FEATURES,
        DAILY_LOOKBACK,
    )


def predict_daily_windows(
    spark: SparkSession, data_dir: str, *, model: TrendModel | None = None
) -> DataFrame:
    """Score each coin's historical windows with ``model``, which defaults to the saved trend model."""
    scaled = _scaled_daily_features(spark, data_dir)
    windows = datasets.lookback_windows(
        scaled, DAILY, schemas.DAILY_FEATURES, DAILY_LOOKBACK, "double"
    )
    predictions = predict_windows(
        windows, model or inputs.load_trend_model(spark, data_dir)
    )
    probabilities = [
        F.col("probs")[index].alias(f"p{index}") for index in range(CLASS_COUNT)
    ]
    return predictions.select(*DAILY.row_key, *probabilities, "pred_class")


def model_bundle_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the trend model with each coin's scaler and labels as ``bundle``, then reload and describe it."""
    folder = output_folder(spark, output_dir, "bundle")
    path = f"{folder}/bundle"
    inputs.publish_trend_model(spark, data_dir, path)
    return bundle.load_artifacts(spark, path).describe()


def latest_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Predict each coin's next-day trend from its latest bars. Rerun to refresh the predictions.

    Uses the bundle in ``bundle_dir`` if given, otherwise bundles the saved trend model first. Inference reads only
    each coin's recent prices. Coins with no scaler or too few complete days are listed in the
    ``too_little_data`` report of each numbered run.
    """
    raw_bars = load_table(spark, data_dir, "daily_bars")
    date_ranges = materialize(get_symbol_date_ranges(raw_bars))
    if date_ranges.isEmpty():
        raise EmptyInputError(f"There are no daily bars in {data_dir} to predict from.")
    folder = sinks.next_run_folder(spark, output_folder(spark, output_dir))
    artifacts = bundle.load_artifacts(
        spark,
        bundle_dir or inputs.publish_trend_model(spark, data_dir, f"{folder}/bundle"),
    )
    features = recent_features(
        raw_bars,
        date_ranges.join(artifacts.scaler, "symbol", "left_semi"),
        artifacts.layout.steps,
    )
    predictions = materialize(bundle.latest_prediction(features, artifacts))
    sinks.write_reports(
        folder,
        {
            "too_little_data": date_ranges.select("symbol").join(
                predictions, "symbol", "left_anti"
            )
        },
    )
    return predictions


def market_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Return one dashboard row per coin with its current price and, if available, its ``latest_prediction``."""
    predictions = latest_prediction(
        spark, data_dir, output_dir=output_dir, bundle_dir=bundle_dir
    )
    position = class_to_position(F.col("pred_class")).alias("trade_position")
    summary = predictions.select(
        "symbol",
        "prediction_date",
        "trend_name",
        "description",
        "probability",
        position,
    )
    return latest_price(spark, data_dir).join(summary, "symbol", "left")


def _scaled_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = daily_price_features(spark, data_dir)
    return scaling.minmax_scale(
        features, DAILY, schemas.DAILY_FEATURES, is_valid_label(F.col("train_label"))
    )

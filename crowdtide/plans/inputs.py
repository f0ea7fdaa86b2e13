"""Data and model loaders shared by several jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crowdtide import schemas
from crowdtide.errors import ModelError
from crowdtide.models import bundle, text, transformer
from crowdtide.models.weights import load_weights
from crowdtide.models.windows import HOURLY_TREND_MODEL, TREND_MODEL, LinearTrendModel
from crowdtide.operators import datasets, hourly, prices
from crowdtide.operators.series import DAILY, HOURLY, Series
from crowdtide.sources import filesystem
from crowdtide.sources.tables import load_series, load_table

# Config key for the score cache folder shared by all text jobs. If it is unset, each job recomputes its scores.
SCORE_DIR_SETTING = "spark.crowdtide.scoreDir"

DEFAULT_SIGNAL_MODEL = "bart"
INTERVALS = ("1d", "1h")


def is_daily(interval: str) -> bool:
    """Return whether a bar interval is daily rather than hourly. Raise ``ValueError`` for any other interval."""
    if interval not in INTERVALS:
        raise ValueError(
            f"Unknown interval {interval!r}; choose from {', '.join(INTERVALS)}."
        )
    return interval == "1d"


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every daily bar."""
    return prices.normalize_bars(
        load_series(spark, data_dir, "daily_bars"), DAILY
    ).drop("fetched_at")


def hourly_bars(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Series]:
    """Return the latest version of every hourly bar, and a ``Series`` spec suited to the series lengths."""
    raw_bars = load_table(spark, data_dir, "hourly_bars")
    series = HOURLY.sized_for(raw_bars)
    # Each bucket is read by a single task, so skip the bucketed read if a series is long enough to need slicing.
    if series is HOURLY:
        raw_bars = load_series(spark, data_dir, "hourly_bars")
    return prices.normalize_bars(raw_bars, HOURLY).drop("fetched_at"), series


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete daily feature rows, both labelled and unlabelled."""
    return prices.price_features(daily_bars(spark, data_dir))


def hourly_features(
    spark: SparkSession,
    data_dir: str,
    zone: str,
    excluded_dates: Sequence[str],
    labelled: bool = False,
) -> tuple[DataFrame, Series]:
    """Return the complete hourly feature rows, with close and class if ``labelled``, and their ``Series`` spec."""
    bars, series = hourly_bars(spark, data_dir)
    readings = load_series(spark, data_dir, "sentiment_history")
    build_features = partial(
        hourly.hourly_features,
        labelled=labelled,
        zone=zone,
        excluded_dates=excluded_dates,
    )
    return series.apply(build_features, bars, readings), series


def signal_scorer(
    spark: SparkSession, data_dir: str, model: str, supplied: text.Scorer | None = None
) -> text.Scorer:
    """Return the supplied scorer, falling back to the named entailment transformer, then the named linear model."""
    if not supplied and (model_dir := _find_transformer_dir(spark, data_dir, model)):
        supplied = transformer.EntailmentClassifier(model_dir)
    scorer = supplied or text.load_signal_scorer(
        load_table(spark, data_dir, "model_weights"), model
    )
    return _with_stored_scores(spark, scorer, model)


def sentiment_scorer(
    spark: SparkSession,
    data_dir: str,
    supplied: text.Scorer | None = None,
    model: str = text.SENTIMENT_MODEL,
) -> text.Scorer:
    """Return the supplied scorer, falling back to the named sentiment transformer, then the named linear model."""
    if not supplied and (model_dir := _find_transformer_dir(spark, data_dir, model)):
        supplied = transformer.TransformerClassifier(model_dir)
    scorer = supplied or text.load_scorer(
        load_table(spark, data_dir, "model_weights"), model
    )
    return _with_stored_scores(spark, scorer, model)


def load_trend_model(spark: SparkSession, data_dir: str) -> LinearTrendModel:
    """Load the daily trend model from the ``model_weights`` table."""
    weights = load_weights(load_table(spark, data_dir, "model_weights"), TREND_MODEL)
    return LinearTrendModel(bundle.DAILY_LAYOUT, weights)


def load_hourly_model(spark: SparkSession, data_dir: str) -> LinearTrendModel | None:
    """Load the hourly trend model from the ``hourly_model_weights`` table, or return None if the table is missing."""
    path = f"{data_dir}/hourly_model_weights.parquet"
    if not filesystem.exists(spark, path):
        return None
    weights = spark.read.schema(schemas.TABLE_SCHEMAS["model_weights"]).parquet(path)
    return LinearTrendModel(
        bundle.HOURLY_LAYOUT, load_weights(weights, HOURLY_TREND_MODEL)
    )


def publish_trend_model(spark: SparkSession, data_dir: str, bundle_dir: str) -> str:
    """Bundle the saved trend model with scalers fitted on all labelled days, and return the bundle's folder."""
    labelled = datasets.get_labelled_daily_features(daily_features(spark, data_dir))
    model = load_trend_model(spark, data_dir)
    bundle.save_artifacts(bundle.bundle_for(model, model.layout, labelled), bundle_dir)
    return bundle_dir


def require_transformer_dir(spark: SparkSession, model_dir: str) -> str:
    """Resolve a transformer folder to a worker-accessible path. Raise ``ModelError`` if it does not exist."""
    if not filesystem.exists(spark, model_dir):
        raise ModelError(f"There is no transformer at {model_dir}.")
    return transformer.resolve_worker_model_dir(
        spark, filesystem.qualify_path(spark, model_dir)
    )


def _with_stored_scores(
    spark: SparkSession, scorer: text.Scorer, model: str
) -> text.Scorer:
    folder = spark.conf.get(SCORE_DIR_SETTING, None)
    return (
        text.CachedScorer(scorer, model, folder)
        if folder and not isinstance(scorer, text.CachedScorer)
        else scorer
    )


def _find_transformer_dir(spark: SparkSession, data_dir: str, model: str) -> str | None:
    """Return the worker-accessible path of ``models/<model>`` in the data folder, or None if it does not exist."""
    path = f"{data_dir}/models/{model}"
    return (
        require_transformer_dir(spark, path) if filesystem.exists(spark, path) else None
    )

"""Jobs that derive trading signals from posts and evaluate them against price performance.

``model`` names a transformer under ``models`` in the data directory, falling back to a linear model in the weights
table. Pass ``scorer`` to use a custom model instead. ``subreddits`` restricts a run to the given subreddits.

Model failures are always surfaced: per-post results include an ``error`` column, jobs that write output list the
affected posts in the ``failed_posts`` report, and all other jobs fail.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.errors import ModelError
from crowdtide.models.text import SIGNAL_MODELS, Scorer, StrictScorer, may_fail
from crowdtide.models.transformer import EntailmentClassifier
from crowdtide.operators import portfolio, posts, scoring, signals, thresholds
from crowdtide.operators.equity import CAPITAL
from crowdtide.operators.thresholds import CONFIDENCE_THRESHOLD
from crowdtide.plans import ingestion
from crowdtide.plans.inputs import (
    DEFAULT_SIGNAL_MODEL,
    daily_bars,
    require_transformer_dir,
    signal_scorer,
)
from crowdtide.runtime import run_in_parallel, materialize, output_folder, text_work
from crowdtide.sources import filesystem, market, post_signals, sinks
from crowdtide.sources.tables import load_posts

log = logging.getLogger(__name__)

POST_SIGNAL_COLUMNS = (
    "row_id",
    "subreddit",
    "post_date",
    "score",
    "rule_signal",
    "top_label",
    "top_score",
    "signal",
    "confidence",
    "model_used",
)
DAILY_SIGNAL_COLUMNS = ("subreddit", "post_date", *signals.DAY_VALUES, "model_used")

RUN_TOTALS = "reports/run_totals.json"


class _DetectionRun(NamedTuple):
    """The materialized ``records`` of a detection run, with counts of those ``kept`` and those that ``failed``."""

    records: DataFrame
    kept: int
    failed: int


def classify_zero_shot(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score each post against the buy, sell, hold and neutral labels, and rank the labels.

    Unless a linear model is used, the result includes an ``error`` column for posts that failed scoring.
    """
    labels = lexicon.SIGNAL_CANDIDATES
    resolved_scorer = signal_scorer(spark, data_dir, model, scorer)
    scored = scoring.classify_zero_shot(
        load_posts(spark, data_dir), posts.model_text(), resolved_scorer, labels
    )
    score_cols = [
        F.col("scores")[index].alias(f"{label.split()[0]}_score")
        for index, label in enumerate(labels)
    ]
    error_cols = ["error"] if may_fail(resolved_scorer) else []
    return scored.select(
        "row_id", *score_cols, "ranked_labels", "top_label", "top_score", *error_cols
    )


def transformer_zero_shot_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    labels: Sequence[str] = lexicon.SIGNAL_CANDIDATES,
) -> DataFrame:
    """Classify each post against free-text labels using a pretrained entailment transformer, with no fallback.

    The model is loaded from ``model_dir``, which defaults to ``models/bart`` in the data directory.
    """
    model_path = require_transformer_dir(
        spark, model_dir or f"{data_dir}/models/{DEFAULT_SIGNAL_MODEL}"
    )
    scorer = EntailmentClassifier(model_path)
    scored = scoring.classify_zero_shot(
        load_posts(spark, data_dir), posts.model_text(), scorer, labels
    )
    return scored.select(
        "row_id", "scores", "ranked_labels", "top_label", "top_score", "error"
    )


def detect_post_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Assign each trading-related post a BUY, SELL, HOLD or NEUTRAL signal using a text model and keyword rules.

    Writes the signals and their audit records to ``post_signals`` as Parquet, partitioned by model and subreddit.
    """
    folder = output_folder(spark, output_dir, "post_signals")
    scorers = {model: signal_scorer(spark, data_dir, model, scorer)}
    detected = signals.detect_post_signals(load_posts(spark, data_dir), scorers)
    with_audit = materialize(detected.select(*POST_SIGNAL_COLUMNS, "audit"))
    sinks.write_table(
        with_audit, f"{folder}/post_signals", "parquet", by=["model_used", "subreddit"]
    )
    if may_fail(scorers[model]):
        _report_failed_posts(
            with_audit.select("model_used", "row_id", "subreddit", "audit.error"),
            folder,
        )
    return with_audit.drop("audit")


def detect_daily_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    subreddits: Sequence[str] = (),
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Aggregate raw posts into one trading signal per subreddit and day, weighted by votes and confidence.

    Writes two CSV datasets: daily signals to ``predicted_signals``, and the underlying post signals, with their text
    and audit records, to ``post_signals``. The run's post and signal counts go to the ``run_totals.json`` report.
    """
    folder = output_folder(
        spark, output_dir, "post_signals", market.SIGNAL_ROOT, RUN_TOTALS
    )
    scorers = {model: signal_scorer(spark, data_dir, model, scorer)}
    run = _run_detection(
        _load_filtered_posts(spark, data_dir, subreddits), scorers, folder
    )
    return _write_signals(run, folder, may_fail(scorers[model])).select(
        *DAILY_SIGNAL_COLUMNS
    )


def compare_signal_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    subreddits: Sequence[str] = (),
    models: Sequence[str] = SIGNAL_MODELS,
    scorers: Mapping[str, Scorer] | None = None,
) -> DataFrame:
    """Detect daily signals with several models in a single pass over the posts, to compare their predictions.

    Writes the same outputs as ``detect_daily_signals`` for each model. Models that fail to load are skipped and
    listed in the ``failed_models`` report.
    """
    folder = output_folder(
        spark, output_dir, "post_signals", market.SIGNAL_ROOT, "reports"
    )
    loaded_scorers = _load_and_report_models(
        spark, data_dir, scorers or dict.fromkeys(models), folder
    )
    return _write_signals(
        _run_detection(
            _load_filtered_posts(spark, data_dir, subreddits), loaded_scorers, folder
        ),
        folder,
    )


def archive_post_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] = ("bart", "distilbert"),
    scorers: Mapping[str, Scorer] | None = None,
) -> DataFrame:
    """Archive each post's signal, text and audit record, so that predictions can be explained without the model.

    Writes ``post_signals`` as CSV by model and subreddit, reports failed models and posts, and reads the archive back.
    """
    folder = output_folder(spark, output_dir, "post_signals", "reports")
    loaded_scorers = _load_and_report_models(
        spark, data_dir, scorers or dict.fromkeys(models), folder
    )
    _write_archive(
        _run_detection(load_posts(spark, data_dir), loaded_scorers, folder),
        folder,
        report_failures=True,
    )
    return post_signals.read_post_signals(spark, folder)


def signal_detection_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] = ("bart", "distilbert"),
    scorers: Mapping[str, Scorer] | None = None,
) -> DataFrame:
    """Run signal detection and report counts of input posts, retained posts, and posts and days per signal.

    Writes the outputs of ``compare_signal_models`` plus the ``detection`` report, in a single pass over the posts.
    """
    folder = output_folder(
        spark, output_dir, "post_signals", market.SIGNAL_ROOT, "reports"
    )
    loaded_scorers = _load_and_report_models(
        spark, data_dir, scorers or dict.fromkeys(models), folder
    )
    run = _run_detection(
        load_posts(spark, data_dir), loaded_scorers, folder, with_dropped=True
    )
    report = materialize(
        signals.detection_report(run.records, _write_signals(run, folder))
    )
    sinks.write_reports(folder, {"detection": report})
    return report


def signal_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Summarize a detection run per subreddit: input and retained post counts, signal counts and mean confidence."""
    return signals.run_summary(
        load_posts(spark, data_dir), signal_scorer(spark, data_dir, model, scorer)
    )


def evaluate_daily_signals(
    spark: SparkSession, data_dir: str, *, priced_as: Sequence[str] = ()
) -> DataFrame:
    """Join each saved daily signal to its coin's same-day price performance.

    ``priced_as`` maps the name that signals were saved under to a coin, e.g. cryptomarkets-btc=btc.
    """
    signal_cols = "model_name", "signal_date", "daily_signal"
    saved_signals = materialize(
        _load_saved_signals(spark, data_dir, priced_as).select(
            "saved_as", "coin", *signal_cols
        )
    )
    joined = signals.signals_with_prices(
        saved_signals, ingestion.read_performance_files(spark, data_dir)
    )
    return joined.select(
        F.col("saved_as").alias("coin"), *signal_cols, "performance_by_day"
    )


def signal_performance_summary(
    spark: SparkSession, data_dir: str, *, priced_as: Sequence[str] = ()
) -> DataFrame:
    """Aggregate same-day price performance by model and saved signal, across all coins."""
    saved_signals = _load_saved_signals(spark, data_dir, priced_as)
    return signals.performance_by_signal(
        saved_signals, ingestion.read_performance_files(spark, data_dir)
    )


def posts_to_signal_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ("bart", "distilbert"),
) -> DataFrame:
    """Derive each model's daily signals from raw posts and join them to same-day price performance in one query."""
    daily_signals = signals.with_coin(_daily_signals(spark, data_dir, models))
    joined = signals.with_performance(
        daily_signals, ingestion.read_performance_files(spark, data_dir), "post_date"
    )
    return joined.select(
        "model_used",
        "subreddit",
        "coin",
        "post_date",
        "daily_signal",
        "signal_strength",
        "performance_by_day",
    )


def next_day_signal_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ("bart", "distilbert"),
) -> DataFrame:
    """Evaluate the predictive power of daily signals against each coin's next-day return."""
    return signals.next_day_returns(
        _daily_signals(spark, data_dir, models), daily_bars(spark, data_dir)
    )


def backtest_crowd_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] = ("bart", "distilbert"),
    capital: float = CAPITAL,
) -> DataFrame:
    """Backtest trading all coins on signals from raw posts against holding them all, and return the equity curves.

    Signals are traded on the following day. The ``final_equity`` report compares each model with the market.
    """
    folder = output_folder(spark, output_dir, "reports")
    signal_returns = signals.with_next_returns(
        _daily_signals(spark, data_dir, models), daily_bars(spark, data_dir)
    )
    equity_curves = materialize(portfolio.crowd_portfolio(signal_returns, capital))
    sinks.write_reports(
        folder, {"final_equity": portfolio.final_equities(equity_curves)}
    )
    return equity_curves


def signal_model_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "bart",
    second: str = "distilbert",
) -> DataFrame:
    """Cross-tabulate two models' daily signals to assess whether the cheaper one could replace the other."""
    scorers = {
        model: signal_scorer(spark, data_dir, model) for model in (first, second)
    }
    return signals.signal_agreement(
        signals.detect_daily_signals(load_posts(spark, data_dir), scorers),
        first,
        second,
    )


def threshold_post_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = CONFIDENCE_THRESHOLD,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Flag trading-related posts using a confidence threshold, and compute their signal direction and strength."""
    resolved_scorer = signal_scorer(spark, data_dir, model, scorer)
    return thresholds.threshold_signals(
        load_posts(spark, data_dir), resolved_scorer, threshold
    ).select(
        "row_id",
        "is_trading_relevant",
        "top_label",
        "signal_confidence",
        "predicted_signal",
        *thresholds.SCORES,
        "buy_sell_ratio",
        "signal_strength",
        "signal_direction",
        *(["error"] if may_fail(resolved_scorer) else []),
    )


def daily_signal_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = CONFIDENCE_THRESHOLD,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Summarize the scores and signal distribution of trading posts that meet the threshold, per subreddit and day."""
    dated_posts = posts.filter_dated_posts(load_posts(spark, data_dir))
    strict_scorer = StrictScorer(signal_scorer(spark, data_dir, model, scorer))
    return thresholds.daily_signal_summary(
        thresholds.threshold_signals(dated_posts, strict_scorer, threshold)
    )


def threshold_signal_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute moving averages, changes and volatility of each subreddit's daily sentiment from raw posts.

    Writes total, relevant and per-signal post counts to the ``signal_mix`` report.
    """
    folder = output_folder(spark, output_dir, "reports")
    keyed_posts = posts.with_day_key(load_posts(spark, data_dir))
    resolved_scorer = signal_scorer(spark, data_dir, model, scorer)
    cols = (
        "row_id",
        "subreddit",
        "post_date",
        "is_trading_relevant",
        "predicted_signal",
        "error",
    )
    scored = materialize(
        thresholds.threshold_signals(keyed_posts, resolved_scorer, threshold).select(
            *cols, *thresholds.MEASURES
        )
    )
    if may_fail(resolved_scorer):
        _report_failed_posts(scored.select("row_id", "subreddit", "error"), folder)
    sinks.write_reports(folder, {"signal_mix": thresholds.overall_signal_mix(scored)})
    return thresholds.signal_trends(
        thresholds.daily_signal_summary(scored.dropna(subset="post_date"), stored=True)
    )


def approx_daily_score_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SIGNAL_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Estimate daily median buy, sell and hold scores of trading posts that meet the threshold, across subreddits."""
    dated_posts = posts.filter_dated_posts(load_posts(spark, data_dir))
    strict_scorer = StrictScorer(signal_scorer(spark, data_dir, model, scorer))
    return thresholds.approx_score_medians(
        thresholds.threshold_signals(dated_posts, strict_scorer)
    )


def _daily_signals(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    loaded_scorers, _ = _load_models(spark, data_dir, dict.fromkeys(models))
    return signals.detect_daily_signals(load_posts(spark, data_dir), loaded_scorers)


def _load_filtered_posts(
    spark: SparkSession, data_dir: str, subreddits: Sequence[str]
) -> DataFrame:
    raw_posts = load_posts(spark, data_dir)
    return posts.filter_subreddits(raw_posts, subreddits) if subreddits else raw_posts


def _load_models(
    spark: SparkSession, data_dir: str, wanted: Mapping[str, Scorer | None]
) -> tuple[dict[str, Scorer], dict[str, str]]:
    """Load the requested models and return the scorers and load errors, both keyed by model name."""
    loaded_scorers, load_errors = {}, {}
    for model, custom_scorer in wanted.items():
        try:
            scorer = signal_scorer(spark, data_dir, model, custom_scorer)
            if may_fail(scorer):
                scoring.check_scorer(spark, scorer, lexicon.SIGNAL_CANDIDATES)
            loaded_scorers[model] = scorer
        except ModelError as error:
            log.warning("Going on without model %s: %s", model, error)
            load_errors[model] = str(error)
    return loaded_scorers, load_errors


def _load_and_report_models(
    spark: SparkSession, data_dir: str, wanted: Mapping[str, Scorer | None], folder: str
) -> dict[str, Scorer]:
    loaded_scorers, errors = _load_models(spark, data_dir, wanted)
    report = pa.table(
        {
            "model": pa.array(errors, pa.string()),
            "error": pa.array(errors.values(), pa.string()),
        }
    )
    sinks.write_reports(folder, {"failed_models": spark.createDataFrame(report)})
    return loaded_scorers


def _load_saved_signals(
    spark: SparkSession, data_dir: str, priced_as: Sequence[str]
) -> DataFrame:
    """Load saved daily signals, with the original name in ``saved_as`` and the price join key in ``coin``."""
    coin_aliases = dict(pair.split("=", 1) for pair in priced_as)
    alias_exprs = [
        F.when(F.col("coin") == name, coin) for name, coin in coin_aliases.items()
    ]
    saved_signals = ingestion.read_signal_files(spark, data_dir)
    return saved_signals.withColumns(
        {"saved_as": F.col("coin"), "coin": F.coalesce(*alias_exprs, "coin")}
    )


def _run_detection(
    raw_posts: DataFrame,
    scorers: Mapping[str, Scorer],
    folder: str,
    with_dropped: bool = False,
) -> _DetectionRun:
    """Run the filters and models once, and report totals collected by an ``Observation`` to avoid an extra Spark job.

    Returns the archive records flagged as ``kept``. ``with_dropped`` also includes those the trading filter rejected.
    """
    classified = signals.classify_preprocessed_posts(
        posts.preprocess_posts(raw_posts), scorers
    )
    observation = Observation()
    records = post_signals.as_records(classified)
    records = records.observe(
        observation, F.to_json(F.struct(*map(_run_totals, scorers))).alias("totals")
    )
    with text_work(raw_posts.sparkSession):
        materialized = materialize(records if with_dropped else records.filter("kept"))
    log.info("Totals of the run: %s", observation.get["totals"])
    filesystem.create_text(
        raw_posts.sparkSession, f"{folder}/{RUN_TOTALS}", observation.get["totals"]
    )
    totals = json.loads(observation.get["totals"]).values()
    return _DetectionRun(
        materialized,
        *(
            sum(metrics[name] for metrics in totals)
            for name in ("rows_kept", "failed_posts")
        ),
    )


def _run_totals(model: str) -> Column:
    matches_model = F.col("model_used") == model
    totals = {
        "rows_in": F.count_if(matches_model),
        **signals.signal_totals(matches_model & F.col("kept")),
    }
    totals["kept_pct"] = F.try_divide(100.0 * totals["rows_kept"], totals["rows_in"])
    totals["failed_posts"] = F.count_if(
        matches_model & F.col("scoring_error").isNotNull()
    )
    return F.struct(*(column.alias(name) for name, column in totals.items())).alias(
        model
    )


def _write_signals(
    found: _DetectionRun, folder: str, report_failures: bool = True
) -> DataFrame:
    """Write the post signals and daily signals concurrently, and return the daily signals."""

    def write_daily_signals() -> DataFrame:
        daily_signals = materialize(
            signals.daily_weighted_signals(found.records.filter("kept"))
        )
        market.write_signal_tables(daily_signals, folder)
        return daily_signals

    return run_in_parallel(
        found.records.sparkSession,
        write_daily_signals,
        partial(_write_archive, found, folder, report_failures),
    )[0]


def _write_archive(found: _DetectionRun, folder: str, report_failures: bool) -> None:
    trading_posts = found.records.filter("kept")
    post_signals.write_post_signals(trading_posts, folder, found.kept)
    if report_failures:
        errors = trading_posts.select(
            "model_used", "row_id", "subreddit", F.col("scoring_error").alias("error")
        )
        _report_failed_posts(errors.filter(F.lit(found.failed > 0)), folder)


def _report_failed_posts(scored: DataFrame, folder: str) -> None:
    sinks.write_reports(
        folder, {"failed_posts": scored.filter(F.col("error").isNotNull())}
    )

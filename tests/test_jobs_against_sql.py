"""Check every job that has a SQL equivalent against its reference query on sample data, edge cases and hot keys."""

import os

import pytest

from crowdtide.plans import (
    daily,
    daily_sql,
    forecasts,
    forecasts_sql,
    hourly,
    hourly_sql,
    ingestion,
    ingestion_sql,
    posts,
    posts_sql,
    scores,
    scores_sql,
    sentiment,
    sentiment_sql,
    signals,
    signals_sql,
    streams,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.flatten_threads: ingestion_sql.FLATTENED_THREADS,
    ingestion.newest_submissions: ingestion_sql.NEWEST_SUBMISSIONS,
    ingestion.collect_snapshots: ingestion_sql.COLLECTED_SNAPSHOTS,
    ingestion.audit_snapshot_files: ingestion_sql.SNAPSHOT_AUDIT,
    ingestion.ingest_snapshot_files: ingestion_sql.INGESTED_POSTS,
    ingestion.read_price_files: ingestion_sql.PRICE_FILE_BARS,
    ingestion.read_signal_files: ingestion_sql.SAVED_SIGNALS,
    ingestion.read_performance_files: ingestion_sql.DAILY_PERFORMANCE,
    ingestion.import_raw_files: ingestion_sql.IMPORTED_ROW_COUNTS,
    ingestion.store_series_by_symbol: ingestion_sql.SERIES_ROW_COUNTS,
    ingestion.compact_series_tables: ingestion_sql.COMPACTED_ROW_COUNTS,
    posts.compose_post_text: posts_sql.COMPOSED_TEXT,
    posts.relevance_basic: posts_sql.BASIC_RELEVANCE,
    posts.relevance_advanced: posts_sql.ADVANCED_RELEVANCE,
    posts.relevance_trading: posts_sql.TRADING_POSTS,
    posts.relevance_funnel: posts_sql.RELEVANCE_FUNNEL,
    posts.route_coin_mentions: posts_sql.ROUTED_POSTS,
    posts.keyword_rule_votes: posts_sql.RULE_VOTES,
    posts.preprocess_posts: posts_sql.PREPROCESSED_POSTS,
    posts.clean_corpus: posts_sql.CLEAN_CORPUS,
    posts.content_tokens: posts_sql.CONTENT_TOKENS,
    posts.split_posts_by_subreddit: posts_sql.DATASET_INVENTORY,
    posts.snapshot_times: posts_sql.SNAPSHOT_TIMES,
    posts.list_subreddits: posts_sql.SUBREDDITS,
    posts.post_value_distribution: posts_sql.VALUE_DISTRIBUTION,
    posts.describe_posts: posts_sql.POST_DESCRIPTION,
    signals.classify_zero_shot: signals_sql.ZERO_SHOT_SCORES,
    signals.detect_post_signals: signals_sql.POST_SIGNALS,
    signals.detect_daily_signals: signals_sql.DAILY_SIGNALS,
    signals.compare_signal_models: signals_sql.DAILY_SIGNALS_BY_MODEL,
    signals.signal_run_summary: signals_sql.RUN_SUMMARY,
    signals.evaluate_daily_signals: signals_sql.SIGNALS_WITH_PERFORMANCE,
    signals.signal_performance_summary: signals_sql.PERFORMANCE_BY_SIGNAL,
    signals.posts_to_signal_performance: signals_sql.DETECTED_SIGNALS_WITH_PERFORMANCE,
    signals.next_day_signal_returns: signals_sql.NEXT_DAY_RETURNS,
    signals.backtest_crowd_portfolio: signals_sql.CROWD_PORTFOLIO,
    signals.signal_model_agreement: signals_sql.MODEL_AGREEMENT,
    signals.threshold_post_signals: signals_sql.THRESHOLD_SIGNALS,
    signals.daily_signal_summary: signals_sql.DAILY_SUMMARY,
    signals.threshold_signal_trends: signals_sql.SIGNAL_TRENDS,
    sentiment.mask_sentiment_text: sentiment_sql.MASKED_TEXT,
    sentiment.score_post_sentiment: sentiment_sql.POST_SENTIMENT,
    sentiment.snapshot_sentiment_indices: sentiment_sql.SNAPSHOT_INDICES,
    sentiment.batch_folder_sentiment: sentiment_sql.BATCH_FILE_INDICES,
    sentiment.pending_sentiment_dates: sentiment_sql.PENDING_DATES,
    sentiment.merge_sentiment_results: sentiment_sql.MERGED_HISTORY,
    scores.update_text_scores: scores_sql.STORED_SCORES,
    hourly.missing_sentiment_hours: hourly_sql.MISSING_HOURS,
    hourly.sentiment_coverage: hourly_sql.COVERAGE,
    hourly.sentiment_lead_lag: hourly_sql.LEAD_LAG,
    hourly.hourly_sentiment_grid: hourly_sql.SENTIMENT_GRID,
    hourly.hourly_sentiment_features: hourly_sql.SENTIMENT_FEATURES,
    hourly.hourly_log_returns: hourly_sql.LOG_RETURNS,
    hourly.clip_bars_to_sentiment: hourly_sql.CLIPPED_BARS,
    hourly.join_price_sentiment: hourly_sql.PRICES_WITH_SENTIMENT,
    hourly.posts_to_hourly_features: hourly_sql.FEATURES_FROM_POSTS,
    hourly.close_ema: hourly_sql.CLOSE_EMA,
    hourly.hull_moving_average: hourly_sql.HULL_AVERAGE,
    hourly.average_true_range: hourly_sql.AVERAGE_TRUE_RANGE,
    hourly.trend_labels: hourly_sql.TREND_LABELS,
    hourly.labelled_hourly_features: hourly_sql.LABELLED_FEATURES,
    hourly.build_hourly_training_set: hourly_sql.TRAINING_SET,
    hourly.refresh_hourly_training_set: hourly_sql.TRAINING_SET,
    hourly.upsert_hourly_bars: hourly_sql.CURRENT_BARS,
    daily.export_price_history: daily_sql.PRICE_HISTORY,
    daily.resample_price_bars: daily_sql.RESAMPLED_BARS,
    daily.trailing_candles: daily_sql.TRAILING_CANDLES,
    daily.latest_price: daily_sql.LATEST_PRICE,
    daily.label_daily_bars: daily_sql.LABELLED_BARS,
    daily.daily_price_features: daily_sql.PRICE_FEATURES,
    daily.relabelled_daily_features: daily_sql.RELABELLED_FEATURES,
    daily.minmax_scale_features: daily_sql.MINMAX_FEATURES,
    daily.standard_scale_features: daily_sql.STANDARD_FEATURES,
    daily.build_daily_training_set: daily_sql.TRAINING_SET,
    daily.latest_feature_window: daily_sql.LATEST_WINDOW,
    daily.predict_daily_windows: daily_sql.WINDOW_PREDICTIONS,
    daily.model_bundle_round_trip: daily_sql.BUNDLE_DESCRIPTION,
    daily.latest_prediction: daily_sql.LATEST_PREDICTION,
    daily.market_overview: daily_sql.MARKET_OVERVIEW,
    forecasts.decode_forecasts: forecasts_sql.DECODED_FORECASTS,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRIX,
    forecasts.classification_report: forecasts_sql.CLASSIFICATION_REPORT,
    forecasts.loss_and_accuracy: forecasts_sql.LOSS_AND_ACCURACY,
    forecasts.equity_curves: forecasts_sql.EQUITY_CURVES,
    forecasts.position_balance: forecasts_sql.POSITION_BALANCE,
    forecasts.final_equity: forecasts_sql.FINAL_EQUITY,
    forecasts.strategy_risk_report: forecasts_sql.RISK_REPORT,
    forecasts.compare_equity: forecasts_sql.EQUITY_SIDE_BY_SIDE,
    streams.stream_snapshot_files: sentiment_sql.BATCH_FILE_INDICES,
    streams.snapshot_file_ledger: sentiment_sql.FILE_LEDGER,
    streams.stream_hourly_sentiment: sentiment_sql.HOURLY_INDICES,
    streams.stream_daily_signals: signals_sql.DAILY_SIGNALS,
    streams.stream_bar_indicators: hourly_sql.NEWEST_INDICATORS,
    streams.stream_latest_prediction: daily_sql.LATEST_CALL,
}

# Jobs that switch to a different execution plan for large tables or skewed keys.
SIZE_AWARE_JOBS = [
    ingestion.flatten_threads,
    ingestion.collect_snapshots,
    posts.split_posts_by_subreddit,
    posts.post_value_distribution,
    posts.describe_posts,
    signals.daily_signal_summary,
    sentiment.batch_folder_sentiment,
    sentiment.merge_sentiment_results,
    hourly.sentiment_lead_lag,
    hourly.posts_to_hourly_features,
    hourly.hull_moving_average,
    hourly.build_hourly_training_set,
    daily.export_price_history,
    daily.trailing_candles,
    streams.stream_bar_indicators,
]


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("scale", os.environ.get("TEST_SCALES", "sf0.01").split(","))
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_sql_on_sample_data(spark, data_root, job, scale):
    data_dir = str(data_root / scale)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_sql_on_edge_cases(spark, awkward, job):
    expected = run_sql(awkward, SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_rows(job(spark, awkward), expected)


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS, ids=name_of)
def test_job_matches_sql_on_hot_keys(spark, awkward, every_key_is_hot, job):
    assert_same_rows(job(spark, awkward), run_sql(awkward, SQL_BY_JOB[job]))

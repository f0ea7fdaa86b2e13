"""Tests for job side effects and controls: output files, reports, options, error handling and recovery.

All posts, files and scorers are synthetic.
"""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtide import cli, lexicon, schemas
from crowdtide.errors import AlignmentError, EmptyInputError, ModelError
from crowdtide.operators.scoring import make_scoring_udf
from crowdtide.plans import (
    daily,
    forecasts,
    hourly,
    hourly_sql,
    ingestion,
    posts,
    posts_sql,
    sentiment,
    sentiment_sql,
    signals,
    signals_sql,
)
from crowdtide.plans.inputs import signal_scorer
from crowdtide.sources import folders, readings, sinks, snapshots
from crowdtide.sources.tables import load_table
from tests.awkward_data import HEADER, MARKET_FILES, SNAPSHOT_FILES
from tests.helpers import (
    assert_same_rows,
    make_failing_scorer,
    collect_column,
    day,
    make_df,
    hour,
    post,
    read_csv,
    read_report,
    read_table,
    records,
    run_sql,
    write_files,
    write_table,
)


def unloadable(labels):
    raise OSError("no such model file")


def test_collected_snapshots_accumulate_and_can_be_ingested(spark, awkward, data, out):
    for table_name in ("submissions", "thread_comments"):
        write_table(data, table_name, read_table(awkward, table_name))
    first_run_df = ingestion.collect_snapshots(spark, str(data), output_dir=out)
    write_table(
        data,
        "submissions",
        [(999, "ETH", hour(500), "new", "text", 1, None, hour(500))],
        "later",
    )
    second_run_df = ingestion.collect_snapshots(spark, str(data), output_dir=out)

    expected_df = first_run_df.union(second_run_df.filter("subreddit = 'ETH'")).replace(
        "", None
    )
    stored_df = snapshots.read_posts(
        snapshots.parse_snapshot_records(
            folders.read_folder(spark, f"{out}/reddit_data")
        )
    )
    content_cols = schemas.SNAPSHOT_CSV.names
    assert_same_rows(
        stored_df.select("file_name", *content_cols),
        expected_df.select("file_name", *content_cols),
    )


def test_comment_only_run_writes_revision_and_keeps_original_snapshot(spark, data, out):
    write_table(
        data, "submissions", [(1, "eth", hour(0), "t", "opening", 1, None, hour(1))]
    )
    write_table(data, "thread_comments", [])
    ingestion.collect_snapshots(spark, str(data), output_dir=out)
    write_table(
        data, "thread_comments", [(2, 1, True, False, "comment", 1, hour(2))], "later"
    )
    for _ in range(2):
        ingestion.collect_snapshots(spark, str(data), output_dir=out)
    stored_df = snapshots.read_posts(
        snapshots.parse_snapshot_records(
            folders.read_folder(spark, out, ["reddit_data"])
        )
    )
    revision_path = "reddit_data/revisions/000001/reddit_data"
    assert sorted(
        map(tuple, stored_df.select("subreddit", "source_path", "selftext").collect())
    ) == [
        ("eth", "reddit_data", "opening"),
        ("eth", revision_path, "comment"),
        ("eth", revision_path, "opening"),
    ]


def test_invalid_sentiment_records_are_quarantined(spark, data, out):
    lines = [
        "date,time,file",
        f"{day(0)},100,a.csv",
        f"{day(0)},200,b.csv,more",
        "never,0300,c.csv",
        f"{day(0)},1,",
    ]
    write_table(data, "market_files", [("sentiments/eth_all.csv", "\n".join(lines))])
    ingestion.import_raw_files(
        spark, write_table(data, "snapshot_files", []), output_dir=out
    )
    assert len(read_table(out, "sentiment_history")) == 1
    rejected = {row["record"]: row["problem"] for row in read_csv(f"{out}/quarantine")}
    assert rejected == dict(
        zip(lines[2:], ["bad_record", "invalid_time", "no_file_name"])
    )


def test_ingestion_quarantines_bad_input_writes_reports_and_logs_warning(
    spark, data, out, caplog
):
    files = [
        ("ETH/a.csv", HEADER + "t,b,True,1,\nt,b,True,many,\n"),
        ("ETH/b.csv", None),
        ("ETH/c.txt", "notes"),
    ]
    write_files(
        data / "snapshot_files",
        [*files, ("reddit_data/Sol/a.csv", HEADER + "t,b,False,,\n" * 2)],
    )
    ingested_df = ingestion.ingest_snapshot_files(spark, str(data), output_dir=out)

    assert [record.getMessage() for record in caplog.records] == [
        "The root BTC is missing or holds no files."
    ]
    assert sorted(tuple(row.values()) for row in read_csv(f"{out}/quarantine")) == [
        ("ETH/a.csv", "bad_record", "t,b,True,many,"),
        ("ETH/b.csv", "unreadable", None),
    ]
    assert len(read_csv(f"{out}/posts/subreddit=sol")) == 2
    assert_same_rows(
        sinks.read_dataset(spark, f"{out}/posts", ingested_df.schema).select(
            *ingested_df.columns
        ),
        ingested_df,
    )
    assert read_report(out, "by_subreddit", "subreddit", "count") == {
        "eth": 1,
        "sol": 2,
    }
    assert read_report(out, "by_folder", "source_path", "count") == {
        "ETH": 1,
        "reddit_data/Sol": 2,
    }


def test_imported_tables_are_usable_by_downstream_jobs(spark, awkward, data, out):
    price_lines = "".join(
        f"{day(n)},{10 + n},{11 + n},{9 + n},{10 + n},5\n" for n in range(20)
    )
    sol_file = (
        "prices/sol_prices.csv",
        f"Date,Close,High,Low,Open,Volume\n{day(0)},99,99,99,99,99\n{price_lines}",
    )
    write_files(data / "market_files", [*MARKET_FILES, sol_file])
    write_files(data / "snapshot_files", SNAPSHOT_FILES)
    ingestion.import_raw_files(spark, str(data), output_dir=out)

    imported = read_table(out, "snapshot_posts")
    assert (
        len(set(imported["row_id"]))
        == len(imported)
        == posts.compose_post_text(spark, out).count()
    )
    assert_same_rows(
        imported.drop_columns(["row_id", "landed_at"]),
        ingestion.ingest_snapshot_files(spark, awkward),
    )
    features = records(
        daily.daily_price_features(spark, out).filter("symbol = 'sol'"), "bar_date"
    )
    assert features[0]["log_close"] == pytest.approx(np.log(1.1))
    assert [row["train_label"] for row in features] == [3] * 4 + [None] * 15
    assert (
        collect_column(hourly.hourly_sentiment_grid(spark, out), "b_b1") == [0.2] * 24
    )


def test_daily_signals_can_be_filtered_by_subreddit(spark, awkward):
    signals_df = signals.detect_daily_signals(spark, awkward, subreddits=["BTC"])
    assert set(collect_column(signals_df, "subreddit")) == {"btc"}


def test_split_by_subreddit_preserves_all_posts(spark, awkward, out):
    posts.split_posts_by_subreddit(spark, awkward, output_dir=out)
    combined_df = sinks.read_dataset(
        spark, f"{out}/posts", schemas.TABLE_SCHEMAS["snapshot_posts"]
    )
    assert_same_rows(combined_df.drop("dataset"), read_table(awkward, "snapshot_posts"))


def test_basic_filter_keeps_more_posts_and_reports_row_counts(spark, data, out):
    bodies = ["the market is quiet today", "btc is quiet today too", "no"]
    write_table(data, "snapshot_posts", [post(*entry) for entry in enumerate(bodies)])
    assert collect_column(posts.preprocess_posts(spark, str(data)), "row_id") == [1]
    filtered_df = posts.preprocess_posts(
        spark, str(data), output_dir=out, method="basic"
    )
    assert collect_column(filtered_df, "row_id", "row_id") == [0, 1]
    assert read_report(out, "rows", "name", "row_count") == {"read": 3, "kept": 2}
    with pytest.raises(ValueError, match="strict"):
        posts.preprocess_posts(spark, str(data), method="strict")


def test_lemmatization_uses_cleaned_corpus(spark, data):
    text = (
        "The whales bought 5 coins, @ann, and PRICES rallied https://example.com/charts"
    )
    bodies = [text, text, None, "[deleted] " + text, "too short", "to be or not to be"]
    write_table(data, "snapshot_posts", [post(*entry) for entry in enumerate(bodies)])
    assert {
        row["row_id"]: row["lemmas"]
        for row in records(posts.lemmatize_corpus(spark, str(data)))
    } == {
        0: ["title", "whale", "buy", "coin", "price", "rally"],
        5: ["title"],
    }


def test_custom_lemma_dictionary_is_case_insensitive_and_deduplicated(spark, data, out):
    write_table(
        data, "snapshot_posts", [post(0, "Whales WROTE about movies and coins")]
    )
    entries = [
        ("Movies", "Movie"),
        ("movies", "movy"),
        ("wrote", "write"),
        ("wrote", "write"),
        ("coins", None),
    ]
    make_df(spark, "word string, lemma string", entries).write.parquet(
        f"{out}/dictionary"
    )
    lemmas_df = posts.lemmatize_corpus(spark, str(data), dictionary=f"{out}/dictionary")
    assert collect_column(lemmas_df, "lemmas") == [
        ["title", "whales", "write", "movie", "coins"]
    ]


def test_scoring_failure_falls_back_to_neutral_for_failed_post_only(spark, data, out):
    write_table(
        data,
        "snapshot_posts",
        [post(n, f"buy eth at this price {n}{'!' * (n == 3)}") for n in range(6)],
    )
    signals_df = signals.detect_post_signals(
        spark, str(data), output_dir=out, model="mine", scorer=make_failing_scorer("!")
    )
    assert (
        collect_column(signals_df, "signal", "row_id")
        == ["SELL"] * 3 + ["NEUTRAL"] + ["SELL"] * 2
    )
    assert collect_column(signals_df, "confidence", "row_id")[3] == 0.3

    audits = collect_column(
        spark.read.parquet(f"{out}/post_signals/model_used=mine/subreddit=eth"),
        "audit",
        "row_id",
    )
    assert audits[3]["error"] == "RuntimeError: cannot read !"
    assert audits[0]["top_label"] == lexicon.SIGNAL_CANDIDATES[1]
    assert audits[0]["rule_counts"]["buy_signals"] == 1
    assert sum(audits[0]["all_scores"].values()) == pytest.approx(1)


def test_scoring_udf_deduplicates_texts_limits_batch_size_and_validates_logits(spark):
    def make_batch_size_scorer(labels):
        return lambda texts: [
            [np.nan if text == "bad" else len(texts)] for text in texts.to_pylist()
        ]

    texts_df = make_df(
        spark,
        "text string",
        [(text,) for text in ["a", "a", "b", None, "c", "d", "bad"]],
    ).coalesce(1)
    scoring_udf = make_scoring_udf(
        spark, make_batch_size_scorer, ["size"], batch_size=3
    )
    results = collect_column(
        texts_df.select(scoring_udf(F.col("text")).alias("result")), "result"
    )
    assert [result and result["logits"] for result in results] == [
        [3],
        [3],
        [3],
        None,
        [3],
        [1],
        None,
    ]
    assert "finite logit" in results[-1]["error"]


def test_saved_signals_for_routed_posts_join_to_mapped_coin_prices(spark, data):
    write_table(
        data,
        "snapshot_posts",
        [(1, "CryptoMarkets", *post(1, "buy btc at this low price")[2:])],
    )
    model_kwargs = {"model": "a_b", "scorer": make_failing_scorer("!")}
    signals.detect_daily_signals(
        spark, str(data), output_dir=f"{data}/market_files", **model_kwargs
    )
    write_files(
        data / "market_files",
        [("price_datasets/btc_parsed.csv", f"date,performance\n{day(0)},1.5\n")],
    )
    joined_df = signals.evaluate_daily_signals(
        spark, str(data), priced_as=["cryptomarkets-btc=btc"]
    )
    assert list(map(tuple, joined_df.collect())) == [
        ("cryptomarkets-btc", "a-b", day(0), "SELL", "1.5")
    ]


def test_signal_archive_matches_joined_signal_score_and_keyword_sql(spark, awkward):
    expected_sql = f"""
        SELECT model_used, row_id, s.subreddit, post_date, s.score,
            coalesce(title, '') || ' ' || coalesce(selftext, '') AS full_text, signal, confidence, s.top_label,
            s.top_score, buy_score, sell_score, hold_score, neutral_score, {", ".join(lexicon.KEYWORD_COUNTERS)},
            NULL AS scoring_error
        FROM ({signals_sql.POST_SIGNALS}) s JOIN ({signals_sql.ZERO_SHOT_SCORES}) z USING (row_id)
        JOIN ({posts_sql.RULE_VOTES}) v USING (row_id) JOIN snapshot_posts USING (row_id)"""
    assert_same_rows(
        signals.archive_post_signals(spark, awkward, models=["bart", "deberta"]),
        run_sql(awkward, expected_sql),
    )


def test_detection_report_counts_posts_and_days_and_lists_failures(spark, data, out):
    body = "buy eth at this price"
    rows = [
        post(0, body),
        post(1, body, "undated.csv"),
        post(2, f"{body}!"),
        post(3, "vitalik wrote about eth again"),
    ]
    write_table(data, "snapshot_posts", [*rows, (4, "btc", *rows[3][2:])])
    report_df = signals.signal_detection_report(
        spark, str(data), output_dir=out, scorers={"mine": make_failing_scorer("!")}
    )
    assert [
        tuple(row.values())[1:-1] for row in records(report_df, "subreddit", "signal")
    ][3:] == [
        ("btc", "SELL", 0, None, 0, 1, 0, 0),
        ("eth", "BUY", 0, 0, 0, 4, 3, 1),
        ("eth", "HOLD", 0, 0, 0, 4, 3, 1),
        ("eth", "NEUTRAL", 1, 100 / 3, 0, 4, 3, 1),
        ("eth", "SELL", 2, 200 / 3, 1, 4, 3, 1),
    ]
    assert read_report(out, "failed_posts", "row_id", "error") == {
        2: "RuntimeError: cannot read !"
    }
    totals = json.loads(Path(out, signals.RUN_TOTALS).read_text())["mine"]
    assert totals.pop("avg_confidence") == pytest.approx(
        records(report_df, "subreddit")[-1]["avg_confidence"]
    )
    signal_counts = {
        "buy_posts": 0,
        "sell_posts": 2,
        "hold_posts": 0,
        "neutral_posts": 1,
    }
    assert (
        totals
        == {"rows_in": 5, "rows_kept": 3, "kept_pct": 60, "failed_posts": 1}
        | signal_counts
    )


def test_run_totals_do_not_trigger_extra_spark_job(spark, awkward, out):
    posts_df = load_table(spark, awkward, "snapshot_posts")
    scorers = {"bart": signal_scorer(spark, awkward, "bart")}
    spark.sparkContext.setJobGroup(out, "detection")
    signals._run_detection(posts_df, scorers, out)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(out)) == 1
    totals = json.loads(Path(out, signals.RUN_TOTALS).read_text())
    summary = run_sql(awkward, signals_sql.RUN_SUMMARY)
    for metric in (
        "rows_in",
        "rows_kept",
        "buy_posts",
        "sell_posts",
        "hold_posts",
        "neutral_posts",
    ):
        assert totals["bart"][metric] == sum(summary[metric].to_pylist())


def test_jobs_report_or_raise_model_failures(spark, data):
    write_table(data, "snapshot_posts", [post(0, "buy eth at this price!")])
    job_kwargs = {
        "spark": spark,
        "data_dir": str(data),
        "scorer": make_failing_scorer("!"),
    }
    assert collect_column(signals.threshold_post_signals(**job_kwargs), "error") == [
        "RuntimeError: cannot read !"
    ]
    assert collect_column(
        sentiment.snapshot_sentiment_indices(**job_kwargs), "failed_posts"
    ) == [1]
    for job in (signals.daily_signal_summary, signals.signal_run_summary):
        with pytest.raises(Exception, match="The model failed on a post"):
            job(**job_kwargs).collect()
    with pytest.raises(ModelError, match="typo"):
        signals.signal_model_agreement(spark, str(data), second="typo")


def test_snapshot_that_fails_scoring_is_merged_on_next_run(spark, data, out):
    write_table(data, "snapshot_posts", [post(0, "fine"), post(1, "poison")])
    write_table(data, "sentiment_history", [])
    assert sentiment.merge_sentiment_results(
        spark, str(data), output_dir=out, scorer=make_failing_scorer("poison")
    ).isEmpty()
    assert [row["failed_posts"] for row in read_csv(f"{out}/failed_snapshots")] == [1]
    merged_df = sentiment.merge_sentiment_results(spark, str(data), output_dir=out)
    assert_same_rows(merged_df, run_sql(str(data), sentiment_sql.MERGED_HISTORY))


def test_signal_tables_are_empty_without_relevant_posts(spark, data):
    write_table(data, "snapshot_posts", [post(1, "soup for lunch")])
    assert signals.detect_daily_signals(spark, str(data)).isEmpty()
    assert signals.detect_post_signals(spark, str(data)).isEmpty()


@pytest.mark.parametrize(
    ("model", "message"),
    [("gpt", "Unknown signal model"), ("deberta", "has no weights")],
)
def test_unknown_model_or_missing_weights_raises(spark, awkward, model, message):
    with pytest.raises(ModelError, match=message):
        signals.detect_daily_signals(spark, awkward, model=model)


def test_model_comparison_reports_and_skips_models_that_fail_to_load(
    spark, awkward, out
):
    scorers = {
        "broken": unloadable,
        "deberta": None,
        "bart": None,
        "mine": make_failing_scorer("\0"),
    }
    comparison_df = signals.compare_signal_models(
        spark, awkward, output_dir=out, scorers=scorers
    )
    assert set(collect_column(comparison_df, "model_used")) == {"bart", "mine"}
    failures = read_report(out, "failed_models", "model", "error")
    assert failures == {
        "broken": "OSError: no such model file",
        "deberta": "Model 'deberta' has no weights.",
    }
    empty_df = signals.compare_signal_models(spark, awkward, models=["deberta"])
    assert empty_df.isEmpty() and empty_df.dtypes == comparison_df.dtypes


def test_signal_trend_counts_respect_threshold(spark, awkward, out):
    signals.threshold_signal_trends(spark, awkward, output_dir=out, threshold=0.6)
    counts = Counter(
        collect_column(
            signals.threshold_post_signals(spark, awkward, threshold=0.6),
            "predicted_signal",
        )
    )
    signal_mix = {
        f"{signal}_count": counts[signal] for signal in ("buy", "sell", "hold")
    }
    totals = {"total_posts": counts.total(), "relevant_posts": sum(signal_mix.values())}
    assert read_csv(f"{out}/reports/signal_mix") == [totals | signal_mix]
    assert (
        0
        < sum(signal_mix.values())
        < signals.threshold_post_signals(spark, awkward)
        .filter("is_trading_relevant")
        .count()
    )


def test_batch_folder_sentiment_resumes_after_crash(
    spark, awkward, out, crash_before_commit
):
    with crash_before_commit(after=1):
        sentiment.batch_folder_sentiment(
            spark, awkward, output_dir=out, dates_per_save=1
        )
    committed_partitions = readings.results_table(spark, out).folders()
    assert [key.partition("_")[0] for key in committed_partitions] == [str(day(0))]

    resumed_df = sentiment.batch_folder_sentiment(spark, awkward, output_dir=out)
    assert_same_rows(resumed_df, run_sql(awkward, sentiment_sql.BATCH_FILE_INDICES))
    assert (
        committed_partitions.items()
        <= readings.results_table(spark, out).folders().items()
    )
    merged_times = [
        (row["snap_date"], row["snap_time"]) for row in read_csv(f"{out}/merged/000001")
    ]
    assert merged_times == sorted(
        (row["snap_date"], row["snap_time"]) for row in records(resumed_df)
    )


def test_file_that_fails_scoring_is_quarantined_and_retried_on_next_run(
    spark, data, out
):
    bodies = {"a": "fine", "b": "poison"}
    files = [
        (f"batches/eth/{day(0)}/{name}.csv", f"{HEADER},{body},True,1,\n")
        for name, body in bodies.items()
    ]
    write_table(data, "snapshot_files", files)
    scored_df = sentiment.batch_folder_sentiment(
        spark, str(data), output_dir=out, scorer=make_failing_scorer("poison")
    )
    assert collect_column(scored_df, "file_name") == ["a.csv"]
    assert read_csv(f"{out}/quarantine") == [
        {"file_path": files[1][0], "problem": "scoring_failed", "record": None}
    ]
    retried_df = sentiment.batch_folder_sentiment(spark, str(data), output_dir=out)
    assert_same_rows(retried_df, run_sql(str(data), sentiment_sql.BATCH_FILE_INDICES))


def test_incremental_merge_rewrites_only_partitions_with_new_files(
    spark, awkward, data, out
):
    for table_name in ("snapshot_posts", "sentiment_history"):
        write_table(data, table_name, read_table(awkward, table_name))
    sentiment.merge_sentiment_results(spark, str(data), output_dir=out)
    old_partitions = readings.history_table(spark, out).folders()

    write_table(
        data, "snapshot_posts", [post(-1, "buy", f"late_{day(1)}_2300.csv")], "later"
    )
    merged_df = sentiment.merge_sentiment_results(spark, str(data), output_dir=out)
    assert_same_rows(merged_df, run_sql(str(data), sentiment_sql.MERGED_HISTORY))
    assert [
        date
        for date, _ in readings.history_table(spark, out).folders().items()
        - old_partitions.items()
    ] == [str(day(1))]
    assert len(read_csv(f"{out}/merged/000002")) == merged_df.count()


def test_bar_upsert_recovers_from_crash_and_is_idempotent(
    spark, awkward, out, crash_before_commit
):
    with crash_before_commit(after=1):
        hourly.upsert_hourly_bars(spark, awkward, output_dir=out, deliveries=4)
    for num_batches in (1, 3):
        stored_df = hourly.upsert_hourly_bars(
            spark, awkward, output_dir=out, deliveries=num_batches
        )
        assert_same_rows(stored_df, run_sql(awkward, hourly_sql.CURRENT_BARS))


def test_sentiment_grid_omits_excluded_dates(spark, awkward):
    grid_df = hourly.hourly_sentiment_grid(spark, awkward, excluded_dates=[str(day(1))])
    assert {ts.date() for ts in collect_column(grid_df, "ts")} == {
        day(offset) for offset in (-2, 0, 2, 4, 5, 6)
    }


def test_training_rows_respect_time_zone_and_excluded_dates(spark, awkward):
    excluded = [str(day(offset)) for offset in (-2, 0, 2, 4, 5, 6)]
    timestamps = collect_column(
        hourly.labelled_hourly_features(
            spark, awkward, zone="UTC+08:00", excluded_dates=excluded
        ),
        "ts",
    )
    assert hour(24 - 8) < min(timestamps) < hour(24) and max(timestamps) < hour(48 - 8)


@pytest.mark.parametrize(
    "job",
    [daily.export_price_history, daily.latest_prediction],
    ids=lambda job: job.__name__,
)
def test_empty_bars_table_raises(spark, data, job):
    with pytest.raises(EmptyInputError, match="bars"):
        job(spark, write_table(data, "daily_bars", []))


def test_compare_equity_raises_without_common_dates(spark, awkward):
    with pytest.raises(AlignmentError, match="share no date"):
        forecasts.compare_equity(spark, awkward, strategies=["run_a", "absent"])


def test_cli_runs_job_with_options(spark, awkward, out):
    argv = [
        "close_ema",
        awkward,
        "--spans",
        "3",
        "5",
        "--save",
        out,
        "--format",
        "csv",
        "--order-by=-ema_5",
    ]
    assert cli.main(argv) == 0
    saved_rows = read_csv(out)
    assert list(saved_rows[0]) == ["symbol", "ts", "close_price", "ema_3", "ema_5"]
    assert saved_rows == sorted(saved_rows, key=lambda row: -row["ema_5"])

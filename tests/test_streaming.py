"""Streaming results match batch results regardless of arrival order, micro-batch boundaries, and crashes.

All posts and files are synthetic test data.
"""

import os
import random
from pathlib import Path

import pytest

from crowdtide import runtime
from crowdtide.plans import (
    daily,
    daily_sql,
    hourly_sql,
    inputs,
    sentiment_sql,
    signals_sql,
    streams,
)
from crowdtide.sources.bars import hourly_bars_table
from crowdtide.sources.tables import stream_posts, stream_table
from crowdtide.streaming import indicators
from crowdtide.streaming.indicators import stream_bar_indicators
from crowdtide.streaming.posts import stream_hourly_sentiment
from crowdtide.streaming.predictions import LOG_BUCKETS, stream_latest_prediction
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    hour,
    read_csv,
    read_table,
    run_sql,
    write_files,
    write_table,
)


@pytest.fixture(scope="module")
def bundle_dir(spark, awkward, tmp_path_factory):
    return inputs.publish_trend_model(
        spark, awkward, str(tmp_path_factory.mktemp("served") / "bundle")
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            streams.stream_hourly_sentiment,
            "snapshot_posts",
            sentiment_sql.HOURLY_INDICES,
            id="sentiment",
        ),
        pytest.param(
            streams.stream_daily_signals,
            "snapshot_posts",
            signals_sql.DAILY_SIGNALS,
            id="signals",
        ),
        pytest.param(
            streams.stream_snapshot_files,
            "snapshot_files",
            sentiment_sql.BATCH_FILE_INDICES,
            id="files",
        ),
        pytest.param(
            streams.stream_bar_indicators,
            "hourly_bars",
            hourly_sql.NEWEST_INDICATORS,
            id="indicators",
        ),
        pytest.param(
            streams.stream_latest_prediction,
            "daily_bars",
            daily_sql.LATEST_CALL,
            id="prediction",
        ),
    ],
)
def test_stream_matches_batch_after_out_of_order_arrival_and_crash(
    spark,
    awkward,
    data,
    tmp_path,
    bundle_dir,
    crash_before_commit,
    job,
    table,
    statement,
):
    options = (
        {"bundle_dir": bundle_dir} if job is streams.stream_latest_prediction else {}
    )

    def run_stream():
        return job(
            spark,
            str(data),
            output_dir=str(tmp_path / "out"),
            files_per_batch=1,
            **options,
        )

    rows = read_table(awkward, table)
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    write_table(data, table, rows.take(shuffled_indices[0::3]), "first")
    run_stream()
    write_table(data, table, rows.take(shuffled_indices[1::3]), "second")
    write_table(data, table, rows.take(shuffled_indices[2::3]), "third")
    os.utime(data / f"{table}.parquet" / "third.parquet", (1e9, 1e9))
    with crash_before_commit(after=1):
        run_stream()
    assert_same_rows(run_stream(), run_sql(awkward, statement))
    assert_same_rows(run_stream(), run_sql(awkward, statement))


def test_late_file_for_processed_date_is_scored(spark, awkward, data, tmp_path):
    early_files = awkward_data.SNAPSHOT_FILES[::2]
    late_files = awkward_data.SNAPSHOT_FILES[1::2]
    write_files(data / "snapshot_files", early_files)
    streams.stream_snapshot_files(spark, str(data), output_dir=str(tmp_path / "out"))
    write_files(data / "snapshot_files", late_files)
    for path, _ in late_files:
        os.utime(data / "snapshot_files" / path, (1e9, 1e9))
    actual_df = streams.stream_snapshot_files(
        spark, str(data), output_dir=str(tmp_path / "out")
    )
    assert_same_rows(actual_df, run_sql(awkward, sentiment_sql.BATCH_FILE_INDICES))
    bad_paths = [
        row["file_path"]
        for row in read_csv(tmp_path / "out" / "quarantine")
        if row["problem"] == "bad_header"
    ]
    assert len(bad_paths) == len(set(bad_paths)) == 6


@pytest.mark.parametrize(
    ("job", "count", "time"),
    [
        pytest.param(
            streams.stream_hourly_sentiment, "posts", "hour_ts", id="sentiment"
        ),
        pytest.param(
            streams.stream_daily_signals, "total_posts", "post_date", id="signals"
        ),
    ],
)
def test_arbitrarily_late_posts_are_counted_after_model_failure(
    spark, data, tmp_path, job, count, time
):
    def write_post(row_id: int, offset_days: int) -> None:
        row = (
            row_id,
            "eth",
            "a",
            f"x_{day(offset_days)}_0100.csv",
            None,
            "buy eth at this price",
            True,
            1,
            None,
            hour(0),
        )
        write_table(data, "snapshot_posts", [row], f"part-{row_id}")

    write_post(0, 0)
    write_post(1, 900)
    job(spark, str(data), output_dir=str(tmp_path / "out"))
    write_post(2, 0)
    with pytest.raises(Exception, match="The model failed on a post"):
        job(
            spark,
            str(data),
            output_dir=str(tmp_path / "out"),
            scorer=lambda labels: lambda texts: 1 / 0,
        )
    assert collect_column(
        job(spark, str(data), output_dir=str(tmp_path / "out")), count, time
    ) == [2, 1]


def test_hourly_aggregation_is_stateless_and_batch_replay_is_idempotent(
    spark, data, tmp_path
):
    def write_post(row_id: int, offset_days: int) -> None:
        row = (
            row_id,
            "eth",
            "a",
            f"x_{day(offset_days)}_0100.csv",
            None,
            "buy " * row_id,
            True,
            row_id,
            None,
            hour(0),
        )
        write_table(data, "snapshot_posts", [row], f"part-{row_id}")

    def run_and_verify():
        posts_df = stream_posts(spark, str(data), 1)
        scorer = inputs.sentiment_scorer(spark, str(data))
        stream = stream_hourly_sentiment(posts_df, scorer, str(tmp_path))
        assert_same_rows(
            stream.result(), run_sql(str(data), sentiment_sql.HOURLY_INDICES)
        )
        return stream.query.recentProgress

    write_post(0, 0)
    write_post(1, 40)
    run_and_verify()
    write_post(2, 0)
    assert [progress.stateOperators for progress in run_and_verify()] == [[]]
    # Simulate a crash between the table commit and the checkpoint commit.
    for commit_file in (tmp_path / "hourly_sentiment/checkpoint/commits").glob("*2*"):
        commit_file.unlink()
    assert [
        (progress.batchId, progress.numInputRows) for progress in run_and_verify()
    ] == [(2, 1)]


def test_late_bar_rereads_only_its_symbol_without_leaking_checkpoints(
    spark, data, tmp_path, monkeypatch
):
    def make_bar(symbol: str, offset_days: int, fetch_hour: int = 0) -> tuple:
        return (
            symbol,
            hour(24 * offset_days),
            5.0 + fetch_hour,
            50.0,
            1.0,
            2.0,
            1.0,
            hour(fetch_hour),
        )

    write_table(
        data,
        "hourly_bars",
        [
            make_bar(symbol, offset)
            for symbol in ("eth", "btc")
            for offset in (0, 10, 40)
        ],
    )
    streams.stream_bar_indicators(spark, str(data), output_dir=str(tmp_path))
    reread_symbols = []
    original_bars_since = indicators._bars_since

    def spy(*args):
        bars_df = original_bars_since(*args)
        reread_symbols.extend(collect_column(bars_df, "symbol", "symbol"))
        return bars_df

    monkeypatch.setattr(indicators, "_bars_since", spy)
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    write_table(
        data,
        "hourly_bars",
        [make_bar("eth", 0, fetch_hour=1), make_bar("btc", 41)],
        "later",
    )
    actual_df = streams.stream_bar_indicators(
        spark, str(data), output_dir=str(tmp_path)
    )
    assert_same_rows(actual_df, run_sql(str(data), hourly_sql.NEWEST_INDICATORS))
    assert reread_symbols == ["btc"] * 2 + ["eth"] * 3
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_indicators_resume_from_earlier_months_and_reflect_revisions(
    spark, data, tmp_path
):
    def make_bar(offset_days: int, close: float | None, fetch_hour: int = 0) -> tuple:
        return (
            "eth",
            hour(24 * offset_days),
            close,
            50.0,
            1.0,
            close,
            1.0,
            hour(fetch_hour),
        )

    output_dir = str(tmp_path / "out")
    write_table(
        data, "hourly_bars", [make_bar(-40, 10), make_bar(0, 20), make_bar(1, 70)]
    )
    stream = stream_bar_indicators(
        stream_table(spark, str(data), "hourly_bars"), output_dir, every="0 seconds"
    )
    try:
        for i, bar in enumerate(
            [make_bar(70, 30), make_bar(70, None, fetch_hour=1), make_bar(-41, 5)]
        ):
            stream.query.processAllAvailable()
            partitions_before = hourly_bars_table(spark, output_dir).folders()
            write_table(data, "hourly_bars", [bar], f"later-{i}")
            stream.query.processAllAvailable()
            assert_same_rows(
                stream.read(), run_sql(str(data), hourly_sql.NEWEST_INDICATORS)
            )
            assert (
                len(
                    hourly_bars_table(spark, output_dir).folders().items()
                    - partitions_before.items()
                )
                == 1
            )
    finally:
        stream.query.stop()


def test_prediction_is_retracted_when_revision_invalidates_the_only_window(
    spark, data, tmp_path, bundle_dir
):
    def run_stream():
        return streams.stream_latest_prediction(
            spark, str(data), output_dir=str(tmp_path), bundle_dir=bundle_dir
        )

    write_table(
        data,
        "daily_bars",
        [
            ("eth", day(n), 2.0 + n, 20.0, 1.0, 2.0, 5.0, None, hour(0))
            for n in range(11)
        ],
    )
    assert collect_column(run_stream(), "prediction_date") == [day(11)]
    write_table(
        data,
        "daily_bars",
        [("eth", day(4), 2.0, 20.0, 1.0, 2.0, 0.0, None, hour(1))],
        "revision",
    )
    assert run_stream().isEmpty()


def test_lookback_window_can_extend_beyond_retained_bars(
    spark, data, tmp_path, bundle_dir
):
    def make_bars(days: range, volume: float, fetch_hour: int) -> list[tuple]:
        return [
            ("eth", day(n), 2.0 + n, 200.0, 1.0, 2.0, volume, None, hour(fetch_hour))
            for n in days
        ]

    for i, new_bars in enumerate(
        [make_bars(range(100), 5.0, 0), make_bars(range(30, 96), 0.0, 1)]
    ):
        write_table(data, "daily_bars", new_bars, f"part-{i}")
        actual_df = streams.stream_latest_prediction(
            spark, str(data), output_dir=str(tmp_path), bundle_dir=bundle_dir
        )
        assert collect_column(actual_df, "prediction_date") == [day(100)]
        assert_same_rows(
            actual_df,
            daily.latest_prediction(spark, str(data), bundle_dir=bundle_dir).drop(
                "description"
            ),
        )
        # Corrupt the other symbols' log buckets to verify partition pruning: reading them would fail.
        log_dir = tmp_path / "predictions/fetch_log"
        other_buckets = [
            f"bucket={n}"
            for n in range(LOG_BUCKETS)
            if not (log_dir / f"bucket={n}").exists()
        ]
        write_files(
            log_dir,
            [(f"{bucket}/part-0.parquet", "not Parquet") for bucket in other_buckets],
        )

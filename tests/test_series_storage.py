"""Tests for tables bucketed by symbol and for serving predictions from recent bars. All bars are synthetic."""

import re
from pathlib import Path

import pytest

from crowdtide import runtime
from crowdtide.operators import recent
from crowdtide.plans import daily, daily_sql, hourly, hourly_sql, ingestion, inputs
from crowdtide.sources.buckets import BucketedTable
from tests.helpers import (
    assert_same_rows,
    collect_column,
    configured,
    day,
    hour,
    read_report,
    read_table,
    run_sql,
    write_table,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketing_reduces_training_set_shuffles(spark, tiny, out):
    ingestion.store_series_by_symbol(spark, tiny, output_dir=out, buckets=3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for job, shuffles_before, shuffles_after in (
            (hourly.build_hourly_training_set, 6, 2),
            (daily.build_daily_training_set, 2, 0),
        ):
            assert [
                get_executed_plan(job(spark, data_dir)).count("Exchange")
                for data_dir in (tiny, out)
            ] == [shuffles_before, shuffles_after]


def test_incremental_load_appends_only_new_rows_to_affected_buckets(
    spark, awkward, data, tmp_path
):
    def ingest_and_list_files() -> set[Path]:
        ingestion.store_series_by_symbol(
            spark, str(data), output_dir=output_dir, tables=["hourly_bars"], buckets=8
        )
        return set(Path(output_dir).glob("hourly_bars.parquet/part-*"))

    output_dir = str(tmp_path / "a coin's store")
    write_table(data, "hourly_bars", read_table(awkward, "hourly_bars"))
    files_before = ingest_and_list_files()
    initial_row_count = len(read_table(output_dir, "hourly_bars"))
    fetches = [(5, 9_000), (6, -9_000), (900, 900)]
    write_table(
        data,
        "hourly_bars",
        [
            ("eth", hour(n), 1.0, 2.0, 0.5, 1.0, 3.0, hour(fetch_hour))
            for n, fetch_hour in fetches
        ],
        "new",
    )
    files_after = ingest_and_list_files()
    assert (
        len(files_before) > 1
        and files_before < files_after
        and len(files_after - files_before) == 1
    )
    assert len(read_table(output_dir, "hourly_bars")) == initial_row_count + 2
    assert_same_rows(
        hourly.hourly_log_returns(spark, output_dir),
        run_sql(str(data), hourly_sql.LOG_RETURNS),
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_results(
    spark, data, tmp_path, monkeypatch
):
    def ingest_batch(batch_id: int, output_dir: str) -> None:
        timestamps = [hour(n) for n in range(5 * batch_id, 5 * batch_id + 8)]
        bars = [
            (coin, ts, 1.0 + batch_id, 9.0, 0.5, 1.0, 3.0, hour(99 + batch_id))
            for coin in coins
            for ts in timestamps
        ]
        write_table(data, "hourly_bars", bars, str(batch_id))
        ingestion.store_series_by_symbol(
            spark, str(data), output_dir=output_dir, tables=["hourly_bars"], buckets=2
        )

    def compact(output_dir: str, buckets: int | None = None):
        return ingestion.compact_series_tables(
            spark,
            source_dir,
            output_dir=output_dir,
            tables=["hourly_bars"],
            buckets=buckets,
        )

    def count_part_files(directory: str) -> int:
        return len(list(Path(directory).glob("hourly_bars.parquet/part-*")))

    coins = [f"coin{n}" for n in range(20)]
    source_dir, compacted_dir, rebucketed_dir = (
        str(tmp_path / name) for name in ("grown", "same", "wider")
    )
    ingest_batch(0, source_dir)
    ingest_batch(1, source_dir)
    plans, append = [], BucketedTable.append
    monkeypatch.setattr(
        BucketedTable,
        "append",
        lambda table, df: plans.append(get_executed_plan(df)) or append(table, df),
    )
    assert {
        (row.rows_before, row.rows_after) for row in compact(compacted_dir).collect()
    } == {(16, 13)}
    assert "Exchange" not in plans[0]
    compact(rebucketed_dir, buckets=3)
    assert [
        count_part_files(directory)
        for directory in (source_dir, compacted_dir, rebucketed_dir)
    ] == [4, 2, 3]
    assert_same_rows(
        hourly.hourly_log_returns(spark, compacted_dir),
        run_sql(str(data), hourly_sql.LOG_RETURNS),
    )

    ingest_batch(2, rebucketed_dir)
    assert_same_rows(
        hourly.hourly_log_returns(spark, rebucketed_dir),
        run_sql(str(data), hourly_sql.LOG_RETURNS),
    )
    with pytest.raises(FileExistsError):
        compact(source_dir)


def test_append_to_unbucketed_table_is_rejected(spark, awkward, data):
    write_table(data, "daily_bars", [])
    with pytest.raises(FileExistsError, match="has no buckets"):
        ingestion.store_series_by_symbol(
            spark, awkward, output_dir=str(data), tables=["daily_bars"]
        )


def test_serving_extends_lookback_only_for_symbols_with_too_few_recent_bars(
    spark, data, out, monkeypatch
):
    def make_bars(symbol: str, days: range, volume: float = 5.0) -> list[tuple]:
        return [
            (symbol, day(n), 2.0 + n % 7, 20.0 + n % 3, 1.0, 2.0, volume, 3, hour(0))
            for n in days
        ]

    rows = [
        bar
        for symbol in ("eth", "btc", "sol")
        for bar in make_bars(symbol, range(-600, 0))
    ]
    rows += (
        make_bars("delisted", range(-600, -300))
        + make_bars("young", range(-5, 0))
        + make_bars("btc", range(9_000, 9_001))
    )
    rows += (
        make_bars("halted", range(-600, -500))
        + make_bars("halted", range(-500, -4), 0.0)
        + make_bars("halted", range(-4, 0))
    )
    bundle_dir = inputs.publish_trend_model(
        spark, write_table(data, "daily_bars", rows), f"{out}/bundle"
    )
    plans, materialize = [], runtime.materialize
    monkeypatch.setattr(
        runtime,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        predictions_df = daily.latest_prediction(
            spark, str(data), output_dir=out, bundle_dir=bundle_dir
        )

    assert_same_rows(predictions_df, run_sql(str(data), daily_sql.LATEST_PREDICTION))
    assert collect_column(predictions_df, "symbol", "symbol") == [
        "btc",
        "delisted",
        "eth",
        "halted",
        "sol",
    ]
    assert list(
        read_report(f"{out}/000001", "too_little_data", "symbol", "symbol")
    ) == ["young"]
    first_filters, second_filters, third_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema: .*close_price", "\n".join(plans)
    )
    assert (
        f"GreaterThanOrEqual(bar_date,{day(-1 - recent.RECENT_DAYS)})" in first_filters
    )
    assert (
        "In(symbol, [delisted,halted])" in second_filters
        and "EqualTo(symbol,halted)" in third_filters
    )

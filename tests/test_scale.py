"""Scalability tests for large and skewed data: hot-key operators, approximate aggregates and physical plans."""

import bisect
import os
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pytest import approx

from crowdtide import runtime
from crowdtide.operators import skew
from crowdtide.operators.series import HOURLY, LAST_NON_NULL, PRODUCT, SUM, SlicedSeries
from crowdtide.operators.signals import signals_with_prices
from crowdtide.operators.smoothing import Average
from crowdtide.operators.thresholds import SCORES
from crowdtide.plans import (
    daily,
    forecasts,
    hourly,
    ingestion,
    posts,
    posts_sql,
    sentiment,
    signals,
    signals_sql,
)
from crowdtide.plans.common_sql import FILE_DATE
from crowdtide.plans.inputs import signal_scorer
from crowdtide.sources import tables
from tests.helpers import (
    assert_same_rows,
    collect_column,
    configured,
    day,
    make_df,
    hour,
    read_csv,
    records,
    run_sql,
    write_table,
)

OPERATIONS = {
    "nearby": lambda series, df: series.with_nearby(
        df,
        lambda w: {
            "seen": F.collect_list("x").over(w.rowsBetween(-9, 5)),
            "x": F.lag("x").over(w),
        },
        9,
        5,
    ),
    "sum": lambda series, df: series.with_running(
        df, SUM, {"n": F.lit(1), "rare": F.col("rare")}
    ),
    "product": lambda series, df: series.with_running(
        df, PRODUCT, {"grown": F.col("x")}
    ),
    "last known": lambda series, df: series.with_running(
        df, LAST_NON_NULL, {"last": F.col("rare")}
    ),
    "next known": lambda series, df: series.with_running(
        df, LAST_NON_NULL, {"rare": F.col("rare")}, backward=True
    ),
    "totals": lambda series, df: series.with_totals(
        df, {"n": F.count("*"), "top": F.max("rare")}
    ),
    "averages": lambda series, df: series.with_averages(
        df,
        [
            Average("slow", 200, {"x": 1}, previous="rare"),
            Average("chained", 3, {"slow": 2, "x": -1}),
        ],
    ),
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one long series and several short ones, including one with a null key."""
    rng = random.Random(1)
    rows = [
        (
            symbol,
            hour(step**1.5),
            rng.uniform(-2, 3),
            rng.random() if step % 37 == 0 and symbol else None,
        )
        for symbol, length in {"hot": 150, "short": 4, "single": 1, None: 12}.items()
        for step in range(length)
    ]
    return make_df(
        spark,
        "symbol string, ts timestamp, x double, rare double",
        rng.sample(rows, len(rows)),
    )


@pytest.mark.parametrize("slices", [3, 60])
@pytest.mark.parametrize("operation", OPERATIONS)
def test_sliced_series_match_unsliced_results(lopsided, operation, slices):
    transform = OPERATIONS[operation]
    assert_same_rows(
        transform(HOURLY.sliced(lopsided, slices), lopsided),
        transform(HOURLY, lopsided),
    )


def test_only_long_series_are_sliced(lopsided, every_key_is_hot):
    assert isinstance(HOURLY.sized_for(lopsided), SlicedSeries)
    duplicated_df = lopsided.filter("symbol = 'short'").withColumn(
        "fetch", F.explode(F.sequence(F.lit(1), F.lit(50)))
    )
    assert HOURLY.sized_for(duplicated_df) is HOURLY


def test_slice_boundaries_are_constant_folded_and_balanced(spark):
    df = spark.range(20_000).select(
        F.lit("eth").alias("symbol"), F.timestamp_seconds(F.pow("id", 2)).alias("ts")
    )
    sliced_df = df.withColumn("slice", HOURLY.sliced(df, 10).slice_of)
    assert "from_json" not in sliced_df._jdf.queryExecution().optimizedPlan().toString()
    slice_ids = collect_column(sliced_df, "slice", "ts")
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) == 10 and max(Counter(slice_ids).values()) < 4_000


def test_only_long_series_are_checkpointed(lopsided, every_key_is_hot, monkeypatch):
    def apply_operations(df, series):
        return OPERATIONS["totals"](
            series, OPERATIONS["product"](series, OPERATIONS["averages"](series, df))
        )

    series = HOURLY.sized_for(lopsided)
    checkpointed_symbols = set()
    materialize = runtime.materialize
    monkeypatch.setattr(
        runtime,
        "materialize",
        lambda df: checkpointed_symbols.update(collect_column(df, "symbol"))
        or materialize(df),
    )
    assert_same_rows(
        series.apply(apply_operations, lopsided), apply_operations(lopsided, HOURLY)
    )
    assert checkpointed_symbols == {"hot"}


def test_exponential_averages_keep_state_across_arrow_batches(spark, lopsided):
    expected, ema_by_symbol = [], {}
    for row in records(lopsided.dropna(subset="symbol"), "symbol", "ts"):
        ema_by_symbol[row["symbol"]] = (
            0.8 * ema_by_symbol.get(row["symbol"], row["x"]) + 0.2 * row["x"]
        )
        expected.append(ema_by_symbol[row["symbol"]])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        smoothed_df = HOURLY.with_averages(
            lopsided.dropna(subset="symbol"), [Average("y", 9, {"x": 1})]
        )
        assert collect_column(smoothed_df, "y", "symbol", "ts") == approx(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_hot_key_medians_are_exact(
    spark, every_key_is_hot, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(2)
    groups = {
        "even": [rng.lognormvariate(0, 4) for _ in range(10_000)],
        "odd": [rng.random() for _ in range(201)],
        "two clusters": [0.0] * 500 + [1e9] * 500,
        "mostly null": [None] * 900 + [1.0, 2.0],
        None: [float(n) for n in range(300)],
        "single": [4.0],
    }
    df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    medians_df = skew.aggregate_with_medians(
        df.repartition(7), ["key"], {"n": F.count("*")}, ["x"]
    )
    assert {row["key"]: (row["n"], row["x_median"]) for row in records(medians_df)} == {
        key: (
            len(values),
            approx(statistics.median(x for x in values if x is not None), rel=1e-15),
        )
        for key, values in groups.items()
    }


def test_salted_join_spreads_hot_key_across_partitions(spark, every_key_is_hot):
    fact_df = spark.range(3_000).withColumn("key", F.greatest("id", F.lit(1_000)))
    dim_df = spark.range(3_000).select(F.col("id").alias("key"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        joined_df = skew.salted_join(fact_df, dim_df, "key", "id", fact_df)
        partition_sizes = Counter(
            collect_column(
                joined_df.select(F.spark_partition_id().alias("task")), "task"
            )
        )
    assert partition_sizes.total() == 3_000
    assert max(partition_sizes.values()) < 600


def test_hot_keys_beyond_salting_limit_are_still_joined(
    spark, every_key_is_hot, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 1)
    fact_df = spark.range(400).withColumn("key", F.floor(F.log2(F.col("id") + 1)))
    dim_df = spark.range(1, 20).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert_same_rows(
        skew.salted_join(fact_df, dim_df, "key", "id", fact_df),
        fact_df.join(dim_df, "key"),
    )


def test_signals_with_null_dates_bypass_price_join(spark):
    signal_date = F.when(F.col("id") < 2, F.lit(day(0))).alias("signal_date")
    signals_df = spark.range(4_000, numPartitions=4).select(
        "id", F.lit("eth").alias("coin"), signal_date
    )
    price_changes_df = make_df(
        spark,
        "coin string, perf_date date, change int",
        [("eth", day(0), 5), ("eth", None, 9)],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_rows = records(
            signals_with_prices(signals_df, price_changes_df).withColumn(
                "task", F.spark_partition_id()
            ),
            "id",
        )
    assert [row["change"] for row in joined_rows] == [5] * 2 + [None] * 3_998
    assert max(Counter(row["task"] for row in joined_rows).values()) <= 1_000


def test_job_recovers_from_worker_crashes(spark, awkward, tmp_path):
    base_scorer = signal_scorer(spark, awkward, "bart")

    def load_crashing_scorer(labels):
        score = base_scorer(labels)
        return lambda texts: (
            score(texts) if TaskContext.get().attemptNumber() else os._exit(1)
        )

    signals_df = signals.detect_daily_signals(
        spark, awkward, output_dir=str(tmp_path), scorer=load_crashing_scorer
    )
    assert_same_rows(signals_df, run_sql(awkward, signals_sql.DAILY_SIGNALS))
    assert (
        len(read_csv(tmp_path / "post_signals"))
        == run_sql(awkward, signals_sql.POST_SIGNALS).num_rows
    )


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_approximate_quartile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    unpivot_sql = f"UNPIVOT ({posts_sql.POST_MEASURES}) ON COLUMNS(* EXCLUDE subreddit)"
    reference = run_sql(
        data_dir,
        f"SELECT subreddit, name, list(value ORDER BY value) FROM ({unpivot_sql}) GROUP BY ALL",
    )
    groups = {
        (subreddit, name): values
        for subreddit, name, values in zip(*reference.to_pydict().values())
    }
    actual_rows = records(posts.approx_post_quartiles(spark, data_dir))
    assert len(actual_rows) == len(groups)
    for row in actual_rows:
        values = groups[row["subreddit"], row["measure"]]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_approximate_daily_median_rank_error_is_within_one_percent(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    score_lists_sql = ", ".join(
        f"list({name} ORDER BY {name}) AS {name}" for name in SCORES
    )
    relevant_posts_sql = signals_sql.RELEVANT_DATED_POSTS
    reference = run_sql(
        data_dir,
        f"SELECT post_date, {score_lists_sql} FROM ({relevant_posts_sql}) GROUP BY 1 ORDER BY 1",
    )
    actual_rows = records(
        signals.approx_daily_score_medians(spark, data_dir), "post_date"
    )
    for row, reference_row in zip(actual_rows, reference.to_pylist(), strict=True):
        for name in SCORES:
            values = reference_row[name]
            median = row[f"{name}_median"]
            count_below = bisect.bisect_left(values, median * (1 - 1e-9))
            count_above = len(values) - bisect.bisect_right(values, median * (1 + 1e-9))
            assert row["total_trading_posts"] == len(values)
            assert max(count_below, count_above) <= 0.51 * len(values) + 1


@pytest.fixture
def crowded(tmp_path):
    """Write one day of synthetic posts whose cardinality is too high for a sketch to count exactly."""
    rows = [
        (n, "eth", "a", "2025-01-01", "t", str(n // 2), False, 1, None, hour(0))
        for n in range(60_000)
    ]
    return write_table(tmp_path, "snapshot_posts", rows)


@pytest.mark.parametrize("data", ["small", "awkward", "crowded"])
def test_approximate_distinct_post_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts_sql = f"""
        SELECT lower(subreddit) AS subreddit, {FILE_DATE} AS post_date, count(*) AS snapshot_rows,
            count(DISTINCT (coalesce(title, ''), coalesce(selftext, ''), is_comment)) AS distinct_posts
        FROM snapshot_posts WHERE post_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    assert records(
        posts.approx_distinct_posts(spark, data_dir), "subreddit", "post_date"
    ) == [
        row | {"distinct_posts": approx(row["distinct_posts"], rel=0.05)}
        for row in run_sql(data_dir, exact_counts_sql).to_pylist()
    ]


@pytest.fixture
def plan_of(spark, tiny, capsys):
    """Provide a function that returns a job's physical plan as text."""

    def explain(job) -> str:
        job(spark, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) (?:{node_pattern})", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles", "python_stages"),
    [
        (posts.relevance_trading, 0, 0),
        (posts.relevance_funnel, 1, 0),
        (posts.clean_corpus, 1, 0),
        (signals.classify_zero_shot, 0, 1),
        (signals.approx_daily_score_medians, 1, 1),
        (sentiment.snapshot_sentiment_indices, 1, 1),
        (hourly.average_true_range, 2, 1),
        (hourly.trend_labels, 3, 1),
        (daily.build_daily_training_set, 2, 0),
        (daily.predict_daily_windows, 2, 0),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_large_tables_are_scanned_once_with_expected_shuffle_count(
    plan_of, monkeypatch, job, shuffles, python_stages
):
    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(tables, "SPREAD_BELOW", 0)
    plan = plan_of(job)
    assert count_nodes(plan, "Scan") == 1
    assert count_nodes(plan, "Exchange") == shuffles
    assert count_nodes(plan, "ArrowEvalPython|MapInArrow") == python_stages
    assert "SinglePartition" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        signals.posts_to_signal_performance,
        hourly.build_hourly_training_set,
        forecasts.classification_report,
    ],
    ids=lambda job: job.__name__,
)
def test_all_joins_are_equi_joins(plan_of, job):
    plan = plan_of(job)
    assert count_nodes(plan, "CartesianProduct|BroadcastNestedLoopJoin") == 0
    assert count_nodes(plan, "ArrowEvalPython|MapInArrow") <= 1


def test_scans_are_pruned_and_limits_are_pushed_down(plan_of):
    assert "ReadSchema: struct<source_path:string,file_name:string>" in plan_of(
        posts.snapshot_times
    )
    assert "EqualTo(split_name,validation)" in plan_of(forecasts.equity_curves)
    assert "StringStartsWith(file_path,predicted_signals/)" in plan_of(
        ingestion.read_signal_files
    )
    assert count_nodes(plan_of(ingestion.newest_submissions), "WindowGroupLimit") == 2


def test_keyword_filters_lowercase_text_once(plan_of):
    assert plan_of(posts.relevance_trading).count("lower(") == 1


@pytest.mark.parametrize(
    ("job", "checkpoints", "scans"),
    [
        (signals.threshold_signal_trends, 1, 1),
        (signals.signal_detection_report, 3, 1),
        (hourly.sentiment_coverage, 2, 2),
        (daily.model_bundle_round_trip, 1, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_reused_dataframes_are_computed_and_checkpointed_once(
    spark, tiny, monkeypatch, capsys, job, checkpoints, scans
):
    df_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        df.explain("formatted")
        checkpoint_plans.append(capsys.readouterr().out)
        return original_checkpoint(df)

    monkeypatch.setattr(runtime, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    job(spark, tiny).explain("formatted")
    assert tiny not in capsys.readouterr().out
    assert (
        len(checkpoint_plans),
        count_nodes("".join(checkpoint_plans), "Scan parquet"),
    ) == (checkpoints, scans)

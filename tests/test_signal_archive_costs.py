"""Tests for the execution cost of signal detection and archiving. All posts are synthetic."""

import random
from pathlib import Path

import pytest

from crowdtide.plans import signals
from crowdtide.sources import sinks, tables
from tests.helpers import make_failing_scorer, configured, post, read_csv, write_table

BODIES = [
    f'I will "buy" more eth at this price,\n{random.Random(n).randbytes(2_000).hex()} '
    for n in range(100)
]
SCORERS = dict.fromkeys(["first", "second", "third"], make_failing_scorer("\0"))


@pytest.fixture
def data_dir(data, monkeypatch) -> str:
    monkeypatch.setattr(tables, "SPREAD_BELOW", 0)
    return write_table(
        data,
        "snapshot_posts",
        [post(row_id, body) for row_id, body in enumerate(BODIES)],
    )


def test_signal_detection_limits_codegen_method_size_and_restores_config(
    spark, data_dir, monkeypatch
):
    df_class = type(spark.range(0))
    observed_configs = []
    original_checkpoint = df_class.checkpoint
    config_keys = (
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.files.maxPartitionBytes",
    )

    def checkpoint_spy(df):
        observed_configs.append([spark.conf.get(key, None) for key in config_keys])
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with configured(spark, {config_keys[1]: "1m"}):
        signals.signal_detection_report(spark, data_dir, scorers=SCORERS)
    assert observed_configs == [["8000", "1m"], [None, "1m"], [None, "1m"]]


@pytest.mark.parametrize(
    ("word", "failures"), [("\0", 0), (BODIES[7], 1)], ids=["sound", "failing"]
)
def test_failure_report_scans_records_only_when_failures_exist(
    spark, data_dir, out, monkeypatch, word, failures
):
    original_write, plans = sinks.write_table, {}

    def write_spy(df, path, **options):
        plans[Path(path).name] = df._jdf.queryExecution().optimizedPlan().toString()
        original_write(df, path, **options)

    monkeypatch.setattr(sinks, "write_table", write_spy)
    archived_df = signals.archive_post_signals(
        spark, data_dir, output_dir=out, scorers={"mine": make_failing_scorer(word)}
    )
    assert archived_df.count() == len(BODIES)
    assert (
        len(read_csv(f"{out}/reports/failed_posts"))
        == plans["failed_posts"].count("LogicalRDD")
        == failures
    )

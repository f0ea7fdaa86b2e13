"""Tests that a model scores each distinct text only once across partitions, runs and jobs. All posts are synthetic."""

import shutil
from pathlib import Path

import pytest

from crowdtide import lexicon, runtime
from crowdtide.models.text import LinearScorer, CachedScorer
from crowdtide.plans import (
    scores,
    scores_sql,
    sentiment,
    sentiment_sql,
    signals,
    signals_sql,
    streams,
)
from crowdtide.plans.inputs import SCORE_DIR_SETTING
from tests.helpers import (
    assert_same_rows,
    make_failing_scorer,
    collect_column,
    configured,
    post,
    read_csv,
    read_table,
    records,
    run_sql,
    read_scored_texts,
    write_table,
)


def test_texts_are_scored_once_and_failures_are_retried(spark, data, out, tmp_path):
    def update_scores(fail_on: str, log_name: str) -> dict[str, int]:
        scorers = {"mine": make_failing_scorer(fail_on, tmp_path / log_name)}
        scores_df = scores.update_text_scores(
            spark, str(data), output_dir=out, runs=1, scorers=scorers
        )
        return {row["input_text"]: row["input_count"] for row in records(scores_df)}

    def read_run_counts(run_number: int) -> tuple:
        [row] = read_csv(f"{out}/updates/{run_number:06d}/reports/runs")
        return row["reused"], row["scored"], row["failed"]

    bodies = ["buy", "Buy", "buy ", None, "é", "é", "poison"]
    for part in range(3):
        write_table(
            data,
            "snapshot_posts",
            [post(1_000 * part + n, body) for n, body in enumerate(bodies)],
            str(part),
        )
    valid_texts = sorted(f" {body or ''}" for body in bodies[:-1])
    assert update_scores("poison", "first") == dict.fromkeys(valid_texts, 3)
    assert (read_scored_texts(tmp_path / "first"), read_run_counts(1)) == (
        valid_texts,
        (0, 6, 1),
    )
    assert (
        read_csv(f"{out}/updates/000001/reports/failed_texts")[0]["error"]
        == "RuntimeError: cannot read poison"
    )

    write_table(data, "snapshot_posts", [post(-1, "buy"), post(-2, "new")], "later")
    assert update_scores("\0", "second") == dict.fromkeys(
        [*valid_texts, " poison"], 3
    ) | {" buy": 4, " new": 1}
    assert (read_scored_texts(tmp_path / "second"), read_run_counts(2)) == (
        [" new", " poison"],
        (6, 2, 0),
    )

    cached_scorer = CachedScorer(make_failing_scorer(""), "mine", out)
    classified_df = signals.classify_zero_shot(spark, str(data), scorer=cached_scorer)
    assert (
        collect_column(classified_df, "top_label")
        == [lexicon.SIGNAL_CANDIDATES[1]] * 23
    )


def test_score_table_is_independent_of_batch_order_and_overlap(
    spark, awkward, tmp_path, out
):
    posts = read_table(awkward, "snapshot_posts")
    for name, batch in {
        "late": posts[len(posts) // 3 :],
        "early": posts[: len(posts) // 2],
    }.items():
        write_table(
            tmp_path / name, "model_weights", read_table(awkward, "model_weights")
        )
        data_dir = write_table(tmp_path / name, "snapshot_posts", batch)
        scores_df = scores.update_text_scores(
            spark, data_dir, output_dir=out, runs=1, models=["sentiment", "deberta"]
        )
    assert_same_rows(
        scores_df,
        run_sql(
            awkward, f"FROM ({scores_sql.STORED_SCORES}) WHERE model_name = 'sentiment'"
        ),
    )


def test_cache_key_depends_on_model_name_version_and_labels():
    weights = {"a": {"x": 1.0, "y": 2.0}}
    versioned_scorer = make_failing_scorer("!")
    versioned_scorer.version = "2"
    variants = [
        (LinearScorer(weights), "one", "ab"),
        (LinearScorer(weights), "other", "ab"),
        (LinearScorer(weights), "one", "ba"),
        (LinearScorer({"a": {"x": 1.0, "y": 3.0}}), "one", "ab"),
        (make_failing_scorer("!"), "one", "ab"),
        (versioned_scorer, "one", "ab"),
        (LinearScorer({"a": {"y": 2.0, "x": 1.0}}), "one", "ab"),
    ]
    keys = [
        CachedScorer(scorer, model, "anywhere").key(labels)
        for scorer, model, labels in variants
    ]
    assert len(set(keys)) == len(keys) - 1 and keys[0] == keys[-1]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            sentiment.score_post_sentiment, sentiment_sql.POST_SENTIMENT, id="posts"
        ),
        pytest.param(
            sentiment.batch_folder_sentiment,
            sentiment_sql.BATCH_FILE_INDICES,
            id="files",
        ),
        pytest.param(
            signals.detect_daily_signals, signals_sql.DAILY_SIGNALS, id="signals"
        ),
    ],
)
def test_score_cache_preserves_job_results(
    spark, awkward, tmp_path, every_key_is_hot, job, statement
):
    with configured(spark, {SCORE_DIR_SETTING: str(tmp_path)}):
        assert_same_rows(job(spark, awkward), run_sql(awkward, statement))
    assert list(tmp_path.glob("text_scores/*/scores/part-*"))


def test_compaction_preserves_cached_scores_and_usage_counts(
    spark, data, out, tmp_path
):
    def update_scores(output_dir: str, log_name: str, *models: str):
        scorers = dict.fromkeys(models, make_failing_scorer("\0", tmp_path / log_name))
        return scores.update_text_scores(
            spark, str(data), output_dir=output_dir, runs=1, buckets=2, scorers=scorers
        )

    def count_part_files(directory: str) -> int:
        return len(list(Path(directory).glob("text_scores/*/scores/part-*")))

    for run, models in enumerate([("mine", "retired"), ("mine",)]):
        write_table(
            data,
            "snapshot_posts",
            [post(100 * run + n, f"text {20 * run + n}") for n in range(30)],
            str(run),
        )
        rows_before = records(update_scores(out, f"log{run}", *models), "input_text")

    compacted_dir = str(tmp_path / "compacted")
    counts_df = scores.compact_text_scores(
        spark, out, output_dir=compacted_dir, models=["mine"], buckets=3
    )
    assert records(counts_df) == [{"model_name": "mine", "score_count": 50}]
    assert (count_part_files(out), count_part_files(compacted_dir)) == (6, 3)

    write_table(data, "snapshot_posts", [post(-1, "unseen")], "later")
    assert (
        records(update_scores(compacted_dir, "after", "mine"), "input_text")[:-1]
        == rows_before
    )
    assert read_scored_texts(tmp_path / "after") == [" unseen"]
    with pytest.raises(FileExistsError):
        scores.compact_text_scores(spark, out, output_dir=compacted_dir)


@pytest.mark.parametrize(
    "stream", [streams.stream_hourly_sentiment, streams.stream_daily_signals]
)
def test_stream_scores_each_text_once_across_batches_and_removes_temp_dirs(
    spark, data, out, tmp_path, stream
):
    def list_temp_dirs() -> set[Path]:
        shared_dir = Path(runtime.get_shared_folder(spark).removeprefix("file:"))
        return {*shared_dir.glob("table-*"), *shared_dir.glob("scratch-*")}

    for part in range(2):
        bodies = [
            f"I will buy more eth at this price, entry number {part + n}"
            for n in range(3)
        ]
        write_table(
            data,
            "snapshot_posts",
            [post(10 * part + n, body) for n, body in enumerate(bodies)],
            str(part),
        )
    uncached_result = stream(
        spark, str(data), scorer=make_failing_scorer("\0", tmp_path / "direct")
    ).toArrow()
    temp_dirs_before = list_temp_dirs()
    cached_scorer = CachedScorer(
        make_failing_scorer("\0", tmp_path / "stored"), "mine", out
    )
    assert_same_rows(
        stream(spark, str(data), files_per_batch=1, scorer=cached_scorer),
        uncached_result,
    )
    assert read_scored_texts(tmp_path / "stored") == sorted(
        set(read_scored_texts(tmp_path / "direct"))
    )
    assert uncached_result.num_rows and list_temp_dirs() == temp_dirs_before


def test_duplicate_cache_entries_do_not_duplicate_posts(spark, data, out):
    write_table(data, "snapshot_posts", [post(1, "buy"), post(2, "sell")])
    cached_scorer = CachedScorer(make_failing_scorer("\0"), "mine", out)
    expected_rows = records(
        signals.classify_zero_shot(spark, str(data), scorer=cached_scorer), "row_id"
    )
    for part_file in list(Path(out).glob("text_scores/*/scores/part-*")):
        shutil.copy(part_file, part_file.with_name(f"again-{part_file.name}"))
    assert (
        records(
            signals.classify_zero_shot(spark, str(data), scorer=cached_scorer), "row_id"
        )
        == expected_rows
    )

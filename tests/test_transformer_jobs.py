"""The stub ONNX models are exports of the linear models, so both code paths must produce the same scores."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from crowdtide.plans import inputs, sentiment, signals
from crowdtide.sources.tables import load_table
from tests import stand_in_models
from tests.helpers import assert_same_rows, read_table, write_table


def filter_within_context_length(spark, data_dir, scores_df):
    """Exclude long posts, whose scores differ because only the linear models truncate at 512 tokens."""
    token_count = F.regexp_count(
        F.concat_ws(" ", "title", "selftext"), F.lit("[A-Za-z0-9]+")
    )
    return scores_df.join(
        load_table(spark, data_dir, "snapshot_posts").filter(token_count <= 500),
        "row_id",
        "left_semi",
    )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_transformer_sentiment_matches_linear_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model_dir = stand_in_models.export_sentiment_model(spark, data_dir)
    actual_df = sentiment.transformer_sentiment_scores(
        spark, data_dir, model_dir=model_dir
    )
    actual_df = actual_df.filter("error IS NULL").drop("error")
    expected_df = sentiment.score_post_sentiment(spark, data_dir)
    assert actual_df.count() == expected_df.count()
    assert_same_rows(
        filter_within_context_length(spark, data_dir, actual_df),
        filter_within_context_length(spark, data_dir, expected_df),
    )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_transformer_zero_shot_matches_linear_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    model_dir = stand_in_models.export_entailment_model(spark, data_dir)
    actual_df = signals.transformer_zero_shot_scores(
        spark, data_dir, model_dir=model_dir
    )
    actual_df = actual_df.filter("error IS NULL").drop("error")
    linear_df = signals.classify_zero_shot(spark, data_dir)
    expected_df = linear_df.withColumn(
        "scores", F.array(*linear_df.columns[1:5])
    ).select(*actual_df.columns)
    assert actual_df.count() == expected_df.count()
    assert_same_rows(
        filter_within_context_length(spark, data_dir, actual_df),
        filter_within_context_length(spark, data_dir, expected_df),
    )


def test_jobs_resolve_transformers_in_data_dir_by_name(spark, tiny, tmp_path):
    posts = read_table(tiny, "snapshot_posts").filter(
        pc.utf8_length(pc.field("selftext")) < 500
    )
    data_dir = write_table(tmp_path, "snapshot_posts", posts)
    (tmp_path / "models/broken").mkdir(parents=True)
    exporters = {
        "sentiment": stand_in_models.export_sentiment_model,
        "mnli": stand_in_models.export_entailment_model,
    }
    for name, export in exporters.items():
        (tmp_path / "models" / name).symlink_to(
            export(spark, tiny).removeprefix("file:")
        )

    assert sentiment.transformer_sentiment_scores(spark, data_dir).filter(
        "error IS NULL"
    ).count() == len(posts)
    linear_df = sentiment.snapshot_sentiment_indices(
        spark, data_dir, scorer=inputs.sentiment_scorer(spark, tiny)
    )
    actual_df = sentiment.snapshot_sentiment_indices(spark, data_dir)
    assert_same_rows(
        actual_df.filter("failed_posts = 0").drop("failed_posts"), linear_df
    )
    linear_df = signals.compare_signal_models(
        spark, data_dir, scorers={"mnli": inputs.signal_scorer(spark, tiny, "bart")}
    )
    assert not linear_df.isEmpty()
    assert_same_rows(
        signals.compare_signal_models(spark, data_dir, models=["broken", "mnli"]),
        linear_df,
    )

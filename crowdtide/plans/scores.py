"""Jobs that populate and maintain the text score cache used by the sentiment and signal jobs."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.errors import ModelError
from crowdtide.functions.numbers import softmax, softmax_scores
from crowdtide.models.text import SENTIMENT_MODEL, Scorer, CachedScorer
from crowdtide.operators.posts import model_text
from crowdtide.operators.scoring import make_scoring_udf
from crowdtide.operators.sentiment import with_sentiment_texts
from crowdtide.operators.tables import empty_table, split_by_time_range, union_tables
from crowdtide.plans import inputs
from crowdtide.runtime import run_in_parallel, output_folder
from crowdtide.sources import sinks
from crowdtide.sources.scores import ScoreTable, estimate_bucket_count, copy_scores
from crowdtide.sources.tables import load_posts

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "model_name string, input_text string, probs array<double>, input_count long"
)


class _ScoringTask(NamedTuple):
    """A model type's labels, input text columns and expressions that convert cached ``logits`` to probabilities."""

    labels: Sequence[str]
    texts: Sequence[Column]
    probs: Sequence[Column]


def update_text_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] = (SENTIMENT_MODEL, inputs.DEFAULT_SIGNAL_MODEL),
    runs: int = 2,
    buckets: int | None = None,
    scorers: Mapping[str, Scorer] | None = None,
) -> DataFrame:
    """Score each distinct post text once per model, cache the scores, and return them with usage counts.

    Posts are processed oldest first in ``runs`` batches covering equal ``landed_at`` intervals. Each batch is saved
    separately, so an interruption loses at most one. Rerunning with the same ``output_dir`` scores only uncached
    texts, including earlier failures. Each call writes a ``runs`` report (reused, scored and failed counts) and any
    ``failed_texts`` to a numbered directory under ``updates``. Models without weights are skipped. Pass
    ``--score-dir`` to other jobs to use the cache.
    """
    folder = output_folder(spark, output_dir)
    posts_df = load_posts(spark, data_dir)
    batches, buckets = split_by_time_range(
        with_sentiment_texts(posts_df), "landed_at", runs
    ), buckets or estimate_bucket_count(posts_df)
    cached_scorers = _load_stored_scorers(
        spark, data_dir, scorers or dict.fromkeys(models), folder
    )
    run_metrics, failure_dfs = [], []

    def update_model_scores(scorer: CachedScorer) -> DataFrame:
        task = _get_scoring_task(scorer.model)
        model_name_col = F.lit(scorer.model).alias("model_name")
        table = ScoreTable(spark, scorer, task.labels, buckets)
        scoring_udf = make_scoring_udf(spark, scorer, task.labels)
        for run, batch_df in enumerate(batches, start=1):
            result = table.answer(batch_df, task.texts, scoring_udf)
            table.record_uses(batch_df, task.texts)
            counts = {
                "reused": result.reused,
                "scored": result.scored,
                "failed": result.failed,
            }
            run_metrics.append({"model_name": scorer.model, "run": run} | counts)
            log.info(
                "Texts of model %s in run %d of %d: %s.",
                scorer.model,
                run,
                runs,
                counts,
            )
            if result.failed:
                failure_dfs.append(
                    result.failures().select(
                        model_name_col, F.lit(run).alias("run"), "*"
                    )
                )
        scores_df = table.read().join(table.use_counts(), "digest")
        return scores_df.select(
            model_name_col,
            "input_text",
            F.array(*task.probs).alias("probs"),
            "input_count",
        )

    score_dfs = run_in_parallel(
        spark, *(partial(update_model_scores, scorer) for scorer in cached_scorers)
    )
    if run_metrics:
        reports = {
            "runs": spark.createDataFrame(pa.Table.from_pylist(run_metrics)).coalesce(1)
        }
        reports |= {"failed_texts": union_tables(*failure_dfs)} if failure_dfs else {}
        sinks.write_reports(sinks.next_run_folder(spark, f"{folder}/updates"), reports)
    return union_tables(empty_table(spark, _RESULT_SCHEMA), *score_dfs)


def compact_text_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Compact the score cache to one file per bucket and return score counts per model, without running inference.

    Each run appends a small file to every bucket, and later runs must open them all. The compacted copy in
    ``output_dir`` supersedes ``data_dir``, which is not modified. ``models`` restricts the copy to the given models,
    and ``buckets`` rebuckets tables that have grown, to increase scoring parallelism. An empty cache returns no rows.
    """
    compacted_tables = copy_scores(
        spark,
        data_dir,
        output_folder(spark, output_dir, "text_scores"),
        models,
        buckets,
    )
    model_dfs = [
        table.read().select(F.lit(model).alias("model_name"))
        for model, table in compacted_tables
    ]
    combined_df = union_tables(empty_table(spark, "model_name string"), *model_dfs)
    return combined_df.groupBy("model_name").agg(F.count("*").alias("score_count"))


def _load_stored_scorers(
    spark: SparkSession, data_dir: str, wanted: Mapping[str, Scorer | None], folder: str
) -> list[CachedScorer]:
    cached_scorers = []
    for model, custom_scorer in wanted.items():
        resolve_scorer = (
            inputs.sentiment_scorer
            if model == SENTIMENT_MODEL
            else inputs.signal_scorer
        )
        try:
            scorer = resolve_scorer(
                spark, data_dir, model=model, supplied=custom_scorer
            )
            cached_scorers.append(
                CachedScorer(
                    scorer.scorer if isinstance(scorer, CachedScorer) else scorer,
                    model,
                    folder,
                )
            )
        except ModelError as error:
            log.warning("Going on without model %s: %s", model, error)
    return cached_scorers


def _get_scoring_task(model: str) -> _ScoringTask:
    logits = F.col("logits")
    if model == SENTIMENT_MODEL:
        labels = lexicon.SENTIMENT_LABELS
        return _ScoringTask(
            labels,
            [F.col("plain_text"), F.col("prefixed_text")],
            [*softmax_scores(logits, labels).values()],
        )
    return _ScoringTask(
        lexicon.SIGNAL_CANDIDATES,
        [model_text()],
        softmax(logits, len(lexicon.SIGNAL_CANDIDATES)),
    )

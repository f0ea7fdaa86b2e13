"""Apply a text model to a column, either in Arrow batches without a shuffle or through a score cache table."""

import pickle
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.errors import ModelError
from crowdtide.functions.numbers import (
    array_argmax,
    choice_at_index,
    rank_labels,
    softmax,
)
from crowdtide.models.text import BatchFunction, Scorer, CachedScorer, StrictScorer
from crowdtide.operators.tables import compute_once
from crowdtide.sources.scores import ScoreTable

# Limit the serialized size of a scorer, since it is broadcast to every executor.
MAX_SCORER_BYTES = 256 * 1024 * 1024

RESULT_TYPE = "struct<logits: array<double>, error: string>"
_RESULT_ARROW_TYPE = pa.struct(
    [("logits", pa.list_(pa.float64())), ("error", pa.string())]
)


def make_scoring_udf(
    spark: SparkSession,
    scorer: Scorer,
    labels: Sequence[str],
    batch_size: int | None = None,
) -> Callable[[Column], Column]:
    """Build a UDF that maps text to a struct of ``logits`` and ``error``, one of which is null.

    A model that cannot be loaded fails the job. Scoring failures are recorded per text in ``error``, unless the scorer
    is strict. Null text is not scored. ``batch_size`` limits the number of texts per model call.
    """
    pickled = cloudpickle.dumps(scorer)
    if len(pickled) > MAX_SCORER_BYTES:
        raise ModelError(
            f"The scorer holds over {MAX_SCORER_BYTES:,} bytes; let it load its model on the workers."
        )
    # Python workers reuse broadcast values across tasks, so caching the model in one avoids reloading it.
    scorer_broadcast = spark.sparkContext.broadcast({"scorer": pickled})
    strict = isinstance(scorer, StrictScorer)

    @F.arrow_udf(RESULT_TYPE)
    def score_texts(texts: pa.Array) -> pa.Array:
        worker_cache = scorer_broadcast.value
        if "model" not in worker_cache:
            worker_cache["model"] = pickle.loads(worker_cache["scorer"])(labels)
        # Overlapping snapshots produce many duplicates, so score each distinct text in the batch only once.
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary
        step = batch_size or max(len(distinct_texts), 1)
        batches = (
            distinct_texts.slice(start, step)
            for start in range(0, len(distinct_texts), step)
        )
        results = [
            _score_with_bisection(worker_cache["model"], batch, len(labels), strict)
            for batch in batches
        ]
        return pa.concat_arrays(results or [pa.array([], _RESULT_ARROW_TYPE)]).take(
            encoded.indices
        )

    # Prevent the optimizer from inlining the UDF into downstream filters, which would run the model twice.
    return score_texts.asNondeterministic()


def with_scoring_results(
    rows: DataFrame,
    scorer_inputs: Sequence[tuple[Scorer, Mapping[str, Column]]],
    labels: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Add a ``make_scoring_udf`` result column for each scorer's named text columns, all in one Python stage.

    A ``CachedScorer`` instead scores the distinct texts missing from its cache table, then looks up each row's result.
    Streaming DataFrames bypass the cache because it is populated eagerly, so pass their micro-batches instead.
    """
    result_cols = []
    for scorer, text_cols in scorer_inputs:
        scoring_udf = make_scoring_udf(rows.sparkSession, scorer, labels, batch_size)
        base_scorer = scorer.scorer if isinstance(scorer, StrictScorer) else scorer
        if isinstance(base_scorer, CachedScorer) and not rows.isStreaming:
            rows = ScoreTable(rows.sparkSession, base_scorer, labels).look_up(
                rows, text_cols, scoring_udf
            )
        else:
            result_cols += [
                scoring_udf(text).alias(name) for name, text in text_cols.items()
            ]
    return rows.select("*", *result_cols)


def check_scorer(spark: SparkSession, scorer: Scorer, labels: Sequence[str]) -> None:
    """Raise ``ModelError`` if a worker cannot load the model, so that long jobs can fail fast."""
    try:
        spark.range(1, numPartitions=1).select(
            make_scoring_udf(spark, scorer, labels)(F.lit(""))
        ).first()
    except PythonException as error:
        raise ModelError(str(error).strip().splitlines()[-1]) from error


def with_label_scores(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``scores`` (in label order), ``ranked_labels``, ``top_label`` and ``top_score``, derived from ``logits``.

    Labels are ranked by their logits, which stay distinct even when probabilities underflow.
    """
    logits = F.col("logits")
    # Evaluate these in a projection, which is always compiled; a generator in a long stage is interpreted.
    exprs = {
        "_scores": F.array(*softmax(logits, len(labels))),
        "_top_label": choice_at_index(labels, array_argmax(logits)),
    }
    labeled = compute_once(
        scored.withColumns(exprs),
        scores=F.col("_scores"),
        top_label=F.col("_top_label"),
    )
    labeled = labeled.drop(*exprs)
    return labeled.withColumns(
        {
            "ranked_labels": rank_labels(logits, labels),
            "top_score": F.array_max("scores"),
        }
    )


def classify_zero_shot(
    posts: DataFrame,
    text: Column,
    scorer: Scorer,
    labels: Sequence[str] = lexicon.SIGNAL_CANDIDATES,
    batch_size: int | None = None,
) -> DataFrame:
    """Score ``text`` against candidate labels, adding ``error`` and the ``with_label_scores`` columns."""
    scored = with_scoring_results(
        posts, [(scorer, {"_result": text})], labels, batch_size
    )
    return with_label_scores(scored.select(*posts.columns, "_result.*"), labels).drop(
        "logits"
    )


def _score_with_bisection(
    model: BatchFunction, texts: pa.Array, num_labels: int, strict: bool = False
) -> pa.Array:
    """Score a batch. On failure, raise if ``strict``; otherwise bisect recursively to isolate the failing texts."""
    try:
        logits = np.asarray(model(texts), dtype=np.float64)
        if logits.shape != (len(texts), num_labels) or not np.isfinite(logits).all():
            raise ValueError("the model must give one finite logit per text and label")
    except Exception as error:
        if strict:
            raise ModelError(
                f"The model failed on a post: {type(error).__name__}: {error}"
            ) from error
        if len(texts) == 1:
            return pa.array(
                [{"error": f"{type(error).__name__}: {error}"}], _RESULT_ARROW_TYPE
            )
        mid = len(texts) // 2
        return pa.concat_arrays(
            [
                _score_with_bisection(model, texts[:mid], num_labels),
                _score_with_bisection(model, texts[mid:], num_labels),
            ]
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_labels
    columns = [
        pa.ListArray.from_arrays(offsets, logits.ravel()),
        pa.nulls(len(texts), pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT_ARROW_TYPE))

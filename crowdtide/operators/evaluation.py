"""Trend classification metrics. Predictions have a ground-truth ``class_idx``, a ``pred_class`` and ``probs``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtide.functions.trends import CLASS_COUNT, is_valid_label, predicted_class
from crowdtide.operators.series import DAILY

# Probabilities are clipped to this minimum to avoid log(0).
MIN_PROBABILITY = 1e-7

_SCORES = ("precision_score", "recall_score", "f1_score")


def read_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Deduplicate logged forecasts and add ``pred_class``, which is null if the probabilities are invalid."""
    return forecast_log.distinct().withColumn(
        "pred_class", predicted_class(F.col("probs"))
    )


def with_true_class(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Join valid forecasts to their ground-truth ``class_idx``, dropping days without a trend label."""
    label = F.col("train_label")
    ground_truth = bars.filter(is_valid_label(label)).select(
        *DAILY.row_key, (label - 1).alias("class_idx")
    )
    return forecasts.filter(F.col("pred_class").isNotNull()).join(
        ground_truth, DAILY.row_key
    )


def loss_and_accuracy(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of ``samples``, mean cross-entropy ``loss`` and ``accuracy`` per group."""
    true_class = F.col("class_idx")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        F.avg(
            -F.ln(F.greatest(F.get("probs", true_class), F.lit(MIN_PROBABILITY)))
        ).alias("loss"),
        F.avg((F.col("pred_class") == true_class).cast("double")).alias("accuracy"),
    )


def confusion_matrix(
    predictions: DataFrame, keys: Sequence[str] = ("strategy",)
) -> DataFrame:
    """Count the ``samples`` for each (``true_class``, ``pred_class``) pair per group, including zero counts."""
    cell = F.col("_cell")
    indexed = predictions.withColumn(
        "_cell", F.col("class_idx") * CLASS_COUNT + F.col("pred_class")
    )
    counts = F.array(*(F.count_if(cell == index) for index in range(CLASS_COUNT**2)))
    cell_counts = indexed.groupBy(*keys).agg(counts.alias("_counts"))
    return cell_counts.select(
        *keys, F.posexplode("_counts").alias("_cell", "samples")
    ).select(
        *keys,
        F.floor(cell / CLASS_COUNT).cast("int").alias("true_class"),
        (cell % CLASS_COUNT).alias("pred_class"),
        "samples",
    )


def classification_report(
    matrix: DataFrame, keys: Sequence[str] = ("strategy",)
) -> DataFrame:
    """Compute precision, recall and F1 per observed class of a confusion matrix, plus macro and weighted averages."""
    actual, predicted, samples, class_idx = map(
        F.col, ("true_class", "pred_class", "samples", "_class")
    )
    # Each cell contributes to the metrics of both its true class and its predicted class.
    exploded = matrix.filter(samples > 0).withColumn(
        "_class", F.explode(F.array_distinct(F.array(actual, predicted)))
    )
    true_positives, support, predicted_positives = (
        F.sum(F.when(condition, samples).otherwise(0))
        for condition in (
            actual == predicted,
            actual == class_idx,
            predicted == class_idx,
        )
    )
    class_metrics = exploded.groupBy(*keys, class_idx).agg(
        _ratio(true_positives, predicted_positives).alias("precision_score"),
        _ratio(true_positives, support).alias("recall_score"),
        _ratio(2 * true_positives, support + predicted_positives).alias("f1_score"),
        support.alias("support"),
        true_positives.alias("_hits"),
    )
    window = Window.partitionBy(*keys)
    metrics = class_metrics.withColumn(
        "accuracy", F.sum("_hits").over(window) / F.sum("support").over(window)
    )

    # Explode each class into per-class, macro and weighted rows, so a single weighted average computes the report.
    df = metrics.withColumn(
        "report_row",
        F.explode(F.array(class_idx.cast("string"), F.lit("macro"), F.lit("weighted"))),
    )
    weight = F.when(F.col("report_row") == "weighted", F.col("support")).otherwise(1)
    return df.groupBy(*keys, "report_row").agg(
        *(
            (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
            for name in _SCORES
        ),
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

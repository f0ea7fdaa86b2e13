"""Models that predict a trend from a lookback window, and batch inference over a DataFrame of windows."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide.functions.numbers import array_argmax, softmax
from crowdtide.functions.trends import CLASS_COUNT, LABELS
from crowdtide.models.weights import BIAS
from crowdtide.operators.tables import compute_once

TREND_MODEL = "trend"
HOURLY_TREND_MODEL = "hourly_trend"

# Input column for MLlib models, holding the window flattened into a vector.
WINDOW_VECTOR = "window_vector"

# Spark interprets array expressions element by element, so larger windows are faster to score in Arrow batches.
_MAX_EXPRESSION_INPUTS = 128

# Either a picklable function from windows (samples, steps, features) to logits (samples, classes), or a fitted MLlib
# model that reads ``WINDOW_VECTOR`` and writes ``probability``.
TrendModel = Callable[[np.ndarray], np.ndarray] | Transformer


@dataclass(frozen=True)
class WindowLayout:
    """A model's input layout: the ordered feature names and the number of time steps (oldest first)."""

    features: tuple[str, ...]
    steps: int

    @property
    def inputs(self) -> list[str]:
        """The ``<feature>@<step>`` name of each value in a flattened window."""
        return [
            f"{name}@{step}" for step in range(self.steps) for name in self.features
        ]

    def positions(self, features: Sequence[str]) -> list[int]:
        """Return the indices of the given features in a flattened window."""
        return [
            index
            for index, name in enumerate(self.features * self.steps)
            if name in features
        ]


@dataclass(frozen=True)
class LinearTrendModel:
    """A linear trend classifier with weights keyed by stored label and input name. Missing weights default to 0."""

    layout: WindowLayout
    weights: dict[str, dict[str, float]]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        return linear_logits(windows, self._matrix())

    def logits(self, window: Column) -> Column:
        """Compute a flattened window's logits as a native Spark expression, avoiding Python UDF overhead."""

        def build_logit(bias: float, weights: np.ndarray) -> Column:
            # Use a single constant-folded JSON literal to avoid one JVM call per weight.
            weights_col = F.from_json(
                F.lit(json.dumps(weights.tolist())), "array<double>"
            )
            products = F.zip_with(
                window, weights_col, lambda value, weight: value * weight
            )
            return bias + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

        return F.array(
            *(build_logit(float(column[0]), column[1:]) for column in self._matrix().T)
        )

    def _matrix(self) -> np.ndarray:
        names = [BIAS, *self.layout.inputs]
        return np.array(
            [
                [self.weights.get(str(label), {}).get(name, 0.0) for label in LABELS]
                for name in names
            ]
        )


def linear_logits(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute linear logits. ``weights`` has a bias row followed by one row per flattened window value.

    Unlike a BLAS product, ``einsum`` sums every row in the same order, so equal windows get identical logits.
    """
    return weights[0] + np.einsum(
        "ij,jk->ik", windows.reshape(len(windows), -1).astype(np.float64), weights[1:]
    )


def window_vector() -> Column:
    """Flatten the ``features`` column into an MLlib vector."""
    return array_to_vector(F.flatten("features"))


def select_vector_elements(indices: Sequence[int]) -> Column:
    """Select the elements of ``window_vector`` at ``indices`` using a vectorized Arrow UDF."""

    @F.arrow_udf(VectorUDT())
    def slice_vectors(batch: pa.Array) -> pa.Array:
        count = len(batch)
        values = to_list_array(
            to_tensor(batch).reshape(count, -1).take(indices, axis=1)
        )
        fields = [
            np.ones(count, np.int8),
            pa.nulls(count, pa.int32()),
            pa.nulls(count, pa.list_(pa.int32())),
            values,
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    return slice_vectors("features")


def to_tensor(windows: pa.Array) -> np.ndarray:
    """Convert Arrow windows to a NumPy array of shape (samples, steps, features)."""
    steps = windows.flatten()
    values = steps.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(windows), len(steps) // len(windows), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def predict_windows(windows: DataFrame, model: TrendModel) -> DataFrame:
    """Replace ``features`` with class probabilities ``probs`` and their argmax ``pred_class`` (first on ties)."""
    passthrough = [name for name in windows.columns if name != "features"]
    if isinstance(model, Transformer):
        scored = model.transform(windows.withColumn(WINDOW_VECTOR, window_vector()))
        probs = vector_to_array(F.col("probability"))
    elif (
        isinstance(model, LinearTrendModel)
        and len(model.layout.inputs) <= _MAX_EXPRESSION_INPUTS
    ):
        flattened = windows.withColumn("_window", F.flatten("features"))
        scored = compute_once(flattened, _logits=model.logits(F.col("_window")))
        probs = F.array(*softmax(F.col("_logits"), CLASS_COUNT))
    else:

        @F.arrow_udf("array<double>")
        def predict_logits(batch: pa.Array) -> pa.Array:
            return to_list_array(np.asarray(model(to_tensor(batch))))

        scored = windows.withColumn(
            "_logits", predict_logits.asNondeterministic()("features")
        )
        probs = F.array(*softmax(F.col("_logits"), CLASS_COUNT))
    return scored.select(*passthrough, probs.alias("probs")).withColumn(
        "pred_class", array_argmax(F.col("probs"))
    )

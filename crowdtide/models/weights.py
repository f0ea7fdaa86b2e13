"""Linear models stored as rows of ``model_name``, ``class_label``, ``feature`` and ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.errors import ModelError

BIAS = "<bias>"

# Models are copied to every executor, so this size limit is enforced at load time.
MAX_MODEL_WEIGHTS = 2_000_000


def load_weights(weights: DataFrame, name: str) -> dict[str, dict[str, float]]:
    """Collect a model's weights to the driver, keyed by label and then by feature."""
    model_df = weights.filter(F.col("model_name") == name).select(
        "class_label", "feature", "weight"
    )
    table = model_df.limit(MAX_MODEL_WEIGHTS + 1).toArrow()
    if table.num_rows == 0:
        raise ModelError(f"Model {name!r} has no weights.")
    if table.num_rows > MAX_MODEL_WEIGHTS:
        raise ModelError(
            f"Model {name!r} has over {MAX_MODEL_WEIGHTS:,} weights; supply it as a scorer instead."
        )
    weights_by_label: dict[str, dict[str, float]] = {}
    for label, feature, weight in zip(*table.to_pydict().values()):
        weights_by_label.setdefault(label, {})[feature] = weight
    return weights_by_label

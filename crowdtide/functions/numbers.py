"""Arithmetic on prices and probabilities. A missing value is always null, never NaN or infinity."""

import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, values)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def round_half_even(value: Column, scale: int = 4) -> Column:
    """Apply banker's rounding without the per-row decimal conversion cost of ``bround``. Never returns -0.0."""
    return F.rint(value * 10.0**scale) / 10.0**scale + 0.0


def percent_of(part: Column, whole: Column) -> Column:
    """Return a count as a percentage, to two decimal places. Scaling before dividing preserves exact rounding ties."""
    return F.rint(part * 10_000.0 / whole) / 100


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def softmax(logits: Column, size: int) -> list[Column]:
    """Compute a numerically stable softmax over an array of ``size`` logits, returning one column per entry."""
    max_logit = F.array_max(logits)
    exp_logits = [F.exp(logits[index] - max_logit) for index in range(size)]
    exp_sum = total(exp_logits)
    return [exp_logit / exp_sum for exp_logit in exp_logits]


def softmax_scores(
    logits: Column, labels: Sequence[str], scale: int = 4
) -> dict[str, Column]:
    """Return the rounded softmax probability for each label."""
    return {
        label: round_half_even(p, scale)
        for label, p in zip(labels, softmax(logits, len(labels)))
    }


def choice_at_index(choices: Sequence, index: Column) -> Column:
    """Return the choice at a zero-based index, or null if the index is out of bounds."""
    return F.get(F.array(*map(F.lit, choices)), index)


def rank_labels(scores: Column, labels: Sequence[str]) -> Column:
    """Sort labels by descending score, breaking ties by input order."""
    entries = [
        F.struct(
            (0.0 - scores[index]).alias("rank"),
            F.lit(index).alias("position"),
            F.lit(label).alias("label"),
        )
        for index, label in enumerate(labels)
    ]
    return F.when(scores.isNotNull(), F.sort_array(F.array(*entries))["label"])

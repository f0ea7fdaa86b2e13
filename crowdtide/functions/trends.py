"""The four trend classes, and helpers to decode a model's class probabilities."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide.functions.numbers import all_of, array_argmax, is_finite, choice_at_index


class Trend(NamedTuple):
    """A trend class with its stored label, display name, description and trading position."""

    label: int
    name: str
    description: str
    position: int


# Ordered by class index, which is the stored label minus 1.
TRENDS = (
    Trend(
        1,
        "Positive inflection",
        "Positive inflection (potential short-term upside).",
        1,
    ),
    Trend(2, "Negative inflection", "Negative inflection (potential pullback).", -1),
    Trend(3, "Uptrend", "Uptrend continuation signal.", 1),
    Trend(4, "Downtrend", "Downtrend continuation signal.", -1),
)
CLASS_COUNT = len(TRENDS)
LABELS = tuple(trend.label for trend in TRENDS)
TURN_UP, TURN_DOWN, UPTREND, DOWNTREND = LABELS
NO_INFLECTION = 0


def is_valid_label(label: Column) -> Column:
    """Check whether a stored label is a known trend class."""
    return label.isin(*LABELS)


def one_hot(class_idx: Column, size: int = CLASS_COUNT) -> Column:
    """One-hot encode a class index as an array of length ``size``."""
    return F.array(*((class_idx == index).cast("int") for index in range(size)))


def class_to_position(class_idx: Column) -> Column:
    """Map bullish classes to +1 (long) and bearish classes to -1 (short)."""
    return choice_at_index([trend.position for trend in TRENDS], class_idx)


def predicted_class(probs: Column) -> Column:
    """Return the argmax class (first on ties), or null unless ``probs`` has exactly one finite value per class."""
    is_valid = (F.size(probs) == CLASS_COUNT) & all_of(
        is_finite(F.get(probs, index)) for index in range(CLASS_COUNT)
    )
    return F.when(is_valid, array_argmax(probs))


def decode_prediction(
    probs: Column, labels: Sequence[int] = LABELS
) -> dict[str, Column]:
    """Return the most probable class with its probability, stored label, name and description.

    An unknown class falls back to its index instead of being dropped.
    """
    class_idx = array_argmax(probs)
    label = F.coalesce(choice_at_index(labels, class_idx), class_idx)
    name = choice_at_index([trend.name for trend in TRENDS], label - 1)
    description = choice_at_index([trend.description for trend in TRENDS], class_idx)
    return {
        "pred_class": class_idx,
        "probability": F.array_max(probs),
        "stored_label": label,
        "trend_name": F.coalesce(
            name, F.when(label == NO_INFLECTION, "No change"), label.cast("string")
        ),
        "description": F.coalesce(description, F.lit("No description available.")),
    }

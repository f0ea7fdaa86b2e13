"""Tests for training, saving and serving trend models."""

import datetime
import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from pytest import approx

from crowdtide.errors import ModelError
from crowdtide.models import weights
from crowdtide.models.windows import WindowLayout
from crowdtide.plans import daily, inputs
from tests.helpers import (
    collect_column,
    day,
    make_df,
    read_csv,
    read_table,
    records,
    run_sql,
    write_table,
)

LAYOUT = WindowLayout(("noise", "a", "b"), 10)
SAMPLE_SCHEMA = "symbol string, bar_date date, split_name string, class_idx int, features array<array<float>>"


@pytest.fixture(scope="module")
def separable(spark):
    """Return synthetic samples whose classes are separable by the means of features a and b."""
    rng = np.random.default_rng(0)
    rows = [
        (
            "eth" if n < 300 else "btc",
            day(n),
            "validation" if n % 5 == 0 else "train",
            n % 4,
            (rng.normal(0, 0.3, (10, 3)) + [0, n % 2, n % 4 // 2]).tolist(),
        )
        for n in range(500)
    ]
    return make_df(spark, SAMPLE_SCHEMA, rows).coalesce(2)


def accuracy(predictions: list[dict]) -> float:
    return np.mean([row["pred_class"] == row["class_idx"] for row in predictions])


def split(rows: list[dict], split_name: str) -> list[dict]:
    return [row for row in rows if row["split_name"] == split_name]


def cross_entropy(predictions: list[dict]) -> float:
    return np.mean(
        [-math.log(max(row["probs"][row["class_idx"]], 1e-7)) for row in predictions]
    )


def class_entropy(samples: list[dict]) -> float:
    class_probs = np.array(
        list(Counter(row["class_idx"] for row in samples).values())
    ) / len(samples)
    return -class_probs @ np.log(class_probs)


def majority_class_accuracy(samples: list[dict]) -> float:
    [(majority_class, _)] = Counter(
        row["class_idx"] for row in split(samples, "train")
    ).most_common(1)
    return np.mean(
        [row["class_idx"] == majority_class for row in split(samples, "validation")]
    )


def assert_valid_probabilities(predictions: list[dict]) -> None:
    probs = np.array([row["probs"] for row in predictions])
    assert (
        probs.shape[1] == 4 and probs.min() >= 0 and np.allclose(probs.sum(axis=1), 1)
    )
    assert probs.argmax(axis=1).tolist() == [row["pred_class"] for row in predictions]


def assert_equity_matches_predictions(curves: list[dict]) -> None:
    for prev_row, row in zip([None, *curves], curves):
        if prev_row and (prev_row.get("strategy"), prev_row["symbol"]) == (
            row.get("strategy"),
            row["symbol"],
        ):
            position = (
                prev_row["equity"]
                / prev_row["close_price"]
                * (1 if prev_row["pred_class"] in (0, 2) else -1)
            )
            assert row["equity"] == approx(
                prev_row["equity"]
                + position * (row["close_price"] - prev_row["close_price"])
            )
        else:
            assert row["equity"] == 10_000


def test_custom_model_overrides_saved_model(spark, awkward):
    predictions_df = daily.predict_daily_windows(
        spark, awkward, model=lambda windows: np.zeros((len(windows), 4))
    )
    assert {(row["p3"], row["pred_class"]) for row in records(predictions_df)} == {
        (0.25, 0)
    }


def test_latest_prediction_reports_symbols_with_insufficient_data(
    spark, awkward, tmp_path
):
    for run_id in ("000001", "000002"):
        predicted = set(
            collect_column(
                daily.latest_prediction(spark, awkward, output_dir=str(tmp_path)),
                "symbol",
            )
        )
        reported = {
            row["symbol"] or ""
            for row in read_csv(tmp_path / run_id / "reports/too_little_data")
        }
        assert (
            reported
            == set(read_table(awkward, "daily_bars")["symbol"].to_pylist()) - predicted
        )


def test_loading_oversized_model_raises(spark, awkward, monkeypatch):
    monkeypatch.setattr(weights, "MAX_MODEL_WEIGHTS", 10)
    with pytest.raises(ModelError, match="over 10 weights"):
        inputs.load_trend_model(spark, awkward)

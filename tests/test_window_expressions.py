"""Tests for scaling and scoring lookback windows with native Spark expressions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtide.models.weights import BIAS
from crowdtide.models.windows import LinearTrendModel, WindowLayout, predict_windows
from crowdtide.operators.datasets import lookback_windows
from crowdtide.operators.scaling import MINMAX, STANDARD
from crowdtide.operators.series import DAILY
from tests.helpers import collect_column, day, make_df, records

LAYOUT = WindowLayout(("a", "b"), 3)


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(0)
    samples = [("eth", offset, rng.normal(), rng.normal()) for offset in range(20)]
    samples += [("flat", offset, rng.normal(), 2.0) for offset in range(20)]
    samples += [("late", offset, rng.normal(), 1.0) for offset in range(12, 20)]
    dated_rows = [(symbol, day(offset), *values) for symbol, offset, *values in samples]
    return make_df(
        spark, "symbol string, bar_date date, a double, b double", dated_rows
    )


def build_windows(df):
    return lookback_windows(df, DAILY, LAYOUT.features, LAYOUT.steps, "double")


@pytest.mark.parametrize("scaler", [MINMAX, STANDARD], ids=["minmax", "standard"])
def test_scaling_windows_equals_windows_of_scaled_rows(rows, scaler):
    stats_df = scaler.fit(
        rows.filter(F.col("bar_date") < day(10)), DAILY, LAYOUT.features
    ).cache()
    actual = records(
        scaler.apply_to_windows(build_windows(rows), DAILY, LAYOUT.features, stats_df),
        "symbol",
        "bar_date",
    )
    assert actual == records(
        build_windows(scaler.apply(rows, DAILY, LAYOUT.features, stats_df)),
        "symbol",
        "bar_date",
    )
    assert {row["symbol"] for row in actual} == {"eth", "flat"}


def test_window_scaling_is_batched_and_preserves_nulls(spark):
    stats_schema = (
        "symbol string, a_min double, a_max double, b_min double, b_max double"
    )
    stats_df = make_df(spark, stats_schema, [("eth", 1, 3, 2, 2)])
    input_rows = [
        ("eth", day(0), [[2.0, None], [5.0, 4.0]]),
        ("eth", day(1), None),
        ("eth", day(2), [[1.0, 2.0]]),
    ]
    windows_df = make_df(
        spark, "symbol string, bar_date date, features array<array<double>>", input_rows
    ).coalesce(1)
    scaled_df = MINMAX.apply_to_windows(windows_df, DAILY, LAYOUT.features, stats_df)
    assert "transform(" not in scaled_df._jdf.queryExecution().executedPlan().toString()
    assert collect_column(scaled_df, "features", "bar_date") == [
        [[0.5, None], [2.0, 2.0]],
        None,
        [[0.0, 0.0]],
    ]


def test_native_linear_scoring_matches_numpy_without_python_udf(rows):
    rng = np.random.default_rng(1)
    weights, tied_weights = (
        {name: rng.normal() for name in [BIAS, *LAYOUT.inputs[1:]]} for _ in range(2)
    )
    model = LinearTrendModel(
        LAYOUT, {"1": weights, "2": tied_weights, "3": tied_weights}
    )
    native_df, numpy_df = (
        predict_windows(build_windows(rows), predictor)
        for predictor in (model, model.__call__)
    )
    assert "Python" not in native_df._jdf.queryExecution().executedPlan().toString()
    np.testing.assert_allclose(
        *(
            collect_column(df, "probs", "symbol", "bar_date")
            for df in (native_df, numpy_df)
        )
    )
    predicted_classes = set(collect_column(native_df, "pred_class"))
    assert 1 in predicted_classes and 2 not in predicted_classes

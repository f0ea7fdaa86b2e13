"""Tests for domain posteriors, fitted sampling rates and resampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtide.llm import jobs
from crowdtide.llm.mixing import Mixture, fit_mixture, resample, with_sampling_rates
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    generate_prose,
    write_folder,
)

MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


def test_expected_tokens_meet_targets_with_soft_memberships_and_clipped_rates(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 3000)
    posteriors = rng.dirichlet([1.0, 0.4, 0.2], 3000)
    docs_df = make_df(
        spark, MEMBERSHIP_SCHEMA, zip(range(3000), tokens.tolist(), posteriors.tolist())
    ).coalesce(2)
    weights = {"a": 2, "b": 1.5, "c": 1.5}
    mixture = fit_mixture(
        docs_df, "abc", weights, total_tokens=500_000, max_rate=2, tolerance=0.005
    )
    rate_rows = records(with_sampling_rates(docs_df, mixture), "doc_id")
    rates, copies = (
        np.array([row[col] for row in rate_rows]) for col in ("rate", "copies")
    )
    assert (rates.min(), rates.max()) == (pytest.approx(0, abs=0.1), 2)
    assert (tokens * rates) @ posteriors == pytest.approx(
        [200_000, 150_000, 150_000], rel=0.005
    )
    assert (tokens * copies) @ posteriors == pytest.approx(
        [200_000, 150_000, 150_000], rel=0.06
    )
    assert (abs(copies - rates) < 1).all()


def fit_totals_by_coordinate_descent(
    tokens: np.ndarray, posteriors: np.ndarray, targets: np.ndarray, max_rate: float = 4
) -> np.ndarray:
    """Return reference token totals, solving bounded least squares by coordinate descent on per-document rates."""
    whitening = np.linalg.cholesky(np.linalg.inv((posteriors.T * tokens) @ posteriors))
    columns = (tokens[:, None] * posteriors) @ whitening
    rates = np.zeros(len(tokens))
    residual = -targets @ whitening
    for index in np.random.default_rng(0).integers(
        len(tokens), size=4_000 * len(tokens)
    ):
        column = columns[index]
        delta = (
            min(max(rates[index] - column @ residual / (column @ column), 0), max_rate)
            - rates[index]
        )
        rates[index], residual = rates[index] + delta, residual + delta * column
    return (tokens * rates) @ posteriors


@pytest.mark.parametrize(("last", "total"), [(8, 4_000), (3, None), (3, 70_000)])
def test_soft_membership_totals_match_reference_solver(spark, last, total):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([1.0, 0.4, 0.2], 300)
    docs_df = make_df(
        spark, MEMBERSHIP_SCHEMA, zip(range(300), tokens.tolist(), posteriors.tolist())
    ).coalesce(1)
    mixture = fit_mixture(
        docs_df, "abc", {"a": 1, "b": 1, "c": last}, total_tokens=total
    )
    actual = (tokens * mixture.rates(posteriors)) @ posteriors
    assert actual == pytest.approx(
        fit_totals_by_coordinate_descent(tokens, posteriors, mixture.targets), rel=0.002
    )
    assert mixture.is_met(0.001) is (total != 70_000)
    if total is None:
        infeasible = 1.05 * mixture.targets
        assert fit_totals_by_coordinate_descent(
            tokens, posteriors, infeasible
        ) != pytest.approx(infeasible, rel=0.01)


def test_rows_with_null_or_duplicate_ids_are_sampled_independently(spark):
    rows = [(None, f"text {n}", [1.0, 0.0]) for n in range(400)] + [
        (1, "kept", [0.0, 1.0]),
        (1, "tied", [0.5, 0.5]),
    ]
    conflicting_cols = dict.fromkeys(["rate", "copies"], F.lit("mine"))
    docs_df = make_df(
        spark, "doc_id long, text string, posteriors array<double>", rows
    ).withColumns(conflicting_cols)
    mixture = Mixture(
        "ab",
        *np.ones((3, 2)),
        initial_rate=2,
        max_rate=3,
        steps=(np.array([1.75, -1.75]),),
    )
    resampled_df = resample(
        docs_df,
        with_sampling_rates(
            docs_df.withColumn("text_hash", F.xxhash64("text")), mixture
        ),
    )
    copies = Counter(collect_column(resampled_df.filter("rate = 'mine'"), "text"))
    assert (copies.pop("kept"), copies.pop("tied")) == (3, 2)
    assert 70 < copies.total() == len(copies) < 130


def test_fits_expected_rates_with_edge_case_rows_and_infeasible_target(spark, caplog):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [
        (1, 40, a),
        (1, 40, a),
        (None, 10, b),
        (3, None, a),
        (4, -5, b),
        (5, 9, None),
        (6, 9, [None, 1.0, 0.0]),
    ]
    docs_df = make_df(spark, MEMBERSHIP_SCHEMA, rows).coalesce(1)
    mixture = fit_mixture(
        docs_df, "abc", {"a": 1, "b": 1, "c": 5}, total_tokens=80, max_rate=3
    )
    assert mixture.targets.tolist() == [40, 40, 0]
    assert mixture.rates(np.array([a, b])) == pytest.approx([0.5, 3])
    assert "At best" in caplog.text
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(docs_df, "abc", {"typo": 1})


def test_domain_too_small_for_min_kept_share_does_not_limit_token_budget(spark, caplog):
    docs_df = make_df(
        spark, MEMBERSHIP_SCHEMA, zip(range(3), [9000, 1000, 10], np.eye(3).tolist())
    ).coalesce(1)
    mixture = fit_mixture(docs_df, "abc", max_rate=1, min_kept_share=0.5)
    assert mixture.rates(np.eye(3)) == pytest.approx([(1 / 9) ** 0.3, 1, 1])
    assert "['c'] have too few tokens" in caplog.text


def test_resample_repeats_and_drops_rows_and_preserves_columns(spark):
    docs_df = make_df(
        spark,
        "doc_id long, copies string",
        [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")],
    )
    copies_df = make_df(
        spark, "doc_id long, copies long", [(1, 0), (2, 3), (3, 1), (3, 1), (None, 1)]
    )
    assert collect_column(resample(docs_df, copies_df), "copies", "copies") == [
        *"bbbccd"
    ]


def test_plan_domain_mixture_classifies_unlabelled_texts_and_meets_target_weights(
    spark, tmp_path
):
    languages = ["en"] * 6 + ["de", "de", "fr"]
    docs = [
        (n, generate_prose(60, n, lang), lang if n < 45 else None, None, None)
        for n, lang in enumerate(languages * 20)
    ]
    docs += document_rows(EDGE_CASE_TEXTS, first_id=500)
    data_dir = write_folder(
        tmp_path, documents=docs, labels=[(n, 1, 0) for n in range(60)]
    )
    actual = records(
        jobs.plan_domain_mixture(spark, data_dir, weights=["en=2", "de=1", "fr=1"]),
        "doc_id",
    )
    assert [row["domain"] for row in actual[:180]] == languages * 20
    assert actual[180]["posteriors"] == pytest.approx([2 / 9, 6 / 9, 1 / 9])
    totals = sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in actual
    )
    assert totals / sum(row["n_tokens"] for row in actual) == pytest.approx(
        [0.25, 0.5, 0.25], rel=0.001
    )

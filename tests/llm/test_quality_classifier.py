"""Tests for the factorization machine and quality scoring."""

import itertools
import zlib

import numpy as np
import pytest

from crowdtide.llm import jobs
from crowdtide.llm.factorization import FactorizationMachine, SparseRows
from crowdtide.llm.quality_classifier import score_quality, train_quality_model
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    generate_prose,
    write_folder,
)


def made_up_text(number: int) -> str:
    """Generate synthetic prose, deliberately corrupted when `number` is a multiple of three."""
    text = generate_prose(30 + number, number)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:40]}\n" * 20,
    ]
    return text if number % 3 else corrupted[number // 3 % 3]


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    rows = SparseRows(
        np.array([0, 0, 4, 5, 5]), np.array([0, 3, 4, 8, 2]), rng.normal(size=5)
    )
    entries = [
        list(zip(rows.features[a:b], rows.values[a:b]))
        for a, b in itertools.pairwise(rows.edges)
    ]
    expected = [
        0.3
        + sum(fm.weights[i] * x for i, x in row)
        + sum(
            fm.factors[i] @ fm.factors[j] * x * y
            for (i, x), (j, y) in itertools.combinations(row, 2)
        )
        for row in entries
    ]
    assert fm.logits(rows) == pytest.approx(expected)


def test_learns_nonlinear_feature_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32)
    )
    labels = np.array([1, 0, 0, 1])
    assert FactorizationMachine.fit(rows, labels, 4).probabilities(
        rows
    ) == pytest.approx(labels, abs=0.05)


@pytest.mark.parametrize("count", [10_000, 30_001])
def test_fit_uses_every_row_regardless_of_row_count(count):
    rows = SparseRows(
        np.arange(count + 1), np.arange(count), np.ones(count, np.float32)
    )
    labels = np.arange(count) % 2
    assert (
        np.sign(FactorizationMachine.fit(rows, labels, count).weights) == 2 * labels - 1
    ).all()


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(240)]
    docs = document_rows([*map(made_up_text, range(240)), *EDGE_CASE_TEXTS])

    def run_scoring(name: str, flip_held_out: bool, documents: list) -> list[dict]:
        labels = [
            (doc_id, int((doc_id % 3 > 0) != (flip_held_out and is_held_out)), 0)
            for doc_id, is_held_out in enumerate(held_out)
        ]
        data_dir = write_folder(tmp_path / name, documents=documents, labels=labels)
        return records(jobs.score_documents(spark, data_dir), "doc_id")

    actual = run_scoring("true", False, docs)
    assert [row["held_out"] for row in actual[:240]] == held_out
    assert (
        np.mean(
            [
                row["predicted"] == (row["doc_id"] % 3 > 0)
                for row in actual[:240]
                if row["held_out"]
            ]
        )
        >= 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in actual) and len(actual) == len(docs)
    assert (
        run_scoring(
            "false",
            True,
            [(doc_id, text, None, "other", size) for doc_id, text, _, _, size in docs],
        )
        == actual
    )


def test_uses_metadata_features_and_tolerates_invalid_labels(spark):
    rows = [
        (doc_id, "the same text", "wiki" if doc_id % 2 else None, "stale")
        for doc_id in [*range(40), 1]
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, site string, score string",
        [*rows, (None, None, "new", None)],
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", labels)
    model = train_quality_model(docs, labels_df, metadata=["site"], max_examples=20)
    actual = records(score_quality(docs, model))
    assert len(actual) == 42
    assert all(
        (row["score"] > 0.5) == (row["site"] == "wiki") for row in actual if row["text"]
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_df(spark, "doc_id long, text string", [(1, "text"), (2, None)])
    model = train_quality_model(docs, make_df(spark, "doc_id long, quality int", []))
    assert collect_column(score_quality(docs, model), "score") == [0.5, 0.5]

"""Tests for line-level deduplication across documents."""

import pytest

from crowdtide.llm import frames
from crowdtide.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.helpers import make_df, records
from tests.llm.corpus import get_executed_plan

NOTICE = "All rights reserved by the École of nowhere."


def test_keep_bitmaps_are_run_length_encoded_and_use_one_range_shuffle(spark):
    rows = [
        (1, f"{NOTICE}\na\nb\n{NOTICE}\n{NOTICE}\nc"),
        (2, f"{NOTICE}\n{NOTICE}"),
        (3, "a\nb"),
    ]
    bitmaps_df = build_keep_bitmaps(
        make_df(spark, "doc_id long, text string", rows), min_docs=2
    )
    plan = get_executed_plan(bitmaps_df)
    (row,) = records(bitmaps_df)
    assert (row["doc_id"], row["keep"]) == (
        1,
        [{"start": 1, "length": 2}, {"start": 5, "length": None}],
    )
    assert (
        plan.count("Exchange rangepartitioning"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize("limit, shuffles_texts", [(100_000, False), (10_000, True)])
def test_texts_are_shuffled_only_when_bitmaps_exceed_broadcast_limit(
    spark, monkeypatch, limit, shuffles_texts
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rows = [(1, "\n".join(["a", NOTICE] * 1000)), (2, NOTICE)]
    deduped_df = drop_common_lines(
        make_df(spark, "doc_id long, text string", rows), min_docs=2
    )
    assert (
        "Exchange hashpartitioning" in get_executed_plan(deduped_df)
    ) is shuffles_texts
    assert [row["text"] for row in records(deduped_df, "doc_id")] == [
        "\n".join("a" * 1000),
        NOTICE,
    ]


def test_handles_edge_cases_and_hot_line_split_across_runs(spark):
    hot = "This line is in a great many of the documents."
    rare = "Only four documents hold this rather long line."
    cases = [
        (1, f"x\n \t{NOTICE.replace('All', 'ALL')}\r\ny", "x\ny"),
        (2, NOTICE, ""),
        (2, NOTICE, ""),
        (2, f"another text of the same id\n{NOTICE}", "another text of the same id"),
        (3, f"{NOTICE}\n{NOTICE.replace('É', 'é')}", NOTICE.replace("É", "é")),
        (None, f"\n{NOTICE}\n", "\n"),
        (4, f"{NOTICE}\n{NOTICE}", f"{NOTICE}\n{NOTICE}"),
        (5, None, None),
        (6, "", ""),
        (7, "\n".join(["short", hot] * 3000), "\n".join(["short"] * 3000)),
        *(
            (doc_id, f"{rare}\n{rare}", f"{rare}\n{rare}")
            for doc_id in (10, 11, 12, 13, 13)
        ),
        *((doc_id, f"{'é' * 39}\n{hot}", "é" * 39) for doc_id in range(100, 400)),
        (400, hot, hot),
    ]
    schema = "doc_id long, text string, expected string, keep string, n_lines string"
    actual = records(
        drop_common_lines(
            make_df(spark, schema, [(*case, "mine", "stale") for case in cases])
        )
    )
    assert [row["text"] for row in actual] == [row["expected"] for row in actual]
    assert [row["keep"] for row in actual] == ["mine"] * len(cases)
    counts = {row["doc_id"]: (row["n_lines"], row["n_dropped"]) for row in actual}
    assert [counts[doc_id] for doc_id in (1, 4, 5, 7)] == [
        (3, 1),
        (2, 0),
        (1, 0),
        (6000, 3000),
    ]

"""Tests for resampling documents by copy count, using both broadcast and shuffled joins."""

import pytest

from crowdtide.llm import frames
from crowdtide.llm.mixing import resample
from tests.helpers import configured, make_df, records


@pytest.mark.parametrize(
    "broadcast_limit, join", [(-1, "ShuffledHashJoin"), (1000, "BroadcastHashJoin")]
)
def test_shuffles_documents_only_when_copy_counts_exceed_broadcast_limit(
    spark, monkeypatch, capsys, broadcast_limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    rows = [
        (1, "dropped"),
        (2, "once"),
        (3, "twice"),
        (4, "unrated"),
        (None, "without id"),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, copies string",
        [(*row, "own") for row in rows],
    )
    copy_counts_df = make_df(
        spark,
        "doc_id long, copies long",
        [(1, 0), (2, 1), (3, 0), (3, 2), (5, 1), (None, 1)],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        resampled_df = resample(docs, copy_counts_df)
        resampled_df.explain()
        actual = [(row["text"], row["copies"]) for row in records(resampled_df, "text")]
    assert actual == [
        (text, "own") for text in ("once", "twice", "twice", "without id")
    ]
    assert join in capsys.readouterr().out

"""Tests for detecting benchmark contamination and removing the affected spans or documents."""

import pytest

from crowdtide.llm.decontamination import (
    BenchmarkNgramIndex,
    decontaminate,
    find_contamination,
)
from crowdtide.llm.words import ALPHANUMERIC_TABLE, Words
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import get_executed_plan, generate_prose

BENCHMARK_ITEMS = [
    (9, "What is the capital of Österreich?"),
    (9, "What is the capital of Österreich?"),
    (10, "the capital of Österreich is Vienna"),
    (11, "Short one"),
    (None, "an item without id"),
    (12, None),
    (13, "?!"),
]
TEXTS = [
    "é: WHAT is... the\ncapital, of Österreich is it?",
    "the capital of österreich is short",
    "one " + generate_prose(37) + " short-one",
    generate_prose(39) + " short one",
    generate_prose(100_000) + " An item without ID",
    None,
    "",
]


@pytest.fixture
def tables(spark):
    rows = [(doc_id, text, "mine") for doc_id, text in enumerate(TEXTS)]
    docs_df = make_df(spark, "doc_id long, text string, n_hit string", rows)
    return docs_df, make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("max_block_bytes", [10**6, 60])
def test_finds_expected_hits_with_single_or_multiple_broadcast_blocks(
    tables, max_block_bytes
):
    actual = records(
        find_contamination(*tables, width=4, max_block_bytes=max_block_bytes), "doc_id"
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"])
        for row in actual
    ] == [
        (9, 7, ["10", "9"], True),
        (6, 0, [], False),
        (40, 2, ["11"], True),
        (41, 2, ["11"], False),
        (100_004, 4, [], False),
        (0, 0, [], False),
        (0, 0, [], False),
    ]
    assert actual[0]["hit_spans"] == [{"start": 3, "end": 43}]


def test_decontaminate_removes_documents_or_spans(tables):
    docs_df, benchmark_df = tables
    clean_df = decontaminate(docs_df.union(docs_df), benchmark_df, width=4)
    assert "Exchange" not in get_executed_plan(clean_df)
    assert sorted(map(tuple, clean_df.collect())) == sorted(
        (n, TEXTS[n], "mine") for n in (1, 3, 4, 5, 6) * 2
    )
    clean_texts = collect_column(
        decontaminate(docs_df, benchmark_df, remove="spans", width=4), "text", "doc_id"
    )
    assert clean_texts == [
        "é:  it?",
        TEXTS[1],
        TEXTS[2][:-9],
        TEXTS[3][:-9],
        TEXTS[4][:-18],
        None,
        "",
    ]


def test_hash_collision_is_not_a_match():
    index = BenchmarkNgramIndex(["1"], [b"alpha beta"], 13)
    words = Words([b"alpha beta"], ALPHANUMERIC_TABLE)
    assert index.find(words)[0].all()
    # Simulate a hash collision by changing the indexed text without updating its hash.
    index.data = index.data.replace(b"alpha", b"gamma")
    assert not index.find(words)[0].any()

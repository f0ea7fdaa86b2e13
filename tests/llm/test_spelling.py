"""Test spelling variant grouping against a brute-force pairwise comparison. All misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crowdtide.llm import frames, jobs, single_edits, spelling
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    generate_prose,
    write_folder,
)


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def is_one_edit_apart(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def variants_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in sorted(counts.items())
    ]


def collect_rows(variants_df) -> list[tuple]:
    return [tuple(row.values()) for row in records(variants_df, "word")]


def make_vocabulary_df(spark, counts):
    return make_df(spark, "word string, n long", list(counts))


def generate_dense_word_counts(
    size: int, seed: int, lengths=range(1, 8)
) -> dict[str, int]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("ab\0é￿𝔸", [8, 5, 1, 1, 1, 1], k=rng.choice(lengths)))
        for _ in range(size)
    )
    return {word: 2 ** rng.randrange(12) for word in words}


def test_job_groups_spelling_variants_from_documents(spark, tmp_path):
    texts = [
        generate_prose(4_000, 1, "de"),
        generate_prose(4_000, 2, "fr").title(),
        *EDGE_CASE_TEXTS[:-1] * 3,
        "×ÀÉÎÕÜ×,àéîõü9ÀÉÎÕÜ× " * 3,
    ]
    counts = Counter(word for text in texts for word in extract_words(text))
    expected = variants_by_brute_force(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    assert sum(row[1] is not None for row in expected) > 5
    assert (
        collect_rows(
            jobs.group_spellings(
                spark, write_folder(tmp_path, documents=document_rows(texts))
            )
        )
        == expected
    )


def test_grouping_handles_dense_vocabulary_with_repeated_chars_ties_and_unicode(spark):
    counts = generate_dense_word_counts(900, seed=1)
    variants_df = spelling.group_spelling_variants(
        make_vocabulary_df(spark, counts.items())
    )
    assert collect_rows(variants_df) == variants_by_brute_force(counts)


def test_oversized_buckets_are_split_without_missing_or_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "MAX_BUCKET_WORDS", 10)
    monkeypatch.setattr(single_edits, "BLOCK_WORDS", 3)
    original_compare = spelling._compare
    bucket_sizes = Counter()
    monkeypatch.setattr(
        spelling,
        "_compare",
        lambda df: bucket_sizes.update(collect_column(df, "bucket"))
        or original_compare(df),
    )
    stem_counts = generate_dense_word_counts(300, seed=2, lengths=range(5)).items()
    counts = {
        template.format(stem): n
        for stem, n in stem_counts
        for template in ("{}aaaaaaa", "aaaaaaa{}", "aaa{}aaaa")
    }
    vocabulary_df = make_vocabulary_df(spark, counts.items())
    assert collect_rows(
        spelling.group_spelling_variants(vocabulary_df)
    ) == variants_by_brute_force(counts)
    assert max(bucket_sizes.values()) <= 10


def test_long_variant_chain_resolves_to_root(spark):
    variants_df = spelling.group_spelling_variants(
        make_vocabulary_df(spark, (("o" * n, 2**n) for n in range(1, 41)))
    )
    assert set(collect_column(variants_df, "root")) == {"o" * 40}


def test_grouping_handles_edge_case_rows_long_words_and_column_name_collisions(spark):
    long_word = "xy" * 20_000
    rows = [
        (None, 9),
        ("", 9),
        ("cat", 1),
        ("cat", 2),
        ("cart", 6),
        ("cut", None),
        ("cot", 0),
    ]
    rows += [(long_word, 4), (long_word[1:], 2)]
    colliding_columns = dict.fromkeys(
        ["form", "root", "bucket", "count", "longer"], F.lit("mine")
    )
    variants_df = spelling.group_spelling_variants(
        make_vocabulary_df(spark, rows).withColumns(colliding_columns)
    )
    assert collect_rows(variants_df) == variants_by_brute_force(
        {"cat": 3, "cart": 6, long_word: 4, long_word[1:]: 2}
    )
    with pytest.raises(ValueError, match="circle"):
        spelling.group_spelling_variants(variants_df, min_ratio=1)


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_normalize_spelling_replaces_whole_words_and_preserves_case(
    spark, every_key_is_hot, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pairs = [
        ("markt", "market"),
        ("markt", "marks"),
        ("market", "market"),
        ("élve", "élève"),
        (None, "x"),
        ("y", None),
    ]
    cases = [
        (
            1,
            "Markt, MARKT\nmarkt9 supermarkt 🙂",
            "Market, MARKET\nmarket9 supermarkt 🙂",
            3,
        ),
        (1, "élve Élve y market", "élève Élve y market", 1),
        (None, "markt " * 50_000, "market " * 50_000, 50_000),
        (None, None, "", 0),
        (2, "", "", 0),
    ] * 2
    rows = [
        (index, doc_id, text, "mine", "stale")
        for index, (doc_id, text, *_) in enumerate(cases)
    ]
    docs_df = make_df(
        spark,
        "key long, doc_id long, text string, root string, n_respelled string",
        rows,
    )
    variants_df = make_df(spark, "word string, root string", pairs)
    actual = records(spelling.normalize_spelling(docs_df, variants_df), "key")
    assert [
        (row["doc_id"], row["text"], row["respelled_text"], row["n_respelled"])
        for row in actual
    ] == cases
    assert {row["root"] for row in actual} == {"mine"}
    assert (
        spelling.normalize_spelling(docs_df.limit(0), variants_df.limit(0)).collect()
        == []
    )


def test_normalize_spelling_with_variants_from_same_corpus(spark):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "harbour " * 12), (2, "harbor " * 6), (3, "Harbr. " * 3)],
    )
    variants_df = spelling.group_spelling_variants(
        spelling.count_words(spelling.word_occurrences(docs_df))
    )
    expected = ["harbour " * 12, "harbour " * 6, "Harbour. " * 3]
    assert (
        collect_column(
            spelling.normalize_spelling(docs_df, variants_df),
            "respelled_text",
            "doc_id",
        )
        == expected
    )

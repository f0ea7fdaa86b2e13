"""Tests for b-bit MinHash, connected components, and near-duplicate grouping against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm import frames, near_duplicates
from crowdtide.llm.components import connected_components
from crowdtide.llm.minhash import MinHash
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def group_by_brute_force(shingle_sets: list[set]) -> list[int]:
    groups = list(range(len(shingle_sets)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and groups[i] != groups[j] and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def make_sketch_pairs(
    minhash: MinHash, n_shared: int, n_exclusive: int, count: int = 400
) -> list[tuple[np.ndarray, np.ndarray]]:
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(count, n_shared + 2 * n_exclusive), dtype=np.uint64
    )
    return [
        minhash.sketch(list(side))
        for side in (hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:])
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared, own", [(0, 50), (50, 25), (80, 10), (100, 0)])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared, own):
    minhash = MinHash(bits=bits)
    (_, left), (_, right) = make_sketch_pairs(minhash, shared, own)
    assert left.shape[1] == 3 * bits
    assert minhash.estimate(left, right).mean() == pytest.approx(
        shared / 100, abs=0.012
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (400, 50)])
def test_pairs_at_threshold_pass_lsh_band_and_estimate_filters(shared, own):
    minhash = MinHash()
    (left_bands, left), (right_bands, right) = make_sketch_pairs(
        minhash, shared, own, count=3000
    )
    assert (left_bands == right_bands).any(axis=1).all()
    assert minhash.estimate(left, right).min() >= minhash.lowest_estimate() > 0.55


def test_estimate_column_matches_numpy_implementation(spark):
    minhash = MinHash()
    (_, left), (_, right) = make_sketch_pairs(minhash, 50, 25, count=20)
    df = make_df(
        spark, "a array<long>, b array<long>", zip(left.tolist(), right.tolist())
    )
    actual = collect_column(
        df.select(minhash.estimate_column(F.col("a"), F.col("b")).alias("estimate")),
        "estimate",
    )
    assert actual == pytest.approx(minhash.estimate(left, right))


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*itertools.pairwise(path), *((999, leaf) for leaf in range(100, 400))]
    edges += [(-1, -2), (-2, -1), (77, 77), (None, 78)]
    with runtime.scratch_tables(spark) as materialize:
        actual = dict(
            connected_components(
                make_df(spark, "a long, b long", edges).coalesce(1), materialize
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    ) | {-1: -2}


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    # The original text is omitted and the lowest IDs have the most edits, so a bucket's first member has few matches.
    variants = [
        replace_random_words(generate_prose(150), n_edits, seed)
        for seed, n_edits in enumerate(np.repeat([5, 4, 3, 2, 1], 30))
    ]
    chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: replace_random_words(text, 3, seed),
            initial=generate_prose(200, 1),
        )
    )
    templated = [
        f"{generate_prose(100, 2)} {generate_prose(20, seed)}" for seed in range(10, 50)
    ]
    borderline = [" ".join(map(str, range(size))) for size in (12, 14, 17)]
    size_extremes = [
        "a b",
        "A  B",
        "a b c",
        generate_prose(60_000, 3),
        replace_random_words(generate_prose(60_000, 3), 500, 0),
    ]
    texts = [
        *variants,
        *chain,
        *templated,
        *borderline,
        *size_extremes,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[chain[-1]] * 100,
    ]

    docs_df = make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(2)
    actual = records(near_duplicates.find_near_duplicates(docs_df), "doc_id")
    shingle_sets = [shingles(text, 5) for text in texts]
    assert [row["n_shingles"] for row in actual] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [row["component_id"] for row in actual] == group_by_brute_force(shingle_sets)


def test_finds_near_duplicate_without_merging_other_templated_pages(spark):
    pages = [
        f"{generate_prose(300)} {generate_prose(60, seed)}" for seed in range(1, 300)
    ]
    texts = [*pages, replace_random_words(pages[100], 1, 0)]
    groups_df = near_duplicates.find_near_duplicates(
        make_df(spark, "doc_id long, text string", enumerate(texts))
    )
    assert collect_column(groups_df, "component_id", "doc_id") == group_by_brute_force(
        [shingles(text, 5) for text in texts]
    )


def test_templated_pages_are_pruned_before_tiling(spark, monkeypatch):
    original_in_blocks = near_duplicates._in_blocks
    row_counts = []

    def in_blocks_spy(members_df, materialize):
        blocks_df = original_in_blocks(members_df, materialize)
        row_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "_in_blocks", in_blocks_spy)
    pages = [
        f"{generate_prose(300)} page{seed} {generate_prose(60, seed)}"
        for seed in range(1, 400)
    ]
    groups_df = near_duplicates.find_near_duplicates(
        make_df(spark, "doc_id long, text string", enumerate(pages))
    )
    assert all(collect_column(groups_df, "kept"))
    assert row_counts[0] < len(pages) / 10


def test_pruning_preserves_matches_to_shorter_pages_and_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    # The longest pages have the lowest IDs, so a bucket's first member has no matches.
    lengths = [*[90] * 30, *(45 + n % 40 for n in range(200)), 25, 18, 12]
    pages = [
        f"{generate_prose(300)} page{seed} {generate_prose(length, seed)}"
        for seed, length in enumerate(lengths, start=1)
    ]
    rows = [
        *enumerate(pages),
        (len(pages) - 1, f"{generate_prose(300)} other {generate_prose(120, 999)}"),
    ]
    groups_df = near_duplicates.find_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    expected = group_by_brute_force([shingles(text, 5) for text in pages])
    assert 50 < len(set(expected)) < 200
    assert (
        collect_column(groups_df.dropDuplicates(["doc_id"]), "component_id", "doc_id")
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", [-1, frames.MAX_BROADCAST_BYTES])
def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    text = generate_prose(200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 0)),
        (3, generate_prose(200, 1)),
        (4, None),
        (5, None),
        (None, text),
    ]
    df = make_df(
        spark,
        "doc_id long, text string, kept string, text_hash string",
        [(*row, "a", "b") for row in rows],
    )
    actual = [
        tuple(row.values())
        for row in records(near_duplicates.drop_near_duplicates(df.coalesce(1)))
    ]
    assert sorted(actual, key=repr) == sorted(
        [(*rows[index], "a", "b") for index in (0, 3, 4, 5, 6)], key=repr
    )

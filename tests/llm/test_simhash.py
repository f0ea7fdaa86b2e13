"""Compare SimHash fingerprints and groups with bit-by-bit and all-pairs references. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm import bit_planes, frames, jobs, simhash
from crowdtide.llm.simhash import SimHash
from tests.helpers import collect_column, make_df, read_table, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    replace_random_words,
    generate_prose,
    write_folder,
)


def fingerprint_by_hand(text: str | None, width: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    components = {}
    for start in sorted(fingerprints):
        stack = [] if start in components else [start]
        while stack:
            current = fingerprints[stack.pop()]
            neighbors = [
                n
                for n, other in fingerprints.items()
                if n not in components and (current ^ other).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return components


def generate_fingerprint_cluster(
    count: int, flip_counts: range, rng: random.Random
) -> list[int]:
    """Generate unsigned fingerprints by flipping bits of a random center fingerprint."""
    center = rng.getrandbits(64)
    return [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(width, monkeypatch):
    monkeypatch.setattr(simhash, "_VOTING_SHINGLES", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        " A\t\tb  c\n",
        "la " * 300 + "end",
        *(generate_prose(n, n) for n in (3, 4, 5, 6, 700)),
    ]
    actual = (
        SimHash(width)
        .fingerprints([(text or "").encode() for text in texts])
        .view(np.uint64)
    )
    assert actual.tolist() == [fingerprint_by_hand(text, width) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 31])
@pytest.mark.parametrize("count", [1, 64, 333])
def test_bit_sliced_hamming_distances_match_popcount(radius, count):
    stored = np.array(
        generate_fingerprint_cluster(
            count, range(2 * radius + 2), random.Random(radius)
        ),
        np.uint64,
    )
    queries = np.append(stored[::2], ~stored[:1])
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ stored) <= radius)
    assert np.array_equal(
        bit_planes.BitPlanes(stored).within(queries, radius), expected
    )


def test_non_matching_blocks_are_pruned_after_half_the_bit_planes(monkeypatch):
    sizes, original_count = [], bit_planes._count
    monkeypatch.setattr(
        bit_planes,
        "_count",
        lambda planes, sums: sizes.append(len(sums[0])) or original_count(planes, sums),
    )
    stored, queries = np.split(
        np.random.default_rng(0).integers(1 << 64, size=6_500, dtype=np.uint64), [6_400]
    )
    assert not len(bit_planes.BitPlanes(stored).within(queries, 4)[0])
    assert sizes[0] == 10_000 and sizes[3] < 1_000 and sizes[4] < 30


@pytest.mark.parametrize(
    ("buckets", "tables"), [(1, 5), (100_000, 15), (20_000_000, 35)]
)
def test_near_duplicate_fingerprints_share_a_bucket_in_at_least_one_table(
    buckets, tables
):
    masks = SimHash().masks(buckets)
    rng = random.Random(1)
    assert len(masks) == tables
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_group_by_simhash_matches_all_pairs_reference(spark, small, tmp_path):
    near_duplicates = [
        replace_random_words(generate_prose(400), n % 9, n) for n in range(60)
    ]
    texts = (
        read_table(small, "documents")["text"].to_pylist()[::4]
        + near_duplicates
        + EDGE_CASE_TEXTS * 2
    )
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    groups = reference_connected_components(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(texts)
    result_df = jobs.group_by_simhash(
        spark, write_folder(tmp_path, documents=document_rows(texts))
    )
    expected = [
        (n, f"{value:016x}", groups[n], groups[n] == n)
        for n, value in fingerprints.items()
    ]
    assert [tuple(row.values()) for row in records(result_df, "doc_id")] == expected


def test_skewed_buckets_preserve_groups_with_bounded_tile_size(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", 32)
    rng = random.Random(2)
    original_compare = simhash._compare
    max_tile_sizes = []

    def compare_and_record_size(tiles, radius):
        max_tile_sizes.append(
            max(collect_column(tiles.groupBy("tile").count(), "count"))
        )
        return original_compare(tiles, radius)

    monkeypatch.setattr(simhash, "_compare", compare_and_record_size)
    unsigned = [
        *generate_fingerprint_cluster(400, range(2, 7), rng),
        *generate_fingerprint_cluster(200, range(3, 5), rng),
        *generate_fingerprint_cluster(100, range(64), rng),
    ]
    fingerprints = dict(
        zip(np.array(unsigned, np.uint64).view(np.int64).tolist(), unsigned)
    )
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in [*fingerprints, None]]
    )
    with runtime.scratch_tables(spark) as save:
        actual = dict(
            simhash.group_fingerprints(fingerprints_df, SimHash(), save).collect()
        )
    assert actual == {
        value: group
        for value, group in reference_connected_components(fingerprints).items()
        if value != group
    }
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 3 * 32


def test_deduplication_keeps_one_row_per_group_and_preserves_columns_without_broadcast(
    spark, every_key_is_hot, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    text_a, text_b, null_id_text = (generate_prose(60, seed) for seed in range(3))
    rows = [(n, text_a) for n in range(10, 60)]
    rows += [
        (10, text_a),
        (11, text_b),
        (None, text_b),
        (None, null_id_text),
        (5, None),
        (6, ""),
    ]
    conflicting_cols = dict.fromkeys(
        ["doc_id", "fingerprint", "group", "kept", "text_hash"], F.lit("mine")
    )
    docs = make_df(spark, "key long, body string", rows).withColumns(conflicting_cols)
    deduplicated_df = simhash.drop_simhash_duplicates(
        docs, id_col="key", text_col="body"
    )
    assert deduplicated_df.columns == docs.columns
    expected = [(10, text_a), (11, text_b), (5, None), (None, null_id_text)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, *["mine"] * 5) for row in expected
    ]

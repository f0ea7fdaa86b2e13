"""Tests for parity bitmaps and exclusive shingle counts against plain set operations."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crowdtide.llm.overlap_bounds import (
    count_exclusive_shingles,
    difference_lower_bound_column,
    difference_lower_bounds,
    parity_bitmaps,
)
from tests.helpers import collect_column, make_df


def build_bitmaps(sets):
    return parity_bitmaps([np.array(sorted(shingles), np.uint64) for shingles in sets])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(range, st.integers(0, 300), st.integers(0, 900), st.integers(1, 3)),
        min_size=2,
        max_size=6,
    )
)
def test_lower_bound_never_exceeds_symmetric_difference(sets):
    bounds = difference_lower_bounds(build_bitmaps(sets), 0, np.arange(1, len(sets)))
    assert all(
        bound <= len(set(sets[0]) ^ set(other))
        for bound, other in zip(bounds, sets[1:], strict=True)
    )


def test_lower_bound_is_nearly_tight_for_similar_sets_with_different_bitmap_widths():
    bitmaps = build_bitmaps([range(1000), range(100, 1200)])
    assert np.diff(bitmaps.edges).tolist() == [64, 128]
    assert 260 <= difference_lower_bounds(bitmaps, 0, np.array([1]))[0] <= 300


def test_lower_bound_column_matches_numpy_implementation(spark):
    bitmaps = build_bitmaps(
        [range(500), range(500), range(40, 600), range(3), range(0), range(200, 5000)]
    )
    first, *others = (
        words.tolist() for words in np.split(bitmaps.values, bitmaps.edges[1:-1])
    )
    df = make_df(
        spark,
        "n int, a array<long>, b array<long>",
        [(n, first, other) for n, other in enumerate(others)],
    )
    actual = collect_column(
        df.withColumn("least", difference_lower_bound_column(F.col("a"), F.col("b"))),
        "least",
        "n",
    )
    assert actual == [
        difference_lower_bounds(bitmaps, 0, np.array([index]))[0]
        for index in range(1, 6)
    ]


def test_exclusive_shingles_are_unique_across_all_partitions(spark):
    rng = np.random.default_rng(0)
    sets = [
        sorted({*range(20), *rng.integers(2000, size=size).tolist()})
        for size in range(60)
    ] + [[]]
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    expected = Counter(
        doc_id
        for doc_id, shingles in enumerate(sets)
        for shingle in shingles
        if doc_freq[shingle] == 1
    )
    shingles_df = make_df(
        spark, "id long, shingles array<long>", enumerate(sets)
    ).repartition(5)
    assert dict(count_exclusive_shingles(shingles_df, ["id"]).collect()) == expected
    assert count_exclusive_shingles(shingles_df.limit(0), ["id"]).isEmpty()

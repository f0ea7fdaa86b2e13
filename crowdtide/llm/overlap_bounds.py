"""Exact upper bounds on the overlap of two shingle sets, used to prune pairs without shuffling the sets.

A parity bitmap (Sandes, Teodoro and Melo, 2017) flips one bit per shingle. Shared shingles flip the same bits in both
bitmaps, so their Hamming distance is a lower bound on the size of the sets' symmetric difference. Widths are powers of
two, so a wide bitmap can be XOR-folded into a narrower bitmap of the same set.

Counting a set's exclusive shingles, which appear in no other set, bounds its overlap with all other sets at once.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtide.llm.words import lengths_to_offsets, mix64, concat_ranges

# At this width, the bitmaps detect about 95% of the differences for a pair with similarity near 80%.
MIN_BITS_PER_SHINGLE = 4


class Lists(NamedTuple):
    """A ragged array of 64-bit values, stored as flat ``values`` with the list offsets in ``edges``."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Lists":
        lists = column.combine_chunks()
        return cls(
            lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths())
        )

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.edges[rows + 1] - self.edges[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the lists at ``rows``."""
        return self.values[concat_ranges(self.edges[rows], self.lengths(rows))]


def parity_bitmaps(shingle_sets: Sequence[np.ndarray]) -> Lists:
    """Build a parity bitmap for each set of 64-bit hashes."""
    sizes = [len(shingles) for shingles in shingle_sets]
    widths = np.array(
        [1 << (size * MIN_BITS_PER_SHINGLE // 64).bit_length() for size in sizes]
    )
    offsets = lengths_to_offsets(widths)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    bit_positions = mix64(np.concatenate(shingle_sets)).view(np.int64) & (
        64 * widths[set_indices] - 1
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        offsets[set_indices] + (bit_positions >> 6),
        np.int64(1) << (bit_positions & 63),
    )
    return Lists(words, offsets)


def difference_lower_bounds(
    bitmaps: Lists, row: int, other_rows: np.ndarray
) -> np.ndarray:
    """Return lower bounds on the symmetric difference size between the set at ``row`` and each of ``other_rows``."""
    rows = np.append(row, other_rows)
    widths = bitmaps.lengths(rows)
    min_width = widths.min()
    folded = np.bitwise_xor.reduceat(
        bitmaps.take(rows).reshape(-1, min_width),
        lengths_to_offsets(widths // min_width)[:-1],
    )
    return np.bitwise_count((folded[1:] ^ folded[0]).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def difference_lower_bound_column(left: Column, right: Column) -> Column:
    """Return the equivalent of ``difference_lower_bounds`` as an expression over two bitmap columns."""
    min_width = F.least(F.size(left), F.size(right))

    def xor_fold(bitmap: Column, word_index: Column) -> Column:
        indices = F.sequence(word_index, F.size(bitmap) - 1, min_width)
        return F.aggregate(
            indices,
            F.lit(0).cast("long"),
            lambda acc, index: acc.bitwiseXOR(bitmap[index]),
        )

    return F.aggregate(
        F.sequence(F.lit(0), min_width - 1),
        F.lit(0),
        lambda acc, word_index: acc
        + F.bit_count(
            xor_fold(left, word_index).bitwiseXOR(xor_fold(right, word_index))
        ),
    )


def count_exclusive_shingles(
    shingle_sets: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count the ``shingles`` unique to each row, returning ``key_cols`` and ``n_own`` for rows that have any.

    Shingles are pre-aggregated within each batch, so a template produces one row per shingle per batch, regardless of
    how many pages repeat it.
    """

    def count_batch_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["shingles"]
            shingles, first_indices, counts = np.unique(
                lists.flatten().to_numpy(), return_index=True, return_counts=True
            )
            row_keys = batch.select(key_cols).take(
                np.repeat(np.arange(len(lists)), lists.value_lengths())[first_indices]
            )
            yield row_keys.append_column("shingle", pa.array(shingles)).append_column(
                "holders", pa.array(counts)
            )

    schema = (
        StructType([shingle_sets.schema[name] for name in key_cols])
        .add("shingle", "long")
        .add("holders", "long")
    )
    batch_counts = shingle_sets.select(*key_cols, "shingles").mapInArrow(
        count_batch_shingles, schema
    )
    total_counts = batch_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        *(F.min(name).alias(name) for name in key_cols)
    )
    return (
        total_counts.filter("holders = 1")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_own"))
    )

"""Find word pairs at edit distance 1 using dense comparisons of padded code-point matrices.

Two distinct words are one insertion, deletion or substitution apart if and only if their lengths differ by at most one
and the lengths of their common prefix and suffix sum to at least the longer length minus one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words per block, chosen so that the comparison matrices for two blocks fit in the CPU cache.
BLOCK_WORDS = 128

# Pads the last position of shorter words. It is not a valid code point, so it never matches a character.
_PADDING = 0xFFFFFFFF


def find_single_edit_pairs(
    words: pa.Array, max_length: int, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs of ``words`` that share a bucket and are one edit apart, along with the edit positions.

    Words in a bucket must be distinct and have ``max_length`` or ``max_length - 1`` code points, and ``buckets`` must
    be sorted. Pairs of two shorter words are excluded. The edit position is the first index at which the words differ.
    One tuple of arrays is yielded per pair of blocks.
    """
    forward = _code_points(words, max_length)
    backward = _code_points(pc.utf8_reverse(words), max_length)
    is_long = forward[-1] != _PADDING
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    for row_start in range(0, len(words), BLOCK_WORDS):
        rows = slice(row_start, row_start + BLOCK_WORDS)
        col_limit = bucket_ends[rows][-1]
        for col_start in range(row_start, col_limit, BLOCK_WORDS):
            columns = slice(col_start, min(col_start + BLOCK_WORDS, col_limit))
            eligible = (buckets[rows, None] == buckets[columns]) & (
                is_long[rows, None] | is_long[columns]
            )
            eligible = np.triu(eligible, row_start - col_start + 1)
            prefix_lengths = _common_prefix_length(
                forward[:, rows], forward[:, columns], eligible
            )
            suffix_lengths = _common_prefix_length(
                backward[:, rows], backward[:, columns], eligible
            )
            row_indices, col_indices = np.nonzero(
                eligible & (prefix_lengths + suffix_lengths >= max_length - 1)
            )
            yield row_start + row_indices, col_start + col_indices, prefix_lengths[
                row_indices, col_indices
            ]


def _code_points(words: pa.Array, width: int) -> np.ndarray:
    """Return a padded code-point matrix with one column per word."""
    matrix = (
        np.array(words.to_pylist(), f"U{width}")
        .view(np.uint32)
        .reshape(-1, width)
        .T.copy()
    )
    matrix[-1, pc.utf8_length(words).to_numpy() < width] = _PADDING
    return matrix


def _common_prefix_length(
    left: np.ndarray, right: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each eligible pair of columns from ``left`` and ``right``."""
    matching = eligible.copy()
    lengths = np.zeros(eligible.shape, np.min_scalar_type(2 * len(left)))
    for left_chars, right_chars in zip(left, right):
        matching &= left_chars[:, None] == right_chars
        if not matching.any():
            break
        lengths += matching
    return lengths

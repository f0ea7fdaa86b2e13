"""A minimal perfect hash for 128-bit keys, built level by level (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap. A key with no collision sets its bit, and colliding keys move on to
the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

import math

import numpy as np

from crowdtide.llm.words import lengths_to_offsets, mix64

# With this many cells per remaining key, each level places about 60% of its keys.
_CELLS_PER_KEY = 2


class PerfectHash:
    """Maps each of n distinct keys to a unique slot from 0 to n - 1. ``keys`` stores them in slot order.

    A key is a row of two unsigned 64-bit integers. The input may contain duplicates.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed, remaining = [keys[:0]], keys
        while len(remaining):
            n_cells = 64 * math.ceil(_CELLS_PER_KEY * len(remaining) / 64)
            cells = _hash_to_cells(remaining, len(self._levels), n_cells)
            cell_keys = np.zeros((n_cells, 2), np.uint64)
            has_single_key = np.zeros(n_cells, bool)
            cell_keys[cells], has_single_key[cells] = remaining, True
            # Compare full keys so that duplicates do not count as collisions and distinct keys never share a slot.
            has_single_key[cells[(cell_keys[cells] != remaining).any(axis=1)]] = False
            bitmap = np.packbits(has_single_key, bitorder="little").view("<u8")
            self._levels.append(
                (
                    bitmap,
                    sum(map(len, placed))
                    + lengths_to_offsets(np.bitwise_count(bitmap)),
                )
            )
            placed.append(cell_keys[has_single_key])
            remaining = remaining[~has_single_key[cells]]
        self.keys = np.concatenate(placed)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, verified against the stored key. Raise ``KeyError`` for an unknown key."""
        slots = np.zeros(len(keys), np.int64)
        remaining = np.arange(len(keys))
        for level, (bitmap, ranks) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _hash_to_cells(keys[remaining], level, 64 * len(bitmap)), 64
            )
            prefix_bits = bitmap[word_index] << (63 - bit_index).view(np.uint64)
            is_set = prefix_bits.view(np.int64) < 0
            slots[remaining[is_set]] = (
                ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            remaining = remaining[~is_set]
        if len(remaining) or (self.keys[slots] != keys).any():
            raise KeyError("A key is not among those that the hash was built for.")
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_cells)
    ).view(np.int64)

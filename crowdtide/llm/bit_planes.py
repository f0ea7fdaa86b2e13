"""Bit-sliced Hamming distance between 64-bit fingerprints, processing 64 pairs per machine instruction.

Fingerprints are stored as bit planes: word ``w`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block ``w``.
Query-to-block distances are also bit-sliced, with one word per counter bit. Carry-save adders accumulate the differing
bits, and a block is pruned as soon as all its distances exceed the radius.
"""

import itertools

import numpy as np

BITS = 64

_ONES = ~np.uint64(0)

# Minimum counter width. Three bits accumulate eight planes per batch, after which blocks beyond the radius are pruned.
_MIN_DIGITS = 3


class BitPlanes:
    """A bit-sliced fingerprint index for batch Hamming distance queries. Requires at least one fingerprint."""

    def __init__(self, fingerprints: np.ndarray):
        self.size = len(fingerprints)
        bits = to_bits(np.pad(fingerprints, (0, -self.size % BITS), mode="edge"))
        self.planes = from_bits(bits.T.reshape(-1, BITS)).reshape(BITS, -1)
        # Process the highest-variance planes first to prune blocks as early as possible.
        self.order = np.argsort(np.abs(bits.mean(axis=0) - 0.5))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within Hamming distance ``radius`` (must be < 64)."""
        query_masks = to_bits(queries).T * _ONES
        query, block = np.divmod(
            np.arange(len(queries) * self.planes.shape[1]), self.planes.shape[1]
        )
        # Initialize the counters so that they overflow exactly when the distance exceeds the radius.
        counter_bits = max(radius.bit_length(), _MIN_DIGITS)
        initial_count = (1 << counter_bits) - 1 - radius
        counters = [
            np.full(len(query), _ONES * (initial_count >> bit & 1))
            for bit in range(counter_bits)
        ]
        overflow = np.zeros(len(query), np.uint64)
        for planes in self.order.reshape(-1, 1 << counter_bits):
            overflow |= _count(
                [
                    self.planes[plane][block] ^ query_masks[plane][query]
                    for plane in planes
                ],
                counters,
            )
            active = np.flatnonzero(overflow != _ONES)
            query, block, overflow, *counters = (
                values[active] for values in (query, block, overflow, *counters)
            )
        row, lane = np.nonzero(to_bits(~overflow))
        match_indices = block[row] * BITS + lane
        return (
            query[row][match_indices < self.size],
            match_indices[match_indices < self.size],
        )


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into unsigned 64-bit words. Inverse of ``to_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def _count(addends: list[np.ndarray], counters: list[np.ndarray]) -> np.ndarray:
    """Add ``2 ** len(counters)`` planes to the counters and return the overflow. Each bit halves the carry count."""
    for bit in range(len(counters)):
        carries = []
        for left, right in itertools.batched(addends, 2):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & counters[bit])
            counters[bit] ^= partial_sum
        addends = carries
    return addends[0]

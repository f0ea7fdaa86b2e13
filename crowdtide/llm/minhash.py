"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010).

Two sets have the same minimum under a random hash with a probability that is their Jaccard similarity. Keeping only the
low b bits of each minimum makes a signature 64 / b times smaller. Unequal minima then agree by chance once in 2^b
times, which the estimate corrects for.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide.llm.words import LOWERCASE_TABLE, Words, lengths_to_offsets, mix64


@dataclass(frozen=True)
class MinHash:
    """What makes two texts similar, and how such pairs are searched for.

    Texts are similar if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of ``min_percent``
    or more. A pair is a candidate if all ``band_rows`` minima agree in one of ``bands`` bands; at exactly 80% the
    defaults miss 3 pairs in a million, and far fewer above. The estimate from ``bits`` bits per minimum then discards
    candidates, but a similar pair with a probability of at most ``estimate_risk``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 2
    estimate_risk: float = 1e-6
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of minima."""
        return self.bands * self.band_rows

    @property
    def plane_words(self) -> int:
        """The 64-bit words that hold one bit of every minimum. A signature is ``bits`` such planes."""
        return math.ceil(self.size / 64)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes. A text of too few words is one shingle."""
        words = Words(texts, LOWERCASE_TABLE)
        widths = np.minimum(words.counts, self.shingle_words).tolist()
        windows = dict(words.windows(set(widths) - {0})) | {0: np.zeros(0, np.uint64)}
        sets = []
        for first, end, width in zip(
            words.first.tolist(), words.first[1:].tolist(), widths
        ):
            hashes = np.sort(windows[width][first : end - width + 1])
            repeats = hashes[1:] == hashes[:-1]
            sets.append(hashes[np.append(True, ~repeats)] if repeats.any() else hashes)
        return sets

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """A row of band keys and a packed signature for each set. Those of an empty set mean nothing."""
        edges = lengths_to_offsets([len(shingles) for shingles in sets])
        filled = np.flatnonzero(np.diff(edges))
        values = (mix64(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
        starts = edges[filled]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.size, dtype=np.uint32
            )
            | 1
        )
        smallest = np.zeros((len(sets), self.size), np.uint64)
        permuted = np.empty_like(values)
        for column, multiplier in enumerate(multipliers):
            smallest[filled, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # The low bits of a product are weak, so each minimum is scrambled, in a way of its own, before they are taken.
        minima = mix64(
            smallest | np.arange(self.size, dtype=np.uint64) << np.uint64(32)
        )

        keys = minima.reshape(len(sets), self.bands, self.band_rows).sum(axis=2)
        planes = np.zeros((len(sets), self.bits, 64 * self.plane_words), np.uint8)
        for bit in range(self.bits):
            planes[:, bit, : self.size] = minima >> np.uint64(bit) & np.uint64(1)
        return keys.view(np.int64), np.packbits(planes, axis=2).reshape(
            len(sets), -1
        ).view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The estimated similarity of signatures, whose words are the last axis of two arrays that broadcast."""
        unequal = 0
        for planes in self._words_by_plane():
            differences = reduce(
                np.bitwise_or, (left[..., word] ^ right[..., word] for word in planes)
            )
            unequal += np.bitwise_count(differences.view(np.uint64)).astype(np.int32)
        return self._corrected(unequal)

    def estimate_column(self, left: Column, right: Column) -> Column:
        """``estimate`` for two columns of signatures."""
        differences = (
            reduce(
                lambda a, b: a.bitwiseOR(b),
                (left[word].bitwiseXOR(right[word]) for word in planes),
            )
            for planes in self._words_by_plane()
        )
        return self._corrected(sum(map(F.bit_count, differences)))

    def lowest_estimate(self) -> float:
        """The estimate that a similar pair falls below with a probability of at most ``estimate_risk``."""
        differ = (1 - self.min_percent / 100) * (1 - 0.5**self.bits)
        chances = (
            math.comb(self.size, k) * differ**k * (1 - differ) ** (self.size - k)
            for k in range(self.size + 1)
        )
        most = sum(
            total < 1 - self.estimate_risk for total in itertools.accumulate(chances)
        )
        return self._corrected(most + 0.5)

    def similar(
        self, shared: Column | np.ndarray, sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Whether two sets are similar, given the size of their intersection and the sum of their sizes."""
        return (100 + self.min_percent) * shared >= self.min_percent * sizes

    def _corrected(
        self, unequal: Column | np.ndarray | float
    ) -> Column | np.ndarray | float:
        return 1 - unequal / (self.size * (1 - 0.5**self.bits))

    def _words_by_plane(self) -> list[range]:
        return [
            range(word, self.bits * self.plane_words, self.plane_words)
            for word in range(self.plane_words)
        ]

"""Vectorized word tokenization and hashing for batches of UTF-8 encoded texts."""

import copy
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import xxhash

WHITESPACE = string.whitespace.encode()
UPPER = string.ascii_uppercase.encode()
LOWER = string.ascii_lowercase.encode()
DIGITS = string.digits.encode()
_NOT_ALPHANUMERIC = bytes(
    byte for byte in range(128) if byte not in UPPER + LOWER + DIGITS
)

# Translation tables define the tokenization: they map delimiters to a space and normalize all other bytes.
CASE_PRESERVING_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_TABLE = bytes.maketrans(UPPER + WHITESPACE, LOWER + b" " * len(WHITESPACE))
ALPHANUMERIC_TABLE = bytes.maketrans(
    UPPER + _NOT_ALPHANUMERIC, LOWER + b" " * len(_NOT_ALPHANUMERIC)
)

# SplitMix64 constants: the golden ratio increment and the two finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit word.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorized over 8-byte chunks. The rare words above this length are hashed individually.
_LONG_WORD_BYTES = 64


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` begins at byte ``offsets[t]`` and contains ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_PRESERVING_TABLE
    ):
        self.data = _join_with_padding(texts, translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(prefixes + lengths.view(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_view[
                self.starts[pending] + offset
            ] & BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, widths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the n-gram hashes starting at every word, valid only where ``remaining >= width``."""
        ngram_hashes, prev_width = self.hashes, 1
        for width in sorted(widths):
            for offset in range(prev_width, width):
                ngram_hashes = ngram_hashes * _GOLDEN_GAMMA
                ngram_hashes[:-offset] += self.hashes[offset:]
            prev_width = width
            yield width, ngram_hashes

    def window(self, width: int) -> np.ndarray:
        """Return the n-gram hashes from ``windows`` for a single width."""
        return next(self.windows([width]))[1]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])

    def bag(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a hashed bag of words over ``2 ** bits`` buckets in CSR format: (row offsets, buckets, counts)."""
        keys = self.owners << bits | (self.hashes >> np.uint64(64 - bits)).view(
            np.int64
        )
        keys, counts = np.unique(keys, return_counts=True)
        return (
            np.searchsorted(keys, np.arange(len(self.first)) << bits),
            keys & ((1 << bits) - 1),
            counts,
        )

    def respelled(self, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        """Return a copy normalized with another translation table, which must use the same delimiters."""
        normalized = copy.copy(self)
        normalized.data = _join_with_padding(texts, translation_table)
        vars(normalized).pop("hashes", None)
        return normalized

    def spelled(self, text_idx: int) -> bytes:
        """Return the normalized words of a text, joined by single spaces."""
        return b" ".join(
            self.data[self.offsets[text_idx] : self.offsets[text_idx + 1]].split()
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive ``offsets``, which must cover all rows. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def count_bytes(texts: Sequence[bytes], byte_set: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.array(
        [
            np.count_nonzero(np.frombuffer(text.translate(table), bool))
            for text in texts
        ],
        np.int64,
    )


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def _join_with_padding(texts: Sequence[bytes], translation_table: bytes) -> bytes:
    """Join texts with spaces and normalize them, padding so that an 8-byte read from any word stays in bounds."""
    return b" ".join([b"", *texts, b" " * 8]).translate(translation_table)

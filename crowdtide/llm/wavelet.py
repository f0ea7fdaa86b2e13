"""Token shard file format: a block-compressed wavelet matrix.

Tokens are assigned integer codes in order of descending frequency. Bit plane 0 stores the most significant bit of each
code. Each subsequent plane stores the next bit, after a stable partition of the codes on the previous bit (zeros
first). Access and count queries traverse the planes top-down; locate queries then traverse them bottom-up.

A file contains the Zstandard-compressed blocks of each plane, a footer, the footer length and ``MAGIC``. The footer
stores each block's byte offset and cumulative popcount, so rank and select decompress only the blocks they need.
"""

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from crowdtide.llm.words import lengths_to_offsets

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16

_TRAILER, _TRAILER_BYTES = "<Q8s", 16


def write_wavelet_matrix(
    sink: pa.NativeFile, tokens: np.ndarray, **extras: np.ndarray
) -> None:
    """Write token IDs as a wavelet matrix, storing any ``extras`` arrays in the footer."""
    frequencies = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    for start in range(0, len(tokens), 16 * BLOCK_BITS):
        frequencies += np.bincount(
            tokens[start : start + 16 * BLOCK_BITS], minlength=len(frequencies)
        )
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate(
        [token_to_code.take(block) for block in _split_into_blocks(tokens)]
    )

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    sizes, ones_before = [], []
    for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
        zeros, ones = [], []
        for block in _split_into_blocks(codes):
            bits = (block & (1 << shift)) != 0
            sizes.append(sink.write(compress(np.packbits(bits, bitorder="little"))))
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
        ones_before.append(lengths_to_offsets([len(part) for part in ones]))
        np.concatenate(zeros + ones, out=codes)

    footer = io.BytesIO()
    metadata = {
        "size": len(tokens),
        "offsets": lengths_to_offsets(sizes),
        "ones_before": np.array(ones_before),
    }
    np.savez_compressed(footer, alphabet=alphabet.astype("<u4"), **metadata, **extras)
    sink.write(footer.getvalue() + struct.pack(_TRAILER, footer.tell(), MAGIC))


class BitPlane:
    """A single bit plane of a wavelet matrix, with vectorized rank and select queries."""

    def __init__(
        self,
        source: pa.NativeFile,
        size: int,
        offsets: np.ndarray,
        ones_before: np.ndarray,
    ):
        self.source = source
        self.size = size
        self.offsets = offsets
        self.ones_before = ones_before
        self.zeros_before = (
            np.minimum(np.arange(len(ones_before)) * BLOCK_BITS, size) - ones_before
        )
        self.zeros = int(self.zeros_before[-1])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def bits(self, block: int) -> np.ndarray:
        """Return a block's bits as a boolean array."""
        count = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        return np.unpackbits(
            np.frombuffer(self._bytes(block), np.uint8), count=count, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        ranks = np.zeros(len(positions), np.int64)
        for block, indices in _group_by_block(positions // BLOCK_BITS):
            words = np.frombuffer(
                self._bytes(block).ljust(BLOCK_BITS // 8, b"\0"), "<u8"
            )
            word_idx, bit_idx = np.divmod(positions[indices] % BLOCK_BITS, 64)
            partial = np.bitwise_count(
                words[word_idx]
                & ((np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1))
            )
            ranks[indices] = (
                self.ones_before[block]
                + lengths_to_offsets(np.bitwise_count(words))[word_idx]
                + partial
            )
        return ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        base_ranks = self.ones_before if bit else self.zeros_before
        positions = np.zeros(len(ranks), np.int64)
        for block, ix in _group_by_block(
            np.searchsorted(base_ranks, ranks, "right") - 1
        ):
            positions[ix] = (
                block * BLOCK_BITS
                + np.flatnonzero(self.bits(block) == bit)[ranks[ix] - base_ranks[block]]
            )
        return positions

    def _bytes(self, block: int) -> bytes:
        start, end = self.offsets[block : block + 2].tolist()
        return self._decompress(self.source.read_at(end - start, start))


class WaveletMatrix:
    """Reader for an open token shard. ``footer`` holds the shard metadata and any extra arrays written with it."""

    def __init__(self, source: pa.NativeFile):
        end = source.size() - _TRAILER_BYTES
        footer_length, magic = (
            struct.unpack(_TRAILER, source.read_at(_TRAILER_BYTES, end))
            if end > 0
            else (0, b"")
        )
        if magic != MAGIC:
            raise ValueError("Not a token shard, or one that was cut short.")
        self.footer = dict(
            np.load(io.BytesIO(source.read_at(footer_length, end - footer_length)))
        )
        self.size, self.alphabet = int(self.footer["size"]), self.footer["alphabet"]
        self.planes = [
            BitPlane(
                source,
                self.size,
                self.footer["offsets"][depth * (len(ones_before) - 1) :],
                ones_before,
            )
            for depth, ones_before in enumerate(self.footer["ones_before"])
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < self.size:
            raise IndexError(
                f"A position is outside the {self.size} tokens of the shard."
            )
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ranks, next_ranks = plane.rank(
                np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, plane.zeros + ranks, positions - ranks
            )
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        low, high = self._descend(token, start, end)
        return int(high - low)

    def locate(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the positions of a token in ``[start, end)``, in ascending order."""
        positions = np.arange(*self._descend(token, start, end))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full token sequence by inverting each plane's stable partition, bottom-up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        merged = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self.planes)):
            zeros = codes[: plane.zeros]
            ones = codes[plane.zeros :]
            ones |= 1 << shift
            for block, target in enumerate(_split_into_blocks(merged)):
                bits = plane.bits(block)
                target[np.flatnonzero(~bits)] = zeros[
                    plane.zeros_before[block] : plane.zeros_before[block + 1]
                ]
                target[np.flatnonzero(bits)] = ones[
                    plane.ones_before[block] : plane.ones_before[block + 1]
                ]
            codes, merged = merged, codes
        return np.concatenate(
            [self.alphabet.take(block) for block in _split_into_blocks(codes)]
        )

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs for a token's code, or an empty list if the token is absent."""
        max_shift = len(self.planes) - 1
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            (plane, code >> (max_shift - depth) & 1)
            for code in codes
            for depth, plane in enumerate(self.planes)
        ]

    def _descend(self, token: int, start: int, end: int | None) -> np.ndarray:
        """Map a token's occurrences in ``[start, end)`` to their contiguous range at the leaf level."""
        path = self._path(token)
        bounds = np.clip(
            [start, max(start, self.size if end is None else end)],
            0,
            self.size if path else 0,
        )
        for plane, bit in path:
            ranks = plane.rank(bounds)
            bounds = plane.zeros + ranks if bit else bounds - ranks
        return bounds


def _split_into_blocks(values: np.ndarray) -> list[np.ndarray]:
    """Split an array into block views. The last is never full, so the past-the-end position also maps to a block."""
    return [
        values[start : start + BLOCK_BITS]
        for start in range(0, len(values) + 1, BLOCK_BITS)
    ]


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks, kind="stable")
    unique_blocks, group_starts = np.unique(blocks[order], return_index=True)
    return zip(unique_blocks.tolist(), np.split(order, group_starts[1:]))

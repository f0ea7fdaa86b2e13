"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently. Text can
therefore be split wherever that regex is guaranteed to split it, and each piece's ids can be cached. Other tokenizers
fall back to encoding whole texts.
"""

import codecs
import json
import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crowdtide.llm.words import (
    DIGITS,
    BYTE_PREFIX_MASKS,
    LOWER,
    UPPER,
    WHITESPACE,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

# The regex always splits between a visible character and ASCII whitespace (bit 0), and between an ASCII letter or
# digit and ASCII punctuation (bit 1). A split requires a common bit in the flags of the bytes before and after it.
_BEFORE_SPLIT_FLAGS = bytes(
    0b11 if byte in UPPER + LOWER + DIGITS else byte > ord(" ") for byte in range(256)
)
_AFTER_SPLIT_FLAGS = bytes(
    0b10 if chr(byte) in string.punctuation else byte in WHITESPACE
    for byte in range(256)
)

# UTF-8 lead bytes of all non-ASCII whitespace, mapped to the character's length in bytes.
_SPACE_LEAD_BYTE_WIDTHS = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}

# Matches a piece that the pre-tokenizer does not split further.
_PLAIN_WORD_PATTERN = r"\A ?\pL+\z"

# Byte-level BPE alphabet: printable bytes map to themselves, and the rest to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# The cache is direct-mapped. A key is three 64-bit words, with the piece length in the last byte.
# Hashing touches every memory page after only a few texts, so each worker holds the full cache: 24 MB with 16-bit ids.
_CACHE_BITS = 19
_MAX_PIECE_BYTES = 23
_MAX_PIECE_IDS = 10

# After each hit, an entry survives this many eviction attempts, so that rare words do not evict frequent ones.
_CACHE_SECOND_CHANCES = 3


class Encoder:
    """Encoder for a JSON tokenizer ``definition``. The tokenizer and cache are initialised lazily on each worker."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_are_safe = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
        )
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the per-text offsets. Adds no special tokens."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        if not self._cuts_are_safe:
            return _flatten([self._encode_whole(text.decode()) for text in texts])
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        data = b"".join([*texts, bytes(_MAX_PIECE_BYTES + 1)])
        splits = self._cuts(data, texts, text_offsets)
        ids, piece_offsets = self._encode_pieces(data, splits)
        return ids, piece_offsets[np.searchsorted(splits, text_offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cache arrays holding each slot's piece key, token count, token ids and remaining second chances."""
        n_slots = 1 << _CACHE_BITS
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        counts, second_chances = np.zeros((2, n_slots), np.uint8)
        return (
            np.zeros((n_slots, 3), np.uint64),
            counts,
            np.zeros(n_slots * _MAX_PIECE_IDS, id_dtype),
            second_chances,
        )

    def _cuts(
        self, data: bytes, texts: Sequence[bytes], text_offsets: np.ndarray
    ) -> np.ndarray:
        before, after = (
            np.frombuffer(data.translate(flags), np.uint8)
            for flags in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
        )
        is_split = np.append(
            True, (before[: text_offsets[-1]] & after[1 : text_offsets[-1] + 1]) > 0
        )
        for lead_byte in (byte for byte in _SPACE_LEAD_BYTE_WIDTHS if byte in data):
            is_split[
                np.flatnonzero(np.frombuffer(data, np.uint8) == lead_byte)
                + _SPACE_LEAD_BYTE_WIDTHS[lead_byte]
            ] = False
        # The library extracts added tokens before pre-tokenizing, so texts that contain one must not be split.
        for token in (token for token in self._added_tokens if token in data):
            for text_idx in (
                text_idx for text_idx, text in enumerate(texts) if token in text
            ):
                is_split[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_pieces(
        self, data: bytes, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cached_keys, cached_counts, cached_ids, second_chances = self._cache
        keys, slots = _build_cache_keys(data, splits)
        key_diff = cached_keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2])
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(slots),
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        unique_misses = pieces.take(misses).dictionary_encode()
        new_ids, new_offsets = self._ask_library(unique_misses.dictionary)
        dict_indices = unique_misses.indices.to_numpy()

        counts = cached_counts.take(slots).astype(np.int64)
        counts[misses] = np.diff(new_offsets)[dict_indices]
        offsets = lengths_to_offsets(counts)
        ids = cached_ids.take(
            concat_ranges(slots * _MAX_PIECE_IDS, counts), mode="clip"
        )
        ids[concat_ranges(offsets[misses], counts[misses])] = new_ids[
            concat_ranges(new_offsets[dict_indices], counts[misses])
        ]

        second_chances[np.delete(slots, misses)] = _CACHE_SECOND_CHANCES
        cacheable = misses[
            (splits[misses + 1] - splits[misses] <= _MAX_PIECE_BYTES)
            & (counts[misses] <= _MAX_PIECE_IDS)
        ]
        candidate_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        evictable = second_chances[candidate_slots] == 0
        second_chances[candidate_slots[~evictable]] -= 1
        target_slots = candidate_slots[evictable]
        admitted = cacheable[first_indices[evictable]]
        cached_keys[target_slots], cached_counts[target_slots] = (
            keys[admitted],
            counts[admitted],
        )
        cached_ids[concat_ranges(target_slots * _MAX_PIECE_IDS, counts[admitted])] = (
            ids[concat_ranges(offsets[admitted], counts[admitted])]
        )
        return ids, offsets

    def _ask_library(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces. Plain words skip pre-tokenization and go directly to the model, which is 3x as fast."""
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        tokenize = self._tokenizer.model.tokenize
        byte_level_text, _ = codecs.charmap_decode(
            "".join(texts).encode(), "strict", _BYTE_LEVEL_ALPHABET
        )
        offsets = lengths_to_offsets(pc.binary_length(pieces)).tolist()
        plain_mask = np.asarray(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN)
        ).tolist()
        return _flatten(
            [
                (
                    [token.id for token in tokenize(byte_level_text[start:end])]
                    if is_plain
                    else self._encode_whole(text)
                )
                for text, is_plain, start, end in zip(
                    texts, plain_mask, offsets, offsets[1:]
                )
            ]
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [token for ids in id_lists for token in ids], np.uint32
    ), lengths_to_offsets([len(ids) for ids in id_lists])


def _build_cache_keys(data: bytes, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key (bytes and length) and slot. Oversized pieces get a key that is never stored."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = splits[:-1]
    lengths = np.minimum(np.diff(splits), _MAX_PIECE_BYTES + 1)
    keys = np.zeros((len(starts), 3), np.uint64)
    keys[:, 0] = hashes = uint64_view[starts] & BYTE_PREFIX_MASKS.take(
        lengths, mode="clip"
    )
    keys[:, 2] = lengths.view(np.uint64) << np.uint64(56)
    for word_idx in (1, 2):
        long_pieces = np.flatnonzero(lengths > 8 * word_idx)
        remaining_bytes = (
            np.minimum(lengths[long_pieces], _MAX_PIECE_BYTES) - 8 * word_idx
        )
        part = uint64_view[starts[long_pieces] + 8 * word_idx] & BYTE_PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        keys[long_pieces, word_idx] |= part
        hashes[long_pieces] = mix64(hashes[long_pieces]) ^ part
    return keys, (mix64(hashes) >> np.uint64(64 - _CACHE_BITS)).view(np.int64)

"""Test vectorized word splitting and hashing against regex and pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtide.llm.frames import iter_text_chunks
from crowdtide.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_PRESERVING_TABLE,
    LOWERCASE_TABLE,
    Words,
    code_point_offsets,
)

FRAGMENTS = st.sampled_from([*"aAé1 \n\t.\0", "abcdefgh", "z" * 61])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=20).map("".join), min_size=1)
DEFINITIONS = {
    "as written": (CASE_PRESERVING_TABLE, lambda text: text.split()),
    "lower-cased": (LOWERCASE_TABLE, lambda text: text.lower().split()),
    "alphanumeric": (
        ALPHANUMERIC_TABLE,
        lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()),
    ),
}


@pytest.mark.parametrize("definition", DEFINITIONS)
@settings(deadline=None)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(definition, texts, width):
    translation_table, split = DEFINITIONS[definition]
    texts = [text.encode() for text in texts]
    words = Words(texts, translation_table)
    expected = [split(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert [words.spelled(index).split() for index in range(len(texts))] == expected

    ngrams = [
        tuple(text_words[start : start + width])
        for text_words in expected
        for start in range(len(text_words) - width + 1)
    ]
    hashes = words.window(width)[words.remaining >= width].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_includes_last_byte():
    texts = [
        b"x" * length + suffix
        for length in (7, 8, 63, 64, 5000)
        for suffix in (b"a", b"b")
    ]
    assert len(set(Words(texts).hashes)) == 10


def test_converts_byte_offsets_to_code_point_offsets():
    assert code_point_offsets(
        "aé中🙂b".encode(), np.array([0, 1, 3, 6, 10, 11])
    ).tolist() == [0, 1, 2, 3, 4, 5]


def test_chunking_does_not_split_or_drop_texts():
    texts = [None, b"abc", b"d" * 50, b"", b"ef", None]
    chunks = [
        chunk
        for _, chunk in iter_text_chunks(pa.array(texts, pa.binary()), chunk_bytes=3)
    ]
    assert chunks == [[b"", b"abc"], [b"d" * 50], [b"", b"ef", b""]]

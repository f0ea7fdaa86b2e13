"""Test token encoding, the wavelet matrix file format and search across token shards."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crowdtide.llm import encoding, jobs, token_shards
from crowdtide.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_wavelet_matrix
from tests.helpers import collect_column, configured, make_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    generate_prose,
    write_folder,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,”é中🙂1\0",
    "  ",
    "'s",
    "ll",
    "the",
    "Word",
    "x" * 23,
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(tokenizer_file().read_text())


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_with_splitting_and_caching_matches_reference_tokenizer(
    encoder, ids_of, texts
):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_cache_overflow_does_not_change_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BITS", 4)
    small_cache_encoder = encoding.Encoder(tokenizer_file().read_text())
    for text in (generate_prose(500, seed, "de") for seed in range(5)):
        assert encode_texts(small_cache_encoder, [text]) == [ids_of(text)]


def test_non_byte_level_tokenizer_encodes_unsplit_texts():
    path = tokenizer_file("word_bpe_49k.json")
    text = generate_prose(50).upper()
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert encode_texts(encoding.Encoder(path.read_text()), [text, ""]) == [
        expected,
        [],
    ]


@pytest.mark.parametrize(
    "size, alphabet", [(0, 1), (1, 1), (100, 2), (BLOCK_BITS, 256), (200_077, 200_000)]
)
def test_access_count_and_locate_match_uncompressed_array(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = np.where(
        rng.random(size) < 0.3, 0, rng.integers(alphabet, size=size)
    ).astype(np.uint32)
    sink = pa.BufferOutputStream()
    write_wavelet_matrix(sink, tokens)
    matrix = WaveletMatrix(pa.BufferReader(sink.getvalue()))
    positions = rng.permutation(size)[:500]
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in {0, alphabet, *tokens[-3:].tolist()}:
        assert np.array_equal(matrix.locate(token), np.flatnonzero(tokens == token))
        assert (
            matrix.count(token, size // 3, size // 2)
            == (tokens[size // 3 : size // 2] == token).sum()
        )
    with pytest.raises(IndexError):
        matrix.access(np.array([size]))


def test_shard_is_compressed_and_rejected_if_truncated(ids_of):
    tokens = np.array(ids_of(generate_prose(30_000)), np.uint16)
    sink = pa.BufferOutputStream()
    write_wavelet_matrix(sink, tokens)
    content = sink.getvalue()
    assert len(content) < 0.6 * tokens.nbytes
    with pytest.raises(ValueError, match="cut short"):
        WaveletMatrix(pa.BufferReader(content[:-1]))


def test_edge_case_corpus_round_trips_in_order_and_is_searchable(
    spark, tmp_path, ids_of
):
    rows = [
        (None, "no id"),
        (-5, generate_prose(120_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice."),
        (50, "twice."),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, start string",
        [(*row, "mine") for row in rows[::-1]],
    )
    shard_dir = str(tmp_path)
    tokenizer_path = str(tokenizer_file())
    assert (
        token_shards.write_token_shards(
            docs_df, shard_dir, tokenizer_path, end_id=70_000, shard_tokens=99
        ).count()
        > 1
    )
    expected = [ids_of(text) + [70_000] for _, text in rows]
    corpus_tokens = np.concatenate(expected)

    stored_docs = records(token_shards.read_documents(spark, shard_dir), "start")
    assert [row["doc_id"] for row in stored_docs] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_docs
    ] == expected
    start = stored_docs[2]["start"] - 4
    range_df = token_shards.read_range(spark, shard_dir, start, start + 9)
    assert (
        collect_column(range_df, "token", "position")
        == corpus_tokens[start : start + 9].tolist()
    )
    counts_df = token_shards.count_tokens(spark, shard_dir, [13, 60_000])
    assert collect_column(counts_df, "occurrences", "token") == [
        (corpus_tokens == 13).sum(),
        0,
    ]
    end_token_rows = records(
        token_shards.locate_token(spark, shard_dir, 70_000), "position"
    )
    assert [row["position"] for row in end_token_rows] == np.flatnonzero(
        corpus_tokens == 70_000
    ).tolist()
    assert [(row["doc_id"], row["offset"] + 1) for row in end_token_rows] == [
        (row["doc_id"], row["n_tokens"]) for row in stored_docs
    ]


def test_job_computes_start_offsets_and_checksums_across_partitions(
    spark, tmp_path, ids_of
):
    texts = [generate_prose(seed, seed, "fr") for seed in range(60)] + [None]
    data_dir = write_folder(tmp_path, documents=document_rows(texts))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = records(jobs.tokenize_documents(spark, data_dir), "doc_id")
    ids = [np.array(ids_of(text) + [0], "<u4") for text in texts]
    expected = [
        (doc_id, sum(map(len, ids[:doc_id])), len(tokens), zlib.crc32(tokens))
        for doc_id, tokens in enumerate(ids)
    ]
    assert [tuple(row.values()) for row in actual] == expected

"""Test that tokenization keeps worker memory usage low and releases memory after use."""

import mmap
import tracemalloc
import uuid
from pathlib import Path

from crowdtide.llm import encoding, token_shards
from tests.helpers import make_df
from tests.llm.corpus import generate_prose
from tests.llm.test_token_shards import tokenizer_file


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_encoder_peak_memory_is_under_40_mb():
    encoder = encoding.Encoder(tokenizer_file().read_text())
    text = generate_prose(5_000).encode()
    tracemalloc.start()
    try:
        encoder.encode([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40_000_000


def test_rare_words_do_not_evict_frequent_word_from_cache(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BITS", 2)
    encoder = encoding.Encoder(tokenizer_file().read_text())
    cache_misses = []
    original_tokenize = encoder._ask_library

    def tokenize_spy(pieces):
        cache_misses.extend(pieces.to_pylist())
        return original_tokenize(pieces)

    monkeypatch.setattr(encoder, "_ask_library", tokenize_spy)
    for start in range(0, 1000, 100):
        encoder.encode(
            [" ".join(["the", *map(str, range(start, start + 100))]).encode()]
        )
    assert cache_misses.count("the") == 1

    # The word is evicted once it is no longer used.
    for start in range(0, 1000, 100):
        encoder.encode([" ".join(map(str, range(start, start + 100))).encode()])
    encoder.encode([b"the"])
    assert cache_misses.count("the") == 2


def test_release_memory_reduces_rss_of_fragmented_heap():
    blocks = [bytearray(60_000) for _ in range(800)]
    blocks[:] = blocks[::-50]
    rss_before = resident_bytes()
    token_shards._release_memory()
    assert rss_before - resident_bytes() > 30_000_000


def test_workers_release_memory_after_reading_each_shard(
    spark, tmp_path, out, monkeypatch
):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, generate_prose(120_000)), (2, generate_prose(10))],
    )
    n_shards = token_shards.write_token_shards(
        docs_df, out, str(tokenizer_file()), shard_tokens=99
    ).count()
    original_release_memory = token_shards._release_memory

    def release_memory_spy():
        original_release_memory()
        (tmp_path / f"{uuid.uuid4().hex}.released").touch()

    monkeypatch.setattr(token_shards, "_release_memory", release_memory_spy)
    assert token_shards.read_documents(spark, out).count() == 2
    assert len(list(tmp_path.glob("*.released"))) == n_shards == 2

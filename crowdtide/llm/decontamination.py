"""Detect evaluation benchmark overlap in training text and remove the matching spans or documents.

The benchmark's normalised word n-grams are hashed into an index that is broadcast to every executor. Documents are
scanned without a shuffle, and each hash match is verified against the actual words to rule out collisions.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import (
    join_lookup,
    temp_column_name,
    to_utf8_bytes,
    with_text_columns,
)
from crowdtide.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    code_point_offsets,
    concat_ranges,
)

# Benchmark bytes per broadcast block; the index is about six times as large. Larger benchmarks need multiple scans.
MAX_BLOCK_BYTES = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)

# Slots per n-gram in the hash prefilter, which rejects most non-matching n-grams before the binary search.
_FILTER_LOAD = 16


class BenchmarkNgramIndex:
    """Index of benchmark n-grams, sorted by hash. An item shorter than ``width`` words is a single n-gram."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], width: int
    ):
        raw_words = Words(texts, ALPHANUMERIC_TABLE)
        words = Words([raw_words.spelled(item_idx) for item_idx in range(len(texts))])
        widths = np.minimum(words.counts, width)[words.owners]
        hashes = np.zeros(len(words), np.uint64)
        self.widths = np.unique(widths).tolist()
        for size, ngram_hashes in words.windows(self.widths):
            hashes[widths == size] = ngram_hashes[widths == size]
        ngram_starts = np.flatnonzero(words.remaining >= widths)
        ngram_starts = ngram_starts[np.argsort(hashes[ngram_starts], kind="stable")]

        self.item_ids = list(item_ids)
        self.data = words.data
        self.hashes = hashes[ngram_starts]
        self.items = words.owners[ngram_starts].astype(np.int32)
        self.starts = words.starts[ngram_starts].astype(np.uint32)
        self.ends = words.ends[ngram_starts + widths[ngram_starts] - 1].astype(
            np.uint32
        )
        self.filter = np.zeros(
            1 << (_FILTER_LOAD * len(ngram_starts)).bit_length(), bool
        )
        self.filter[self._slots(self.hashes)] = True

    def find(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a mask of the words covered by a benchmark n-gram, and the matching item ids by text index."""
        hit_mask = np.zeros(len(words), bool)
        items_by_text = {}
        for width, hashes in words.windows(self.widths):
            candidates = np.flatnonzero(self.filter[self._slots(hashes)])
            candidates = candidates[words.remaining[candidates] >= width]
            lows, highs = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            verified: dict[bytes, set[int]] = {}
            for word_idx, low, high in np.column_stack([candidates, lows, highs])[
                lows < highs
            ].tolist():
                ngram = b" ".join(
                    words.data[
                        words.starts[word_idx] : words.ends[word_idx + width - 1]
                    ].split()
                )
                if ngram not in verified:
                    verified[ngram] = {
                        self.items[i]
                        for i in range(low, high)
                        if self._window(i) == ngram
                    }
                if verified[ngram]:
                    hit_mask[word_idx : word_idx + width] = True
                    items_by_text.setdefault(words.owners[word_idx], set()).update(
                        verified[ngram]
                    )
        return hit_mask, {
            i: {self.item_ids[item] for item in items} - {None}
            for i, items in items_by_text.items()
        }

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.filter) - 1)

    def _window(self, ngram_idx: int) -> bytes:
        return self.data[self.starts[ngram_idx] : self.ends[ngram_idx]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 13,
    min_hit_percent: int = 5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``width``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``n_hit`` (words covered by any
    matching n-gram), ``item_ids`` (as sorted strings), ``hit_spans`` (character offsets, end exclusive) and
    ``contaminated``, which is true if ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Null text is treated as empty in both tables. Duplicate items count once, and items with a null id still match but
    are omitted from ``item_ids``. Each document row is evaluated independently. An empty benchmark flags nothing.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    n_bytes = items.agg(
        F.sum(F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / max_block_bytes)
    *prior_blocks, last_block = (
        items.filter(F.pmod(F.xxhash64("*"), n_blocks) == block)
        for block in range(n_blocks)
    )

    prior_col = temp_column_name()
    if prior_blocks:
        digest = F.sha2(to_utf8_bytes(text_col), 256)
        scans = [
            _scan_benchmark_block(docs.select(text_col), block, width, text_col).filter(
                "n_hit > 0"
            )
            for block in prior_blocks
        ]
        block_hits = [
            scan.select(digest.alias("digest"), "item_ids", "hit_spans").distinct()
            for scan in scans
        ]
        prior_hits = reduce(
            lambda a, b: a.union(b), map(runtime.materialize, block_hits)
        )
        matches = F.collect_list(F.struct("item_ids", "hit_spans")).alias(prior_col)
        docs = join_lookup(
            docs,
            runtime.materialize(prior_hits.groupBy("digest").agg(matches)),
            {"digest": digest},
        )
    scanned = _scan_benchmark_block(
        docs, last_block, width, text_col, *[prior_col] * bool(prior_blocks)
    ).drop(prior_col)
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    return scanned.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Remove benchmark contamination, preserving the input columns. ``options`` are passed to ``find_contamination``.

    ``remove="documents"`` drops contaminated documents and leaves the rest unchanged. ``remove="spans"`` keeps every
    row and removes each matching span from its text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}.")
    # Nest the input columns in a struct so that result columns with the same names cannot overwrite them.
    nested = docs.select(F.struct("*").alias("others"), F.col(text_col).alias("text"))
    annotated = find_contamination(nested, benchmark, **options)
    if remove == "documents":
        annotated = annotated.filter(~F.col("contaminated"))
    else:
        annotated = with_text_columns(
            annotated, "text", "cut string", _remove_spans, F.col("hit_spans")
        )
        annotated = annotated.withColumn("text", F.coalesce("cut", "text"))
    columns = [
        F.col("text") if name == text_col else F.col("others")[name]
        for name in docs.columns
    ]
    return annotated.select(columns).toDF(*docs.columns)


def _scan_benchmark_block(
    docs: DataFrame, items: DataFrame, width: int, text_col: str, *prior_cols: str
) -> DataFrame:
    """Scan ``docs`` against one benchmark block. ``prior_cols`` optionally names a column of prior matches to merge."""
    block = items.toArrow().to_pydict()
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkNgramIndex(block["item_id"], block["text"], width)
    )

    def scan_chunk(texts: list[bytes], prior_matches: pa.Array | None = None) -> list:
        words = Words(texts, ALPHANUMERIC_TABLE)
        hit_mask, ids_by_text = broadcast_index.value.find(words)
        for i, matches in enumerate(
            [] if prior_matches is None else prior_matches.to_pylist()
        ):
            for match in matches or []:
                ids_by_text.setdefault(i, set()).update(match["item_ids"])
                hit_mask[
                    _word_indices_in_spans(words, i, texts[i], match["hit_spans"])
                ] = True
        hit_counts = words.total(hit_mask)
        spans = [
            _get_hit_spans(words, i, texts[i], hit_mask) if count else []
            for i, count in enumerate(hit_counts)
        ]
        return [
            words.counts,
            hit_counts,
            [sorted(ids_by_text.get(i, ())) for i in range(len(texts))],
            spans,
        ]

    return with_text_columns(
        docs, text_col, _FINDINGS_SCHEMA, scan_chunk, *map(F.col, prior_cols)
    )


def _get_hit_spans(
    words: Words, text_idx: int, text: bytes, hit_mask: np.ndarray
) -> list[tuple[int, int]]:
    """Return the start and end character offsets of each run of matched words in a text."""
    word_slice = slice(words.first[text_idx], words.first[text_idx + 1])
    bounds = np.flatnonzero(np.diff(hit_mask[word_slice], prepend=False, append=False))
    offsets = (
        np.column_stack(
            [
                words.starts[word_slice][bounds[0::2]],
                words.ends[word_slice][bounds[1::2] - 1],
            ]
        )
        - words.offsets[text_idx]
    )
    return [tuple(span) for span in code_point_offsets(text, offsets).tolist()]


def _word_indices_in_spans(
    words: Words, text_idx: int, text: bytes, spans: list[dict]
) -> np.ndarray:
    starts = code_point_offsets(
        text,
        words.starts[words.first[text_idx] : words.first[text_idx + 1]]
        - words.offsets[text_idx],
    )
    lows, highs = (
        np.searchsorted(starts, [span[bound] for span in spans])
        for bound in ("start", "end")
    )
    return words.first[text_idx] + concat_ranges(lows, highs - lows)


def _remove_spans(texts: list[bytes], spans: pa.Array) -> list:
    """Return each text with its spans removed, or null if it has no spans."""

    def strip_spans(content: bytes, hit_spans: list[dict]) -> str:
        text = content.decode(errors="replace")
        starts = [0, *(span["end"] for span in hit_spans)]
        ends = [*(span["start"] for span in hit_spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    return [
        [
            strip_spans(text, hit_spans) if hit_spans else None
            for text, hit_spans in zip(texts, spans.to_pylist())
        ]
    ]

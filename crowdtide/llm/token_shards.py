"""Store a corpus as a single sequence of token ids, in shards that can be searched without decoding.

Each shard is a wavelet matrix file containing whole documents. The folder's manifest lists each ``file`` with its
``n_docs``, ``n_tokens``, ``n_bytes`` and ``start``, the position of its first token in the corpus.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.encoding import Encoder
from crowdtide.llm.files import (
    resolve_output_folder,
    commit_manifest,
    create,
    read_manifest,
    task_file_name,
)
from crowdtide.llm.frames import iter_text_chunks, to_utf8_bytes
from crowdtide.llm.wavelet import WaveletMatrix, write_wavelet_matrix
from crowdtide.llm.words import lengths_to_offsets
from crowdtide.sources import filesystem
from crowdtide.sources.task_files import open_file

_SHARDS_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long, task long, start_in_task long"

# Target number of tokens per batch when reading shards.
_BATCH_TOKENS = 1 << 20


class _EncodedChunk(NamedTuple):
    tokens: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    without_id: np.ndarray


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    shard_tokens: int = 1 << 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, write them as shards in ``folder`` and return the manifest.

    Documents are written in ascending order of their integer id, each followed by ``end_id``.
    ``tokenizer_file`` is the path, on the driver, of a definition for the ``tokenizers`` library.
    A shard is closed soon after it reaches ``shard_tokens``, which bounds task memory. Documents are never truncated
    or split across shards.

    A null or empty text is encoded as just ``end_id``. Rows with a null id sort first. Rows with duplicate ids are all
    written, ordered by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as definition:
        # Workers keep broadcast values between tasks, so the encoder's cache is reused.
        encoder = spark.sparkContext.broadcast(Encoder(definition.read()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_idx, shard in enumerate(
            _fill_shards(_encode_batches(batches, encoder.value, end_id), shard_tokens)
        ):
            name = task_file_name(shard_idx, "wavelet")
            with create(folder, name) as sink:
                write_wavelet_matrix(sink, **shard._asdict())
                sizes = {
                    "n_docs": len(shard.lengths),
                    "n_tokens": len(shard.tokens),
                    "n_bytes": sink.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"file": name, **sizes, "task": partition_id, "start_in_task": start}]
            )
            start += len(shard.tokens)

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = runtime.materialize(
        sorted_texts.mapInArrow(write_partition, _SHARDS_SCHEMA)
    )

    # This unpartitioned window only processes one row per write task.
    preceding_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    offsets = task_totals.select(
        "task",
        F.coalesce(F.sum("tokens").over(preceding_tasks), F.lit(0)).alias("before"),
    )
    start = (F.col("before") + F.col("start_in_task")).alias("start")
    return commit_manifest(
        shards.join(offsets, "task").select(
            "file", start, "n_docs", "n_tokens", "n_bytes"
        ),
        folder,
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def decode_shard(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
        tokens = matrix.decode()
        doc_ids = _doc_ids(matrix)
        doc_offsets = lengths_to_offsets(matrix.footer["lengths"])
        batch_bounds = np.unique(
            np.searchsorted(
                doc_offsets, [*range(0, matrix.size, _BATCH_TOKENS), matrix.size]
            )
        )
        for first, last in zip(batch_bounds, batch_bounds[1:]):
            bounds = doc_offsets[first : last + 1]
            ids = [tokens[low:high].tobytes() for low, high in zip(bounds, bounds[1:])]
            yield {
                "doc_id": doc_ids[first:last],
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }

    return _map_shards(
        spark,
        folder,
        decode_shard,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Return the ``token`` at each ``position`` in ``[start, end)``, reading only the blocks that contain them."""

    def read_tokens(matrix: WaveletMatrix, shard_start: int) -> Iterator[dict]:
        stop = min(end - shard_start, matrix.size)
        for batch_start in range(max(start - shard_start, 0), stop, _BATCH_TOKENS):
            positions = np.arange(batch_start, min(batch_start + _BATCH_TOKENS, stop))
            yield {
                "position": shard_start + positions,
                "token": matrix.access(positions).astype(np.int64),
            }

    overlap_filter = f"start < {end} AND start + n_tokens > {start}"
    return _map_shards(
        spark, folder, read_tokens, "position long, token long", overlap_filter
    )


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in the corpus, using two rank queries per bit plane and shard."""
    token_ids = np.unique(np.array(tokens, np.int64))

    def count_in_shard(matrix: WaveletMatrix, _: int) -> Iterator[dict]:
        yield {
            "token": token_ids,
            "occurrences": np.array(
                [matrix.count(token) for token in token_ids], np.int64
            ),
        }

    shard_counts = _map_shards(
        spark, folder, count_in_shard, "token long, occurrences long"
    )
    return shard_counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def locate_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return the corpus ``position``, ``doc_id`` and ``offset`` within the document of every occurrence of a token."""

    def locate_in_shard(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
        positions = matrix.locate(token)
        doc_offsets = lengths_to_offsets(matrix.footer["lengths"])
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        doc_ids = _doc_ids(matrix).take(doc_indices)
        yield {
            "position": start + positions,
            "doc_id": doc_ids,
            "offset": positions - doc_offsets[doc_indices],
        }

    return _map_shards(
        spark, folder, locate_in_shard, "position long, doc_id long, offset long"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_EncodedChunk]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            token_ids, doc_offsets = encoder.encode(texts)
            token_ids = token_ids.astype(
                np.result_type(token_ids, np.min_scalar_type(end_id)), copy=False
            )
            doc_ids = batch["doc_id"][rows]
            id_arrays = np.array(doc_ids.fill_null(0)), np.array(doc_ids.is_null())
            yield _EncodedChunk(
                np.insert(token_ids, doc_offsets[1:], end_id),
                np.diff(doc_offsets) + 1,
                *id_arrays,
            )


def _fill_shards(
    chunks: Iterator[_EncodedChunk], shard_tokens: int
) -> Iterator[_EncodedChunk]:
    for first_chunk in chunks:
        buffer = [first_chunk]
        n_tokens = len(first_chunk.tokens)
        while n_tokens < shard_tokens and (chunk := next(chunks, None)):
            buffer.append(chunk)
            n_tokens += len(chunk.tokens)
        shard = _EncodedChunk(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        yield shard


def _map_shards(
    spark: SparkSession,
    folder: str,
    read: Callable[[WaveletMatrix, int], Iterator[dict]],
    schema: str,
    where: str = "true",
) -> DataFrame:
    """Apply ``read`` to each shard and its start position, with roughly one shard per task."""
    folder = filesystem.qualify_path(spark, folder)
    shards = read_manifest(spark, folder).filter(where)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with open_file(f"{folder}/{shard['file']}") as source:
                yield from map(
                    pa.record_batch, read(WaveletMatrix(source), shard["start"])
                )
            _release_memory()

    return shards.repartition(max(shards.count(), 1)).mapInArrow(read_partition, schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold it through later jobs."""
    pa.default_memory_pool().release_unused()
    # glibc retains memory freed by NumPy and by an earlier task's tokenizer until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _doc_ids(matrix: WaveletMatrix) -> pa.Array:
    return pa.array(matrix.footer["doc_ids"], mask=matrix.footer["without_id"])

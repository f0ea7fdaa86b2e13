"""DataFrame helpers shared by the corpus operators: batched text UDFs, lookup joins and sampling."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crowdtide import runtime
from crowdtide.llm.words import lengths_to_offsets
from crowdtide.operators.skew import salted_join

# Target size of a text chunk, chosen so that its working arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

# Maximum size of a lookup table in a broadcast join.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Upper bound on the size of an array element that is a number or a struct of up to three numbers.
_ELEMENT_BYTES = 48


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, values) chunks of a binary column, treating null as empty. Texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes)), len(texts)
        )
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]
        start = end


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    chunk_fn: Callable[..., Sequence],
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``chunk_fn`` to chunks of UTF-8 texts and their ``extra_cols`` values.

    Only those input columns are serialised to Python, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def evaluate(*inputs: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for rows, texts in iter_text_chunks(inputs[0], chunk_bytes):
            columns = chunk_fn(texts, *(extra[rows] for extra in inputs[1:]))
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    result_col = temp_column_name()
    computed = docs.withColumn(
        result_col, text_udf(to_utf8_bytes(text_col), *extra_cols)
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def list_array(values: np.ndarray, edges: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from flat values and their list offsets (``edges``), or from the rows of a matrix."""
    edges = np.arange(len(values) + 1) * values.shape[1] if edges is None else edges
    return pa.ListArray.from_arrays(edges.astype(np.int32), values.ravel())


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat, materialized table if it fits the size limit. Otherwise a join shuffles it."""
    return F.broadcast(stored) if _fits_broadcast(stored) else stored


def skew_safe_join(
    rows: DataFrame, stored: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a flat, materialized table without sending all rows of a hot key to one task.

    The table is broadcast if it fits the size limit. Otherwise hot keys are salted with a hash of ``salt_col``.
    """
    if _fits_broadcast(stored):
        return rows.join(F.broadcast(stored), key, how)
    return salted_join(rows, stored, key, salt_col, rows, how)


def prepare_document_lookup(stored: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table that will be joined to full documents.

    The table is broadcast if it fits the size limit, so the texts are not shuffled. Otherwise a shuffle hash join
    avoids sorting them. The table's array columns must contain only small, fixed-size elements.
    """
    return (
        F.broadcast(stored) if _fits_broadcast(stored) else stored.hint("shuffle_hash")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: dict[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality, adding the lookup's non-key columns."""
    aliases = {name: temp_column_name() for name in lookup.columns}
    join_conditions = [
        value.eqNullSafe(F.col(aliases[name])) for name, value in keys.items()
    ]
    joined = rows.join(lookup.toDF(*aliases.values()), join_conditions, how)
    value_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in keys
    }
    return (joined.withColumns(value_cols) if value_cols else joined).drop(
        *aliases.values()
    )


def filter_kept_documents(
    docs: DataFrame, marks: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents flagged ``kept`` in ``marks``, matched on ``doc_id`` and ``text_hash`` and deduplicated."""
    mark_counts = marks.groupBy("doc_id", "text_hash", "kept").count()
    # Most documents pass through unchanged, so the lookup holds only the dropped and duplicated ones.
    exceptions = runtime.materialize(
        mark_counts.where("NOT kept OR count > 1").drop("count")
    )
    join_keys = {"doc_id": F.col(id_col), "text_hash": F.xxhash64(text_col)}
    unique_docs = join_lookup(
        docs, prepare_document_lookup(exceptions.drop("kept")), join_keys, "left_anti"
    )
    duplicates = exceptions.where("kept").drop("kept")
    if duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(
            docs, prepare_document_lookup(duplicates), join_keys, "left_semi"
        ).dropDuplicates([id_col, text_col])
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by id hash and add their columns from ``labels``.

    Both inputs are deduplicated by id, keeping the greatest label row and the document with the highest content hash.
    Rows with a null id are excluded.
    """
    matched_labels = labels.join(docs.select(id_col), id_col, "left_semi")
    deduplicated_labels = (
        matched_labels.groupBy(id_col)
        .agg(F.max(F.struct("*")).alias("_row"))
        .select("_row.*")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64(id_col), id_col).limit(
        max_rows
    )
    examples = join_lookup(
        docs, F.broadcast(sampled_labels), {id_col: F.col(id_col)}, "inner"
    )
    return (
        examples.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.xxhash64("*")).alias("_row"))
        .select("_row.*")
    )


def _fits_broadcast(stored: DataFrame) -> bool:
    varlen_cols = [
        name for name, dtype in stored.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in varlen_cols),
        F.lit(16 * len(stored.columns)),
    )
    array_sizes = [
        F.coalesce(F.array_size(name), F.lit(0))
        for name, dtype in stored.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (_ELEMENT_BYTES * size.cast("long") for size in array_sizes), row_bytes
    )
    return (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES

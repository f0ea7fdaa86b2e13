"""Remove boilerplate lines, such as menus and licence notices, using only built-in Spark functions.

Duplicate detection never shuffles document text. Lines are hashed, range-partitioned by hash, and sorted by document
and position, so the first occurrence of each line precedes its duplicates. Only a bitmap of the lines to keep is joined
back to each document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import prepare_document_lookup, join_lookup, temp_column_name

# Use two 64-bit hashes, because a single one would have collisions on a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]

# A hash is salted if its line count exceeds this value or half the average partition size, whichever is larger.
MIN_RUN_LINES = 100


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document that has lines to drop.

    Bitmaps are run-length encoded as the zero-based ``start`` and the ``length`` of each range of kept lines. The last
    range has a null length and extends to the end of the document.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_chars``
    characters that appears in at least ``min_docs`` documents is kept only in the document with the largest id.
    """
    lines = runtime.materialize(_line_hashes(docs, min_chars, id_col, text_col))
    skewed_hashes = F.broadcast(runtime.materialize(_find_skewed_hashes(lines)))
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id", "position"), "runs"), F.lit(0))
    salted_lines = lines.join(skewed_hashes, _HASH_COLUMNS, "left").select(
        *lines.columns, salt.alias("run")
    )

    # The windows reuse the range partitioning and share one sort.
    bucket_window = Window.partitionBy(*_HASH_COLUMNS, "run").orderBy(
        F.desc_nulls_last("doc_id"), "position"
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_doc = (
        ~F.lag(F.struct("doc_id")).over(bucket_window).eqNullSafe(F.struct("doc_id"))
    )
    line_stats = (
        salted_lines.repartitionByRange(*_HASH_COLUMNS, "run")
        .withColumns(
            {
                "first_doc": F.first("doc_id").over(bucket_window),
                "opens_doc": is_new_doc,
            }
        )
        .withColumn("n_docs", F.count_if("opens_doc").over(unbounded_window))
        .join(skewed_hashes, _HASH_COLUMNS, "left")
    )
    is_common = F.coalesce("hot_docs", "n_docs") >= min_docs
    duplicates = line_stats.filter(
        is_common
        & ~F.col("doc_id").eqNullSafe(F.coalesce("hot_first_doc", "first_doc"))
    )
    positions = duplicates.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )
    return positions.select(
        "doc_id", "text_hash", _kept_line_ranges(F.col("dropped")).alias("keep")
    )


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Filter each document's lines by its bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    The bitmaps are saved first to measure their size. If they are small enough to broadcast, no text is shuffled.
    """
    bitmap_col = temp_column_name()
    lines_col = temp_column_name()
    kept_col = temp_column_name()
    lookup = prepare_document_lookup(
        runtime.saved(bitmaps).withColumnRenamed("keep", bitmap_col)
    )
    joined = join_lookup(
        docs, lookup, {"doc_id": F.col(id_col), "text_hash": F.xxhash64(text_col)}
    )
    slices = F.transform(
        bitmap_col,
        lambda run: F.slice(
            lines_col, run["start"] + 1, F.coalesce(run["length"], F.size(lines_col))
        ),
    )
    output_cols = {
        text_col: F.when(F.col(bitmap_col).isNull(), F.col(text_col)).otherwise(
            F.array_join(kept_col, "\n")
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": (F.size(lines_col) - F.size(kept_col)).cast("long"),
    }
    split_docs = joined.withColumn(lines_col, _lines(text_col)).withColumn(
        kept_col, F.coalesce(F.flatten(slices), lines_col)
    )
    return split_docs.withColumns(output_cols).drop(bitmap_col, lines_col, kept_col)


def drop_common_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Find common lines with ``build_keep_bitmaps`` and remove them with ``apply_keep_bitmaps``. No rows are dropped.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same id count as one document, as
    do all rows with a null id, which ranks below every other id. Empty input returns no rows. Existing ``n_lines`` and
    ``n_dropped`` columns are overwritten.
    """
    bitmaps = build_keep_bitmaps(
        docs, min_chars=min_chars, min_docs=min_docs, id_col=id_col, text_col=text_col
    )
    return apply_keep_bitmaps(docs, bitmaps, id_col=id_col, text_col=text_col)


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")


def _line_hashes(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col),
    )
    lines = texts.select(
        "doc_id", "text_hash", F.posexplode(_lines(text_col)).alias("position", "line")
    )
    trimmed = lines.withColumn(
        "line", F.btrim("line", F.lit(string.whitespace))
    ).withColumn("chars", F.length("line"))
    # ``lower`` is much faster than ``translate`` but also changes letters outside A-Z, so use it only on ASCII lines.
    is_ascii = F.col("chars") == F.octet_length("line")
    ascii_lowercased = F.translate(
        "line", string.ascii_uppercase, string.ascii_lowercase
    )
    dedup_key = F.when(is_ascii, F.lower("line")).otherwise(ascii_lowercased)
    keyed_lines = trimmed.filter(F.col("chars") >= min_chars).withColumn(
        "key", dedup_key
    )
    hash_cols = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return keyed_lines.select(*hash_cols, "doc_id", "text_hash", "position")


def _find_skewed_hashes(lines: DataFrame) -> DataFrame:
    """Return the hashes too frequent for one task, with their salt bucket counts and aggregates across all buckets.

    Skew is detected from a sample, which affects only load balancing. There are at most about two skewed hashes per
    partition.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines_per_bucket = max(lines.count() / (2 * n_partitions), MIN_RUN_LINES)
    sample_counts = (
        lines.sample(MIN_RUN_LINES / lines_per_bucket, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > MIN_RUN_LINES)
        .orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(4 * n_partitions)
    )
    bucket_counts = hot_keys.select(
        *_HASH_COLUMNS, F.ceil(F.col("count") / MIN_RUN_LINES).alias("runs")
    )
    aggregates = F.max("doc_id").alias("hot_first_doc"), F.count_distinct(
        F.struct("doc_id")
    ).alias("hot_docs")
    return (
        lines.join(F.broadcast(bucket_counts), _HASH_COLUMNS)
        .groupBy(*_HASH_COLUMNS, "runs")
        .agg(*aggregates)
    )


def _kept_line_ranges(drop_positions: Column) -> Column:
    """Convert a sorted array of dropped line positions into the ranges of lines to keep."""
    before = F.array_prepend(drop_positions, -1)
    after = F.concat(drop_positions, F.array(F.lit(None).cast("int")))
    gaps = F.zip_with(
        before,
        after,
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return F.filter(gaps, lambda gap: ~gap["length"].eqNullSafe(0))

"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Words that are one edit apart match before and after any span that contains the edit. The positions of the longer word
are therefore split into two spans, and for each span, words are bucketed by the prefix and suffix outside it. An
oversized bucket, such as one for a very common suffix, has its span halved again. A single-position span has at most
one word per character, so bucket sizes are bounded without truncation. Tasks then run dense block-by-block comparisons
within their buckets. A pair is counted only in the bucket whose span contains its first mismatch, so each pair is
found exactly once.
"""

import json
import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import (
    prepare_document_lookup,
    join_lookup,
    skew_safe_join,
    temp_column_name,
    with_text_columns,
)
from crowdtide.llm.single_edits import find_single_edit_pairs
from crowdtide.operators.skew import salted_join
from crowdtide.operators.tables import union_tables

# Body of a regex character class: ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Bucket size above which a bucket is split, and the target number of code points per comparison task.
MAX_BUCKET_WORDS = 2048
CODE_POINTS_PER_TASK = 2_000_000

_TO_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPERCASE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def word_occurrences(
    docs: DataFrame,
    *,
    min_length: int = 5,
    letters: str = LATIN_LETTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Null or empty text produces no rows, and input rows are not deduplicated. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_col, F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(tokens).alias("word"))
    word = F.col("word")
    # ``lower`` is much faster, but would also change letters outside A-Z.
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word",
        F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
            lowercased
        ),
    )


def count_words(
    occurrences: DataFrame, *, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown below the aggregate, so length is computed per word, not per occurrence.
    return word_counts.filter(
        F.when(F.col("n") >= min_count, F.length("word") >= min_length)
    )


def group_spelling_variants(
    vocabulary: DataFrame, *, min_ratio: float = 2
) -> DataFrame:
    """Return one row per ``word`` with its canonical spelling, given a table of words and their counts ``n``.

    ``n_near`` counts a word's neighbours: words that differ by one inserted, deleted or substituted code point. The
    most frequent neighbour, with ties broken by code-point order, becomes the word's ``form`` if its count ``form_n``
    is at least ``min_ratio`` times ``n``. Otherwise both are null. ``root`` is the last word in the chain of forms.

    Counts of duplicate words are summed. Null and empty words are dropped, as are words without a positive count.
    Word length is unlimited. Empty input returns no rows, and other columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle.")
    word_counts = (
        vocabulary.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    with runtime.scratch_tables(vocabulary.sparkSession) as save:
        words = save(word_counts.filter("n > 0"))
        best_neighbour = F.min(
            F.struct((-F.col("near_n")).alias("rank"), "near_word")
        ).alias("best")
        neighbours = (
            _compare(_buckets(words, save))
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best_neighbour)
        )
        meets_min_ratio = -F.col("best.rank") >= min_ratio * F.col("n")
        forms = words.join(neighbours, "word", "left").select(
            "word",
            F.when(meets_min_ratio, F.col("best.near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_min_ratio, -F.col("best.rank")).alias("form_n"),
        )
        forms = runtime.saved(forms)
        roots = runtime.saved(_resolve_roots(forms, save))
    root = F.coalesce("root", "word").alias("root")
    return forms.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def normalize_spelling(
    docs: DataFrame,
    variants: DataFrame,
    *,
    letters: str = LATIN_LETTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``respelled_text``, with each ``word`` in ``variants`` replaced by its ``root``, and ``n_respelled``.

    Only whole words are replaced. All-caps and initial capitalisation are preserved for the letters A-Z of the root.
    Each text is joined with only the replacements it needs, so no task has to hold the full vocabulary.

    Null text becomes empty. Every row is preserved and processed by its own text, even if its id is null or duplicated.
    If a word has several roots, the first in code-point order is used. Empty input returns no rows. Other columns pass
    through, unless they have the same name as an added column.
    """
    roots = runtime.saved(
        variants.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    min_length = roots.agg(F.min(F.length("word"))).first()[0] or 1
    # Hash collisions are harmless: the affected rows only receive extra replacements that they do not use.
    join_key = F.xxhash64(id_col, text_col)
    edits_col = temp_column_name()
    keyed = docs.select(join_key.alias("doc_id"), F.col(text_col).alias("text"))
    matches = skew_safe_join(
        word_occurrences(keyed, min_length=min_length, letters=letters),
        roots,
        "word",
        "doc_id",
    )
    doc_edits = matches.groupBy("doc_id").agg(
        F.to_json(F.map_from_entries(F.collect_set(F.struct("word", "root"))))
    )
    joined = join_lookup(
        docs,
        prepare_document_lookup(runtime.saved(doc_edits.toDF("key", edits_col))),
        {"key": join_key},
    )

    def normalize_batch(texts: list[bytes], replacements: pa.Array) -> list[tuple]:
        rows = zip(texts, replacements.to_pylist())
        return list(
            zip(
                *(
                    _apply_replacements(text.decode(errors="replace"), edits, letters)
                    for text, edits in rows
                )
            )
        )

    schema = "respelled_text string, n_respelled long"
    return with_text_columns(
        joined, text_col, schema, normalize_batch, F.col(edits_col)
    ).drop(edits_col)


def _apply_replacements(
    text: str, replacements: str | None, letters: str
) -> tuple[str, int]:
    """Apply a JSON mapping of words to roots, and return the new text and the number of replacements."""
    if replacements is None:
        return text, 0
    roots = json.loads(replacements)
    parts = re.split(f"([{letters}]+)", text)
    n_replaced = 0
    for i in range(1, len(parts), 2):
        token = parts[i]
        word = parts[i].translate(_TO_LOWERCASE)
        if (root := roots.get(word)) is not None:
            is_all_caps = token != word and token == token.translate(_TO_UPPERCASE)
            n_uppercase = len(root) if is_all_caps else int(token[0] != word[0])
            parts[i] = root[:n_uppercase].translate(_TO_UPPERCASE) + root[n_uppercase:]
            n_replaced += 1
    return "".join(parts), n_replaced


def _buckets(words: DataFrame, save: runtime.Materializer) -> DataFrame:
    """Assign each word to every ``bucket`` that may contain a neighbour, as the longer or shorter word of the pair."""
    length = F.length("word")
    exploded = words.withColumn("longer", F.explode(F.array(length, length + 1)))
    pending = exploded.withColumns({"start": F.lit(0), "end": F.col("longer")})
    completed = []
    while True:
        entries = _split_into_halves(pending)
        bucket_sizes = (
            entries.filter(F.col("end") - F.col("start") > 1).groupBy("bucket").count()
        )
        oversized_buckets = save(bucket_sizes.filter(F.col("count") > MAX_BUCKET_WORDS))
        if oversized_buckets.isEmpty():
            return union_tables(*completed, entries)
        joined = skew_safe_join(entries, oversized_buckets, "bucket", "word", "left")
        completed.append(joined.filter(F.col("count").isNull()).drop("count"))
        pending = save(joined.dropna(subset="count"))


def _split_into_halves(entries: DataFrame) -> DataFrame:
    """Split each span from ``start`` to ``end`` in two, bucketing each half by the prefix and suffix outside it."""
    max_length, start, end = map(F.col, ("longer", "start", "end"))
    middle = F.shiftright(start + end, 1)
    halves = F.array(
        *(
            F.struct(a.alias("start"), b.alias("end"))
            for a, b in ((start, middle), (middle, end))
        )
    )
    bucket_key = F.xxhash64(
        max_length, start, end, F.left("word", start), F.right("word", max_length - end)
    )
    return (
        entries.select("word", "n", max_length, F.inline(halves))
        .filter(start < end)
        .withColumn("bucket", bucket_key)
    )


def _compare(entries: DataFrame) -> DataFrame:
    """Return the neighbour count and most frequent neighbour for each entry with neighbours in its bucket.

    Pairs are aggregated within each task, so they are never shuffled.
    """
    n_code_points = entries.agg(F.sum("longer")).first()[0] or 0
    n_tasks = max(
        math.ceil(n_code_points / CODE_POINTS_PER_TASK),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_entries = entries.repartition(n_tasks, "bucket").sortWithinPartitions(
        "longer", "bucket"
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            rows = pa.concat_batches(batch_list)
            same_bucket = np.diff(rows["bucket"].to_numpy()) == 0
            candidates = rows.filter(
                np.r_[same_bucket, False] | np.r_[False, same_bucket]
            )
            for length, offset, count in zip(
                *np.unique(candidates["longer"], return_index=True, return_counts=True)
            ):
                yield _find_neighbours(candidates.slice(offset, count), int(length))

    return sorted_entries.mapInArrow(
        compare_partition, "word string, n_near long, near_word string, near_n long"
    )


def _find_neighbours(entries: pa.RecordBatch, max_length: int) -> pa.RecordBatch:
    buckets, starts, ends = (
        entries[name].to_numpy() for name in ("bucket", "start", "end")
    )
    rank_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(rank_order)
    counts = np.zeros(len(entries), np.int64)
    best_ranks = np.full(len(entries), len(entries))
    for left, right, edit_positions in find_single_edit_pairs(
        entries["word"], max_length, buckets
    ):
        in_span = (starts[left] <= edit_positions) & (edit_positions < ends[left])
        for word_indices, neighbour_indices in (
            (left[in_span], right[in_span]),
            (right[in_span], left[in_span]),
        ):
            np.add.at(counts, word_indices, 1)
            np.minimum.at(best_ranks, word_indices, ranks[neighbour_indices])
    matched = np.flatnonzero(counts)
    best_neighbours = entries.take(rank_order[best_ranks[matched]])
    columns = [
        entries["word"].take(matched),
        counts[matched],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "near_word", "near_n"])


def _resolve_roots(forms: DataFrame, save: runtime.Materializer) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the path length on each pass."""
    roots = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        joined = save(
            salted_join(
                roots, roots.toDF("root", "further"), "root", "word", roots, "left"
            )
        )
        if joined.dropna(subset="further").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))

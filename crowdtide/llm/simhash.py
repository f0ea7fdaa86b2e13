"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007), using exact Hamming search.

1. Texts are fingerprinted without a shuffle, and identical fingerprints are deduplicated.
2. The bits are split into segments, and fingerprints within the Hamming radius differ in at most ``radius`` of them.
   Each combination of segments that must match keys a hash table, so every such pair shares at least one bucket.
3. Buckets are searched with bit-sliced comparisons, and oversized buckets are split into blocks. Each comparison emits
   only the edges needed to preserve connectivity.
4. The blocks of an oversized bucket are then compared pairwise. A large group of near-duplicates is already connected
   by this stage, so comparisons between its own blocks are skipped and its cost is linear in its size.
"""

import itertools
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.bit_planes import BITS, BitPlanes, from_bits, to_bits
from crowdtide.llm.components import connected_components
from crowdtide.llm.frames import (
    skew_safe_join,
    filter_kept_documents,
    with_text_columns,
)
from crowdtide.llm.words import LOWERCASE_TABLE, Words

# Approximate maximum number of fingerprints per block. A bucket of unrelated texts holds about half as many.
BLOCK_FINGERPRINTS = 4096

# Batch sizes for shingle bit counting and query comparison. They bound memory use and keep the data in the CPU cache.
_VOTING_SHINGLES = 16_384
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting settings and the maximum Hamming distance (``radius``) between near-duplicates."""

    shingle_words: int = 5
    radius: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < BITS // 2:
            raise ValueError(
                f"A shingle needs at least one word, and the radius must be from 0 to {BITS // 2 - 1}."
            )

    def fingerprints(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute each text's fingerprint as the strict bitwise majority of its shingles' XXH64 hashes.

        A shingle is consecutive words joined by single spaces, and every occurrence counts. A text with fewer than
        ``shingle_words`` words forms a single shingle.
        """
        words = Words(
            [re.sub(b"  +", b" ", text.translate(LOWERCASE_TABLE)) for text in texts]
        )
        widths = np.minimum(words.counts, self.shingle_words)
        shingle_starts = np.flatnonzero(words.remaining >= widths[words.owners])
        bit_counts = np.zeros((len(texts), BITS), np.int64)
        for start in range(0, len(shingle_starts), _VOTING_SHINGLES):
            first_words = shingle_starts[start : start + _VOTING_SHINGLES]
            text_ids = words.owners[first_words]
            spans = zip(
                words.starts[first_words].tolist(),
                words.ends[first_words + widths[text_ids] - 1].tolist(),
            )
            hashes = [
                xxhash.xxh64_intdigest(words.data[begin:end], self.seed)
                for begin, end in spans
            ]
            runs = np.flatnonzero(np.diff(text_ids, prepend=-1))
            bit_counts[text_ids[runs]] += np.add.reduceat(
                to_bits(np.array(hashes, np.uint64)), runs, dtype=np.uint16
            )
        return from_bits(2 * bit_counts > (words.counts - widths + 1)[:, None]).view(
            np.int64
        )

    def masks(self, buckets: int) -> list[int]:
        """Return the bit mask that keys each hash table.

        Longer keys require more tables, so keys are only as long as needed to fill the buckets.
        """
        n_matching = next(
            n
            for n in itertools.count(1)
            if BITS * n / (n + self.radius) >= math.log2(4 * buckets)
        )
        segment_ids = np.arange(BITS) % (n_matching + self.radius)
        subsets = itertools.combinations(range(n_matching + self.radius), n_matching)
        return (
            from_bits(np.array([np.isin(segment_ids, subset) for subset in subsets]))
            .view(np.int64)
            .tolist()
        )


def with_fingerprints(
    docs: DataFrame, simhash: SimHash = SimHash(), *, text_col: str = "text"
) -> DataFrame:
    """Add a signed integer ``fingerprint`` column. Words are split on ASCII whitespace, with A-Z lowercased."""
    return with_text_columns(
        docs, text_col, "fingerprint long", lambda batch: [simhash.fingerprints(batch)]
    )


def find_simhash_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` of each document.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and that document is ``kept``.

    Null or blank text has fingerprint 0, which is matched like any other. Each row is grouped by its own text, so
    duplicate rows get the same result, while different texts with the same id may not. Rows with a null id are also
    matched but never supply the ``component_id``, which is null if the component has no ids. Empty input returns no
    rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    hashed = runtime.saved(
        with_fingerprints(
            texts.withColumn("text_hash", F.xxhash64("text")), simhash
        ).drop("text")
    )
    with runtime.scratch_tables(docs.sparkSession) as save:
        groups = runtime.saved(group_fingerprints(hashed, simhash, save))
    grouped = _with_groups(hashed, groups, "doc_id")
    stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("size")
    )
    joined = skew_safe_join(
        grouped,
        runtime.saved(stats.filter("size > 1").drop("size")),
        "group",
        "doc_id",
        "left",
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return joined.select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        is_kept,
        "text_hash",
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents kept by ``find_simhash_duplicates``, with their original columns and no duplicate rows."""
    groups = find_simhash_duplicates(docs, simhash, id_col=id_col, text_col=text_col)
    return filter_kept_documents(docs, groups, id_col, text_col)


def group_fingerprints(
    rows: DataFrame, simhash: SimHash, save: runtime.Materializer
) -> DataFrame:
    """Map each ``fingerprint`` to its ``group``, the smallest fingerprint in its component. Roots are omitted."""
    distinct = save(rows.select("fingerprint").dropna().distinct())
    n_buckets = 2 * distinct.count() // BLOCK_FINGERPRINTS + 1
    keys = (
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), n_buckets)
        for mask in simhash.masks(n_buckets)
    )
    entries = distinct.withColumn(
        "bucket",
        F.explode(F.array(*(i * n_buckets + key for i, key in enumerate(keys)))),
    )
    oversized_buckets = save(
        entries.groupBy("bucket").count().filter(F.col("count") > BLOCK_FINGERPRINTS)
    )

    joined = skew_safe_join(entries, oversized_buckets, "bucket", "fingerprint", "left")
    block = F.pmod(
        F.xxhash64("fingerprint", "bucket"), F.ceil(F.col("count") / BLOCK_FINGERPRINTS)
    )
    tiles = joined.withColumns(
        {
            "tile": F.struct("bucket", block),
            "side": F.lit(False),
            "group": F.col("fingerprint"),
        }
    )
    groups = connected_components(_compare(tiles, simhash.radius), save).toDF(
        "fingerprint", "group"
    )
    if oversized_buckets.isEmpty():
        return groups
    members = save(_with_groups(joined.dropna(subset="count"), groups, "bucket"))
    edges = _compare(_replicate_to_tiles(members, save), simhash.radius)
    return connected_components(groups.union(edges), save).toDF("fingerprint", "group")


def _with_groups(rows: DataFrame, groups: DataFrame, salt_col: str) -> DataFrame:
    joined = skew_safe_join(rows, groups, "fingerprint", salt_col, "left")
    return joined.withColumn("group", F.coalesce("group", "fingerprint"))


def _replicate_to_tiles(members: DataFrame, save: runtime.Materializer) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) that includes its block.

    Blocks of a bucket's largest group are never paired with each other.
    """
    main_group = F.max(F.struct("count", "group")).alias("main")
    size = F.sum("count").alias("size")
    buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(main_group, size)
    )
    layout = buckets.filter("size > main.count").select(
        "bucket",
        F.col("main.group").alias("main_group"),
        F.ceil(F.col("main.count") / BLOCK_FINGERPRINTS).alias("main_blocks"),
        F.ceil((F.col("size") - F.col("main.count")) / BLOCK_FINGERPRINTS).alias(
            "other_blocks"
        ),
    )
    in_main = F.col("group") == F.col("main_group")
    n_other = F.col("other_blocks")
    salt = F.xxhash64("fingerprint")
    block = F.when(in_main, n_other + F.pmod(salt, "main_blocks")).otherwise(
        F.pmod(salt, n_other)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_main, n_other).otherwise(n_other + F.col("main_blocks")) - 1
    )
    replicas = skew_safe_join(
        members, save(layout), "bucket", "fingerprint"
    ).withColumn("partner", F.explode(partners))
    tile = F.struct("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return replicas.withColumns({"tile": tile, "side": block > F.col("partner")})


def _compare(tiles: DataFrame, radius: int) -> DataFrame:
    """Return edges between the groups in each ``tile``, comparing across its two sides or within its only ``side``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        fingerprints = tile["fingerprint"].to_numpy()
        side = tile["side"].to_numpy()
        group_ids, group_indices = np.unique(
            tile["group"].to_numpy(), return_inverse=True
        )
        queries = np.flatnonzero(side == side.min())
        candidates = np.flatnonzero(side == side.max())
        planes = BitPlanes(fingerprints[candidates])
        roots = np.arange(len(group_ids))
        for batch in np.split(
            queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        ):
            query_indices, match_indices = planes.within(fingerprints[batch], radius)
            _union_sets(
                roots,
                group_indices[batch[query_indices]],
                group_indices[candidates[match_indices]],
            )
        non_roots = np.flatnonzero(roots != np.arange(len(group_ids)))
        return pa.table(
            {"left": group_ids[non_roots], "right": group_ids[roots[non_roots]]}
        )

    projected = tiles.select("tile", "side", "fingerprint", "group")
    return projected.groupBy("tile").applyInArrow(find_edges, "left long, right long")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, using vectorised union-find.

    On entry and on return, ``roots`` maps each element to the smallest member of its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]

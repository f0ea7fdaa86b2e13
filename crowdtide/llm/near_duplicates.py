"""Cluster near-duplicate documents with b-bit MinHash, verifying every edge against the full shingle sets.

1. Sketch each text without shuffling it, and deduplicate texts with identical shingle sets.
2. Bucket the sets by band key. Compare each member only with the first member of its bucket, which connects a large
   group of near duplicates in linear time.
3. A bucket that still spans several groups may contain more edges. In large buckets, prune members with too many
   exclusive shingles, such as pages generated from one template. This only requires counting and takes linear time.
4. Split the remaining comparisons into tiles of bounded size, and compare sketches across groups within each tile.
   Fetch full sets only for members that pass this filter. Each tile returns only the edges that merge groups.

As a result, no candidate is dropped because of its bucket's size, and pairs within a group are never enumerated.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.components import connected_components
from crowdtide.llm.frames import (
    broadcast_if_small,
    skew_safe_join,
    filter_kept_documents,
    list_array,
    with_text_columns,
)
from crowdtide.llm.minhash import MinHash
from crowdtide.llm.overlap_bounds import (
    Lists,
    count_exclusive_shingles,
    difference_lower_bound_column,
    difference_lower_bounds,
    parity_bitmaps,
)
from crowdtide.llm.words import lengths_to_offsets
from crowdtide.runtime import Materializer

# A tile compares two blocks of a bucket. These are the approximate limits on members and shingles per block.
MEMBERS_PER_BLOCK = 512
BLOCK_SHINGLES = 1_000_000

# Id tables are coalesced to this many documents per task to avoid small files. Steps that shuffle texts or sets or call
# Python are not coalesced, because a task would hold the buffers of all its input partitions until it finishes.
_DOCUMENTS_PER_TASK = 20_000

# Uniquely identifies a shingle set, even when several texts share an id.
_SET_KEY = ["doc_id", "text_hash"]


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document: integer ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document is marked ``kept``.
    Words are split on ASCII whitespace, and A-Z is lowercased.

    A null text or one without words has no shingles and forms its own group. A row without an id is not grouped either,
    and has a null ``component_id``. Duplicate rows get the same result. Different texts with the same id are each
    compared, but count as one document. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    with runtime.scratch_tables(docs.sparkSession) as save:
        sketches = save(_compute_sketches(texts, minhash))
        representative = F.min(
            F.struct("doc_id", "text_hash", "bands", "signature")
        ).alias("first")
        distinct_sets = save(
            sketches.dropna()
            .groupBy("set_hash")
            .agg(representative)
            .select("set_hash", "first.*")
        )
        members = save(_find_candidate_buckets(distinct_sets, save))
        num_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            sketches.count() // _DOCUMENTS_PER_TASK,
        )

        def save_coalesced(rows: DataFrame) -> DataFrame:
            return save(rows.coalesce(num_partitions))

        candidates = save(
            _with_shingles(texts, distinct_sets, members, minhash, save_coalesced)
        )
        initial_components = connected_components(
            _edges_to_first_member(members, candidates, minhash, save_coalesced),
            save_coalesced,
        )
        merged_components = connected_components(
            _edges_between_groups(
                members, candidates, initial_components, minhash, save_coalesced
            ),
            save_coalesced,
        )
        groups = _resolve_group_roots(
            _resolve_group_roots(
                distinct_sets.select("set_hash", F.col("doc_id").alias("group")),
                initial_components,
            ),
            merged_components,
        )

        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")
        )
        clustered = (
            sketches.join(groups, "set_hash", "left")
            .withColumn("component_id", component_id)
            .coalesce(num_partitions)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return runtime.materialize(
            clustered.select(
                "doc_id", "n_shingles", "component_id", is_kept, "text_hash"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with their original columns and no duplicate rows."""
    groups = find_near_duplicates(docs, minhash, id_col=id_col, text_col=text_col)
    return filter_kept_documents(docs, groups, id_col, text_col)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_chunk(chunk: list[bytes]) -> list:
        shingle_sets = minhash.shingle_sets(chunk)
        set_hashes = [
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return [
            [len(shingles) for shingles in shingle_sets],
            set_hashes,
            *map(list_array, minhash.sketch(shingle_sets)),
        ]

    schema = (
        "n_shingles long, set_hash binary, bands array<long>, signature array<long>"
    )
    return with_text_columns(texts, "text", schema, sketch_chunk).drop("text")


def _find_candidate_buckets(distinct_sets: DataFrame, save: Materializer) -> DataFrame:
    """Return the members of each ``bucket`` other than its ``first``, along with the bucket's ``size``."""
    entries = distinct_sets.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return skew_safe_join(
        entries, save(buckets.where("size > 1")), "bucket", "doc_id"
    ).where("doc_id != first")


def _with_shingles(
    texts: DataFrame,
    distinct_sets: DataFrame,
    members: DataFrame,
    minhash: MinHash,
    save: Materializer,
) -> DataFrame:
    """Re-shingle only the documents that share a bucket, and return their sketches, parity bitmaps and full sets."""

    def shingle_chunk(chunk: list[bytes]) -> list:
        shingle_sets = minhash.shingle_sets(chunk)
        sizes = [len(shingles) for shingles in shingle_sets]
        shingle_array = list_array(
            np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
        )
        return [sizes, list_array(*parity_bitmaps(shingle_sets)), shingle_array]

    candidate_ids = members.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id")
    ).distinct()
    candidate_sketches = save(
        distinct_sets.join(candidate_ids, "doc_id", "left_semi").drop("set_hash")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_sketches.select(_SET_KEY)), _SET_KEY, "left_semi"
    ).dropDuplicates(_SET_KEY)
    schema = "n_shingles long, parity array<long>, shingles array<long>"
    return with_text_columns(
        candidate_texts.join(candidate_sketches, _SET_KEY),
        "text",
        schema,
        shingle_chunk,
    ).drop("text")


def _edges_to_first_member(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, save: Materializer
) -> DataFrame:
    """Return the members similar to their bucket's first member, filtering on sketches before shuffling full sets.

    The join is salted: the first member is replicated once per block, so no task receives an entire large bucket.
    """

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        values = candidates.select(
            "doc_id", F.struct("n_shingles", *columns).alias("own")
        )
        first_members = (
            pairs.select("first", "salt")
            .distinct()
            .join(values.toDF("first", "other"), "first")
        )
        return pairs.join(values, "doc_id").join(first_members, ["first", "salt"])

    salt = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.max("size") / MEMBERS_PER_BLOCK)
    ).alias("salt")
    total_size = F.col("own.n_shingles") + F.col("other.n_shingles")
    estimate = minhash.estimate_column(F.col("own.signature"), F.col("other.signature"))
    max_overlap = (
        total_size
        - difference_lower_bound_column(F.col("own.parity"), F.col("other.parity"))
    ) / 2
    candidate_pairs = join_pair_columns(
        members.groupBy("doc_id", "first").agg(salt), "signature", "parity"
    )
    filtered_pairs = candidate_pairs.where(
        (estimate >= minhash.lowest_estimate())
        & minhash.similar(max_overlap, total_size)
    )
    pairs_with_shingles = join_pair_columns(
        save(filtered_pairs.select("doc_id", "first", "salt")), "shingles"
    )
    overlap = F.size(F.array_intersect("own.shingles", "other.shingles")).cast("long")
    return pairs_with_shingles.where(minhash.similar(overlap, total_size)).select(
        "doc_id", "first"
    )


def _edges_between_groups(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    save: Materializer,
) -> DataFrame:
    """Return edges between the roots of ``components``, from the pairs in each bucket that exclude its first member."""
    set_sizes = _resolve_group_roots(
        candidates.select(*_SET_KEY, "n_shingles", F.col("doc_id").alias("group")),
        components,
    )
    grouped_members = save(
        members.where("size > 2").select("bucket", "doc_id").join(set_sizes, "doc_id")
    )
    block_assignments = _in_blocks(
        _flag_distinctive_members(grouped_members, candidates, minhash, save), save
    )
    min_estimate = minhash.lowest_estimate()
    assignment_cols = ["bucket", "block", "partner", "group", *_SET_KEY]

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for member, partners in _iter_candidate_pairs(
            tile, tile["group"].to_numpy(), minhash, min_estimate
        ):
            is_candidate[member] = is_candidate[partners] = True
        return tile.select(assignment_cols).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        edges = np.array(
            _find_tile_edges(tile, minhash, min_estimate), np.int64
        ).reshape(-1, 2)
        return pa.table({"left": edges[:, 0], "right": edges[:, 1]})

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tile_sketches = block_assignments.join(
        candidates.drop("shingles"), _SET_KEY
    ).withColumn("partner", F.explode("partners"))
    tiles = (
        tile_sketches.drop("partners")
        .withColumns(tile_keys)
        .groupBy("bucket", *tile_keys)
    )
    # Repartition the few remaining rows so that the coalesce in save does not reduce the filter stage's parallelism.
    filtered_members = save(
        tiles.applyInArrow(
            filter_candidates, tile_sketches.select(assignment_cols).schema
        ).repartition("doc_id")
    )
    tiles = (
        filtered_members.join(candidates, _SET_KEY)
        .withColumns(tile_keys)
        .groupBy("bucket", *tile_keys)
    )
    return tiles.applyInArrow(verify_candidates, "left long, right long")


def _flag_distinctive_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, save: Materializer
) -> DataFrame:
    """Flag the ``distinctive`` members of large buckets, and drop members that cannot match within their bucket.

    A set is distinctive if it has too many exclusive shingles to be similar to any set of equal or greater size. Two
    distinctive sets therefore never match, and one is retained only if its overlap bound allows a match with the
    smallest non-distinctive set in the bucket.
    """
    unflagged = members.withColumn("distinctive", F.lit(False))
    large_buckets = save(
        _block_counts(unflagged)
        .where("other_blocks > 1")
        .select("bucket", F.lit(True).alias("crowded"))
    )
    if large_buckets.isEmpty():
        return unflagged
    joined = skew_safe_join(unflagged, large_buckets, "bucket", "doc_id", "left")
    large_bucket_members = joined.where("crowded")
    set_keys = broadcast_if_small(
        save(large_bucket_members.select(_SET_KEY).distinct())
    )
    exclusive_counts = save(
        count_exclusive_shingles(
            candidates.join(set_keys, _SET_KEY, "left_semi"), _SET_KEY
        )
    )

    size = F.col("n_shingles")
    max_overlap = size - F.coalesce("n_own", F.lit(0))
    flagged = large_bucket_members.join(exclusive_counts, _SET_KEY, "left").withColumn(
        "distinctive", ~minhash.similar(max_overlap, 2 * size)
    )
    min_sizes = save(
        flagged.where("NOT distinctive")
        .groupBy("bucket")
        .agg(F.min(size).alias("smallest"))
    )
    eligible = skew_safe_join(flagged, min_sizes, "bucket", "doc_id")
    eligible = eligible.where(minhash.similar(max_overlap, size + F.col("smallest")))
    return save(
        joined.where("crowded IS NULL")
        .select(unflagged.columns)
        .union(eligible.select(unflagged.columns))
    )


def _block_counts(members: DataFrame) -> DataFrame:
    """Count the blocks each bucket needs for its distinctive members, its ``main_group`` and its remaining members."""
    load = F.sum(
        F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // MEMBERS_PER_BLOCK))
    ).alias("load")
    group_loads = members.groupBy(
        "bucket", F.when(~F.col("distinctive"), F.col("group")).alias("group")
    ).agg(load)
    non_distinctive_load = F.when(F.col("group").isNotNull(), F.col("load")).otherwise(
        0
    )
    largest_group = F.max(F.struct(non_distinctive_load.alias("load"), "group"))
    return group_loads.groupBy("bucket").agg(
        largest_group["group"].alias("main_group"),
        F.ceil(
            (F.sum(non_distinctive_load) - largest_group["load"]) / BLOCK_SHINGLES
        ).alias("other_blocks"),
        F.ceil(largest_group["load"] / BLOCK_SHINGLES).alias("main_blocks"),
        F.ceil(F.sum(F.col("load") - non_distinctive_load) / BLOCK_SHINGLES).alias(
            "distinctive_blocks"
        ),
    )


def _in_blocks(members: DataFrame, save: Materializer) -> DataFrame:
    """Assign each member a ``block`` and the ``partners`` to compare it with, in buckets that may contain more edges.

    Blocks of a bucket's main group are never compared with each other, nor are blocks of its distinctive members, so
    the cost is linear in the size of each.
    """
    unresolved_buckets = save(
        _block_counts(members).where(
            "main_blocks > 0 AND other_blocks + distinctive_blocks > 0"
        )
    )
    n_other = F.col("other_blocks")
    n_main = F.col("main_blocks")
    n_distinctive = F.col("distinctive_blocks")
    is_distinctive = F.col("distinctive")
    in_main_group = F.col("group") == F.col("main_group")
    first_block = (
        F.when(is_distinctive, n_other + n_main)
        .when(in_main_group, n_other)
        .otherwise(0)
    )
    n_blocks = (
        F.when(is_distinctive, n_distinctive)
        .when(in_main_group, n_main)
        .otherwise(n_other)
    )

    def block_range(start: Column, count: Column) -> Column:
        return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(
            F.array()
        )

    partners = (
        F.when(is_distinctive, block_range(F.lit(0), n_other + n_main))
        .when(
            in_main_group,
            F.concat(
                block_range(F.lit(0), n_other),
                block_range(n_other + n_main, n_distinctive),
            ),
        )
        .otherwise(block_range(F.lit(0), n_other + n_main + n_distinctive))
    )
    block = first_block + F.pmod(F.xxhash64("doc_id"), n_blocks)
    joined = skew_safe_join(members, unresolved_buckets, "bucket", "doc_id")
    return joined.select(
        "bucket", "group", *_SET_KEY, block.alias("block"), partners.alias("partners")
    )


def _iter_candidate_pairs(
    tile: pa.Table, groups: np.ndarray, minhash: MinHash, min_estimate: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield members of one block of a tile, each with the members of the other block that pass the sketch filters.

    Pairs within the same group are skipped. The caller may merge ``groups`` in place between iterations.
    """
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    blocks = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    signatures = _matrix(tile["signature"])
    candidate_mask = (
        minhash.estimate(signatures[left, None], signatures[None, right])
        >= min_estimate
    )
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    if not candidate_mask.any():
        return

    # Skip pairs that also share an earlier band, since they are compared in that band's bucket.
    bands = _matrix(tile["bands"])
    bitmaps = Lists.of(tile["parity"])
    earlier_bands = bands[:, : np.argmax(bands[0] == bucket)]
    for member, row_mask in zip(left, candidate_mask):
        partners = right[row_mask & (groups[right] != groups[member])]
        partners = partners[
            (earlier_bands[partners] != earlier_bands[member]).all(axis=1)
        ]
        if len(partners):
            total_sizes = sizes[partners] + sizes[member]
            partners = partners[
                minhash.similar(
                    (total_sizes - difference_lower_bounds(bitmaps, member, partners))
                    // 2,
                    total_sizes,
                )
            ]
        if len(partners):
            yield member, partners


def _find_tile_edges(
    tile: pa.Table, minhash: MinHash, min_estimate: float
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over the groups connected by similar pairs across a tile's two blocks."""
    groups = tile["group"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    shingle_sets = Lists.of(tile["shingles"])
    codes, unique_shingles = pd.factorize(shingle_sets.values)
    encoded_sets = Lists(codes, shingle_sets.edges)
    in_member_set = np.zeros(len(unique_shingles), bool)
    edges = []
    for member, partners in _iter_candidate_pairs(tile, groups, minhash, min_estimate):
        member_codes = encoded_sets.values[
            encoded_sets.edges[member] : encoded_sets.edges[member + 1]
        ]
        in_member_set[member_codes] = True
        matches = in_member_set[encoded_sets.take(partners)]
        in_member_set[member_codes] = False
        overlaps = np.add.reduceat(
            matches, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        for other_group in set(
            groups[partners[minhash.similar(overlaps, sizes[partners] + sizes[member])]]
        ):
            edges.append((groups[member], other_group))
            groups[groups == other_group] = groups[member]
    return edges


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _resolve_group_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the root of its component, if it has one."""
    joined = rows.join(components.toDF("group", "root"), "group", "left")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")

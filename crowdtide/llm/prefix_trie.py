"""Build a trie of conversation prefixes to find shared prefixes and the tokens saved by deduplicating them.

1. Hash each turn up front, so no text is shuffled. A prefix's digest is the XOR of its turns' digests, each hashed with
   its depth. This is a running aggregate, computed in slices for very long conversations.
2. Aggregate to get the distinct prefixes. Each node's contribution to its ancestors' subtree totals is attributed to
   its smallest conversation id, so it is counted only once.
3. Hash-partition conversations into shards by id, which avoids skew from common prefixes. Each shard maps its distinct
   digests to slots with a minimal perfect hash, scatters counts and contributions into flat arrays, and adds each slot
   to its parent's slot, bottom-up.
4. Sum the partial results from all shards to get each node's metrics.
"""

import hashlib
import itertools
import math
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm.frames import skew_safe_join, temp_column_name
from crowdtide.llm.perfect_hash import PerfectHash
from crowdtide.operators.series import SUM, RunningAggregate, Series
from crowdtide.operators.skew import salted_join
from crowdtide.operators.tables import union_tables

# Target number of prefixes per shard. Conversations longer than BAND_TURNS are partitioned by depth band.
SHARD_PREFIXES = 200_000
BAND_TURNS = 4096

# Ids that differ only in this many low bits are serialized together, which bounds the size of each chunk of an id list.
_PIECE_BITS = 16

_DIGEST_FIELDS = ("high", "low")
_DIGEST_TYPE = "struct<high: long, low: long>"
_SUBTREE_SUMS = ("n_leaves", "saved_tokens")
_NODE_METRICS = ("n_convs", "n_children", *_SUBTREE_SUMS)

_XOR = RunningAggregate(F.bit_xor, lambda left, right: left.bitwiseXOR(right))


class PrefixTrie(NamedTuple):
    """A trie where ``nodes`` has one row per distinct prefix and ``endings`` maps ``conv_id`` to its final ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, comparing turns by role and text.

    Each node has the digests ``node`` and ``parent``, its ``depth``, and:

    - ``conv_id`` and ``parent_conv_id``: the smallest conversation id with this prefix and with the parent's prefix;
    - ``n_convs`` and ``n_children``: the number of conversations with this prefix and the number of child nodes;
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself;
    - ``saved_tokens``: the sum over that subtree of the ``tokens`` in each node's last turn times ``n_convs - 1``.

    ``tokens`` must depend only on role and text, and defaults to the text's length in bytes. The root has depth 0 and
    no parent. It counts all conversations, including those without turns that appear only in ``conversations``.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by role and then by a
    digest of the text. Duplicate rows count as separate turns. Rows without an integer id are dropped, and the trie is
    empty if there are no conversations. Other columns are ignored. If two prefixes have a digest collision, reading the
    nodes raises an error instead of merging them; retry with a different ``seed``.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in (role_col, text_col))
    content_hash = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 32
        )
    )
    conv_id = F.col(id_col).try_cast("long").alias("conv_id")
    sort_keys = {
        "turn": F.col(turn_col),
        "role": role,
        "content": content_hash,
        "row": F.monotonically_increasing_id(),
    }
    hashed_turns = turns.filter(conv_id.isNotNull()).select(
        conv_id,
        F.struct(*(column.alias(name) for name, column in sort_keys.items())).alias(
            "order"
        ),
        (F.octet_length(text) if tokens is None else F.coalesce(tokens, F.lit(0)))
        .cast("long")
        .alias("n_tokens"),
    )
    with runtime.scratch_tables(turns.sparkSession) as save:
        hashed_turns = save(hashed_turns)
        series = Series(("conv_id",), "order").sized_for(hashed_turns)
        prefixes = runtime.saved(
            series.apply(
                lambda df, series_spec: _prefixes(df, series_spec, seed), hashed_turns
            )
        )
    prefixes = _with_roots(
        prefixes,
        None if conversations is None else conversations.select(conv_id).dropna(),
    )

    distinct_prefixes = prefixes.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("members"),
        F.bool_and("is_last").alias("is_leaf"),
    )
    distinct_prefixes = runtime.saved(distinct_prefixes)
    # A node with a single conversation has the same conv_id as its child, so only shared parents need a lookup.
    shared_parents = distinct_prefixes.filter("members > 1").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("above")
    )
    with_parent_ids = salted_join(
        distinct_prefixes,
        shared_parents,
        "parent",
        "conv_id",
        distinct_prefixes,
        "left",
    )
    collision_error = F.raise_error(
        "Two prefixes share a digest; build the trie with another seed."
    )
    nodes = with_parent_ids.join(
        _aggregate_node_metrics(prefixes, distinct_prefixes), "node"
    ).select(
        "node",
        "parent",
        "depth",
        "conv_id",
        F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias(
            "parent_conv_id"
        ),
        F.when(F.col("n_convs") == F.col("members"), F.col("n_convs"))
        .otherwise(collision_error)
        .alias("n_convs"),
        *_NODE_METRICS[1:],
    )
    return PrefixTrie(nodes, prefixes.filter("is_last").select("conv_id", "node"))


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated ids of conversations ending there.

    Ids are sorted and serialized in parallel, in chunks of bounded size. SHA-256 is sequential, so each node's chunks
    are then streamed through it in ascending order, without holding the full id list in memory.
    """

    def hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        rows_by_node = itertools.groupby(rows, operator.itemgetter("node"))
        digests = (
            {"node": node, "ends_sha256": _sha256(row["ids"] for row in node_rows)}
            for node, node_rows in rows_by_node
        )
        return (
            pa.RecordBatch.from_pylist(records)
            for records in itertools.batched(digests, 10_000)
        )

    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    id_chunks = trie.endings.groupBy(
        "node", F.shiftright("conv_id", _PIECE_BITS).alias("piece")
    ).agg(serialized_ids)
    sorted_chunks = id_chunks.repartition("node").sortWithinPartitions("node", "piece")
    digests = sorted_chunks.mapInArrow(
        hash_id_lists, f"node {_DIGEST_TYPE}, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": _sha256(iter(()))}
    )


def filter_leaf_conversations(
    turns: DataFrame,
    trie: PrefixTrie,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
) -> DataFrame:
    """Return the turns of the minimal set of conversations that covers every prefix: the smallest id at each leaf.

    A conversation is dropped if it is a proper prefix of another or duplicates one with a smaller id. Rows not in the
    trie, such as those without an id, are kept. Duplicate rows and all columns are preserved, and empty input returns
    no rows.
    """
    key_col = temp_column_name()
    redundant_col = temp_column_name()
    redundant_convs = trie.endings.join(
        trie.nodes.filter("n_children = 0"), "conv_id", "left_anti"
    )
    redundant_flags = runtime.saved(
        redundant_convs.select(
            F.col("conv_id").alias(key_col), F.lit(True).alias(redundant_col)
        )
    )
    keyed_turns = turns.withColumn(key_col, F.col(id_col).try_cast("long"))
    flagged_turns = skew_safe_join(
        keyed_turns.dropna(subset=key_col), redundant_flags, key_col, turn_col, "left"
    )
    retained_turns = flagged_turns.filter(F.col(redundant_col).isNull()).drop(
        key_col, redundant_col
    )
    return retained_turns.union(
        keyed_turns.filter(F.col(key_col).isNull()).drop(key_col)
    )


def _prefixes(turns: DataFrame, series: Series, seed: int) -> DataFrame:
    """Return the prefix ending at each turn."""
    numbered_turns = series.with_totals(
        series.with_running(turns, SUM, {"depth": F.lit(1)}), {"length": F.count("*")}
    )
    turn_hashes = {
        field: F.xxhash64(F.lit(f"{seed} {field}"), "depth", "order.content")
        for field in _DIGEST_FIELDS
    }
    return series.with_running(numbered_turns, _XOR, turn_hashes).select(
        "conv_id",
        "depth",
        F.struct(*_DIGEST_FIELDS).alias("node"),
        F.struct(
            *(
                F.col(field).bitwiseXOR(turn_hash).alias(field)
                for field, turn_hash in turn_hashes.items()
            )
        ).alias("parent"),
        "n_tokens",
        (F.col("depth") == F.col("length")).alias("is_last"),
    )


def _with_roots(prefixes: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Add every conversation's empty prefix, marking it as the last prefix for ``conv_ids`` that have no turns."""
    nonempty_ids = prefixes.filter("depth = 1").select("conv_id")
    roots = nonempty_ids.withColumn("is_last", F.lit(False))
    if conv_ids is not None:
        roots = roots.union(
            conv_ids.distinct()
            .join(nonempty_ids, "conv_id", "left_anti")
            .withColumn("is_last", F.lit(True))
        )
    zero = F.lit(0).cast("long")
    root_cols = {
        "depth": zero,
        "node": F.struct(*(zero.alias(field) for field in _DIGEST_FIELDS)),
        "n_tokens": zero,
    }
    return union_tables(prefixes, roots.withColumns(root_cols))


def _aggregate_node_metrics(
    prefixes: DataFrame, distinct_prefixes: DataFrame
) -> DataFrame:
    """Compute the metrics of each ``node`` by summing partial results across shards."""
    key_cols = ["conv_id", "depth", "node"]
    visits = prefixes.select(*key_cols, F.coalesce("parent", "node").alias("parent"))
    contributions = distinct_prefixes.select(
        *key_cols,
        (F.col("depth") > 0).alias("is_child"),
        F.col("is_leaf").cast("long").alias("n_leaves"),
        ((F.col("members") - 1) * F.col("n_tokens")).alias("saved_tokens"),
    )
    entries = union_tables(
        visits,
        contributions,
        _sum_deeper_band_contributions(visits.select(key_cols), contributions),
    )
    n_shards = max(
        math.ceil(prefixes.count() / SHARD_PREFIXES),
        prefixes.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = entries.repartition(n_shards, "conv_id", _depth_band()).withColumn(
        "level", F.col("depth") % BAND_TURNS
    )
    schema = ", ".join(
        [f"node {_DIGEST_TYPE}", *(f"{name} long" for name in _NODE_METRICS)]
    )
    partial_metrics = (
        sharded.drop("conv_id", "depth")
        .fillna(0)
        .fillna(False)
        .mapInArrow(_accumulate, schema)
    )
    return partial_metrics.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _NODE_METRICS)
    )


def _sum_deeper_band_contributions(
    visits: DataFrame, contributions: DataFrame
) -> DataFrame:
    """For the last prefix of each depth band, sum its conversation's contributions from all deeper bands."""
    previous_band_end = (_depth_band() * BAND_TURNS - 1).alias("depth")
    sums = [F.sum(name).alias(name) for name in _SUBTREE_SUMS]
    band_totals = (
        contributions.filter(F.col("depth") >= BAND_TURNS)
        .groupBy("conv_id", previous_band_end)
        .agg(*sums)
    )
    band_ends = visits.filter(
        (F.col("depth") >= BAND_TURNS - 1) & ((F.col("depth") + 1) % BAND_TURNS == 0)
    )
    joined = band_ends.join(band_totals, ["conv_id", "depth"], "left")
    values = {name: F.col(name) for name in _SUBTREE_SUMS}
    return Series(("conv_id",), "depth").with_running(
        joined, SUM, values, backward=True
    )


def _depth_band() -> Column:
    return F.floor(F.col("depth") / BAND_TURNS)


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one shard's partial metrics. Rows with a ``parent`` are node visits, and the rest are contributions."""
    if not (shard_batches := list(batches)):
        return
    entries = pa.concat_batches(shard_batches)
    visits = entries.filter(entries["parent"].is_valid())
    contributions = entries.filter(entries["parent"].is_null())
    node_keys = _digests_to_keys(visits["node"])
    parent_keys = _digests_to_keys(visits["parent"])
    perfect_hash = PerfectHash(np.concatenate([node_keys, parent_keys]))
    visit_slots = perfect_hash.slots(node_keys)
    contribution_slots = perfect_hash.slots(_digests_to_keys(contributions["node"]))

    parent_slots, levels = np.zeros((2, len(perfect_hash)), np.int64)
    parent_slots[visit_slots], levels[visit_slots] = (
        perfect_hash.slots(parent_keys),
        visits["level"].to_numpy(),
    )
    child_slots = contribution_slots[
        contributions["is_child"].to_numpy(zero_copy_only=False)
    ]
    counts = [
        np.bincount(slots, minlength=len(perfect_hash))
        for slots in (visit_slots, parent_slots[child_slots])
    ]
    subtree_sums = np.zeros((len(perfect_hash), len(_SUBTREE_SUMS)), np.int64)
    np.add.at(
        subtree_sums,
        contribution_slots,
        np.column_stack([contributions[name].to_numpy() for name in _SUBTREE_SUMS]),
    )

    # Skip level 0: it is the root or the start of a band, whose sums the previous band already has as a contribution.
    slots_by_level = np.split(np.argsort(levels), np.cumsum(np.bincount(levels)))
    for slots in reversed(slots_by_level[1:]):
        np.add.at(subtree_sums, parent_slots[slots], subtree_sums[slots])
    digests = pa.StructArray.from_arrays(
        list(perfect_hash.keys.view(np.int64).T), _DIGEST_FIELDS
    )
    yield pa.record_batch([digests, *counts, *subtree_sums.T], ["node", *_NODE_METRICS])


def _digests_to_keys(digests: pa.StructArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in digests.flatten()]).view(
        np.uint64
    )


def _sha256(chunks: Iterator[str]) -> str:
    digest = hashlib.sha256(next(chunks, "").encode())
    for chunk in chunks:
        digest.update(f",{chunk}".encode())
    return digest.hexdigest()

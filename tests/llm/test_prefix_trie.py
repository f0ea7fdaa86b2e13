"""Compare the prefix trie with a brute-force trie built from tuples of turns. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtide.llm import frames, jobs, prefix_trie
from crowdtide.llm.perfect_hash import PerfectHash
from tests.helpers import collect_column, make_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS


def trie_by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[tuple(turns[:depth])].append(conv_id)
    parents = {path[:-1] for path in ids_by_path if path}
    rows = []
    for path, ids in ids_by_path.items():
        subtree = [other for other in ids_by_path if other[: len(path)] == path]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        stats = (
            len(ids),
            sum(len(other) == len(path) + 1 for other in subtree),
            sum(other not in parents for other in subtree),
            sum(
                (len(ids_by_path[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
        )
        parent = ids_by_path[path[:-1]][0] if path else None
        rows.append(
            (
                ids[0],
                len(path),
                parent,
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda row: row[:2])


def collect_rows(nodes) -> list[tuple]:
    return [tuple(row.values()) for row in records(nodes, "conv_id", "depth")]


def run_describe_prefix_trie(
    spark, conversations: dict[int, list[tuple[str, str]]]
) -> list[tuple]:
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = make_df(
        spark, SCHEMAS["conversations"], random.Random(0).sample(rows, len(rows))
    )
    conv_ids_df = make_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    return collect_rows(
        jobs.describe_prefix_trie(spark, "", turns=turns, conversations=conv_ids_df)
    )


def generate_branching_conversations(
    count: int, seed: int
) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "héllo 🙂"),
        ("use", "rhi"),
        ("", ""),
    ]
    ids = rng.sample(range(-100_000, 300_000), count)
    return {
        conv_id: rng.choices(turns, [9, 3, 3, 1, 1], k=rng.randrange(7))
        for conv_id in ids
    }


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    keys = np.column_stack(np.divmod(np.arange(count, dtype=np.uint64), np.uint64(7)))
    table = PerfectHash(np.concatenate([keys, keys[::3]]))
    assert sorted(table.slots(keys)) == list(range(count)) == list(range(len(table)))
    assert (table.keys[table.slots(keys)] == keys).all()
    for unknown_key in range(20):
        with pytest.raises(KeyError):
            table.slots(np.array([[unknown_key, 7]], np.uint64))


def test_trie_of_branching_conversations_matches_brute_force(spark):
    conversations = generate_branching_conversations(150, seed=1)
    assert run_describe_prefix_trie(spark, conversations) == trie_by_brute_force(
        conversations
    )


def test_long_conversations_are_sliced_and_sharded_by_depth_band(
    spark, every_key_is_hot, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", 40)
    turns = [("user", "x" * (n % 5)) for n in range(120)]
    branches = {
        7: turns,
        3: turns[:64],
        9: [*turns[:31], *turns[:40]],
        11: turns,
        400_000: [*turns[:100], ("user", "bye")],
    }
    conversations = generate_branching_conversations(60, seed=2) | branches
    assert run_describe_prefix_trie(spark, conversations) == trie_by_brute_force(
        conversations
    )


def test_duplicate_conversations_do_not_skew_shards(spark, monkeypatch):
    original_accumulate = prefix_trie._accumulate
    limit = 1_000

    def accumulate_with_size_check(batches):
        entries = list(batches)
        assert sum(map(len, entries)) < 2 * limit
        return original_accumulate(iter(entries))

    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", limit)
    monkeypatch.setattr(prefix_trie, "_accumulate", accumulate_with_size_check)
    conversations = {
        70_000 * n: [("user", "hi"), ("assistant", "hello")] for n in range(4_000)
    }
    assert run_describe_prefix_trie(spark, conversations) == trie_by_brute_force(
        conversations
    )


def test_handles_nulls_ties_duplicates_and_column_name_conflicts(spark):
    rows = [
        (1, None, None, None),
        (2, 0, "", ""),
        (None, 0, "user", "nobody's"),
        (3, 5, "b", "x"),
        (3, 5, "a", "y"),
    ]
    rows += [(4, 1, "a", "y")] * 2 + [
        (10 + n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    conflicting_cols = dict.fromkeys(
        ["order", "depth", "node", "n_tokens", "parent"], F.lit("mine")
    )
    turns = make_df(spark, SCHEMAS["conversations"], rows).withColumns(conflicting_cols)
    expected = {
        1: [("", "")],
        2: [("", "")],
        3: [("a", "y"), ("b", "x")],
        4: [("a", "y")] * 2,
    }
    expected |= {
        10 + n: [("user", text or "")] for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    assert collect_rows(
        jobs.describe_prefix_trie(spark, "", turns=turns)
    ) == trie_by_brute_force(expected)


def test_nodes_link_to_parents_and_support_custom_token_counts(spark):
    rows = [(1, 0, "u", "a b c"), (2, 0, "u", "a b c"), (2, 1, "a", "d")]
    turns = make_df(spark, "chat long, step int, who string, said string", rows)
    column_names = {
        "id_col": "chat",
        "turn_col": "step",
        "role_col": "who",
        "text_col": "said",
    }
    trie = prefix_trie.build_prefix_trie(
        turns, tokens=F.size(F.split("said", " ")), **column_names
    )
    nodes = collect_column(trie.nodes, "node", "depth")
    assert collect_column(trie.nodes, "parent", "depth") == [None, *nodes[:2]]
    assert collect_column(trie.nodes, "saved_tokens", "depth") == [3, 3, 0]
    assert collect_column(trie.endings, "node", "conv_id") == nodes[1:]


def test_prefix_digest_collision_raises(spark, monkeypatch):
    original_prefixes = prefix_trie._prefixes
    colliding_digest = F.struct(
        F.col("depth").alias("high"), F.col("depth").alias("low")
    )
    monkeypatch.setattr(
        prefix_trie,
        "_prefixes",
        lambda *args: original_prefixes(*args).withColumn("node", colliding_digest),
    )
    with pytest.raises(Exception, match="share a digest"):
        run_describe_prefix_trie(spark, {1: [("user", "one")], 2: [("user", "other")]})


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_leaf_filter_drops_prefix_and_duplicate_conversations(
    spark, monkeypatch, broadcast_bytes
):
    def is_prefix_or_duplicate(conv_id: int) -> bool:
        prefix = conversations[conv_id]
        matching_ids = [
            other_id
            for other_id, turns in conversations.items()
            if turns[: len(prefix)] == prefix
        ]
        return any(
            len(conversations[other_id]) > len(prefix) or other_id < conv_id
            for other_id in matching_ids
        )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    conversations = generate_branching_conversations(80, seed=3)
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(None, None, None, None)] * 2
    turns = make_df(spark, SCHEMAS["conversations"], rows).withColumn(
        "node", F.lit("mine")
    )
    trie = prefix_trie.build_prefix_trie(turns)
    expected = [
        (*row, "mine")
        for row in rows
        if row[0] is None or not is_prefix_or_duplicate(row[0])
    ]
    assert 2 < len(expected) < len(rows)
    assert Counter(
        map(tuple, prefix_trie.filter_leaf_conversations(turns, trie).collect())
    ) == Counter(expected)
    assert prefix_trie.filter_leaf_conversations(turns.limit(0), trie).collect() == []

"""Test the conversation prefix trie against a naive reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limbwise.llm import queries, queries_sql
from limbwise.llm.parentheses import BalancedParentheses
from limbwise.llm.prefix_trie import build_prefix_trie
from tests.llm.support import generate_text
from tests.support.compare import assert_matches_sql, assert_same_rows

Chats = dict[int, list[tuple[str, str]]]

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, chats: Chats):
    rows = [
        (id_, turn, *message)
        for id_, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def build_reference_trie(chats: Chats) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    child_counts = {
        node: sum(bool(n) and n[:-1] == node for n in ids_by_prefix)
        for node in ids_by_prefix
    }
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_words = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode().split())
            for n in subtree
            if n
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            saved_words,
        )
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 90)), min_size=1, max_size=30)
)
def test_parentheses_navigation_matches_stack_reference(run_lengths):
    bits, depth = [], 0
    for opens, closes in run_lengths:
        closes = min(closes, depth + opens)
        bits += [True] * opens + [False] * closes
        depth += opens - closes
    bits += [False] * depth
    stack, close, parent = [], {}, {}
    for position, opens in enumerate(bits):
        if opens:
            parent |= {position: stack[-1]} if stack else {}
            stack.append(position)
        else:
            close[stack.pop()] = position

    tree = BalancedParentheses(np.array(bits))
    positions = np.arange(len(bits))
    assert tree.find_close(np.array([*close])).tolist() == [*close.values()]
    enclosing = tree.find_close(np.array([*parent], int), ancestor=1)
    assert enclosing.tolist() == [close[position] for position in parent.values()]
    assert tree.rank_open(positions).tolist() == np.cumsum(bits).tolist()
    is_leaf = [close.get(position) == position + 1 for position in positions]
    assert tree.rank_leaf(positions).tolist() == (np.cumsum(is_leaf) - is_leaf).tolist()


@pytest.mark.parametrize(
    ("shard_turns", "tier_turns"), [(1, 1024), (40, 3), (2**16, 1)]
)
def test_trie_matches_reference_across_shard_and_tier_sizes(
    spark, shard_turns, tier_turns
):
    rng = random.Random(shard_turns)
    messages = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", " one\ttwo\nthree x "),
    ]
    ids = rng.sample(range(-500, 5000), 300)
    chats = {
        id_: rng.choices(messages, (6, 2, 1), k=rng.randint(0, 10)) for id_ in ids[:200]
    }
    chats |= dict.fromkeys(ids[200:], messages * 2)
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in chats], ["conv_id"])
    options = {"shard_turns": shard_turns, "tier_turns": tier_turns}
    trie = build_prefix_trie(make_turns_df(spark, chats), conv_ids_df, **options)
    assert_same_rows(trie.with_ending_digests(), build_reference_trie(chats))


@pytest.mark.usefixtures("tiny_limits")
def test_splits_long_and_heavily_duplicated_conversations(spark):
    long_chat = [("user", f"turn {number % 7}") for number in range(150)]
    chats = {1: long_chat, 2: long_chat[:97] + [("user", "bye")]} | dict.fromkeys(
        range(3, 300), long_chat[:1]
    )
    trie = build_prefix_trie(make_turns_df(spark, chats), shard_turns=60, tier_turns=16)
    assert_same_rows(trie.with_ending_digests(), build_reference_trie(chats))
    assert trie.endings.agg(F.max(F.size("ends"))).first()[0] <= 20


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *[
            (1, 5, "a", "late"),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "a", "late"),
        ],
        *[(3, 0, "a", "twice")] * 2,
        *[(4, 0, "a:1", "b"), (5, 0, "a", "1:b"), (None, 0, "a", "stray")],
        *[(6, 0, "a", long_text), (2**63 - 1, 0, "a", long_text)],
    ]
    conflicting_columns = dict.fromkeys(
        ["digest", "words", "place", "path", "depth", "a.b"], F.lit("mine")
    )
    chats = {
        **dict.fromkeys((1, 2), [("", ""), ("a", "late")]),
        **{3: [("a", "twice")] * 2, 4: [("a:1", "b")], 5: [("a", "1:b")]},
        **dict.fromkeys((6, 2**63 - 1), [("a", long_text)]),
    }
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
    )
    assert_same_rows(trie.with_ending_digests(), build_reference_trie(chats))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 7, "a", "y"), (2, 7, "a", "x")]
    nodes = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert_same_rows(nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


@pytest.mark.usefixtures("tiny_limits")
def test_conversations_can_be_reconstructed_from_nodes_with_turns(spark):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("", "")]
    chats = {
        id_: rng.choices(messages, (6, 2, 1), k=rng.randint(1, 15)) for id_ in range(40)
    }
    tied_rows = [
        (50, 0, "a", "x"),
        (50, 0, "a", "y"),
        (51, 0, "a", "y"),
        (52, 0, "a", "x"),
    ]
    edge_case_df = spark.createDataFrame(
        [*tied_rows, (53, None, None, None), (None, 0, "a", "stray")], TURNS_SCHEMA
    )
    turns_df = (
        make_turns_df(spark, chats)
        .union(edge_case_df)
        .withColumn("place", F.lit("mine"))
    )
    trie = build_prefix_trie(turns_df, shard_turns=50)
    nodes = {
        (node.conv_id, node.depth): node for node in trie.with_turns(turns_df).collect()
    }

    def reconstruct_prefix(conv_id: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[conv_id, depth]
        return (
            [
                *reconstruct_prefix(node.parent_conv_id, depth - 1),
                (node.role, node.text),
            ]
            if depth
            else []
        )

    restored = {
        id_: reconstruct_prefix(*node)
        for *node, ends in trie.endings.collect()
        for id_ in ends
    }
    assert sorted(restored.pop(50)) == [("a", "x"), ("a", "y")]
    assert restored == chats | {51: [("a", "y")], 52: [("a", "x")], 53: [("", "")]}
    assert nodes[0, 0].text is None


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_prefix_trie(make_turns_df(spark, {})).with_ending_digests().collect()
        == []
    )


def test_job_matches_reference_sql(spark, corpus):
    nodes = queries.build_conversation_trie(spark, corpus)
    assert assert_matches_sql(nodes, queries_sql.CONVERSATION_TRIE, corpus)

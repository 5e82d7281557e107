"""The trie of conversation prefixes against one built from nested Python tuples."""

import hashlib
import random
from collections import defaultdict

import pytest

from appmetrics.llm import prefix_trie


def expected_nodes(conversations):
    """Rows of the trie of {conv_id: turns}; a turn is (role, text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    rows = set()
    for node, ids in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in subtree if other)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below[node]),
                  sum(not below[other] for other in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_nodes(spark, conversations):
    turns = [(c, k, *turn) for c, all_turns in conversations.items() for k, turn in enumerate(all_turns)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(row) for row in prefix_trie.prefix_trie(frame, ids).collect()]


@pytest.mark.parametrize("cells", [prefix_trie.CELLS, 30])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "CELLS", cells)
    draw = random.Random(cells)
    # Turns made up for the test: few different ones, so that conversations share prefixes of any length.
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "yes", "tell me more", " a  b\tc "]))
    conversations = {c * 1000: tuple(turn() for _ in range(draw.choice([0, 1, 2, 2, 3, 4, 12]))) for c in range(150)}
    conversations |= {-c: conversations[7000] for c in range(1, 60)}
    found = found_nodes(spark, conversations)
    assert len(found) == len(set(found))
    assert set(found) == expected_nodes(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "x"), (1, 2, None, None, "x"), (1, 1, "user", "then", "x"), (1, 1, "user", "then", "x"),
            (2, 5, "user", "first", "x"), (None, 0, "user", "lost", "x"), (3, 0, "user", "long " * 1_000_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parent_conv_id string")
    found = {tuple(row) for row in prefix_trie.prefix_trie(turns).collect()}
    first, then = ("user", "first"), ("user", "then")
    assert found == expected_nodes({1: (first, then, then, ("", "")), 2: (first,), 3: (("user", "long " * 1_000_000),)})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0

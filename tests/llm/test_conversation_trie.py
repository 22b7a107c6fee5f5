"""Prefix tries against one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from tidepool.llm import conversation_trie
from tidepool.llm.conversation_trie import conversation_turns, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, children, below = {}, {}, {}
    for key, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(key)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = set()
    for node in sorted(members, key=len, reverse=True):
        own, next_ = members[node], children.get(node, [])
        words = len((node[-1][1]).split()) if node else 0
        below[node] = (sum(below[x][0] for x in next_) or 1, sum(below[x][1] for x in next_) + (len(own) - 1) * words)
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(next_), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns():
    """Made-up chats over few different turns, one long chat sent again after each turn, and many copies of one."""
    draw = random.Random(5)
    texts = ["", "yes", "no  thanks", "go\ton", "a b c d"]
    chats = {k: [(draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.randrange(1, 6))] for k in range(-20, 150)}
    long = [("user", f"step {i}") for i in range(40)]
    chats |= {1000 + i: long[: i + 1] for i in range(40)}
    chats |= {(1 << 40) + 70_000 * i: [("user", "hello there"), ("assistant", "yes")] for i in range(60)}
    return chats


@pytest.mark.parametrize("members", [256, 5, 0])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, members):
    monkeypatch.setattr(conversation_trie, "LEAST_MEMBERS", members)
    monkeypatch.setattr(conversation_trie, "GROUP_TURNS", 100)
    chats = made_up_turns()
    rows = [(k, i, role, text, "x") for k, said in chats.items() for i, (role, text) in enumerate(said)]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "conv_id long, turn long, role string, text string, node string")
    found = [tuple(r) for r in prefix_nodes(conversation_turns(turns)).select(COLUMNS).collect()]
    assert set(found) == plain_trie(chats) and len(found) == len(set(found))


def test_null_turns_come_first_and_ties_go_by_role_and_text(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", None), (2, 0, "", "a"), (2, 5, "user", ""), (None, 0, "user", "a"), (3, 0, "", "a"), (3, 0, "", "a")]
    turns = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {tuple(r) for r in prefix_nodes(turns).select(COLUMNS).collect()}
    assert found == plain_trie({1: [("", "a"), ("user", ""), ("user", "b")], 2: [("", "a"), ("user", "")], 3: [("", "a"), ("", "a")]})


def test_conversations_without_turns_and_an_empty_table(spark):
    kind = "conv_id long, turns array<struct<said: long, words: long>>"
    found = prefix_nodes(spark.createDataFrame([(4, None), (3, []), (None, [])], kind)).select(COLUMNS).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert prefix_nodes(spark.createDataFrame([], kind)).count() == 0

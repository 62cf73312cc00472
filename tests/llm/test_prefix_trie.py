"""The trie of conversations against brute force. All chat turns are made up for the tests."""

import hashlib
import random

from tradeledger.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key1 string"


def _expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        rows.add((
            min(inside),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(inside),
            sum(len(n) == len(node) + 1 for n in below),
            len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_brute_force(spark):
    draw = random.Random(5)
    turns = [("user", "a"), ("user", "bé"), ("user", ""), ("", "a"), ("use", "ra")]
    conversations = {c: [draw.choice(turns[: 1 + c % 5]) for _ in range(draw.choice([1, 2, 3, 4, 5, 8, 9, 14]))] for c in range(-3, 120)}
    conversations |= {c: conversations[7] for c in range(2000, 6000, 13)} | {9000: [], 9001: []}
    rows = [(c, i, *t, "own", "own") for c, ts in conversations.items() for i, t in enumerate(ts)]
    draw.shuffle(rows)
    rows = [(c, None if i == 0 else i, r or None, t or None, *own) for c, i, r, t, *own in rows]
    named = spark.createDataFrame([(9000,), (9001,), (5,), (5,), (None,)], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "a", "", "")], SCHEMA), named)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(conversations)


def test_repeated_turns_long_texts_and_no_turns(spark):
    rows = [(1, 0, "user", "x" * 100_000, "", "")] * 2 + [(2, 0, "user", "x" * 100_000, "", "")]
    found = {(r.conv_id, r.depth): r.saved_tokens for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 100_000, (1, 1): 100_000, (1, 2): 0}
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0

"""The conversation trie against one built from whole conversations."""

import hashlib
import random

from marketlens.llm import prefix_trie as trie
from marketlens.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth int, `key` string"


def plain_trie(conversations):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(k) for k in sorted(ids) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), children, len(leaves), saved, digest))
    return sorted(rows, key=str)


def made_up(seed, n):
    """Made-up conversations of few different turns; a third start alike, some are copies, one is long."""
    random.seed(seed)
    turn = lambda: (random.choice(("user", "assistant")), " ".join(random.choices(("yes", "no", "why"), k=random.randint(0, 2))))
    talks = {k: [turn() for _ in range(random.randint(1, 6))] for k in range(n)}
    for k in range(0, n, 3):
        talks[k][0] = ("user", "hello there")
    talks |= {n + k: talks[k] for k in range(0, n, 4)} | {2 * n: [("user", "again")] * 700}
    return talks


def rows_of(talks):
    return [(c, k, role, text, 0, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]


def test_trie_equals_one_of_whole_conversations(spark, monkeypatch):
    """With many shards, and with so few that whole subtrees lie in one."""
    talks = made_up(1, 60)
    talks[2 * 60] = talks[120][:300]
    turns = spark.createDataFrame(random.sample(rows_of(talks), k=sum(map(len, talks.values()))), TURNS)
    empty = spark.createDataFrame([(900,), (900,), (5,), (None,)], "conv_id bigint")
    for shards in (1024, 8, 1):
        monkeypatch.setattr(trie, "SHARDS", shards)
        assert sorted(map(tuple, prefix_trie(turns, empty).collect()), key=str) == plain_trie(talks | {900: []})


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, rows without a conversation are left out."""
    rows = [(1, 0, "user", "b"), (1, None, None, "a"), (1, 1, "user", None), (2, 3, "", "a"), (2, 3, "", "a"), (None, 0, "user", "x")]
    turns = spark.createDataFrame([(*r, 0, None) for r in rows], TURNS)
    want = {1: [("", "a"), ("user", "b"), ("user", "")], 2: [("", "a"), ("", "a")]}
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == plain_trie(want)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_gives_entries_in_order_from_memory_and_files():
    random.seed(2)
    queue, entries = SpillingQueue(50), [(random.randint(0, 40), k) for k in range(1234)]
    for entry in entries:
        queue.push(entry)
    got = [sorted(queue.take((k,))) for k in range(41)]
    assert [x for part in got for x in part] == sorted(entries) and not queue.heap and not queue.runs

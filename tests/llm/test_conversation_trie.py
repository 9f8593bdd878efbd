import hashlib
import random
from collections import defaultdict

from listingflow.llm import conversation_trie as module
from listingflow.llm.conversation_trie import STEP, conversation_trie, walk


def test_a_beginning_without_conversations_of_its_own_spans_shards():
    """Copies of one conversation fill three shards."""
    path, sizes = b"a" * STEP + b"b" * STEP, [1, 2]
    edges = {0: (b"", path), 1: (path, path), 2: (path, b"")}
    found = [list(walk(((shard, 10 * shard + i, path, sizes) for i in range(4)), edges)) for shard in range(3)]
    parts = [node for some in found for node in some if node["kind"] == "part"]
    assert not any(node["kind"] == "node" for some in found for node in some)
    assert [(p["depth"], p["conv_id"], p["n_convs"]) for p in parts[:3]] == [(2, 0, 4), (1, None, 0), (0, None, 0)]


def brute_force(turns, names=()):
    """All beginnings of the conversations, each counted by itself."""
    whole = {c: [] for c in names}
    for c, turn, role, text in turns:
        if c is not None:
            whole.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(some)] for c, some in whole.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, some in whole.items():
        for d in range(len(some) + 1):
            members[tuple(some[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node])
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_turns():
    """Invented chats: many copies of a long one, shared first turns, nulls."""
    draw = random.Random(4)
    turns = []
    for c in range(400):
        n = 6 if c % 3 == 0 else draw.randint(1, 5)
        for turn in range(n):
            text = "same é" if c % 3 == 0 or turn == 0 else draw.choice(["yes", "no", "", None])
            turns.append((c, turn if turn else draw.choice([0, None]), draw.choice(["user", None]) if c % 3 else "user", text))
    return turns + [(None, 1, "user", "lost"), (7, 9, "a", "bc"), (8, 9, "ab", "c")]


def test_nodes_equal_brute_force_however_the_shards_fall(spark, monkeypatch):
    monkeypatch.setattr(module, "ENDS", 10)
    # More copies, so that they span several shards.
    turns = made_up_turns() + [(c, turn, "user", "same é") for c in range(2000, 2600) for turn in range(6)]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, path int")
    names = spark.createDataFrame([(c,) for c in (1, 1000, 1001, None)], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie(table, names).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found), key=str) == brute_force(turns, (1000, 1001))


def test_no_conversations_have_no_nodes(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
    (only,) = conversation_trie(spark.createDataFrame([], schema), spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert only[:7] == (3, 0, None, 1, 0, 1, 0)

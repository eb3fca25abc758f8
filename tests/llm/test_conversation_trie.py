"""The tree of shared turns against a plain dictionary of all beginnings."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from funnelcake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_dictionary(rows, ids=()):
    conversations = {i: [] for i in ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {i: tuple(turn[2:] for turn in sorted(turns)) for i, turns in conversations.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (
            (len(own) - 1) * len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(i) for i in sorted(own) if len(sequences[i]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed, conversations=120, longest=9):
    """Made-up chats over few different turns, so that many begin alike; some are copies, one is long."""
    dice = random.Random(seed)
    rows = []
    for conv_id in range(-3, conversations):
        for turn in range(dice.randint(1, longest) if conv_id else 60):
            text = dice.choice(["hello there", "hello  there", "yes", "no\tway", "", None])
            rows.append((conv_id * 7, turn, ["user", "assistant"][turn % 2], text if turn < 60 else "end"))
    return rows


@pytest.mark.parametrize("crowd, at_once", [(2000, 500_000), (3, 500_000), (10, 40), (1, 1)])
def test_equal_to_a_dictionary(spark, monkeypatch, crowd, at_once):
    monkeypatch.setattr(trie, "CROWD", crowd)
    rows = made_up_turns(crowd)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted((tuple(row) for row in trie.conversation_trie(turns).collect()), key=str)
    assert got == by_dictionary(rows)


def test_subtrees_that_span_batches(monkeypatch):
    import pyarrow as pa
    keys = [bytes([n]) * trie.KEY for n in range(9)]
    rows = [{"top": keys[1 + n // 3], "path": trie.ROOT + keys[1 + n // 3] + keys[n % 3], "words": [1, 1], "n_convs": 1,
             "conv_id": n, "crowded": 0, "ends_sha256": str(n)} for n in range(9)]
    schema = pa.schema([("top", pa.binary()), ("path", pa.binary()), ("words", pa.list_(pa.int64())),
                        ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("crowded", pa.int32()),
                        ("ends_sha256", pa.string())])

    def peeled(batch_size):
        batches = [pa.RecordBatch.from_pylist(rows[at:at + batch_size], schema) for at in range(0, 9, batch_size)]
        return sorted((row for batch in trie._peel_groups(iter(batches)) for row in batch.to_pylist()), key=str)

    whole = peeled(9)
    assert len(whole) == 12
    monkeypatch.setattr(trie, "TURNS_AT_ONCE", 2)
    assert peeled(1) == peeled(2) == peeled(4) == whole


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, None, None, None), (None, 1, "x", "y"),
            (3, None, "user", "a"), (3, 5, "user", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "'x' AS node")
    ids = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,), (None,)], "conv_id long")
    got = sorted((tuple(row) for row in trie.conversation_trie(turns, ids).collect()), key=str)
    assert got == by_dictionary(rows, [1, 2, 3, 9])
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(empty).count() == 0
    assert [tuple(row)[:4] for row in trie.conversation_trie(empty, ids.where("conv_id = 9")).collect()] == [
        (9, 0, None, 1)]

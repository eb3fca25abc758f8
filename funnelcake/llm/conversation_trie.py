"""The tree of turns that conversations have in common, built by peeling turns off from the end.

Every distinct beginning of a conversation is a node.  The deepest turns are looked at first: nodes and conversations
that end at the same depth are merged where their turns so far are equal, and lose their last turn, until only the
root is left.  A node's totals are known the moment it is found.

Conversations are dealt to tasks by their first turns.  Where more than ``CROWD`` different conversations share a
beginning, one more turn tells them apart, so no task gets a large part of them.  Tasks peel what they hold; the few
crowded beginnings are then merged by Spark, depth by depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
CROWD = 2000
TURNS_AT_ONCE = 500_000
KEY = 16                        # bytes of one node's key
ROOT = bytes(KEY)
NODE = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` and ``words``.

    ``path`` holds the root's key and one for each turn, which depends on this turn's role and text and on all turns
    before it; ``words`` counts the words of each text.  Texts are reduced to digests before any row moves.
    """
    role, text = (F.coalesce(column, F.lit("")) for column in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    listed = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        listed = every.join(listed, "conv_id", "left")
    rows = listed.select("conv_id", F.coalesce("turns.digest", F.array().cast("array<binary>")).alias("digests"),
                         F.coalesce("turns.words", F.array().cast("array<long>")).alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                keys = [ROOT]
                for digest in digests:
                    keys.append(hashlib.blake2b(keys[-1] + digest, digest_size=KEY).digest())
                paths.append(b"".join(keys))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()),
                                              batch.column("words")], names=["conv_id", "path", "words"])

    return rows.mapInArrow(chain, "conv_id long, path binary, words array<long>")


def _key(depth: Column | int) -> Column:
    """The key of the node that ``path`` passes at ``depth``."""
    return F.substring("path", F.lit(KEY) * depth + 1, F.lit(KEY))


def distinct_conversations(paths: DataFrame) -> DataFrame:
    """One row per different conversation: ``node`` at its end, ``path``, ``words``, ``length`` and its copies.

    Copies are counted (``n_convs``), their smallest id is kept (``conv_id``), and all their ids stream through
    ``ends_sha256`` in order, so a conversation with very many copies takes no more memory than others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if key == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        yield rows([(node, state.hexdigest())] if node is not None else [])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key for key, _ in done], pa.binary()),
                                           pa.array([value for _, value in done], pa.string())],
                                          names=["node", "ends_sha256"])

    ended = paths.withColumn("length", (F.length("path") / KEY - 1).cast("int")).withColumn("node", _key(F.col("length")))
    digests = (ended.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
               .mapInArrow(digest, "node binary, ends_sha256 string"))
    return (ended.groupBy("node").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"),
                                      F.any_value("length").alias("length"), F.count("*").alias("n_convs"),
                                      F.min("conv_id").alias("conv_id"))
            .join(digests, "node"))


def peel(paths: list[bytes], words: np.ndarray, n_convs: np.ndarray, conv_id: np.ndarray, tops: np.ndarray,
         digests: list[str]) -> pa.RecordBatch:
    """All nodes at depth ``tops`` (at least 1) and below of some different conversations, as rows of ``NODE``.

    ``words`` holds the word counts of all their turns one after the other.  The nodes on top get no
    ``parent_conv_id``, as other conversations may share their parents.
    """
    order = sorted(range(len(paths)), key=paths.__getitem__)      # equal beginnings become neighbours
    lengths = np.array([len(path) // KEY - 1 for path in paths])
    words_at, order = np.cumsum(lengths) - lengths, np.array(order)
    lengths, words_at, tops, total, least = (x[order] for x in (lengths, words_at, tops, n_convs, conv_id))
    starts = np.cumsum(lengths + 1) - lengths - 1
    keys = np.frombuffer(b"".join(paths[i] for i in order), np.uint64).reshape(-1, KEY // 8)
    # By conversation: the totals of the node that it stands for, or of itself as long as it has not been reached.
    leaves, saved, node = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), np.full(len(order), -1)
    by_length = np.argsort(lengths, kind="stable")
    ended = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))
    alive, found, parents, number = np.empty(0, np.int64), [], [], 0
    for depth in range(int(lengths.max()), 0, -1):
        alive = np.sort(np.concatenate([alive, by_length[ended[depth]:ended[depth + 1]]]))
        alive = alive[tops[alive] <= depth]
        if not len(alive):
            continue
        at = keys[starts[alive] + depth]
        heads = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]).any(axis=1)]))
        first, child = alive[heads], node[alive]
        convs, smallest = np.add.reduceat(total[alive], heads), np.minimum.reduceat(least[alive], heads)
        children = np.add.reduceat((child >= 0).astype(np.int64), heads)
        below = np.add.reduceat(leaves[alive], heads) + (children == 0)
        spared = np.add.reduceat(saved[alive], heads) + (convs - 1) * words[words_at[first] + depth - 1]
        ends_here = np.maximum.reduceat(np.where(child < 0, order[alive], -1), heads)
        owner = np.repeat(smallest, np.diff([*heads, len(alive)]))
        parents.append((child[child >= 0], owner[child >= 0]))
        found.append((starts[first] + depth, np.full(len(first), depth), smallest, convs, children, below, spared,
                      ends_here))
        total[first], least[first], leaves[first], saved[first] = convs, smallest, below, spared
        node[first] = np.arange(number, number + len(first))
        number += len(first)
        alive = first
    place, depth, smallest, convs, children, below, spared, ends_here = map(np.concatenate, zip(*found))
    parent, unknown = np.zeros(number, np.int64), np.ones(number, bool)
    for nodes, ids in parents:
        parent[nodes], unknown[nodes] = ids, False
    as_binary = lambda at: pa.Array.from_buffers(pa.binary(KEY), number, [None, pa.py_buffer(keys[at].tobytes())]).cast(
        pa.binary())
    return pa.RecordBatch.from_arrays(
        [as_binary(place), as_binary(place - 1), pa.array(depth, pa.int32()), pa.array(smallest),
         pa.array(parent, mask=unknown), pa.array(convs), pa.array(children), pa.array(below), pa.array(spared),
         pa.array([digests[i] if i >= 0 else NO_ENDS for i in ends_here.tolist()])],
        names=[field.split(" ")[0] for field in NODE.split(", ")])


def _peel_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel conversations sorted by ``top``, the node that their own subtree begins with, some subtrees at a time."""

    def peeled(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        numbers = lambda name: table[name].to_numpy().astype(np.int64)
        return peel(table["path"].to_pylist(), pa.concat_arrays([c.flatten() for c in table["words"].chunks]).to_numpy(),
                    numbers("n_convs"), numbers("conv_id"), numbers("crowded") + 1, table["ends_sha256"].to_pylist())

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("words").flatten())
        if size < TURNS_AT_ONCE:
            continue
        # The last subtree may go on in the next batch.
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        tops = whole.column("top")
        last = pa.compute.index(tops, tops[-1]).as_py()
        if last:
            yield peeled([whole.slice(0, last)])
        held = [whole.slice(last)]
        size = len(held[0].column("words").flatten())
    if held and sum(map(len, held)):
        yield peeled(held)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the root without turns on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's turns are ordered by ``turn`` (NULL
    first), then by role and a digest of the text; repeated rows are turns of their own.  NULL roles and texts count as
    empty, and rows without a ``conv_id`` belong to no conversation.  ``conversations`` may name all ``conv_id``, so
    that those without turns count as well; they end at the root.  Without any conversation there is no node.

    Returned are ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of the tree at or below the node), ``saved_tokens`` (words that need not be read again if shared
    turns are read once, at or below the node) and ``ends_sha256`` (of the ids of the conversations that end there).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    distinct = distinct_conversations(turn_paths(turns, conversations)).checkpoint()
    passed = distinct.select("node", "words", "path", F.explode(F.sequence(F.lit(0), "length")).alias("depth")).select(
        F.col("node").alias("end"), _key(F.col("depth")).alias("node"), "depth",
        F.when(F.col("depth") > 0, _key(F.col("depth") - 1)).alias("parent"),
        F.when(F.col("depth") > 0, F.get("words", F.col("depth") - 1)).otherwise(0).alias("words"))
    crowded = (passed.groupBy("node", "depth", "parent", "words").agg(F.count("*").alias("n"))
               .where((F.col("n") > CROWD) | (F.col("depth") == 0)).drop("n").checkpoint())
    deepest = crowded.agg(F.max("depth")).first()[0]
    if deepest is None:
        deepest = -1
    if deepest > 0:
        crowds = (passed.select("end", "node").join(crowded.where("depth > 0").select("node"), "node")
                  .groupBy(F.col("end").alias("node")).agg(F.count("*").cast("int").alias("crowded")))
        distinct = distinct.join(crowds, "node", "left").fillna(0, "crowded")
    else:
        distinct = distinct.withColumn("crowded", F.lit(0))
    peeled = (distinct.where("length > crowded").withColumn("top", _key(F.col("crowded") + 1))
              .repartition("top").sortWithinPartitions("top")
              .select("top", "path", "words", "n_convs", "conv_id", "crowded", "ends_sha256")
              .mapInArrow(_peel_groups, NODE).checkpoint())
    tops = peeled.where("parent_conv_id IS NULL")

    sums = [F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256")]
    columns = ["node", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    none, no_ends = F.lit(0).cast("long"), F.lit(None).cast("string")

    def as_child(nodes: DataFrame) -> DataFrame:
        return nodes.select(F.col("parent").alias("node"), "conv_id", "n_convs", (none + 1).alias("n_children"),
                            "n_leaves", "saved_tokens", no_ends.alias("ends_sha256"))

    ending = distinct.where("length <= crowded").select(
        "node", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"),
        "ends_sha256")
    direct = crowded.join(as_child(tops).union(ending).groupBy("node").agg(*sums), "node", "left").checkpoint()
    merged = []
    for depth in range(deepest, -1, -1):
        here = direct.where(F.col("depth") == depth)
        parts = here.select(columns)
        if merged:
            parts = parts.union(as_child(merged[-1]))
        merged.append(here.select("node", "parent", "depth", "words").join(parts.groupBy("node").agg(*sums), "node")
                      .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("int"))
                      .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
                      .drop("words").checkpoint())
    results = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    if not merged:
        return peeled.select(results)
    shared = reduce(DataFrame.unionByName, merged)
    owners = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = shared.unionByName(tops.drop("parent_conv_id")).join(owners, "parent", "left")
    return upper.select(results).union(peeled.where("parent_conv_id IS NOT NULL").select(results))

"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours of neighbours.

The graph starts from a few random orders in which similar vectors tend to stand next to each other.  Joins of each
vector's list with its neighbours' lists then propose closer neighbours.  Lists are short; where one is saturated with
links, it is enlarged to everything its vector can reach, compared in blocks, so that no link within a group is missed.
An audit compares a bounded set of vectors with all others.  New orders are added until these vectors have found their
links, on average over all of them and over those with few links, so that large groups do not hide small ones.  Where
duplicates are so rare that few audited vectors have any link, planted probes join the search and must be found as well:
vectors turned just as far from a drawn one as a link allows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.llm.batches import schema_with
from funnelcake.operators.components import connected_components
from funnelcake.session import ensure_checkpoint_dir

EDGE = "a long, b long, cosine double"
NEXT_TO_EACH_OTHER = 4
BLOCK = 1000
ENOUGH_LINKED = 30
ROUNDING = 1e-9


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles, scaled to length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine)],
                                      names=["a", "b", "cosine"])


def neighbours_in_orders(nodes: DataFrame, floor: float, orders: int, seed: int) -> DataFrame:
    """Pairs of at least ``floor`` cosine among vectors that stand close together in one of the random orders.

    An order sorts by the sides of 62 random planes on which a vector lies, so vectors that agree on many first planes
    are close.  The last vectors of a partition miss their successors in the next one, which other orders make up for.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [[] for _ in range(batch.num_rows)]
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = matrix(batch.column("vector").take(pa.array(rows)))
                for order in range(orders):
                    planes = np.random.default_rng([seed, order, size]).standard_normal((size, 62))
                    signs = (vectors @ planes > 0) @ (1 << np.arange(62, dtype=np.int64))
                    for row, key in zip(rows.tolist(), signs.tolist()):
                        keys[row].append(key)
            yield batch.append_column("keys", pa.array(keys, pa.list_(pa.int64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            fresh = 0
            if last is not None:
                fresh = last.num_rows
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(max(0, batch.num_rows - NEXT_TO_EACH_OTHER))
            ids, sizes = np.array(batch.column("node")), np.array(batch.column("size"))
            part = np.array(batch.column("part")) * orders + np.array(batch.column("order"))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = matrix(batch.column("vector").take(pa.array(rows)))
                for step in range(1, min(NEXT_TO_EACH_OTHER, len(rows) - 1) + 1):
                    a, b = rows[:-step], rows[step:]
                    cosine = np.einsum("ij,ij->i", vectors[:-step], vectors[step:])
                    near = (cosine >= floor) & (part[a] == part[b]) & (b >= fresh) & (ids[a] != ids[b])
                    yield edges(np.minimum(ids[a], ids[b])[near], np.maximum(ids[a], ids[b])[near], cosine[near])

    sides = nodes.mapInArrow(place, schema_with(nodes, "keys array<long>"))
    return (sides.select("node", "part", "size", "vector", F.posexplode("keys").alias("order", "key"))
            .repartitionByRange("part", "order", "key")
            .sortWithinPartitions("part", "order", "key", F.xxhash64("node", "order", F.lit(seed)))
            .drop("key").mapInArrow(compare, EDGE).groupBy("a", "b").agg(F.max("cosine").alias("cosine")))


def neighbours_of_neighbours(near: DataFrame, nodes: DataFrame, floor: float, list_size: int) -> DataFrame:
    """New pairs of at least ``floor`` cosine, out of each vector's neighbours' own lists of nearest neighbours."""
    both = near.select("a", "b", "cosine").union(near.select("b", "a", "cosine"))
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    lists = both.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= list_size).select("a", "b")
    proposed = (lists.alias("x").join(lists.alias("y"), F.col("x.b") == F.col("y.a"))
                .select(F.least("x.a", "y.b").alias("a"), F.greatest("x.a", "y.b").alias("b"))
                .where("a < b").distinct().join(near, ["a", "b"], "left_anti"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size"))
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                part = batch.take(rows)
                cosine = np.einsum("ij,ij->i", matrix(part.column("of_a")), matrix(part.column("of_b")))
                hit = cosine >= floor
                yield edges(np.array(part.column("a"))[hit], np.array(part.column("b"))[hit], cosine[hit])

    of = lambda end: nodes.select(F.col("node").alias(end), F.col("vector").alias(f"of_{end}"), "size")
    return proposed.join(of("a"), "a").join(of("b").drop("size"), "b").mapInArrow(compare, EDGE)


def planted(nodes: DataFrame, cosine: float, sample: int) -> DataFrame:
    """A probe for each of ``sample`` vectors, drawn by a hash: its ``source`` turned to ``cosine`` in a random direction.

    Probes look like nodes, with ids that no vector has.  A vector of one component can't be turned and gets none.
    """
    drawn = nodes.where("size > 1").orderBy(F.xxhash64("node", F.lit(3))).limit(sample)
    ends = nodes.agg(F.min("node").alias("low"), F.max("node").alias("high"))
    step = F.monotonically_increasing_id() + 1
    numbered = drawn.coalesce(1).join(F.broadcast(ends)).withColumn("source", F.col("node")).withColumn(
        "node", F.when(F.col("high") < 2**62, F.col("high") + step).otherwise(F.col("low") - step)).drop("low", "high")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for source, vector in zip(batch.column("source").to_pylist(), batch.column("vector").to_pylist()):
                vector = np.array(vector) / np.linalg.norm(vector)
                side = np.random.default_rng(abs(source)).standard_normal(len(vector))
                side -= side @ vector * vector
                turned.append(cosine * vector + (1 - cosine ** 2) ** 0.5 * side / np.linalg.norm(side))
            at = batch.schema.get_field_index("vector")
            yield batch.set_column(at, "vector", pa.array(turned, pa.list_(pa.float64())))

    return numbered.mapInArrow(turn, numbered.schema)


def audited(nodes: DataFrame, threshold: float, sample: int) -> DataFrame:
    """All links of at most ``sample`` vectors, drawn by a hash, from comparing them with every vector."""
    drawn = nodes.orderBy(F.xxhash64("node")).limit(sample).select("node", "part", "size", "vector").toPandas()
    kept = {key: (rows["node"].to_numpy(), matrix(pa.array(rows["vector"].tolist(), pa.list_(pa.float64()))))
            for key, rows in drawn.groupby(["part", "size"])}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([np.array(batch.column("part")), np.array(batch.column("size"))], axis=1)
            for key in np.unique(keys, axis=0):
                if tuple(key) in kept:
                    asked, vectors = kept[tuple(key)]
                    rows = np.flatnonzero((keys == key).all(axis=1))
                    ids = np.array(batch.column("node"))[rows]
                    cosine = matrix(batch.column("vector").take(pa.array(rows))) @ vectors.T
                    a, b = np.nonzero(cosine >= threshold)
                    other = ids[a] != asked[b]
                    yield edges(ids[a][other], asked[b][other], cosine[a, b][other])

    return nodes.mapInArrow(compare, EDGE)


def recall_per_vector(truth: DataFrame, groups: DataFrame, few: int) -> tuple[float, float]:
    """Share of its links that an audited vector has in its group, on average.

    The first figure covers all audited vectors with links, the second those with at most ``few``.  Without any it is 1.
    """
    found = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("double")
    shares = (truth.join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
              .groupBy("b").agg(F.count("*").alias("links"), F.avg(found).alias("share")))
    row = shares.agg(F.avg("share"), F.avg(F.when(F.col("links") <= few, F.col("share")))).first()
    return tuple(1.0 if share is None else share for share in row)


def count_links(nodes: DataFrame, groups: DataFrame, threshold: float, tasks: int) -> DataFrame:
    """``node`` and ``linked``: over how many other vectors (copies counted) of its group it links with.

    Every group is compared with itself in blocks of about ``BLOCK`` vectors; small groups share ``tasks``.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (nodes.join(groups, "node").join(sizes, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
                 F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))))
             .select("task", "component", "own", "other", "node", "copies", "vector"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component"):
            vectors = matrix(pa.array(group["vector"].tolist(), pa.list_(pa.float64())))
            ids, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            first = (group["own"] <= group["other"]).to_numpy()
            sides = [(first, first)] if first.all() else [(first, ~first), (~first, first)]
            for one, two in sides:
                linked = vectors[one] @ vectors[two].T >= threshold
                linked &= ids[one][:, None] != ids[two]
                found.append(pd.DataFrame({"node": ids[one], "linked": linked @ copies[two]}))
        return pd.concat(found)

    return (dealt.groupBy("task").applyInPandas(compare, "node long, linked long")
            .groupBy("node").agg(F.sum("linked").alias("linked")))


def embedding_duplicates(embeddings: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                         vector_col: str = "embedding", label_col: str = "label", floor: float = 0.85,
                         list_size: int = 8, orders: int = 8, rounds: int = 2, audit: int = 400,
                         recall: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold`` and group them over chains of any length.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id it
    reaches), ``kept`` (whether that is its own), ``audited_recall``, ``audited_recall_small`` (that of vectors with at
    most ``list_size`` links), ``audited_vectors`` (how many had links to find) and ``probe_recall`` (share of the planted
    probes that were linked; 1 if none were needed).  Orders are added until all three shares reach ``recall``.  Vectors that are NULL, zero or
    hold NULL or non-finite components, and those without a label, link with nothing.  Equal vectors are one node.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col("vector")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite
                        & F.exists(vector, lambda x: x != 0))
    nodes = (usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
             .select("node", "copies", F.pmod(F.xxhash64("label"), F.lit(2**40)).alias("part"),
                     F.size("vector").alias("size"), "vector").checkpoint())
    # Links within rounding of the threshold may count here and not there, so the audit does not ask for them.
    truth = audited(nodes, threshold + ROUNDING, audit).checkpoint()
    asked = truth.select("b").distinct().count()
    probes = planted(nodes, threshold + 1e-6, audit if asked < ENOUGH_LINKED else 0).checkpoint()
    has_probes = not probes.isEmpty()
    searched = nodes.union(probes.select(nodes.columns)).checkpoint() if has_probes else nodes
    probed = probes.select(F.col("source").alias("a"), F.col("node").alias("b"))
    near = None
    for attempt in itertools.count():
        fresh = neighbours_in_orders(searched, floor, orders, seed=attempt)
        near = (fresh if near is None else near.union(fresh).distinct()).checkpoint()
        for _ in range(rounds):
            near = near.union(neighbours_of_neighbours(near, searched, floor, list_size)).checkpoint()
        links = near.where(F.col("cosine") >= threshold).select("a", "b")
        found_probes = 1.0
        if has_probes:
            found_probes = recall_per_vector(probed, connected_components(links, "a", "b"), list_size)[0]
            if found_probes < recall:
                continue
            for end in ("a", "b"):
                links = links.join(probes.select(F.col("node").alias(end)), end, "left_anti")
        groups = connected_components(links, "a", "b").checkpoint()
        found, found_small = recall_per_vector(truth, groups, list_size)
        if min(found, found_small) >= recall:
            break
    counted = nodes.select("node", "copies").join(groups, "node", "left").join(
        count_links(nodes, groups, threshold, max(64, searched.count() // BLOCK)), "node", "left")
    by_vector = (usable.select("vec_id", "label", "vector").join(
        nodes.select("node", "vector", "part"),
        (usable["vector"] == nodes["vector"]) & (F.pmod(F.xxhash64("label"), F.lit(2**40)) == F.col("part")))
        .select("vec_id", "node").join(counted, "node")
        .select("vec_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id").join(by_vector, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id"))
            .withColumns({"audited_recall": F.lit(found), "audited_recall_small": F.lit(found_small),
                          "audited_vectors": F.lit(asked), "probe_recall": F.lit(found_probes)}))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return embedding_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))

"""Connected components of a large graph by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node that has an edge.

    Edges are undirected; those with a NULL end or equal ends give nothing.  Two steps alternate until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to the smallest node it sees.  The number
    of rounds grows with the logarithm of the longest chain, edges never multiply, and each round is stored in the
    checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        links = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (links.join(least, "high")
                 .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                 .where("high != low").distinct().checkpoint())
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low")).distinct())

"""Honest causal trees: groups of users for whom a treatment works differently.

A tree splits users by one value of one category at a time, where the effect differs most between the two sides.  The
users who choose the splits, those who measure the effect in each leaf, and those who are given an estimate are
different thirds of all users, so no estimate is fitted to its own user and none is flattered by the choice of splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir

NODE = ["tree", "outcome", "node"]


def honest_effects(users: DataFrame, key: str, fold: str, categories: list[str], treatment: str, outcomes: list[str],
                   depth: int = 5, least_users: int = 50, least_gain: float = 12.0, prior: float = 5.0) -> DataFrame:
    """``key`` and one effect column per outcome, under the outcome's name.

    ``users`` has a ``fold`` of 0, 1 or 2, and residuals of ``treatment`` and ``outcomes``: what is left of them after
    their expectation for such a user is taken off.  The effect in a group is the slope of the outcome's residuals on
    the treatment's.  Each fold is estimated by two trees: one grown on the next fold and measured on the one after it,
    and one the other way round.

    A split needs ``least_users`` on both sides, and must explain ``least_gain`` times the variance of the residuals, more than
    chance does in a table of many categories.  Leaves are drawn to the tree's mean effect as if ``prior`` units of squared
    residual had shown it.  Users are first summed by fold and categories; each level of all trees is one aggregate.
    """
    ensure_checkpoint_dir(users.sparkSession)
    values = F.array(*[F.col(c).cast("string") for c in categories])
    keyed = users.withColumn("_values", values)
    sums = F.array(*[F.struct(F.lit(i).alias("outcome"), F.sum(F.col(y) * F.col(treatment)).alias("ty"),
                              F.sum(F.col(y) * F.col(y)).alias("yy")) for i, y in enumerate(outcomes)])
    cells = (keyed.groupBy(F.col(fold).alias("fold"), F.col("_values").alias("values"))
             .agg(F.count("*").alias("n"), F.sum(F.col(treatment) * F.col(treatment)).alias("tt"), sums.alias("sums")))
    # A fold takes each part in two trees: "grows" and "measures" name the parts other than being estimated.
    parts = F.array(*[F.struct(F.lit(2 * held + swap).alias("tree"), F.when(F.col("fold") == held, "estimated").when(
        F.col("fold") == (held + 1 + swap) % 3, "grows").otherwise("measures").alias("part"))
        for held in range(3) for swap in range(2)])
    rows = (cells.select("*", F.explode(parts).alias("role")).select("*", F.explode("sums").alias("sum"))
            .select("fold", "values", "n", "tt", "role.*", "sum.*", F.lit(1).alias("node")).checkpoint())
    totals = lambda table: table.agg(*[F.sum(c).alias(c) for c in ("n", "tt", "ty", "yy")])
    strength = lambda ty, tt: F.when(tt > 0, ty * ty / tt).otherwise(0.0)

    for level in range(depth):
        growing = rows.where((F.col("part") == "grows") & (F.col("node") >= 2 ** level))
        whole = totals(growing.groupBy(NODE))
        sides = totals(growing.select("*", F.posexplode("values").alias("category", "value"))
                       .groupBy(*NODE, "category", "value")).drop("yy")
        sides = sides.join(whole.select(*NODE, *[F.col(c).alias(f"all_{c}") for c in ("n", "tt", "ty", "yy")]), NODE)
        other = {c: F.col(f"all_{c}") - F.col(c) for c in ("n", "tt", "ty")}
        gain = (strength(F.col("ty"), F.col("tt")) + strength(other["ty"], other["tt"])
                - strength(F.col("all_ty"), F.col("all_tt")))
        splits = (sides.withColumn("gain", gain)
                  .where((F.least(F.col("n"), other["n"]) >= least_users)
                         & (F.col("gain") >= least_gain * F.col("all_yy") / F.col("all_n")))
                  .groupBy(NODE).agg(F.max(F.struct("gain", "category", F.struct("value").alias("side"))).alias("split"))
                  .checkpoint())
        if splits.isEmpty():
            break
        # There are at most 2 ** level nodes in each tree.
        inside = F.get("values", F.col("split.category")).eqNullSafe(F.col("split.side.value"))
        rows = (rows.join(F.broadcast(splits), NODE, "left")
                .withColumn("node", F.when(F.col("split").isNull(), F.col("node")).otherwise(
                    2 * F.col("node") + inside.cast("int"))).drop("split").checkpoint())

    measured = rows.where("part = 'measures'")
    leaves = measured.groupBy(NODE).agg(F.sum("ty").alias("leaf_ty"), F.sum("tt").alias("leaf_tt"))
    trees = measured.groupBy("tree", "outcome").agg((F.sum("ty") / F.nullif(F.sum("tt"), F.lit(0.0))).alias("mean"))
    effect = ((F.coalesce("leaf_ty", F.lit(0.0)) + prior * F.coalesce("mean", F.lit(0.0)))
              / (F.coalesce("leaf_tt", F.lit(0.0)) + prior))
    estimated = (rows.where("part = 'estimated'").join(F.broadcast(leaves), NODE, "left")
                 .join(F.broadcast(trees), ["tree", "outcome"], "left").groupBy("fold", "values")
                 .agg(*[F.avg(F.when(F.col("outcome") == i, effect)).alias(y) for i, y in enumerate(outcomes)]))
    same = reduce(lambda a, b: a & b, [keyed[fold] == estimated["fold"], keyed["_values"] == estimated["values"]])
    return keyed.select(key, fold, "_values").join(estimated, same).select(key, *outcomes)

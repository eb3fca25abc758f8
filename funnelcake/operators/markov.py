"""First-order Markov attribution over conversion paths.

``transitions`` turns ordered paths into edge counts and probabilities.
``removal_effects`` computes, for every channel c, the share of conversions
lost when c is removed (all edges into c go to a failure state).

Because every path ends in a conversion, the full chain is absorbing and
every walk converts; removing c then loses exactly the walks that ever visit
c.  So the removal effect is the hitting probability of c from the start:

    RE_c = N[start, c] / N[c, c],   N = sum_k Q^k = (I - Q)^-1,

with Q the transition probabilities among transient states (start and the
channels).  N is built by repeated squaring as DataFrame joins,

    S_2m = S_m + Q^m S_m,   Q^2m = Q^m Q^m,

so convergence takes O(log steps) rounds and each round is a join of two
channel-by-channel tables: the work depends on the number of channels, never
on the number of touches.  Each round's tables are cached, and every few
rounds they are checkpointed to the shared checkpoint folder so the lineage
stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir

START = "(start)"
CONVERSION = "(conversion)"


def transitions(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Edge counts ``n`` and probabilities ``p`` of (src, dst) over all paths.

    Each path c1..cn adds (start, c1), (ci, ci+1) and (cn, conversion).
    """
    states = F.concat(F.array(F.lit(START)), F.col(path_col), F.array(F.lit(CONVERSION)))
    steps = F.transform(F.sequence(F.lit(1), F.size(path_col) + 1),
                        lambda i: F.struct(F.element_at(states, i).alias("src"),
                                           F.element_at(states, i + 1).alias("dst")))
    edges = (paths.filter(F.size(path_col) > 0)
             .select(F.inline(steps))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    out_total = F.sum("n").over(Window.partitionBy("src"))
    return edges.withColumn("p", F.col("n") / out_total)


def _multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse matrix product of (i, j, v) tables."""
    return (a.alias("a").join(b.alias("b"), F.col("a.j") == F.col("b.i"))
            .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
            .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v")))


def _add(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def removal_effects(edges: DataFrame, tol: float = 1e-15, max_rounds: int = 64,
                    checkpoint_every: int = 1) -> DataFrame:
    """Removal effect of every channel of the transition table ``edges`` (src, dst, p)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # The edge table (channel-by-channel sized) is stored once: the loop's first
    # matrices and the final channel list all read it, and none of them should
    # re-read and re-aggregate the touches behind it.
    edges = edges.select("src", "dst", "p").checkpoint(eager=True)
    q = (edges.filter(F.col("dst") != CONVERSION)
         .select(F.col("src").alias("i"), F.col("dst").alias("j"), F.col("p").alias("v")))
    states = (edges.select(F.col("src").alias("s"))
              .union(edges.select(F.col("dst").alias("s")))
              .filter(F.col("s") != CONVERSION).distinct())
    identity = states.select(F.col("s").alias("i"), F.col("s").alias("j"), F.lit(1.0).alias("v"))
    total = _add(identity, q).cache()      # S_2 = I + Q
    power = _multiply(q, q).cache()         # Q^2
    for round_no in range(1, max_rounds + 1):
        largest = power.agg(F.max(F.abs("v"))).first()[0]
        if largest is None or largest < tol:
            break
        total = _add(total, _multiply(power, total))
        power = _multiply(power, power)
        if round_no % checkpoint_every == 0:
            total, power = total.checkpoint(eager=True), power.checkpoint(eager=True)
        else:
            total, power = total.cache(), power.cache()
    from_start = total.filter(F.col("i") == START).select(F.col("j").alias("channel"), F.col("v").alias("_reach"))
    diagonal = total.filter(F.col("i") == F.col("j")).select(F.col("i").alias("channel"), F.col("v").alias("_stay"))
    channels = states.filter(F.col("s") != START).select(F.col("s").alias("channel"))
    effect = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.col("_reach") / F.col("_stay"), F.lit(0.0))))
    return (channels.join(from_start, "channel", "left").join(diagonal, "channel", "left")
            .select("channel", effect.alias("removal_effect")))

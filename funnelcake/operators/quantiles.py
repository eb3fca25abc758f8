"""Exact continuous quantiles that never gather the distinct values in one task.

Spark's exact ``percentile`` aggregate keeps a value -> count map per group
and merges every partial map in one final task, so for a column with
hundreds of millions of distinct values (money totals per customer) that
task holds them all.  Here the values of every requested column are counted
per distinct value (map-side combine shrinks repeats), range-partitioned by
value and given a running total with per-partition offsets.  The histogram
rows whose rank span covers the wanted ranks are then picked by a filter-like
aggregate.  Result: exactly the numbers ``percentile`` gives (position
``(n - 1) * p``, linear interpolation between the neighbouring values), with
work spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir


def running_total(df: DataFrame, group: list[str], order: list[Column], weight: str,
                  name: str = "running_total", total: str | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over rows of the same ``group`` up to and including this row.

    ``total``, if given, names a further column for the sum over the whole group.

    Rows are range-partitioned by (group, order), pinned by a reliable
    checkpoint so both passes see the same partitions, summed within each
    partition and shifted by the sums of the same group in earlier partitions
    (one small row per group and partition).  ``order`` must be a total order
    within a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in group]
    ordered = (df.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    sums = ordered.groupBy(*group, "_part").agg(F.sum(weight).alias("_s"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "_part", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_offset"),
                          *([F.sum("_s").over(Window.partitionBy(*group)).alias(total)] if total else []))
    within = F.sum(weight).over(Window.partitionBy("_part", *group).orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # No broadcast hint: there may be many groups, and the window needs the rows dealt by the join's keys anyway.
    return (ordered.join(offsets, [*group, "_part"])
            .withColumn(name, within + F.col("_offset"))
            .drop("_part", "_offset"))


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """``group`` and ``quantiles``, an array at ``probs`` of the double column ``value``, for each group with values.

    NULL and NaN values are skipped, and so are rows whose ``group`` is NULL.
    """
    return histogram_quantiles(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w")), group, value, "_w", probs)


def histogram_quantiles(hist: DataFrame, group: str, value: str, weight: str, probs: list[float]) -> DataFrame:
    """``grouped_quantiles`` of values that are counted already: ``weight`` says how often each occurs."""
    counted = hist.filter(F.col(value).isNotNull() & ~F.isnan(value))
    ranked = running_total(counted, [group], [F.col(value)], weight, "_cum", "_n")
    first_rank = F.col("_cum") - F.col(weight)        # 0-based rank of the row's first copy

    def covers(rank: Column) -> Column:
        return (first_rank <= rank) & (rank < F.col("_cum"))

    aggs = []
    for j, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        aggs += [F.max(F.when(covers(F.floor(pos)), F.col(value))).alias(f"_lo{j}"),
                 F.max(F.when(covers(F.ceil(pos)), F.col(value))).alias(f"_hi{j}")]
    picked = ranked.groupBy(group).agg(F.max("_n").alias("_n"), *aggs)

    def quantile(j: int, p: float) -> Column:
        pos = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.col(f"_lo{j}"), F.col(f"_hi{j}")
        blend = (F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi
        return F.when(F.floor(pos) == F.ceil(pos), lo).when(lo == hi, lo).otherwise(blend)

    return picked.select(group, F.array(*[quantile(j, p) for j, p in enumerate(probs)]).alias("quantiles"))


def exact_quantiles(df: DataFrame, columns: dict[str, str], probs: list[float]) -> DataFrame:
    """One row; for each ``alias -> column`` an array of its quantiles at ``probs``.

    NULL and NaN values are skipped; an all-NULL column gives a NULL array, as ``percentile`` does.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_k"), F.col(column).cast("double").alias("_v"))
        for i, column in enumerate(columns.values())])))
    return grouped_quantiles(stacked, "_k", "_v", probs).agg(*[
        F.max(F.when(F.col("_k") == i, F.col("quantiles"))).alias(name) for i, name in enumerate(columns)])

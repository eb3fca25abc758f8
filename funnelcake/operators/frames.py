"""Reusable DataFrame operators: ordered concatenation, distributed global
ranking, top-k per group, null-safe anti join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir


def ordered_join(item: Column, field: str, sep: str) -> Column:
    """Aggregate: ``field`` of the struct ``item`` joined by ``sep`` in struct order.

    ``item`` is a struct whose leading fields are the sort keys (e.g. time,
    then the value as tie-break); NULL items (rows filtered out with
    ``F.when``) and NULL values are skipped; NULL when nothing is left.
    """
    values = F.transform(F.array_sort(F.collect_list(item)), lambda x: x[field])
    return F.when(F.exists(values, lambda v: v.isNotNull()), F.array_join(values, sep))


def ordered_list(item: Column, field: str) -> Column:
    """Aggregate: ``field`` of the struct ``item`` as an array in struct order."""
    return F.transform(F.array_sort(F.collect_list(item)), lambda x: x[field])


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1..n in ``order`` without moving all rows to one task.

    A plain ``row_number() OVER (ORDER BY ...)`` has no partition key, so Spark
    sorts every row in a single task.  Here the rows are range-partitioned by
    the sort (``orderBy``), pinned with a reliable checkpoint so that the
    partition assignment cannot change between the two passes, numbered
    within each partition, and shifted by the row counts of the partitions
    before it (one small row per partition).  ``order`` must be a total order
    (include a tie-break) for the numbering to be repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (within + F.col("_offset")).cast("bigint"))
            .drop("_part", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank", method: str = "rank") -> DataFrame:
    """Rows ranked <= k within each group (``rank`` ties share a rank, gaps follow).

    Catalyst plans a ``WindowGroupLimit`` below the window, so each task keeps
    only its top rows per group before the sort.
    """
    fn = {"rank": F.rank, "row_number": F.row_number, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, fn().over(w).cast("int")).filter(F.col(name) <= k)


def null_safe_anti_join(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key tuple (NULL equal to NULL) is absent from ``old``."""
    cond = reduce(lambda a, b: a & b, [new[k].eqNullSafe(old[k]) for k in keys])
    return new.join(old.select(*keys), cond, "left_anti")

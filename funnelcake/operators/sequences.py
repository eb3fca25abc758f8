"""Frequent ordered sequences of items in many lists, with the value of the lists that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcake.session import ensure_checkpoint_dir


def frequent_sequences(lists: DataFrame, items: str, value: str, min_support: float, min_lists: int = 2) -> DataFrame:
    """Every sequence held by at least ``min_lists`` lists and the share ``min_support`` of all, of any length.

    A list holds a sequence if its items occur there in this order, with any others between them.  Columns: ``sequence``,
    ``lists`` that hold it, its ``support`` and their summed ``value``.

    Sequences grow by one item a round.  For each, a list is reduced to what follows the sequence's earliest place in it,
    and lists with equal remainders are one row from then on.  Items that are too rare themselves are left out at the
    start, and the others are numbered; at most 1 / ``min_support`` times the mean number of different items in a list
    are left, so their names fit in one row.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    ensure_checkpoint_dir(lists.sparkSession)
    lists = (lists.groupBy(F.col(items).alias("rest"))
             .agg(F.count("*").alias("lists"), F.sum(value).alias("value")).checkpoint())
    total = lists.agg(F.sum("lists")).first()[0] or 0
    # The quotient is compared, as the product of a share and a count may lie just above the whole number it means.
    frequent = (F.col("lists") >= min_lists) & (F.col("lists") / F.lit(total) >= min_support)
    names = (lists.select(F.explode(F.array_distinct("rest")).alias("item"), "lists")
             .groupBy("item").agg(F.sum("lists").alias("lists")).where(frequent)
             .agg(F.array_sort(F.collect_list("item")).alias("names")))
    numbered = F.transform("rest", lambda item: F.array_position("names", item).cast("int"))
    state = (lists.join(F.broadcast(names))
             .select(F.array().cast("array<int>").alias("sequence"),
                     F.filter(numbered, lambda item: item > 0).alias("rest"), "lists", "value"))
    found = []
    while True:
        after = F.expr("slice(rest, CAST(array_position(rest, item) AS INT) + 1, size(rest))")
        grown = (state.withColumn("item", F.explode(F.array_distinct("rest")))
                 .groupBy(F.array_append("sequence", F.col("item")).alias("sequence"), after.alias("rest"))
                 .agg(F.sum("lists").alias("lists"), F.sum("value").alias("value")).checkpoint())
        kept = (grown.groupBy("sequence").agg(F.sum("lists").alias("lists"), F.sum("value").alias("value"))
                .where(frequent).checkpoint())
        found.append(kept)
        if kept.isEmpty():
            break
        state = grown.where("size(rest) > 0").join(kept.select("sequence"), "sequence", "left_semi")
    named = F.transform("sequence", lambda number: F.element_at("names", number))
    return (reduce(DataFrame.union, found).join(F.broadcast(names))
            .select(named.alias("sequence"), "lists", (F.col("lists") / F.lit(total)).alias("support"), "value"))

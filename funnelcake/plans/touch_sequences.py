"""Ordered sequences of marketing touches that occur in won deals, how often, and with what revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.sequences import frequent_sequences
from funnelcake.plans.deal_credit import DEAL_PATHS_SQL, deal_paths
from funnelcake.sources.tables import Tables

MIN_SUPPORT = 0.01


def touch_sequences(touches: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """One row per channel sequence that at least two deals and the share ``min_support`` of all hold.

    Other touches may lie between those of a sequence.  A deal counts once however often it holds it.
    """
    return (frequent_sequences(deal_paths(touches), "path", "deal_value", min_support)
            .select("sequence", F.col("lists").alias("deals"), "support", F.col("value").alias("revenue"),
                    (F.col("value") / F.col("lists")).alias("mean_value")))


def touch_sequences_query(spark: SparkSession, root: str) -> DataFrame:
    return touch_sequences(Tables(spark, root).deal_touches)


# ---- reference SQL (DuckDB) ----

TOUCH_SEQUENCES_SQL = f"""
WITH RECURSIVE p AS ({DEAL_PATHS_SQL}),
g AS (
  SELECT CAST([] AS VARCHAR[]) AS sequence, path AS rest, deal_value FROM p
  UNION ALL
  SELECT list_append(sequence, item), rest[list_position(rest, item) + 1:], deal_value
  FROM (SELECT *, unnest(list_distinct(rest)) AS item FROM g))
SELECT sequence, count(*) AS deals, count(*) / (SELECT count(*) FROM p) AS support, sum(deal_value) AS revenue,
       sum(deal_value) / count(*) AS mean_value
FROM g WHERE len(sequence) > 0 GROUP BY sequence
HAVING count(*) >= 2 AND count(*) / (SELECT count(*) FROM p) >= {MIN_SUPPORT}
"""

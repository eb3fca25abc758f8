"""Survival and lifetime value of donors, with those who are still active counted only as long as they were watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.sources.tables import Tables

MONTH = 30
LAPSE_DAYS = 365


def donor_lifetime_value(gifts: DataFrame, as_of: dt.date | str | None = None, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """One row per channel of first gift and month since it, as long as donors are at risk.

    Months are 30 days long.  A donor lapses on the first day that ends ``lapse_days`` days without a gift, and is at
    risk in a month that has passed by ``as_of`` (default: the latest gift) and before which they had not lapsed.
    ``survival`` is the product of the shares that did not lapse, and ``value_to_date`` adds up each month's revenue per
    donor at risk, weighted by the survival up to it.

    Gifts are first summed per donor and day.  A donor then counts once, at their last month at risk; the numbers at
    risk are sums over later months.
    """
    once = gifts.dropDuplicates(["gift_id"])
    end = gifts.agg(F.max("dot").alias("as_of")) if as_of is None else gifts.sparkSession.range(1).select(
        F.lit(str(as_of)).cast("date").alias("as_of"))
    days = (once.join(F.broadcast(end)).where("dot <= as_of").groupBy("donor_id", "dot", "as_of")
            .agg(F.coalesce(F.sum("aud_revenue"), F.lit(0.0)).alias("revenue"), F.min("channel").alias("channel")))
    donor = Window.partitionBy("donor_id")
    ends = F.date_add("dot", lapse_days)
    following = F.lead("dot").over(donor.orderBy("dot"))
    # The last day of watching is the day on which a donor without a later gift would have lapsed.
    lapse = F.when(F.coalesce(following > ends, ends <= F.col("as_of")), ends)
    seen = (days.withColumn("first", F.min("dot").over(donor)).withColumn("lapse", lapse)
            .withColumn("lapse", F.min("lapse").over(donor))
            .withColumn("channel", F.min_by("channel", "dot").over(donor))
            .withColumn("month", F.floor(F.datediff("dot", "first") / MONTH).cast("int"))
            .withColumn("lapse_month", F.floor(F.datediff("lapse", "first") / MONTH).cast("int"))
            .withColumn("whole_months", F.floor((F.datediff("as_of", "first") + 1) / MONTH).cast("int"))
            .withColumn("last_month", F.least(F.col("whole_months") - 1, "lapse_month")))
    per_month = (seen.where("last_month >= 0").select("channel", F.explode(F.array(
        F.struct("month", F.when(F.col("month") <= F.col("last_month"), F.col("revenue")).alias("revenue"),
                 F.lit(0).alias("leaving"), F.lit(0).alias("lapsed")),
        F.struct(F.col("last_month").alias("month"), F.lit(None).cast("double").alias("revenue"),
                 (F.col("dot") == F.col("first")).cast("int").alias("leaving"),
                 ((F.col("dot") == F.col("first")) & F.coalesce(F.col("lapse_month") == F.col("last_month"), F.lit(False)))
                 .cast("int").alias("lapsed")))).alias("part"))
        .groupBy("channel", "part.month").agg(F.sum("part.leaving").alias("leaving"), F.sum("part.lapsed").alias("lapsed"),
                                              F.coalesce(F.sum("part.revenue"), F.lit(0.0)).alias("revenue")))
    # Every month up to the last one has a row, even if nobody gave or lapsed in it.
    months = per_month.groupBy("channel").agg(F.max(F.when(F.col("leaving") > 0, F.col("month"))).alias("last")).select(
        "channel", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    same = months["channel"].eqNullSafe(per_month["channel"]) & (months["month"] == per_month["month"])
    full = months.join(per_month, same, "left").select(months["*"], *(F.coalesce(c, F.lit(0)).alias(c)
                                                                      for c in ("leaving", "lapsed", "revenue")))
    channel = Window.partitionBy("channel").orderBy("month")
    later, so_far = (channel.rowsBetween(Window.currentRow, Window.unboundedFollowing),
                     channel.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stays = 1 - F.col("lapsed") / F.col("at_risk")
    return (full.withColumn("at_risk", F.sum("leaving").over(later))
            .withColumn("survival", F.aggregate(F.collect_list(stays).over(so_far), F.lit(1.0), lambda a, b: a * b))
            .withColumn("value", F.col("revenue") / F.col("at_risk") * F.lag("survival", 1, 1.0).over(channel))
            .select("channel", "month", "at_risk", "lapsed", "revenue", "survival",
                    F.sum("value").over(so_far).alias("value_to_date")))


def donor_lifetime_value_query(spark: SparkSession, root: str) -> DataFrame:
    return donor_lifetime_value(Tables(spark, root).gifts)


# ---- reference SQL (DuckDB) ----

DONOR_LIFETIME_VALUE_SQL = f"""
WITH g AS (SELECT DISTINCT ON (gift_id) donor_id, dot, channel, coalesce(aud_revenue, 0) AS revenue FROM gifts),
e AS (SELECT max(dot) AS as_of FROM gifts),
f AS (SELECT donor_id, min(dot) AS first, arg_min(channel, (dot, channel)) AS channel FROM g GROUP BY donor_id),
n AS (SELECT DISTINCT donor_id, dot FROM g),
l AS (SELECT donor_id, min(dot + {LAPSE_DAYS}) AS lapse
      FROM (SELECT *, lead(dot) OVER (PARTITION BY donor_id ORDER BY dot) AS next FROM n), e
      WHERE coalesce(next > dot + {LAPSE_DAYS}, dot + {LAPSE_DAYS} <= as_of) GROUP BY donor_id),
r AS (SELECT f.*, m.month, lapse IS NOT NULL AND lapse <= first + CAST({MONTH} * month + {MONTH - 1} AS INTEGER) AS lapses
      FROM f LEFT JOIN l USING (donor_id), e, range(0, 2000) AS m(month)
      WHERE first + CAST({MONTH} * month + {MONTH - 1} AS INTEGER) <= as_of
        AND (lapse IS NULL OR lapse >= first + CAST({MONTH} * month AS INTEGER))),
v AS (SELECT r.channel, r.month, sum(g.revenue) AS revenue
      FROM r JOIN g ON g.donor_id = r.donor_id AND (g.dot - r.first) // {MONTH} = r.month GROUP BY ALL),
t AS (SELECT channel, month, count(*) AS at_risk, count(*) FILTER (lapses) AS lapsed FROM r GROUP BY ALL),
s AS (SELECT t.*, coalesce(v.revenue, 0) AS revenue,
             product(1 - lapsed / at_risk) OVER (PARTITION BY t.channel ORDER BY t.month) AS survival
      FROM t LEFT JOIN v ON t.channel IS NOT DISTINCT FROM v.channel AND t.month = v.month),
w AS (SELECT *, lag(survival, 1, 1) OVER (PARTITION BY channel ORDER BY month) AS before FROM s)
SELECT channel, CAST(month AS INTEGER) AS month, at_risk, lapsed, revenue, survival,
       sum(revenue / at_risk * before) OVER (PARTITION BY channel ORDER BY month) AS value_to_date
FROM w
"""

"""Retention and lifetime value of devices grouped by when and whence they first came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.plans.event_sources import daily_shards
from funnelcake.plans.purchase_touches import web_purchases
from funnelcake.sources.tables import Tables

COHORT = ["cohort_month", "source", "medium"]


def _month(time: str):
    return F.trunc(F.to_date(time), "month")


def acquisition_cohorts(events: DataFrame) -> DataFrame:
    """Devices, active devices, buyers and revenue per cohort and month since the cohort's first.

    A cohort is the month of a device's first touch with the source and medium of its earliest event.  Devices without
    a first-touch time form cohorts without months, of one row each.  Events are first reduced to one row per device
    and month, so a device with very many of them is small before rows are joined.
    """
    device = "user_pseudo_id"
    daily = daily_shards(events)
    months = (daily.withColumn("event_time", F.timestamp_micros("event_timestamp"))
              .groupBy(device, _month("event_time").alias("month"))
              .agg(F.min("user_first_touch_timestamp").alias("touched"),
                   F.min(F.struct("event_timestamp", "traffic_source.source", "traffic_source.medium")).alias("first")))
    devices = months.groupBy(device).agg(
        _month(F.timestamp_micros(F.min("touched"))).alias("cohort_month"), F.min("first").alias("first"),
        F.min("month").alias("first_month"))
    bought = (web_purchases(daily, device).groupBy(device, _month("won_time").alias("month"))
              .agg(F.coalesce(F.sum("deal_value"), F.lit(0.0)).alias("revenue")))
    number = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    active = (months.select(device, "month").join(devices, device).join(bought, [device, "month"], "left")
              .groupBy(device, "cohort_month", "first.source", "first.medium", number.alias("month_number"))
              .agg(F.max((F.col("month") == F.col("first_month")).cast("int")).alias("new"),
                   F.count("revenue").alias("bought"), F.sum("revenue").alias("revenue")))
    whole = Window.partitionBy(*COHORT)
    so_far = whole.orderBy("month_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (active.groupBy(*COHORT, "month_number")
            .agg(F.sum("new").alias("new"), F.count("*").alias("active_devices"),
                 F.count_if(F.col("bought") > 0).alias("buyers"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .withColumn("cohort_devices", F.sum("new").over(whole))
            .select(*COHORT, "month_number", "cohort_devices", "active_devices", "buyers", "revenue",
                    (F.sum("revenue").over(so_far) / F.col("cohort_devices")).alias("value_to_date")))


def acquisition_cohorts_query(spark: SparkSession, root: str) -> DataFrame:
    return acquisition_cohorts(Tables(spark, root).web_events)


# ---- reference SQL (DuckDB) ----

ACQUISITION_COHORTS_SQL = """
WITH e AS (
  SELECT user_pseudo_id AS device, brand, event_name, event_timestamp, user_first_touch_timestamp, traffic_source,
         ecommerce, date_trunc('month', make_timestamp(event_timestamp)) AS month
  FROM web_events WHERE lower(table_suffix) NOT LIKE '%intraday%'),
f AS (
  SELECT device, traffic_source.source AS source, traffic_source.medium AS medium
  FROM e QUALIFY row_number() OVER (PARTITION BY device ORDER BY event_timestamp, traffic_source.source NULLS FIRST,
                                    traffic_source.medium NULLS FIRST) = 1),
d AS (
  SELECT device, source, medium, date_trunc('month', make_timestamp(min(user_first_touch_timestamp))) AS cohort_month
  FROM e JOIN f USING (device) GROUP BY ALL),
p AS (
  SELECT device, date_trunc('month', make_timestamp(min(event_timestamp))) AS month,
         max(ecommerce.purchase_revenue_in_usd) AS revenue
  FROM e WHERE event_name = 'purchase'
  GROUP BY brand, device, coalesce(ecommerce.transaction_id, CAST(event_timestamp AS VARCHAR))),
a AS (
  SELECT cohort_month, source, medium, datediff('month', cohort_month, month) AS month_number,
         count(DISTINCT device) AS active_devices
  FROM e JOIN d USING (device) GROUP BY ALL),
b AS (
  SELECT cohort_month, source, medium, datediff('month', cohort_month, month) AS month_number,
         count(DISTINCT device) AS buyers, sum(revenue) AS revenue
  FROM p JOIN d USING (device) GROUP BY ALL),
c AS (SELECT cohort_month, source, medium, count(*) AS cohort_devices FROM d GROUP BY ALL)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.source, a.medium, CAST(a.month_number AS INTEGER) AS month_number,
       cohort_devices, active_devices, coalesce(buyers, 0) AS buyers, coalesce(revenue, 0) AS revenue,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY a.cohort_month, a.source, a.medium ORDER BY a.month_number)
         / cohort_devices AS value_to_date
FROM a JOIN c ON a.cohort_month IS NOT DISTINCT FROM c.cohort_month AND a.source IS NOT DISTINCT FROM c.source
              AND a.medium IS NOT DISTINCT FROM c.medium
LEFT JOIN b ON a.cohort_month IS NOT DISTINCT FROM b.cohort_month AND a.source IS NOT DISTINCT FROM b.source
           AND a.medium IS NOT DISTINCT FROM b.medium AND a.month_number IS NOT DISTINCT FROM b.month_number
"""

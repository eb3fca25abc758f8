"""Data quality: daily metrics from the raw event export, reconciliation with
the purchased-item report, the user engagement extract, column profiles and
correlation matrices.

Plan shape.  Daily metrics are one grouped aggregate per shard date (several
exact distinct counts share one ``Expand``); the reconciliation is a full
outer join of two per-date aggregates, each already hash-partitioned on date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.functions.urls import event_param
from funnelcake.operators.correlation import column_profile, correlation_matrix
from funnelcake.sources.tables import Tables

METRIC_COLUMNS = ["date", "users", "user_ids", "transactions", "sessions", "user_sessions", "revenue"]


def daily_metric_aggregates():
    """The aggregate expressions of the daily metrics (shared with the streaming job)."""
    session = event_param(F.col("event_params"), "ga_session_id", "int_value")
    return [
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("user_id").alias("user_ids"),
        F.count_distinct("ecommerce.transaction_id").alias("transactions"),
        F.count_distinct(session).alias("sessions"),
        F.count_distinct("user_pseudo_id", session).alias("user_sessions"),
        F.sum("ecommerce.purchase_revenue_in_usd").alias("revenue"),
    ]


def daily_export_metrics(events: DataFrame) -> DataFrame:
    """Per shard date: users, login ids, transactions, sessions, user sessions and revenue.

    Every shard counts, intraday shards and repeated rows included; the
    distinct counts make repeats harmless, and revenue is summed over all rows.
    """
    return (events.groupBy(F.to_date("event_date", "yyyyMMdd").alias("date"))
            .agg(*daily_metric_aggregates()).select(*METRIC_COLUMNS))


def report_daily(lines: DataFrame) -> DataFrame:
    """Per date of the purchased-item report: distinct transactions and revenue."""
    return lines.groupBy("date").agg(F.count_distinct("transaction_id").alias("transactions"),
                                     F.sum("item_revenue").alias("revenue"))


def reconcile_daily_sources(export_daily: DataFrame, report: DataFrame) -> DataFrame:
    """Full outer join on date; missing numbers become 0; export minus report differences."""
    a = export_daily.select("date", F.col("transactions").alias("export_transactions"),
                            F.col("revenue").alias("export_revenue"))
    b = report.select(F.col("date").alias("_d"), F.col("transactions").alias("report_transactions"),
                      F.col("revenue").alias("report_revenue"))
    joined = a.join(b, a["date"].eqNullSafe(b["_d"]), "full")
    filled = joined.select(
        F.coalesce("date", "_d").alias("date"),
        F.coalesce("export_transactions", F.lit(0)).cast("bigint").alias("export_transactions"),
        F.coalesce("report_transactions", F.lit(0)).cast("bigint").alias("report_transactions"),
        F.coalesce("export_revenue", F.lit(0.0)).alias("export_revenue"),
        F.coalesce("report_revenue", F.lit(0.0)).alias("report_revenue"))
    return filled.withColumns({
        "transactions_diff": F.col("export_transactions") - F.col("report_transactions"),
        "revenue_diff": F.col("export_revenue") - F.col("report_revenue")})


PROFILE = ["user_pseudo_id", "name", "medium", "source", "country", "language", "operating_system_version", "ltv_revenue"]


def user_engagement_extract(events: DataFrame) -> DataFrame:
    """Per device and acquisition profile: engagement, sessions, activity, bounce rate, days and revenue.

    The events of a device's day are brought together and reduced to one row per session first.  The distinct counts,
    which copy their input once per counted column, then run on these rows and not on all events.
    """
    rows = events.select(
        "user_pseudo_id", "traffic_source.name", "traffic_source.medium", "traffic_source.source", "geo.country",
        "device.language", "device.operating_system_version", F.col("user_ltv.revenue").alias("ltv_revenue"),
        "event_date", "event_name", "user_id", "ecommerce.transaction_id", "ecommerce.purchase_revenue",
        "ecommerce.purchase_revenue_in_usd",
        event_param(F.col("event_params"), "engagement_time_msec", "int_value").alias("engaged_msec"),
        event_param(F.col("event_params"), "ga_session_id", "int_value").alias("session_id"))
    e = F.col("engaged_msec")
    visits = (rows.repartition("user_pseudo_id", "event_date")
              .groupBy(*PROFILE, "event_date", "session_id", "user_id", "transaction_id").agg(
        F.sum(e.cast("double")).alias("engaged_msec"),
        F.count(e).alias("engagements"),
        F.min(e / 1000).alias("min_sec"),
        F.max(e / 60000).alias("max_min"),
        F.count(F.lit(1)).alias("activity"),
        F.count_if(F.col("event_name") == "session_start").alias("starts"),
        F.count_if(F.col("event_name") == "user_engagement").alias("engaged"),
        F.sum("purchase_revenue").alias("revenue"),
        F.sum("purchase_revenue_in_usd").alias("revenue_in_usd")))
    starts, engaged = F.sum("starts"), F.sum("engaged")
    return visits.groupBy(*PROFILE).agg(
        (F.sum("engaged_msec") / F.nullif(F.sum("engagements") * 1000, F.lit(0))).alias("avg_duration_sec"),
        F.min("min_sec").alias("min_sec"),
        F.max("max_min").alias("max_min"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("activity").alias("activity"),
        F.when(starts > 0, (starts - engaged) / starts).alias("bounce_rate"),
        F.count_distinct("user_id").alias("ids"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue").alias("revenue"),
        F.sum("revenue_in_usd").alias("revenue_in_usd"))


# ---- entries reading the raw tables under ``root`` ----

def daily_export_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_export_metrics(Tables(spark, root).web_events)


def reconcile_daily_sources_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_daily_sources(daily_export_metrics(t.web_events), report_daily(t.basket_lines))


def user_engagement_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return user_engagement_extract(Tables(spark, root).web_events)


def column_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(Tables(spark, root).device_sessions)


def numeric_correlation_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return correlation_matrix(Tables(spark, root).device_sessions)


# ---- reference SQL (DuckDB) ----

_SESSION_SQL = "list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value"

DAILY_EXPORT_METRICS_SQL = f"""
WITH e AS (SELECT *, {_SESSION_SQL} AS sid FROM web_events)
SELECT strptime(event_date, '%Y%m%d')::DATE AS date, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT user_id) AS user_ids, count(DISTINCT ecommerce.transaction_id) AS transactions,
       count(DISTINCT sid) AS sessions, count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE sid IS NOT NULL) AS user_sessions,
       sum(ecommerce.purchase_revenue_in_usd) AS revenue
FROM e GROUP BY 1
"""

RECONCILE_DAILY_SOURCES_SQL = f"""
WITH a AS ({DAILY_EXPORT_METRICS_SQL}),
b AS (SELECT date, count(DISTINCT transaction_id) AS transactions, sum(item_revenue) AS revenue
      FROM basket_lines GROUP BY date),
j AS (SELECT coalesce(a.date, b.date) AS date, coalesce(a.transactions, 0) AS export_transactions,
             coalesce(b.transactions, 0) AS report_transactions, coalesce(a.revenue, 0) AS export_revenue,
             coalesce(b.revenue, 0) AS report_revenue
      FROM a FULL OUTER JOIN b ON a.date = b.date)
SELECT *, export_transactions - report_transactions AS transactions_diff,
       export_revenue - report_revenue AS revenue_diff FROM j
"""

USER_ENGAGEMENT_EXTRACT_SQL = f"""
WITH e AS (SELECT *, {_SESSION_SQL} AS sid,
             list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS eng
           FROM web_events),
g AS (SELECT user_pseudo_id, traffic_source.name AS name, traffic_source.medium AS medium,
             traffic_source.source AS source, geo.country AS country, device.language AS language,
             device.operating_system_version AS operating_system_version, user_ltv.revenue AS ltv_revenue,
             avg(eng / 1000) AS avg_duration_sec, min(eng / 1000) AS min_sec, max(eng / 60000) AS max_min,
             count(DISTINCT sid) AS sessions, count(*) AS activity,
             count(*) FILTER (WHERE event_name = 'session_start') AS st,
             count(*) FILTER (WHERE event_name = 'user_engagement') AS en,
             count(DISTINCT user_id) AS ids, count(DISTINCT event_date) AS active_days,
             count(DISTINCT ecommerce.transaction_id) AS transactions,
             sum(ecommerce.purchase_revenue) AS revenue, sum(ecommerce.purchase_revenue_in_usd) AS revenue_in_usd
      FROM e GROUP BY ALL)
SELECT user_pseudo_id, name, medium, source, country, language, operating_system_version, ltv_revenue,
       avg_duration_sec, min_sec, max_min, sessions, activity,
       CASE WHEN st > 0 THEN (st - en) / st END AS bounce_rate, ids, active_days, transactions, revenue, revenue_in_usd
FROM g
"""

"""Device traffic report over fixed-length date chunks, built from the event export.

The traffic report the bot model learns from is pulled over a date range in
30-day chunks and the chunks are stacked.  Here each event's chunk is plain
arithmetic on its date (``floor(days since start / length)``), so there is no
chunk table, no range join and no loop over chunks: one grouped pass builds
every chunk at once, and Spark spreads the chunks over its tasks.  The last
chunk is cut at the range end rather than dropped, so no day is lost.

Plan shape: exact repeated events collapse in a first aggregate, sessions are
summarised in a second and report rows in a third.  All three are hash
aggregates with a map-side combine, so the crawler device that holds a tenth
of all events is shrunk before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.functions.urls import event_param
from funnelcake.plans.event_sources import daily_shards
from funnelcake.sources.tables import Tables

REPORT_DIMENSIONS = ["custom_user_client_id", "session_source_medium", "region", "city", "host_name",
                     "device_category", "operating_system_with_version"]
CHUNK_DAYS = 30
# A session counts as engaged with at least this much engagement time, two page views or a purchase.
ENGAGED_MSEC = 10000
NOT_SET = "(not set)"
# Host of a URL: after "scheme://" and an optional "user@", up to the first '/', '?', '#' or ':'.
# A regex rather than a URI parser, so a malformed query string does not lose the host.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)"


def chunk_bounds(day: Column, start: Column, end: Column, days: int = CHUNK_DAYS) -> tuple[Column, Column]:
    """First and last date of the ``days``-long chunk holding ``day``; the tail chunk ends at ``end``."""
    index = F.floor(F.datediff(day, start) / F.lit(days)).cast("int")
    first = F.date_add(start, index * F.lit(days))
    return first, F.least(F.date_add(first, days - 1), end)


def _compact(date_text: str) -> str:
    return date_text.replace("-", "")


def chunked_device_report(events: DataFrame, start: str | None = None, end: str | None = None,
                          days: int = CHUNK_DAYS) -> DataFrame:
    """One row per chunk and device dimensions: sessions, engaged sessions, bounce rate, duration, events.

    ``start`` / ``end`` are ISO dates; the daily-shard filter on them reaches
    the Parquet scan (shard dates are compared as compact text).  Without
    them the range is the first to the last shard date present.
    """
    shards = daily_shards(events)
    if start is not None:
        shards = shards.filter(F.col("event_date") >= F.lit(_compact(start)))
    if end is not None:
        shards = shards.filter(F.col("event_date") <= F.lit(_compact(end)))
    click = "session_traffic_source_last_click.cross_channel_campaign"
    params = F.col("event_params")
    os_name = F.col("device.operating_system")
    rows = shards.select(
        F.to_date("event_date", "yyyyMMdd").alias("day"),
        F.col("user_pseudo_id").alias("custom_user_client_id"),
        F.concat_ws(" / ", F.coalesce(F.col(f"{click}.source"), F.lit(NOT_SET)),
                    F.coalesce(F.col(f"{click}.medium"), F.lit(NOT_SET))).alias("session_source_medium"),
        F.coalesce("geo.country", F.lit(NOT_SET)).alias("region"),
        F.coalesce("geo.city", F.lit(NOT_SET)).alias("city"),
        F.coalesce(F.nullif(F.regexp_extract(event_param(params, "page_location", "string_value"), HOST_PATTERN, 2),
                            F.lit("")), F.lit(NOT_SET)).alias("host_name"),
        F.coalesce("device.category", F.lit(NOT_SET)).alias("device_category"),
        F.when(os_name.isNull(), F.lit(NOT_SET))
        .otherwise(F.concat_ws(" ", os_name, F.col("device.operating_system_version")))
        .alias("operating_system_with_version"),
        event_param(params, "ga_session_id", "int_value").alias("session_id"),
        "event_timestamp", "event_name",
        F.coalesce(event_param(params, "engagement_time_msec", "int_value"), F.lit(0)).alias("engagement_msec"))

    if start is not None and end is not None:
        ranged = rows.withColumns({"_start": F.to_date(F.lit(start)), "_end": F.to_date(F.lit(end))})
    else:
        # One-row aggregate of the date range, joined to every row as a constant.
        bounds = rows.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
        ranged = rows.crossJoin(F.broadcast(bounds)).withColumns({
            "_start": F.to_date(F.lit(start)) if start is not None else F.col("_lo"),
            "_end": F.to_date(F.lit(end)) if end is not None else F.col("_hi")}).drop("_lo", "_hi")
    first, last = chunk_bounds(F.col("day"), F.col("_start"), F.col("_end"), days)
    chunked = ranged.select(first.alias("chunk_start"), last.alias("chunk_end"), *REPORT_DIMENSIONS,
                            "session_id", "event_timestamp", "event_name", "engagement_msec")

    keys = ["chunk_start", "chunk_end", *REPORT_DIMENSIONS]
    events_once = chunked.distinct()
    sessions = events_once.groupBy(*keys, "session_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum("engagement_msec").alias("_msec"),
        F.count_if(F.col("event_name") == "page_view").alias("_views"),
        F.max((F.col("event_name") == "purchase").cast("int")).alias("_purchase"))
    engaged = (F.col("_msec") >= ENGAGED_MSEC) | (F.col("_views") >= 2) | (F.col("_purchase") == 1)
    has_session = F.col("session_id").isNotNull()
    report = sessions.groupBy(*keys).agg(
        F.count_if(has_session).alias("sessions"),
        F.count_if(has_session & engaged).alias("engaged_sessions"),
        F.sum(F.when(has_session, F.col("_msec"))).alias("_session_msec"),
        F.sum("_events").alias("event_count"))
    return report.select(
        *keys, "sessions", "engaged_sessions",
        F.try_divide(F.col("sessions") - F.col("engaged_sessions"), F.col("sessions")).alias("bounce_rate"),
        F.try_divide(F.col("_session_msec") / F.lit(1000.0), F.col("sessions")).alias("average_session_duration"),
        "event_count")


def chunked_device_report_query(spark: SparkSession, root: str) -> DataFrame:
    return chunked_device_report(Tables(spark, root).web_events)


# ---- reference SQL (DuckDB) ----

CHUNKED_DEVICE_REPORT_SQL = """
WITH d AS (SELECT * FROM web_events WHERE lower(table_suffix) NOT LIKE '%intraday%'),
r AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS day,
         user_pseudo_id AS custom_user_client_id,
         coalesce(session_traffic_source_last_click.cross_channel_campaign.source, '(not set)') || ' / ' ||
         coalesce(session_traffic_source_last_click.cross_channel_campaign.medium, '(not set)') AS session_source_medium,
         coalesce(geo.country, '(not set)') AS region, coalesce(geo.city, '(not set)') AS city,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
         coalesce(device.category, '(not set)') AS device_category,
         CASE WHEN device.operating_system IS NULL THEN '(not set)'
              ELSE concat_ws(' ', device.operating_system, device.operating_system_version) END
           AS operating_system_with_version,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
         event_timestamp, event_name,
         coalesce(list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value, 0)
           AS engagement_msec
  FROM d),
h AS (SELECT *, coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2), ''),
                         '(not set)') AS host_name FROM r),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM h),
c AS (SELECT h.* EXCLUDE (day, url),
             (lo + CAST(floor(date_diff('day', lo, day) / 30) * 30 AS INTEGER))::DATE AS chunk_start, hi
      FROM h, b),
e AS (SELECT DISTINCT chunk_start, least((chunk_start + 29)::DATE, hi) AS chunk_end, custom_user_client_id,
             session_source_medium, region, city, host_name, device_category, operating_system_with_version,
             session_id, event_timestamp, event_name, engagement_msec FROM c),
s AS (SELECT chunk_start, chunk_end, custom_user_client_id, session_source_medium, region, city, host_name,
             device_category, operating_system_with_version, session_id,
             count(*) AS n_events, sum(engagement_msec) AS msec,
             count(*) FILTER (WHERE event_name = 'page_view') AS views,
             max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS purchase
      FROM e GROUP BY ALL),
g AS (SELECT chunk_start, chunk_end, custom_user_client_id, session_source_medium, region, city, host_name,
             device_category, operating_system_with_version,
             count(*) FILTER (WHERE session_id IS NOT NULL) AS sessions,
             count(*) FILTER (WHERE session_id IS NOT NULL AND (msec >= 10000 OR views >= 2 OR purchase = 1))
               AS engaged_sessions,
             sum(msec) FILTER (WHERE session_id IS NOT NULL) AS session_msec,
             sum(n_events) AS event_count
      FROM s GROUP BY ALL)
SELECT chunk_start, chunk_end, custom_user_client_id, session_source_medium, region, city, host_name,
       device_category, operating_system_with_version, sessions, engaged_sessions,
       CASE WHEN sessions > 0 THEN (sessions - engaged_sessions) / sessions END AS bounce_rate,
       CASE WHEN sessions > 0 THEN session_msec / 1000.0 / sessions END AS average_session_duration,
       CAST(event_count AS BIGINT) AS event_count
FROM g
"""

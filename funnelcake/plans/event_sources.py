"""Event sources: flatten the multi-brand analytics export into session-sourced,
channel-grouped event rows.

Plan shape.  The export is filtered to daily shards (intraday shards repeat
daily rows), nested parameters are read with higher-order ``filter`` (no
explode, no join).  Copies of an event are dropped first, dealt by device and
time, so that no task holds all rows of the hot crawler device (a tenth of all
rows).  Per-device and per-session facts (back-filled login id, first UTM value
of the session) are aggregates, small enough to be hashed in the join that
brings them back: the events only stream past them and are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.functions.channels import channel_group
from funnelcake.functions.urls import CLICK_ID_PARAMS, UTM_PARAMS, event_param, url_param
from funnelcake.sources.tables import Tables

FLAT_COLUMNS = ["brand", "event_date", "event_name", "event_time", "user_pseudo_id", "user_id", "first_touch_time",
                "session_id", "property_client_id", "page_location", "revenue"]

EVENT_COLUMNS = [c for c in FLAT_COLUMNS if c != "user_id"]

LAST_CLICK = ["last_click_source", "last_click_medium", "last_click_campaign", "default_channel_group"]
ACQUISITION = ["user_campaign_name", "user_medium", "user_source"]


def daily_shards(events: DataFrame) -> DataFrame:
    """Rows of daily shards only (suffix without 'intraday', any case)."""
    return events.filter(~F.lower(F.col("table_suffix")).contains("intraday"))


def ingest_event_shards(events: DataFrame) -> DataFrame:
    """Distinct rows of the daily shards, all columns unchanged.

    Equal rows are brought together before they are compared, so a task holds one part of the shuffle at most and not
    all that it read: exported rows are many times larger in memory than in their compressed files.
    """
    daily = daily_shards(events)
    return daily.repartition(*daily.columns).distinct()


def run_ingest_event_shards(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store the daily shards partitioned by shard date.

    Dynamic partition overwrite replaces only the dates being loaded, so a
    rerun or a restart after a failure leaves exactly one copy of each row.
    """
    from funnelcake.sources.sinks import overwrite_table
    rows = ingest_event_shards(Tables(spark, root).web_events)
    overwrite_table(rows, target, partition_by=["event_date"])
    return spark.read.parquet(target)


def _with_flat_columns(events: DataFrame) -> DataFrame:
    params = F.col("event_params")
    return events.select(
        "brand", "event_date", "event_name",
        F.timestamp_micros("event_timestamp").alias("event_time"),
        "event_timestamp", "user_pseudo_id",
        F.col("user_id").alias("_raw_user_id"),
        F.timestamp_micros("user_first_touch_timestamp").alias("first_touch_time"),
        event_param(params, "ga_session_id", "int_value").alias("session_id"),
        F.col("user_pseudo_id").alias("property_client_id"),
        event_param(params, "page_location", "string_value").alias("page_location"),
        F.col("user_ltv.revenue").alias("revenue"),
        F.col("session_traffic_source_last_click.cross_channel_campaign.source").alias("last_click_source"),
        F.col("session_traffic_source_last_click.cross_channel_campaign.medium").alias("last_click_medium"),
        F.col("session_traffic_source_last_click.cross_channel_campaign.campaign_name").alias("last_click_campaign"),
        F.col("session_traffic_source_last_click.cross_channel_campaign.default_channel_group")
        .alias("default_channel_group"),
        F.col("traffic_source.name").alias("user_campaign_name"),
        F.col("traffic_source.medium").alias("user_medium"),
        F.col("traffic_source.source").alias("user_source"),
    )


def first_logins(flat: DataFrame) -> DataFrame:
    """The login id of each device's earliest event that has one."""
    return (flat.filter(F.col("_raw_user_id").isNotNull())
            .groupBy("user_pseudo_id")
            .agg(F.min(F.struct("event_timestamp", "_raw_user_id"))["_raw_user_id"].alias("user_id")))


def _copies_together(flat: DataFrame) -> DataFrame:
    """Copies of an event in one partition, and the events of each device over many."""
    return flat.repartition("user_pseudo_id", "event_time")


def flatten_events(events: DataFrame) -> DataFrame:
    """One row per distinct flattened event of the daily shards."""
    flat = _with_flat_columns(daily_shards(events))
    # The login id depends on the device alone, so it makes no two events differ.
    distinct = _copies_together(flat.select(*EVENT_COLUMNS)).distinct()
    return distinct.join(first_logins(flat).hint("shuffle_hash"), "user_pseudo_id", "left").select(*FLAT_COLUMNS)


def _wide_events(flat: DataFrame) -> DataFrame:
    """One row per distinct flattened event, with its last-click and acquisition fields but no login id.

    Where copies of one event differ in these fields, the smallest combination counts, NULLs last.
    """
    smallest = lambda columns: F.min(F.struct(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))]))
    rows = _copies_together(flat.select(*EVENT_COLUMNS, *LAST_CLICK, *ACQUISITION))
    picked = rows.groupBy(*EVENT_COLUMNS).agg(smallest(LAST_CLICK).alias("_click"),
                                              smallest(ACQUISITION).alias("_acquisition"))
    return picked.select(*EVENT_COLUMNS, *[F.col(f"_click.{c}") for c in LAST_CLICK],
                         *[F.col(f"_acquisition.{c}") for c in ACQUISITION])


def with_url_params(df: DataFrame, url_col: str = "page_location",
                    names: list[str] | None = None) -> DataFrame:
    """Add one column per URL parameter name read from ``url_col``."""
    names = names or (UTM_PARAMS + CLICK_ID_PARAMS)
    return df.withColumns({n: url_param(F.col(url_col), n) for n in names})


def extract_url_params(events: DataFrame) -> DataFrame:
    """The three UTM values and three click ids of every flattened event."""
    return with_url_params(flatten_events(events)).select(
        "user_pseudo_id", "brand", "event_time", "event_name", "session_id", "page_location",
        *UTM_PARAMS, *CLICK_ID_PARAMS)


def first_utm(df: DataFrame) -> DataFrame:
    """The first non-NULL value of each UTM column per session.

    Session = (user_pseudo_id, session_id); all events of a device without a
    session id form one session.  "First" = earliest event_time, ties by the
    smaller value.
    """
    return df.groupBy("user_pseudo_id", "session_id").agg(*[
        F.min(F.when(F.col(u).isNotNull(), F.struct("event_time", u)))[u].alias(u) for u in UTM_PARAMS])


def session_utm(df: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Replace each UTM column by its session's first non-NULL value.

    ``sessions`` has these values, and any more columns to add, per session; without it they are taken from ``df``.
    """
    sessions = (first_utm(df) if sessions is None else sessions).withColumnsRenamed(
        {"user_pseudo_id": "_device", "session_id": "_session"})
    same = (F.col("user_pseudo_id").eqNullSafe(F.col("_device"))
            & F.col("session_id").eqNullSafe(F.col("_session")))
    return df.drop(*UTM_PARAMS).join(sessions.hint("shuffle_hash"), same, "left").drop("_device", "_session")


def event_sources(events: DataFrame) -> DataFrame:
    """The wide event-sources table: flattened, URL-parsed, session-sourced, channel-grouped."""
    flat = _with_flat_columns(daily_shards(events))
    # Login ids come with the sessions: a join by device would gather all events of a device in one task.
    sessions = first_utm(with_url_params(flat, names=UTM_PARAMS)).join(
        first_logins(flat).hint("shuffle_hash"), "user_pseudo_id", "left")
    sessioned = session_utm(with_url_params(_wide_events(flat), names=CLICK_ID_PARAMS), sessions)
    sourced = sessioned.withColumns({
        "session_source": F.coalesce("utm_source", "last_click_source"),
        "session_medium": F.coalesce("utm_medium", "last_click_medium"),
        "session_campaign": F.coalesce("utm_campaign", "last_click_campaign"),
    })
    grouped = sourced.withColumn("channel_group", channel_group(
        F.col("session_source"), F.col("session_medium"), F.col("session_campaign"), F.col("default_channel_group")))
    return grouped.select(
        "brand", "revenue", "first_touch_time", "event_date", "event_name", "event_time", "user_pseudo_id",
        "user_id", "session_id", "property_client_id", "page_location", *CLICK_ID_PARAMS, *UTM_PARAMS,
        "user_campaign_name", "user_medium", "user_source", "default_channel_group",
        "session_source", "session_medium", "session_campaign", "channel_group")


SESSION_SOURCE_COLUMNS = ["user_pseudo_id", "brand", "event_time", "event_name", "session_id", "utm_source",
                          "utm_medium", "utm_campaign", "session_source", "session_medium", "session_campaign",
                          "default_channel_group"]


def session_sources(events: DataFrame) -> DataFrame:
    """Every flattened event with its session's source, medium and campaign."""
    return event_sources(events).select(*SESSION_SOURCE_COLUMNS)


def channel_grouping(events: DataFrame) -> DataFrame:
    """Session-sourced events with the channel group of their session."""
    return event_sources(events).select(*SESSION_SOURCE_COLUMNS, "channel_group")


def run_build_event_sources(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Whole source job: build the event-sources table and overwrite ``target``."""
    from funnelcake.sources.sinks import overwrite_table
    overwrite_table(event_sources(Tables(spark, root).web_events), target, partition_by=["event_date"],
                    keep_others=False)
    return spark.read.parquet(target)


# ---- entries reading the raw tables under ``root`` ----

def ingest_event_shards_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_event_shards(Tables(spark, root).web_events)


def flatten_events_query(spark: SparkSession, root: str) -> DataFrame:
    return flatten_events(Tables(spark, root).web_events)


def extract_url_params_query(spark: SparkSession, root: str) -> DataFrame:
    return extract_url_params(Tables(spark, root).web_events)


def session_sources_query(spark: SparkSession, root: str) -> DataFrame:
    return session_sources(Tables(spark, root).web_events)


def channel_grouping_query(spark: SparkSession, root: str) -> DataFrame:
    return channel_grouping(Tables(spark, root).web_events)


def build_event_sources_query(spark: SparkSession, root: str) -> DataFrame:
    return event_sources(Tables(spark, root).web_events)


# ---- reference SQL (DuckDB) ----

_DAILY = "SELECT * FROM web_events WHERE lower(table_suffix) NOT LIKE '%intraday%'"

INGEST_EVENT_SHARDS_SQL = f"SELECT DISTINCT * FROM ({_DAILY})"

_FLAT_CTE = f"""
d AS ({_DAILY}),
f AS (
  SELECT brand, event_date, event_name, make_timestamp(event_timestamp) AS event_time, event_timestamp,
         user_pseudo_id, user_id AS raw_user_id, make_timestamp(user_first_touch_timestamp) AS first_touch_time,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
         user_pseudo_id AS property_client_id,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
         user_ltv.revenue AS revenue
  FROM d),
u AS (SELECT user_pseudo_id, arg_min(raw_user_id, (event_timestamp, raw_user_id)) AS user_id
      FROM f WHERE raw_user_id IS NOT NULL GROUP BY user_pseudo_id),
flat AS (SELECT DISTINCT f.brand, f.event_date, f.event_name, f.event_time, f.user_pseudo_id, u.user_id,
                f.first_touch_time, f.session_id, f.property_client_id, f.page_location, f.revenue
         FROM f LEFT JOIN u USING (user_pseudo_id))
"""

FLATTEN_EVENTS_SQL = f"WITH {_FLAT_CTE} SELECT * FROM flat"


def _sql_param(name: str) -> str:
    return (f"CASE WHEN contains(page_location, '{name}=') "
            f"THEN regexp_extract(page_location, '{name}=([^&]*)', 1) END AS {name}")


EXTRACT_URL_PARAMS_SQL = f"""
WITH {_FLAT_CTE}
SELECT user_pseudo_id, brand, event_time, event_name, session_id, page_location,
       {', '.join(_sql_param(n) for n in UTM_PARAMS + CLICK_ID_PARAMS)}
FROM flat
"""

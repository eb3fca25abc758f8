"""Multi-touch attribution: first, last and custom touch and journeys of each
device before its CRM contact was created.

Touches are event-sources rows of a device on or before its contact's
creation date.  Admission is decided against one row per client id (the
latest creation date among its contacts): a touch is admitted by some contact
exactly when it is admitted by the latest one, so the join never multiplies
touches and a touch admitted by two contacts counts once.  First/last touch
are ``min``/``max`` over a struct of the ordering keys -- an aggregate with a
map-side combine, so a device with millions of events is reduced before the
shuffle instead of being sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.functions.channels import channel_priority, priority_label
from funnelcake.operators.frames import ordered_join
from funnelcake.plans.event_sources import event_sources
from funnelcake.sources.tables import Tables

KEY = ["user_pseudo_id", "brand"]


def contact_cutoffs(crm: DataFrame) -> DataFrame:
    """Latest contact creation date (UTC) per client id; NULL client ids match nothing."""
    return (crm.filter(F.col("property_client_id").isNotNull())
            .groupBy(F.col("property_client_id").alias("user_pseudo_id"))
            .agg(F.max(F.to_date("property_createdate")).alias("_cutoff")))


def admitted_touches(sources: DataFrame, crm: DataFrame) -> DataFrame:
    """Event-sources rows dated on or before the creation date of a contact of their device.

    The contacts are hashed, so that the join needn't sort the events of a very active device.
    """
    return (sources.join(contact_cutoffs(crm).hint("shuffle_hash"), "user_pseudo_id")
            .filter(F.to_date("event_time") <= F.col("_cutoff")).drop("_cutoff"))


def pre_signup_touches(sources: DataFrame, crm: DataFrame) -> DataFrame:
    """One row per (touch, contact) with the touch on or before the contact's creation date."""
    contacts = crm.filter(F.col("property_client_id").isNotNull()).select(
        "contact_id", "property_createdate", F.col("property_client_id").alias("user_pseudo_id"))
    return (sources.join(contacts.hint("shuffle_hash"), "user_pseudo_id")
            .filter(F.to_date("event_time") <= F.to_date("property_createdate"))
            .select("contact_id", "property_createdate", "user_pseudo_id", "brand", "event_time", "event_name",
                    "session_id", "session_source", "session_medium", "session_campaign"))


TOUCH_FIELDS = ["event_time", "event_name", "session_source", "session_medium", "session_campaign"]


TOUCH_OUTPUTS = {"event_time": "time", "session_source": "source", "session_medium": "medium",
                 "session_campaign": "campaign"}


def _touch_columns(struct_col: str, prefix: str) -> list:
    return [F.col(f"{struct_col}.{f}").alias(f"{prefix}_{suffix}") for f, suffix in TOUCH_OUTPUTS.items()]


def _journeys(touches: DataFrame) -> DataFrame:
    """Session count, source journey and page path per (device, brand), built in two levels.

    Each (device, brand, day) first joins its own events in time order; only
    those day strings are then joined per device in day order.  The sort of a
    device with a very large share of all events is thereby spread over its
    days (one task per day group), and the final step per device handles one
    string per active day.  Days are whole UTC dates of ``event_time``, so
    day order followed by in-day order is the overall time order, and the
    result equals a single ordered concatenation.
    """
    starts = F.col("event_name") == "session_start"
    views = (F.col("event_name") == "page_view") & F.col("page_location").isNotNull()
    days = touches.groupBy(*KEY, F.to_date("event_time").alias("_day")).agg(
        F.count_if(starts).alias("_sessions"),
        ordered_join(F.when(starts, F.struct("event_time", "session_source")), "session_source", ",")
        .alias("_sources"),
        ordered_join(F.when(views, F.struct("event_time", "page_location")), "page_location", ",")
        .alias("_pages"))
    return days.groupBy(*KEY).agg(
        F.sum("_sessions").cast("bigint").alias("session_count"),
        ordered_join(F.struct("_day", "_sources"), "_sources", ",").alias("source_journey"),
        ordered_join(F.struct("_day", "_pages"), "_pages", ",").alias("page_path"))


def _last_value(c: str) -> Column:
    return F.max(F.when(F.col(c).isNotNull(), F.struct("event_time", c)))[c]


def _custom_aggs() -> list:
    return [F.min("channel_priority").alias("_best"),
            F.max("revenue").alias("user_ltv"),
            _last_value("utm_source").alias("utm_custom_source"),
            _last_value("utm_medium").alias("utm_custom_medium"),
            _last_value("utm_campaign").alias("utm_custom_campaign")]


def _touch_pick(touches: DataFrame, pick, prefix: str) -> DataFrame:
    return touches.groupBy(*KEY).agg(pick(F.struct(*TOUCH_FIELDS)).alias("_t")).select(
        *KEY, *_touch_columns("_t", prefix))


def first_touch(touches: DataFrame) -> DataFrame:
    """Earliest admitted touch per device and brand (ties: smaller event name, then source)."""
    return _touch_pick(touches, F.min, "first_touch")


def last_touch(touches: DataFrame) -> DataFrame:
    """Latest admitted touch per device and brand (ties: larger event name, then source)."""
    return _touch_pick(touches, F.max, "last_touch")


def user_journeys(touches: DataFrame) -> DataFrame:
    """Session count, ordered session-source journey and ordered page path per device and brand."""
    return _journeys(touches)


def _with_priority(touches: DataFrame) -> DataFrame:
    return touches.withColumn("channel_priority", channel_priority(F.col("channel_group")))


def _custom_rows(pri: DataFrame, per_device: DataFrame, extra: list[str], one_row: bool) -> DataFrame:
    """Best-priority touches of each device with its per-device values (``extra`` carried along).

    ``per_device`` is an aggregate on (device, brand), so the join and the
    distinct after it both run on that partitioning.  It is hashed, so that the
    join needn't sort the touches of a very active device.
    """
    best = pri.join(per_device.hint("shuffle_hash"), KEY).filter(F.col("channel_priority") == F.col("_best"))
    rows = best.select(
        "brand", "user_pseudo_id", "user_id", "property_client_id", "first_touch_time", "user_ltv",
        "utm_custom_source", "utm_custom_medium", "utm_custom_campaign",
        "user_campaign_name", "user_medium", "user_source",
        F.coalesce("utm_custom_campaign", "session_campaign").alias("custom_channel_campaign"),
        F.col("session_source").alias("custom_channel_source"),
        F.col("session_medium").alias("custom_channel_medium"),
        "channel_group", "channel_priority",
        priority_label(F.col("_best"), F.col("channel_group")).alias("custom_channel"),
        *extra, "event_time")
    names = rows.columns[:-1]
    if not one_row:
        return rows.drop("event_time").distinct()
    order = ["event_time", "custom_channel_source", "custom_channel_medium", "custom_channel_campaign"]
    rest = [c for c in names if c not in KEY and c not in order]
    picked = rows.groupBy(*KEY).agg(F.min(F.struct(*order, *rest)).alias("_pick"))
    return picked.select(*[F.col(c) if c in KEY else F.col(f"_pick.{c}").alias(c) for c in names])


def custom_touch(touches: DataFrame, one_row: bool = False) -> DataFrame:
    """Touches whose channel priority equals the device's best, labelled by that priority.

    Per (device, brand): best priority, lifetime value (largest LTV revenue)
    and the last non-NULL UTM values; rows at the best priority are kept and
    deduplicated.  A device may keep several rows (one per best-priority
    source/medium), as the report does.  With ``one_row`` each (device, brand)
    keeps only its earliest best-priority touch (ties: smaller source, medium,
    campaign), picked by a ``min`` over a struct -- an aggregate, not a window.
    """
    pri = _with_priority(touches)
    return _custom_rows(pri, pri.groupBy(*KEY).agg(*_custom_aggs()), [], one_row)


def attribution_wide(touches: DataFrame, one_row: bool = False) -> DataFrame:
    """Custom, last and first touch plus journeys, per device and brand.

    The per-device parts are one aggregate over the touches (best priority,
    lifetime value, last UTM values, first and last touch) and the two-level
    journeys, both partitioned on (device, brand) and joined on it; the result
    is joined once back to the touches to keep the best-priority rows, so the
    touch table is not rebuilt and re-shuffled for every part.  The export's own
    first-touch timestamp carried by the custom part is renamed
    ``user_first_touch_time`` so it does not clash with the admitted first touch.
    With ``one_row`` the custom part keeps one touch per device and brand, so
    the table has exactly one row per (device, brand).
    """
    pri = _with_priority(touches)
    per_device = pri.groupBy(*KEY).agg(
        *_custom_aggs(),
        F.max(F.struct(*TOUCH_FIELDS)).alias("_last"),
        F.min(F.struct(*TOUCH_FIELDS)).alias("_first")).join(_journeys(pri), KEY)
    # The admitted first touch goes by a working name until the export's own
    # first-touch column has been renamed.
    touch_parts = _touch_columns("_last", "last_touch") + _touch_columns("_first", "_admitted_first_touch")
    parts = per_device.select(*[c for c in per_device.columns if c not in ("_last", "_first")], *touch_parts)
    extra = [c for c in parts.columns if c.startswith(("last_touch_", "_admitted_first_touch_"))] + [
        "session_count", "source_journey", "page_path"]
    wide = _custom_rows(pri, parts, extra, one_row).withColumnRenamed("first_touch_time", "user_first_touch_time")
    wide = wide.withColumnsRenamed({c: c.removeprefix("_admitted_") for c in extra if c.startswith("_admitted_")})
    return wide.select(*KEY, *[c for c in wide.columns if c not in KEY])


def run_attribution_wide(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Whole attribution job: build the wide table and overwrite ``target``."""
    from funnelcake.sources.sinks import overwrite_table
    overwrite_table(attribution_wide(_touches(spark, root)), target)
    return spark.read.parquet(target)


def _touches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return admitted_touches(event_sources(t.web_events), t.crm_contacts)


# ---- entries reading the raw tables under ``root`` ----

def pre_signup_touches_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pre_signup_touches(event_sources(t.web_events), t.crm_contacts)


def first_touch_query(spark: SparkSession, root: str) -> DataFrame:
    return first_touch(_touches(spark, root))


def last_touch_query(spark: SparkSession, root: str) -> DataFrame:
    return last_touch(_touches(spark, root))


def user_journeys_query(spark: SparkSession, root: str) -> DataFrame:
    return user_journeys(_touches(spark, root))


def custom_touch_query(spark: SparkSession, root: str) -> DataFrame:
    return custom_touch(_touches(spark, root))


def attribution_wide_query(spark: SparkSession, root: str) -> DataFrame:
    return attribution_wide(_touches(spark, root))


def attribution_one_row_query(spark: SparkSession, root: str) -> DataFrame:
    return attribution_wide(_touches(spark, root), one_row=True)


# ---- reference SQL (DuckDB) ----

SESSION_SOURCES_CTE = """
d AS (SELECT * FROM web_events WHERE lower(table_suffix) NOT LIKE '%intraday%'),
f AS (
  SELECT brand, event_date, event_name, make_timestamp(event_timestamp) AS event_time, event_timestamp,
         user_pseudo_id, user_id AS raw_user_id, make_timestamp(user_first_touch_timestamp) AS first_touch_time,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
         user_pseudo_id AS property_client_id,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
         user_ltv.revenue AS revenue,
         session_traffic_source_last_click.cross_channel_campaign.source AS lc_source,
         session_traffic_source_last_click.cross_channel_campaign.medium AS lc_medium,
         session_traffic_source_last_click.cross_channel_campaign.campaign_name AS lc_campaign,
         session_traffic_source_last_click.cross_channel_campaign.default_channel_group AS default_channel_group,
         traffic_source.name AS user_campaign_name, traffic_source.medium AS user_medium,
         traffic_source.source AS user_source
  FROM d),
u AS (SELECT user_pseudo_id, arg_min(raw_user_id, (event_timestamp, raw_user_id)) AS user_id
      FROM f WHERE raw_user_id IS NOT NULL GROUP BY user_pseudo_id),
w AS (SELECT f.* EXCLUDE (raw_user_id, event_timestamp), u.user_id FROM f LEFT JOIN u USING (user_pseudo_id)
      QUALIFY row_number() OVER (
        PARTITION BY brand, event_date, event_name, event_time, f.user_pseudo_id, user_id, first_touch_time, session_id,
                     page_location, revenue
        ORDER BY lc_source NULLS LAST, lc_medium NULLS LAST, lc_campaign NULLS LAST,
                 default_channel_group NULLS LAST) = 1),
p AS (SELECT *,
        CASE WHEN contains(page_location, 'utm_source=') THEN regexp_extract(page_location, 'utm_source=([^&]*)', 1) END AS e_source,
        CASE WHEN contains(page_location, 'utm_medium=') THEN regexp_extract(page_location, 'utm_medium=([^&]*)', 1) END AS e_medium,
        CASE WHEN contains(page_location, 'utm_campaign=') THEN regexp_extract(page_location, 'utm_campaign=([^&]*)', 1) END AS e_campaign
      FROM w),
s AS (SELECT user_pseudo_id, session_id,
        arg_min(e_source, (event_time, e_source)) FILTER (WHERE e_source IS NOT NULL) AS s_source,
        arg_min(e_medium, (event_time, e_medium)) FILTER (WHERE e_medium IS NOT NULL) AS s_medium,
        arg_min(e_campaign, (event_time, e_campaign)) FILTER (WHERE e_campaign IS NOT NULL) AS s_campaign
      FROM p GROUP BY user_pseudo_id, session_id),
src AS (
  SELECT p.*, s.s_source AS utm_source, s.s_medium AS utm_medium, s.s_campaign AS utm_campaign,
         coalesce(s.s_source, p.lc_source) AS session_source, coalesce(s.s_medium, p.lc_medium) AS session_medium,
         coalesce(s.s_campaign, p.lc_campaign) AS session_campaign
  FROM p LEFT JOIN s ON p.user_pseudo_id = s.user_pseudo_id AND p.session_id IS NOT DISTINCT FROM s.session_id)
"""

SESSION_SOURCES_SQL = f"""
WITH {SESSION_SOURCES_CTE}
SELECT user_pseudo_id, brand, event_time, event_name, session_id, utm_source, utm_medium, utm_campaign,
       session_source, session_medium, session_campaign, default_channel_group FROM src
"""

_TOUCHES_CTE = f"""{SESSION_SOURCES_CTE},
c AS (SELECT property_client_id AS user_pseudo_id, max(CAST(property_createdate AS DATE)) AS cutoff
      FROM crm_contacts WHERE property_client_id IS NOT NULL GROUP BY 1),
t AS (SELECT src.* FROM src JOIN c USING (user_pseudo_id) WHERE CAST(event_time AS DATE) <= cutoff)
"""

FIRST_TOUCH_SQL = f"""
WITH {_TOUCHES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, brand ORDER BY event_time, event_name NULLS FIRST,
        session_source NULLS FIRST, session_medium NULLS FIRST, session_campaign NULLS FIRST) AS rn FROM t)
SELECT user_pseudo_id, brand, event_time AS first_touch_time, session_source AS first_touch_source,
       session_medium AS first_touch_medium, session_campaign AS first_touch_campaign FROM r WHERE rn = 1
"""

LAST_TOUCH_SQL = f"""
WITH {_TOUCHES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, brand ORDER BY event_time DESC,
        event_name DESC NULLS LAST, session_source DESC NULLS LAST, session_medium DESC NULLS LAST,
        session_campaign DESC NULLS LAST) AS rn FROM t)
SELECT user_pseudo_id, brand, event_time AS last_touch_time, session_source AS last_touch_source,
       session_medium AS last_touch_medium, session_campaign AS last_touch_campaign FROM r WHERE rn = 1
"""

USER_JOURNEYS_SQL = f"""
WITH {_TOUCHES_CTE}
SELECT user_pseudo_id, brand,
  CAST(count(*) FILTER (WHERE event_name = 'session_start') AS BIGINT) AS session_count,
  string_agg(session_source, ',' ORDER BY event_time, session_source NULLS FIRST)
    FILTER (WHERE event_name = 'session_start') AS source_journey,
  string_agg(page_location, ',' ORDER BY event_time, page_location)
    FILTER (WHERE event_name = 'page_view' AND page_location IS NOT NULL) AS page_path
FROM t GROUP BY user_pseudo_id, brand
"""

PRE_SIGNUP_TOUCHES_SQL = f"""
WITH {SESSION_SOURCES_CTE}
SELECT c.contact_id, c.property_createdate, src.user_pseudo_id, src.brand, src.event_time, src.event_name,
       src.session_id, src.session_source, src.session_medium, src.session_campaign
FROM src JOIN crm_contacts c ON c.property_client_id = src.user_pseudo_id
WHERE CAST(src.event_time AS DATE) <= CAST(c.property_createdate AS DATE)
"""

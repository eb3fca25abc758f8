"""One row per person and day: web activity, purchases and CRM status over all of the person's devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.functions.urls import event_param
from funnelcake.plans.event_sources import daily_shards
from funnelcake.plans.identities import device_identities
from funnelcake.plans.purchase_touches import web_purchases
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.sinks import overwrite_table
from funnelcake.sources.tables import Tables

PERSON_DAY = ["person_id", "date"]


def device_days(events: DataFrame) -> DataFrame:
    """Distinct ``events`` and ``sessions`` of each device and UTC day.

    Equal rows are found by a digest of all columns, so that the shuffle carries a digest per event, not its parameters.
    A device with very many events is counted per session first and is small before it is grouped by day.
    """
    day = F.to_date(F.timestamp_micros("event_timestamp"))
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256))
    session = event_param(F.col("event_params"), "ga_session_id", "int_value")
    rows = events.select("user_pseudo_id", day.alias("date"), session.alias("session_id"), digest.alias("digest")).distinct()
    return (rows.groupBy("user_pseudo_id", "date", "session_id").agg(F.count("*").alias("events"))
            .groupBy("user_pseudo_id", "date").agg(F.sum("events").alias("events"), F.count("session_id").alias("sessions")))


def person_days(events: DataFrame, device_emails: DataFrame, contacts: DataFrame) -> DataFrame:
    """Devices, sessions, events, purchases, revenue and lead status of each person on each day with events.

    The lead status is the stage of the latest contact that any device of the person had by the end of the day.  Contacts
    are reduced to one per person and day and sorted in among the days, so no day is joined to all contacts before it.
    """
    ensure_checkpoint_dir(events.sparkSession)
    persons = device_identities(events, device_emails).select("user_pseudo_id", "person_id").checkpoint()
    daily = daily_shards(events)
    active = device_days(daily).join(persons, "user_pseudo_id").groupBy(*PERSON_DAY).agg(
        F.count("*").alias("devices"), F.sum("sessions").alias("sessions"), F.sum("events").alias("events"))
    bought = (web_purchases(daily.join(persons, "user_pseudo_id"), "person_id")
              .groupBy("person_id", F.to_date("won_time").alias("date"))
              .agg(F.count("*").alias("purchases"), F.sum("deal_value").alias("revenue")))
    latest = F.max(F.struct("property_createdate", "contact_id", "lifecycle_stage")).alias("contact")
    known = (contacts.join(persons, F.col("property_client_id") == F.col("user_pseudo_id"))
             .groupBy("person_id", F.to_date("property_createdate").alias("date")).agg(latest))
    so_far = Window.partitionBy("person_id").orderBy("date")
    return (active.join(bought, PERSON_DAY, "left").unionByName(known, allowMissingColumns=True)
            .withColumn("contact", F.max("contact").over(so_far)).where("events IS NOT NULL")
            .select(*PERSON_DAY, "devices", "sessions", "events", F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.col("contact.lifecycle_stage").alias("lead_status")))


def person_days_query(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return person_days(tables.web_events, tables.device_emails, tables.crm_contacts)


def run_person_days(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Whole job: overwrite the person-day table ``target``."""
    overwrite_table(person_days_query(spark, root), target)
    return spark.read.parquet(target)


# ---- reference SQL (DuckDB) ----

PERSON_DAYS_SQL = """
WITH RECURSIVE marks AS (
  SELECT user_pseudo_id AS device, 'login ' || user_id AS mark FROM web_events
  UNION SELECT user_pseudo_id, 'address ' || email_hash FROM device_emails),
links AS (SELECT DISTINCT a.device, b.device AS other FROM marks a JOIN marks b USING (mark)),
reached AS (
  SELECT DISTINCT device, device AS other FROM marks
  UNION SELECT r.device, l.other FROM reached r JOIN links l ON l.device = r.other),
persons AS (SELECT device, min(other) AS person_id FROM reached GROUP BY device),
e AS (
  SELECT person_id, CAST(make_timestamp(event_timestamp) AS DATE) AS date, d.*,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id
  FROM (SELECT DISTINCT * FROM web_events WHERE lower(table_suffix) NOT LIKE '%intraday%') d
  JOIN persons ON persons.device = user_pseudo_id),
p AS (
  SELECT person_id, CAST(make_timestamp(min(event_timestamp)) AS DATE) AS date,
         max(ecommerce.purchase_revenue_in_usd) AS revenue
  FROM e WHERE event_name = 'purchase'
  GROUP BY brand, person_id, coalesce(ecommerce.transaction_id, CAST(event_timestamp AS VARCHAR))),
c AS (SELECT person_id, contact_id, property_createdate AS created, lifecycle_stage
      FROM crm_contacts JOIN persons ON device = property_client_id),
a AS (
  SELECT person_id, date, count(DISTINCT user_pseudo_id) AS devices,
         count(DISTINCT (user_pseudo_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions, count(*) AS events
  FROM e GROUP BY person_id, date)
SELECT person_id, date, devices, sessions, events,
       (SELECT count(*) FROM p WHERE p.person_id = a.person_id AND p.date = a.date) AS purchases,
       (SELECT coalesce(sum(revenue), 0) FROM p WHERE p.person_id = a.person_id AND p.date = a.date) AS revenue,
       (SELECT max({'created': created, 'id': contact_id, 'stage': lifecycle_stage}) FROM c
        WHERE c.person_id = a.person_id AND CAST(created AS DATE) <= a.date).stage AS lead_status
FROM a
"""

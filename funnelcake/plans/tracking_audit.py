"""Tracking audit: how many purchases, sessions, contacts and leads fail the checks that attribution depends on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.plans.bots import client_id_lists
from funnelcake.plans.event_sources import daily_shards, session_sources
from funnelcake.plans.leads import leads_landing_flatten
from funnelcake.sources.tables import Tables

UNTAGGED = ["", "(not set)"]
CHECKS = ["purchase_incomplete", "purchase_repeated", "session_untagged", "session_bot"]


def _counted(name: str, things: DataFrame, fails: Column, brand: Column) -> DataFrame:
    return things.groupBy(brand.cast("string").alias("brand")).agg(
        F.count("*").alias("checked"), F.count_if(fails).alias("failed")).withColumn("check_name", F.lit(name))


def tracking_audit(events: DataFrame, device_sessions: DataFrame, contacts: DataFrame, lead_pages: DataFrame) -> DataFrame:
    """One row per check and brand, and one without brand for contacts and for leads: ``checked``, ``failed`` and its share.

    * ``purchase_incomplete``: purchases without a transaction id or a positive revenue in one row;
    * ``purchase_repeated``: transaction ids that stand for several purchases;
    * ``session_untagged``: sessions without any source;
    * ``session_bot``: sessions of devices known as bots;
    * ``contact_unlinked``: contacts whose client id is no device of the export;
    * ``lead_untagged``: leads without a source in any fetch.
    """
    daily = daily_shards(events)
    brand, none = F.col("brand"), F.lit(None)
    moment = ["user_pseudo_id", "event_timestamp"]
    bought = daily.where("event_name = 'purchase'").select(
        "brand", *moment, F.col("ecommerce.transaction_id").alias("id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"))
    complete = F.coalesce(F.max(F.col("id").isNotNull() & (F.col("revenue") > 0)), F.lit(False)).alias("complete")
    purchases = bought.groupBy("brand", *moment).agg(complete)
    # Equal smallest and largest moment: the id was seen at one only.
    at = F.struct(*moment)
    ids = bought.where("id IS NOT NULL").groupBy("brand", "id").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    tagged = F.col("session_source").isNotNull() & ~F.col("session_source").isin(UNTAGGED)
    sessions = (session_sources(events).where("session_id IS NOT NULL")
                .groupBy("brand", "user_pseudo_id", "session_id").agg(F.coalesce(F.max(tagged), F.lit(False)).alias("tagged")))
    bots = client_id_lists(device_sessions).where("user_type = 'bots'").select(
        F.col("custom_user_client_id").alias("user_pseudo_id"), F.lit(True).alias("is_bot"))
    # The bots are hashed, so that the join needn't sort the sessions of a very active device.
    sessions = sessions.join(bots.hint("shuffle_hash"), "user_pseudo_id", "left")
    devices = daily.select(F.col("user_pseudo_id").alias("property_client_id"), F.lit(True).alias("known")).distinct()
    linked = contacts.join(devices, "property_client_id", "left")
    source = F.coalesce("utm_source_lead", F.lit(""))
    leads = leads_landing_flatten(lead_pages).where("id IS NOT NULL").groupBy("id").agg(F.max(source).alias("source"))

    found = reduce(DataFrame.unionByName, [
        _counted("purchase_incomplete", purchases, ~F.col("complete"), brand),
        _counted("purchase_repeated", ids, F.col("first") != F.col("last"), brand),
        _counted("session_untagged", sessions, ~F.col("tagged"), brand),
        _counted("session_bot", sessions, F.col("is_bot").isNotNull(), brand)])
    every = daily.select("brand").distinct().withColumn("check_name", F.explode(F.array(*map(F.lit, CHECKS))))
    by_brand = every.join(found, ["brand", "check_name"], "left").fillna(0, ["checked", "failed"])
    overall = reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("checked"), F.count_if(fails).alias("failed")).select(
            F.lit(name).alias("check_name"), none.cast("string").alias("brand"), "checked", "failed")
        for name, table, fails in (("contact_unlinked", linked, F.col("known").isNull()),
                                   ("lead_untagged", leads, F.col("source") == ""))])
    return by_brand.unionByName(overall).select(
        "check_name", "brand", "checked", "failed", (F.col("failed") / F.nullif("checked", F.lit(0))).alias("failed_share"))


def tracking_audit_query(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return tracking_audit(tables.web_events, tables.device_sessions, tables.crm_contacts, tables.lead_pages)

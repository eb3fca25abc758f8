"""Web purchases as won deals, with the earlier sessions of the same person as their touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.quantiles import running_total
from funnelcake.plans.event_sources import channel_grouping, daily_shards
from funnelcake.plans.identities import device_identities
from funnelcake.sources.sinks import overwrite_table
from funnelcake.sources.tables import Tables


def web_purchases(events: DataFrame, owner: str) -> DataFrame:
    """One row per purchase: ``brand``, ``owner``, ``purchase_id``, ``won_time`` and ``deal_value``.

    Purchase events alike in all three keys are one purchase, at the earliest time and with the largest revenue.  An
    event without a transaction id goes by its time.
    """
    return (events.filter("event_name = 'purchase'")
            .groupBy("brand", owner, F.coalesce("ecommerce.transaction_id", F.col("event_timestamp").cast("string"))
                     .alias("purchase_id"))
            .agg(F.timestamp_micros(F.min("event_timestamp")).alias("won_time"),
                 F.max("ecommerce.purchase_revenue_in_usd").alias("deal_value")))


def purchase_touches(events: DataFrame, device_emails: DataFrame) -> DataFrame:
    """One row per purchase and session that its person started before it, on any device, in the same brand.

    A purchase's touches are the first ones of its person's sessions in time order.  So sessions are numbered once per
    person, and purchases, sorted in among them, get the number of sessions up to their time; no purchase sorts its
    own touches.  ``channel_campaign`` is NULL if the session has no channel or no campaign.
    """
    person = ["brand", "person_id"]
    persons = device_identities(events, device_emails).select("user_pseudo_id", "person_id")
    sessions = (channel_grouping(events).filter("event_name = 'session_start'").join(persons, "user_pseudo_id")
                .select(*person, "event_time", F.lit(1).alias("sessions"), "session_source", "session_medium",
                        F.concat("channel_group", F.lit(" - "), "session_campaign").alias("channel_campaign")))
    purchases = (web_purchases(daily_shards(events).join(persons, "user_pseudo_id"), "person_id")
                 .select(*person, F.col("won_time").alias("event_time"), F.lit(0).alias("sessions"), "purchase_id",
                         "deal_value"))
    # At equal times sessions come first, as a session at the moment of the purchase counts.
    order = [F.col("event_time"), F.col("sessions").desc(), F.col("session_source"), F.col("session_medium"),
             F.col("channel_campaign"), F.col("purchase_id")]
    numbered = running_total(sessions.unionByName(purchases, allowMissingColumns=True), person, order, "sessions",
                             "touches")
    deals = numbered.filter("sessions = 0").select(
        *person, F.concat_ws("|", *person, "purchase_id").alias("deal_id"),
        F.to_date("event_time").alias("deal_created_date"), F.col("event_time").alias("won_time"),
        F.col("touches").cast("int").alias("total_touches"), "deal_value")
    touches = numbered.filter("sessions = 1").select(
        *person, F.to_date("event_time").alias("touchpoint_date"), "session_source", "session_medium",
        "channel_campaign", F.col("touches").cast("int").alias("touch_order"))
    return (deals.join(touches, person).filter("touch_order <= total_touches")
            .select("deal_id", "person_id", "deal_created_date", "won_time", "touchpoint_date", "session_source",
                    "session_medium", "channel_campaign", "touch_order", "total_touches", "deal_value"))


def purchase_touches_query(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return purchase_touches(tables.web_events, tables.device_emails)


def run_purchase_touches(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Whole job: map all purchases and overwrite the touch table ``target``, which the deal credit job can read."""
    overwrite_table(purchase_touches_query(spark, root), target)
    return spark.read.parquet(target)

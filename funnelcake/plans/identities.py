"""Persons behind devices: devices that share a login or an e-mail address, over chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.components import connected_components
from funnelcake.sources.tables import Tables


def device_identities(events: DataFrame, device_emails: DataFrame) -> DataFrame:
    """``person_id`` (the person's smallest device id) and number of ``devices`` for every device of either table.

    All devices of one login or address are linked to the smallest of them, so a shared one adds a link per device,
    not one per pair.
    """
    device = F.col("user_pseudo_id").alias("device")
    seen = (events.select(device, F.lit("login").alias("kind"), F.col("user_id").alias("mark"))
            .union(device_emails.select(device, F.lit("address"), "email_hash")).distinct())
    marked = seen.filter(F.col("mark").isNotNull())
    first = marked.groupBy("kind", "mark").agg(F.min("device").alias("first"))
    persons = connected_components(marked.join(first, ["kind", "mark"]), "device", "first")
    devices = (seen.select("device").distinct().join(persons.withColumnRenamed("node", "device"), "device", "left")
               .select("device", F.coalesce("component", "device").alias("person_id")))
    sizes = devices.groupBy("person_id").agg(F.count(F.lit(1)).alias("devices"))
    return devices.join(sizes, "person_id").select(F.col("device").alias("user_pseudo_id"), "person_id", "devices")


def device_identities_query(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return device_identities(tables.web_events, tables.device_emails)

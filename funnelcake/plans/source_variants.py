"""Spelling variants of traffic sources, grouped under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.components import connected_components
from funnelcake.operators.edit_distance import close_texts
from funnelcake.plans.event_sources import session_sources
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.tables import Tables

SHORTEST = 5


def source_variants(counted: DataFrame, max_edits: int = 1) -> DataFrame:
    """Every ``source`` with its ``form``, the ``canonical`` name of its group, its ``events`` and the group's ``variants``.

    ``counted`` has one row per source with its events.  The form is the source in lower case without anything but
    letters and digits.  Sources belong together if their forms are equal, or have at least ``SHORTEST`` characters and
    differ by at most ``max_edits`` edits, directly or over others.  The most frequent source names the group.
    """
    ensure_checkpoint_dir(counted.sparkSession)
    formed = counted.where("source IS NOT NULL").select(
        "source", F.regexp_replace(F.lower("source"), r"[^\p{L}\p{Nd}]", "").alias("form"), "events").checkpoint()
    links = close_texts(formed.where(F.length("form") >= SHORTEST), "form", max_edits)
    groups = connected_components(links, "left", "right").withColumnRenamed("node", "form")
    grouped = formed.join(groups, "form", "left").withColumn("component", F.coalesce("component", "form"))
    names = grouped.groupBy("component").agg(
        F.min(F.struct((-F.col("events")).alias("rank"), "source")).alias("first"), F.count("*").alias("variants"))
    return grouped.join(names, "component").select(
        "source", "form", F.lower("first.source").alias("canonical"), "events", "variants")


def source_variants_query(spark: SparkSession, root: str) -> DataFrame:
    sources = session_sources(Tables(spark, root).web_events)
    return source_variants(sources.groupBy(F.col("session_source").alias("source")).agg(F.count("*").alias("events")))

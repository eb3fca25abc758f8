"""The history of every lead over all fetch runs: which version held from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcake.plans.leads import leads_landing_flatten
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.sinks import overwrite_table, target_exists
from funnelcake.sources.tables import Tables

VERSION = ["id", "person_id", "update_time", "lead_status"]
COLUMNS = [*VERSION, "valid_from", "valid_to", "is_current", "change"]


def lead_versions(pages: DataFrame) -> DataFrame:
    """Distinct versions of leads with the date of each ``run`` that holds them."""
    return leads_landing_flatten(pages).where("id IS NOT NULL").select(
        *VERSION, F.to_date("fetched_at").alias("run")).distinct()


def lead_history(pages: DataFrame) -> DataFrame:
    """One row per version and unbroken stretch of runs that hold it.

    A run is all pages fetched on one day.  ``valid_to`` is the first run without the version, NULL if it is still there.
    ``change`` tells whether the lead is ``new``, has ``returned`` after a run without it, or has ``changed``.
    """
    # One row per day with a fetch, so a window over all of them is small.
    day = Window.orderBy("run")
    runs = pages.select(F.to_date("fetched_at").alias("run")).distinct().select(
        "run", F.row_number().over(day).alias("number"), F.lead("run").over(day).alias("next_run"))
    held = lead_versions(pages).join(runs, "run")
    leads = held.select("id", "number").distinct().withColumn(
        "before", F.lag("number").over(Window.partitionBy("id").orderBy("number")))
    version = Window.partitionBy(VERSION).orderBy("number")
    stretches = (held.withColumn("stretch", F.col("number") - F.row_number().over(version)).groupBy(*VERSION, "stretch")
                 .agg(F.min("run").alias("valid_from"), F.min("number").alias("number"),
                      F.max(F.struct("number", "next_run"))["next_run"].alias("valid_to")))
    change = F.when(F.col("before").isNull(), "new").when(F.col("before") < F.col("number") - 1, "returned").otherwise("changed")
    return stretches.join(leads, ["id", "number"]).withColumns(
        {"change": change, "is_current": F.col("valid_to").isNull()}).select(COLUMNS)


def add_run(history: DataFrame, versions: DataFrame, run: dt.date) -> DataFrame:
    """The history after one more run, which holds ``versions``; the last run may be added again without effect."""
    key = F.struct(*VERSION).alias("key")              # a struct compares NULLs as equal
    there = versions.select(key, F.lit(True).alias("there")).distinct()
    kept = history.withColumn("key", key).join(there, "key", "left")
    ends = F.col("is_current") & F.col("there").isNull()
    kept = kept.withColumn("valid_to", F.when(ends, F.lit(run)).otherwise(F.col("valid_to"))).withColumn(
        "is_current", F.col("valid_to").isNull())
    known = history.groupBy("id").agg(F.max("is_current").alias("was_there"))
    current = history.where("is_current").select(key)
    change = F.when(F.col("was_there").isNull(), "new").when(~F.col("was_there"), "returned").otherwise("changed")
    fresh = there.join(current, "key", "left_anti").select("key.*").join(known, "id", "left").select(
        *VERSION, F.lit(run).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), change.alias("change"))
    return kept.select(COLUMNS).unionByName(fresh)


def run_lead_history(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Whole job: write the history table, or add the runs that the stored history at ``target`` has not seen."""
    ensure_checkpoint_dir(spark)
    pages = Tables(spark, root).lead_pages
    if not target_exists(spark, target):
        overwrite_table(lead_history(pages), target)
        return spark.read.parquet(target)
    history = spark.read.parquet(target)
    last = history.agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from")))).first()[0]
    days = pages.select(F.to_date("fetched_at").alias("run")).distinct()
    versions = lead_versions(pages)
    for (run,) in days.where(F.col("run") >= F.lit(last)).orderBy("run").collect() if last else days.orderBy("run").collect():
        history = add_run(history, versions.where(F.col("run") == F.lit(run)), run).checkpoint()
    overwrite_table(history.checkpoint(), target)
    return spark.read.parquet(target)


def lead_history_query(spark: SparkSession, root: str) -> DataFrame:
    return lead_history(Tables(spark, root).lead_pages)

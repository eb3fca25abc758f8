"""Marketing mix model: which part of each brand's daily revenue would be there anyway, and which part a channel adds.

Sessions per channel and day stand for exposure, as the export holds no ad spend.  Spark reduces the events to one row
per brand, day and channel; the curves of each brand are fitted to this small table, brands side by side, and Spark
computes the contributions of every day from the fitted curves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.recurrence import carry_over
from funnelcake.operators.response_curves import fit_response
from funnelcake.plans.event_sources import channel_grouping, daily_shards
from funnelcake.plans.purchase_touches import web_purchases
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.sinks import overwrite_table
from funnelcake.sources.tables import Tables

# Channels that no campaign pays for: their sales belong to the baseline.
UNPAID = ["Direct", "Organic Search"]
BASELINE, REST = "(baseline)", "(rest)"
COLUMNS = ["brand", "date", "component", "exposure", "theta", "alpha", "gamma", "beta", "carried", "saturated",
           "contribution"]
HIGH_ERROR = 0.3


def daily_exposure(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Revenue per brand and day, and exposure per brand, day and paid channel; no day is left out.

    Days run from the brand's first event to its last one.  A session counts on every day on which it has events;
    events without a session id count as one session of their device.
    """
    sessions = channel_grouping(events).select("brand", F.to_date("event_time").alias("date"), "channel_group",
                                               "user_pseudo_id", "session_id").distinct()
    ensure_checkpoint_dir(events.sparkSession)
    counted = sessions.groupBy("brand", "date", "channel_group").agg(F.count("*").alias("exposure")).checkpoint()
    days = counted.groupBy("brand").agg(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    sales = (web_purchases(daily_shards(events), "user_pseudo_id").groupBy("brand", F.to_date("won_time").alias("date"))
             .agg(F.sum("deal_value").alias("revenue")))
    revenue = days.join(sales, ["brand", "date"], "left").fillna(0.0, "revenue")
    paid = counted.where(F.col("channel_group").isNotNull() & ~F.col("channel_group").isin(UNPAID)).select(
        "brand", "date", F.col("channel_group").alias("component"), "exposure")
    every = days.join(paid.select("brand", "component").distinct(), "brand")
    return revenue, every.join(paid, ["brand", "date", "component"], "left").fillna(0, "exposure")


def fit_curves(revenue: DataFrame, exposure: DataFrame) -> DataFrame:
    """``theta``, ``alpha``, ``gamma`` and ``beta`` per brand and channel, and the baseline of every brand and day.

    Baseline rows have a ``date`` and a ``contribution`` instead of a curve.  A task holds one brand's days times its
    channels, a size that the calendar bounds.
    """
    rows = revenue.select("brand", "date", F.lit(BASELINE).alias("component"), F.col("revenue").alias("value")).union(
        exposure.select("brand", "date", "component", F.col("exposure").cast("double")))

    def fit(brand: pd.DataFrame) -> pd.DataFrame:
        table = brand.pivot(index="date", columns="component", values="value").sort_index()
        total = table.pop(BASELINE).to_numpy()
        days = pd.to_datetime(table.index).to_numpy().astype("datetime64[D]").astype(np.int64)
        curves, beta, level = fit_response(table.to_numpy(), total, days)
        channels = pd.DataFrame(curves, columns=["theta", "alpha", "gamma"]).assign(component=table.columns, beta=beta)
        baseline = pd.DataFrame({"date": table.index, "component": BASELINE, "contribution": level})
        out = pd.concat([channels, baseline]).assign(brand=brand["brand"].iloc[0])
        return out.reindex(columns=fields).astype({"date": object}).where(lambda x: x.notna(), None)

    schema = ("brand string, component string, theta double, alpha double, gamma double, beta double, date date, "
              "contribution double")
    fields = [field.split(" ")[0] for field in schema.split(", ")]
    return rows.groupBy("brand").applyInPandas(fit, schema)


def apply_curves(exposure: DataFrame, curves: DataFrame) -> DataFrame:
    """Carried, saturated and contributed values of every brand, day and channel under its curve."""
    channel = ["brand", "component"]
    carried = carry_over(exposure.join(curves, channel), channel, [F.col("date")], "exposure", "theta", "carried")
    most = carried.groupBy(channel).agg(F.max("carried").alias("most"))
    raised = F.pow(F.col("carried") / F.col("most"), "alpha")
    return (carried.join(most, channel)
            .withColumn("saturated", F.when(F.col("most") > 0, raised / (raised + F.pow("gamma", "alpha"))).otherwise(0.0))
            .withColumn("contribution", F.col("beta") * F.col("saturated")).drop("most"))


def split_revenue(revenue: DataFrame, exposure: DataFrame) -> DataFrame:
    """One row per brand, day and component; the contributions of a day sum to its revenue.

    Components are the channels, the baseline and the rest that neither explains.
    """
    ensure_checkpoint_dir(revenue.sparkSession)
    fitted = fit_curves(revenue, exposure).checkpoint()
    channels = apply_curves(exposure, fitted.where("date IS NULL").drop("date", "contribution"))
    explained = channels.unionByName(fitted.where("date IS NOT NULL"), allowMissingColumns=True).select(COLUMNS)
    day = ["brand", "date"]
    rest = (revenue.join(explained.groupBy(day).agg(F.sum("contribution").alias("explained")), day)
            .select(*day, F.lit(REST).alias("component"), (F.col("revenue") - F.col("explained")).alias("contribution")))
    return explained.unionByName(rest, allowMissingColumns=True)


def channel_mix_model(events: DataFrame) -> DataFrame:
    """Daily revenue of every brand, split into a baseline and the contributions of its channels."""
    revenue, exposure = (table.checkpoint() for table in daily_exposure(events))
    return split_revenue(revenue, exposure)


def mix_errors(mix: DataFrame) -> DataFrame:
    """Per brand the root mean squared rest over the range of daily revenue, flagged where it is above ``HIGH_ERROR``."""
    days = mix.groupBy("brand", "date").agg(
        F.sum("contribution").alias("revenue"), F.sum(F.when(F.col("component") == REST, F.col("contribution"))).alias("rest"))
    error = F.sqrt(F.avg(F.col("rest") * F.col("rest"))) / F.nullif(F.max("revenue") - F.min("revenue"), F.lit(0.0))
    return days.groupBy("brand").agg(error.alias("normalised_error")).withColumn(
        "is_high", F.coalesce(F.col("normalised_error") > HIGH_ERROR, F.lit(False)))


def channel_shares(mix: DataFrame) -> DataFrame:
    """Per brand and channel its share of all revenue, and the carried exposure at which its response turns flat."""
    totals = mix.groupBy("brand").agg(F.sum("contribution").alias("revenue"))
    return (mix.where("theta IS NOT NULL").groupBy("brand", "component")
            .agg(F.sum("contribution").alias("contribution"), (F.first("gamma") * F.max("carried")).alias("inflection"))
            .join(totals, "brand")
            .select("brand", "component", "contribution",
                    (F.col("contribution") / F.nullif("revenue", F.lit(0.0))).alias("revenue_share"), "inflection"))


def channel_mix_model_query(spark: SparkSession, root: str) -> DataFrame:
    return channel_mix_model(Tables(spark, root).web_events)


def run_channel_mix_model(spark: SparkSession, root: str, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole job: overwrite the mix table ``target``; returns it with its errors per brand and shares per channel."""
    overwrite_table(channel_mix_model_query(spark, root), target)
    mix = spark.read.parquet(target)
    return mix, mix_errors(mix), channel_shares(mix)

"""Pages that the highest-value customers view before their first purchase, compared with other customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.functions.urls import event_param
from funnelcake.operators.quantiles import exact_quantiles
from funnelcake.plans.event_sources import daily_shards
from funnelcake.plans.identities import device_identities
from funnelcake.plans.purchase_touches import web_purchases
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.tables import Tables

BEST = 0.9


def best_customer_pages(events: DataFrame, device_emails: DataFrame, best: float = BEST) -> DataFrame:
    """One row per page in some customer's journey: viewers among the best customers and the others, shares and lift.

    A customer is a person with a purchase, on whatever device; the best are those whose purchases are worth at least the
    ``best`` quantile.  Their journey is what they viewed up to their first purchase.  Pages go without parameters.
    """
    ensure_checkpoint_dir(events.sparkSession)
    persons = device_identities(events, device_emails).select("user_pseudo_id", "person_id")
    owned = daily_shards(events).where("event_name IN ('purchase', 'page_view')").join(persons, "user_pseudo_id")
    customers = web_purchases(owned, "person_id").groupBy("person_id").agg(
        F.coalesce(F.sum("deal_value"), F.lit(0.0)).alias("value"), F.min("won_time").alias("bought")).checkpoint()
    limit = exact_quantiles(customers, {"limit": "value"}, [best]).select(F.col("limit")[0].alias("limit"))
    judged = customers.join(F.broadcast(limit)).select("person_id", "bought", (F.col("value") >= F.col("limit")).alias("best"))
    page = F.regexp_extract(event_param(F.col("event_params"), "page_location", "string_value"), "^[^?#]*", 0)
    views = owned.where("event_name = 'page_view'").groupBy("person_id", page.alias("page")).agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("viewed")).where("page IS NOT NULL")
    number = lambda best: F.count_if(F.col("best") == best)
    totals = judged.agg(number(True).alias("all_best"), number(False).alias("all_others"))
    share = lambda part, whole: F.col(part) / F.nullif(whole, F.lit(0))
    return (views.join(judged, "person_id").where("viewed <= bought").groupBy("page")
            .agg(number(True).alias("best_viewers"), number(False).alias("other_viewers")).join(F.broadcast(totals))
            .withColumn("best_share", share("best_viewers", "all_best"))
            .withColumn("other_share", share("other_viewers", "all_others"))
            .select("page", "best_viewers", "other_viewers", "best_share", "other_share",
                    (F.col("best_share") / F.nullif("other_share", F.lit(0.0))).alias("lift")))


def best_customer_pages_query(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return best_customer_pages(tables.web_events, tables.device_emails)

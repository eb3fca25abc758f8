"""Daily export metrics maintained continuously as event shards land.

Distinct counts need to know which keys were counted before.  A stream of (date, metric, key) rows keeps them as its
state and passes on each key once, however often it comes; a second stream adds up revenue.  Every batch adds its numbers
to running totals, so reading the metrics takes one small table, however many batches there were.

Totals are kept in two versions, written in turn and marked with their batch.  A batch starts from the newest totals of
earlier batches, so one that is repeated after a failure replaces its own numbers and never counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelcake.functions.urls import event_param
from funnelcake.plans.quality import METRIC_COLUMNS
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.sinks import path_exists
from funnelcake.sources.tables import stream_table, table_path

DISTINCT_METRICS = ["users", "user_ids", "transactions", "sessions", "user_sessions"]
TOTALS = "date date, metric string, value double, batch_id long, version int"


def _keys(events: DataFrame) -> DataFrame:
    session = event_param(F.col("event_params"), "ga_session_id", "int_value").cast("string")
    date = F.to_date("event_date", "yyyyMMdd").alias("date")
    keyed = events.select(date, F.array(
        F.struct(F.lit("users").alias("metric"), F.col("user_pseudo_id").alias("key")),
        F.struct(F.lit("user_ids").alias("metric"), F.col("user_id").alias("key")),
        F.struct(F.lit("transactions").alias("metric"), F.col("ecommerce.transaction_id").alias("key")),
        F.struct(F.lit("sessions").alias("metric"), session.alias("key")),
        F.struct(F.lit("user_sessions").alias("metric"),
                 F.when(session.isNotNull(), F.to_json(F.array(F.col("user_pseudo_id"), session))).alias("key")),
    ).alias("_k"))
    return keyed.select("date", F.inline("_k")).filter(F.col("key").isNotNull())


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest totals at ``path``, of batches earlier than ``before`` if it is given."""
    stored = spark.read.schema(TOTALS).parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    newest = stored.agg(F.max("batch_id").alias("newest"))
    return stored.join(F.broadcast(newest), F.col("batch_id") == F.col("newest")).select("date", "metric", "value")


def _add_to_totals(path: str, value: Column):
    """Batch writer that adds ``value``, summed per date and metric, to the totals at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("date", "metric").agg(value.alias("value"))
        if path_exists(batch.sparkSession, path):
            added = added.union(_latest(batch.sparkSession, path, batch_id))
        (added.groupBy("date", "metric").agg(F.sum("value").alias("value"))
         .withColumns({"batch_id": F.lit(batch_id).cast("long"), "version": F.lit(batch_id % 2)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))
    return write


def start_daily_metrics(spark: SparkSession, source: str, store: str, checkpoint: str,
                        files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start the continuous job over the event shard files at ``source``, one file or a folder."""
    events = stream_table(spark, source, "web_events", files_per_batch)
    keys = _keys(events).dropDuplicates(["date", "metric", "key"])
    revenue = events.select(F.to_date("event_date", "yyyyMMdd").alias("date"), F.lit("revenue").alias("metric"),
                            F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"))
    streams = {"keys": (keys, F.count("*").cast("double")), "revenue": (revenue, F.sum("revenue"))}
    return [rows.writeStream.foreachBatch(_add_to_totals(f"{store}/{name}", value))
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
            for name, (rows, value) in streams.items()]


def read_daily_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Current metrics from the running totals."""
    totals = _latest(spark, f"{store}/keys").union(_latest(spark, f"{store}/revenue"))
    value = lambda metric: F.max(F.when(F.col("metric") == metric, F.col("value")))
    return totals.groupBy("date").agg(
        *[F.coalesce(value(m), F.lit(0.0)).cast("bigint").alias(m) for m in DISTINCT_METRICS],
        value("revenue").alias("revenue")).select(*METRIC_COLUMNS)


def daily_metrics_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the shard files landed so far at ``source``; return the metrics."""
    for query in start_daily_metrics(spark, source, store, checkpoint, files_per_batch):
        query.awaitTermination()
    return read_daily_metrics(spark, store)


def stream_daily_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Fresh continuous run over the event shards under ``root`` into the shared checkpoint folder."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stream_daily_metrics/{uuid.uuid4().hex}"
    return daily_metrics_stream(spark, table_path(root, "web_events"), f"{base}/store", f"{base}/checkpoint")

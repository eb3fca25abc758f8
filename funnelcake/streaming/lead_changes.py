"""The incremental lead load run continuously over landed lead pages.

Each micro-batch is flattened, reduced to the earliest record per lead
triple (id, person_id, update_time; NULL person equal to NULL), and only
triples not yet stored, or stored from a later fetch, are appended to the
target, partitioned by batch id.  Reading takes the earliest fetch of each
triple, in whatever order the pages landed.
A replayed batch (after a failure between the write and the checkpoint
commit) first ignores its own earlier output and then overwrites its own
partition, so restarts never duplicate rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.plans.leads import LEAD_KEY, leads_landing_flatten
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.sinks import path_exists
from funnelcake.sources.tables import stream_table, table_path

CHANGE_COLUMNS = ["id", "person_id", "update_time", "lead_status", "value_amount", "value_currency", "label_ids"]
FETCH = ["fetched_at", "page_key"]


def earliest_per_lead(rows: DataFrame) -> DataFrame:
    """One row per lead triple: the record of the earliest fetch (ties: smallest page key)."""
    others = [*FETCH, *[c for c in CHANGE_COLUMNS if c not in LEAD_KEY]]
    picked = rows.groupBy(*LEAD_KEY).agg(F.min(F.struct(*others)).alias("_r"))
    return picked.select(*LEAD_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = earliest_per_lead(leads_landing_flatten(batch, keep_page_key=True))
        if path_exists(spark, target):
            stored = (spark.read.schema(fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")).schema)
                      .parquet(target).filter(F.col("batch_id") != batch_id)
                      .select(F.struct(*LEAD_KEY).alias("_key"), F.struct(*FETCH).alias("_fetch")))
            known = (F.struct(*LEAD_KEY) == F.col("_key")) & (F.col("_fetch") <= F.struct(*FETCH))
            fresh = fresh.join(stored, known, "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def start_lead_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None):
    """Start the continuous load over the landed page files at ``source``, one file or a folder."""
    stream = stream_table(spark, source, "lead_pages", files_per_batch)
    return (stream.writeStream.foreachBatch(_batch_writer(target))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def lead_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything landed so far at ``source`` and return the stored changes."""
    query = start_lead_changes(spark, source, target, checkpoint, files_per_batch)
    query.awaitTermination()
    return read_lead_changes(spark, target)


def read_lead_changes(spark: SparkSession, target: str) -> DataFrame:
    """The stored changes, one row per lead triple."""
    return earliest_per_lead(spark.read.parquet(target)).select(*CHANGE_COLUMNS)


def stream_lead_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """Fresh continuous load of the landed pages under ``root`` into the shared checkpoint folder."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stream_lead_changes/{uuid.uuid4().hex}"
    return lead_changes(spark, table_path(root, "lead_pages"), f"{base}/table", f"{base}/checkpoint")

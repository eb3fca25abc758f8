"""Sinks: overwrite, append and CSV export of job results, and an append-only run log.

Targets are Parquet folders named by a path (a catalog table works the same
way through ``saveAsTable``).  Overwrites are atomic per job commit, so a
rerun after a lost executor or a restarted job leaves one copy of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def target_exists(spark: SparkSession, path: str) -> bool:
    """True when a completely written Parquet table sits at ``path``.

    Writes that replace single partitions leave no mark of completion, so this doesn't hold for their tables.
    """
    return path_exists(spark, f"{path}/_SUCCESS")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    skip_empty: bool = False, keep_others: bool = True) -> bool:
    """Replace the table at ``path`` with ``df``; returns False when skipped.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so reloading one shard date is idempotent
    and leaves the other dates alone; without ``keep_others`` the whole table
    is replaced.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.parquet(path)
    return True


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it when missing."""
    df.write.mode("append").parquet(path)


def create_table_like(df: DataFrame, path: str) -> None:
    """Create an empty table at ``path`` with the schema of ``df``."""
    df.limit(0).write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV folder with a header row (overwriting it).

    Spark's CSV writer trims leading and trailing blanks by default; they are
    kept here so that values (an item name with a trailing space) are
    written exactly.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


RUN_LOG_SCHEMA = "job STRING, target STRING, status STRING, row_count BIGINT, logged_at TIMESTAMP"


def append_run_record(spark: SparkSession, path: str, job: str, target: str, status: str,
                      row_count: int | None = None) -> None:
    """Append one record of a job run (what ran, where it wrote, how it ended) to a JSON-lines log folder.

    Each call adds one small file, so concurrent or repeated runs never
    rewrite earlier records; ``spark.read.schema(RUN_LOG_SCHEMA).json(path)``
    reads the whole log back.
    """
    record = spark.createDataFrame([(job, target, status, row_count)],
                                   "job STRING, target STRING, status STRING, row_count BIGINT")
    record.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").json(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """All run records appended at ``path``."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(path)

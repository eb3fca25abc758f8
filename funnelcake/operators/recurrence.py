"""Running values in which each row adds to a fading rest of the rows before it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcake.session import ensure_checkpoint_dir


def carry_over(df: DataFrame, group: list[str], order: list[Column], value: str, decay: str, name: str) -> DataFrame:
    """Add ``name`` = ``value`` + ``decay`` * ``name`` of the row before, within each ``group``; the first has only its value.

    However long a group is, it is spread over tasks: rows are range-partitioned by (group, order), each partition runs
    through its own rows as if nothing came before, and keeps the product of their decays.  What earlier partitions
    hand on is worked out from one row per group and partition, and added in proportion to that product.  ``order`` must
    be a total order within a group; NULL values and decays count as 0.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*group, *order).withColumn("_part", F.spark_partition_id())
               .withColumn("_group", F.struct(*group))
               .withColumn("_value", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
               .withColumn("_decay", F.coalesce(F.col(decay).cast("double"), F.lit(0.0))))
    schema = StructType([*ordered.schema.fields, *StructType.fromDDL("_own double, _faded double, _row long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, faded, row = None, 0.0, 1.0, 0
        for batch in batches:
            found = []
            for key, x, rate in zip(*(batch.column(c).to_pylist() for c in ("_group", "_value", "_decay"))):
                if key != current:
                    current, own, faded, row = key, 0.0, 1.0, 0
                own, faded, row = x + rate * own, rate * faded, row + 1
                found.append((own, faded, row))
            columns = zip(*found) if found else ((), (), ())
            for field, column, kind in zip(("_own", "_faded", "_row"), columns, (pa.float64(), pa.float64(), pa.int64())):
                batch = batch.append_column(field, pa.array(column, kind))
            yield batch

    passed = ordered.mapInArrow(run, schema).checkpoint()
    # The last row of a group in each partition says what it hands on.
    parts = passed.groupBy("_group", "_part").agg(F.max_by(F.struct("_own", "_faded"), "_row").alias("last"))
    listed = parts.groupBy("_group").agg(F.array_sort(F.collect_list(F.struct("_part", "last"))).alias("parts"))
    start = F.array(F.struct(F.lit(None).cast("int").alias("_part"), F.lit(0.0).alias("_before"),
                             F.lit(0.0).alias("after")))
    handed = F.aggregate("parts", start, lambda done, part: F.concat(done, F.array(F.struct(
        part["_part"].alias("_part"), F.element_at(done, -1)["after"].alias("_before"),
        (part["last"]["_own"] + part["last"]["_faded"] * F.element_at(done, -1)["after"]).alias("after")))))
    before = listed.select("_group", F.inline(handed)).where("_part IS NOT NULL").drop("after")
    return (passed.join(before, ["_group", "_part"])
            .withColumn(name, F.col("_own") + F.col("_faded") * F.col("_before"))
            .drop("_group", "_part", "_value", "_decay", "_own", "_faded", "_row", "_before"))

"""Small helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcake.session import ensure_checkpoint_dir


def fold(key: Column, folds: int = 5) -> Column:
    """Stable fold number of a row: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def rows_of_text(batch: pa.RecordBatch, max_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of rows that hold about ``max_chars`` characters, as (first row, texts).

    NULL becomes the empty text.  A single longer text forms a run of its own, so memory follows the longest text,
    not the batch.
    """
    column = batch.column("text")
    first, size, texts = 0, 0, []
    for row, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > max_chars:
            yield first, texts
            first, size, texts = row, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that text operators read, named ``doc_id`` and ``text`` whatever else the table holds."""
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def schema_with(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` followed by the fields ``added``."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])


def result_schema(keyed: DataFrame, results: str) -> StructType:
    """The ``doc_id`` field of ``keyed``, whatever its type, followed by the fields ``results``."""
    return StructType([keyed.schema["doc_id"], *StructType.fromDDL(results).fields])


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared checkpoint folder and read them from there."""
    spark = rows.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def shared_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder under the shared checkpoint folder and return its path for plain file access.

    Workers open the files in it directly (memory-mapped), so the checkpoint folder must be on a file system that
    every machine mounts.
    """
    place = urlparse(ensure_checkpoint_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"{name} needs spark.checkpoint.dir on a mounted file system, not {place.scheme}://")
    folder = os.path.join(place.path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


def write_whole(path: str, data: bytes) -> None:
    """Write a file so that readers and repeated task attempts see it whole or not at all."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        out.write(data)
    os.replace(part, path)

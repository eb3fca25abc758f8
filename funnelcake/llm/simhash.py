"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A pair within two bits differs by at most one bit in one of the fingerprint's two halves.  So each half is indexed
under its exact value and under the 32 values with one bit wild; an equality join on these finds every such pair, and
the bits of the whole fingerprints decide.  Equal fingerprints are one entry of the index, however many texts share it.
An index value that many fingerprints share is not joined with itself: its members are indexed again with as many bits
of the other half wild as may still differ, and all that meet there are linked to the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import keyed_texts, result_schema, rows_of_text
from funnelcake.operators.components import connected_components
from funnelcake.session import ensure_checkpoint_dir

SEED = 42
CROWDED = 64


def text_fingerprints(texts: list[str], words_per_shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of each text, as unsigned numbers.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set if it is set in over half of the XXH64
    hashes of all word shingles, repeats included.  A text of fewer words has one shingle; one without words gives 0.
    """
    digest = xxhash.xxh64_intdigest
    hashes, counts = [], []
    for text in texts:
        words = text.encode("utf-8", "replace").lower().split()
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        joined = b" ".join(words)
        starts = (ends - [len(word) + 1 for word in words]).tolist()
        ends = (ends - 1).tolist()[min(words_per_shingle, len(words)) - 1:] if words else []
        hashes += [digest(joined[start:end], SEED) for start, end in zip(starts, ends)]
        counts.append(len(ends))
    counts = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        set_bits = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * set_bits > counts[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(documents: DataFrame, words_per_shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every whole text; NULL counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in rows_of_text(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array(text_fingerprints(texts, words_per_shingle).view(np.int64))], names=["doc_id", "bits"])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(hashed, result_schema(keyed, "bits long"))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``bits`` of at most two differing bits, enough to connect all such pairs."""
    # Numbers 0 to 32 index the low half, 33 to 65 the high half; 32 and 65 stand for the exact half.
    indexed = (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("variant"))
               .selectExpr("bits", "variant", "variant % 33 AS wild",
                           "IF(variant < 33, bits & 4294967295L, shiftrightunsigned(bits, 32)) AS half",
                           "IF(variant < 33, shiftrightunsigned(bits, 32), bits & 4294967295L) AS other")
               .selectExpr("bits", "wild", "other", "IF(wild < 32, shiftright(half, wild) & 1, 0) AS side",
                           "IF(wild < 32, half & ~shiftleft(1L, wild), half) * 66 + variant AS bucket"))
    shared = (indexed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    members = indexed.join(shared, "bucket").checkpoint()

    few = members.where(F.col("members") <= CROWDED)
    pairs = (few.alias("x").join(few.alias("y"), "bucket")
             .where("x.bits < y.bits AND (x.wild = 32 OR x.side != y.side) AND bit_count(x.bits ^ y.bits) <= 2")
             .selectExpr("x.bits AS a", "y.bits AS b"))

    # One bit of the other half is wild where the indexed half may differ too, else two bits.
    crowd = members.where(F.col("members") > CROWDED)
    bit = F.sequence(F.lit(0), F.lit(31))
    crowd = (crowd.select("bucket", "bits", "wild", "other", F.explode(bit).alias("first"))
             .select("*", F.explode(F.when(F.col("wild") < 32, F.array("first")).otherwise(bit)).alias("second"))
             .where("second >= first AND (wild < 32 OR second > first)")
             .selectExpr("bucket", "bits", "first * 32 + second AS bits_out",
                         "other & ~shiftleft(1L, first) & ~shiftleft(1L, second) AS rest"))
    key = ["bucket", "bits_out", "rest"]
    meeting = crowd.groupBy(*key).agg(F.min("bits").alias("a"), F.max("bits").alias("last")).where("a < last")
    stars = crowd.join(meeting, key).where("bits != a").selectExpr("a", "bits AS b")
    return pairs.union(stars).distinct()


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints link at two or fewer differing bits, over chains of any length.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    that it reaches, itself included.  Texts without words share the fingerprint zero and link like any other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, words_per_shingle, id_col, text_col).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(close_fingerprints(distinct.select("bits")), "a", "b")
    rooted = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "component").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of three words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

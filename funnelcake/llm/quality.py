"""Quality scores from a quadratic discriminant over a few statistics of each text.

The statistics are smoothed rates: capitals among letters, signs that prose seldom uses, exclamation marks, sentence
ends, digits, words that repeat the word before them, and the lengths of words and lines.  Their square roots are close
enough to normal for the discriminant, which describes good and poor texts by a mean and a covariance each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import fold, keyed_texts, result_schema, rows_of_text
from funnelcake.session import ensure_checkpoint_dir

OTHER, CAPITAL, LETTER, DIGIT, BLANK, LINE_END, STOP, SHOUT, MARK = range(9)
STATISTICS = ["capitals", "signs", "shouts", "stops", "digits", "repeats", "word_length", "line_length"]
# What a text without words is taken to be like: so many characters of usual prose are added to every text.
USUAL = {"characters": 60, "letters": 48, "words": 10, "lines": 1, "capitals": 1.5, "stops": 1}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, by its number."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            kinds[code] = CAPITAL if character.isupper() else LETTER
        elif character.isdigit():
            kinds[code] = DIGIT
        elif character.isspace():
            kinds[code] = BLANK
    kinds[ord("\n")] = LINE_END
    kinds[[ord(c) for c in ".?"]] = STOP
    kinds[ord("!")] = SHOUT
    kinds[[ord(c) for c in ",;:'\"-()’“”«»¿¡"]] = MARK
    return kinds


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of ``STATISTICS`` per whole text, each the square root of a smoothed rate."""
    kinds = character_kinds()
    rows = np.empty((len(texts), len(STATISTICS)))
    for at, text in enumerate(texts):
        counts = np.bincount(kinds[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], minlength=9)
        words = text.split()
        letters = counts[CAPITAL] + counts[LETTER] + USUAL["letters"]
        characters = len(text) + USUAL["characters"]
        n_words = len(words) + USUAL["words"]
        rows[at] = (
            (counts[CAPITAL] + USUAL["capitals"]) / letters, counts[OTHER] / characters, counts[SHOUT] / n_words,
            (counts[STOP] + USUAL["stops"]) / n_words, counts[DIGIT] / characters,
            sum(map(eq, words, words[1:])) / n_words, letters / n_words,
            math.log(characters / (counts[LINE_END] + USUAL["lines"])))
    return np.sqrt(rows)


def measure_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics``, an array of ``STATISTICS``, of every whole text.

    NULL counts as the empty text.  Repeated rows and ids stay as they are; other columns are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in rows_of_text(batch):
                rows = text_statistics(texts)
                ends = pa.array(range(0, rows.size + 1, len(STATISTICS)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], names=["doc_id", "statistics"])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(measure, result_schema(keyed, "statistics array<double>"))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): the mean, the inverse of the covariance's Cholesky factor, and the constant of its log-density.

    The constant holds the class's share of the training rows as well.
    """

    means: list[np.ndarray]
    inverse_factors: list[np.ndarray]
    constants: list[float]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        bad, good = (constant - 0.5 * np.square((statistics - mean) @ factor.T).sum(axis=1)
                     for mean, factor, constant in zip(self.means, self.inverse_factors, self.constants))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality(measured: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                shrinkage: float = 0.2) -> QualityModel | None:
    """Fit the discriminant on all measured texts that have a label of 1 or 0; None if either class is missing.

    An id with several labels counts with its smallest one.  Spark sums each class's statistics and their products,
    so only two small matrices reach the driver.  Each covariance is moved by ``shrinkage``, and more for a class with
    few rows, towards the variances within both classes, which keeps it invertible.
    """
    size = len(STATISTICS)
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("doc_id"))
             .agg(F.min(label_col).cast("int").alias("label")))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            rows = np.column_stack([np.ones(len(rows)), rows])
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                totals[k] += rows[label == k].T @ rows[label == k]
        yield pa.RecordBatch.from_arrays([pa.array([totals.ravel().tolist()])], names=["totals"])

    partial = measured.join(known, "doc_id").select("statistics", "label").mapInArrow(summed, "totals array<double>")
    sums = partial.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    if not sums:
        return None
    totals = np.array([row[1] for row in sums]).reshape(2, size + 1, size + 1)
    counts = totals[:, 0, 0]
    if not counts.all():
        return None
    means = [total[0, 1:] / total[0, 0] for total in totals]
    spread = [total[1:, 1:] / total[0, 0] - np.outer(mean, mean) for total, mean in zip(totals, means)]
    usual = np.diag(np.maximum(np.diag(np.tensordot(counts, spread, 1)) / counts.sum(), 1e-6))
    factors, constants = [], []
    for k in (0, 1):
        moved = max(shrinkage, size / (size + counts[k]))
        factor = np.linalg.cholesky((1 - moved) * spread[k] + moved * usual)
        factors.append(np.linalg.inv(factor))
        constants.append(math.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, factors, constants)


def score_quality(measured: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of measured texts.

    Empty texts are scored as the usual prose that every text is filled up with.  Without a model every score is 1.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            scores = np.ones(len(rows)) if model is None else model.scores(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return measured.mapInArrow(judge, result_schema(measured, "score double")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a discriminant that learned from four fifths of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    ensure_checkpoint_dir(spark)
    measured = measure_texts(documents).checkpoint()
    model = fit_quality(measured.where(fold(F.col("doc_id")) != 0), labels)
    return score_quality(measured, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")

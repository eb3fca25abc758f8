"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are rates per word of the whole text: words of a lexicon in two strengths, such words close to "you",
words in capitals, exclamation and question marks, and words with digits or signs among their letters.  The lexicon
holds word beginnings that toxic training texts use far more often than others, besides a few well-known insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import fold, keyed_texts, result_schema, rows_of_text
from funnelcake.session import ensure_checkpoint_dir

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
           "imbecile", "dumbass", "bastard", "bitch", "asshole", "retard", "filth", "vermin")
SECOND_PERSON = {"you", "your", "you're", "yours", "yourself", "u", "ur", "tu", "toi", "vous", "ton", "du", "dich",
                 "dein", "sie", "ihr", "usted", "ti", "tus"}
SIGNS_FOR_LETTERS = str.maketrans("0134578@$!", "oieastbasi")
OBFUSCATED = re.compile(r"[^\W\d_]+[\d@$!*#]+[^\W\d_]+")
EDGES = ".,;:!?()[]{}\"'|-*_"
BEGINNINGS = range(3, 9)
HELD_BEGINNINGS = 500_000
STRONG, WEAK, PERSON, CAPITALS, DISGUISED = 1, 2, 4, 8, 16
FEATURES = ["strong", "weak", "most_in_a_row", "near_person", "capitals", "disguised", "exclamations", "questions",
            "size"]


class WordTraits(dict):
    """Traits of each word as one number, worked out when the word first comes."""

    def __init__(self, lexicon: dict[str, int], limit: int = 500_000):
        super().__init__()
        self.lexicon, self.limit = lexicon, limit

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        low = bare.lower()
        traits = PERSON * (low in SECOND_PERSON) + CAPITALS * (len(bare) > 2 and bare.isupper())
        if not low.isalpha() and OBFUSCATED.search(low):
            traits += DISGUISED
            low = low.translate(SIGNS_FOR_LETTERS)
        traits += max((self.lexicon.get(low[:size], 0) for size in BEGINNINGS), default=0)
        if len(self) >= self.limit:
            self.clear()
        self[word] = traits
        return traits


def text_features(text: str, traits: WordTraits) -> tuple[float, ...]:
    """The features of one whole text, all zero if it has no words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    found = np.fromiter(map(traits.__getitem__, words), np.uint8, len(words))
    counts = np.bincount(found, minlength=32)
    rate = lambda trait: counts[np.arange(32) & trait > 0].sum() / len(words)
    hits = np.flatnonzero(found & (STRONG | WEAK))
    persons = np.flatnonzero(found & PERSON)
    near = 0
    if len(hits) and len(persons):
        after = np.searchsorted(persons, hits)
        gaps = np.minimum(np.abs(persons[np.minimum(after, len(persons) - 1)] - hits),
                          np.abs(persons[np.maximum(after - 1, 0)] - hits))
        near = (gaps <= 4).sum()
    densest = max(np.bincount(hits // 50)) if len(hits) else 0
    return (rate(STRONG), rate(WEAK), float(densest), near / len(words), rate(CAPITALS), rate(DISGUISED),
            text.count("!") / len(words), text.count("?") / len(words), math.log(len(words)))


def learn_lexicon(labelled: DataFrame, limit: int = 3000) -> dict[str, int]:
    """Word beginnings that mark toxic texts: ``STRONG`` if 20 times as frequent there as elsewhere, ``WEAK`` if 4 times.

    ``labelled`` has ``text`` and ``label`` (1 or 0).  At most ``limit`` beginnings are kept, the most telling first.
    """

    def summed(clean: Counter, toxic: Counter) -> pa.RecordBatch:
        beginnings = list(clean.keys() | toxic.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(beginnings, pa.string()), pa.array([toxic[b] for b in beginnings], pa.int64()),
             pa.array([clean[b] for b in beginnings], pa.int64())], names=["beginning", "toxic", "clean"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for first, texts in rows_of_text(batch):
                for text, label in zip(texts, labels[first:]):
                    words = {word.strip(EDGES).lower() for word in text.split()}
                    found[int(label)].update({word[:size] for word in words for size in BEGINNINGS if len(word) >= size})
                if sum(map(len, found)) > HELD_BEGINNINGS:
                    yield summed(*found)
                    found = Counter(), Counter()
        yield summed(*found)

    totals = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    telling = (labelled.select("text", "label").mapInArrow(count, "beginning string, toxic long, clean long")
               .groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .withColumn("ratio", ratio).where((F.col("toxic") >= max(4, toxic // 200)) & (F.col("ratio") >= 4))
               .orderBy(F.desc(F.col("toxic") * F.log("ratio")), "beginning").limit(limit).collect())
    return {row["beginning"]: STRONG if row["ratio"] >= 20 else WEAK for row in telling} | {
        insult[:8]: STRONG for insult in INSULTS}


@dataclass
class ToxicityModel:
    """A fitted lexicon, the trees over its features, and the calibration of their scores."""

    lexicon: dict[str, int]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel | None

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability that a text is toxic, to rows with the features."""
        scored = tree_scores(self.trees, features)
        if self.calibration is None:
            return scored.withColumn("score", F.col("raw_score"))
        return self.calibration.transform(scored).withColumn(
            "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")))


ASSEMBLER = {"inputCols": FEATURES, "outputCol": "features"}


def tree_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    """Add ``raw_score``, the trees' probability before calibration."""
    return trees.transform(VectorAssembler(**ASSEMBLER).transform(features)).withColumn(
        "raw_score", vector_to_array("probability")[1])


def features_of(documents: DataFrame, lexicon: dict[str, int], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id`` and the features of every whole text; NULL counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits(lexicon)
        for batch in batches:
            for first, texts in rows_of_text(batch):
                columns = zip(*(text_features(text, traits) for text in texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, pa.float64()) for c in columns)],
                    names=["doc_id", *FEATURES])

    keyed = keyed_texts(documents, id_col, text_col)
    return keyed.mapInArrow(measure, result_schema(keyed, ", ".join(f"{name} double" for name in FEATURES)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample: int = 15_000, trees: int = 15) -> ToxicityModel | None:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their ids.

    A third of the sample calibrates the scores, the rest trains lexicon and trees.  Rows without a label (1 or 0) are
    left out.  None if the training part lacks either class; if only the other part does, scores stay uncalibrated.  An
    id with several labels or texts counts once, with the smallest of each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    drawn = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
             .where("label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
             .join(documents.select(F.col(id_col).alias("doc_id")), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (keyed_texts(documents, id_col, text_col).join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).checkpoint())
    calibrates = fold(F.xxhash64("doc_id"), 3) == 0
    classes = rows.groupBy(calibrates).agg(F.count_distinct("label")).collect()
    in_both = {calibrating: found == 2 for calibrating, found in classes}
    if not in_both.get(False):
        return None
    lexicon = learn_lexicon(rows.where(~calibrates))
    measured = features_of(rows, lexicon).join(rows.select("doc_id", "label"), "doc_id").checkpoint()
    trees = GBTClassifier(maxIter=trees, maxDepth=4, seed=5).fit(
        VectorAssembler(**ASSEMBLER).transform(measured.where(~calibrates)))
    calibration = IsotonicRegression(featuresCol="raw_score", predictionCol="score").fit(
        tree_scores(trees, measured.where(calibrates))) if in_both.get(True) else None
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    NULL and empty texts are scored by their features, which are all zero.  Without a model every score is 0.
    """
    if model is None:
        scored = documents.select(F.col(id_col).alias("doc_id"), F.lit(0.0).alias("score"))
    else:
        scored = model.score(features_of(documents, model.lexicon, id_col, text_col))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that learned from four fifths of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(documents.where(fold(F.col("doc_id")) != 0), labels)
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")

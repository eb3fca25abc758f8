"""Clean a document table for training a language model and pack it into sequences.

``STAGES`` run in order; each works on everything its predecessor kept, and all but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.llm.batches import stored
from funnelcake.llm.language import UNDETERMINED, fit_language_tagger, label_languages
from funnelcake.llm.packing import pack_documents, vocabulary_file
from funnelcake.llm.private_data import find_private_data
from funnelcake.llm.simhash import near_duplicates
from funnelcake.llm.toxicity import fit_toxicity, score_toxicity
from funnelcake.session import ensure_checkpoint_dir

UNSURE = 0.4


def whole_rows(documents: DataFrame) -> DataFrame:
    """Each row as one value ``row`` beside its text, so that operators carry it along and no join is needed."""
    return documents.select(F.struct("*").alias("row"), "text")


def with_values(results: DataFrame, **values: Column) -> DataFrame:
    """The rows that an operator carried along as ``doc_id``, with new values in some of their columns."""
    row = F.col("doc_id")
    for name, value in values.items():
        row = row.withField(name, value)
    return results.select(row.alias("row")).select("row.*")


def without_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity model, learned from the labelled ones, calls toxic."""
    model = fit_toxicity(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(whole_rows(documents), model, id_col="row").where("predicted = 0").select("doc_id.*")


def in_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in no language that the network is sure of; fill in missing languages.

    If no document names its language, there is nothing to learn from, and all documents with a letter stay.
    """
    tagger = fit_language_tagger(documents)
    if not tagger.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(whole_rows(documents), tagger, id_col="row")
    return with_values(labelled.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= UNSURE)),
                       lang=F.coalesce("doc_id.lang", "lang_pred"))


def one_of_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep exactly one document of each near-duplicate group, that of the smallest id; documents without one come last.

    Rows are told apart by their place in the table, as ids may be missing or repeat, so ``documents`` must be a stored
    table, which is read in the same order each time.  The places to drop are stored first.  Spark then knows their size:
    it broadcasts them if they are few, so that the texts stay where they are, and shuffles otherwise.
    """
    placed = documents.select(F.struct("*").alias("row"), "text", F.monotonically_increasing_id().alias("place"))
    keyed = placed.select(F.struct(F.col("row.doc_id").isNull().alias("unknown"), "row.doc_id", "place").alias("key"), "text")
    repeats = stored(near_duplicates(keyed, id_col="key").where("doc_id != component_id").select("doc_id.place"), "repeats")
    return placed.join(repeats, "place", "left_anti").select("row.*")


def without_private_data(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_values(find_private_data(whole_rows(documents), id_col="row"), text=F.col("clean_text"),
                       n_chars=F.length("clean_text").cast("long"))


def packed(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Place all documents' token pieces in training sequences."""
    return pack_documents(documents, vocabulary_file(), keep_ids=False)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("private_data", without_private_data),
    ("packing", packed),
]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``run`` made itself, on whatever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    What each stage keeps is written as Parquet to a new folder under the shared checkpoint folder and read again.  It is
    removed once the next stage is written; the last one stays for the result to be made from.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    before = None
    for name, stage in STAGES[:-1]:
        stage(spark, documents, root).write.parquet(f"{folder}/{name}")
        if before:
            remove_folder(spark, before)
        before = f"{folder}/{name}"
        documents = spark.read.parquet(before)
    return STAGES[-1][1](spark, documents, root)

"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, as a stored table,
and returns documents again; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.exact_copies import find_exact_copies
from vitalspark.llm.near_copies import find_near_copies
from vitalspark.llm.packing import pack_documents
from vitalspark.llm.personal_data import mask_personal_data
from vitalspark.llm.toxicity import learn_toxicity, score_toxicity
from vitalspark.llm.vocabularies import vocabulary_path
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import read_table


def keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``, with all their columns."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of a half or more."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    score = max(docs.columns, key=len) + "_score"  # no column of docs has this name
    scored = score_toxicity(docs, learn_toxicity(docs, labels), keep=docs.columns, name=score)
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest document of each group of equal texts."""
    return keep(docs, find_exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep(docs, find_near_copies(docs).where("doc_id = component_id"))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts and count their characters anew."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the
    shared work folder before the next stage reads it."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

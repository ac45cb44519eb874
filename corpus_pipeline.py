"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.line_dedup import drop_repeated_lines
from playpulse.llm.ngram_join import similar_documents
from playpulse.llm.personal_data import mask_personal_data
from playpulse.llm.quality import score_quality
from playpulse.llm.queries import pack_documents, table
from playpulse.llm.storage import stored


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    rejected = score_quality(docs, table(spark, sf_dir, "labels")).where("score < 0.5")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with no text left go."""
    cleaned = drop_repeated_lines(docs)
    return sized(cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    rejected = similar_documents(docs).where("not kept")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return sized(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("n-gram join", keep_one_of_similar),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before has stored."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

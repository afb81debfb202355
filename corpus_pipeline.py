"""From raw documents to packed training sequences: toxic documents, near copies and repeated passages go first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.near_copies import remove_copies
from contrail.llm.packing import pack_documents
from contrail.llm.repeated_passages import remove_repeats
from contrail.llm.storage import stored
from contrail.llm.toxicity import remove_toxic
from contrail.llm.word_ids import vocabulary_path
from contrail.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, does not reject."""
    return remove_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return remove_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in another."""
    return remove_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining texts' pieces with their places in sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_copies),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

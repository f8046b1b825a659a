"""Turn raw documents into training tokens: each stage works on all that the one before it kept.

Stages take (spark, docs, tables_dir) and return a DataFrame, which is written
as Parquet and read again for the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm import language_id, piece_lattice, simhash_dedup, source_mixing, suffix_dedup
from harmonia.sources.catalogue import table_path
from harmonia.storage import scratch_dir


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    return language_id.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that repeat in the corpus."""
    return suffix_dedup.remove_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target weights."""
    return source_mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document; a document that the mix repeats has a row each time."""
    found = piece_lattice.encode(docs, piece_lattice.Vocabulary.load(piece_lattice.default_model()))
    return found.select(F.col("id").alias("doc_id"), "ids")


STAGES = [
    ("language identification", identified),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("piece ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents table to piece ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

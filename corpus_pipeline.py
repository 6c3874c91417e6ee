"""Preparing a training corpus: filter, remove duplicates, mix and pack.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which ``run``
writes as Parquet and reads back as the next stage's documents.  All stages but
the last return the columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.near_duplicates import near_duplicate_classes
from panelwright.llm.quality_rules import BASE_FAILED, apply_quality_rules
from panelwright.llm.repeated_passages import remove_repeated_passages
from panelwright.llm.sequence_packing import pack_documents
from panelwright.llm.source_mixing import mixed_documents
from panelwright.llm.storage import numbered_as_written, stored
from panelwright.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that neither the base rules nor the learned rules reject."""
    judged = apply_quality_rules(docs, read_table(spark, tables, "labels"), COLUMNS)
    return judged.filter(f"not ({BASE_FAILED}) and rejected_by is null").select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near-duplicates."""
    classed = near_duplicate_classes(docs, COLUMNS)
    first = classed.filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return first.dropDuplicates(["doc_id", "class_key"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    others = [c for c in COLUMNS if c != "text"]
    cut = remove_repeated_passages(docs, others).filter("n_removed = 0 or n_removed < n_words")
    chars = F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(F.col("n_chars"))
    return (cut.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
            .withColumnRenamed("kept_text", "text").select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    return mixed_documents(docs.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of a document goes in the training sequences, which follow the stored order of the mix."""
    return pack_documents(numbered_as_written(docs, "turn"), order="turn")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs

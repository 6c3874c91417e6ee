"""Jobs over the corpus tables of a folder, each ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.language_model import score_documents
from panelwright.llm.labelled import labelled_measures
from panelwright.llm.near_duplicates import near_duplicate_classes
from panelwright.llm.nearest_neighbours import nearest_neighbours
from panelwright.llm.quality_classifier import fit_additive_model, score_quality
from panelwright.llm.quality_rules import BASE_FAILED, apply_quality_rules
from panelwright.llm.repeated_passages import remove_repeated_passages
from panelwright.llm.sequence_packing import pack_documents
from panelwright.llm.source_mixing import in_training_order, plan_mix
from panelwright.llm.storage import numbered_as_written, stored
from panelwright.llm.text_statistics import RATIOS
from panelwright.llm.token_counts import count_tokens
from panelwright.llm.token_files import write_token_files
from panelwright.llm.web_archive import page_records, register_warc
from panelwright.llm.words import word_count
from panelwright.session import work_folder
from panelwright.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
ID_TOKENIZER = "byte_bpe_50k.json"
#: Follows each document in the token files.
END_ID = 2
LIKELY_GOOD = 0.3


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Form statistics of every document and whether base and learned rules keep it."""
    judged = apply_quality_rules(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    judged = judged.withColumn("base_failed", F.expr(BASE_FAILED))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files and list the archived records as read back."""
    register_warc(spark)
    folder = work_folder(spark, "web_archive")
    page_records(read_table(spark, tables, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    number = lambda c: F.regexp_extract(c, r"(\d+|-\d+)$", 1).try_cast("long")
    whole = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = labelled_measures(docs, read_table(spark, tables, "labels"), "quality", where=~held_out)
    model = fit_additive_model(rows, rows["label"].to_numpy(), list(RATIOS))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizers`` is the vocabularies' folder, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        counted = count_tokens(read_table(spark, tables, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as packed files, and list the documents as read back."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], ID_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    folder = work_folder(spark, "token_files")
    write_token_files(read_table(spark, tables, "documents"), definition, END_ID, folder)
    docs = spark.read.format("token_ids").load(folder)
    return docs.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's class of near-duplicates, named by its smallest doc_id."""
    return near_duplicate_classes(read_table(spark, tables, "documents")).select("doc_id", "class_id")


def document_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    cut = remove_repeated_passages(read_table(spark, tables, "documents"))
    spaced = F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def document_domain_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How much more like the good documents than like the average each document reads."""
    return score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 2,048 words filled with all documents, near-duplicates in different ones."""
    docs = read_table(spark, tables, "documents").withColumn("size", word_count(F.col("text")))
    classed = stored(near_duplicate_classes(docs, ["doc_id", "source", "size"]), "classed_documents")
    return pack_documents(classed, cluster="class_key", size="size")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document in the weighted mix, its first position in training and its places in the mix's order.

    The mix is written in training order; ``places`` counts its rows from 0.
    """
    plan = numbered_as_written(stored(plan_mix(read_table(spark, tables, "documents")), "mix_plan"), "row")
    mix = numbered_as_written(stored(in_training_order(plan, ["doc_id", "row"]), "source_mix"), "place")
    used = mix.groupBy("row").agg(F.sum("words").alias("words"), F.min("position").alias("position"),
                                  F.array_sort(F.collect_list("place")).alias("places"))
    return plan.join(used, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0).cast("long")).alias("taken"), "position",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)

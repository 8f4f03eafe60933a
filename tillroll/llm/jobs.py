"""Jobs over the corpus tables, each from a folder of Parquet files.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Results carry
ids, counts and digests; the operators beside this module give the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    compression,
    decontamination,
    language,
    lines,
    main_text,
    near_duplicates,
    packing,
    ranking,
    repeats,
    toxicity,
    warc,
)
from tillroll.sources.lake import fresh_folder
from tillroll.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOXIC_SCORE = 0.3


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and what they measured."""
    return compression.quality_rules(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "odd_chunks",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out("doc_id", 5, 0))
    model = language.train_language_model(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the labels
    of a quarter of them."""
    docs = _documents(spark, tables_dir).withColumn("held_out", language.held_out("doc_id", 4, 2))
    labels = read_table(spark, tables_dir, "labels").where(~language.held_out("doc_id", 4, 2))
    model = toxicity.train_toxicity_model(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return repeats.remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    return packing.pack(_documents(spark, tables_dir), tokenizer_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in each document, and how many words they hit."""
    found = decontamination.find_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("leak_items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and list the records that the archives hold."""
    path = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer meet in each document."""
    docs = _documents(spark, tables_dir)
    return alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that later documents have too."""
    return lines.drop_repeated_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))

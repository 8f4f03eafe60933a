"""From raw documents to packed training sequences, in five stages.

Each stage gets the table that the one before it wrote, and all but the last
return the columns of ``documents``, also those named like a measure of the
stages. An empty table gives an empty result:

1. quality: documents that the quality rules reject go;
2. near duplicates: of each group of similar documents the first stays;
3. repeated passages: what an earlier document says too is cut out;
4. decontamination: benchmark passages are cut out, and documents that are
   mostly benchmark text go;
5. packing: the rest is tokenized and laid into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import set_apart, stage
from tillroll.llm.compression import quality_rules
from tillroll.llm.decontamination import remove_leaks
from tillroll.llm.jobs import tokenizer_path
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import pack
from tillroll.llm.repeats import cut_repeats
from tillroll.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` for the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules; null and empty texts don't."""
    packed, columns = set_apart(docs)
    return quality_rules(packed).where("kept").select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group, that with the smallest id. Rows without an id
    or without words have no group and stay."""
    groups = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of an earlier one; emptied ones go."""
    return _counted(cut_repeats(docs))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without benchmark passages; those that are mostly one go."""
    return _counted(remove_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs

"""Turns a raw corpus into packed training sequences.

Each stage gets the table that the one before it wrote, and returns the next.
All but the last keep the columns of ``documents``: ``doc_id, text, lang,
source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.decontamination import find_contamination
from wirelens.llm.near_duplicates import link_near_duplicates
from wirelens.llm.packing import pack_documents
from wirelens.llm.quality_rules import drop_rejected
from wirelens.llm.repeated_spans import remove_repeats
from wirelens.llm.tables import documents, staged
from wirelens.operators.joins import join_lookup
from wirelens.sources.tables import read_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own as ``_row``, in the order of their ids.

    That is the id itself, unless ids are missing or stand for several rows; the
    documents are then written with new numbers.
    """
    docs = docs.select(*COLUMNS)
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("bigint"))
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return staged(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts with their number as ``doc_id``."""
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def _without(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose number is not among the ``doc_id`` of ``found``."""
    dropped = staged(found.select(F.col("doc_id").alias("_row")), "dropped_documents")
    return join_lookup(numbered, dropped, "_row", "left_anti").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return drop_rejected(docs.select(*COLUMNS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each family of near duplicates."""
    numbered = _numbered(docs)
    return _without(numbered, link_near_duplicates(_by_row(numbered)).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that an earlier text already holds."""
    numbered = _numbered(docs).withColumnsRenamed({"doc_id": "given_id", "_row": "doc_id"})
    kept = remove_repeats(numbered, carry=("given_id", "lang", "source"), whole_characters=True)
    text = F.col("kept").cast("string")
    return kept.select(F.col("carried.given_id").alias("doc_id"), text.alias("text"), "carried.lang", "carried.source", F.length(text).cast("bigint").alias("n_chars"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the evaluation benchmark."""
    numbered = _numbered(docs)
    found = find_contamination(_by_row(numbered), read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return _without(numbered, found.where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus; each stage's table is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs

"""Prepare a document corpus for training: filter, deduplicate and pack.

``run(spark, data_dir)`` takes the table ``documents`` through all stages.  Each
stage gets what the one before it kept, written as Parquet and read again, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.line_dedup import drop_repeated_lines
from switchyard.llm.near_duplicates import keep_one_of_each
from switchyard.llm.packing import pack_documents
from switchyard.llm.quality_rules import good_documents
from switchyard.llm.tables import WORD_TOKENIZER, read, saved, tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs, read(spark, data_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many share; the first document keeps them."""
    left = drop_repeated_lines(docs, keep_first=True)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each token piece of the documents lies in the training sequences."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

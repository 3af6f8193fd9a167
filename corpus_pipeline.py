"""From raw documents to packed training sequences, in five stages.

Each stage takes all rows that the one before it kept, and all but the last
return the columns of ``documents``.  Between stages the rows are written as
Parquet and read again, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsweep.llm.exact_duplicates import drop_exact_duplicates
from rowsweep.llm.mixing import sample_mixture
from rowsweep.llm.near_duplicates import drop_near_duplicates
from rowsweep.llm.packing import pack_texts
from rowsweep.llm.quality_classifier import keep_good
from rowsweep.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents of poor quality, as the labelled ones teach it."""
    return keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents that differ in white space at most."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their shares."""
    return sample_mixture(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", different_documents),
    ("near duplicates", dissimilar_documents),
    ("mixture", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs

"""Shards by weighted rendezvous hashing of stable record keys.

Every shard draws a score from the record's key and its own number, and the
best score wins.  The draw of a shard does not depend on the others, so a new
shard takes rows only into itself, and a removed one hands out only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Parts that each shard is numbered in; a shard of 4 billion rows has a million in each.
NUMBERING_PARTS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to ``len(weights) - 1``) of a key.

    A shard gets rows in proportion to its weight.  All null keys share one
    shard, and equal scores go to the lower shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        # A uniform draw u from 2^52 values inside (0, 1); -ln(u) / weight is exponential with rate weight.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.ln(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(score(i, w) for i, w in enumerate(weights))))["shard"]


def with_slots(rows: DataFrame, key_col: str, shard_col: str, slot_col: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in ``NUMBERING_PARTS`` parts by the key's hash, each
    after the counts of the parts before it, so no task sorts a whole shard.
    Rows with equal keys get different slots in any order.
    """
    part = F.pmod(F.xxhash64(F.col(key_col), F.lit("part")), F.lit(NUMBERING_PARTS)).cast("int")
    rows = rows.withColumn("__part", part)
    before = Window.partitionBy(shard_col).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(shard_col, "__part").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select(shard_col, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy(shard_col, "__part").orderBy(key_col))
    return (
        rows.withColumn("__place", within)
        .join(starts, [shard_col, "__part"])
        .withColumn(slot_col, F.col("__start") + F.col("__place") - 1)
        .drop("__part", "__place", "__start")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and the shard it has once there is one more.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text counts
    as none.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "doc_id", "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

"""Free-form key lists: account or article numbers in a text file.

Keys are maximal runs of non-white-space characters, however they are
spread over lines; there is no comment syntax and case and leading zeros
are kept, so ``0100234`` stays distinct from ``100234``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct keys of a white-space separated text file (or folder of them)."""
    words = spark.read.text(path).select(F.explode(F.split(F.col("value"), r"\s+")).alias("key"))
    return words.where(F.col("key") != "").distinct()


def write_key_list(keys: DataFrame, path: str) -> None:
    """Write a ``key`` frame as a key list, one key per line."""
    keys.select(F.col("key").cast("string")).where(F.col("key").isNotNull()).write.mode("errorifexists").text(path)

"""Choosing what to purge: account numbers, article numbers, masks, "all".

A seed frame has ``(key, id)``: the business key and the row id it resolves
to.  Resolving by key keeps unknown keys (with a null id) because
number-keyed tables may still hold rows for them, and flags keys held by
several rows so the purge can refuse them instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.functions.keys import PROTECTED_ACCOUNT, like_mask_pattern


def keys_frame(spark: SparkSession, keys: list[str]) -> DataFrame:
    """A one-column ``key`` frame from a short list given by a caller."""
    schema = T.StructType([T.StructField("key", T.StringType(), True)])
    return spark.createDataFrame([(k,) for k in keys], schema)


def select_by_key(df: DataFrame, key_col: str, id_col: str, keys: DataFrame) -> DataFrame:
    """Resolve business keys to ids: ``(key, id, ambiguous)``, one row per key.

    Matching is exact.  An unknown key keeps a null id; a key held by two
    or more rows gets a null id and ``ambiguous`` true.
    """
    wanted = keys.select("key").where(F.col("key").isNotNull()).distinct()
    hits = (
        df.join(wanted, F.col(key_col) == wanted["key"], "left_semi")
        .groupBy(F.col(key_col).alias("key"))
        .agg(F.count(F.lit(1)).alias("holders"), F.min(id_col).alias("only_id"))
    )
    return wanted.join(hits, "key", "left").select(
        "key",
        F.when(F.col("holders") == 1, F.col("only_id")).alias("id"),
        F.coalesce(F.col("holders") >= 2, F.lit(False)).alias("ambiguous"),
    )


def select_all_except(df: DataFrame, key_col: str, id_col: str, protected=(PROTECTED_ACCOUNT,)) -> DataFrame:
    """Every row whose key is not null and not protected, each by its id."""
    return df.where(F.col(key_col).isNotNull() & ~F.col(key_col).isin(*protected)).select(
        F.col(key_col).alias("key"), F.col(id_col).alias("id")
    )


def select_child_accounts(accounts: DataFrame) -> DataFrame:
    """Every account with a parent pointer, by name descending (nulls last)."""
    return (
        accounts.where(F.col("fk_parent_account_id").isNotNull())
        .select(F.col("name").alias("key"), F.col("id"))
        .orderBy(F.col("key").desc_nulls_last(), F.col("id").asc())
    )


def select_by_mask(df: DataFrame, key_col: str, id_col: str, mask: str) -> DataFrame:
    """Rows whose key contains ``mask``, with ``_`` and ``%`` as wildcards."""
    pattern = like_mask_pattern(mask)
    return df.where(F.col(key_col).like(pattern)).select(
        F.col(key_col).alias("key"), F.col(id_col).alias("id")
    )


def select_all(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Every row that has a key; a null key never resolves."""
    return df.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("key"), F.col(id_col).alias("id"))


def numbers_ending_with(df: DataFrame, key_col: str, suffix: str) -> DataFrame:
    """Distinct non-null keys ending in ``suffix``, as a ``key`` frame."""
    return df.where(F.col(key_col).endswith(suffix)).select(F.col(key_col).alias("key")).distinct()


def with_extra_keys(keys: DataFrame, extra: list[str]) -> DataFrame:
    """Add a few literal keys to a key frame, without repeating any."""
    if not extra:
        return keys
    return keys.unionByName(keys_frame(keys.sparkSession, list(extra))).distinct()

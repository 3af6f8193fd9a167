"""Exact duplicates: 128-bit content hashes, checked by comparing the texts.

Rows are grouped by the hash of their normalised text, which moves 16 bytes
for each row instead of a text.  Texts move only for groups of two and more,
where the smallest and the largest text must be the same one; both are
combined on the map side, so each task sends one row of a group at most.  If
they differ, the hash has collided and the texts themselves split the group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.session import stored

WHITE_SPACE = " \t\n\u000b\f\r"


def without_white_space(text: Column) -> Column:
    """A text without ASCII white space; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _hash128(normalised: Column) -> Column:
    return F.unhex(F.md5(normalised))


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    longest_first: bool = True,
    content_hash: Callable[[Column], Column] = _hash128,
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows are equal when their normalised texts are.  The row with the smallest
    id stays; with ``longest_first``, only the rows with the most characters
    before normalising compete.  Null texts count as empty.  Rows that repeat
    the id of the one that stays are not kept apart from it: all of them are
    marked as kept.  An id must not be null.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = normalise(F.col("text"))
    marked = stored(
        plain.withColumn("normal", text).select(
            "id",
            content_hash(F.col("normal")).alias("hash"),
            F.sha2("normal", 256).alias("text_sha256"),
            (-F.coalesce(F.length("text"), F.lit(0)) if longest_first else F.lit(0)).alias("rank"),
        ),
        "duplicates",
    )
    # Stored, so that joins with a hash that very many rows share can be split.
    repeated = stored(marked.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "duplicates")
    members = stored(marked.join(repeated, "hash", "left_semi").select("id").distinct(), "duplicates")
    texts = plain.join(members, "id", "left_semi").select("id", text.alias("normal"))
    texts = texts.withColumn("hash", content_hash(F.col("normal")))
    spans = texts.groupBy("hash").agg(F.min("normal").alias("low"), F.max("normal").alias("high"))
    collided = stored(spans.where("low != high").select("hash"), "duplicates")
    # Only rows of collided hashes carry their text into the grouping key; without any, no text is read again.
    if collided.isEmpty():
        keyed = marked.withColumn("exact", F.lit(None).cast("string"))
    else:
        told_apart = texts.join(collided, "hash", "left_semi").select("id", "hash", F.col("normal").alias("exact")).distinct()
        keyed = marked.join(told_apart, ["id", "hash"], "left")
    key = ["hash", "exact"]
    groups = keyed.groupBy(*key).agg(
        F.min(F.struct("rank", "id"))["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stored(groups.where("group_size > 1"), "duplicates")
    same = (keyed["hash"] == groups["hash"]) & keyed["exact"].eqNullSafe(groups["exact"])
    keep = F.coalesce("keep_id", "id")
    return keyed.join(groups, same, "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("id") == keep).alias("kept"), "text_sha256",
    )


def id_and_text(id_col: str, text_col: str) -> Column:
    """What tells rows apart where an id may be null or repeat with another text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    A null id counts as the smallest.  An id that repeats with different texts
    loses only the rows whose text is elsewhere, and of rows that repeat both,
    one stays.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, id_and_text(id_col, text_col))
    groups = exact_duplicate_groups(rows, row, text_col).select(row, "kept")
    groups = stored(groups, "duplicates")
    left = rows.join(groups.where(~F.col("kept")).select(row), row, "left_anti")
    repeated = groups.where("kept").groupBy(row).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(row)
    repeated = stored(repeated, "duplicates")
    if not repeated.isEmpty():
        once = left.join(repeated, row, "left_semi").dropDuplicates([row])
        left = left.join(repeated, row, "left_anti").unionByName(once)
    return left.select(*docs.columns)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate group of every document, equal when only white space differs; the longest text stays."""
    return exact_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles, so similar texts differ in few bits.  To find fingerprints
within three bits without comparing all of them, each is cut into three
segments.  Three errors fall on the segments in one of two ways:

* one segment is equal and another differs in one bit at most, or
* each segment differs in one bit, so one half of the last segment is equal.

Equal segments enter a key as they are, and a segment with one error enters by
its Golay codeword index (see ``golay``): one side of the join offers its own
index, the other side the few indices near it.  Keys hold 33 bits or more,
pairs with a common key are checked by their real distance inside the join,
and only distinct fingerprints take part, however many copies share one.

Dense groups are first joined through one member for each pair of equal
segments.  The search then lists only pairs of groups that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.llm.exact_duplicates import free_name, id_and_text
from rowsweep.llm.golay import nearby, nearest
from rowsweep.operators.components import min_label_components
from rowsweep.session import shuffled, stored

#: Lowest bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_BITS = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    A-Z is lower-cased, words are runs between ASCII white space, and a text
    shorter than a shingle is one shingle.  Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, name: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of its text column as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text_col)))


def _join_keys(fingerprints: np.ndarray, offered: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: the keys that one side of the join has for each fingerprint."""
    bits = fingerprints.view(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    own = (np.arange(len(bits)), [nearest(p) for p in parts])
    near = [nearby(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    rows, keys = [], []

    def add(kind: int, row: np.ndarray, *fields: tuple[np.ndarray, int]) -> None:
        key = np.full(len(row), kind, np.int64)
        for value, width in fields:
            key = key << width | value
        rows.append(row)
        keys.append(key)

    for equal in range(3):
        for close in range(3):
            if equal != close:
                row, index = near[close] if offered else (own[0], own[1][close])
                add(equal * 3 + close, row, (parts[equal][row], 22), (index, 12))
    # One error in each segment: one side is exact in the first, the other in the second.
    row, index = near[0] if offered else near[1]
    first, second = (index, own[1][1][row]) if offered else (own[1][0][row], index)
    for half in range(2):
        add(9 + half, row, (first, 12), (second, 12), (parts[2][row] >> 11 * half & 2047, 11))
    return np.concatenate(rows), np.concatenate(keys)


def _with_join_keys(distinct: DataFrame, offered: bool, name: str) -> DataFrame:
    """``(key, name, name_group)``: every join key of each ``(fingerprint, group)``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, groups = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            row, key = _join_keys(values, offered)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(values[row]), pa.array(groups[row])], ["key", name, f"{name}_group"]
            )

    return distinct.select("fingerprint", "group").mapInArrow(keys, f"key long, {name} long, {name}_group long")


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def hub_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: fingerprints with the smallest one that shares two of their segments, if it is close.

    At most three links for each fingerprint, which already join most of a
    dense group.
    """
    bits = F.col("fingerprint")
    masks = [~(((1 << width) - 1) << low) & (1 << 64) - 1 for low, width in SEGMENTS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.array(*(F.struct(F.lit(i).alias("left_out"), bits.bitwiseAND(F.lit(m).cast("long")).alias("rest")) for i, m in enumerate(signed)))
    keyed = distinct.select(F.col("fingerprint").alias("b"), F.explode(shared).alias("key"))
    hubs = stored(keyed.groupBy("key").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash")
    return keyed.join(shuffled(hubs), "key").where((F.col("a") < F.col("b")) & (_apart("a", "b") <= max_bits)).select("a", "b").distinct()


def close_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: pairs of groups that hold fingerprints at most ``max_bits`` (0 to 3) apart.

    ``distinct`` has each ``fingerprint`` once with the number of its ``group``.
    Pairs within a group are not listed, so a dense group yields no list of all
    its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    left, right = _with_join_keys(distinct, False, "a"), _with_join_keys(distinct, True, "b")
    # Both sides offer all fingerprints, so one order of the groups finds every pair.
    close = (left["key"] == right["key"]) & (F.col("a_group") < F.col("b_group")) & (_apart("a", "b") <= max_bits)
    return left.join(shuffled(right), close).select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct()


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``, a < b: all pairs of distinct fingerprints at most ``max_bits`` (0 to 3) apart."""
    return close_groups(distinct.withColumn("group", F.col("fingerprint")), max_bits)


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fingerprint, label)``: fingerprints that a chain of close ones links have the same label."""

    def merged(rows: DataFrame, links: DataFrame) -> DataFrame:
        found = min_label_components(links)
        return rows.join(shuffled(found), rows["group"] == found["v"], "left").select("fingerprint", F.coalesce("label", "group").alias("group"))

    alone = distinct.select("fingerprint", F.col("fingerprint").alias("group"))
    dense = stored(merged(alone, hub_links(distinct, max_bits)), "simhash")
    return merged(dense, close_groups(dense, max_bits)).withColumnRenamed("group", "label")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id_col, fingerprint long, component_id)`` for every row of ``docs``.

    Texts belong together when a chain of fingerprints links them, each at most
    ``max_bits`` from the next; ``component_id`` is the smallest id of the
    group.  A null text has no words, like an empty one.  A null id stays null
    and names no group, repeated rows are returned as often as they come, and
    an empty table gives no rows.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(with_fingerprint(plain, "text", "fingerprint", shingle_words).select("id", "fingerprint"), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    grouped = stored(distinct.join(shuffled(linked_fingerprints(distinct, max_bits)), "fingerprint"), "simhash")
    smallest = stored(grouped.groupBy("label").agg(F.min("first_id").alias("component_id")), "simhash")
    groups = grouped.join(shuffled(smallest), "label").select("fingerprint", "component_id")
    return marked.join(shuffled(groups), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with only the row of the smallest id of each near-duplicate group.

    A null id counts as the smallest.  An id that repeats with different texts
    stands for each of them apart; rows that repeat both stay or go together.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, id_and_text(id_col, text_col))
    groups = near_duplicate_groups(rows, row, text_col, shingle_words, max_bits)
    gone = groups.where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(stored(gone, "simhash"), row, "left_anti").select(*docs.columns)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hex."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

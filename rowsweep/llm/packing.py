"""Documents packed into sequences of a fixed number of tokens.

Documents become token ids with an end id, and only those longer than a
sequence are cut.  Pieces are then placed longest first.  Where several open
sequences have room, a piece goes where the sum of squared counts of open
sequences for each gap becomes smallest, which keeps gaps of all sizes at hand;
a new sequence is opened only when none has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.llm.token_ids import default_vocabulary, document_ids, in_parts
from rowsweep.session import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces placed by one task, on average.  Each such group ends with one sequence that may not be full.
GROUP_PIECES = 20_000


def cut_documents(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, piece, start, length, ids)``: each document's tokens and end id in pieces.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text has the end
    id only, so every row has a piece.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in in_parts(batches):
            ids, bounds = document_ids(texts, vocabulary, END_ID)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            columns = [keys.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "piece", "start", "length", "ids"])

    fields = [source.schema[0], *T.StructType.fromDDL("piece int, start long, length long, ids binary")]
    return source.mapInArrow(cut, T.StructType(fields))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no length may exceed ``capacity``."""
    count = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        left = np.flatnonzero(count[size:])
        if len(left):
            # Change of the sum of squares if the gap shrinks from left + size to left; full sequences don't count.
            change = 2 * (count[left] - count[left + size]) + 2
            change[left == 0] = 1 - 2 * count[size]
            rest = int(left[change.argmin()])
            bin_ = waiting[rest + size].pop()
            count[rest + size] -= 1
        else:
            rest, bin_ = capacity - size, opened
            opened += 1
        sequence[i], offset[i] = bin_, capacity - rest - size
        if rest:
            waiting[rest].append(bin_)
            count[rest] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Each row needs a ``length`` of 1 to ``capacity``; other columns are kept.
    Rows are dealt by hash into groups of about ``GROUP_PIECES`` that are packed
    side by side, so no task grows with the input.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = T.StructType([*pieces.schema, *T.StructType.fromDDL("sequence_id long, offset long")])

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        rows = rows.drop_columns("__group").append_column("sequence_id", pa.array(key[0].as_py() * (1 << 32) + sequence))
        return rows.append_column("offset", pa.array(offset))

    spread = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    return pieces.withColumn("__group", spread).groupBy("__group").applyInArrow(fill, schema)


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in a sequence."""
    return pack(stored(cut_documents(docs, vocabulary or default_vocabulary()), "packing"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence and offset of every document's pieces, with a checksum of the ids packed there."""
    packed = pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

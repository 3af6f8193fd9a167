"""Token ids of a corpus in compressed files, in the order of the documents' ids.

A file holds rows of blocks.  Each has its place (``part``, ``block``), the ids
and token counts of its documents, and their tokens as one byte string of the
``range_coder`` format, which is decoded and checked by itself.  Spark writes
the files, so they can lie in any store, and a lost task writes its part again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.llm.range_coder import decode, encode
from rowsweep.llm.token_ids import default_vocabulary, document_ids, in_parts
from rowsweep.session import fresh_dir, stored

END_ID = 1
#: Tokens from which a block is closed; it ends with the part of the input that reaches them.
BLOCK_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every row's text, each followed by ``END_ID``, to the new folder ``path``.

    Rows are in ascending order of their id over all parts, null ids first.  A
    null text has the end id only.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys, tokens, sizes = [], [], []

        def block() -> pa.RecordBatch:
            own, ids = pa.concat_arrays(keys), np.concatenate(tokens)
            row = {
                "part": pa.array([part], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                "sizes": pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                "payload": pa.array([encode(ids)], pa.binary()),
            }
            return pa.RecordBatch.from_arrays(list(row.values()), list(row))

        for own, texts in in_parts(batches):
            ids, bounds = document_ids(texts, vocabulary, END_ID)
            keys.append(own)
            tokens.append(ids)
            sizes.append(np.diff(bounds))
            if sum(map(len, tokens)) >= BLOCK_TOKENS:
                yield block()
                number += 1
                keys, tokens, sizes = [], [], []
        if keys:
            yield block()

    schema = T.StructType.fromDDL("part int, block int, n_tokens long").add("ids", T.ArrayType(source.schema["id"].dataType))
    schema = schema.add("sizes", T.ArrayType(T.LongType())).add("payload", T.BinaryType())
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(code, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, n_tokens, ids)`` of every document in the files.

    ``start`` counts the tokens of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers.  A damaged block fails the read.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start"))
    starts = starts.join(part_starts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))
    starts = stored(starts, "tokens")  # now its size is known, and a small one needs no shuffle of the documents

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, block, ids, sizes, payload = (batch.column(c)[i] for c in range(5))
                tokens = decode(payload.as_py())
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                if ends[-1] != len(tokens):
                    raise ValueError("a block's tokens do not match its documents")
                n = len(ends) - 1
                data = pa.py_buffer(tokens.astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, part.as_py(), np.int32)),
                        pa.array(np.full(n, block.as_py(), np.int32)),
                        ids.values,
                        pa.array(ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 4).astype(np.int32)), data]),
                    ],
                    ["part", "block", id_col, "place", "n_tokens", "ids"],
                )

    schema = T.StructType.fromDDL("part int, block int").add(id_col, blocks.schema["ids"].dataType.elementType)
    schema = T.StructType([*schema, *T.StructType.fromDDL("place long, n_tokens long, ids binary")])
    documents = blocks.select("part", "block", "ids", "sizes", "payload").mapInArrow(read, schema)
    return documents.join(starts, ["part", "block"]).select(
        id_col, (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def store_document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files in the work folder, and return what the files hold of each."""
    path = fresh_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, vocabulary or default_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

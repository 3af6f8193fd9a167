"""SentencePiece ids of whole columns of texts, merged in rounds, and the texts that ids stand for.

A text is cut before each run of spaces, since no piece of the vocabulary holds
a space after another character, and each distinct part is encoded once.  All
parts of a batch lie in one flat array of symbols.  In each round every part
merges the leftmost of its best-ranked pairs, all parts at the same time, and
parts without a pair leave the array, until none is left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from rowsweep.llm.token_ids import in_parts

SPACE = "▁"
#: A part with more symbols, such as a very long run of spaces, is merged by itself with a heap, as it needs a round for each merge.
LONG_PART = 500
#: Rank of two symbols that make no piece.
NO_PAIR = np.int64(1) << 40


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids as ``SentencePieceProcessor.encode`` gives them for a byte-pair model with bytes for unknown characters.

    Models that change characters before they encode them are refused.
    """

    def __init__(self, path: str) -> None:
        self.processor = processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        pieces = {processor.id_to_piece(i): i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))}
        letters = {p: i for p, i in pieces.items() if len(p) == 1}
        probe = " Ａ  ﬁ\t"
        if processor.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(f"{path} changes characters or has no pieces for bytes")
        if any(c not in letters for p in pieces for c in p) or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path} has characters that are no pieces, or pieces with a space inside")
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        # The symbol of each character; one without a piece is its code point below zero, and merges with nothing.
        self.symbol = -np.arange(0x110000, dtype=np.int64) - 1
        self.symbol[[ord(c) for c in letters]] = list(letters.values())
        self.width = len(ids)
        pairs = {
            pieces[p[:k]] * self.width + pieces[p[k:]]: (-processor.get_score(i), i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        scores, self.merged = np.array([pairs[k] for k in self.pairs.tolist()]).reshape(-1, 2).T
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self.merged = self.merged.astype(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; ``NO_PAIR`` where the two make no piece."""
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def _merge_rounds(self, symbols: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Merge within each part until no pair remains; returns which symbols are left, changed in place."""
        left = np.ones(len(symbols), bool)
        at = np.arange(len(symbols))  # where the symbols that may still merge are
        while len(at) > 1:
            rank, merged = self._look_up(symbols[at[:-1]], symbols[at[1:]])
            rank[part[at[:-1]] != part[at[1:]]] = NO_PAIR
            rank = np.append(rank, NO_PAIR)
            starts = np.flatnonzero(np.diff(part[at], prepend=-1))
            sizes = np.diff(starts, append=len(at))
            best = np.minimum.reduceat(rank, starts)
            lowest = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < NO_PAIR))
            first = lowest[np.flatnonzero(np.diff(part[at[lowest]], prepend=-1))]
            symbols[at[first]] = merged[first]
            left[at[first + 1]] = False
            going = np.repeat(best < NO_PAIR, sizes)
            going[first + 1] = False
            at = at[going]
        return left

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one long part, best pair first by a heap."""
        ids, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, merged = self._look_up(symbols[:-1], symbols[1:])
        waiting = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist())) if r < NO_PAIR]
        heapq.heapify(waiting)
        while waiting:
            _, i, one, two, whole = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != one or j >= n or ids[j] != two:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = whole, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    (r,), (m,) = self._look_up(np.array([ids[a]]), np.array([ids[b]]))
                    if r < NO_PAIR:
                        heapq.heappush(waiting, (int(r), a, ids[a], ids[b], int(m)))
        left = np.array([i is not None for i in ids])
        symbols[left] = [i for i in ids if i is not None]
        return left

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """List of the ids of each part of a text."""
        sizes = pc.utf8_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        letters = np.frombuffer("".join(parts.to_pylist()).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols, part = self.symbol[letters], np.repeat(np.arange(len(parts)), sizes)
        left = np.ones(len(symbols), bool)
        short = np.repeat(sizes <= LONG_PART, sizes)
        some = symbols[short]
        left[short] = self._merge_rounds(some, part[short])
        symbols[short] = some
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(sizes > LONG_PART):
            own = slice(ends[i] - sizes[i], ends[i])
            left[own] = self._merge_long(symbols[own])
        symbols, part = symbols[left], part[left]
        unknown = np.flatnonzero(symbols < 0)
        spelt = [chr(-s - 1).encode() for s in symbols[unknown].tolist()]
        room = np.ones(len(symbols), np.int64)
        room[unknown] = [len(s) for s in spelt]
        ids = np.repeat(symbols, room)
        ids[ids < 0] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        counts = np.bincount(part, room, len(parts)).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids.astype(np.uint32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i has ``ids[bounds[i]:bounds[i + 1]]``, begin and end ids included; a null text is empty."""
        # A written SPACE means the same as a space.  All but empty texts start with one more.
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        spaces = data == 32
        cut = spaces & ~np.concatenate([[False], spaces])[:-1]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, texts.buffers()[2]]).dictionary_encode()
        lists = self._part_ids(parts.dictionary).take(parts.indices)
        inner = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])[np.searchsorted(starts, bounds)]
        bounds = inner + 2 * np.arange(len(inner))
        ids = np.empty(bounds[-1], np.uint32)
        inside = np.ones(len(ids), bool)
        for edge, mark in ((bounds[:-1], self.begin), (bounds[1:] - 1, self.end)):
            ids[edge], inside[edge] = mark, False
        ids[inside] = lists.flatten().to_numpy(zero_copy_only=False)
        return ids, bounds


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, kept by a worker from one task to the next."""
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, ids)`` of every row, with begin and end ids.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text is encoded
    as an empty one.  Rows are taken one by one, so repeated rows and null ids
    stay as they are, and other columns are left out.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in in_parts(batches):
            ids, bounds = piece_encoder(model).encode(texts)
            data = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(bounds)), data], [id_col, "n_tokens", "ids"])

    return source.mapInArrow(encode, T.StructType([source.schema[0], *T.StructType.fromDDL("n_tokens long, ids binary")]))


def decode_ids(encoded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for; null ids give a null text."""
    schema = T.StructType([*encoded.drop(text_col).schema, T.StructField(text_col, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_encoder(model).processor
        for batch in batches:
            texts = [None if ids is None else processor.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch[ids_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.drop(text_col).mapInArrow(decode, schema)


def round_trip_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's ids, and of the text that they decode to."""
    model = model or default_model()
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return decode_ids(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )

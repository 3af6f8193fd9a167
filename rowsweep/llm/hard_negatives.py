"""Hard negatives: rows of other labels that are nearly as similar to an anchor as its own kind.

Similarity is the inner product of whole-number vectors, so equal scores are
equal everywhere.  Anchors meet the rows in blocks.  Within a block every
dimension has its rows in order, and an anchor reads each list from the end that
the sign of its own component favours.  A row is scored in full once a list
shows it.  What the lists show at the present depth bounds the score of every
row not yet shown, so an anchor stops when that bound falls below the last place
of each of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.session import stored

#: Rows and anchors that one task compares, on average; a vector of 1,000 dimensions takes 8 KB there.
BLOCK_ROWS, BLOCK_ANCHORS = 10_000, 10_000
#: Scores that are held at once.
HELD_SCORES = 1 << 21
#: Depth at which the lists are first checked; it doubles from there.
FIRST_DEPTH = 64
#: Below any score; scores stay within 2**53, where doubles are whole numbers.
LOWEST = -float(1 << 60)


def usable(label: Column, vector: Column) -> Column:
    """True for rows with a label and a vector of finite numbers only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return label.isNotNull() & vector.isNotNull() & ~F.coalesce(odd, F.lit(False))


def _matrix(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """Whole-number vectors as rows of doubles; missing dimensions are zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


class Block:
    """Rows of one block, in ascending order of their ids, with the order of the rows in every dimension."""

    def __init__(self, values: np.ndarray) -> None:
        n, width = values.shape
        self.values = values
        order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=0)
        # How deep a row stands in the list that shows it first, read from the nearer end.
        place = np.empty((n, width), np.int64)
        np.put_along_axis(place, order, np.broadcast_to(np.arange(n)[:, None], (n, width)), axis=0)
        depth = np.minimum(place, n - 1 - place).min(axis=1) if width else np.zeros(n, np.int64)
        self.shown = np.argsort(depth, kind="stable")
        self.depth = depth[self.shown]

    def best(self, anchors: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, score)`` of the ``k`` best rows in each window of each anchor, best first; -1 where there are fewer.

        ``allowed(anchors, rows)`` tells which rows may be partners of which
        anchors.  Window j of anchor i takes scores from ``low[i, j]`` to
        ``high[i, j]``.  Equal scores go to the earlier row.
        """
        n, windows = len(self.values), low.shape[1]
        rows = np.full((len(anchors), windows, k), -1)
        scores = np.full((len(anchors), windows, k), LOWEST)
        going, done, depth = np.arange(len(anchors)), 0, FIRST_DEPTH
        while done < n and len(going):
            until = int(np.searchsorted(self.depth, depth, "left"))
            step = max(1, HELD_SCORES // len(going))
            for start in range(done, until, step):
                new = np.sort(self.shown[start : min(start + step, until)])
                got = anchors[going] @ self.values[new].T
                partner = allowed(going, new)
                for j in range(windows):
                    inside = partner & (got >= low[going, j, None]) & (got <= high[going, j, None])
                    # Only a score that reaches the last place can change a window.
                    who, which = np.nonzero(inside & (got >= scores[going, j, -1:]))
                    self._insert(rows, scores, going[who], j, new[which], got[who, which])
            done = until
            if done < n:
                # No row that is yet to be shown lies beyond the values at this depth, on the anchor's side of each list.
                bound = np.maximum(anchors[going] * self.sorted[n - 1 - depth], anchors[going] * self.sorted[depth]).sum(axis=1)
                least = np.where(low[going] > high[going], -LOWEST, np.maximum(scores[going, :, -1], low[going]))
                going = going[(bound[:, None] >= least).any(axis=1)]
            depth *= 2
        return rows, scores

    @staticmethod
    def _insert(rows: np.ndarray, scores: np.ndarray, who: np.ndarray, j: int, new: np.ndarray, got: np.ndarray) -> None:
        """Take new rows into window ``j`` of the anchors ``who``, and keep the best ones."""
        if not len(who):
            return
        changed, k = np.unique(who), rows.shape[2]
        owner = np.concatenate([np.repeat(changed, k), who])
        row = np.concatenate([rows[changed, j].ravel(), new])
        score = np.concatenate([scores[changed, j].ravel(), got])
        order = np.lexsort((row, -score, owner))
        owner, row, score = owner[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        top = starts[:, None] + np.arange(k)
        rows[changed, j], scores[changed, j] = row[top], score[top]


def _compare(rows: DataFrame, anchors: DataFrame, parts: tuple[int, int], width: int, scale: int, k: int, same_label: bool) -> DataFrame:
    """``(anchor, slot, row, vec_id, score)``: the ``k`` best rows of each block for each window of each anchor.

    ``anchors`` have ``low`` and ``high``, lists of the limits of their windows.
    """

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        own = own.combine_chunks().sort_by([("vec_id", "ascending"), ("row", "ascending")])
        column = lambda table, name: table[name].combine_chunks()
        number = lambda table, name: table[name].to_numpy()
        row, label, who, asked_label = number(own, "row"), number(own, "label"), number(asked, "row"), number(asked, "label")
        out = [[], [], [], []]
        if len(own) and len(asked):
            windows = len(asked["low"][0])
            low, high = (column(asked, c).flatten().to_numpy().reshape(-1, windows) for c in ("low", "high"))

            def allowed(some: np.ndarray, new: np.ndarray) -> np.ndarray:
                same = asked_label[some, None] == label[new]
                return same & (who[some, None] != row[new]) if same_label else ~same

            found, scores = Block(_matrix(column(own, "vector"), scale, width)).best(
                _matrix(column(asked, "vector"), scale, width), allowed, low, high, k
            )
            anchor, slot, place = np.nonzero(found >= 0)
            hit = found[anchor, slot, place]
            out = [who[anchor], slot, row[hit], scores[anchor, slot, place].astype(np.int64)]
            ids = column(own, "vec_id").take(pa.array(hit))
        else:
            ids = column(own, "vec_id").slice(0, 0)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        arrays = [pa.array(o, t) for o, t in zip(out, types)]
        return pa.table([*arrays, ids], ["anchor", "slot", "row", "score", "vec_id"])

    row_blocks, anchor_blocks = parts
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.withColumn("__r", F.pmod(F.xxhash64("row"), F.lit(row_blocks))).withColumn("__a", every(anchor_blocks))
    right = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns of its own, as both come from one table
    right = right.withColumn("__a", F.pmod(F.xxhash64("row"), F.lit(anchor_blocks))).withColumn("__r", every(row_blocks))
    schema = T.StructType([*T.StructType.fromDDL("anchor long, slot int, row long, score long"), rows.schema["vec_id"]])
    found = left.groupBy("__r", "__a").cogroup(right.groupBy("__r", "__a")).applyInArrow(search, schema)
    best = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percents: tuple[int, int] = (50, 95), scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``is_anchor``.

    An anchor's positives are its best other rows of the same label.  For each,
    its negatives are the best rows of other labels that score between
    ``percents`` of the positive's score.  Higher scores come first, then
    smaller ids; there may be fewer than asked for.  Components are multiplied by
    ``scale`` and rounded down.

    Rows that are not ``usable`` take no part.  Rows that share an id are rows
    of their own: each can be an anchor, and a partner of the others.  Shorter
    vectors count as zero in the dimensions they lack.
    """
    whole = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked"),
    )
    # Stored, so that a row keeps its number in both comparisons.
    whole = stored(whole.where(usable(F.col("label"), F.col("vector"))), "vectors")
    n, asked, width = whole.agg(F.count(F.lit(1)), F.count_if("asked"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    parts = (-(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_ANCHORS) or 1)
    rows, anchors = whole.drop("asked"), whole.where("asked").drop("asked")
    everything = [F.array(F.lit(limit)).alias(name) for name, limit in (("low", LOWEST), ("high", -LOWEST))]
    kin = stored(_compare(rows, anchors.select("*", *everything), parts, width, scale, positives, same_label=True), "positives")
    # Limits of each positive's window; an anchor with fewer positives has windows that take nothing.
    least, most = percents
    own = kin.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("kin"))
    limit = lambda i, edge, none: F.coalesce(edge(F.get("kin", F.lit(i))["score"]), F.lit(none))
    low = [limit(i, lambda s: F.ceil(s * least / F.lit(100)).cast("double"), -LOWEST) for i in range(positives)]
    high = [limit(i, lambda s: F.floor(s * most / F.lit(100)).cast("double"), LOWEST) for i in range(positives)]
    windows = own.select(F.col("anchor").alias("row"), F.array(*low).alias("low"), F.array(*high).alias("high"))
    others = _compare(rows, anchors.join(windows, "row"), parts, width, scale, negatives, same_label=False)
    positive = kin.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return others.join(positive, ["anchor", "slot"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

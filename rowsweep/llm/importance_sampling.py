"""Documents drawn so that their words resemble a target collection.

Runs of words are hashed into buckets.  A bucket that is more frequent in the
target than in the corpus gains, others lose, and a document weighs as much as
its runs gain together.  Adding a random draw to each weight and taking the
highest sums is sampling without replacement by these weights.

Pages repeat whole lines, so texts are cut at their newlines.  The corpus is
counted by its distinct lines, each read once and multiplied by its number of
occurrences; runs of words that cross a newline are counted apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.llm.token_ids import in_parts
from rowsweep.session import stored

#: What lies between words once A-Z are in lower case: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, each in one of ``buckets``; a bound for what is sent to the tasks."""

    longest: int = 1
    buckets: int = 10_000


def _word_runs(segments: pa.Array, text_of: np.ndarray, features: Features, crossing: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(segment, bucket)`` of each run of words, by the segment that it starts in.

    ``text_of`` numbers the text of each segment.  A run lies within one segment,
    or with ``crossing`` over several segments of one text.
    """
    if segments.offset:  # pyarrow 23 lower-cases the wrong part of a slice
        segments = segments.take(pa.array(np.arange(len(segments))))
    split = pc.split_pattern_regex(pc.ascii_lower(segments.cast(pa.large_string())), BETWEEN_WORDS)
    words = split.flatten()
    segment = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")
    segment, coded = segment[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    names = [word.encode() for word in coded.dictionary.to_pylist()]
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    checksum = np.array([zlib.crc32(name) for name in names], np.int64)[code]
    places, found = [], []
    for size in range(1, features.longest + 1):
        if size > 1:  # one more word after each run, computed once for equal runs
            pairs, which = np.unique(checksum[:-1] * max(len(names), 1) + code[size - 1 :], return_inverse=True)
            runs, added = np.divmod(pairs, max(len(names), 1))
            longer = [zlib.crc32(b" " + names[a], r) for r, a in zip(runs.tolist(), added.tolist())]
            checksum = np.array(longer, np.int64)[which]
        first, last = segment[: len(checksum)], segment[size - 1 :]
        chosen = (first != last) & (text_of[first] == text_of[last]) if crossing else first == last
        places.append(first[chosen])
        found.append(checksum[chosen] % features.buckets)
    return np.concatenate(places), np.concatenate(found)


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and the number of the text that each is in; a null text has none."""
    split = pc.split_pattern(texts, "\n")
    return split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)


def bucket_counts(texts: DataFrame, text_col: str = "text", features: Features = Features()) -> DataFrame:
    """``(bucket, n)``: how many runs of words of all texts fall into each bucket.

    Equal lines are brought together first, within each task and then over all
    of them, so a line that a third of the corpus repeats is one row.
    """

    def counted(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for bucket, times in parts:
            total += np.bincount(bucket, times, features.buckets).astype(np.int64)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "n"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for times, lines in in_parts(batches):
                line, bucket = _word_runs(lines, np.arange(len(lines)), features, crossing=False)
                yield bucket, times.to_numpy()[line]

        return counted(parts())

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, whole in in_parts(batches):
                _, bucket = _word_runs(*_lines(whole), features, crossing=True)
                yield bucket, np.ones(len(bucket))

        return counted(parts())

    schema = "bucket long, n long"
    lines = texts.select(F.explode(F.split(text_col, "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    counts = lines.select("times", "line").mapInArrow(within, schema)
    if features.longest > 1:
        counts = counts.unionAll(texts.select(F.lit(1), text_col).mapInArrow(across, schema))
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, features: Features = Features()) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""

    def whole(counts: DataFrame) -> np.ndarray:
        total = np.zeros(features.buckets)
        for row in counts.collect():  # one row for each bucket at most
            total[row["bucket"]] = row["n"]
        return total

    s, t = whole(corpus), whole(target)
    ratio = (t + 1) * (s.sum() + features.buckets) / ((s + 1) * (t.sum() + features.buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", features: Features = Features()) -> DataFrame:
    """``(id_col, n_words, n_features, weight)`` of every row; a null text has none of them, so zeros.

    Lines that a batch repeats are weighed once.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in in_parts(batches):
            lines, text = _lines(texts)
            coded = lines.dictionary_encode()
            line, bucket = _word_runs(coded.dictionary, np.arange(len(coded.dictionary)), features, crossing=False)
            which, n = coded.indices.to_numpy(zero_copy_only=False), len(coded.dictionary)
            single = Features(1, features.buckets)
            words = line if features.longest == 1 else _word_runs(coded.dictionary, np.arange(n), single, crossing=False)[0]
            sums = [np.bincount(words, minlength=n), np.bincount(line, minlength=n), np.bincount(line, gains[bucket], n)]
            sums = [np.bincount(text, s[which], len(texts)) for s in sums]
            if features.longest > 1:
                line, bucket = _word_runs(lines, text, features, crossing=True)
                sums[1] += np.bincount(text[line], minlength=len(texts))
                sums[2] += np.bincount(text[line], gains[bucket], len(texts))
            columns = [pa.array(s.astype(np.int64)) for s in sums]
            yield pa.RecordBatch.from_arrays([keys, *columns], [id_col, "n_words", "n_features", "weight"])

    fields = [source.schema[0], *T.StructType.fromDDL("n_words long, n_features long, weight long")]
    return source.mapInArrow(add, T.StructType(fields))


def random_gain(key: Column, seed: int) -> Column:
    """A Gumbel draw in thousandths, fixed by the seed and the key; null for a null key."""
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(F.lit(-1000) * F.ln(-F.ln((uniform.cast("double") + F.lit(0.5)) / F.lit(float(1 << 32)))))


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int, id_col: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: 1, 2, 3 and so on for the rows drawn, else null.

    Of the rows with an id and ``least_words`` words, ``percent`` in a hundred
    with the highest scores are drawn, equal scores by the smaller id.  Rows are
    ranked in ranges of the score, each after the counts of those before it, so
    no task sorts them all.
    """
    # Both tables are stored: ranges are chosen by a first reading, which shall not weigh the texts,
    # and another choice could put the limits between ranges elsewhere.
    scored = stored(weighed, "weights").withColumn("score", F.col("weight") + random_gain(F.col(id_col), seed))
    scored = scored.withColumn("__in", (F.col("n_words") >= least_words) & F.col(id_col).isNotNull())
    order = [F.col("__in").desc(), F.col("score").desc(), F.col(id_col).asc()]
    ranges = stored(scored.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("__in").cast("long")).alias("able"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    wanted = (sizes.agg(F.coalesce(F.sum("able"), F.lit(0))).first()[0] * percent) // 100
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order)) + F.col("__start")
    return (
        ranges.join(F.broadcast(starts), "__range")  # one row for each partition
        .withColumn("__place", place)
        .withColumn("rank", F.when(F.col("__in") & (F.col("__place") <= wanted), F.col("__place")))
        .drop("__in", "__range", "__start", "__place")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
    features: Features = Features(), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` for a draw that resembles ``target``.

    Both need a ``text_col``; other columns may have any names and are left out.
    Rows that are repeated, or share an id, are drawn each by itself.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, features), bucket_counts(target, text_col, features), features)
    return draw(weigh(docs, gains, id_col, text_col, features), percent, least_words, seed, id_col)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts; returns all of them with their ranks."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(*tables).select("doc_id", "n_features", "weight", "score", "rank")

"""Draws that resemble a target, against plain Python over invented texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsweep.llm import importance_sampling as sampling

SCHEMA = "doc_id long, text string, weight string, n int"
WORDS = ["Alpha", "beta", "GAMMA", "delta9", "é", "Ü", "ünder", "x", "日本", "İ"]


def texts(seed: int, n: int) -> list:
    """Invented texts of repeated and single lines, with a very long one and odd ones."""
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(WORDS, k=rng.randint(0, 12))) for _ in range(30)]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(n)]
    return [*made, ",".join(rng.choices(WORDS, k=40_000)), None, "", "\n\n", " - \r\n-", "one", made[0], made[0]]


def brute_force(docs: list, target: list, longest: int, buckets: int, percent: int, least: int, seed: int) -> Counter:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    rows = [(i, *found(t)) for i, t in docs]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for text in target for b in found(text)[1])
    share = (s.total() + buckets) / (t.total() + buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * share)) for b in range(buckets)]
    scored = []
    for i, words, runs in rows:
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((i, words, len(runs), weight, score))
    able = sorted((r for r in scored if r[0] is not None and r[1] >= least), key=lambda r: (-r[4], r[0]))
    drawn = able[: percent * len(able) // 100]
    ranks = [(*r, i + 1) for i, r in enumerate(drawn)]
    return Counter(ranks) + Counter((*r, None) for r in (Counter(scored) - Counter(drawn)).elements())


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_brute_force(spark, longest):
    docs = list(enumerate(texts(1, 200)))
    docs += [docs[3], docs[3], (None, "a text without an id " * 9)]
    target = texts(2, 10)
    frame = spark.createDataFrame([(*d, "clashing", 1) for d in docs], SCHEMA).repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = sampling.resample(frame, aim, 30, 5, 7, sampling.Features(longest, 50))
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(tuple(r) for r in got.collect()) == brute_force(docs, target, longest, 50, 30, 5, 7)


def test_a_line_that_fills_the_corpus_is_counted_in_full(spark):
    lines = spark.range(60_000).select(F.concat(F.lit("same Line\nnumber "), F.col("id") % 7).alias("text"))
    counts = {r["bucket"]: r["n"] for r in sampling.bucket_counts(lines, features=sampling.Features(1, 1 << 20)).collect()}
    assert counts[zlib.crc32(b"line") % (1 << 20)] == 60_000
    assert sum(counts.values()) == 240_000


def test_nothing_to_draw_from(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "two words", "", 0)], SCHEMA)
    assert sampling.resample(nothing, some).count() == 0
    assert sampling.resample(some, nothing, 100, 1).first()["rank"] == 1


def test_documents_that_read_like_the_benchmark_are_favoured(spark, sf001):
    rows = sampling.resample_documents(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert rows.count() == documents.count()
    drawn = rows.where("rank IS NOT NULL")
    assert [r["rank"] for r in drawn.orderBy("rank").select("rank").collect()] == list(range(1, drawn.count() + 1))
    assert drawn.agg(F.min("score")).first()[0] >= rows.where("rank IS NULL AND n_features >= 20").agg(F.max("score")).first()[0]

"""Hard negatives against a comparison of all pairs of invented vectors."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsweep.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, rank int"


def vectors(n: int, width: int, seed: int) -> list[tuple]:
    """Invented vectors around a few centres, with ties, copies and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(width)] for _ in range(4)]
    rows = [(i, [c + rng.choice([0, 0, 0.125, -0.25]) for c in rng.choice(centres)], rng.randrange(3), "x", 1) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3, "copy", 1) for i in range(40)]
    odd = [None, [None] * width, [math.nan] + [0.5] * (width - 1), [math.inf] * width]
    return rows + [(10_000 + i, v, 1, "odd", 1) for i, v in enumerate(odd)] + [(10_010, rows[1][1], None, None, None), (10_020, [0.5], 2, "short", 1), (10_030, [], 2, "empty", 1)]


def brute_force(rows: list[tuple], positives: int, negatives: int, low: int, high: int) -> Counter:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for anchor, a, own in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, b, label in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [s for s in scored if s[2] != own and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out.update((anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1))
    return out


@pytest.mark.parametrize("block", [10_000, 60])
def test_all_negatives_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 3)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 4)
    rows = vectors(500, 6, 3)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = Counter(tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, 4, 2, (40, 90)).collect())
    assert got == brute_force(rows, 4, 2, 40, 90)
    assert got


def test_no_rows_or_no_anchors(spark):
    frame = spark.createDataFrame(vectors(30, 3, 1), SCHEMA)
    assert hard_negatives.mine(frame.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame, F.lit(None).cast("boolean")).count() == 0


def test_rows_that_share_an_id_are_partners(spark):
    rows = [(1, [1.0, 0.0], 0, "", 0), (1, [1.0, 0.0], 0, "", 0), (2, [0.75, 0.0], 1, "", 0)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1)
    assert [tuple(r) for r in got.collect()] == [(1, 1, 1, 2, 65536, 49152)] * 2


def test_search_stops_before_the_end_of_the_lists():
    values = np.random.default_rng(0).integers(-100, 100, (20_000, 3)).astype(float)
    seen = []

    def allowed(anchors, rows):
        seen.extend(rows)
        return np.ones((len(anchors), len(rows)), bool)

    anchor = np.array([[90.0, -80.0, 5.0]])
    rows, scores = hard_negatives.Block(values).best(anchor, allowed, np.array([[hard_negatives.LOWEST]]), np.array([[-hard_negatives.LOWEST]]), 5)
    order = np.lexsort((np.arange(len(values)), -(values @ anchor[0])))[:5]
    assert rows[0, 0].tolist() == order.tolist()
    assert len(seen) == len(set(seen)) < len(values) / 2

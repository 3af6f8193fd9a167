"""Numbering and intervals over more rows than Spark samples in full for a range partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsweep.operators import walk
from rowsweep.operators.changelog import with_next_ts

ROWS = 600_000


@pytest.fixture(scope="module")
def many(spark):
    """A third of the rows belong to one group; ``note`` is carried along."""
    n = F.col("id")
    group = F.when(n % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.xxhash64(n) % 500).cast("string")))
    mixed = spark.range(ROWS).select(group.alias("shop"), F.hex(F.xxhash64(n)).alias("article"), F.repeat(n.cast("string"), 3).alias("note"))
    return mixed.repartition(8).persist()


def test_next_change_equals_a_plain_window(spark, many):
    changes = many.select(
        F.col("shop").alias("account_id"), F.timestamp_seconds(F.xxhash64("article") % 1_000_000).alias("ts"),
        F.xxhash64("article", "note").alias("seq"), "note",
    )
    want = changes.withColumn("next_ts", F.lead("ts").over(Window.partitionBy("account_id").orderBy("ts", "seq")))
    got = with_next_ts(changes)
    assert got.count() == ROWS
    assert got.select(want.columns).exceptAll(want).isEmpty()


def test_a_climb_writes_only_nodes_that_still_move(spark, monkeypatch):
    from rowsweep.operators import walk

    written, store = [], walk._round

    def counted(df):
        rows = store(df)
        written.append(rows.count())
        return rows

    monkeypatch.setattr(walk, "_round", counted)
    nodes = [(f"r{i}", None) for i in range(1000)] + [(f"c{i}", f"c{i - 1}" if i else "r0") for i in range(30)]
    ends = {r["id"]: (r["top"], r["depth"]) for r in walk.climb(spark.createDataFrame(nodes, "id string, up string"), "id", "up").collect()}
    assert ends == {f"r{i}": (f"r{i}", 0) for i in range(1000)} | {f"c{i}": ("r0", i + 1) for i in range(30)}
    assert sum(written[1:]) < 200


def test_tables_are_compared_without_a_join(spark):
    from rowsweep.plans.storage_jobs import multiset_diff

    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "n int, word string")
    b = spark.createDataFrame([(1, None), (2, "x"), (4, "y")], "n int, word string")
    found = multiset_diff(a, b)
    assert {tuple(r) for r in found.collect()} == {(1, None, 2, 1), (3, "y", 1, 0), (4, "y", 0, 1)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_rooted_nodes_are_those_of_a_climb_and_rounds_move_numbers(spark, monkeypatch):
    chain = [(f"c{i}", f"c{i - 1}" if i else None, "a") for i in range(40)]
    others = [("x", "gone", "a"), ("x1", "x", "a"), ("b", "c3", "b"), ("b1", "b", "b"), ("n", "c1", None), ("r", "s", "a"), ("s", "r", "a"), ("s1", "s", "a")]
    nodes = spark.createDataFrame([*chain, *others, chain[7]], "id string, parent string, owner string")
    expected = walk.climb(nodes.distinct(), "id", "parent", "owner").where(F.col("end") == walk.ROOT).select("id")
    rounds, store = [], walk._round
    monkeypatch.setattr(walk, "_round", lambda df: rounds.append(df.dtypes) or store(df))
    found = walk.rooted(nodes, "id", "parent", "owner")
    assert sorted(r["id"] for r in found.collect()) == sorted([*(r["id"] for r in expected.collect()), "c7"])
    assert len(rounds) > 3 and all(kind == "bigint" for types in rounds[1:] for _, kind in types)

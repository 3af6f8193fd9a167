"""Small hand-built cases: cycles, dangling pointers, NULL keys, repeats, failures.

All ids below are short made-up labels, not real identifiers.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsweep.functions.keys import like_mask_pattern
from rowsweep.operators import changelog as cl
from rowsweep.operators.components import min_label_components
from rowsweep.operators.split import delete_by_keys, flag_rules, materialize, split_any_rule
from rowsweep.operators.walk import climb, functional_paths
from rowsweep.plans.seeds import select_by_key, select_by_mask
from rowsweep.plans.storage_jobs import multiset_diff
from rowsweep.session import fresh_dir
from rowsweep.sources.keylist import read_key_list
from rowsweep.sources.tables import SchemaMismatch, conform
from rowsweep.sources.versions import (
    SnapshotExists,
    UnknownSnapshot,
    publish_tables,
    read_current,
    read_log,
    restore_snapshot,
    snapshot_tables,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_climb_stops_at_owner_change_dangling_parent_and_cycle(spark):
    nodes = spark.createDataFrame(
        [
            ("r", None, "A"), ("c1", "r", "A"), ("c2", "c1", "A"), ("x", "c2", "B"), ("x1", "x", "B"),
            ("d", "gone", "A"), ("y1", "y2", "A"), ("y2", "y1", "A"),
        ],
        "lid string, parent_id string, owner string",
    )
    out = {r["id"]: (r["top"], r["depth"], r["end"]) for r in climb(nodes, "lid", "parent_id", "owner").collect()}
    assert out["r"] == ("r", 0, "root")
    assert out["c2"] == ("r", 2, "root")
    assert out["x"] == ("x", 0, "blocked")
    assert out["x1"] == ("x", 1, "blocked")
    assert out["d"] == ("d", 0, "broken")
    assert out["y1"][2] == "cycle" and out["y2"][2] == "cycle"


def test_climb_deep_chain_depth(spark):
    chain = [("n0", None)] + [(f"n{i}", f"n{i - 1}") for i in range(1, 45)]
    nodes = spark.createDataFrame(chain, "lid string, parent_id string")
    out = {r["id"]: r["depth"] for r in climb(nodes, "lid", "parent_id").collect()}
    assert out["n44"] == 44 and out["n0"] == 0


def test_functional_paths_cycles_merges_and_missing(spark):
    nodes = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("h", "b"), ("m", "zz"), ("e", None)],
        "id string, nxt string",
    )
    paths, ends = functional_paths(nodes, "id", "nxt")
    got = {(r["start"], r["node"]): r["hop"] for r in paths.collect()}
    assert got[("h", "h")] == 0 and got[("h", "b")] == 1 and got[("h", "c")] == 2 and got[("h", "a")] == 3
    assert ("a", "a") in got and got[("a", "c")] == 2
    end = {r["start"]: (r["end"], r["length"]) for r in ends.collect()}
    assert end["h"] == ("cycle", 4)
    assert end["a"] == ("cycle", 3)
    assert end["m"] == ("missing", 1)
    assert end["e"] == ("null", 1)


def test_delete_by_keys_with_null_and_repeated_keys(spark):
    df = spark.createDataFrame([("i1", "a"), ("i2", None), ("i3", "b"), ("i3", "b")], "id string, cust string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    s = delete_by_keys(df, "cust", keys)
    assert rows(s.deleted, "id") == [("i1",)]
    assert rows(s.kept, "id") == [("i2",), ("i3",), ("i3",)]


def test_rules_reaching_a_row_twice_delete_it_once(spark):
    df = spark.createDataFrame([(1, "x", "x"), (2, "x", None), (3, None, None)], "id int, a string, b string")
    keys = materialize(spark.createDataFrame([("x",)], "key string"))
    rules = [("ra", F.col("a"), keys, None), ("rb", F.col("b"), keys, None)]
    split = split_any_rule(df, rules)
    assert rows(split.deleted, "id") == [(1,), (2,)]
    assert rows(split.kept, "id") == [(3,)]
    flags = {r["id"]: (r["ra"], r["rb"]) for r in flag_rules(df, rules).collect()}
    assert flags[1] == (True, True) and flags[3] == (False, False)


def test_select_by_key_flags_unknown_and_ambiguous(spark):
    acc = spark.createDataFrame([("u1", "100"), ("u2", "200"), ("u3", "200"), ("u4", "0100")], "id string, name string")
    keys = spark.createDataFrame([("100",), ("200",), ("300",)], "key string")
    got = {r["key"]: (r["id"], r["ambiguous"]) for r in select_by_key(acc, "name", "id", keys).collect()}
    assert got == {"100": ("u1", False), "200": (None, True), "300": (None, False)}


def test_mask_keeps_wildcards_and_rejects_empty(spark):
    items = spark.createDataFrame([("p1", "XSV-A1"), ("p2", "xsv-a1"), ("p3", "XSVQB2"), ("p4", None)], "id string, art string")
    assert rows(select_by_mask(items, "art", "id", "XSV_"), "id") == [("p1",), ("p3",)]
    assert like_mask_pattern(r"A\B") == "%AB%"
    with pytest.raises(ValueError):
        like_mask_pattern("")


def test_key_list_splits_on_any_white_space(spark, tmp_path):
    path = tmp_path / "keys.txt"
    path.write_text("007  7\t\t100\n\n   100 0100\n")
    assert rows(read_key_list(spark, str(path)), "key") == [("007",), ("0100",), ("100",), ("7",)]


def test_replay_last_change_wins_whatever_the_arrival(spark):
    t = dt.datetime
    base = spark.createDataFrame([("a1", "1", "active"), ("a2", "2", "active")], "id string, name string, status string")
    changes = spark.createDataFrame(
        [
            ("a1", t(2025, 1, 2), 5, " Update", "1", "closed"),
            ("a1", t(2025, 1, 1), 9, "update", "1", "trial"),
            ("a2", t(2025, 1, 3), 6, "DELETE", None, None),
            ("a2", t(2025, 1, 3), 6, "DELETE", None, None),
            ("a3", t(2025, 1, 4), 7, "insert", "3", None),
        ],
        "account_id string, ts timestamp_ntz, seq bigint, op string, name string, status string",
    )
    got = rows(cl.replay(base, changes), "id", "name", "status")
    assert got == [("a1", "1", "closed"), ("a3", "3", None)]


def test_components_link_through_shared_addresses(spark):
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("e", "d"), ("f", "f")], "a string, b string")
    labels = {r["v"]: r["label"] for r in min_label_components(edges).collect()}
    assert labels["c"] == "a" and labels["b"] == "a" and labels["e"] == "d" and labels["f"] == "f"


def test_multiset_diff_counts_nulls_and_repeats(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "k string, v string")
    b = spark.createDataFrame([("x", None), ("y", "1"), ("z", "2")], "k string, v string")
    assert rows(multiset_diff(a, b), "k", "v", "count_a", "count_b") == [("x", None, 2, 1), ("z", "2", 0, 1)]


def test_failed_write_publishes_nothing(spark):
    store = fresh_dir(spark, "test-store")
    good = spark.createDataFrame([(1,)], "x int")
    publish_tables({"t": good}, store)
    bad = good.select(F.when(F.col("x") == 1, F.raise_error(F.lit("disk full"))).alias("x"))
    with pytest.raises(Exception):
        publish_tables({"t": good, "u": bad}, store)
    assert read_log(spark, store).count() == 1
    assert set(read_current(spark, store)) == {"t"}


def test_snapshot_refuses_existing_label_and_unknown_restore(spark):
    dest = fresh_dir(spark, "test-snap")
    t = {"accounts": spark.createDataFrame([("a1",)], "id string")}
    at = dt.datetime(2026, 7, 24, 11, 30)
    snapshot_tables(t, dest, at)
    with pytest.raises(SnapshotExists):
        snapshot_tables(t, dest, at + dt.timedelta(minutes=10))
    with pytest.raises(UnknownSnapshot):
        restore_snapshot(spark, t, dest, "2020-01-01_00")
    restored, log = restore_snapshot(spark, {"other": t["accounts"]}, dest)
    assert set(restored) == {"accounts", "other"} and log is None


def test_schema_mismatch_is_rejected_by_name(spark):
    df = spark.createDataFrame([("i1", "x")], "id string, fk_item_id string")
    with pytest.raises(SchemaMismatch) as err:
        conform("shop_items", df)
    assert "shop_items" in str(err.value) and "fk_shop_id" in str(err.value)


def test_next_change_across_partitions_of_a_hot_account(spark):
    # One account holds most of the log, spread over several range partitions.
    base = dt.datetime(2026, 1, 1)
    data = [("hot", base + dt.timedelta(minutes=7 * i), i) for i in range(900)]
    data += [(f"a{k}", base + dt.timedelta(hours=k, minutes=j), 1000 + 10 * k + j) for k in range(30) for j in range(3)]
    changes = spark.createDataFrame(data, "account_id string, ts timestamp_ntz, seq long").repartition(5)
    got = {r["seq"]: r["next_ts"] for r in cl.with_next_ts(changes).collect()}
    by_account = {}
    for acc, ts, seq in data:
        by_account.setdefault(acc, []).append((ts, seq))
    want = {}
    for items in by_account.values():
        items.sort()
        for (ts, seq), nxt in zip(items, items[1:] + [(None, None)]):
            want[seq] = nxt[0]
    assert got == want


def test_walk_rounds_and_key_sets_go_to_the_configured_work_folder(spark, tmp_path):
    work = tmp_path / "shared"
    spark.conf.set("rowsweep.work.dir", str(work))
    try:
        nodes = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b")], "lid string, parent_id string")
        depths = {r["id"]: r["depth"] for r in climb(nodes, "lid", "parent_id").collect()}
        keys = materialize(nodes.select(F.col("lid").alias("key")))
        assert sorted(r["key"] for r in keys.df.collect()) == ["a", "b", "c"]
    finally:
        spark.conf.unset("rowsweep.work.dir")
    assert depths == {"a": 0, "b": 1, "c": 2}
    made = sorted(p.name.split("-")[0] for p in work.iterdir())
    assert "walk" in made and "keys" in made

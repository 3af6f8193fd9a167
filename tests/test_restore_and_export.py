"""Whole account rows after a restore, addresses with several purposes, and chains followed from their heads."""

import datetime as dt

from pyspark.sql import functions as F

from rowsweep.operators.changelog import replay_rows
from rowsweep.operators.walk import reachable
from rowsweep.plans.check_jobs import account_export
from rowsweep.sources.tables import SCHEMAS


def test_replay_keeps_the_columns_that_the_log_lacks(spark, sf001):
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    first, second = (r["id"] for r in accounts.orderBy("id").limit(2).collect())
    at = dt.datetime(2026, 5, 1)
    log = [(first, at, 1, "update", "renamed", None, at), (second, at, 2, "delete", None, None, at), ("new", at, 3, "insert", "n", "open", at)]
    after = replay_rows(accounts, spark.createDataFrame(log, SCHEMAS["account_changes"]))
    assert after.columns == accounts.columns
    assert after.count() == accounts.count()
    changed = after.where(F.col("id") == first).first().asDict()
    assert changed == accounts.where(F.col("id") == first).first().asDict() | {"name": "renamed", "status": None}
    assert after.where(F.col("id") == "new").first()["created_time"] is None
    untouched = accounts.where(~F.col("id").isin(first, second))
    assert untouched.exceptAll(after).isEmpty()


def test_an_address_with_two_purposes_is_exported_once(spark, tmp_path):
    def table(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    at = dt.datetime(2026, 5, 1)
    table("accounts", [("a", "7", None, "x", "x", "y", None, "open", at, None)])
    table("account_addresses", [("x", "s", "1", "c", "se"), ("y", "s", "1", "c", "se")])
    for name in ("logins", "invoices", "payments", "account_changes"):
        table(name, [])
    counts = {r["table_name"]: r["rows"] for r in account_export(spark, str(tmp_path), ("7",)).collect()}
    assert counts == {"accounts": 1, "account_addresses": 2}


def test_reachable_follows_long_chains_cycles_and_dangling_pointers(spark):
    nodes = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("a", "b"), ("b", "a"), ("d", "gone"), ("e", None), ("f", "c38")]
    frame = spark.createDataFrame(nodes, "id string, next string")

    def from_(*heads):
        starts = spark.createDataFrame([(h,) for h in heads], "key string")
        return {r["key"] for r in reachable(frame, "id", "next", starts).collect()}

    assert from_("c0") == {f"c{i}" for i in range(40)}
    assert from_("a", "d", "e", "unknown") == {"a", "b", "d", "e"}
    assert from_("f") == {"f", "c38", "c39"}
    assert from_() == set()

"""Purges with side tables and profiles, chains of jobs, and erasing customers from snapshots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsweep.operators.cascade import Rule, cascade, rule_rounds
from rowsweep.plans import purge_jobs, side_tables, storage_jobs
from rowsweep.plans.chains import run_chain
from rowsweep.plans.seeds import keys_frame, numbers_ending_with
from rowsweep.sources import versions
from rowsweep.sources.tables import CUSTOMER_TABLES, SCHEMAS, read_tables
from rowsweep.sources.versions import publish_tables, read_current, read_log, restore_snapshot, snapshot_tables

SIDE_FILES = ("billing_side_rows", "provisioning_side_rows", "user_side_rows", "catalogue_side_rows")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def deleted(df) -> dict[str, int]:
    return {r["table_name"]: r["rows_deleted"] for r in df.collect()}


def test_cascade_follows_rules_in_order(spark):
    rules = [
        Rule("order", "owner", "people"),
        Rule("line", "order", "order.id"),
        Rule("note", "about", "line.id", when=("kind", "line")),
        Rule("note", "about", "people"),
        Rule("box", "id", "line.box"),
    ]
    assert rule_rounds(rules, {"people"}) == [["people"], ["order.id"], ["line.box", "line.id"]]
    schema = "table_name string, id long, owner string, order long, box long, about string, kind string"
    rows = [
        ("order", 1, "ann", None, None, None, None), ("order", 2, "bob", None, None, None, None), ("order", 3, None, None, None, None, None),
        ("line", 4, None, 1, 7, None, None), ("line", 5, None, 2, 8, None, None), ("line", 6, None, None, 7, None, None),
        ("box", 7, None, None, None, None, None), ("box", 8, None, None, None, None, None),
        ("note", 9, None, None, None, "4", "line"), ("note", 10, None, None, None, "4", "order"),
        ("note", 11, None, None, None, "ann", None), ("note", 12, None, None, None, None, "line"),
    ]
    gone = cascade([spark.createDataFrame(rows, schema)], rules, {"people": keys_frame(spark, ["ann", None])})
    assert sorted(r["id"] for r in gone.collect()) == [1, 4, 7, 9, 11]


def test_rules_that_cannot_be_ordered_are_refused():
    with pytest.raises(ValueError, match="depend on each other"):
        rule_rounds([Rule("a", "x", "b.id"), Rule("b", "x", "a.id")], set())
    with pytest.raises(ValueError, match="no rule deletes"):
        rule_rounds([Rule("a", "x", "b.id")], set())


def test_one_run_removes_customers_with_side_rows_and_users(spark, small, tmp_path):
    store = str(tmp_path / "store")
    tables = read_tables(spark, small, (*SCHEMAS, *SIDE_FILES[:3]))
    publish_tables(tables, store)
    run = lambda: deleted(purge_jobs.purge_customers(spark, store, store=store, run_id="monday", profile="tsql", side_tables=True))
    first = run()
    assert min(first[t] for t in ("accounts", "account_options", *SIDE_FILES[:3])) > 0
    assert run() == first  # the recorded counts, though the store has changed
    assert read_log(spark, store).where("label = 'monday'").select("version").distinct().count() == 1
    now = read_current(spark, store)
    ids = tables["accounts"].join(now["accounts"], "id", "left_anti").select("id")
    orders = now["billing_side_rows"].where("table_name = 'order_data'")
    assert orders.join(ids, orders["customer_id"] == ids["id"], "left_semi").isEmpty()
    # Starting from the store again finds nothing more for the same numbers.
    assert set(deleted(side_tables.purge_side_tables(spark, store, numbers_ending_with(tables["accounts"], "name", "3"), store)).values()) == {0}


def test_service_trees_are_published_with_the_other_namespaces(spark, small, tmp_path):
    purge_jobs.purge_provisioning(spark, small, store=str(tmp_path / "a"))
    log = read_log(spark, str(tmp_path / "a"))
    assert log.select("version").distinct().count() == 1
    assert {r["table_name"] for r in log.collect()} == {*CUSTOMER_TABLES, "provisioning_status"}
    others = {"accounts": read_tables(spark, small, ("accounts",))["accounts"].limit(3)}
    purge_jobs.purge_provisioning(spark, small, store=str(tmp_path / "b"), others=others)
    assert read_current(spark, str(tmp_path / "b"))["accounts"].count() == 3


def test_side_table_jobs_start_from_a_store(spark, small, tmp_path):
    store = str(tmp_path / "store")
    publish_tables(read_tables(spark, small, ("accounts", "logins", "shops", "shop_items", "catalog_items", *SIDE_FILES)), store)
    for job in (side_tables.product_side_tables, side_tables.purge_user_management):
        assert sorted(map(str, job(spark, store).collect())) == sorted(map(str, job(spark, small).collect()))


def test_a_stopped_chain_goes_on_with_its_first_unfinished_step(spark, tmp_path):
    calls, broken = [], [True]

    def double(now):
        calls.append("double")
        return {"t": now["t"].unionAll(now["t"])}

    def shrink(now):
        calls.append("shrink")
        if broken:
            raise RuntimeError("stopped")
        return {"t": now["t"].where("id < 2"), "other": now["fixed"]}

    tables = {"t": spark.range(4), "fixed": spark.range(1)}
    run = lambda: run_chain(spark, tables, [double, shrink, double], str(tmp_path), "c").collect()
    with pytest.raises(RuntimeError):
        run()
    publish_tables({"t": spark.range(99)}, str(tmp_path))  # someone else's, which the chain does not read
    broken.clear()
    assert [tuple(r) for r in run()] == [(1, "t", 4, 8), (2, "t", 8, 4), (3, "t", 4, 8)]
    assert calls == ["double", "shrink", "shrink", "double"]
    assert len(run()) == 3 and len(calls) == 4


def test_a_failed_erasure_leaves_snapshots_as_they_were(spark, small, tmp_path, monkeypatch):
    dest = str(tmp_path / "snapshots")
    tables = read_tables(spark, small, (*CUSTOMER_TABLES, "account_changes"))
    changes = tables.pop("account_changes")
    for year in (2025, 2026):
        snapshot_tables(tables, dest, dt.datetime(year, 1, 1), changes)
    numbers = numbers_ending_with(tables["accounts"], "name", "3")
    before = tables["accounts"].count()

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_commit", fail)
        with pytest.raises(OSError):
            storage_jobs.erase_from_snapshots(spark, dest, numbers)
    for label in ("2025-01-01_00", "2026-01-01_00"):
        assert restore_snapshot(spark, {}, dest, label)[0]["accounts"].count() == before
    old = [r["version"] for r in read_log(spark, dest).select("version").distinct().collect()]
    counts = storage_jobs.erase_from_snapshots(spark, dest, numbers)
    assert counts.where("rows_deleted > 0 AND table_name = 'accounts'").count() == 2
    assert not any((tmp_path / "snapshots" / version).exists() for version in old)
    for label in ("2025-01-01_00", "2026-01-01_00"):
        storage_jobs.restore_into(spark, {}, dest, label, str(tmp_path / label))
        kept = read_current(spark, str(tmp_path / label))["accounts"]
        once = tables["accounts"].groupBy("name").agg(F.count("*").alias("n")).where("n = 1")
        refused = tables["service_nodes"].where("fk_sid IS NULL").select(F.col("fk_account_id").alias("name"))
        left = kept.where(F.col("name").endswith("3")).join(once, "name", "left_semi").join(refused, "name", "left_anti")
        assert left.join(tables["accounts"], ["id", "name"], "left_semi").isEmpty()


def test_files_of_another_process_are_left_to_their_owner(spark, tmp_path, monkeypatch):
    dest = str(tmp_path)
    snapshot_tables({"t": spark.range(3)}, dest, dt.datetime(2025, 1, 1))
    monkeypatch.setattr(versions, "_own_folders", set())
    _, left = versions.replace_snapshots(spark, dest, {"2025-01-01_00": {"t": spark.range(1)}})
    assert len(left) == 1 and spark.read.parquet(f"{left[0]}/t").count() == 3
    assert restore_snapshot(spark, {}, dest)[0]["t"].count() == 1

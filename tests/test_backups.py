"""Snapshots of differences, customers brought back, shortened logs and masked copies."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsweep.operators import changelog as cl
from rowsweep.operators import differences as diff
from rowsweep.plans import changelog_jobs, masking, purge_jobs
from rowsweep.plans.restore_jobs import restore_customers
from rowsweep.sources.tables import CUSTOMER_TABLES, read_tables
from rowsweep.sources.versions import (
    SnapshotExists,
    UnknownSnapshot,
    publish_tables,
    read_current,
    read_log,
    replace_snapshots,
    restore_snapshot,
    snapshot_differences,
    snapshot_tables,
)
from tests.helpers import rows_of

FULL, LATER = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1, 5)
OLD = [(1, "a", 1.0), (1, "a", 1.0), (2, None, None), (3, "c", 3.0), (3, "c", 3.0), (4, "", 0.5)]
NEW = [(1, "a", 1.0), (2, None, None), (2, None, None), (2, None, None), (3, "C", 3.0), (4, "", 0.5), (None, None, None)]


def frames(spark, *contents):
    return [spark.createDataFrame(rows, "id long, name string, amount double") for rows in contents]


def test_differences_restore_every_copy(spark, tmp_path):
    old, new, empty = frames(spark, OLD, NEW, [])
    dest = str(tmp_path)
    snapshot_tables({"t": old, "same": old, "gone": old}, dest, FULL)
    counts = snapshot_differences({"t": new, "same": old, "gone": empty, "added": new}, dest, LATER)
    assert {tuple(r) for r in counts.collect()} == {("t", 4, 3, 3), ("same", 0, 0, 6), ("gone", 0, 6, 0), ("added", 7, 0, 0)}
    restored, _ = restore_snapshot(spark, {}, dest, "2026-02-01_05")
    assert {t: rows_of(df) for t, df in restored.items()} == {
        "t": Counter(NEW), "same": Counter(OLD), "gone": Counter(), "added": Counter(NEW),
    }
    assert rows_of(restore_snapshot(spark, {}, dest, "2026-01-01_00")[0]["t"]) == Counter(OLD)
    assert spark.read.parquet(f"{dest}/{newest(spark, dest)}/same").count() == 0
    with pytest.raises(SnapshotExists):
        snapshot_differences({"t": new}, dest, LATER)


def newest(spark, dest):
    return read_log(spark, dest).where("base IS NOT NULL").first()["version"]


def test_very_many_copies(spark, monkeypatch):
    monkeypatch.setattr(diff, "COPIES_AT_ONCE", 3)
    old, new = frames(spark, OLD[:1], OLD[:1] * 7 + OLD[2:3] * 3)
    assert rows_of(diff.with_differences(old, diff.differences(old, new))) == rows_of(new)


def test_differences_need_their_full_snapshot(spark, tmp_path):
    old, new = frames(spark, OLD, NEW)
    dest, moved = str(tmp_path / "a"), str(tmp_path / "b")
    with pytest.raises(UnknownSnapshot):
        snapshot_differences({"t": new}, dest, LATER)
    snapshot_tables({"t": old}, dest, FULL)
    snapshot_differences({"t": new}, dest, LATER)
    # Replacing the full one alone would leave the differences without what they build on.
    with pytest.raises(ValueError, match="builds on"):
        replace_snapshots(spark, dest, {"2026-01-01_00": {"t": new}})
    # A copy of the store that holds the differences only.
    version = newest(spark, dest)
    spark.read.parquet(f"{dest}/{version}/t").write.parquet(f"{moved}/{version}/t")
    read_log(spark, dest).where("base IS NOT NULL").write.json(f"{moved}/_log")
    with pytest.raises(UnknownSnapshot, match="missing"):
        restore_snapshot(spark, {}, moved, "2026-02-01_05")


def test_replaced_snapshots_are_complete(spark, tmp_path):
    old, new = frames(spark, OLD, NEW)
    dest = str(tmp_path)
    snapshot_tables({"t": old}, dest, FULL)
    snapshot_differences({"t": new}, dest, LATER)
    held = {label: restore_snapshot(spark, {}, dest, label)[0]["t"].where("id > 1") for label in ("2026-01-01_00", "2026-02-01_05")}
    replace_snapshots(spark, dest, {label: {"t": df} for label, df in held.items()})
    assert rows_of(restore_snapshot(spark, {}, dest, "2026-02-01_05")[0]["t"]) == Counter(r for r in NEW if r[0] and r[0] > 1)


def test_shortened_log_replays_alike(spark, odd, tmp_path):
    tables, store = read_tables(spark, odd, ("accounts", "account_changes")), str(tmp_path)
    short = changelog_jobs.compact_change_log(spark, odd, store=store)
    whole = tables["account_changes"]
    assert short.count() < whole.count()
    assert rows_of(cl.replay(tables["accounts"], short)) == rows_of(cl.replay(tables["accounts"], whole))
    for moment in (changelog_jobs.KEEP_CHANGES_FROM, dt.datetime(2026, 3, 1)):
        at = F.lit(moment).cast("timestamp_ntz")
        assert rows_of(cl.state_as_of(short, at)) == rows_of(cl.state_as_of(whole, at))
    assert rows_of(changelog_jobs.compact_change_log(spark, store, store=store)) == rows_of(short)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_purged_customers_come_back(spark, request, which, tmp_path):
    before = read_tables(spark, request.getfixturevalue(which), CUSTOMER_TABLES)
    numbers = purge_jobs.sample_numbers(before["accounts"])
    purged = purge_jobs.purge_by_numbers(spark, before, numbers)
    kept = {t: purged.splits[t].kept for t in CUSTOMER_TABLES}
    kept["accounts"] = kept["accounts"].withColumn("status", F.lit("changed since"))
    store = str(tmp_path)
    publish_tables(kept, store)
    current = read_current(spark, store)
    restored = restore_customers(spark, current, before, numbers, store)
    assert restored.count() > 0
    after = read_current(spark, store)
    for t in CUSTOMER_TABLES[1:]:
        assert after[t].exceptAll(before[t]).isEmpty() and before[t].exceptAll(after[t]).isEmpty(), t
    assert rows_of(after["accounts"].where("status IS DISTINCT FROM 'changed since'")) == rows_of(purged.splits["accounts"].deleted)
    outcome = {r["key"]: r["status"] for r in after["restore_status"].collect()}
    assert outcome[purge_jobs.UNKNOWN_NUMBER] == "unknown"
    refused = {r["key"] for r in purged.status.where("status = 'error'").collect()}
    assert {key for key, status in outcome.items() if status == "skipped"} == refused
    assert restore_customers(spark, after, before, numbers, store).isEmpty()


def test_masked_copy_behaves_like_the_platform(spark, odd, tmp_path):
    store = str(tmp_path)
    rows = masking.masked_copy(spark, odd, store=store).collect()
    masked = {(r["kind"], r["original"]): r["masked"] for r in rows}
    assert len(set(masked.items())) == len({(kind, new) for (kind, _), new in masked.items()}) == len(rows)
    real, copy = (read_tables(spark, place, masking.COPIED_TABLES) for place in (odd, store))
    for kind, places in masking.MASKED_COLUMNS.items():
        uses = Counter()
        for table, column in places:
            originals = Counter(r[0] for r in real[table].select(column).collect())
            assert Counter(r[0] for r in copy[table].select(column).collect()) == Counter(
                {masked.get((kind, value)): n for value, n in originals.items()}
            )
            uses += originals
        del uses[None]
        assert uses == {r["original"]: r["uses"] for r in rows if r["kind"] == kind}
        originals = {value for k, value in masked if k == kind}
        assert {new for (k, _), new in masked.items() if k == kind} & originals <= {"100000"}
    assert copy["accounts"].where("notes IS NOT NULL").isEmpty()
    assert copy["accounts"].schema == real["accounts"].schema


def test_masked_user_names_match_as_before(spark):
    names = ["ann", "ANN", "Ann  ", "änn", "bob", "", " ", None, "ÄNN", " ann"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    new = [r[0] for r in df.select(masking.masked_user_name(F.col("name"), "s")).collect()]
    fold = lambda v: v.rstrip(" ").lower()
    for a, x in zip(names, new):
        for b, y in zip(names, new):
            if a is None or b is None:
                assert (a is None) == (x is None)
            else:
                assert (a == b) == (x == y) and (fold(a) == fold(b)) == (fold(x) == fold(y))
    other = [r[0] for r in df.select(masking.masked_user_name(F.col("name"), "t")).collect()]
    assert not {n for n in new if n} & {n for n in other if n}

"""Recorded impacts against real dry runs, and what each installation holds after a hand-over."""

import pytest

from rowsweep.plans import ownership, purge_jobs
from rowsweep.plans.seeds import numbers_ending_with
from rowsweep.sources.tables import CUSTOMER_TABLES, read_tables
from rowsweep.sources.versions import read_current


def test_recorded_counts_answer_any_dry_run(spark, odd, tmp_path):
    ownership.count_impacts(spark, odd, str(tmp_path))
    tables = read_tables(spark, odd, CUSTOMER_TABLES)
    for suffix in ("3", "no such"):
        numbers = numbers_ending_with(tables["accounts"], "name", suffix)
        planned = purge_jobs.purge_by_numbers(spark, tables, numbers).splits
        want = purge_jobs.row_counts({t: planned[t].deleted for t in CUSTOMER_TABLES})
        assert {r["table_name"]: r["rows_deleted"] for r in ownership.recorded_impact(spark, str(tmp_path), numbers).collect()} == want


def test_both_installations_hold_what_they_need(spark, data_root, tmp_path, monkeypatch):
    new, old = str(tmp_path / "new"), str(tmp_path / "old")
    counts = {r["table_name"]: r for r in ownership.hand_over_reseller(spark, f"{data_root}/sf0.001", new_store=new, store=old).collect()}
    there, here = read_current(spark, new), read_current(spark, old)
    assert len(counts) == len(there) == len(here) == 11
    for table, row in counts.items():
        assert there[table].count() == row["rows_moved"] + row["rows_shared"]
        assert here[table].count() == row["rows_shared"] + row["rows_left"]

    def fail(tables, store):
        assert store.endswith("new2")
        raise OSError("disk full")

    monkeypatch.setattr(ownership, "publish_tables", fail)
    with pytest.raises(OSError):  # nothing leaves the old installation before the new one is complete
        ownership.hand_over_reseller(spark, f"{data_root}/sf0.001", new_store=f"{new}2", store=f"{old}2")

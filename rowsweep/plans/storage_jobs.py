"""Jobs that publish, snapshot, restore, compare and validate tables."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.operators import changelog as cl
from rowsweep.operators.split import key_set, split_by_keys
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.purge_jobs import SAMPLE_SUFFIX, first_column_text, row_counts
from rowsweep.plans.seeds import numbers_ending_with
from rowsweep.session import fresh_dir
from rowsweep.sources.tables import ALL_TABLES, CUSTOMER_TABLES, read_tables, read_tables_report
from rowsweep.sources.versions import (
    CHANGES,
    publish_tables,
    read_current,
    read_log,
    replace_snapshots,
    restore_snapshot,
    snapshot_tables,
)

SNAPSHOT_AT = dt.datetime(2026, 7, 24, 11, 30)
LOG_FROM = dt.datetime(2026, 7, 20, 0, 0, 0)
LOG_UNTIL = dt.datetime(2026, 7, 26, 23, 59, 59)
#: Tables whose pointers are walked, and their keys; a walk needs one row for each key.
WALKED = {"service_nodes": "lid", "account_options": "id"}
logger = logging.getLogger(__name__)


def read_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every table against its declared schema; rows and columns read."""
    return read_tables_report(spark, tables_dir)


def publish_tables_job(spark: SparkSession, tables_dir: str, names=("accounts", "logins", "invoices"), store: str | None = None) -> DataFrame:
    """Publish several tables as one version: all become current, or none."""
    tables = read_tables(spark, tables_dir, names)
    return publish_tables(tables, store or fresh_dir(spark, "publish"))


def snapshot_tables_job(spark: SparkSession, tables_dir: str, at: dt.datetime = SNAPSHOT_AT, dest: str | None = None) -> DataFrame:
    """Copy every table whole into a snapshot labelled by hour."""
    tables = read_tables(spark, tables_dir, ALL_TABLES)
    return snapshot_tables(tables, dest or fresh_dir(spark, "snapshots"), at)


def multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row values whose count differs between two tables: ``count_a``, ``count_b``.

    Both are grouped together on every column (NULLs group together), so equal
    copies collapse before they are moved.
    """
    cols = a.columns
    # One grouping of both tables moves each row once; a join of two groupings would move it twice.
    side = lambda df, of_a, of_b: df.select(*cols, F.lit(of_a).alias("count_a"), F.lit(of_b).alias("count_b"))
    counts = side(a, 1, 0).unionByName(side(b, 0, 1)).groupBy(*cols)
    return counts.agg(F.sum("count_a").alias("count_a"), F.sum("count_b").alias("count_b")).where(F.col("count_a") != F.col("count_b"))


def restore_roundtrip(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX,
                      names=("accounts", "logins", "service_nodes", "invoices", "payments", "account_changes")) -> DataFrame:
    """Restore drill: snapshot, purge, restore, and compare with the original.

    One row per table with row counts at each step and whether the restored
    table equals the original as a multiset.
    """
    from rowsweep.plans.purge_jobs import purge_by_numbers

    original = read_tables(spark, tables_dir, tuple(dict.fromkeys(CUSTOMER_TABLES + tuple(names))))
    dest = fresh_dir(spark, "snapshots")
    snapshot_tables({t: original[t] for t in names}, dest, SNAPSHOT_AT)
    result = purge_by_numbers(spark, original, numbers_ending_with(original["accounts"], "name", suffix))
    store = fresh_dir(spark, "purge")
    publish_tables({t: result.splits[t].kept for t in names}, store)
    purged = read_current(spark, store)
    restored, _ = restore_snapshot(spark, purged, dest)
    before = row_counts({t: original[t] for t in names})
    mid = row_counts({t: purged[t] for t in names})
    after = row_counts({t: restored[t] for t in names})
    diffs = reduce(
        DataFrame.unionByName,
        [multiset_diff(original[t], restored[t]).agg(F.count(F.lit(1)).alias("d")).select(F.lit(t).alias("t"), "d") for t in names],
    )
    differing = {r["t"]: r["d"] for r in diffs.collect()}
    rows = [(t, before[t], mid[t], after[t], differing[t] == 0) for t in names]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after_purge bigint, rows_after_restore bigint, equal boolean"
    )


def restore_with_log(spark: SparkSession, tables_dir: str, start: dt.datetime = LOG_FROM, end: dt.datetime = LOG_UNTIL,
                     store: str | None = None) -> DataFrame:
    """Restore accounts from a snapshot and replay the changes logged meanwhile.

    The snapshot stores the account table with the change-log rows whose
    ``ts`` falls in ``[start, end]``; the restore replays that log onto the
    stored table and publishes the result.
    """
    t = read_tables(spark, tables_dir, ("accounts", "account_changes"))
    log = t["account_changes"].where(
        F.col("ts").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    )
    dest = fresh_dir(spark, "snapshots")
    snapshot_tables({"accounts": t["accounts"]}, dest, SNAPSHOT_AT, changes=log)
    restored, changes = restore_snapshot(spark, {}, dest)
    store = store or fresh_dir(spark, "restore")
    publish_tables({"accounts": cl.replay_rows(restored["accounts"], changes)}, store)
    return read_current(spark, store)["accounts"].select("id", "name", "status")


def restore_into(spark: SparkSession, current: dict[str, DataFrame], dest: str, label: str | None, store: str) -> DataFrame:
    """Restore a snapshot over ``current`` and publish every table together."""
    restored, changes = restore_snapshot(spark, current, dest, label)
    if changes is not None and "accounts" in restored:
        restored["accounts"] = cl.replay_rows(restored["accounts"], changes)
    return publish_tables(restored, store)


def _seen_together(snapshots: list[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """The customer tables of several snapshots, oldest first, as if they were one.

    Of a walked table, rows with the same key count once, as last seen.
    """
    out = {}
    for name in CUSTOMER_TABLES:
        versions = [s[name] for s in snapshots if name in s]
        if not versions:
            raise ValueError(f"no snapshot holds {name}")
        together = versions[-1]
        for older in reversed(versions[:-1]):
            if name in WALKED:
                older = older.join(together.select(WALKED[name]), WALKED[name], "left_anti").select(older.columns)
            together = together.unionByName(older, allowMissingColumns=True)
        out[name] = together
    return out


def erase_from_snapshots(spark: SparkSession, dest: str, numbers: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Erase customers from finished snapshots and their change logs, so that no restore brings them back.

    ``numbers`` (``key``) are account numbers.  The rules of the customer purge
    are judged over all ``labels`` together (by default every snapshot in
    ``dest``), so a payment goes from an old snapshot even if its invoice is only
    in a newer one.  Numbers that a purge would refuse stay in all of them.

    All snapshots switch to their new files at once, under their own labels; if
    anything fails before, they can be restored as they were.  The old files go
    afterwards, as ``replace_snapshots`` describes; a warning names those left.
    Returns the rows deleted from and kept in each table of each label.
    """
    if labels is None:
        labels = [r["label"] for r in read_log(spark, dest).where(F.col("label").isNotNull()).select("label").distinct().collect()]
    held = {label: restore_snapshot(spark, {}, dest, label) for label in sorted(labels)}
    together = _seen_together([tables for tables, _ in held.values()])
    seeds, refused = cp.resolve_numbers(together["accounts"].select("id", "name").distinct(), numbers)
    result = cp.purge_customers(together, seeds, refused)
    gone = {t: key_set(result.splits[t].deleted, first_column_text(t)) for t in CUSTOMER_TABLES}
    before, contents = {}, {}
    for label, (tables, changes) in held.items():
        contents[label] = {t: split_by_keys(df, first_column_text(t), gone[t]).kept if t in gone else df for t, df in tables.items()}
        everything = dict(tables)
        if changes is not None:
            contents[label][CHANGES] = split_by_keys(changes, "account_id", result.ids).kept
            everything[CHANGES] = changes
        before[label] = row_counts(everything)
    records, left = replace_snapshots(spark, dest, contents)
    if left:
        logger.warning("replaced snapshot folders that still hold the erased rows: %s", ", ".join(left))
    rows = [(r["label"], r["table_name"], before[r["label"]][r["table_name"]], r["rows"]) for r in records.collect()]
    rows = [(label, "account_changes" if t == CHANGES else t, n - kept, kept) for label, t, n, kept in rows]
    return spark.createDataFrame(rows, "label string, table_name string, rows_deleted bigint, rows_kept bigint")

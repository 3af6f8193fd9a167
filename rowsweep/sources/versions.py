"""Versioned table stores, snapshots and compaction on plain Parquet.

Parquet has no transactions, so a set of tables becomes visible through a
commit log.  Each publication writes every table into a fresh version
folder, and only after all writes succeeded appends one record per table to
the store's ``_log`` (a JSON dataset written by an ordinary Spark job, whose
files appear at job commit).  Readers take the newest version that has log
records, so they see either all new tables or all previous ones; a failed
write leaves an unreferenced folder and no record.

A rerun writes a new folder, never over an old one.  Snapshots are stores whose
versions carry an hour label.  Only replacing a snapshot removes files, and only
folders that this process wrote itself; older ones are left for their owner.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsweep.operators.differences import COPIES, COPIES_BEFORE, differences, with_differences

LOG = "_log"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("base", T.StringType()),
    ]
)
CHANGES = "_changes"
#: Version folders that this process wrote.
_own_folders: set[str] = set()


class SnapshotExists(ValueError):
    """A complete snapshot already holds this label."""


class UnknownSnapshot(LookupError):
    """No complete snapshot holds the requested label."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """All commit records of a store (empty if nothing was ever committed)."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{store}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _write_versioned(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write every table under ``folder``; the writes run as concurrent jobs."""
    from rowsweep.session import run_together

    paths = {name: f"{folder}/{name}" for name in tables}
    _own_folders.add(folder)
    run_together({name: (lambda df=df, p=paths[name]: df.write.mode("errorifexists").parquet(p)) for name, df in tables.items()})
    return paths


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    """Row counts of written tables in one job (Parquet footers hold them)."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("t"), "rows")
        for n, p in paths.items()
    ]
    return {r["t"]: r["rows"] for r in reduce(DataFrame.unionByName, parts).collect()}


def _commit(
    spark: SparkSession, store: str, versions: list[tuple[str, str | None, dict[str, int], dict[str, int]]], base: str | None = None
) -> DataFrame:
    """Make versions ``(version, label, rows, rows_before)`` visible with one append to the log.

    ``base`` is the version that they hold the differences to, if they are not complete.
    """
    at = _now()
    records = [
        (version, label, at, name, int(rows), "changes" if name == CHANGES else "table", before.get(name), base)
        for version, label, counts, before in versions
        for name, rows in counts.items()
    ]
    log = spark.createDataFrame(records, LOG_SCHEMA)
    log.coalesce(1).write.mode("append").json(f"{store}/{LOG}")
    return log


def publish_tables(
    tables: dict[str, DataFrame], store: str, label: str | None = None, rows_before: dict[str, int] | None = None
) -> DataFrame:
    """Write ``tables`` as one new version of ``store`` and make it current.

    Returns ``(table_name, rows)`` for the published tables.  If any write
    fails the exception propagates and no commit record is written, so the
    previous version stays current.  ``rows_before``, the tables' sizes before
    the job, are recorded with the version.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"v{_now().strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    paths = _write_versioned(tables, f"{store}/{version}")
    counts = _row_counts(spark, paths)
    log = _commit(spark, store, [(version, label, counts, rows_before or {})])
    return log.select("table_name", "rows")


def current_version(spark: SparkSession, store: str, label: str | None = None) -> str | None:
    """The newest committed version of a store, or of one label."""
    log = read_log(spark, store)
    if label is not None:
        log = log.where(F.col("label") == label)
    row = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version").limit(1).collect()
    return row[0]["version"] if row else None


def read_version(spark: SparkSession, store: str, version: str) -> dict[str, DataFrame]:
    """The tables of one committed version (the change log under ``_changes``).

    One that holds differences is put together with the version it builds on;
    if that is gone, ``UnknownSnapshot`` is raised.
    """
    records = read_log(spark, store).where(F.col("version") == version).select("table_name", "base").distinct().collect()
    found = {r["table_name"]: spark.read.parquet(f"{store}/{version}/{r['table_name']}") for r in records}
    base = records[0]["base"] if records else None
    if base is None:
        return found
    try:
        full = read_version(spark, store, base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        full = {}
    if not full:
        raise UnknownSnapshot(f"{version} needs {base}, which is missing in {store}")
    return {name: with_differences(full.get(name), changed) for name, changed in found.items()}


def read_current(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables a reader of ``store`` sees now: each at its newest committed version.

    Tables committed together were recorded in one log append, so a reader
    sees all of them or none.
    """
    log = read_log(spark, store)
    latest = log.groupBy("table_name").agg(F.max(F.struct("committed_at", "version")).alias("m"))
    rows = latest.select("table_name", F.col("m.version").alias("version")).collect()
    return {r["table_name"]: spark.read.parquet(f"{store}/{r['version']}/{r['table_name']}") for r in rows}


def snapshot_label(at: dt.datetime) -> str:
    """Snapshots taken within one hour share the label ``yyyy-MM-dd_HH``."""
    return at.strftime("%Y-%m-%d_%H")


def _new_snapshot(spark: SparkSession, dest: str, at: dt.datetime) -> tuple[str, str]:
    """Label and version of a snapshot taken now; refuses a label in use."""
    label = snapshot_label(at)
    if read_log(spark, dest).where(F.col("label") == label).limit(1).count() > 0:
        raise SnapshotExists(f"snapshot {label} already exists")
    return label, f"{label}/{uuid.uuid4().hex[:12]}"


def snapshot_tables(
    tables: dict[str, DataFrame], dest: str, at: dt.datetime, changes: DataFrame | None = None
) -> DataFrame:
    """Copy every table whole under an hour label, optionally with a change log.

    Refuses a label that already has a complete snapshot.  The snapshot
    counts as complete only once its commit records exist, which are written
    after every table.  Returns ``(label, table_name, rows)``.
    """
    spark = next(iter(tables.values())).sparkSession
    label, version = _new_snapshot(spark, dest, at)
    to_write = dict(tables)
    if changes is not None:
        to_write[CHANGES] = changes
    paths = _write_versioned(to_write, f"{dest}/{version}")
    counts = _row_counts(spark, paths)
    log = _commit(spark, dest, [(version, label, counts, {})])
    return log.where(F.col("kind") == "table").select("label", "table_name", "rows")


def snapshot_differences(tables: dict[str, DataFrame], dest: str, at: dt.datetime, full_label: str | None = None) -> DataFrame:
    """Store what differs between ``tables`` and a full snapshot, as a snapshot of its own.

    ``full_label`` defaults to the newest full snapshot.  Restoring the new label
    gives ``tables`` again, for as long as the full one exists.  Returns
    ``(table_name, rows_added, rows_removed, rows_unchanged)``; a changed row is
    one removed and one added.
    """
    spark = next(iter(tables.values())).sparkSession
    log = read_log(spark, dest).where(F.col("base").isNull() & F.col("label").isNotNull())
    held = log.where(F.col("label") == full_label) if full_label else log
    newest = held.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    if newest is None:
        raise UnknownSnapshot(f"no full snapshot {full_label!r} in {dest}")
    label, version = _new_snapshot(spark, dest, at)
    full = read_version(spark, dest, newest["version"])
    sizes = {r["table_name"]: r["rows"] for r in log.where(F.col("version") == newest["version"]).collect()}
    paths = _write_versioned({name: differences(full.get(name), df) for name, df in tables.items()}, f"{dest}/{version}")
    parts = [
        spark.read.parquet(path).select(F.lit(name).alias("table_name"), F.col(COPIES) - F.col(COPIES_BEFORE)).toDF("table_name", "n")
        for name, path in paths.items()
    ]
    changed = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("values"), F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed")
    )
    found = {r["table_name"]: (r["values"], r["added"], r["removed"]) for r in changed.collect()}
    counts = {name: found.get(name, (0, 0, 0)) for name in tables}
    _commit(spark, dest, [(version, label, {name: values for name, (values, _, _) in counts.items()}, {})], newest["version"])
    rows = [(name, added, removed, sizes.get(name, 0) - removed) for name, (_, added, removed) in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_removed bigint, rows_unchanged bigint")


def replace_snapshots(spark: SparkSession, dest: str, contents: dict[str, dict[str, DataFrame]]) -> tuple[DataFrame, list[str]]:
    """Give each label in ``contents`` new tables (the change log under ``_changes``), all labels at once.

    The new files are written beside the old ones, and one append to the log
    switches every label to them.  If anything fails before that, all labels can
    still be restored as they were.  Then the old folders go, if this process
    wrote them; the others are returned, for whoever owns them to remove.
    Returns the commit records and those folders.
    """
    found = {label: current_version(spark, dest, label) for label in contents}
    unknown = sorted(label for label, version in found.items() if version is None)
    if unknown:
        raise UnknownSnapshot(f"no complete snapshots {unknown} in {dest}")
    log = read_log(spark, dest)
    old = log.where(F.col("label").isin(*contents)).select("version").distinct().collect()
    building = log.where(F.col("base").isin([r["version"] for r in old]) & ~F.col("label").isin(*contents)).select("label").first()
    if building:
        raise ValueError(f"snapshot {building['label']} builds on one of {sorted(contents)}; replace it with them")
    versions = {label: f"{label}/{uuid.uuid4().hex[:12]}" for label in contents}
    paths = {label: _write_versioned(tables, f"{dest}/{versions[label]}") for label, tables in contents.items()}
    log = _commit(spark, dest, [(versions[label], label, _row_counts(spark, paths[label]), {}) for label in contents])
    left = []
    for folder in sorted(f"{dest}/{row['version']}" for row in old):
        if folder in _own_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _own_folders.discard(folder)
        else:
            left.append(folder)
    return log, left


def restore_snapshot(
    spark: SparkSession, current: dict[str, DataFrame], dest: str, label: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Tables after restoring a snapshot, and the change log stored with it.

    Takes the named label, or the most recently completed snapshot.  Each
    table the snapshot holds replaces the current one; the others stay.  An
    unknown or incomplete label raises ``UnknownSnapshot`` and changes
    nothing.
    """
    version = current_version(spark, dest, label)
    if version is None:
        raise UnknownSnapshot(f"no complete snapshot {label!r} in {dest}")
    saved = read_version(spark, dest, version)
    changes = saved.pop(CHANGES, None)
    restored = dict(current)
    restored.update(saved)
    return restored, changes


def file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and bytes of a table's Parquet files, from their listing; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    stats = files.load(path).agg(F.count("path").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    return tuple(stats.first())


def compact_tables(
    spark: SparkSession,
    locations: dict[str, str],
    store: str,
    exclude: tuple[str, ...] | list[str] = (),
    target_bytes: int = 128 * 1024 * 1024,
    sort_by: dict[str, str] | None = None,
) -> DataFrame:
    """Rewrite each table outside ``exclude`` into files of about ``target_bytes``.

    The new files are published together as a new version of ``store``; the
    input files stay.  Rows are unchanged as a multiset.  A table in ``sort_by``
    is ordered by that column, so that the files' statistics let a purge or a
    lookup of a few keys skip most of them; the others are merged with
    ``coalesce``, which needs no shuffle.  Returns ``(table_name, rows,
    files_before, files_after)``.
    """
    sort_by = sort_by or {}
    before = {name: file_stats(spark, path) for name, path in locations.items()}
    merged = {}
    for name, path in locations.items():
        if name in exclude:
            continue
        files, size = before[name]
        n = max(1, math.ceil(size / target_bytes))
        df = spark.read.parquet(path)
        if name in sort_by:
            merged[name] = df.repartitionByRange(n, sort_by[name]).sortWithinPartitions(sort_by[name])
        else:
            merged[name] = df.coalesce(min(n, max(files, 1)))
    rows = _row_counts(spark, {name: path for name, path in locations.items() if name in exclude}) if exclude else {}
    after = {name: before[name][0] for name in rows}
    if merged:
        rows |= {r["table_name"]: r["rows"] for r in publish_tables(merged, store).collect()}
        version = current_version(spark, store)
        after |= {name: file_stats(spark, f"{store}/{version}/{name}")[0] for name in merged}
    out = [(name, int(rows[name]), before[name][0], after[name]) for name in locations]
    return spark.createDataFrame(out, "table_name string, rows bigint, files_before bigint, files_after bigint")

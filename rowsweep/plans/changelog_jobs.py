"""Jobs over the account change log: replay, audits and arrival statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import op_kind
from rowsweep.operators import changelog as cl
from rowsweep.session import fresh_dir, stored
from rowsweep.sources.tables import read_table
from rowsweep.sources.versions import publish_tables, read_current

AUDIT_MOMENT = dt.datetime(2025, 6, 30, 23, 59, 59)
LOG_HORIZON = dt.datetime(2027, 1, 1)
LATENESS_SECONDS = 3600
KEEP_CHANGES_FROM = dt.datetime(2026, 1, 1)
#: What a replay publishes: the accounts, the last change of each, and the log position that they include.
REPLAYED, LAST_CHANGES, POSITION = "accounts_replayed", "account_last_changes", "replay_position"
LAST_COLUMNS = ("account_id", "ts", "seq", "op", "name", "status")
DELAY_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_changes")


def replay_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply the change log to the account table, publish the result and return it.

    The last change of each account and the log position reached are published
    with it.  With a ``store`` that holds them, only changes after that position
    are read; one that happened long ago but arrived late is among them, and
    wins or loses by its own time.  The result equals a replay of the whole log.
    """
    accounts, changes = read_table(spark, tables_dir, "accounts"), _changes(spark, tables_dir)
    store = store or fresh_dir(spark, "replay")
    before = read_current(spark, store)
    position = before[POSITION].first()["seq"] if POSITION in before else None
    if position is not None:
        changes = changes.where(F.col("seq") > position)
    reached = changes.agg(F.max("seq")).first()[0]
    last = changes if position is None else changes.select(*LAST_COLUMNS).unionByName(before[LAST_CHANGES].select(*LAST_COLUMNS))
    last = stored(cl.winners(last), "changes")
    reached = spark.createDataFrame([(position if reached is None else reached,)], "seq long")
    publish_tables({REPLAYED: cl.replay(accounts, last), LAST_CHANGES: last, POSITION: reached}, store)
    return read_current(spark, store)[REPLAYED]


def dedup_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log position; redelivered copies removed, text untouched."""
    return cl.dedup_changes(_changes(spark, tables_dir))


def compact_change_log(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = KEEP_CHANGES_FROM, store: str | None = None
) -> DataFrame:
    """Shorten the change log to what restores from ``cutoff`` on need, and publish it in place of the old one.

    If the run fails, the old log stays current.  Compacting again removes nothing.
    """
    store = store or fresh_dir(spark, "changelog")
    short = cl.shortened(_changes(spark, tables_dir), F.lit(cutoff).cast("timestamp_ntz"))
    publish_tables({"account_changes": short}, store)
    return read_current(spark, store)["account_changes"]


def late_changes(spark: SparkSession, tables_dir: str, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Changes that arrived more than the allowed lateness after they happened."""
    return cl.late_changes(_changes(spark, tables_dir), lateness_seconds)


def account_state_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = AUDIT_MOMENT) -> DataFrame:
    """Each account's state at a past moment, from the change log alone."""
    return cl.state_as_of(_changes(spark, tables_dir), F.lit(moment).cast("timestamp_ntz"))


def status_durations(spark: SparkSession, tables_dir: str, horizon: dt.datetime = LOG_HORIZON) -> DataFrame:
    """Seconds each account spent in each status, from consecutive changes."""
    return cl.status_durations(_changes(spark, tables_dir), F.lit(horizon).cast("timestamp_ntz"))


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct accounts changed per day (HyperLogLog sketches).

    A sketch remembers the hashes themselves while they are few, so quiet days
    are counted exactly.  On busy ones 2^14 registers, 16 KB, give a relative
    standard deviation below 1 %, so every estimate lies well within 5 %.
    """
    c = _changes(spark, tables_dir)
    sketch = F.hll_sketch_agg("account_id", log2_registers)
    return c.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_estimate(sketch).cast("double").alias("accounts"))


def ingest_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 20_000) -> DataFrame:
    """Quantiles of arrival delay in seconds, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; ``accuracy`` 20,000 bounds the rank error to 1/20,000.
    """
    c = cl.dedup_changes(_changes(spark, tables_dir))
    delay = cl.micros_between(F.col("ts"), F.col("ingested_at")).cast("double") / F.lit(1e6)
    qs = list(DELAY_QUANTILES)
    est = c.select(F.percentile_approx(delay, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("delay_seconds"))
    return est.select(F.explode(pairs).alias("z")).select("z.q", "z.delay_seconds")


def daily_change_counts_batch(changes: DataFrame) -> DataFrame:
    """Changes and distinct accounts per (day, kind of change), duplicates once."""
    c = cl.dedup_changes(changes).select(F.to_date("ts").alias("day"), op_kind("op").alias("op"), "account_id")
    return c.groupBy("day", "op").agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("account_id").alias("accounts"))

"""Account change log: deduplication, replay and time-based views.

Each change row carries the full new state of one account (or its
deletion) at ``ts``; ``seq`` is its log position, and rows with the same
``seq`` are redelivered copies.  The winner for an account is its change
with the largest ``(ts, seq)``, whatever order the rows arrived in.

Winners are found with a grouped ``max`` over a struct ordered by
``(ts, seq)`` instead of a window: the aggregate combines map-side, so an
account holding a large share of the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsweep.functions.keys import op_kind
from rowsweep.session import stored

DELETE = "delete"


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``, columns unchanged (copies are identical)."""
    return changes.dropDuplicates(["seq"])


def normalized(changes: DataFrame) -> DataFrame:
    """Distinct changes with ``op`` trimmed and lower-cased."""
    return dedup_changes(changes).withColumn("op", op_kind("op"))


def winners(changes: DataFrame) -> DataFrame:
    """The last change per account: ``(account_id, ts, seq, op, name, status)``.

    Repeats of a ``seq`` do not change a maximum, so this needs no prior
    deduplication.
    """
    best = F.max(F.struct("ts", "seq", op_kind("op").alias("op"), "name", "status")).alias("w")
    return changes.groupBy("account_id").agg(best).select(
        "account_id", "w.ts", "w.seq", "w.op", "w.name", "w.status"
    )


def shortened(changes: DataFrame, cutoff: Column) -> DataFrame:
    """The changes from ``cutoff`` on, and the last earlier one of each account.

    Replaying them gives the same accounts as the whole log, and the same state
    at any moment from the cut-off on.  A delete that comes last stays, as an
    older account table may still hold the account.
    """
    columns = ["ts", "seq", *(c for c in changes.columns if c not in ("ts", "seq"))]
    last = changes.where(F.col("ts") < cutoff).groupBy("account_id").agg(F.max(F.struct(*columns)).alias("last"))
    return dedup_changes(changes.where(F.col("ts") >= cutoff)).unionByName(last.select("last.*"))


def replay(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to ``base (id, name, status)``.

    The last change per account wins; a final delete removes the account;
    other winners set name and status (nulls included), inserting accounts
    the base lacks.  Accounts without changes keep their values.
    """
    w = winners(changes)
    untouched = base.select("id", "name", "status").join(
        w.select(F.col("account_id").alias("id")), "id", "left_anti"
    )
    applied = w.where(F.col("op") != DELETE).select(F.col("account_id").alias("id"), "name", "status")
    return untouched.unionByName(applied)


def replay_rows(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Whole account rows after the log: ``name`` and ``status`` are the log's, other columns stay.

    An account that only the log knows has nulls in them.
    """
    states = replay(accounts, changes).select(F.col("id"), F.col("name"), F.col("status"))
    rest = accounts.drop("name", "status").withColumnRenamed("id", "__id")
    return states.join(rest, F.col("id") == F.col("__id"), "left").select(*accounts.columns)


def state_as_of(changes: DataFrame, moment: Column) -> DataFrame:
    """Each account's state after the changes with ``ts`` at or before ``moment``."""
    w = winners(changes.where(F.col("ts") <= moment))
    return w.where(F.col("op") != DELETE).select(
        "account_id", "name", "status", F.col("ts").alias("changed_at")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def late_changes(changes: DataFrame, lateness_seconds: int) -> DataFrame:
    """Distinct changes that arrived more than ``lateness_seconds`` after ``ts``."""
    delay = micros_between(F.col("ts"), F.col("ingested_at"))
    return (
        dedup_changes(changes.where(delay > F.lit(lateness_seconds * 1_000_000)))
        .select("seq", "account_id", "ts", F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    )


def with_next_ts(changes: DataFrame, key: str = "account_id") -> DataFrame:
    """Add ``next_ts``: the ts of the key's next change by ``(ts, seq)``.

    A window over a whole account would sort all of a hot account's changes
    in one task.  Instead the changes are range-partitioned by ``(key, ts,
    seq)``, so a large account spans several partitions; each partition
    finds the next change within its part of an account, and the last row
    of a part looks up the first change of the account's next part in a
    small table with one row per (account, partition).  The ranged rows are
    stored first, so that both branches see the same partitions.
    """
    c = stored(changes.repartitionByRange(key, "ts", "seq").withColumn("__part", F.spark_partition_id()), "intervals")
    in_part = Window.partitionBy(key, "__part").orderBy("ts", "seq")
    c = c.withColumn("__next", F.lead("ts").over(in_part))
    parts = c.groupBy(key, "__part").agg(F.min(F.struct("ts", "seq")).alias("__first"))
    following = Window.partitionBy(key).orderBy("__part")
    parts = parts.select(key, "__part", F.lead(F.col("__first.ts")).over(following).alias("__next_part_ts"))
    return (
        c.join(parts, [key, "__part"], "left")
        .withColumn("next_ts", F.coalesce("__next", "__next_part_ts"))
        .drop("__part", "__next", "__next_part_ts")
    )


def status_durations(changes: DataFrame, horizon: Column) -> DataFrame:
    """Seconds and intervals per (account, status) from consecutive changes.

    Each non-delete change with a status starts an interval that lasts until
    the account's next change, or until ``horizon`` for the last one.
    """
    c = with_next_ts(normalized(changes))
    end = F.coalesce(F.col("next_ts"), horizon)
    secs = F.floor(micros_between(F.col("ts"), end) / F.lit(1_000_000))
    return (
        c.where((F.col("op") != DELETE) & F.col("status").isNotNull())
        .groupBy("account_id", "status")
        .agg(F.sum(secs).cast("bigint").alias("seconds"), F.count(F.lit(1)).alias("intervals"))
    )

"""Undo a purge: bring customers back from a snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.operators.differences import equal_rows
from rowsweep.plans.purge_jobs import first_column_text, purge_by_numbers
from rowsweep.session import fresh_dir, run_together, stored
from rowsweep.sources.tables import CUSTOMER_TABLES
from rowsweep.sources.versions import publish_tables


def restore_outcome(status: DataFrame) -> DataFrame:
    """``(key, status, message)`` for each requested number, from what a purge of the snapshot says about it.

    ``skipped`` numbers are those that a purge refuses, with the reason;
    ``unknown`` ones have no row in the snapshot; the others were ``found``.
    """
    had = lambda outcome: F.bool_or(F.col("status") == outcome)
    word = F.when(had("error"), "skipped").when(had("purged"), "found").otherwise("unknown")
    return status.groupBy("key").agg(word.alias("status"), F.max("message").alias("message"))


def restore_customers(
    spark: SparkSession, current: dict[str, DataFrame], snapshot: dict[str, DataFrame], numbers: DataFrame, store: str | None = None
) -> DataFrame:
    """Bring back account ``numbers`` (``key``) purged by mistake, and leave all other rows alone.

    Wanted are the rows that a purge of these numbers would delete from
    ``snapshot``.  Those with an id that no current row has return as they were,
    in all their copies; rows that are still there keep what has changed since.
    Logins have no id, so one returns if no current login equals it.  A second
    run therefore restores nothing.

    All completed tables are published together, with the outcome for each
    number as ``restore_status``.  Returns ``(table_name, row_key, copies)`` of
    the restored rows.
    """
    held = {t: snapshot[t] for t in CUSTOMER_TABLES}
    wanted = purge_by_numbers(spark, held, numbers)

    def missing(table: str) -> DataFrame:
        old, now = wanted.splits[table].deleted, current[table]
        columns = old.columns if table == "logins" else ["lid" if table == "service_nodes" else "id"]
        return stored(old.join(now, equal_rows(old, now, columns), "left_anti"), "restored")

    restored = run_together({t: (lambda t=t: missing(t)) for t in CUSTOMER_TABLES})
    complete = {t: current[t].unionByName(rows, allowMissingColumns=True) for t, rows in restored.items()}
    publish_tables(complete | {"restore_status": restore_outcome(wanted.status)}, store or fresh_dir(spark, "restore"))
    parts = [rows.select(F.lit(t).alias("table_name"), first_column_text(t).alias("row_key")) for t, rows in restored.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("copies"))

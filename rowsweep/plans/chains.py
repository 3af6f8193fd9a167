"""Chains of jobs, each starting from exactly what the one before it published."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.plans.purge_jobs import row_counts
from rowsweep.sources.versions import publish_tables, read_log, read_version

#: Takes all tables as the steps before it left them, and returns those to publish.
Step = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def run_chain(spark: SparkSession, tables: dict[str, DataFrame], steps: list[Step], store: str, name: str) -> DataFrame:
    """Run ``steps`` in order, publishing a version of ``store`` after each.

    A step reads ``tables`` with the versions that the chain's own earlier steps
    published, whatever else was published meanwhile.  Versions carry the
    chain's ``name`` and the step's number, so a chain that stopped goes on with
    its first unfinished step when it is run again; ``tables`` must then be as
    they were.  Returns ``(run, table_name, rows_before, rows_after)`` for every
    step and every table that any step publishes.
    """
    label = lambda run: f"{name}/{run}"
    state, done = dict(tables), {}
    for row in read_log(spark, store).where(F.col("label").isin(*(label(i) for i in range(1, len(steps) + 1)))).collect():
        done.setdefault(row["label"], (row["version"], {}))[1][row["table_name"]] = row["rows"]
    counts = []
    for run, step in enumerate(steps, 1):
        if label(run) not in done:
            published = publish_tables(step(state), store, label(run)).collect()
            version = read_log(spark, store).where(F.col("label") == label(run)).select("version").first()[0]
            done[label(run)] = version, {r["table_name"]: r["rows"] for r in published}
        version, rows = done[label(run)]
        state |= read_version(spark, store, version)
        counts.append(rows)
    changed = [t for t in tables if any(t in rows for rows in counts)]
    before, out = row_counts({t: tables[t] for t in changed}), []
    for run, rows in enumerate(counts, 1):
        after = {t: rows.get(t, before[t]) for t in changed}
        out += [(run, t, before[t], after[t]) for t in changed]
        before = after
    return spark.createDataFrame(out, "run int, table_name string, rows_before bigint, rows_after bigint")

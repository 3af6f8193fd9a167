"""Session helpers: the shared work folder, stored stages and concurrent steps.

Jobs that write (published table versions, snapshots, streams' state)
place their output under a work folder.  On a cluster that folder must be
shared storage, so it is taken from the session: ``rowsweep.work.dir`` if
set, else the folder named by ``spark.checkpoint.dir``.  Only a local-mode
session that names neither gets a private scratch folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "rowsweep.work.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The folder Spark checkpoints into, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowsweep-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Base folder for everything rowsweep jobs write."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/rowsweep-work"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no earlier run has used, under the work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table under the work folder and read it back.

    The returned frame's plan is a file scan: it is short however long the
    derivation was, a lost executor recomputes nothing before it, and the
    planner knows its size from the files.  Iterative jobs store each
    round's state this way, and key sets that several tables reuse.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a join side that is never broadcast.

    For tables of ids and hashes that grow with the input.  The planner judges a
    stored table by its compressed files, and one that just passes as small takes
    many times that in the driver, once for each join of an iterative job.
    """
    return df.hint("merge")


def run_together(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent driver-side steps at once and return their results.

    Each step submits its own Spark jobs; Spark schedules jobs from several
    threads concurrently, so small independent jobs (one write per table,
    two unrelated walks) overlap instead of queueing.  The first error is
    raised after every step has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        results, error = {}, None
        for k, fut in futures.items():
            try:
                results[k] = fut.result()
            except Exception as exc:
                error = error or exc
    if error is not None:
        raise error
    return results

"""Exactly-once results for ``foreachBatch`` sinks.

Each micro-batch publishes its tables as one version of a table store,
labelled with the batch's epoch.  A batch replayed after a restart finds its
label already committed and writes nothing, so results are never doubled;
a batch that failed half way has no commit record and is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.sources.versions import publish_tables, read_log


def epoch_label(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def committed(spark: SparkSession, store: str) -> DataFrame:
    """``(label, version, table_name)`` of every committed epoch, newest commit per label."""
    log = read_log(spark, store).where(F.col("label").startswith("epoch-"))
    latest = log.groupBy("label").agg(F.max(F.struct("committed_at", "version")).alias("m"))
    return log.join(latest.select("label", F.col("m.version").alias("version")), ["label", "version"]).select(
        "label", "version", "table_name"
    )


def is_committed(spark: SparkSession, store: str, epoch_id: int) -> bool:
    return read_log(spark, store).where(F.col("label") == epoch_label(epoch_id)).limit(1).count() > 0


def skip_committed(store: str, epoch_id: int, batch: DataFrame) -> bool:
    """Whether a batch was published before a restart.

    If so its rows are read to the end all the same: that is what brings the
    stream's state forward, and Spark refuses to go on from a batch without it.
    """
    if not is_committed(batch.sparkSession, store, epoch_id):
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True


def commit_epoch(store: str, epoch_id: int, tables: dict[str, DataFrame]) -> None:
    publish_tables(tables, store, label=epoch_label(epoch_id))


def read_all(spark: SparkSession, store: str, table: str, schema) -> DataFrame:
    """The union of one table over every committed epoch (empty if none)."""
    paths = [
        f"{store}/{r['version']}/{table}"
        for r in committed(spark, store).where(F.col("table_name") == table).select("version").collect()
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_or(spark: SparkSession, store: str, table: str, default: DataFrame) -> DataFrame:
    """The latest committed version of ``table``, or ``default`` before any commit."""
    found = read_latest(spark, store, table)
    return default if found is None else found


def read_latest(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """One table as committed by the most recent epoch that wrote it."""
    rows = (
        read_log(spark, store).where(F.col("label").startswith("epoch-") & (F.col("table_name") == table))
        .orderBy(F.col("label").desc(), F.col("committed_at").desc()).select("version").limit(1).collect()
    )
    return spark.read.parquet(f"{store}/{rows[0]['version']}/{table}") if rows else None


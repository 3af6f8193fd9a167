"""Replays that go on from a log position, and compaction that orders rows for later purges."""

import pytest
from pyspark.sql import functions as F

from rowsweep.operators.changelog import replay
from rowsweep.plans import changelog_jobs
from rowsweep.sources.tables import PURGE_KEYS, read_tables
from rowsweep.sources.versions import compact_tables, read_current


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, f"{data_root}/sf0.01", ("accounts", "account_changes", "invoices"))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_second_replay_reads_only_newer_changes(spark, tables, tmp_path):
    store, folder = str(tmp_path / "store"), str(tmp_path / "tables")
    log = tables["account_changes"]
    middle = log.agg(F.percentile_approx("seq", 0.6)).first()[0]
    tables["accounts"].write.parquet(f"{folder}/accounts.parquet")
    log.where(F.col("seq") <= middle).write.parquet(f"{folder}/account_changes.parquet")
    first = changelog_jobs.replay_changes(spark, folder, store)
    assert same(first, replay(tables["accounts"], log.where(F.col("seq") <= middle)))
    # Applied changes are now damaged on purpose, to see that nothing reads them again.
    newer = log.where(F.col("seq") > middle)
    assert not newer.join(log.where(F.col("seq") <= middle).groupBy("account_id").agg(F.max("ts").alias("t")), "account_id").where("ts < t").isEmpty()
    damaged = log.where(F.col("seq") <= middle).withColumn("name", F.lit("damaged")).withColumn("ts", F.to_timestamp_ntz(F.lit("2099-01-01 00:00:00")))
    damaged.unionByName(newer).write.mode("overwrite").parquet(f"{folder}/account_changes.parquet")
    second = changelog_jobs.replay_changes(spark, folder, store)
    assert same(second, replay(tables["accounts"], log))
    assert same(changelog_jobs.replay_changes(spark, folder, store), second)  # nothing new


def rows_read(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_a_lookup_reads_fewer_rows_after_compaction(spark, tables, tmp_path):
    small, store = str(tmp_path / "small"), str(tmp_path / "store")
    tables["invoices"].repartition(20).write.parquet(small)
    customer = tables["invoices"].agg(F.max("customer_id")).first()[0]
    done = compact_tables(spark, {"invoices": small}, store, target_bytes=60_000, sort_by=PURGE_KEYS).first()
    compacted = read_current(spark, store)["invoices"]
    assert 1 < done["files_after"] < done["files_before"]
    assert same(compacted, tables["invoices"])
    before, after = (rows_read(df.where(F.col("customer_id") == customer)) for df in (spark.read.parquet(small), compacted))
    assert after < before / 2

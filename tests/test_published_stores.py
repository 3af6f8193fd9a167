"""Jobs that start from what another one published, repeated runs, and estimates against exact values."""

import pytest
from pyspark.sql import functions as F

from rowsweep.plans import changelog_jobs, purge_jobs
from rowsweep.sources.keylist import write_key_list
from rowsweep.sources.tables import read_tables
from rowsweep.sources.versions import publish_tables, read_log


def test_a_second_purge_of_products_deletes_nothing(spark, sf001, tmp_path):
    store, articles = str(tmp_path / "store"), str(tmp_path / "articles")
    tables = read_tables(spark, sf001, ("shop_items", "catalog_items"))
    write_key_list(purge_jobs.sample_articles(tables["catalog_items"]), articles)
    publish_tables(tables, store)
    deleted = [
        purge_jobs.purge_products(spark, store, articles, store).agg(F.sum("rows_deleted")).first()[0] for _ in range(2)
    ]
    assert deleted[0] > 0 and deleted[1] == 0


def test_a_repeated_run_publishes_once_and_options_can_stay(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    run = lambda: purge_jobs.purge_customers(spark, sf001, store=store, run_id="monday", keep_options=True)
    first = {r["table_name"]: r["rows_deleted"] for r in run().collect()}
    assert first == {r["table_name"]: r["rows_deleted"] for r in run().collect()}
    assert read_log(spark, store).select("version").distinct().count() == 1
    assert first["accounts"] > 0 and first["account_options"] == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_daily_estimates_are_within_five_percent(spark, data_root, size):
    changes = spark.read.parquet(f"{data_root}/{size}/account_changes.parquet")
    exact = changes.groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("account_id").alias("n"))
    both = changelog_jobs.approx_daily_active_accounts(spark, f"{data_root}/{size}").join(exact, "day", "full")
    assert both.where("accounts IS NULL OR n IS NULL OR abs(accounts - n) > 0.05 * n").isEmpty()


def test_delay_quantiles_have_the_right_ranks(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/account_changes.parquet").distinct().toPandas()
    delays = (changes["ingested_at"] - changes["ts"]).dt.total_seconds()
    for row in changelog_jobs.ingest_delay_quantiles(spark, sf001).collect():
        assert (delays < row["delay_seconds"]).mean() - 0.001 <= row["q"] <= (delays <= row["delay_seconds"]).mean() + 0.001

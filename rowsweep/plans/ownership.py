"""Which rows belong to which customers, and jobs that need to know it for many of them.

A purge asks what goes with a set of accounts taken together.  Here each row is
listed with every owner whose purge alone would reach it, so that the answer for
any set of accounts can be put together later.  Few rows have several owners:
shared addresses, merging options chains, moved payments and repeated numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import id_key
from rowsweep.operators.split import keys_of
from rowsweep.operators.walk import at_or_below, paths_from
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.purge_jobs import RESELLER, first_column_text, row_counts, sample_numbers
from rowsweep.plans.seeds import keys_frame, select_by_key
from rowsweep.session import fresh_dir, stored
from rowsweep.sources.tables import CUSTOMER_TABLES, read_tables
from rowsweep.sources.versions import publish_tables, read_current

#: Table of a catalogue that every installation needs whole.
COMMON = "catalog_items"


def owned_rows(tables: dict[str, DataFrame], owners: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """``(table_name, row_key, owner, copies)``: each row with each of its owners.

    Several accounts may have one ``owner`` in common.  ``owners`` has ``(owner, id, number)``: an account's id, for all that hangs off
    the account, and its number, for its service trees; either may be null.
    ``copies`` counts rows with the same key.  Shops and their listings are
    included if ``tables`` has them.
    """
    owners = stored(owners.select("owner", "id", "number"), "owners")
    ids = owners.where(F.col("id").isNotNull()).select("owner", F.col("id").alias("of"))
    accounts = tables["accounts"].join(ids, F.col("id") == F.col("of"))
    accounts = stored(accounts.select("owner", "id", *cp.ADDRESS_COLS, "fk_account_options_id"), "owners")
    found = {"accounts": accounts.select(F.col("id").alias("key"), "owner")}

    named = accounts.select("owner", F.explode(F.array(*cp.ADDRESS_COLS)).alias("key")).where(F.col("key").isNotNull()).distinct()
    found["account_addresses"] = named.join(tables["account_addresses"].select(F.col("id").alias("key")), "key")

    if forest is None:
        forest = cp.label_forest(tables["service_nodes"], keys_of(owners, "number"))
    trees = forest.where(F.col("rooted")).select(F.col("lid").alias("key"), F.col("owner").alias("number"))
    found["service_nodes"] = trees.join(owners.select("owner", "number"), "number").select("key", "owner")

    heads = accounts.where(F.col("fk_account_options_id").isNotNull()).select("owner", F.col("fk_account_options_id").alias("start"))
    paths, _ = paths_from(tables["account_options"], "id", "fk_subaccount_options_id", heads.select(F.col("start").alias("key")))
    found["account_options"] = heads.join(paths, "start").select(F.col("node").alias("key"), "owner").distinct()

    invoices = tables["invoices"].join(ids, F.col("customer_id") == F.col("of")).select(F.col("id").alias("key"), "owner", "reference_number")
    invoices = stored(invoices, "owners")
    found["invoices"] = invoices.select("key", "owner")

    payments = tables["payments"].select("id", "fk_invoice_id", "new_invoice_id", "fk_original_payment_id")
    by = lambda rows, column, owned: rows.where(F.col(column).isNotNull()).join(owned, F.col(column) == F.col("key")).select(F.col("id"), "owner")
    paid = stored(by(payments, "fk_invoice_id", invoices.select("key", "owner")), "owners")
    moved = by(payments, "new_invoice_id", invoices.select("key", "owner"))
    reversed_ = by(payments.where(F.col("fk_invoice_id").isNull()), "fk_original_payment_id", paid.select(F.col("id").alias("key"), "owner"))
    found["payments"] = reduce(DataFrame.unionByName, [paid, moved, reversed_]).distinct().withColumnRenamed("id", "key")

    references = invoices.where(F.col("reference_number").isNotNull()).select("reference_number", "owner").distinct()
    billed = tables["payment_transactions"].where(F.col("transaction_reference_type") == "1")
    found["payment_transactions"] = billed.join(references, F.col("transaction_reference") == F.col("reference_number")).select(
        F.col("id").alias("key"), "owner"
    )
    if "shops" in tables:
        shops = tables["shops"].join(ids, F.col("fk_reseller_id") == F.col("of")).select(F.col("id").alias("key"), "owner")
        found["shops"] = shops
        found["shop_items"] = tables["shop_items"].select("id", "fk_shop_id").join(shops, F.col("fk_shop_id") == F.col("key")).select(
            F.col("id").alias("key"), "owner"
        )
    logins = tables["logins"].groupBy(first_column_text("logins").alias("row_key")).agg(F.count(F.lit(1)).alias("copies"))
    logins = logins.join(ids.select("owner", id_key("of").alias("row_key")).distinct(), "row_key")
    parts = [
        df.select(F.lit(t).alias("table_name"), F.col("key").cast("string").alias("row_key"), "owner", F.lit(1).cast("long").alias("copies"))
        for t, df in found.items()
    ]
    parts.append(logins.select(F.lit("logins").alias("table_name"), "row_key", "owner", "copies"))
    return reduce(DataFrame.unionByName, parts)


def count_impacts(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Record what a purge of each account number would delete, so that dry runs need not read the tables.

    Publishes ``impact_counts`` (rows that only this number reaches, per table),
    ``impact_shared`` (the few rows that several numbers reach, each with all of
    them) and ``impact_refused`` (numbers that a purge refuses).
    """
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    held = keys_of(tables["accounts"], "name").unionByName(keys_of(tables["service_nodes"], "fk_account_id"))
    seeds, refused = cp.resolve_numbers(tables["accounts"], held)
    _, _, refused, forest = cp.accept_seeds(tables["service_nodes"], seeds, refused)
    able = seeds.join(refused.df, "key", "left_anti").select(F.col("key").alias("owner"), "id", F.col("key").alias("number"))
    rows = stored(owned_rows(tables, able, forest), "owned")
    reached = rows.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("n"), F.min("owner").alias("owner"), F.first("copies").alias("copies"))
    counts = reached.where("n = 1").groupBy("owner", "table_name").agg(F.sum("copies").alias("rows"))
    shared = rows.join(reached.where("n > 1").select("table_name", "row_key"), ["table_name", "row_key"], "left_semi")
    return publish_tables({"impact_counts": counts, "impact_shared": shared, "impact_refused": refused.df}, store)


def recorded_impact(spark: SparkSession, store: str, numbers: DataFrame) -> DataFrame:
    """Rows each table would lose if ``numbers`` (``key``) were purged, from recorded counts alone."""
    recorded = read_current(spark, store)
    asked = numbers.select(F.col("key").alias("owner")).distinct()
    alone = recorded["impact_counts"].join(asked, "owner", "left_semi").select("table_name", "rows")
    shared = recorded["impact_shared"].join(asked, "owner", "left_semi").select("table_name", "row_key", "copies").distinct()
    lost = alone.unionByName(shared.select("table_name", F.col("copies").alias("rows"))).groupBy("table_name").agg(F.sum("rows").alias("lost"))
    names = spark.createDataFrame([(t,) for t in CUSTOMER_TABLES], "table_name string")
    return names.join(lost, "table_name", "left").select("table_name", F.coalesce("lost", F.lit(0)).alias("rows_deleted"))


def recorded_purge_impact(spark: SparkSession, tables_dir: str, numbers: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Record the impact of every account number, then answer a dry run from it."""
    store = store or fresh_dir(spark, "impact")
    count_impacts(spark, tables_dir, store)
    accounts = read_tables(spark, tables_dir, ("accounts",))["accounts"]
    return recorded_impact(spark, store, numbers if numbers is not None else sample_numbers(accounts, extra=(RESELLER,)))


def hand_over_reseller(
    spark: SparkSession, tables_dir: str, number: str = RESELLER, new_store: str | None = None, store: str | None = None
) -> DataFrame:
    """Move a reseller and all accounts below it to an installation of its own.

    ``new_store`` gets every row that these accounts have, with copies of rows
    that others have too, and the whole catalogue.  Only when it is complete is
    ``store`` published, the old installation without the rows that moved.
    Returns for each table the rows moved, shared and left.
    """
    tables = read_tables(spark, tables_dir, (*CUSTOMER_TABLES, "shops", "shop_items", COMMON))
    accounts = tables["accounts"]
    tops = accounts.join(keys_frame(spark, [number]), F.col("name") == F.col("key"), "left_semi").select(F.col("id").alias("key"))
    group = at_or_below(accounts, "id", "fk_parent_account_id", tops).select("key", F.lit(True).alias("going"))
    # Only two owners matter: the accounts that go, and those that stay.
    sides = accounts.select("id", F.col("name").alias("number")).join(group, F.col("id") == F.col("key"), "left")
    rows = owned_rows(tables, sides.select(F.coalesce("going", F.lit(False)).alias("owner"), "id", "number"))
    # One row for each key, however many accounts have it.
    rows = rows.groupBy("table_name", "row_key").agg(
        F.bool_or("owner").alias("going"), F.bool_or(~F.col("owner")).alias("needed"), F.first("copies").alias("copies")
    )
    rows = stored(rows.where("going").drop("going"), "moving")
    new, old = {COMMON: tables[COMMON]}, {COMMON: tables[COMMON]}
    for table in tables:
        if table != COMMON:
            keys = rows.where(F.col("table_name") == table).select(F.col("row_key").alias("__key"), "needed")
            new[table] = tables[table].join(keys, first_column_text(table) == F.col("__key"), "left_semi")
            old[table] = tables[table].join(keys.where("NOT needed"), first_column_text(table) == F.col("__key"), "left_anti")
    publish_tables(new, new_store or fresh_dir(spark, "handed-over"))
    publish_tables(old, store or fresh_dir(spark, "remaining"))
    totals = row_counts(tables)
    sums = rows.groupBy("table_name").agg(
        F.sum(F.when(~F.col("needed"), F.col("copies")).otherwise(0)).alias("moved"), F.sum(F.when(F.col("needed"), F.col("copies")).otherwise(0)).alias("shared")
    )
    found = {r["table_name"]: (r["moved"], r["shared"]) for r in sums.collect()}
    found[COMMON] = (0, totals[COMMON])
    counts = [(t, *found.get(t, (0, 0)), n - sum(found.get(t, (0, 0)))) for t, n in totals.items()]
    return spark.createDataFrame(counts, "table_name string, rows_moved bigint, rows_shared bigint, rows_left bigint")

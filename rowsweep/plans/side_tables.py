"""Purges of the side tables that hang off customers, products and users.

Several small tables are exported as one file; ``table_name`` says which one a
row is from, and ``id`` is unique in the file.  A purge therefore gathers the
ids of all rows to delete, and splits the file once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import id_key, username_key
from rowsweep.operators.split import KeySet, key_set, materialize, split_by_keys
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.purge_jobs import RESELLER, SAMPLE_SUFFIX, product_splits, purge_by_numbers, sample_articles
from rowsweep.plans.seeds import numbers_ending_with, select_by_key, with_extra_keys
from rowsweep.session import fresh_dir
from rowsweep.sources.tables import CUSTOMER_TABLES, read_tables
from rowsweep.sources.versions import publish_tables

PRODUCT_TABLES = (
    "item_price", "item_property", "renewal_period", "counter_type", "counter_range", "shop_item_shop_item_category",
)
USER_TABLES = {"users_roles": "role_rows", "users_membership": "membership_rows", "users_profile": "profile_rows"}


def naming(rows: DataFrame, table: str, column: str, keys: KeySet) -> DataFrame:
    """``(key, table_name)``: ids of one table's rows whose ``column`` is in ``keys``."""
    own = rows.where((F.col("table_name") == table) & F.col(column).isNotNull())
    return own.join(keys.side(), F.col(column) == F.col("key"), "left_semi").select(F.col("id").alias("key"), "table_name")


def product_side_tables(
    spark: SparkSession, tables_dir: str, numbers: DataFrame | None = None, store: str | None = None
) -> DataFrame:
    """Delete products with their prices, properties, periods, counters and listing categories.

    ``numbers`` (``key``) are article numbers; one that several items hold is an
    error and deletes nothing.  The kept rows are published with those of the
    catalogue and the shops, and with a status for each number.  Returns the
    rows deleted from and kept in each side table.
    """
    tables = read_tables(spark, tables_dir, ("catalog_items", "shop_items", "catalogue_side_rows"))
    side = tables.pop("catalogue_side_rows")
    numbers = numbers if numbers is not None else sample_articles(tables["catalog_items"])
    resolved = select_by_key(tables["catalog_items"], "article_number", "id", numbers)
    splits, (items,) = product_splits(tables, resolved.where(F.col("id").isNotNull()))
    periods = materialize(naming(side, "renewal_period", "fk_item_id", items))
    counters = materialize(naming(side, "counter_type", "fk_item_id", items))
    ranges = materialize(naming(side, "counter_range", "fk_counter_type_id", counters))
    found = [
        periods.df,
        counters.df,
        ranges.df,
        naming(side, "item_property", "fk_item_id", items),
        naming(side, "item_price", "fk_item_id", items),
        naming(side, "item_price", "fk_renewal_period_id", periods),
        naming(side, "item_price", "fk_counter_range_id", ranges),
        naming(side, "shop_item_shop_item_category", "fk_shop_item_id", key_set(splits["shop_items"].deleted, "id")),
    ]
    gone = materialize(reduce(DataFrame.unionByName, found).distinct())
    status = resolved.select(
        "key",
        F.when(F.col("ambiguous"), "error").when(F.col("id").isNull(), "not_found").otherwise("purged").alias("status"),
    )
    kept = {name: split.kept for name, split in splits.items()}
    kept["catalogue_side_rows"] = split_by_keys(side, "id", gone).kept
    publish_tables(kept | {"product_status": status}, store or fresh_dir(spark, "products"))
    return _counts(PRODUCT_TABLES, side, gone.df)


def purge_user_management(
    spark: SparkSession, tables_dir: str, numbers: DataFrame | None = None, store: str | None = None
) -> DataFrame:
    """Delete the users that purged accounts' login names name, with their roles, memberships and profiles.

    Names are matched in two ways, each on the input: ``ignore_case`` also
    ignores trailing spaces, ``exact`` compares bytes.  Each way publishes its
    kept rows to a store of its own under ``store``.  Returns one row for each
    way and deleted user, with the rows that go with it.
    """
    tables = read_tables(spark, tables_dir, ("accounts", "logins", "user_side_rows"))
    side = tables["user_side_rows"]
    numbers = numbers if numbers is not None else numbers_ending_with(tables["accounts"], "name", SAMPLE_SUFFIX)
    accounts = key_set(select_by_key(tables["accounts"], "name", "id", numbers), id_key("id"))
    logins = tables["logins"].join(accounts.side(), id_key("fk_account_id") == F.col("key"), "left_semi")
    users = side.where(F.col("table_name") == "users")
    counts = side.where(F.col("table_name").isin(*USER_TABLES)).groupBy("user_id").agg(
        *(F.count(F.when(F.col("table_name") == t, 1)).alias(c) for t, c in USER_TABLES.items())
    )
    store = store or fresh_dir(spark, "users")
    results = []
    for matching, form in {"ignore_case": username_key, "exact": F.col}.items():
        names = key_set(logins, form("username"))
        deleted = users.join(names.side(), form("user_name") == F.col("key"), "left_semi").select("id", "user_name")
        ids = key_set(deleted, "id")
        gone = materialize(reduce(DataFrame.unionByName, [ids.df, *(naming(side, t, "user_id", ids).select("key") for t in USER_TABLES)]))
        publish_tables({"user_side_rows": split_by_keys(side, "id", gone).kept}, f"{store}/{matching}")
        results.append(
            deleted.join(counts, F.col("id") == F.col("user_id"), "left").select(
                F.lit(matching).alias("matching"), F.col("id").alias("user_id"), "user_name",
                *(F.coalesce(c, F.lit(0)).alias(c) for c in USER_TABLES.values()),
            )
        )
    return reduce(DataFrame.unionByName, results)


def purge_side_tables(
    spark: SparkSession, tables_dir: str, numbers: DataFrame | None = None, store: str | None = None
) -> DataFrame:
    """Delete the orders, subscriptions, mailings, requests, commands and logs of purged customers.

    ``numbers`` (``key``) are account numbers, by default those in the billing
    log that end in 3 and the large reseller.  A number that the customer purge
    would refuse keeps its rows; ``side_status`` lists it with the reason.  That
    table and the kept rows of both files and of the gateway transactions are
    published together.  Returns the rows deleted from and kept in each of the
    18 tables.  ``purge_customers(side_tables=True)`` removes the customers in
    the same publication.
    """
    files = ("payment_transactions", "billing_side_rows", "provisioning_side_rows")
    tables = read_tables(spark, tables_dir, ("accounts", "invoices", "service_nodes", *files))
    billing = tables["billing_side_rows"]
    if numbers is None:
        numbers = with_extra_keys(numbers_ending_with(billing.where(F.col("table_name") == "log_data"), "account_id", SAMPLE_SUFFIX), [RESELLER])
    seeds, refused = cp.resolve_numbers(tables["accounts"], numbers)
    ids, owners, refused, forest = cp.accept_seeds(tables["service_nodes"], seeds, refused)
    invoices = key_set(split_by_keys(tables["invoices"], "customer_id", ids).deleted, "id")
    nodes = key_set(cp.reached_nodes(forest, owners.df), "lid")
    gone = cp.side_rows(tables, ids.df, owners.df, invoices.df, nodes.df)
    kept = {t: cp.without_rows(tables[t], gone, t if t == "payment_transactions" else None) for t in files}
    status = seeds.select("key").distinct().join(refused.df, "key", "left").select(
        "key", F.when(F.col("why").isNull(), "purged").otherwise("error").alias("status"), F.col("why").alias("message")
    )
    publish_tables(kept | {"side_status": status}, store or fresh_dir(spark, "side"))
    names = [tables[t].select("table_name") for t in files[1:]] + [tables[files[0]].select(F.lit(files[0]).alias("table_name"))]
    return _counts(cp.SIDE_TABLES, reduce(DataFrame.unionByName, names), gone)


def _counts(names: tuple[str, ...], rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``(table_name, rows_deleted, rows_kept)`` for each of ``names``, zeros included."""
    lost = F.coalesce("d", F.lit(0))
    return (
        rows.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
        .join(rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")), "table_name", "left")
        .join(gone.groupBy("table_name").agg(F.count(F.lit(1)).alias("d")), "table_name", "left")
        .select("table_name", lost.alias("rows_deleted"), (F.coalesce("n", F.lit(0)) - lost).alias("rows_kept"))
    )


def compare_purge_profiles(spark: SparkSession, tables_dir: str, numbers: DataFrame | None = None) -> DataFrame:
    """What a customer purge removes and keeps under each profile, before choosing one.

    The profiles differ in options chains and in how they find users, so the
    purge is planned once, and each user row gets a mark for each profile that
    deletes it.  Nothing is published.
    """
    tables = read_tables(spark, tables_dir, (*CUSTOMER_TABLES, "user_side_rows"))
    users = tables.pop("user_side_rows").where(F.col("table_name").isin("users", "users_roles"))
    numbers = numbers if numbers is not None else numbers_ending_with(tables["accounts"], "name", SAMPLE_SUFFIX)
    result = purge_by_numbers(spark, tables, numbers)
    profiles = F.explode(F.array(*map(F.lit, cp.PROFILES))).alias("profile")
    keeping = [name for name, profile in cp.PROFILES.items() if not profile.delete_options]
    one = F.count(F.lit(1)).alias("n")
    count = lambda frames: reduce(DataFrame.unionByName, [df.agg(one).select(F.lit(t).alias("table_name"), "n") for t, df in frames.items()])
    deleted = count({t: result.splits[t].deleted for t in tables}).select("table_name", profiles, "n")
    deleted = deleted.where(~((F.col("table_name") == "account_options") & F.col("profile").isin(keeping)))
    marks = cp.user_marks(users, result.splits["logins"].deleted, cp.PROFILES).groupBy("table_name", "profile").agg(one)
    everything = count(tables | {t: users.where(F.col("table_name") == t) for t in ("users", "users_roles")})
    lost = deleted.unionByName(marks).withColumnRenamed("n", "rows_deleted")
    return everything.select("table_name", profiles, "n").join(lost, ["table_name", "profile"], "left").select(
        "profile", "table_name", F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"),
        (F.col("n") - F.coalesce("rows_deleted", F.lit(0))).alias("rows_kept"),
    )

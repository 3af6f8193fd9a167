"""Runnable purge jobs over a folder of platform tables.

Every job takes ``(spark, tables_dir)`` and keyword parameters; the
defaults describe a sample run over an export (account numbers ending in
``3`` plus a few named ones).  Jobs that change tables write the kept rows
as one new version of a table store under the session's work folder and
report per-table counts; the dry runs write nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import id_key
from rowsweep.operators.split import Split, key_set, keys_of, materialize, split_by_keys
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.seeds import (
    numbers_ending_with,
    select_all,
    select_all_except,
    select_by_key,
    select_by_mask,
    select_child_accounts,
    with_extra_keys,
)
from rowsweep.session import fresh_dir, stored
from rowsweep.sources.keylist import read_key_list, write_key_list
from rowsweep.sources.tables import ALL_TABLES, CUSTOMER_TABLES, read_tables
from rowsweep.sources.versions import publish_tables, read_log

SAMPLE_SUFFIX = "3"
RESELLER = "100001"
UNKNOWN_NUMBER = "0000000"


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t, df in tables.items()]
    return {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def counts_frame(spark: SparkSession, before: dict[str, int], kept: dict[str, int]) -> DataFrame:
    rows = [(t, before[t] - kept[t], kept[t]) for t in before]
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_kept bigint")


def publish_splits(
    spark: SparkSession, inputs: dict[str, DataFrame], splits: dict[str, Split], extra: dict[str, DataFrame] | None = None,
    store: str | None = None,
) -> tuple[DataFrame, str]:
    """Publish the kept rows of every table together; return per-table counts."""
    store = store or fresh_dir(spark, "purge")
    to_publish = {t: splits[t].kept for t in inputs}
    to_publish.update(extra or {})
    published = {r["table_name"]: r["rows"] for r in publish_tables(to_publish, store).collect()}
    before = row_counts(inputs)
    return counts_frame(spark, before, {t: published[t] for t in inputs}), store


def sample_numbers(accounts: DataFrame, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER, UNKNOWN_NUMBER)) -> DataFrame:
    """Distinct account numbers ending in ``suffix`` plus some named ones."""
    return with_extra_keys(numbers_ending_with(accounts, "name", suffix), list(extra))


def purge_by_numbers(
    spark: SparkSession, tables: dict[str, DataFrame], numbers: DataFrame, keep_options: bool = False
) -> cp.PurgeResult:
    seeds, refused = cp.resolve_numbers(tables["accounts"], numbers)
    return cp.purge_customers(tables, seeds, refused, keep_options=keep_options)


def purge_customers(
    spark: SparkSession, tables_dir: str, numbers_file: str | None = None, store: str | None = None,
    run_id: str | None = None, keep_options: bool = False, profile: str | None = None, side_tables: bool = False,
) -> DataFrame:
    """Purge the account numbers listed in a key file, across all twelve tables.

    Without ``numbers_file`` the sample numbers are written to a key file
    first.  Kept rows of every table are published as one version, with a
    ``purge_status`` table (outcome per number and namespace).  With a
    ``run_id`` already committed to ``store``, the recorded counts are
    returned and nothing is published again, so a rerun after a stop
    publishes exactly once.

    ``keep_options`` leaves billing options chains in place, for platforms that
    share them between accounts.  A ``profile`` (see ``PROFILES``) decides that
    itself, and also purges the accounts' users and their roles.  With
    ``side_tables``, orders, subscriptions, mailings, requests, commands and logs
    go too.  All of it is published together.
    """
    if run_id and not store:
        raise ValueError("a run_id needs the store that it is recorded in")
    if run_id:
        done = read_log(spark, store).where((F.col("label") == run_id) & F.col("rows_before").isNotNull()).collect()
        if done:
            return counts_frame(spark, {r["table_name"]: r["rows_before"] for r in done}, {r["table_name"]: r["rows"] for r in done})
    side = ("billing_side_rows", "provisioning_side_rows") if side_tables else ()
    tables = read_tables(spark, tables_dir, (*ALL_TABLES, *side, *(("user_side_rows",) if profile else ())))
    if numbers_file is None:
        numbers_file = fresh_dir(spark, "numbers")
        write_key_list(sample_numbers(tables["accounts"]), numbers_file)
    numbers = read_key_list(spark, numbers_file)
    result = purge_by_numbers(spark, tables, numbers, keep_options or (profile is not None and not cp.PROFILES[profile].delete_options))
    kept = {t: result.splits[t].kept for t in tables}
    if profile:
        gone = cp.user_marks(tables["user_side_rows"], result.splits["logins"].deleted, {profile: cp.PROFILES[profile]})
        kept["user_side_rows"] = cp.without_rows(tables["user_side_rows"], gone)
    if side_tables:
        invoices, nodes = (result.splits[t].deleted.select(F.col(c).alias("key")) for t, c in (("invoices", "id"), ("service_nodes", "lid")))
        gone = cp.side_rows(tables, result.ids.df, result.numbers.df, invoices, nodes)
        kept |= {t: cp.without_rows(tables[t], gone) for t in side}
        kept["payment_transactions"] = cp.without_rows(kept["payment_transactions"], gone, "payment_transactions")
    store = store or fresh_dir(spark, "purge")
    before = row_counts(tables)
    published = publish_tables(kept | {"purge_status": result.status}, store, run_id, before).collect()
    return counts_frame(spark, before, {r["table_name"]: r["rows"] for r in published})


def _purge_seed_job(spark: SparkSession, tables_dir: str, seeds_of, store: str | None) -> DataFrame:
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    seeds = seeds_of(tables["accounts"])
    result = cp.purge_customers(tables, seeds)
    counts, _ = publish_splits(spark, tables, result.splits, {"purge_status": result.status}, store)
    return counts


def purge_all_customers(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bulk mode: purge every account except the provider's root ``100000``.

    Each account with a non-null name is a seed by its id, even if its name
    repeats; service trees are found by name.
    """
    return _purge_seed_job(spark, tables_dir, lambda a: select_all_except(a, "name", "id"), store)


def purge_child_accounts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Batch mode: purge every account that has a parent pointer.

    The batch order (names descending) does not change the result, because
    every rule reads the input state.
    """
    return _purge_seed_job(spark, tables_dir, select_child_accounts, store)


def purge_large_reseller(spark: SparkSession, tables_dir: str, number: str = RESELLER, store: str | None = None) -> DataFrame:
    """Purge one large reseller account by number; its sub-accounts stay."""
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    numbers = with_extra_keys(tables["accounts"].limit(0).select(F.col("name").alias("key")), [number])
    result = purge_by_numbers(spark, tables, numbers)
    counts, _ = publish_splits(spark, tables, result.splits, {"purge_status": result.status}, store)
    return counts


def purge_impact(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,)) -> DataFrame:
    """Dry run: rows each table would lose, with no table changed."""
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    result = purge_by_numbers(spark, tables, sample_numbers(tables["accounts"], suffix, extra))
    parts = [
        s.deleted.agg(F.count(F.lit(1)).alias("rows_deleted")).select(F.lit(t).alias("table_name"), "rows_deleted")
        for t, s in result.splits.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def purge_status(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(UNKNOWN_NUMBER,)) -> DataFrame:
    """Outcome per requested number and namespace: purged, not_found, error."""
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    result = purge_by_numbers(spark, tables, sample_numbers(tables["accounts"], suffix, extra))
    return result.status


def first_column_text(table: str) -> Column:
    """A row's first column as text, by which a purge finds it again: ids, and account ids in lower case for logins."""
    return id_key("fk_account_id") if table == "logins" else F.col("lid" if table == "service_nodes" else "id").cast("string")


def purge_preview(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,)) -> DataFrame:
    """Every row a purge would delete, keyed by its first column as text."""
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    result = purge_by_numbers(spark, tables, sample_numbers(tables["accounts"], suffix, extra))
    parts = [
        result.splits[t].deleted.select(F.lit(t).alias("table_name"), first_column_text(t).alias("row_key"))
        for t in CUSTOMER_TABLES
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("copies")
    )


ORPHAN_CHECKS = [
    ("accounts", "fk_parent_account_id", "accounts", "id", False),
    ("accounts", "fk_main_address_id", "account_addresses", "id", False),
    ("accounts", "fk_billing_address_id", "account_addresses", "id", False),
    ("accounts", "fk_shipping_address_id", "account_addresses", "id", False),
    ("logins", "fk_account_id", "accounts", "id", True),
    ("service_nodes", "parent_id", "service_nodes", "lid", False),
    ("account_options", "fk_subaccount_options_id", "account_options", "id", False),
    ("invoices", "customer_id", "accounts", "id", False),
    ("payments", "fk_invoice_id", "invoices", "id", False),
    ("payments", "new_invoice_id", "invoices", "id", False),
    ("payments", "fk_original_payment_id", "payments", "id", False),
]


def orphans(splits: dict[str, Split]) -> DataFrame:
    """Kept rows that point at deleted rows, per reference column."""
    parts = []
    for table, col, target, target_id, ci in ORPHAN_CHECKS:
        ref = id_key(col) if ci else F.col(col)
        tid = id_key(target_id) if ci else F.col(target_id)
        gone = splits[target].deleted.select(tid.alias("__t")).distinct()
        hit = splits[table].kept.join(gone, ref == F.col("__t"), "left_semi")
        parts.append(
            hit.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "orphan_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def find_orphans(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """After a purge, count kept rows still pointing at deleted rows."""
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES)
    result = purge_by_numbers(spark, tables, numbers_ending_with(tables["accounts"], "name", suffix))
    return orphans(result.splits)


def _unique_seed_ids(spark: SparkSession, accounts: DataFrame, suffix: str):
    resolved = select_by_key(accounts, "name", "id", numbers_ending_with(accounts, "name", suffix))
    return key_set(resolved.where(~F.col("ambiguous")), "id")


def _split_counts(spark: SparkSession, tables: dict[str, DataFrame], splits: dict[str, Split]) -> DataFrame:
    deleted = row_counts({t: s.deleted for t, s in splits.items()})
    kept = row_counts({t: s.kept for t, s in splits.items()})
    rows = [(t, deleted[t], kept[t]) for t in splits]
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_kept bigint")


def purge_account(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Account namespace only: accounts, their logins and their addresses."""
    tables = read_tables(spark, tables_dir, ("accounts", "logins", "account_addresses"))
    held = []
    splits = cp.account_splits(tables, _unique_seed_ids(spark, tables["accounts"], suffix), held)
    return _split_counts(spark, tables, splits)


def purge_billing(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Billing namespace only: options chains, invoices, payments, transactions."""
    tables = read_tables(
        spark, tables_dir, ("accounts", "account_options", "invoices", "payments", "payment_transactions")
    )
    ids = _unique_seed_ids(spark, tables["accounts"], suffix)
    deleted_accounts = split_by_keys(tables["accounts"], "id", ids).deleted
    splits = cp.billing_splits(tables, ids, deleted_accounts, [])
    return _split_counts(spark, tables, splits)


def purge_identity(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Identity records of purged accounts, found through their login names.

    The login names of the seed accounts are collected first; then every
    identity row with one of those names exactly is deleted, whichever
    account it names (identity data is keyed by name, not by account).
    """
    tables = read_tables(spark, tables_dir, ("accounts", "logins"))
    ids = _unique_seed_ids(spark, tables["accounts"], suffix)
    ci = materialize(ids.df.select(id_key("key").alias("key")).distinct())
    logins = tables["logins"]
    names = key_set(logins.join(ci.side(), id_key("fk_account_id") == F.col("key"), "left_semi"), "username")
    gone = split_by_keys(logins, "username", names).deleted
    return gone.groupBy("username", id_key("fk_account_id").alias("fk_account_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def purge_provisioning(
    spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,), orphan_prefix: str = "9",
    store: str | None = None, others: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Purge service trees by owner number, including numbers with no account.

    Returns one row per number: ``purged``, ``not_found`` (no root) or
    ``error`` (a reached node has no physical service; nothing deleted).

    The kept nodes become visible together with the tables of the other
    namespaces: ``others``, as their own purges leave them, or else as they are
    in ``tables_dir``.
    """
    if others is None:
        others = read_tables(spark, tables_dir, [t for t in CUSTOMER_TABLES if t != "service_nodes"])
    nodes = read_tables(spark, tables_dir, ("service_nodes",))["service_nodes"]
    owners = nodes.select(F.col("fk_account_id").alias("key"))
    numbers = with_extra_keys(
        owners.where(F.col("key").endswith(suffix) | F.col("key").startswith(orphan_prefix)).distinct(), list(extra)
    )
    forest = cp.label_forest(nodes, numbers)
    reached = cp.reached_nodes(forest, numbers)
    per_owner = reached.groupBy(F.col("owner").alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("fk_sid").isNull().cast("int")).alias("no_sid")
    )
    status = numbers.join(per_owner, "key", "left").select(
        F.col("key").alias("owner"),
        F.when(F.col("no_sid") > 0, F.lit("error")).when(F.col("n") > 0, F.lit("purged")).otherwise(F.lit("not_found")).alias("status"),
        F.when(F.col("no_sid") > 0, F.lit(0)).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("nodes_deleted"),
    )
    purged = materialize(status.where(F.col("status") == "purged").select(F.col("owner").alias("key")))
    split = cp.provisioning_split(nodes, forest, purged, [])
    store = store or fresh_dir(spark, "provisioning")
    status = stored(status, "status")
    publish_tables(others | {"service_nodes": split.kept, "provisioning_status": status}, store)
    return status


def purge_residue_check(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """After a purge, rows still belonging to each purged number, per table.

    The purge is published, then the published tables are searched for rows
    of the purged accounts by id (ignoring case for logins), by number for
    service trees, and in the change log, which a purge does not touch.
    """
    tables = read_tables(spark, tables_dir, CUSTOMER_TABLES + ("account_changes",))
    numbers = numbers_ending_with(tables["accounts"], "name", suffix)
    result = purge_by_numbers(spark, tables, numbers)
    store = fresh_dir(spark, "purge")
    publish_tables({t: result.splits[t].kept for t in tables}, store)
    after = {t: spark.read.parquet(p) for t, p in _latest_paths(spark, store, tables).items()}
    purged = result.status.where((F.col("namespace") == "account") & (F.col("status") != "error")).select("key")
    seeds = select_by_key(tables["accounts"], "name", "id", purged).where(F.col("id").isNotNull()).select("key", "id")
    forest = cp.label_forest(after["service_nodes"], purged)
    per = [
        seeds.join(after["accounts"].select("id"), "id").select("key", F.lit("accounts").alias("table_name")),
        seeds.select("key", id_key("id").alias("c")).join(after["logins"].select(id_key("fk_account_id").alias("c")), "c")
        .select("key", F.lit("logins").alias("table_name")),
        cp.reached_nodes(forest, purged).select(F.col("owner").alias("key"), F.lit("service_nodes").alias("table_name")),
        seeds.join(after["invoices"].select(F.col("customer_id").alias("id")), "id").select("key", F.lit("invoices").alias("table_name")),
        seeds.join(after["account_changes"].select(F.col("account_id").alias("id")), "id")
        .select("key", F.lit("account_changes").alias("table_name")),
    ]
    left = reduce(DataFrame.unionByName, per).groupBy("key", "table_name").agg(F.count(F.lit(1)).alias("rows_left"))
    names = ("accounts", "logins", "service_nodes", "invoices", "account_changes")
    grid = purged.distinct().select("key", F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    return grid.join(left, ["key", "table_name"], "left").select(
        "key", "table_name", F.coalesce(F.col("rows_left"), F.lit(0)).cast("bigint").alias("rows_left")
    )


def _latest_paths(spark: SparkSession, store: str, tables) -> dict[str, str]:
    log = read_log(spark, store).orderBy(F.col("committed_at").desc())
    version = log.first()["version"]
    return {t: f"{store}/{version}/{t}" for t in tables}


def purge_old_invoices(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00", store: str | None = None) -> DataFrame:
    """Retention purge: invoices dated before ``cutoff`` and what depends on them."""
    tables = read_tables(spark, tables_dir, ("invoices", "payments", "payment_transactions"))
    inv = tables["invoices"]
    old = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    splits = {"invoices": Split(kept=inv.where(~old), deleted=inv.where(old))}
    held = []
    splits.update(cp.invoice_cascade(tables, splits["invoices"].deleted, held))
    counts, _ = publish_splits(spark, tables, splits, None, store)
    return counts


def _item_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, ("catalog_items", "shop_items"))


def product_splits(tables: dict[str, DataFrame], item_seeds: DataFrame) -> tuple[dict[str, Split], list]:
    """Catalogue items with the given ids and every shop listing of them."""
    items = key_set(item_seeds, "id")
    splits = {
        "catalog_items": split_by_keys(tables["catalog_items"], "id", items),
        "shop_items": split_by_keys(tables["shop_items"], "fk_item_id", items),
    }
    return splits, [items]


def split_products(tables: dict[str, DataFrame], numbers: DataFrame) -> tuple[dict[str, Split], DataFrame]:
    """Products with the given article numbers (``key``) and their listings, and an outcome for each number."""
    resolved = select_by_key(tables["catalog_items"], "article_number", "id", numbers)
    splits, _ = product_splits(tables, resolved.where(F.col("id").isNotNull()))
    status = resolved.select(
        "key",
        F.when(F.col("ambiguous"), F.lit("error")).when(F.col("id").isNull(), F.lit("not_found")).otherwise(F.lit("purged")).alias("status"),
        F.when(F.col("ambiguous"), F.lit("article number is held by several items")).alias("message"),
    )
    return splits, status


def sample_articles(items: DataFrame, extra=("NOPE-000",)) -> DataFrame:
    """Distinct article numbers shaped ``XXX-...1`` plus an unknown one."""
    nums = items.where(
        (F.substring("article_number", 4, 1) == "-") & F.col("article_number").endswith("1")
    ).select(F.col("article_number").alias("key")).distinct()
    return with_extra_keys(nums, list(extra))


def purge_products(
    spark: SparkSession, tables_dir: str, articles_file: str | None = None, store: str | None = None
) -> DataFrame:
    """Purge products listed by article number in a key file, with their listings.

    A number held by several items is an error and deletes nothing; an
    unknown number changes nothing.  A ``product_status`` table with one
    outcome per number is published with the two tables.
    """
    tables = _item_tables(spark, tables_dir)
    if articles_file is None:
        articles_file = fresh_dir(spark, "articles")
        write_key_list(sample_articles(tables["catalog_items"]), articles_file)
    splits, status = split_products(tables, read_key_list(spark, articles_file))
    counts, _ = publish_splits(spark, tables, splits, {"product_status": status}, store)
    return counts


def purge_products_by_mask(spark: SparkSession, tables_dir: str, mask: str = "XSV_", store: str | None = None) -> DataFrame:
    """Purge every product whose article number contains ``mask`` (wildcards kept)."""
    tables = _item_tables(spark, tables_dir)
    seeds = select_by_mask(tables["catalog_items"], "article_number", "id", mask)
    splits, _ = product_splits(tables, seeds)
    counts, _ = publish_splits(spark, tables, splits, None, store)
    return counts


def purge_all_products(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Purge every product that has an article number; others survive."""
    tables = _item_tables(spark, tables_dir)
    splits, _ = product_splits(tables, select_all(tables["catalog_items"], "article_number", "id"))
    counts, _ = publish_splits(spark, tables, splits, None, store)
    return counts


def delete_hierarchy(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,), store: str | None = None) -> DataFrame:
    """Delete owners' service trees at all levels at once; report physical services.

    Owners whose reached nodes include one without a physical service are
    skipped entirely.  Returns ``(fk_sid, nodes)`` for deleted nodes.
    """
    nodes = read_tables(spark, tables_dir, ("service_nodes",))["service_nodes"]
    owners = with_extra_keys(numbers_ending_with(nodes, "fk_account_id", suffix), list(extra))
    forest = cp.label_forest(nodes, owners)
    bad = cp.numbers_missing_service(forest, owners)
    ok = materialize(owners.join(bad, "key", "left_anti"))
    split = cp.provisioning_split(nodes, forest, ok, [])
    store = store or fresh_dir(spark, "provisioning")
    publish_tables({"service_nodes": split.kept}, store)
    return split.deleted.where(F.col("fk_sid").isNotNull()).groupBy("fk_sid").agg(F.count(F.lit(1)).alias("nodes"))

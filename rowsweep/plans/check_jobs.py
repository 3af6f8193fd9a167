"""Checks and reports to run around a purge: references, logins, exports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import PROTECTED_ACCOUNT, id_key, username_key
from rowsweep.operators.split import Split
from rowsweep.operators.walk import paths_from, subtree_sums
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.purge_jobs import RESELLER
from rowsweep.plans.seeds import keys_frame
from rowsweep.session import fresh_dir, stored
from rowsweep.sources.keylist import write_key_list
from rowsweep.sources.tables import read_table, read_tables
from rowsweep.sources.versions import publish_tables

# (table, column, target table, target column, compare ignoring case)
REFERENCES = [
    ("accounts", "fk_parent_account_id", "accounts", "id", False),
    ("accounts", "fk_main_address_id", "account_addresses", "id", False),
    ("accounts", "fk_billing_address_id", "account_addresses", "id", False),
    ("accounts", "fk_shipping_address_id", "account_addresses", "id", False),
    ("accounts", "fk_account_options_id", "account_options", "id", False),
    ("logins", "fk_account_id", "accounts", "id", True),
    ("service_nodes", "parent_id", "service_nodes", "lid", False),
    ("account_options", "fk_subaccount_options_id", "account_options", "id", False),
    ("invoices", "customer_id", "accounts", "id", False),
    ("payments", "fk_invoice_id", "invoices", "id", False),
    ("payments", "new_invoice_id", "invoices", "id", False),
    ("payments", "fk_original_payment_id", "payments", "id", False),
    ("shops", "fk_reseller_id", "accounts", "id", False),
    ("shop_items", "fk_item_id", "catalog_items", "id", False),
    ("shop_items", "fk_shop_id", "shops", "id", False),
]


def _ref(col: str, ci: bool):
    return id_key(col) if ci else F.col(col)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference column: rows whose non-null value names no row, and nulls."""
    names = sorted({r[0] for r in REFERENCES} | {r[2] for r in REFERENCES})
    t = read_tables(spark, tables_dir, names)
    counted = lambda rows, table, col, kind: rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(kind).alias("kind"), "n"
    )
    parts = []
    for table, col, target, tcol, ci in REFERENCES:
        # Only rows whose reference is set are joined; the others would all meet in one task.
        named = t[table].where(F.col(col).isNotNull()).select(_ref(col, ci).alias("v"))
        missing = named.join(t[target].select(_ref(tcol, ci).alias("known")), F.col("v") == F.col("known"), "left_anti")
        parts += [counted(missing, table, col, "dangling"), counted(t[table].where(F.col(col).isNull()), table, col, "null")]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("kind") == "dangling", F.col("n")).otherwise(0)).alias("dangling_rows"),
        F.sum(F.when(F.col("kind") == "null", F.col("n")).otherwise(0)).alias("null_rows"),
    )


def quarantine_logins(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Normalise login account ids, drop repeats, set aside logins of no account.

    Publishes ``logins`` (clean) and ``logins_quarantine`` together.
    """
    t = read_tables(spark, tables_dir, ("accounts", "logins"))
    logins = t["logins"].select(id_key("fk_account_id").alias("fk_account_id"), "username", "created_time").distinct()
    known = t["accounts"].select(id_key("id").alias("fk_account_id")).distinct().withColumn("__known", F.lit(True))
    marked = logins.join(known, "fk_account_id", "left").select(
        "fk_account_id", "username", "created_time", F.col("__known").isNull().alias("quarantined")
    )
    marked = stored(marked)
    publish_tables(
        {
            "logins": marked.where(~F.col("quarantined")).drop("quarantined"),
            "logins_quarantine": marked.where(F.col("quarantined")).drop("quarantined"),
        },
        store or fresh_dir(spark, "logins"),
    )
    return marked


def login_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login names that several accounts hold once case and trailing spaces are ignored."""
    logins = read_table(spark, tables_dir, "logins")
    return (
        logins.select(username_key("username").alias("name"), id_key("fk_account_id").alias("acc"), "username")
        .groupBy("name")
        .agg(F.countDistinct("acc").alias("accounts"), F.array_sort(F.collect_set("username")).alias("spellings"))
        .where(F.col("accounts") >= 2)
    )


def delete_dangling_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Remove child rows that point at nothing; publish cleaned tables and the removed rows."""
    t = read_tables(spark, tables_dir, ("accounts", "logins", "catalog_items", "shops", "shop_items", "invoices", "payments"))

    def split_missing(df: DataFrame, checks: list[tuple[str, DataFrame, bool]]) -> Split:
        kept, lost = df, []
        for col, targets, ci in checks:
            keys = targets.select(F.col(targets.columns[0]).alias("__known"))
            found, named = _ref(col, ci) == F.col("__known"), kept.where(F.col(col).isNotNull())
            lost.append(named.join(keys, found, "left_anti"))
            kept = kept.where(F.col(col).isNull()).unionByName(named.join(keys, found, "left_semi"))
        return Split(kept=kept, deleted=reduce(DataFrame.unionByName, lost))

    splits = {
        "logins": split_missing(t["logins"], [("fk_account_id", t["accounts"].select(id_key("id")), True)]),
        "shop_items": split_missing(
            t["shop_items"],
            [("fk_item_id", t["catalog_items"].select("id"), False), ("fk_shop_id", t["shops"].select("id"), False)],
        ),
        "payments": split_missing(t["payments"], [("fk_invoice_id", t["invoices"].select("id"), False)]),
    }
    to_publish = {name: s.kept for name, s in splits.items()}
    to_publish.update({f"{name}_dangling": s.deleted for name, s in splits.items()})
    published = {r["table_name"]: r["rows"] for r in publish_tables(to_publish, store or fresh_dir(spark, "cleanup")).collect()}
    rows = [(n, published[f"{n}_dangling"], published[n]) for n in splits]
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_kept bigint")


def account_export(spark: SparkSession, tables_dir: str, numbers=("100233", RESELLER), store: str | None = None) -> DataFrame:
    """Gather every row held about given accounts, write it per table, and count it."""
    t = read_tables(spark, tables_dir, ("accounts", "account_addresses", "logins", "invoices", "payments", "account_changes"))
    acc = t["accounts"].join(keys_frame(spark, list(numbers)), F.col("name") == F.col("key"), "left_semi")
    acc = stored(acc)
    ids = acc.select(F.col("id").alias("account_id"))
    addr_links = acc.select(
        F.col("id").alias("account_id"),
        F.explode(F.array(*[F.col(c) for c in cp.ADDRESS_COLS])).alias("addr"),
    ).where(F.col("addr").isNotNull()).distinct()  # one address may serve several purposes
    invoices = t["invoices"].join(ids, F.col("customer_id") == F.col("account_id"))
    gathered = {
        "accounts": acc.withColumn("account_id", F.col("id")),
        "account_addresses": t["account_addresses"].join(addr_links, F.col("id") == F.col("addr")).drop("addr"),
        "logins": t["logins"].join(ids, id_key("fk_account_id") == id_key("account_id")),
        "invoices": invoices,
        "payments": t["payments"].join(
            invoices.select(F.col("id").alias("__inv"), "account_id"), F.col("fk_invoice_id") == F.col("__inv")
        ).drop("__inv"),
        "account_changes": t["account_changes"].alias("c").join(ids, F.col("c.account_id") == ids["account_id"]).select(
            "c.*"
        ),
    }
    publish_tables({f"export_{n}": df for n, df in gathered.items()}, store or fresh_dir(spark, "export"))
    parts = [
        df.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "account_id", "rows")
        for n, df in gathered.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _listed_subtrees(accounts: DataFrame, below: DataFrame) -> DataFrame:
    """``(reseller_id, member)``: the accounts ``below`` with each account above them, and with themselves."""
    paths, _ = paths_from(accounts, "id", "fk_parent_account_id", below.select(F.col("id").alias("key")))
    return paths.select(F.col("node").alias("reseller_id"), F.col("start").alias("member"))


def reseller_subtree_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a purge of each reseller with all its descendants would delete.

    Rows are counted for each account first, and the counts are added up along
    the parent links.  Only two rare kinds of accounts are listed with those
    above them: holders of a number that others also hold, whose service trees
    count once for a reseller, and accounts whose parents form a cycle.
    """
    t = read_tables(spark, tables_dir, ("accounts", "logins", "invoices", "payments", "service_nodes"))
    accounts = t["accounts"].select("id", "name", "fk_parent_account_id")
    one = F.count(F.lit(1))
    paid = t["payments"].where(F.col("fk_invoice_id").isNotNull()).groupBy("fk_invoice_id").agg(one.alias("p"))
    billed = t["invoices"].select("id", "customer_id").join(paid, F.col("id") == F.col("fk_invoice_id"), "left")
    billed = billed.groupBy(F.col("customer_id").alias("of")).agg(one.alias("invoices"), F.sum(F.coalesce("p", F.lit(0))).alias("payments"))
    logins = t["logins"].groupBy(id_key("fk_account_id").alias("cid")).agg(one.alias("logins"))
    forest = cp.label_forest(t["service_nodes"], accounts.select(F.col("name").alias("key")))
    trees = forest.where(F.col("rooted")).groupBy("owner").agg(one.alias("service_nodes"))
    holders = accounts.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("held")).agg(one.alias("holders"))
    trees = stored(trees.join(holders, F.col("owner") == F.col("held")).select("owner", "service_nodes", "holders"), "trees")
    counts = ["accounts", "logins", "invoices", "payments", "service_nodes"]
    alone = trees.where(F.col("holders") == 1).drop("holders")
    each = (
        accounts.withColumn("accounts", F.lit(1).cast("long"))
        .join(billed, F.col("id") == F.col("of"), "left")
        .join(logins, id_key("id") == F.col("cid"), "left")
        .join(alone, F.col("name") == F.col("owner"), "left")
        .select("id", "name", "fk_parent_account_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
    )
    each = stored(each, "counts")
    sums, cyclic = subtree_sums(each, "id", "fk_parent_account_id", counts)
    if not cyclic.isEmpty():
        members = _listed_subtrees(accounts, cyclic).join(each.select(F.col("id").alias("member"), *counts), "member")
        listed = members.groupBy(F.col("reseller_id").alias("id")).agg(*(F.sum(c).alias(c) for c in counts))
        sums = sums.join(cyclic, "id", "left_anti").unionByName(listed)
    common = trees.where(F.col("holders") > 1)
    sharing = accounts.join(common, F.col("name") == F.col("owner")).select("id", "name", F.col("service_nodes").alias("common"))
    extra = _listed_subtrees(accounts, sharing).join(sharing, F.col("member") == F.col("id")).select("reseller_id", "name", "common").distinct()
    extra = extra.groupBy("reseller_id").agg(F.sum("common").alias("common"))
    parents = accounts.where(F.col("fk_parent_account_id") != F.col("id")).select(F.col("fk_parent_account_id").alias("id")).distinct()
    protected = accounts.where(F.col("name") == PROTECTED_ACCOUNT).select("id")
    return (
        sums.join(parents, "id", "left_semi").join(protected, "id", "left_anti").withColumnRenamed("id", "reseller_id")
        .join(extra, "reseller_id", "left")
        .select("reseller_id", *counts[:-1], (F.col("service_nodes") + F.coalesce("common", F.lit(0))).alias("service_nodes"))
    )



QUIET_SINCE = dt.datetime(2026, 12, 1)


def inactive_account_candidates(spark: SparkSession, tables_dir: str, since: dt.datetime = QUIET_SINCE,
                                list_path: str | None = None) -> DataFrame:
    """Closed accounts with no recent change and no open invoice, as a purge list.

    The account numbers are also written as a key list a purge can read.
    """
    t = read_tables(spark, tables_dir, ("accounts", "account_changes", "invoices"))
    changes = t["account_changes"]
    last = changes.groupBy(F.col("account_id").alias("id")).agg(F.max("ts").alias("last_change"))
    open_inv = t["invoices"].where(F.col("status") == "open").select(F.col("customer_id").alias("id"))
    cands = (
        t["accounts"].where((F.col("status") == "closed") & F.col("name").isNotNull() & (F.col("name") != PROTECTED_ACCOUNT))
        .select(F.col("name").alias("key"), "id")
        .join(open_inv, "id", "left_anti")
        .join(last, "id", "left")
        .where(F.col("last_change").isNull() | (F.col("last_change") < F.lit(since).cast("timestamp_ntz")))
        .select("key", "id", "last_change")
    )
    cands = stored(cands)
    write_key_list(cands, list_path or fresh_dir(spark, "inactive"))
    return cands


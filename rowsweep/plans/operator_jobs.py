"""Single-rule jobs: seed selection, login lookups and one delete rule each.

Each shows one building block of the purges on its own, with a per-row
verdict so a reviewer can see exactly which rows a rule reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import id_key, username_key
from rowsweep.operators.split import (
    delete_by_keys as split_by_key_frame,
    flag_rules,
    key_set,
    keys_of,
    materialize,
    parent_keys,
    split_by_keys,
    split_polymorphic,
    tagged_keys,
)
from rowsweep.plans import seeds as sd
from rowsweep.plans.customer_purge import ADDRESS_COLS, linked_payment_rules
from rowsweep.plans.purge_jobs import RESELLER, SAMPLE_SUFFIX, UNKNOWN_NUMBER
from rowsweep.sources.tables import read_table, read_tables


def _sample_accounts(accounts: DataFrame, suffix: str) -> DataFrame:
    """Every account row whose number ends in ``suffix``, as ``(key, id)``."""
    return accounts.where(F.col("name").endswith(suffix)).select(F.col("name").alias("key"), "id")


def select_by_key(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER, UNKNOWN_NUMBER)) -> DataFrame:
    """Resolve account numbers to ids, flagging unknown and ambiguous numbers."""
    accounts = read_table(spark, tables_dir, "accounts")
    keys = sd.with_extra_keys(sd.numbers_ending_with(accounts, "name", suffix), list(extra))
    return sd.select_by_key(accounts, "name", "id", keys)


def select_all_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named account except the provider's root."""
    return sd.select_all_except(read_table(spark, tables_dir, "accounts"), "name", "id")


def select_child_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with a parent pointer, by name descending."""
    return sd.select_child_accounts(read_table(spark, tables_dir, "accounts"))


def select_by_mask(spark: SparkSession, tables_dir: str, mask: str = "XSV_") -> DataFrame:
    """Products whose article number contains the mask (wildcards kept)."""
    return sd.select_by_mask(read_table(spark, tables_dir, "catalog_items"), "article_number", "id", mask)


def select_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product that has an article number."""
    return sd.select_all(read_table(spark, tables_dir, "catalog_items"), "article_number", "id")


def login_names(logins: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(key, username)`` of the logins of seed accounts (ids compared ignoring case)."""
    s = seeds.select("key", id_key("id").alias("cid")).where(F.col("cid").isNotNull())
    return logins.join(s, id_key("fk_account_id") == F.col("cid")).select("key", "username").distinct()


def account_logins(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Login names of the sample accounts, exactly as stored."""
    t = read_tables(spark, tables_dir, ("accounts", "logins"))
    return login_names(t["logins"], _sample_accounts(t["accounts"], suffix))


def resolve_users(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Login records whose name matches a seed's login name ignoring case and trailing spaces."""
    t = read_tables(spark, tables_dir, ("accounts", "logins"))
    names = login_names(t["logins"], _sample_accounts(t["accounts"], suffix)).select("username").distinct()
    targets = t["logins"].select(
        F.col("username").alias("matched_username"), id_key("fk_account_id").alias("matched_account_id")
    ).distinct()
    return names.join(targets, username_key("username") == username_key("matched_username")).select(
        "username", "matched_username", "matched_account_id",
        (F.col("username") == F.col("matched_username")).alias("exact"),
    ).distinct()


def _sample_ids(accounts: DataFrame, suffix: str):
    return key_set(_sample_accounts(accounts, suffix), "id")


def delete_by_keys(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Invoices with a deleted flag: deleted when the customer is a sample account."""
    t = read_tables(spark, tables_dir, ("accounts", "invoices"))
    keys = _sample_accounts(t["accounts"], suffix).select(F.col("id").alias("key"))
    s = split_by_key_frame(t["invoices"], "customer_id", keys)
    return s.kept.select("id", "customer_id", F.lit(False).alias("deleted")).unionByName(
        s.deleted.select("id", "customer_id", F.lit(True).alias("deleted"))
    )


def _verdicts(split, cols=("id",)) -> DataFrame:
    return split.kept.select(*cols, F.lit(False).alias("deleted")).unionByName(
        split.deleted.select(*cols, F.lit(True).alias("deleted"))
    )


def delete_via_path(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Payments reaching a sample account through the invoice they pay."""
    t = read_tables(spark, tables_dir, ("accounts", "invoices", "payments"))
    from rowsweep.operators.split import keys_via_path

    invoices = keys_via_path(_sample_ids(t["accounts"], suffix), [(t["invoices"], "id", "customer_id")])
    return _verdicts(split_by_keys(t["payments"], "fk_invoice_id", invoices))


def _sample_invoices(t: dict[str, DataFrame], suffix: str) -> DataFrame:
    ids = _sample_ids(t["accounts"], suffix)
    return split_by_keys(t["invoices"], "customer_id", ids).deleted


def delete_polymorphic(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Gateway transactions of type '1' referencing a sample account's invoice."""
    t = read_tables(spark, tables_dir, ("accounts", "invoices", "payment_transactions"))
    pairs = tagged_keys({"1": keys_of(_sample_invoices(t, suffix), "reference_number")})
    return _verdicts(
        split_polymorphic(t["payment_transactions"], "transaction_reference", "transaction_reference_type", pairs)
    )


def delete_linked_payments(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Payments on, moved to, or reversing a payment on a sample account's invoice."""
    t = read_tables(spark, tables_dir, ("accounts", "invoices", "payments"))
    inv = key_set(_sample_invoices(t, suffix), "id")
    rules, _ = linked_payment_rules(t["payments"], inv)
    flagged = flag_rules(t["payments"], rules)
    reason = (
        F.when(F.col("invoice"), F.lit("invoice")).when(F.col("moved"), F.lit("moved")).when(F.col("reversal"), F.lit("reversal"))
    )
    return flagged.select("id", reason.isNotNull().alias("deleted"), reason.alias("reason"))


def delete_any_path(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """How many payment rules reach each payment, counted over all payments."""
    t = read_tables(spark, tables_dir, ("accounts", "invoices", "payments"))
    inv = key_set(_sample_invoices(t, suffix), "id")
    rules, _ = linked_payment_rules(t["payments"], inv)
    flagged = flag_rules(t["payments"], rules)
    paths = sum(F.col(r[0]).cast("int") for r in rules)
    return flagged.groupBy(paths.alias("paths")).agg(F.count(F.lit(1)).alias("payments"))


def delete_referenced_parents(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX) -> DataFrame:
    """Addresses deleted with the sample accounts, and whether others still use them."""
    t = read_tables(spark, tables_dir, ("accounts", "account_addresses"))
    accounts = t["accounts"]
    seeds = materialize(_sample_accounts(accounts, suffix).select(F.col("id").alias("key")).distinct())
    seed_rows = split_by_keys(accounts, "id", seeds)
    gone = parent_keys(seed_rows.deleted, ADDRESS_COLS)
    others = parent_keys(seed_rows.kept, ADDRESS_COLS)
    s = split_by_keys(t["account_addresses"], "id", gone)
    out = _verdicts(s)
    return out.join(others.df.select(F.col("key").alias("id"), F.lit(True).alias("shared")), "id", "left").select(
        "id", "deleted", F.coalesce("shared", F.lit(False)).alias("shared")
    )

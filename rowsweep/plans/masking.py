"""A copy of the platform without real account numbers and user names.

Masked values depend on the original and a secret only, so whatever matched
between tables still matches in the copy, and trial purges delete the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.functions.keys import PROTECTED_ACCOUNT, username_key
from rowsweep.session import fresh_dir
from rowsweep.sources.tables import read_tables
from rowsweep.sources.versions import publish_tables

#: Where account numbers and user names stand.
MASKED_COLUMNS = {
    "account_number": (
        ("accounts", "name"), ("account_changes", "name"), ("service_nodes", "fk_account_id"),
        ("billing_side_rows", "account_id"), ("provisioning_side_rows", "account_id"),
    ),
    "user_name": (("logins", "username"), ("user_side_rows", "user_name")),
}
#: Free text that may name a customer.
EMPTIED_COLUMNS = {"accounts": ("notes",), "account_addresses": ("street", "postal_code")}
COPIED_TABLES = (
    "accounts", "account_addresses", "logins", "service_nodes", "account_changes",
    "billing_side_rows", "provisioning_side_rows", "user_side_rows",
)


def keyed_hash(value: Column, secret: str) -> Column:
    """64 hex digits that can't be found from ``value`` without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\u0001"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\u0002"), inner), 256)


def masked_number(number: Column, secret: str) -> Column:
    """A made-up account number; the provider's own number stays, as purges protect it."""
    return F.when(number == PROTECTED_ACCOUNT, number).otherwise(F.substring(keyed_hash(number, secret), 1, 32))


def masked_user_name(name: Column, secret: str) -> Column:
    """64 letters: which ones depends on the name without case and trailing spaces, their case on the exact name.

    So two masked names match, with or without regard to case, when the real ones do.
    """
    letters = F.translate(keyed_hash(username_key(name), secret), "0123456789", "ghijklmnop")
    case = keyed_hash(F.concat(F.lit("case "), name), secret)
    pairs = F.zip_with(F.split(letters, ""), F.split(case, ""), lambda letter, digit: F.when(digit < "8", F.upper(letter)).otherwise(letter))
    return F.array_join(pairs, "")


MASKS = {"account_number": masked_number, "user_name": masked_user_name}


def mask_tables(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """``tables`` with masked numbers and names and without free text; nulls stay."""
    masked = {}
    for table, df in tables.items():
        new = {c: F.lit(None).cast("string") for c in EMPTIED_COLUMNS.get(table, ())}
        new |= {c: MASKS[kind](F.col(c), secret) for kind, places in MASKED_COLUMNS.items() for t, c in places if t == table}
        masked[table] = df.withColumns(new) if new else df
    return masked


def masked_copy(spark: SparkSession, tables_dir: str, secret: str = "copy-1", store: str | None = None) -> DataFrame:
    """Publish a masked copy of the platform; returns ``(kind, original, masked, uses)``.

    The returned list leads back to the originals, so it is not part of the
    copy: keep it apart or drop it.  Pass a secret that nobody can guess, since
    account numbers are few enough to try them all.  Spark shows it in query
    plans and event logs.
    """
    tables = read_tables(spark, tables_dir, COPIED_TABLES)
    publish_tables(mask_tables(tables, secret), store or fresh_dir(spark, "masked"))
    kinds = []
    for kind, places in MASKED_COLUMNS.items():
        values = reduce(DataFrame.unionByName, [tables[t].select(F.col(c).alias("original")) for t, c in places])
        uses = values.where(F.col("original").isNotNull()).groupBy("original").agg(F.count(F.lit(1)).alias("uses"))
        kinds.append(uses.select(F.lit(kind).alias("kind"), "original", MASKS[kind](F.col("original"), secret).alias("masked"), "uses"))
    return reduce(DataFrame.unionByName, kinds)

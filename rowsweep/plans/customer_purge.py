"""The customer purge: remove accounts and every row that depends on them.

All rules read the input state and are evaluated for every seed at once, so
the number of Spark jobs depends on the number of tables and the depth of
the walks, never on the number of accounts purged.

Rules, with ``A`` the purged account ids and ``N`` their account numbers:

* accounts whose id is in ``A``;
* logins whose account id equals an ``A`` id ignoring case;
* the main, billing and shipping addresses of those accounts, even when
  other accounts share them (the addresses are deleted unconditionally);
* service nodes reached from roots (null parent) owned by a number in
  ``N``, walking only into children with the same owner;
* billing options rows reachable from the accounts' options head through
  the chain pointer, stopping at a null, missing or repeated row;
* invoices of ``A`` (set ``I``); payments on ``I``, moved to ``I``, or
  invoice-less reversals of a payment on ``I`` (one hop);
* gateway transactions of reference type ``'1'`` whose reference is the
  reference number of an invoice in ``I``.

``SIDE_RULES`` hold the rules for the small tables beside these: orders,
subscriptions, mailings, requests, commands, logs and so on.  A ``Profile``
says what else belongs to a purge where platforms differ.

A seed is refused ("error") when its number is held by several accounts,
or when the service nodes reached for its number include one with no
physical service: the purge of such a number would fail half way, so none
of its rows are touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsweep.functions.keys import id_key, username_key
from rowsweep.operators.cascade import Rule, cascade
from rowsweep.operators.split import (
    KeySet,
    Split,
    key_set,
    keys_of,
    materialize,
    parent_keys,
    split_by_keys,
    split_polymorphic,
    tagged_keys,
)
from rowsweep.operators.walk import ROOT, climb, reachable, rooted
from rowsweep.session import stored

ADDRESS_COLS = ["fk_main_address_id", "fk_billing_address_id", "fk_shipping_address_id"]
NAMESPACES = ("identity", "provisioning", "billing", "account")
NAMESPACE_OF = {
    "accounts": "account",
    "account_addresses": "account",
    "logins": "identity",
    "service_nodes": "provisioning",
    "account_options": "billing",
    "invoices": "billing",
    "payments": "billing",
    "payment_transactions": "billing",
}


#: What goes from the side tables.  Given are the purged ``accounts`` (ids), their ``numbers``, ``invoices`` and service ``nodes``.
#: Mailing jobs and mailing lists go with any message or subscription that goes, even if others share them.
SIDE_RULES = [
    Rule("invoice_line", "fk_invoice_id", "invoices"),
    Rule("order_data", "customer_id", "accounts"),
    Rule("order_line", "fk_order_id", "order_data.id"),
    Rule("payment_transactions", "transaction_reference", "order_data.number", when=("transaction_reference_type", "2")),
    Rule("subscription", "fk_customer_id", "accounts"),
    Rule("provisioning_action", "item_id", "subscription.id"),
    Rule("bulk_send_status", "external_id", "accounts"),
    Rule("bulk_send_status", "external_id", "invoices", when=("entity", "Invoice")),
    Rule("bulk_send_job", "id", "bulk_send_status.fk_bulk_send_job_id"),
    Rule("mailing_list_subscription", "customer_id", "accounts"),
    Rule("mailing_list", "id", "mailing_list_subscription.fk_mailing_list_id"),
    Rule("notification", "external_id", "invoices", when=("discriminator", "Invoice")),
    Rule("log_data", "account_id", "numbers"),
    Rule("provisioning_request", "account_id", "numbers"),
    Rule("packages", "account_id", "numbers"),
    Rule("ucp_log_data", "account_id", "numbers"),
    Rule("resource_provisioning_commands", "fk_rid", "provisioning_request.id"),
    Rule("database_provisioning_commands", "fk_rid", "provisioning_request.id"),
    Rule("simple_service_provisioning_actions", "fk_rid", "provisioning_request.id"),
    Rule("simple_service_provisioning_actions", "fk_dbcmd_id", "database_provisioning_commands.id"),
    Rule("simple_service_provisioning_actions", "fk_resource_cmd_id", "resource_provisioning_commands.id"),
    Rule("simple_service_provisioning_actions", "fk_logical_service_id", "nodes"),
]
SIDE_TABLES = tuple(dict.fromkeys(rule.table for rule in SIDE_RULES))


@dataclass(frozen=True)
class Profile:
    """Where platforms differ: whether options chains go, and whether user names match without case and trailing spaces."""

    delete_options: bool
    ignore_case: bool

    def user_name(self, column: str) -> Column:
        return username_key(column) if self.ignore_case else F.col(column)


PROFILES = {"tsql": Profile(delete_options=True, ignore_case=True), "pg": Profile(delete_options=False, ignore_case=False)}


@dataclass
class PurgeResult:
    """Kept and deleted rows per table, the outcome per requested key, and the ids and numbers purged."""

    splits: dict[str, Split]
    status: DataFrame
    ids: KeySet
    numbers: KeySet
    key_sets: list[KeySet] = field(default_factory=list)


def label_forest(service_nodes: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Every service node with its same-owner tree position.

    ``(lid, fk_sid, owner, level, rooted)``: ``rooted`` is true when walking up
    through parents of the same owner ends at a root, and ``level`` is then
    the node's distance from that root.  A walk never leaves its owner, so with
    ``owners`` (``key``) only their nodes are walked and returned.
    """
    if owners is not None:
        service_nodes = service_nodes.join(owners, F.col("fk_account_id") == F.col("key"), "left_semi")
    walk = climb(service_nodes, "lid", "parent_id", "fk_account_id")
    return (
        service_nodes.select("lid", "fk_sid", F.col("fk_account_id").alias("owner"))
        .join(walk.select(F.col("id").alias("lid"), "depth", "end"), "lid")
        .select(
            "lid", "fk_sid", "owner",
            F.col("depth").alias("level"),
            (F.col("end") == ROOT).alias("rooted"),
        )
    )


def rooted_forest(service_nodes: DataFrame, owners: DataFrame) -> DataFrame:
    """The rooted nodes of ``label_forest`` without their levels, which a purge does not need."""
    nodes = service_nodes.select("lid", "parent_id", "fk_sid", F.col("fk_account_id").alias("owner"))
    nodes = nodes.join(owners, F.col("owner") == F.col("key"), "left_semi")
    return rooted(nodes, "lid", "parent_id", "owner").select("lid", "fk_sid", "owner", F.lit(True).alias("rooted"))


def reached_nodes(forest: DataFrame, owners: DataFrame) -> DataFrame:
    """Nodes reached from the roots of the given owner numbers (``key``)."""
    return forest.where(F.col("rooted")).join(
        owners.select(F.col("key").alias("owner")).distinct(), "owner", "left_semi"
    )


def numbers_missing_service(forest: DataFrame, owners: DataFrame) -> DataFrame:
    """Owner numbers among ``owners`` whose reached nodes include a null fk_sid."""
    return keys_of(reached_nodes(forest, owners).where(F.col("fk_sid").isNull()), "owner")


def linked_payments(payments: DataFrame, invoice_keys: KeySet) -> KeySet:
    """Ids of the payments that any of the three rules reaches.

    Nearly all payments have no second invoice and reverse nothing, so each
    rule joins only the rows whose own reference is set.
    """

    def naming(rows: DataFrame, column: str, keys: KeySet) -> DataFrame:
        rows = rows.where(F.col(column).isNotNull())
        return rows.join(keys.side(), F.col(column) == F.col("key"), "left_semi").select(F.col("id").alias("key"))

    paid_on = materialize(naming(payments, "fk_invoice_id", invoice_keys).distinct())
    moved = naming(payments, "new_invoice_id", invoice_keys)
    reversals = naming(payments.where(F.col("fk_invoice_id").isNull()), "fk_original_payment_id", paid_on)
    return materialize(paid_on.df.unionByName(moved).unionByName(reversals).distinct())


def linked_payment_rules(payments: DataFrame, invoice_keys: KeySet) -> tuple[list, KeySet]:
    """The three payment rules for a set of deleted invoices.

    ``invoice``: the payment is on an invoice in the set; ``moved``: it was
    moved to one; ``reversal``: it has no invoice and reverses a payment on
    one (one hop only).
    """
    set_ones = payments.where(F.col("fk_invoice_id").isNotNull())
    paid_on = key_set(set_ones.join(invoice_keys.side(), F.col("fk_invoice_id") == F.col("key"), "left_semi"), "id")
    rules = [
        ("invoice", F.col("fk_invoice_id"), invoice_keys, None),
        ("moved", F.col("new_invoice_id"), invoice_keys, None),
        ("reversal", F.col("fk_original_payment_id"), paid_on, F.col("fk_invoice_id").isNull()),
    ]
    return rules, paid_on


def invoice_cascade(
    tables: dict[str, DataFrame], deleted_invoices: DataFrame, held: list[KeySet]
) -> dict[str, Split]:
    """Payments and gateway transactions that depend on deleted invoices."""
    inv = key_set(deleted_invoices, "id")
    refs = keys_of(deleted_invoices, "reference_number")
    pairs = tagged_keys({"1": refs})
    payments = linked_payments(tables["payments"], inv)
    held += [inv, pairs, payments]
    return {
        "payments": split_by_keys(tables["payments"], "id", payments),
        "payment_transactions": split_polymorphic(
            tables["payment_transactions"], "transaction_reference", "transaction_reference_type", pairs
        ),
    }


def account_splits(tables: dict[str, DataFrame], acc_ids: KeySet, held: list[KeySet]) -> dict[str, Split]:
    """Account namespace: the accounts, their logins and their three addresses.

    Sub-accounts are not followed.  Addresses are deleted even when another
    account also names them.
    """
    acc_ids_ci = materialize(acc_ids.df.select(id_key("key").alias("key")).distinct())
    held.append(acc_ids_ci)
    out = {
        "accounts": split_by_keys(tables["accounts"], "id", acc_ids),
        "logins": split_by_keys(tables["logins"], id_key("fk_account_id"), acc_ids_ci),
    }
    addresses = parent_keys(out["accounts"].deleted, ADDRESS_COLS)
    held.append(addresses)
    out["account_addresses"] = split_by_keys(tables["account_addresses"], "id", addresses)
    return out


def provisioning_split(
    service_nodes: DataFrame, forest: DataFrame, owner_numbers: KeySet, held: list[KeySet]
) -> Split:
    """Provisioning namespace: nodes reached from the numbers' roots."""
    nodes = key_set(reached_nodes(forest, owner_numbers.df), "lid")
    held.append(nodes)
    return split_by_keys(service_nodes, "lid", nodes)


def billing_splits(
    tables: dict[str, DataFrame],
    acc_ids: KeySet,
    deleted_accounts: DataFrame,
    held: list[KeySet],
    keep_options: bool = False,
) -> dict[str, Split]:
    """Billing namespace: options chains (unless kept), invoices, payments, transactions."""
    out = {"invoices": split_by_keys(tables["invoices"], "customer_id", acc_ids)}
    if not keep_options:
        heads = keys_of(deleted_accounts, "fk_account_options_id")
        options = KeySet(reachable(tables["account_options"], "id", "fk_subaccount_options_id", heads))
        held.append(options)
        out["account_options"] = split_by_keys(tables["account_options"], "id", options)
    out.update(invoice_cascade(tables, out["invoices"].deleted, held))
    return out


def accept_seeds(
    service_nodes: DataFrame, seeds: DataFrame, refused: DataFrame | None = None, forest: DataFrame | None = None
) -> tuple[KeySet, KeySet, KeySet, DataFrame]:
    """Account ids and numbers that may be purged, the refused keys (with ``why``), and the service nodes with their ``rooted`` mark."""
    numbers = keys_of(seeds, "key")
    if forest is None:
        forest = rooted_forest(service_nodes, numbers)
    bad = numbers_missing_service(forest, numbers).select(
        "key", F.lit("a reached service node has no physical service").alias("why")
    )
    if refused is not None:
        bad = bad.unionByName(refused.select("key", "why"))
    bad_keys = KeySet(stored(bad.groupBy("key").agg(F.min("why").alias("why"))))
    valid = seeds.join(
        bad_keys.side().select(F.col("key").alias("bad_key")), seeds["key"] == F.col("bad_key"), "left_anti"
    )
    valid = stored(valid)
    return key_set(valid, "id"), key_set(valid, "key"), bad_keys, forest


def side_rows(
    tables: dict[str, DataFrame], accounts: DataFrame, numbers: DataFrame, invoices: DataFrame, nodes: DataFrame
) -> DataFrame:
    """``(table_name, id)`` of the side rows and order transactions that go with purged customers.

    The last four are one-column ``key`` frames.
    """
    payments = tables["payment_transactions"].withColumn("table_name", F.lit("payment_transactions"))
    files = [tables["billing_side_rows"], tables["provisioning_side_rows"], payments]
    return cascade(files, SIDE_RULES, {"accounts": accounts, "numbers": numbers, "invoices": invoices, "nodes": nodes})


def without_rows(df: DataFrame, gone: DataFrame, table: str | None = None) -> DataFrame:
    """``df`` without the rows listed in ``gone`` ``(table_name, id)``; ``table`` names a file that holds one table."""
    if table is not None:
        return df.join(gone.where(F.col("table_name") == table).select("id"), "id", "left_anti").select(df.columns)
    return df.join(gone, ["table_name", "id"], "left_anti").select(df.columns)


def user_marks(
    user_rows: DataFrame, logins: DataFrame, profiles: dict[str, Profile], tables: tuple[str, ...] = ("users_roles",)
) -> DataFrame:
    """``(table_name, id, profile)``: the users that purged ``logins`` name under each profile, and their rows in ``tables``.

    All profiles are judged together: a row has one mark for each profile that deletes it.
    """
    marked = lambda column: F.explode(F.array(*[F.struct(F.lit(n).alias("profile"), p.user_name(column).alias("name")) for n, p in profiles.items()]))
    names = stored(logins.select(marked("username").alias("m")).select("m.*").where(F.col("name").isNotNull()).distinct(), "keys")
    users = user_rows.where((F.col("table_name") == "users") & F.col("user_name").isNotNull())
    users = users.select("table_name", "id", marked("user_name").alias("m")).select("table_name", "id", "m.*")
    users = stored(users.join(names, ["profile", "name"], "left_semi").select("table_name", "id", "profile"), "users")
    held = user_rows.where(F.col("table_name").isin(*tables) & F.col("user_id").isNotNull()).select("table_name", "id", "user_id")
    owners = users.select(F.col("id").alias("user_id"), "profile")
    return users.unionByName(held.join(owners, "user_id").select("table_name", "id", "profile"))


def purge_customers(
    tables: dict[str, DataFrame],
    seeds: DataFrame,
    refused: DataFrame | None = None,
    forest: DataFrame | None = None,
    keep_options: bool = False,
) -> PurgeResult:
    """Plan the purge of ``seeds`` ``(key, id)`` over ``tables``.

    ``key`` is the account number (it may be null, and may name no account);
    ``id`` the account id (null for unknown numbers).  ``refused`` ``(key,
    why)`` lists keys already refused by the caller (such as numbers held by
    several accounts); seeds with those keys are dropped.  ``forest`` may be
    passed in when several purges run over the same input.  With
    ``keep_options``, the accounts' billing options chains stay.
    """
    seeds = seeds.select("key", "id")
    acc_ids, owner_numbers, bad_keys, forest = accept_seeds(tables["service_nodes"], seeds, refused, forest)
    held = [bad_keys, acc_ids, owner_numbers]

    splits = account_splits(tables, acc_ids, held)
    splits["service_nodes"] = provisioning_split(tables["service_nodes"], forest, owner_numbers, held)
    splits.update(billing_splits(tables, acc_ids, splits["accounts"].deleted, held, keep_options))

    for name, df in tables.items():
        if name not in splits:
            splits[name] = Split(kept=df, deleted=df.where(F.lit(False)))

    status = purge_status(tables, seeds, bad_keys.df, forest, splits)
    result = PurgeResult(splits=splits, status=status, ids=acc_ids, numbers=owner_numbers, key_sets=held)
    return result


def purge_status(
    tables: dict[str, DataFrame],
    seeds: DataFrame,
    refused: DataFrame,
    forest: DataFrame,
    splits: dict[str, Split],
) -> DataFrame:
    """One outcome per requested key and namespace.

    ``error`` in every namespace for a refused key (with the cause),
    otherwise ``purged`` when the namespace loses at least one row for the
    key and ``not_found`` when it loses none.
    """
    keys = keys_of(seeds, "key")
    ids = seeds.where(F.col("key").isNotNull() & F.col("id").isNotNull()).select("key", "id").distinct()
    ids_ci = ids.select("key", id_key("id").alias("cid"))
    billed = splits["invoices"].deleted.select(F.col("customer_id").alias("id"))
    named = splits["logins"].deleted.select(id_key("fk_account_id").alias("cid"))
    owners = forest.where(F.col("rooted")).select(F.col("owner").alias("key"))
    hits = {
        "account": ids.join(splits["accounts"].deleted.select("id"), "id", "left_semi"),
        "identity": ids_ci.join(named, "cid", "left_semi"),
        "billing": ids.join(billed, "id", "left_semi"),
        "provisioning": keys.join(owners, "key", "left_semi"),
    }
    hits = [keys_hit.select("key", F.lit(namespace).alias("namespace")) for namespace, keys_hit in hits.items()]
    found = reduce(DataFrame.unionByName, hits).distinct().withColumn("hit", F.lit(True))
    refused_why = refused.select("key", "why")
    return (
        keys.select("key", F.explode(F.array(*[F.lit(n) for n in NAMESPACES])).alias("namespace"))
        .join(found, ["key", "namespace"], "left")
        .join(refused_why, "key", "left")
        .select(
            "key",
            "namespace",
            F.when(F.col("why").isNotNull(), F.lit("error"))
            .when(F.col("hit"), F.lit("purged"))
            .otherwise(F.lit("not_found"))
            .alias("status"),
            F.col("why").alias("message"),
        )
    )


def resolve_numbers(accounts: DataFrame, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeds and refused keys for a purge by account number.

    Returns ``(seeds, refused)``: every requested number with the id of the
    one account holding it (null if none), and the numbers held by several
    accounts, which the purge refuses.
    """
    from rowsweep.plans.seeds import select_by_key

    resolved = select_by_key(accounts, "name", "id", numbers)
    resolved = stored(resolved)
    seeds = resolved.select("key", "id")
    refused = resolved.where(F.col("ambiguous")).select(
        "key", F.lit("account number is held by several accounts").alias("why")
    )
    return seeds, refused

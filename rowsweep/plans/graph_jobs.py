"""Jobs that walk account parents, service trees and billing options chains.

These answer "what would a purge reach" questions before one runs:
descendants of resellers, the tree a number owns, nodes no walk reaches,
how options chains end, and which accounts share addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.operators.components import min_label_components
from rowsweep.operators.walk import BLOCKED, BROKEN, CYCLE, ROOT, climb, functional_paths, paths_from
from rowsweep.plans import customer_purge as cp
from rowsweep.plans.purge_jobs import RESELLER, SAMPLE_SUFFIX, UNKNOWN_NUMBER
from rowsweep.plans.seeds import numbers_ending_with, with_extra_keys
from rowsweep.session import stored
from rowsweep.sources.tables import read_table


def ancestor_paths(accounts: DataFrame) -> DataFrame:
    """``(ancestor_id, descendant_id, depth)`` for every account and each ancestor."""
    paths, _ = functional_paths(accounts, "id", "fk_parent_account_id")
    return paths.where(F.col("hop") > 0).select(
        F.col("node").alias("ancestor_id"), F.col("start").alias("descendant_id"), F.col("hop").alias("depth")
    )


def account_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account below each parent account, at any depth."""
    return ancestor_paths(read_table(spark, tables_dir, "accounts"))


def account_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's top ancestor and depth, flagging broken and cyclic chains."""
    accounts = read_table(spark, tables_dir, "accounts")
    walk = climb(accounts, "id", "fk_parent_account_id")
    done = walk.where(F.col("end") != CYCLE).select(
        "id", F.col("top").alias("root_id"), "depth",
        F.when(F.col("end") == ROOT, F.lit("ok")).otherwise(F.lit("broken")).alias("status"),
    )
    # Accounts on or leading into a cycle: the last account reached before
    # the first repeat, from their own paths (rare, so small).
    cyc = walk.where(F.col("end") == CYCLE).select("id")
    members = accounts.join(cyc, "id", "left_semi")
    paths, _ = functional_paths(members, "id", "fk_parent_account_id")
    last = paths.groupBy("start").agg(F.max(F.struct("hop", "node")).alias("m")).select(
        F.col("start").alias("id"), F.col("m.node").alias("root_id"), F.col("m.hop").alias("depth"), F.lit(CYCLE).alias("status")
    )
    return done.unionByName(last)


def sample_owners(nodes: DataFrame, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,)) -> DataFrame:
    return with_extra_keys(numbers_ending_with(nodes, "fk_account_id", suffix), list(extra))


def expand_hierarchy(spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER,)) -> DataFrame:
    """Nodes reached from the owners' roots through same-owner children, with levels."""
    nodes = read_table(spark, tables_dir, "service_nodes")
    owners = stored(sample_owners(nodes, suffix, extra), "keys")
    return cp.reached_nodes(cp.label_forest(nodes, owners), owners).select("lid", "fk_sid", "owner", "level")


def hierarchy_depth(
    spark: SparkSession, tables_dir: str, suffix: str = SAMPLE_SUFFIX, extra=(RESELLER, UNKNOWN_NUMBER)
) -> DataFrame:
    """Deepest tree level and reached node count per owner (null level if no tree)."""
    nodes = read_table(spark, tables_dir, "service_nodes")
    owners = stored(sample_owners(nodes, suffix, extra), "keys")
    reached = cp.reached_nodes(cp.label_forest(nodes, owners), owners)
    agg = reached.groupBy(F.col("owner").alias("key")).agg(
        F.max("level").alias("max_level"), F.count(F.lit(1)).alias("nodes")
    )
    return owners.join(agg, "key", "left").select(
        F.col("key").alias("owner"), F.col("max_level").cast("int"), F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes")
    )


def unreachable_service_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes no same-owner walk from a root reaches, with the first broken link."""
    nodes = read_table(spark, tables_dir, "service_nodes")
    walk = climb(nodes, "lid", "parent_id", "fk_account_id")
    reason = (
        F.when(F.col("end") == BROKEN, F.lit("dangling"))
        .when(F.col("end") == BLOCKED, F.lit("other_owner"))
        .otherwise(F.lit(CYCLE))
    )
    return (
        walk.where(F.col("end") != ROOT)
        .join(nodes.select(F.col("lid").alias("id"), "fk_account_id"), "id")
        .select(F.col("id").alias("lid"), "fk_account_id", reason.alias("reason"))
    )


def cross_owner_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes whose parent exists and has a different owner number."""
    nodes = read_table(spark, tables_dir, "service_nodes")
    parents = nodes.select(F.col("lid").alias("pid"), F.col("fk_account_id").alias("parent_owner"))
    return nodes.join(parents, F.col("parent_id") == F.col("pid")).where(
        F.col("fk_account_id") != F.col("parent_owner")
    ).select("lid", F.col("fk_account_id").alias("owner"), "parent_owner")


def options_chains(accounts: DataFrame, options: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per account: every options row reached from its head, and how the chain ends."""
    heads = accounts.where(F.col("fk_account_options_id").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("fk_account_options_id").alias("head")
    )
    paths, ends = paths_from(options, "id", "fk_subaccount_options_id", heads.select(F.col("head").alias("key")))
    reached = heads.join(paths, F.col("head") == F.col("start")).select("account_id", F.col("node").alias("id"), "hop")
    return reached, heads.join(ends, F.col("head") == F.col("start")).select("account_id", "length", "end")


def follow_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options rows reachable from each account's chain head, with hop numbers."""
    reached, _ = options_chains(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "account_options"))
    return reached


def chain_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's options chain ends, and whether it shares rows with another."""
    reached, how = options_chains(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "account_options"))
    reach_count = reached.groupBy("id").agg(F.countDistinct("account_id").alias("n"))
    shared = reached.join(reach_count.where(F.col("n") > 1), "id", "left_semi").select("account_id").distinct()
    return how.join(shared.withColumn("shared", F.lit(True)), "account_id", "left").select(
        "account_id", F.col("length").cast("int"), "end", F.coalesce("shared", F.lit(False)).alias("shared")
    )


def shared_address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts connected through shared addresses, grouped by component.

    Each address links its accounts to one hub (its smallest account id), so
    a popular address adds one edge per account, not one per pair.
    """
    accounts = read_table(spark, tables_dir, "accounts")
    links = accounts.select(
        "id", F.explode(F.array(*[F.col(c) for c in cp.ADDRESS_COLS])).alias("addr")
    ).where(F.col("addr").isNotNull()).distinct()
    hubs = links.groupBy("addr").agg(F.min("id").alias("hub"))
    edges = links.join(hubs, "addr").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    labels = min_label_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        F.col("v").alias("id"), F.col("label").alias("group_id"), "group_size"
    )

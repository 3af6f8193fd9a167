"""Set-based deletes: every delete is a pair of joins against a key set.

``left_semi`` against a key set gives the deleted rows and ``left_anti`` the
kept ones; together they are the input as a multiset, since a NULL key never
matches and so stays on the kept side.

Key sets are written as Parquet tables under the session's work folder
when first computed, because several tables reuse them: every plan that
reads a key set then starts from a short scan instead of repeating its
derivation, a lost executor recomputes nothing before it, and the planner
knows the set's size from its files.

Join strategies follow that size: the planner broadcasts a key set whose
files are below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution does the same at run time below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; a larger key set stays a
sort-merge join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsweep.session import stored


@dataclass
class Split:
    """Kept and deleted rows of one table; same schema, union equals input."""

    kept: DataFrame
    deleted: DataFrame


@dataclass
class KeySet:
    """A distinct, non-null, single-column (``key``) set, stored for reuse.

    The planner decides on a broadcast from the size of the set's files, and
    adaptive execution from its measured shuffle output.
    """

    df: DataFrame

    def side(self) -> DataFrame:
        """The key set as a join side."""
        return self.df


def keys_of(df: DataFrame, expr: Column | str) -> DataFrame:
    """Distinct non-null values of ``expr`` as a one-column ``key`` frame."""
    col = F.col(expr) if isinstance(expr, str) else expr
    return df.select(col.alias("key")).where(F.col("key").isNotNull()).distinct()


def materialize(keys: DataFrame) -> KeySet:
    """Store a key frame so every table that uses it computes it once."""
    return KeySet(stored(keys, "keys"))


def key_set(df: DataFrame, expr: Column | str) -> KeySet:
    return materialize(keys_of(df, expr))


def union_keys(*sets: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, sets).distinct()


def split_by_keys(df: DataFrame, expr: Column | str, keys: KeySet) -> Split:
    """Delete the rows whose ``expr`` is in ``keys``; NULL never matches."""
    col = F.col(expr) if isinstance(expr, str) else expr
    side = keys.side()
    cond = col == side["key"]
    return Split(kept=df.join(side, cond, "left_anti"), deleted=df.join(side, cond, "left_semi"))


def keys_via_path(keys: KeySet, path: list[tuple[DataFrame, str, Column | str]]) -> KeySet:
    """Follow ``keys`` through intermediate tables to the ids they reach.

    Each hop is ``(table, id_col, ref_col)``: the next key set is the
    ``id_col`` of the table's rows whose ``ref_col`` is in the current set.
    """
    current = keys
    for table, id_col, ref_col in path:
        ref = F.col(ref_col) if isinstance(ref_col, str) else ref_col
        side = current.side()
        reached = table.join(side, ref == side["key"], "left_semi")
        current = key_set(reached, id_col)
    return current


def delete_via_path(
    df: DataFrame, expr: Column | str, keys: KeySet, path: list[tuple[DataFrame, str, Column | str]]
) -> Split:
    """Delete rows that reach ``keys`` through one or more intermediate tables."""
    return split_by_keys(df, expr, keys_via_path(keys, path))


def tagged_keys(keys_by_tag: dict[str, DataFrame]) -> KeySet:
    """Pairs ``(tag, key)`` for a reference column whose meaning depends on a tag."""
    parts = [k.select(F.lit(tag).alias("tag"), F.col("key")) for tag, k in keys_by_tag.items()]
    frame = reduce(DataFrame.unionByName, parts).where(F.col("key").isNotNull()).distinct()
    return KeySet(stored(frame, "keys"))


def split_polymorphic(df: DataFrame, ref_col: str, tag_col: str, pairs: KeySet) -> Split:
    """Delete rows whose reference matches a key only under its own tag.

    The tag must equal exactly; a NULL tag or reference never matches.
    """
    side = pairs.side()
    cond = (F.col(tag_col) == side["tag"]) & (F.col(ref_col) == side["key"])
    return Split(kept=df.join(side, cond, "left_anti"), deleted=df.join(side, cond, "left_semi"))


def parent_keys(children: DataFrame, fk_cols: list[str]) -> KeySet:
    """Ids that deleted children point at through any of ``fk_cols``."""
    return key_set(children.select(F.explode(F.array(*[F.col(c) for c in fk_cols])).alias("k")), "k")


def flag_rules(df: DataFrame, rules: list[tuple[str, Column, KeySet, Column | None]], id_col: str = "id") -> DataFrame:
    """Add one boolean column per rule telling whether the rule reaches the row.

    A rule is ``(flag_name, expr, keys, guard)``: the row matches when
    ``guard`` holds (if given) and ``expr`` is in ``keys``.  Each rule joins only
    the rows whose own reference is set, so rows without one never meet in a
    single task, and no join carries an OR condition.  What the rules find comes
    back by ``id_col``, which no two rows share.
    """
    found = []
    for name, expr, keys, guard in rules:
        able = df.where(expr.isNotNull() if guard is None else expr.isNotNull() & guard)
        side = keys.side().select(F.col("key").alias("__key"))
        found.append(able.join(side, expr == F.col("__key"), "left_semi").select(F.col(id_col).alias("__id"), F.lit(name).alias("__rule")))
    flags = reduce(DataFrame.unionByName, found).groupBy("__id").agg(*(F.bool_or(F.col("__rule") == r[0]).alias(r[0]) for r in rules))
    marked = df.join(flags, F.col(id_col) == F.col("__id"), "left")
    return marked.select(*df.columns, *(F.coalesce(r[0], F.lit(False)).alias(r[0]) for r in rules))


def split_any_rule(df: DataFrame, rules: list[tuple[str, Column, KeySet, Column | None]], id_col: str = "id") -> Split:
    """Delete a row once if any rule reaches it (several rules may)."""
    names = [r[0] for r in rules]
    flagged = flag_rules(df, rules, id_col)
    hit = reduce(lambda a, b: a | b, [F.col(n) for n in names])
    return Split(
        kept=flagged.where(~hit).drop(*names),
        deleted=flagged.where(hit).drop(*names),
    )


def delete_by_keys(df: DataFrame, expr: Column | str, keys: DataFrame) -> Split:
    """Delete rows whose ``expr`` is in a raw ``key`` frame.

    The frame may repeat keys and hold NULLs: it is reduced to distinct
    non-null keys first, and a NULL never matches.
    """
    return split_by_keys(df, expr, key_set(keys, "key"))

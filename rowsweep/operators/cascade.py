"""Deletes that spread over many small tables, by rules held as data.

The small tables share a few long files, so the rules are not one join each.
Every reference of a row becomes a narrow link ``(source, key)``, and a round
joins the links of all tables with the keys that became known before it.  A rule
runs in the first round in which its source is complete, so there are as many
rounds as the longest chain of rules, whatever the number of tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsweep.session import stored


@dataclass(frozen=True)
class Rule:
    """Rows of ``table`` go if ``column`` is among the keys of ``source``.

    ``source`` is a key set given by the caller, or ``other_table.column``: the
    values in that column of the rows deleted from the other table.  With
    ``when``, the rule holds only for rows that have that value in that column.
    """

    table: str
    column: str
    source: str
    when: tuple[str, str] | None = None


def rule_rounds(rules: list[Rule], given: set[str]) -> list[list[str]]:
    """Sources by round: each comes after all rules that delete from its table."""
    deleting = {rule.table: {r.source for r in rules if r.table == rule.table} for rule in rules}

    def round_of(source: str, above: tuple[str, ...] = ()) -> int:
        if source in given:
            return 0
        table = source.partition(".")[0]
        if table not in deleting:
            raise ValueError(f"no rule deletes from {table!r}, which {source!r} refers to")
        if source in above:
            raise ValueError(f"rules depend on each other: {' <- '.join((*above, source))}")
        return 1 + max(round_of(s, (*above, source)) for s in deleting[table])

    rounds: dict[int, list[str]] = {}
    for source in sorted({r.source for r in rules}):
        rounds.setdefault(round_of(source), []).append(source)
    return [rounds[i] for i in sorted(rounds)]


def _entries(rows: DataFrame, entries: list) -> DataFrame:
    """``(table_name, id, source, key)``: the non-null ones among the given ``(condition, source, column)``."""
    made = [
        F.when(condition & F.col(column).isNotNull(), F.struct(F.lit(source).alias("source"), F.col(column).cast("string").alias("key")))
        for condition, source, column in entries
    ]
    return rows.select("table_name", "id", F.explode(F.array_compact(F.array(*made))).alias("e")).select("table_name", "id", "e.*")


def cascade(files: list[DataFrame], rules: list[Rule], given: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id)`` of every row that the rules delete, stored.

    ``files`` have ``table_name`` and ``id``, and the rules' columns where their
    tables are in them; ``given`` are one-column ``key`` frames.  Keys are
    compared as text; a null matches nothing.
    """
    own = F.col("table_name")
    passed_on = sorted({r.source for r in rules} - set(given))
    links, gives = [], []
    for rows in files:
        here = [r for r in rules if r.column in rows.columns and (r.when is None or r.when[0] in rows.columns)]
        links.append(
            _entries(rows, [((own == r.table) & (F.lit(True) if r.when is None else F.col(r.when[0]) == r.when[1]), r.source, r.column) for r in here])
        )
        exports = [(source, *source.split(".")) for source in passed_on]
        exports = [(own == table, source, column) for source, table, column in exports if column in rows.columns]
        if exports:
            gives.append(_entries(rows, exports))
    # Stored, so that the wide rows are read once and not in every round.
    links = stored(reduce(DataFrame.unionByName, links), "links")
    gives = stored(reduce(DataFrame.unionByName, gives), "links") if gives else None
    found: list[DataFrame] = []
    for sources in rule_rounds(rules, set(given)):
        keys = [given[s].select(F.lit(s).alias("source"), F.col("key").cast("string").alias("key")) for s in sources if s in given]
        if found:
            gone = reduce(DataFrame.unionByName, found)
            keys.append(gives.where(F.col("source").isin(*sources)).join(gone, ["table_name", "id"], "left_semi").select("source", "key"))
        # Stored, so that a key that many rows share can be split among tasks.
        keys = stored(reduce(DataFrame.unionByName, keys).where(F.col("key").isNotNull()).distinct(), "keys")
        hit = links.where(F.col("source").isin(*sources)).join(keys, ["source", "key"], "left_semi")
        found.append(stored(hit.select("table_name", "id").distinct(), "cascade"))
    return stored(reduce(DataFrame.unionByName, found).distinct(), "cascade")

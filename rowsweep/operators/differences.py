"""Differences between two versions of a table, rows compared whole.

A difference lists each distinct row whose number of copies changed, with the
number before and after.  It is as large as the change, not as the table, and
together with the older version it gives the newer one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES, COPIES_BEFORE = "__copies", "__copies_before"
#: Copies of one row that are written out at a time.
COPIES_AT_ONCE = 10_000


def equal_rows(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Rows are equal in all ``columns``; nulls equal each other."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def differences(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``COPIES_BEFORE`` in ``old`` and ``COPIES`` in ``new``.

    Without ``old``, every row is new.  Both must have the same columns: a table
    that gained or lost one needs a full copy.
    """
    sides = new.select("*", F.lit(0).alias(COPIES_BEFORE), F.lit(1).alias(COPIES))
    if old is not None:
        sides = sides.unionByName(old.select("*", F.lit(1).alias(COPIES_BEFORE), F.lit(0).alias(COPIES)))
    counted = sides.groupBy(*new.columns).agg(F.sum(COPIES_BEFORE).alias(COPIES_BEFORE), F.sum(COPIES).alias(COPIES))
    return counted.where(F.col(COPIES_BEFORE) != F.col(COPIES))


def with_differences(old: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The newer version of a table, from the older one and what ``differences`` found."""
    columns = [c for c in changed.columns if c not in (COPIES, COPIES_BEFORE)]
    blocks = changed.where(F.col(COPIES) > 0).withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor((F.col(COPIES) - 1) / COPIES_AT_ONCE))))
    in_block = F.least(F.lit(COPIES_AT_ONCE), F.col(COPIES) - F.col("__block") * COPIES_AT_ONCE)
    now = blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1), in_block))).select(columns)
    if old is None:
        return now
    return old.join(changed, equal_rows(old, changed, columns), "left_anti").select(columns).unionByName(now)

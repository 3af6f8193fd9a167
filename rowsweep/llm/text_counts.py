"""Counts over whole texts, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java pattern of a character that belongs to a word: anything but ASCII white space.
WORD_CHAR = r"[^\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column, block: int = 512) -> Column:
    """Array of the sums of an array of whole numbers up to each of its items.

    Sums are built block by block, because appending to an array copies it.
    ``numbers`` must be a plain column or bound, as each block reads it.
    """
    none = F.array().cast("array<int>")

    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), none.alias("sums"))

        def add(done: Column, n: Column) -> Column:
            total = done["total"] + n
            return F.struct(total.alias("total"), F.concat(done["sums"], F.array(total)).alias("sums"))

        return F.aggregate(part, start, add, lambda done: done["sums"])

    def shifted(blocks: Column) -> Column:
        ends = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        earlier = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        return bind(ends, lambda e: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda n: n + earlier(e, i)))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(block))
    blocks = F.transform(starts, lambda at: sums(F.slice(numbers, at, F.lit(block))))
    return F.when(F.size(numbers) == 0, none).otherwise(bind(blocks, shifted))


def words(text: Column) -> Column:
    """Array of a text's words; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def count_matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(WORD_CHAR)))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def window_hashes(word_list: Column, width: int = 3) -> Column:
    """64-bit hash of each window of ``width`` words, in order; empty for a shorter text."""
    hashes = F.transform(word_list, lambda w, i: F.xxhash64(w, *(F.get(word_list, i + k) for k in range(1, width))))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(word_list) - (width - 1), F.lit(0)))


def words_in_repeated_windows(hashes: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    ``hashes`` are the text's ``window_hashes``, best as a column of an earlier
    ``select``, so that they are computed once.  Only a text that repeats a
    window sorts them to learn where; each repeated window then covers the
    words up to the next one, ``width`` at most.
    """

    def positions(ordered: Column) -> Column:
        def same(i: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, other)["h"], F.lit(False))

        twice = F.filter(ordered, lambda x, i: same(i, i + 1) | same(i, i - 1))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return (
        F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
        .otherwise(bind(bind(ordered, positions), covered))
        .cast("long")
    )

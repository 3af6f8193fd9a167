"""URL lists behind a blocked Bloom filter and an exact join.

A listed entry is a canonical host and the start of a path; it covers the host,
its subdomains and every path that starts so.  Each URL offers the entries that
could cover it (its parent domains with the starts of its path that are as long
as a listed one), a Bloom filter drops nearly all of those that are not listed,
and only the rest reach the exact join with the list, which removes false
positives.

The filter is blocked: all bits of an entry lie in one 64-bit word, so a test
is one lookup.  Its size is fixed by ``filter_words``, not by the data, which is
why it may be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.session import stored

#: 2 MB as words with their numbers: about 1% false positives for a million entries.
FILTER_WORDS = 1 << 17
BITS_PER_ENTRY = 4

#: Editorial rules (host, start of the path, verdict).
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: The list where none is given: sites for advertising, gambling, adult content and spam, under each of the domains below.
LISTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
LISTED_DOMAINS = ("example.com", "example.net", "example.org")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _word_and_mask(key: Column) -> tuple[Column, Column]:
    """The filter word of an entry and the bits that it sets there."""
    bits = F.xxhash64(key, F.lit("bits"))
    each = [F.expr("1L") for _ in range(BITS_PER_ENTRY)]
    shifts = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int") for i in range(BITS_PER_ENTRY)]
    masks = [F.call_function("shiftleft", one, by) for one, by in zip(each, shifts)]
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).cast("int"), reduce(Column.bitwiseOR, masks)


def bloom_filter(keys: DataFrame, key_col: str) -> DataFrame:
    """``(word, bits)``: the filter of the keys, at most ``FILTER_WORDS`` rows."""
    word, mask = _word_and_mask(F.col(key_col))
    return keys.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))


def match_listed(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """``(host, path, entry, verdict, rank)`` of the listed entry that covers each URL best.

    ``urls`` has distinct ``(host, path)``, ``listed`` has ``(host, path,
    verdict, rank)``.  The highest rank wins, then the longest entry.  URLs that
    no entry covers are left out; entries with a null host or path cover nothing.
    """
    entries = listed.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.col("host").alias("entry_host"), F.col("path").alias("entry_path"), "verdict", "rank"
    )
    entries = entries.withColumn("key", F.concat("entry_host", "entry_path"))
    extent = entries.agg(
        F.max(F.size(F.split("entry_host", r"\."))).alias("labels"), F.collect_set(F.length("entry_path")).alias("sizes")
    ).first()
    # Longer domains than any listed one and starts of other lengths need no lookup.
    labels, sizes = F.split("host", r"\."), F.array(*map(F.lit, sorted(extent["sizes"]))).cast("array<int>")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(extent["labels"] or 1))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    starts = F.transform(F.filter(sizes, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    offers = urls.withColumn("domain", F.explode(domains)).withColumn("key", F.explode(F.transform(starts, lambda s: F.concat("domain", s))))
    word, mask = _word_and_mask(F.col("key"))
    possible = (
        offers.withColumns({"word": word, "mask": mask})
        .join(F.broadcast(bloom_filter(entries, "key")), "word")
        .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
    )
    covers = (F.col("domain") == F.col("entry_host")) & F.startswith("path", "entry_path")
    entry = F.concat("entry_host", "entry_path")
    best = F.max(F.struct("rank", F.length(entry).alias("size"), entry.alias("entry"), "verdict"))
    found = possible.join(entries, "key").where(covers).groupBy("host", "path").agg(best.alias("best"))
    return found.select("host", "path", "best.entry", "best.verdict", "best.rank")


def filter_urls(rows: DataFrame, url_col: str, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``entry``, ``rank`` and ``verdict`` of the URL.

    These five replace columns of the same names.  Every row is returned.  A URL that no entry covers, a null URL and one
    without ``://`` get the default verdict and a null entry.  Each distinct URL
    is judged once, however many rows share it.
    """
    own = rows.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("entry", "rank", "verdict")
    # Stored, so that the join with a URL that very many rows share can be split.
    found = stored(match_listed(own.select("host", "path").distinct(), listed), "urls")
    return own.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judge_pages(spark: SparkSession, tables_dir: str, listed: DataFrame | str | None = None) -> DataFrame:
    """Allow or block every page by the editorial rules, and where none fits by the listed sites.

    ``listed`` has the ``host`` and ``path`` of each entry to block, as a table of
    any size or the path of one in Parquet; the default is ``LISTED_SITES``.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    if listed is None:
        sites = [(f"{site}.{domain}", "") for site in LISTED_SITES for domain in LISTED_DOMAINS]
        listed = spark.createDataFrame(sites, "host string, path string")
    elif isinstance(listed, str):
        listed = spark.read.parquet(listed)
    rules = spark.createDataFrame([(*rule, 1) for rule in RULES], "host string, path string, verdict string, rank int")
    blocked = listed.select("host", "path", F.lit("block").alias("verdict"), F.lit(0).alias("rank"))
    return filter_urls(pages, "url", rules.unionByName(blocked)).select(
        "page_id", "host", "path", F.when(F.col("rank") == 1, F.col("entry")).alias("rule"), "verdict"
    )

"""Secrets in texts: fixed patterns, and a Markov test for random strings.

The patterns find assignments, access keys and long hex strings.  Other secrets
are only recognisable as random: a first-order Markov model of random strings
and one of ordinary identifiers give each long run of letters and digits a
log-likelihood ratio, and runs that the random model explains clearly better
are added to the findings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.llm.text_counts import bind, running_totals
from rowsweep.session import stored

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
#: Stands for each character of an assignment while the runs beside it are looked for.
HIDDEN = "\x01"
#: Runs that the Markov models judge, if no assignment covers a part of them; the alphabet has each of their characters.
RUN = r"(?<![A-Za-z0-9+/_=\x01-])[A-Za-z0-9+/_=-]{20,}+(?!\x01)"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
KINDS = ("assign", "access", "hex", "random")
#: Strings of each sort that are made for the models to learn from.
MADE_STRINGS = 20_000
#: Mean log-likelihood ratio for each pair of characters from which a run counts as random.
THRESHOLD = 1.0
#: Words of the numbered identifiers that the models learn from.
IDENTIFIER_WORDS = (
    "account", "archive", "article", "backup", "blog", "build", "category", "chapter", "client", "config", "customer",
    "daily", "data", "draft", "event", "export", "figure", "final", "group", "guide", "home", "how", "image", "index",
    "invoice", "item", "large", "level", "list", "log", "message", "model", "monthly", "new", "news", "number", "order",
    "our", "page", "part", "photo", "product", "project", "public", "query", "release", "report", "section", "server",
    "shop", "small", "story", "summary", "table", "test", "the", "to", "update", "user", "version", "video", "we", "why", "with",
)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """``(found, value, before)`` of each match: its text, that of ``group``, and the text since the last match.

    One more entry has the text after the last match.
    """
    found, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    return F.arrays_zip(found.alias("found"), value.alias("value"), F.split(text, pattern, -1).alias("before"))


def find_spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Array of ``(start, kind, end, value)`` of the leftmost non-overlapping matches.

    Positions count characters from 0, the end is exclusive, and ``value`` is the
    text of ``group``; matches whose value has fewer than ``least`` characters
    are left out.  The texts between the matches give their places.
    """
    size = lambda piece: F.coalesce(F.length(piece["found"]), F.lit(0))

    def place(pieces: Column) -> Column:
        def span(piece: Column, end: Column) -> Column:
            return F.struct((end - size(piece)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))

        steps = F.transform(pieces, lambda p: F.length(p["before"]) + size(p))
        ends = bind(steps, lambda s: running_totals(s))
        spans = bind(ends, lambda e: F.transform(pieces, lambda p, i: span(p, F.get(e, i))))
        return F.filter(spans, lambda s: F.length(s["value"]) >= max(least, 1))

    blank = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), bind(_matches(text, pattern, group), place)).otherwise(blank)


def hide_assignments(text: Column) -> Column:
    """``text`` with ``HIDDEN`` for each character of an assignment."""

    def hide(piece: Column) -> Column:
        found = F.coalesce(piece["found"], F.lit(""))
        hidden = F.repeat(F.lit(HIDDEN), F.length(found))
        return F.concat(piece["before"], F.when(F.length(piece["value"]) >= ASSIGNED_CHARS, hidden).otherwise(found))

    return F.array_join(F.transform(_matches(text, ASSIGNMENT, 2), hide), "")


def labelled_strings(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """``(value, random)``: strings to learn from.

    Random strings are digests of a counter in three alphabets.  Ordinary
    identifiers are all runs of letters and separators in ``runs``, which hold
    no digits.  Each counts once, so a page with many copies weighs no more than
    another.
    """
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    kinds = F.array(F.base64(digest), F.lower(F.hex(digest)), F.translate(F.upper(F.base64(digest)), "+/=", "234"))
    made = spark.range(MADE_STRINGS).select(kinds[(F.col("id") % 3).cast("int")].alias("value"), F.lit(True).alias("random"))
    plain = runs.where(~F.rlike("value", F.lit("[0-9]"))).select("value", F.lit(False).alias("random"))
    return made.unionByName(plain.distinct())


def numbered_identifiers(spark: SparkSession) -> DataFrame:
    """``(value, random)``: ordinary identifiers with numbers, such as dated paths, time stamps and numbered names.

    Runs of a corpus cannot teach these, as those with digits may be secrets.
    """

    def number(salt: int, low: int, high: int) -> Column:
        value = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low + 1)) + low
        return F.lpad(value.cast("string"), len(str(high)), "0")

    def word(salt: int) -> Column:
        words = F.array(*map(F.lit, IDENTIFIER_WORDS))
        return F.get(words, F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(IDENTIFIER_WORDS))).cast("int"))

    date = [number(1, 1990, 2039), number(2, 1, 12), number(3, 1, 31)]
    clock = [number(4, 0, 23), number(5, 0, 59), number(6, 0, 59)]
    names = [word(salt) for salt in range(10, 14)]
    forms = (
        F.concat_ws("/", *date, F.concat_ws("-", *names)),
        F.concat_ws("_", names[0], F.concat_ws("-", *date), F.concat_ws("-", *clock), names[1]),
        F.concat(*date, F.lit("T"), *clock, F.lit("-"), F.concat_ws("-", *names[:2])),
        F.concat_ws("-", *(number(salt, 0, 9999) for salt in range(20, 25))),
        F.concat(F.lit("+"), F.concat_ws("-", number(7, 1, 99), *(number(salt, 0, 999) for salt in range(20, 25)))),
        F.concat_ws("_", *names, number(8, 0, 999)),
        F.concat(*(F.initcap(name) for name in names), number(8, 0, 99)),
        F.upper(F.concat_ws("_", *names, number(8, 0, 9))),
        F.concat_ws("/", names[0], number(9, 0, 99999), names[1], F.concat(names[2], number(8, 0, 99))),
    )
    form = F.get(F.array(*forms), (F.col("id") % len(forms)).cast("int"))
    return spark.range(MADE_STRINGS).select(form.alias("value"), F.lit(False).alias("random"))


def pair_scores(*samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random over ordinary.

    Each sample has ``(value, random)``, and small samples count as much as
    large ones.  One value for each pair of ``ALPHABET``, row by row; unseen
    pairs are smoothed.
    """
    size = len(ALPHABET)
    neighbours = lambda chars: F.transform(F.sequence(F.lit(1), F.size(chars) - 1), lambda i: F.concat(F.get(chars, i - 1), F.get(chars, i)))
    seen: dict[bool, list[dict[str, int]]] = {True: [], False: []}
    for sample in samples:
        pairs = sample.where(F.length("value") > 1).select("random", F.explode(bind(F.split("value", ""), neighbours)).alias("pair"))
        # At most two rows for each pair of the alphabet.
        rows = pairs.where(F.translate("pair", ALPHABET, "") == "").groupBy("random", "pair").count().collect()
        for random, counts in seen.items():
            counts.append({row["pair"]: row["count"] for row in rows if row["random"] == random})

    def logs(samples: list[dict[str, int]]) -> list[float]:
        """Log-probability of each second character; rare first ones lean on how common the second is."""
        most = max(sum(counts.values()) for counts in samples)
        table = [[0.0] * size for _ in range(size)]
        for counts in samples:
            for (first, second), n in counts.items():
                table[ALPHABET.index(first)][ALPHABET.index(second)] += n * most / sum(counts.values())
        common = [sum(column) + 0.5 for column in zip(*table)]
        share = [c / sum(common) for c in common]
        return [math.log((n + 5 * p) / (sum(row) + 5)) for row in table for n, p in zip(row, share)]

    return [r - o for r, o in zip(logs(seen[True]), logs(seen[False]))]


def randomness(value: Column, scores: list[float]) -> Column:
    """Mean score of a string's pairs of characters."""
    table = F.split(F.lit(",".join(f"{s:.4f}" for s in scores)), ",").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1)

    def mean(at: Column) -> Column:
        score = lambda i: F.get(table, F.get(at, i - 1) * len(ALPHABET) + F.get(at, i))
        total = F.aggregate(F.sequence(F.lit(1), F.size(at) - 1), F.lit(0.0), lambda acc, i: acc + score(i))
        return total / (F.size(at) - 1)

    return bind(places, mean)


def precision_and_recall(labelled: DataFrame, scores: list[float], threshold: float = THRESHOLD) -> tuple[float, float]:
    """How many of the strings found are random, and how many random ones are found, in ``(value, random)``."""
    found = labelled.select("random", (randomness(F.col("value"), scores) >= threshold).alias("found"))
    both, found, random = found.agg(
        F.count_if(F.col("random") & F.col("found")), F.count_if("found"), F.count_if("random")
    ).first()
    return both / max(found, 1), both / max(random, 1)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, patterns, random)`` for every row of ``docs``: its spans of both sorts.

    Each span has ``start``, ``kind`` (its place in ``KINDS``), ``end`` and
    ``value``, and both arrays are sorted by start, then kind.  A random run that
    overlaps a pattern's span is not listed again.  A null text has no spans,
    repeated rows are returned as often as they come, and an empty table gives
    no rows.
    """
    # A line feed, like the character that hides assignments, belongs to no pattern.
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(HIDDEN), F.lit("\n"))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "assigned", find_spans(F.col("text"), ASSIGNMENT, 0, group=2, least=ASSIGNED_CHARS)
    )
    others = [find_spans(F.col("text"), ACCESS_KEY, 1), find_spans(F.col("text"), HEX_STRING, 2)]
    rest = F.when(F.size("assigned") == 0, F.col("text")).otherwise(hide_assignments(F.col("text")))
    found = found.select("id", F.sort_array(F.concat("assigned", *others)).alias("patterns"), rest.alias("rest"))
    # Access keys and hex strings lie within one run.
    listed = lambda run: F.rlike(run["value"], F.lit(f"{ACCESS_KEY}|{HEX_STRING}"))
    spans = found.select("id", "patterns", F.filter(find_spans(F.col("rest"), RUN, 3), lambda run: ~listed(run)).alias("runs"))
    spans = stored(spans, "secrets")
    runs = spans.select(F.explode("runs.value").alias("value"))
    scores = pair_scores(labelled_strings(docs.sparkSession, runs), numbered_identifiers(docs.sparkSession))
    random = F.filter("runs", lambda run: randomness(run["value"], scores) >= THRESHOLD)
    return spans.select(F.col("id").alias(id_col), "patterns", random.alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in range(3)),
        F.sha2(span_list(F.col("patterns")), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat("patterns", "random"))).alias("spans"),
    )

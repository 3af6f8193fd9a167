"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules decides the cost but never the verdict.  Each rule is tried on a sample:
the share that it rejects and the time it takes give its rejections per second,
and the rules run in falling order of that.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.llm.text_counts import (
    count_matches,
    repeated_lines,
    window_hashes,
    words,
    words_in_repeated_windows,
)
from rowsweep.session import stored

#: Rows that costs and selectivities are estimated on.
SAMPLE_ROWS = 500


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second first.

    The estimate takes the first rows that Spark reads, from as few partitions
    as hold them.  A rule's time is its best of three, less that of a rule that
    does nothing.  A poor estimate costs time only; the cascade gives the same
    verdicts in any order.
    """
    sample = stored(docs.sparkSession.createDataFrame(docs.take(sample_rows), docs.schema), "rules")

    def tried(broken: Column) -> tuple[float, float]:
        times = []
        for _ in range(3):
            began = time.monotonic()
            rejected = sample.agg(F.avg(broken.eqNullSafe(True).cast("double"))).first()[0] or 0.0
            times.append(time.monotonic() - began)
        return rejected, min(times)

    _, nothing = tried(F.lit(False))
    value = {}
    for name, broken in rules.items():
        rejected, seconds = tried(broken)
        value[name] = rejected / max(seconds - nothing, 1e-4)
    return sorted(rules, key=lambda name: -value[name])


def first_broken(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that a row breaks, else null.

    A rule that gives null is not broken.  Later rules are not evaluated.
    """
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(rules[name], F.lit(name))
    return cascade


def text_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column) -> dict[str, Column]:
    """Rules for prose, from counts at hand and from the text itself."""
    return {
        "symbols": n_symbols * 10 > n_words,
        "word length": (word_chars < 2 * n_words) | (word_chars > 15 * n_words),
        "repeated lines": n_dup_lines * 10 > 3 * (count_matches(text, "\n") + 1),
        "capitals": count_matches(text, r"\p{Lu}") * 10 > 3 * word_chars,
    }


def score_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated three-word windows; the cascade judges the
    others, and ``broken_rule`` names what it found.  A null text has no words.
    """
    text = F.col("text")
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("words", words(text))
    counted = split.withColumn("windows", window_hashes(F.col("words"))).select(
        "id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_matches(text, r"[#*$%&|<>]").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        words_in_repeated_windows(F.col("windows")).alias("n_repeat_words"),
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = text_rules(*(F.col(c) for c in ("text", "n_words", "word_chars", "n_symbols", "n_dup_lines")))
    # Only texts that reach the cascade tell what its rules reject.
    order = order_rules(counted, {name: ~base_failed & broken for name, broken in rules.items()})
    # The cascade finds whether a rule is broken; the name is the first in a fixed order, and only rejected texts need it.
    named = F.when(first_broken(rules, order).isNotNull(), first_broken(rules, list(rules)))
    broken = F.when(base_failed, F.lit("base")).otherwise(named)
    return counted.withColumn("broken_rule", broken).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("broken_rule") == "base").eqNullSafe(True).alias("base_failed"),
        F.col("broken_rule").isNull().alias("kept"), "broken_rule",
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))

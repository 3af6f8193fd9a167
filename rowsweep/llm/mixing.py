"""Mixtures by raking: sample documents so that sources, languages and topics get their shares.

Documents fall into cells of source, language and topic.  Iterative
proportional fitting scales the tokens wanted from each cell until every
source, language and topic has its target share, without wanting more of a cell
than it holds.  What is wanted over what is there is the probability with which
a cell's documents are drawn.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.llm.exact_duplicates import free_name
from rowsweep.llm.text_counts import count_matches
from rowsweep.session import stored

DIMENSIONS = ("source", "language", "topic")
#: Share of all tokens that the sample should hold.
TOKEN_SHARE = 0.6
#: Targets are shares of tokens to this power: below 1, small categories gain.
TEMPERATURE = 0.9
#: Raking ends when a round moves no more than this part of the sample.
TOLERANCE = 0.002
PATIENCE = 10
logger = logging.getLogger(__name__)
#: Marks of topics; a text belongs to the topic with the most marks, or to none.
TOPICS = {
    "tables": r"\|",
    "contacts": r"@",
    "settings": r"[=:] ?\"",
    "legal": r"[Cc]opyright|[Ll]icen[cs]e|[Ww]arranty",
}


def text_topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic whose pattern matches most often; ``general`` without any match.

    Of equal counts, the topic named first wins.
    """
    counts = [
        F.struct(count_matches(text, pattern).alias("n"), F.lit(-i).alias("order"), F.lit(name).alias("topic"))
        for i, (name, pattern) in enumerate(topics.items())
    ]
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).alias("order"), F.lit("general").alias("topic"))
    return F.array_max(F.array(none, *counts))["topic"]


def tempered_targets(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """``(dimension, share)``: each category's share of tokens, raised to a power and scaled to a sum of 1."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(dimension, (F.col("size") / total).alias("share"))


def given_targets(spark: SparkSession, dimension: str, shares: Mapping[str, float]) -> DataFrame:
    """``(dimension, share)`` of a caller's weights, scaled to a sum of 1; categories that are not named get nothing."""
    if not shares or min(shares.values()) < 0 or not sum(shares.values()) > 0:
        raise ValueError(f"the shares of {dimension} must be positive numbers")
    total = sum(shares.values())
    return spark.createDataFrame([(name, share / total) for name, share in shares.items()], f"{dimension} string, share double")


def share_gaps(cells: DataFrame, targets: Mapping[str, DataFrame], token_share: float = TOKEN_SHARE) -> DataFrame:
    """``(dimension, category, share, reached)``: each target share, and what the raked ``cells`` reach of it."""
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * token_share or 1.0
    parts = None
    for dimension, shares in targets.items():
        now = cells.groupBy(dimension).agg((F.sum("wanted") / total).alias("reached"))
        part = shares.join(now, dimension, "full").select(
            F.lit(dimension).alias("dimension"), F.col(dimension).alias("category"),
            F.coalesce("share", F.lit(0.0)).alias("share"), F.coalesce("reached", F.lit(0.0)).alias("reached"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], token_share: float = TOKEN_SHARE) -> DataFrame:
    """``cells`` (one row for each, with ``tokens``) with the tokens ``wanted`` of each.

    ``targets`` gives ``(dimension, share)`` for each dimension to fit.  A
    category without a target is not drawn, and one that holds less than its
    target gives all that it has.  Rounds go on until they change nothing, or
    ``PATIENCE`` of them in a row come no closer to that.  Both also happen if the
    targets cannot all be met; ``share_gaps`` tells by how much.
    """
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * token_share
    cells = cells.withColumn("wanted", F.col("tokens") * token_share)
    least, waited = float("inf"), 0
    while waited < PATIENCE:
        fitted = cells.withColumn("before", F.col("wanted"))
        for dimension, shares in targets.items():
            now = fitted.groupBy(dimension).agg(F.sum("wanted").alias("now"))
            factor = now.join(shares, dimension, "left").select(
                dimension, F.coalesce(F.col("share") * total / F.nullif("now", F.lit(0.0)), F.lit(0.0)).alias("factor")
            )
            fitted = fitted.join(factor, dimension).withColumn("wanted", F.least("tokens", F.col("wanted") * F.col("factor")))
            fitted = fitted.drop("factor")
        fitted = stored(fitted, "mixing")
        moved = fitted.agg(F.sum(F.abs(F.col("wanted") - F.col("before")))).first()[0] or 0.0
        cells = fitted.drop("before")
        if moved <= TOLERANCE * total:
            break
        least, waited = (moved, 0) if moved < least else (least, waited + 1)
    return cells


def with_draw(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    language_col: str = "lang",
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    carry: tuple[str, ...] = (),
    shares: Mapping[str, Mapping[str, float]] | None = None,
    topic: Column | None = None,
) -> DataFrame:
    """``(id_col, source, language, topic, tokens, probability, drawn)`` and the columns named in ``carry``.

    ``shares`` gives the wanted share of each category of ``source``, ``language``
    or ``topic``, such as ``{"language": {"en": 0.7, "de": 0.3}}``.  Dimensions
    that it leaves out keep their shares of the corpus, evened out a little.  A
    warning names the largest gap if the corpus cannot meet given shares.
    ``topic`` takes topics from elsewhere, such as a classifier's column, instead
    of ``text_topic``; a null topic is ``general``.

    Every row is returned.  Tokens are estimated as words plus one.  Null
    sources and languages form a category of their own (``unknown``), a null
    text is empty, and rows with equal ids are drawn together.
    """
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), *carry).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col(language_col).cast("string"), F.lit("unknown")).alias("language"),
        (text_topic(F.col(text_col)) if topic is None else F.coalesce(topic.cast("string"), F.lit("general"))).alias("topic"),
        (count_matches(F.col(text_col), r"[^\x20\x09-\x0D]+") + 1).alias("tokens"),
    )
    if not carry:
        rows = stored(rows, "mixing")
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mixing")
    shares = shares or {}
    if not set(shares) <= set(DIMENSIONS):
        raise ValueError(f"shares are given for {', '.join(DIMENSIONS)}")
    targets = {d: given_targets(docs.sparkSession, d, shares[d]) if d in shares else tempered_targets(cells, d) for d in DIMENSIONS}
    wanted = rake(cells, targets, token_share)
    if shares:
        gaps = share_gaps(wanted, {d: targets[d] for d in shares}, token_share)
        worst = gaps.orderBy(F.abs(F.col("share") - F.col("reached")).desc()).first()
        if worst and abs(worst["share"] - worst["reached"]) > 0.01:
            logger.warning("%s %s has %.3f of the sample instead of %.3f", *(worst[c] for c in ("dimension", "category", "reached", "share")))
    odds = wanted.select(*DIMENSIONS, (F.col("wanted") / F.col("tokens")).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64("row.id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.join(odds, list(DIMENSIONS)).select(
        F.col("row.id").alias(id_col), *DIMENSIONS, "tokens", "probability", (draw < F.col("probability")).alias("drawn"),
        *(F.col(f"row.{c}").alias(c) for c in carry),
    )


def sample_mixture(
    docs: DataFrame, id_col: str = "doc_id", shares: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None
) -> DataFrame:
    """The drawn rows of ``docs``, with its own columns; ``shares`` and ``topic`` are those of ``with_draw``.

    Texts stay where they are: the second pass marks each row again instead of
    joining the rows with a list of ids.
    """
    row = free_name(docs, "whole_row")
    whole = docs.withColumn(row, F.struct(*docs.columns))
    drawn = with_draw(whole, id_col, carry=(row,), shares=shares, topic=topic).where("drawn")
    return drawn.select(*(F.col(row).getField(c).alias(c) for c in docs.columns))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell, probability and draw of every document."""
    return with_draw(spark.read.parquet(f"{tables_dir}/documents.parquet"))

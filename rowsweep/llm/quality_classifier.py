"""Text quality as labelled examples mark it, by an additive model of surface features.

The features describe the writing only: no language, source or id enters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsweep.llm.additive_model import AdditiveModel, fit

#: Labelled documents that the model learns from at most.  The bound also allows their broadcast.
TRAINING_ROWS = 20_000
#: Documents that score less are rejected.
GOOD = 0.7

_CLASSES = {
    "symbols": b"#*$%&|<>",
    "shouts": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lines": b"\n",
}
FEATURES = (*_CLASSES, "other alphabets", "length", "word length", "different words", "different pairs")
_MEMBERS = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()], np.float64)


def describe(text: str | None) -> np.ndarray:
    """The features of one text; a null text is like an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(len(words), 1)
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    pairs = len(set(zip(words, words[1:])))
    return np.array([
        *(_MEMBERS @ bytes_seen / n),
        bytes_seen[128:].sum() / max(len(data), 1),
        np.log1p(len(words)),
        len(data) / n,
        len(set(words)) / n,
        (pairs + 1) / n,
    ])


def describe_all(texts: pd.Series) -> np.ndarray:
    return np.array([describe(t) for t in texts]).reshape(-1, len(FEATURES))


def held_out(id_col: str) -> Column:
    """Rows that are never learnt from: a quarter of all, by the id's checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> AdditiveModel:
    """Fit ``labels.quality`` on a sample of at most ``TRAINING_ROWS`` labelled documents.

    Held-out rows, null labels and labels without a document are left out.
    """
    usable = labels.where(~held_out(id_col) & F.col("quality").isin(0, 1)).select(F.col(id_col).alias("id"), "quality")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(describe_all(texts)))

    rows = known.select("id", "quality", features("text").alias("features")).limit(TRAINING_ROWS).toPandas()
    rows = rows.sort_values(["id", "quality"], kind="stable")
    return fit(np.array(rows["features"].tolist()).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(np.float64))


def quality(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is good; every text has one, null and empty ones too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(describe_all(texts)))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score below ``GOOD``."""
    return docs.where(quality(F.col("text"), train(docs, labels)) >= GOOD)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )

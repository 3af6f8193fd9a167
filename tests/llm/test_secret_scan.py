"""Secrets in texts against plain Python; every credential and identifier here is made up for the test."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from rowsweep.llm import secret_scan
from rowsweep.llm.text_counts import running_totals

BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
ORDINARY = (
    "2024/03/15/why-we-moved-our-shop",
    "backup-2023-11-02T10-45-00-nightly",
    "1234-5678-9012-3456-7890",
    "number_of_open_customer_accounts_17",
)
HEX = "0123456789abcdef" * 2


def base_spans(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate(BASE):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_pattern_spans_of_documents_equal_plain_search(spark, sf001):
    found = {r["doc_id"]: r for r in secret_scan.scan_documents(spark, sf001).collect()}
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        spans = base_spans(text)
        row = found[doc_id]
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in BASE] == [spans.count(f"{kind}:") for kind, *_ in BASE]


def test_random_strings_beside_patterns_are_not_listed_again(spark):
    secret = "xQ9vT2mZ7pL4kW8rB3nY6cJ1dF5g"
    texts = [
        f"é {secret}\x01 token={secret} \x01{secret}",
        f"{secret}token={secret}, api_key: abc/{secret}.{secret}",
        f"{secret}{HEX} AKIA{'Q7' * 9}/{secret} {secret}",
        f"my_{secret}_token=abc ",
        None,
        "",
        *ORDINARY,
    ]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = secret_scan.find_secrets(rows).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row["doc_id"]] or ""
        patterns = [(s["start"], s["end"]) for s in row["patterns"]]
        assert ",".join(f"{secret_scan.KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in row["patterns"]) == base_spans(text)
        runs = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text)]
        free = [(a, b) for a, b in runs if not any(a < end and start < b for start, end in patterns)]
        assert [(s["start"], s["end"]) for s in row["random"]] == ([] if text in ORDINARY else free)
    assert secret_scan.find_secrets(rows.where("false")).count() == 0


def test_held_out_strings_are_told_apart(spark):
    rng = random.Random(3)
    parts = ("cat", "Of", "open", "customer", "account", "total", "user", "session", "manager", "get", "by", "element")
    names = [("_".join(rng.choices(parts, k=6)), False) for _ in range(3000)]
    names += [("".join(p.title() for p in rng.choices(parts, k=6)), False) for _ in range(3000)]
    plain = spark.createDataFrame(names, "value string, random boolean")
    made = secret_scan.labelled_strings(spark, plain), secret_scan.numbered_identifiers(spark)
    held_out = F.crc32("value") % 5 == 0
    scores = secret_scan.pair_scores(*(sample.where(~held_out) for sample in made))
    precision, recall = secret_scan.precision_and_recall(made[0].unionByName(made[1]).where(held_out), scores)
    assert precision > 0.99 and recall > 0.99
    others = spark.createDataFrame([(v,) for v in ORDINARY], "value string")
    assert others.where(secret_scan.randomness(F.col("value"), scores) >= secret_scan.THRESHOLD).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_running_totals(spark, n):
    numbers = [random.Random(i).randint(0, 9) for i in range(n)]
    rows = spark.createDataFrame([(numbers,)], "n array<int>")
    assert rows.select(running_totals(F.col("n"))).first()[0] == list(itertools.accumulate(numbers))


def test_a_text_with_very_many_matches(spark):
    text = " ".join([HEX] * 32_000)
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row["patterns"]) == 32_000 and row["patterns"][-1]["end"] == len(text)
    assert row["random"] == []

"""Duplicates, mixtures and URL filters on dense groups and on tables whose column names clash; all texts are made up."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rowsweep.llm import exact_duplicates, mixing, near_duplicates, url_filter


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_links_of_a_dense_group_are_few(spark):
    """A fingerprint and all those two bits away, and a chain that leaves the group bit by bit."""
    centre = random.Random(8).getrandbits(64)
    near = [centre ^ (1 << a | 1 << b) for a, b in itertools.combinations(range(64), 2)]
    chain = [centre ^ (1 << k) - 1 for k in (5, 8, 11, 14)]
    far = [centre ^ (1 << 40) - 1, centre ^ (1 << 44) - 1]
    values = sorted({signed(v) for v in [centre, *near, *chain, *far]})
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    labels = {r["fingerprint"]: r["label"] for r in near_duplicates.linked_fingerprints(distinct).collect()}
    assert set(labels) == set(values)
    assert len({labels[signed(v)] for v in [centre, *near, *chain]}) == 1
    assert len(set(labels.values())) == 3
    assert near_duplicates.hub_links(distinct).count() <= 3 * len(values)


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_groups_equal_plain_search(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(set(prints))
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            label[root(a)] = root(b)
    want = {}
    for p in prints:
        want.setdefault(root(p), set()).add(signed(p))
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = near_duplicates.linked_fingerprints(rows, max_bits).groupBy("label").agg(F.collect_set("fingerprint").alias("members"))
    assert {frozenset(r["members"]) for r in got.collect()} == {frozenset(g) for g in want.values()}


def test_clashing_column_names_keep_their_values(spark):
    names = ["row", "__row", "kept", "hash", "label", "fingerprint", "group", "id", "n", "whole_row", "drawn", "tokens", "topic"]
    rows = [(i, text, "en", "s", *names) for i, text in enumerate(("one two three four", "one two  three four", "other words", None))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for kept in (exact_duplicates.drop_exact_duplicates(docs), near_duplicates.drop_near_duplicates(docs)):
        assert kept.columns == docs.columns
        assert sorted(tuple(r) for r in kept.where("text IS NOT NULL").collect())[1:] == [rows[2]]
        assert kept.count() == 3
    assert mixing.sample_mixture(docs).exceptAll(docs).isEmpty()
    pages = spark.createDataFrame([("http://a.com/x", "v", "h", 1, "e", "p", "k")], ["url", "verdict", "host", "rank", "entry", "path", "key"])
    listed = spark.createDataFrame([("com", "/", "block", 1)], "host string, path string, verdict string, rank int")
    found = url_filter.filter_urls(pages, "url", listed).first().asDict()
    assert found == {"url": "http://a.com/x", "host": "a.com", "path": "/x", "verdict": "block", "rank": 1, "entry": "com/", "key": "k"}
    assert url_filter.filter_urls(pages.where("false"), "url", listed).count() == 0


def test_no_table_of_fingerprints_is_broadcast(spark):
    """Tables that grow with the corpus must not pass through the driver, however small their files are."""
    docs = spark.createDataFrame([(i, f"made up text number {i // 2} of some length") for i in range(40)], "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        groups = near_duplicates.near_duplicate_groups(docs).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(groups) == 40
    assert all(r["component_id"] <= r["doc_id"] - r["doc_id"] % 2 for r in groups)

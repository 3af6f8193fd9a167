"""Jobs over whole tables, against plain Python."""

import hashlib
import re

import corpus_pipeline
from rowsweep.llm import exact_duplicates, near_duplicates, url_filter


def test_duplicate_documents_equal_plain_grouping(spark, sf001):
    groups = {}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = set()
    for text, rows in groups.items():
        keep = min(rows)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {(doc_id, keep, len(rows), doc_id == keep, digest) for _, doc_id in rows}
    assert {tuple(r) for r in exact_duplicates.duplicate_documents(spark, sf001).collect()} == want


def test_judged_pages_equal_plain_rules(spark, sf001):
    listed = [(f"{s}.{d}", "", None, "block") for s in url_filter.LISTED_SITES for d in url_filter.LISTED_DOMAINS]
    rules = [(host, path, host + path, verdict) for host, path, verdict in url_filter.RULES]
    want = {}
    for page_id, url in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = lambda entry: f".{host}".endswith(f".{entry[0]}") and path.startswith(entry[1])
        found = max(filter(fits, rules), key=lambda e: len(e[2]), default=None) or next(filter(fits, listed), (None, None, None, "allow"))
        want[page_id] = (host, path, found[2], found[3])
    assert {r[0]: tuple(r)[1:] for r in url_filter.judge_pages(spark, sf001).collect()} == want


def test_pipeline_packs_documents_that_are_left(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).select("doc_id", "length").collect()
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.simhash_duplicates(spark, sf001).collect()}
    left = {r["doc_id"] for r in rows}
    assert left <= set(groups)
    assert len({groups[d] for d in left}) == len(left)
    assert all(0 < r["length"] <= 2048 for r in rows)

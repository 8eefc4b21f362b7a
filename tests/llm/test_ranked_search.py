import math
import re
from collections import Counter

import numpy as np
import pytest

from shopflow.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def check(docs, items, k, **options):
    got = sorted(map(tuple, rs.best_documents(docs, items, k, **options).collect()), key=str)
    want = expected(list(map(tuple, docs.select("doc_id", "text").collect())), list(map(tuple, items.select("item_id", "text").collect())), k)
    assert got == want
    return got


@pytest.mark.parametrize("block_words", [rs.BLOCK_WORDS, 300])
def test_equals_a_score_for_every_document(spark, sf001, monkeypatch, block_words):
    monkeypatch.setattr(rs, "SHARD_WEIGHTS", 60_000)
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    assert len(check(docs, items, 50, block_words=block_words)) == 50 * items.count()


def test_ties_and_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "One license"), (2, ""), (3, None), (4, "nowhere"), (5, "É one one"), (None, "mit")], "item_id long, text string")
    same = spark.createDataFrame([(i, "equal text here") for i in range(200)] + [(None, "equal one")], "doc_id long, text string")
    check(odd_docs, items, 3)
    check(same, spark.createDataFrame([("a", "equal"), ("b", "one text")], "item_id string, text string"), 50)
    assert check(no_docs, items, 3) == [] and check(odd_docs, items.limit(0), 3) == []


def test_blocks_are_skipped(monkeypatch):
    """Documents of separate topics: those of another topic aren't scored once there are enough results."""
    monkeypatch.setattr(rs, "BLOCK_DOCUMENTS", 16)
    rng = np.random.default_rng(0)
    state = rs.Search([np.array([0, 1, 2, 3]), np.array([0, 5, 6, 7])], np.full(8, 1000), 10_000, 40_000, 10)
    for _ in range(10):
        doc, term, topic = [], [], rng.integers(0, 2, 500)
        for d in range(500):
            own = np.unique(np.append(0, 4 * topic[d] + rng.integers(0, 4, 4)))
            doc += [d] * len(own)
            term += own.tolist()
        state.add(np.arange(500), np.full(500, 4), np.array(doc), np.array(term), np.ones(len(doc), dtype=np.int64))
    assert state.n_scored < 0.75 * 2 * 5_000

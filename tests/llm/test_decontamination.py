import re

import pytest

from shopflow.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = split(text), set(), set()
    for item, words in items:
        size = min(13, len(words))
        windows = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def check(docs, benchmark, **options):
    items = [(str(r["item_id"]), split(r["text"])) for r in benchmark.collect()]
    rows = dc.with_overlap(docs, benchmark, "overlap", **options).collect()
    hits = 0
    for r in rows:
        o = r["overlap"]
        assert (o["n_words"], o["n_hit"], o["item_ids"], o["contaminated"]) == expected(r["text"], items)
        hits += o["n_hit"] > 0
    return hits


@pytest.mark.parametrize("block_words", [dc.BLOCK_WORDS, 400])
def test_overlap_equals_a_search_for_every_window(spark, sf001, block_words):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    assert check(docs, spark.read.parquet(f"{sf001}/benchmark.parquet"), block_words=block_words) > 5


def test_short_nested_and_repetitive_items(spark, odd_docs, no_docs):
    texts = ["a", "a b", "b a b a b", "a a a a a a a a a a a a a a", "c " * 13, "", None, "x a b a y", "a b",
             "q w e r t z u i o p l k j h g f d s a"]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [" ".join(t) for t in ("ab", "ababab", "a" * 30, "c" * 12, "c" * 14, "xabay", "qwertzuioplkjh", "zwertzuioplkjhgb")]
    assert check(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), benchmark) == 7
    small = odd_docs.where("length(text) < 1000 or text is null").select("doc_id", "text")
    check(small, benchmark)
    assert dc.with_overlap(odd_docs, benchmark, "overlap").count() == odd_docs.count()
    check(small, benchmark.limit(0))
    assert dc.with_overlap(no_docs, benchmark, "overlap").count() == 0


def test_spans_over_a_limit_are_cut_out(spark):
    long, short = " ".join(f"É{i}-x" for i in range(10)), "one two"
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    texts = [f"Before, {long}! After; One, two.", "One, two.", "none", "", None]
    docs = dc.with_overlap(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark, "o")

    def cut(*limits):
        return [r[0] for r in docs.orderBy("doc_id").select(dc.without_spans(docs["text"], docs["o.spans"], *limits)).collect()]

    assert cut(5) == ["Before, ! After; One, two.", "One, two.", "none", "", None]
    assert cut(100, 0.5) == ["Before, ! After; One, two.", ".", "none", "", None]
    assert cut(1) == ["Before, ! After; .", ".", "none", "", None]
    assert cut(100) == texts

import os
from collections import defaultdict

import numpy as np
import pytest

from shopflow.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, capacity=packing.SEQUENCE_TOKENS):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(packing.tokenized_pieces(docs, TOKENIZER, capacity), docs.count(), capacity).collect()
    source = docs.select("doc_id", "text").collect()
    want = sorted((r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1) for r in source)
    pieces = defaultdict(list)
    places = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == capacity * r["piece"]
        pieces[r["doc_id"], r["piece"]].append(ids)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    got = []
    for doc in {d for d, _ in pieces}:
        own = [sorted(ids) for (d, _), ids in sorted(pieces.items()) if d == doc]
        if len(own[0]) == 1:
            got.append((doc, *(i for ids in own for i in ids[0])))
    assert set(got) <= set(want)
    assert sum(r["length"] for r in rows) == sum(len(w) - 1 for w in want)
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    return len(places), -(-sum(len(w) - 1 for w in want) // capacity)


def test_documents_fill_few_sequences(spark, sf001):
    used, least = check(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert used <= least + 1


def test_odd_texts(odd_docs, no_docs):
    used, least = check(odd_docs.dropDuplicates(["doc_id"]), 64)
    assert used <= least + 2
    check(odd_docs)
    assert packing.pack(packing.tokenized_pieces(no_docs, TOKENIZER), 0).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_local_search_empties_bins(seed):
    sizes = np.random.default_rng(seed).integers(1, 60, 200).tolist()
    bins = packing.Bins(sizes, 100)
    before = sum(f * f for f in bins.fill)
    bins.search()
    assert sorted(d for c in bins.content for d in c) == list(range(200))
    assert [sum(sizes[d] for d in c) for c in bins.content] == bins.fill and max(bins.fill) <= 100
    assert sum(f * f for f in bins.fill) >= before
    assert sum(map(bool, bins.fill)) <= -(-sum(sizes) // 100) + 1


def test_exchange_packs_what_best_fit_does_not():
    bins = packing.Bins([6, 5, 5, 4, 4, 3, 3], 10)  # 6+4, 5+5, 4+3+3
    bins.search()
    assert sum(map(bool, bins.fill)) == 3


def test_every_letter_has_the_tokenizers_ids():
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    texts = [" ".join(letters[i:i + 500]) for i in range(0, len(letters), 500)]
    texts += [" ".join(f"{before}{c}n" for c in letters[i:i + 500]) for i in range(0, len(letters), 500) for before in "aK"]
    encoder = packing.WordEncoder(TOKENIZER)
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in want]


def test_words_with_composed_letters(spark):
    texts = ["İstanbul", "सड़क ड़", "ঝড়", "क़ख़", "İ İİ"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.mark.parametrize("seed", range(3))
def test_limits_of_the_search_cost_no_document_and_at_most_one_sequence(seed):
    sizes = np.random.default_rng(seed).integers(1, 60, 400).tolist()
    used = []
    for limits in ((32, 8), (None, None)):
        bins = packing.Bins(sizes, 100, *limits)
        bins.search()
        assert sorted(d for c in bins.content for d in c) == list(range(400))
        used.append(sum(map(bool, bins.fill)))
    assert used[1] <= used[0] <= used[1] + 1


def filled(capacity, *contents):
    bins = packing.Bins([], capacity)
    bins.lengths = [length for content in contents for length in content]
    at = 0
    for number, content in enumerate(contents):
        bins.content.append([])
        bins.fill.append(0)
        bins.change(number, [], [*range(at, at := at + len(content))])
    return bins


def test_search_tries_all_sequences():
    """Only the fullest of 41 fuller sequences gains by a swap: 430 for 400."""
    bins = filled(1_000, [430, 435], *[[905]] * 40, [570, 400])
    bins.search()
    assert max(bins.fill) == 1_000


def test_search_tries_all_pairs():
    """Only the two longest of ten documents together fill another sequence, in place of 142."""
    bins = filled(1_000, [*range(50, 66, 2), 71, 72], [142, 857], *[[955]] * 23)
    bins.search()
    assert max(bins.fill) == 1_000

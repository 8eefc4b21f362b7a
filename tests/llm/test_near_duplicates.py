import re

import numpy as np
import pytest
import xxhash

from shopflow.llm import near_duplicates as nd


def expected_print(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest row number that links of at most 3 bits reach, compared pair by pair."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
            if low < root[i]:
                root[i], changed = low, True
    return root


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    rows.sort(key=lambda r: r["doc_id"])
    prints = [expected_print(r["text"]) for r in rows]
    want = sorted((r["doc_id"], p, rows[c]["doc_id"]) for r, p, c in zip(rows, prints, components(prints)))
    got = sorted((r["doc_id"], r["print"] % (1 << 64), r["component_id"]) for r in nd.near_duplicate_groups(docs).collect())
    assert got == want


def test_groups_equal_a_pairwise_comparison(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_odd_texts(odd_docs, no_docs):
    check(odd_docs)
    assert nd.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs, no_docs):
    words = [[f"{topic}{i}" for i in range(60)] for topic in "abcd"]
    texts = [" ".join(w) for w in words]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0].upper()), (1, texts[1]), (None, texts[1]),
            (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, text_hash string")
    left = nd.without_near_duplicates(docs)
    assert left.columns == docs.columns
    want = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (6, "")]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left.collect()))) == sorted(map(str, want))
    groups = nd.near_duplicate_groups(odd_docs).select("first_print").distinct().count()
    assert nd.without_near_duplicates(odd_docs).count() == groups
    assert nd.without_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("tree_size", [nd.TREE_SIZE, 20])
def test_links_of_close_fingerprints(spark, monkeypatch, tree_size):
    monkeypatch.setattr(nd, "TREE_SIZE", tree_size)
    rng = np.random.default_rng(3)
    centres = [int(x) for x in rng.integers(0, 1 << 63, 4)]
    prints = sorted({c ^ sum(1 << int(b) for b in rng.integers(0, 64, n)) for c in centres for n in range(1, 9) for _ in range(15)})
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    from shopflow.operators.graph import connected_components

    links = nd.links(frame)
    found = {r["node"] % (1 << 64): r["component"] for r in connected_components(links, "a", "b").collect()}
    want = components(prints)
    groups = lambda label: {frozenset(p for p in prints if label[p] == x) for x in set(label.values())}
    assert groups({p: found.get(p, ("alone", p)) for p in prints}) == groups(dict(zip(prints, want)))


def test_a_tree_finds_all_neighbours():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 900).astype(np.uint64))
    found = {(int(a), int(b)) for x, y in nd.BKTree(prints).search(prints, 3) for a, b in zip(x, y)}
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert found == set(zip(*map(lambda v: v.tolist(), np.nonzero(near))))

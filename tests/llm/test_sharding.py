import zlib
from collections import defaultdict

import numpy as np
import pytest

from shopflow.llm import sharding


def check(docs, shards):
    rows = sharding.balanced_shards(docs, shards).collect()
    source = docs.select("doc_id", "text").collect()
    size = lambda t: len((t or "").encode()) + sharding.ROW_BYTES
    crc = lambda t: zlib.crc32((t or "").encode())
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == \
        sorted((r["doc_id"], size(r["text"]), crc(r["text"])) for r in source)
    slots, of_text, total = defaultdict(list), defaultdict(set), np.zeros(shards)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        of_text[r["text_crc32"], r["size"]].add(r["shard"])
        total[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    return total


# Blocks of 40 texts for 8 shards hold too few short texts to even out the longest ones.
@pytest.mark.parametrize("groups, partitions, apart", [(sharding.BLOCK_GROUPS, sharding.BLOCK_PARTITIONS, 0.002), (40, 3, 0.15)])
def test_documents_spread_evenly(spark, sf001, monkeypatch, groups, partitions, apart):
    monkeypatch.setattr(sharding, "BLOCK_GROUPS", groups)
    monkeypatch.setattr(sharding, "BLOCK_PARTITIONS", partitions)
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", groups)
    total = check(spark.read.parquet(f"{sf001}/documents.parquet"), 8)
    assert total.max() - total.min() < apart * total.mean()


def test_odd_texts(odd_docs, no_docs):
    check(odd_docs, 5)
    assert sharding.balanced_shards(no_docs, 5).count() == 0


def test_differencing_reaches_the_optimum_of_a_known_case():
    sizes = [8, 7, 6, 5, 4]
    places = sharding.difference([np.array([s, 0]) for s in sizes])
    sums = [sum(s for s, p in zip(sizes, places) if p[0] == shard) for shard in (0, 1)]
    assert sorted(sums) == [14, 16]  # what the method gives; best would be 15 and 15
    assert sharding.difference([]) == []

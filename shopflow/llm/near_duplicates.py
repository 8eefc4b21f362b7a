"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two 64-bit fingerprints that differ in at most RADIUS bits agree on at least two of five
blocks of bits, so each pair of blocks cuts the fingerprints into shards within which all
links lie. Every shard gets a BK-tree, whose edges are labelled with the Hamming distance
between child and parent; a search follows only edges within the radius of the distance
found. Shards of more than TREE_SIZE fingerprints are cut into parts, and each pair of
parts meets in a tree of its own. Trees report only which fingerprints hang together, one
row per fingerprint at most, and connected components join what the shards found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import shingles
from shopflow.operators.graph import connected_components
from shopflow.session import shared_dir

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BLOCK_BITS = (13, 13, 13, 13, 12)
# fingerprints in one part of a shard; a tree holds two parts at most
TREE_SIZE = 4_000
# pairs of (search, tree node) that are looked at together
FRONTIER = 1_000_000


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """A bit is 1 where over half of the shingles' hashes have a 1; 0 without words."""
    from xxhash import xxh64_intdigest

    own = shingles(text, size)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(own), 50_000):
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), own[first:first + 50_000]), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(own), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number; null texts count as empty."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, size) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKTree:
    """Distinct fingerprints; a node's children differ from it in different numbers of bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        parent = np.zeros(len(prints), dtype=np.int64)
        label = np.full(len(prints), -1)
        waiting = np.arange(1, len(prints))
        while len(waiting):  # one level deeper each time
            edge = parent[waiting] * 65 + _distance(prints[waiting], prints[parent[waiting]])
            _, first, which = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[first]
            label[child] = edge[first] % 65
            moving = np.ones(len(waiting), dtype=bool)
            moving[first] = False
            parent[waiting[moving]] = child[which[moving]]
            waiting = waiting[moving]
        self.children = np.argsort(parent * 65 + label, kind="stable")[1:]
        self.edges = (parent * 65 + label)[self.children]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query number, node) of all fingerprints within ``radius`` bits, in batches."""
        stack = [(np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64))]
        while stack:
            who, node = stack.pop()
            if len(who) > FRONTIER:
                half = len(who) // 2
                stack += [(who[:half], node[:half]), (who[half:], node[half:])]
                continue
            apart = _distance(queries[who], self.prints[node])
            near = apart <= radius
            if near.any():
                yield who[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 1))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), side="right")
            n = high - low
            if n.sum():
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                stack.append((np.repeat(who, n), self.children[at]))


def linked(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each distinct fingerprint, the number of the first one it hangs together with."""
    root = np.arange(len(prints))
    for a, b in BKTree(prints).search(prints, radius):
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (root != root[root]).any():
                root = root[root]
    return root


def _shard_keys(print_: Column) -> Column:
    """One key for each pair of bit blocks."""
    blocks, shift = [], 0
    for bits in BLOCK_BITS:
        blocks.append(F.shiftrightunsigned(print_, shift).bitwiseAND(F.lit((1 << bits) - 1)))
        shift += bits
    return F.array(*(F.shiftleft(F.shiftleft(blocks[i], 13).bitwiseOR(blocks[j]), 4).bitwiseOR(F.lit(n))
                     for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))))


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect the same distinct fingerprints as all pairs in the radius.

    ``prints`` has one column, print, without repeats. At most one link per fingerprint and
    tree is returned.
    """
    if radius > 3:
        raise ValueError("five blocks find pairs of at most 3 differing bits")
    keyed = prints.select("print", F.explode(_shard_keys(F.col("print"))).alias("shard")).repartition("shard")
    sizes = keyed.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("own")) | (F.col("parts") == 1))
    trees = (keyed.join(sizes, "shard").withColumn("parts", parts).withColumn("own", own)
             .select("print", "shard", "own", F.explode(others).alias("other"))
             .groupBy("shard", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
             .agg(F.collect_list("print").alias("prints")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for prints in batch["prints"]:
                own = np.sort(np.asarray(prints, dtype=np.int64)).view(np.uint64)
                if len(own) == 2:
                    root = np.array([0, 0 if int(own[0] ^ own[1]).bit_count() <= radius else 1])
                else:
                    root = linked(own, radius)
                new = root != np.arange(len(own))
                if new.any():
                    a.append(own[new].view(np.int64))
                    b.append(own[root[new]].view(np.int64))
            if a:
                yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return trees.select("prints").mapInPandas(search, "a long, b long")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, text_hash, print (signed 64 bits), first_print and component_id of every row of ``docs``.

    A component is what links of at most ``radius`` differing bits reach; its id is its
    smallest doc_id, and ``first_print`` its smallest print, which no other component has.
    Texts without words have print 0 and link like any other. A null doc_id gets its group's
    id, and null where no row of the group has one.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", _text_hash().alias("text_hash"), fingerprint(F.col("text"), size).alias("print")).checkpoint()
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = links(firsts.select("print"), radius)
    components = connected_components(found, "a", "b")  # node, component
    joined = firsts.join(components.withColumnRenamed("node", "print"), "print")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    linked_prints = joined.join(smallest, "component").select("print", "component", "component_id")
    groups = firsts.join(linked_prints, "print", "left").select(
        "print", F.coalesce("component", "print").alias("first_print"), F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(groups, "print").select("doc_id", "text_hash", "print", "first_print", "component_id")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Rows that share a doc_id, or have none, are told apart by their texts. A row without
    doc_id stays only if its whole group has none.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = near_duplicate_groups(docs, size, radius).groupBy("first_print").agg(F.min(order).alias("first")).select("first.*")
    own_hash = "text_hash"
    while own_hash in {c.lower() for c in docs.columns}:
        own_hash += "_"
    docs = docs.withColumn(own_hash, _text_hash())
    same = docs["doc_id"].eqNullSafe(firsts["doc_id"]) & (docs[own_hash] == firsts["text_hash"])
    return docs.join(firsts, same, "left_semi").dropDuplicates(["doc_id", own_hash]).drop(own_hash)

"""Exact ranked search of a document table for many queries at once.

A document's score for a query sums a weight for each term they share. Documents are
searched in shards. In a shard, each term's postings are clustered by the similarity of their
documents, and every cluster (block) has a summary: the largest weight of each term in any
of its documents. A query's weights summed over a summary bound the score of every document
in the block, so the block is skipped if that bound can't reach the query's worst result so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import items_in_blocks, words
from shopflow.operators.common import top_n_per_group
from shopflow.session import run_dir

# words of the queries that are searched together
BLOCK_WORDS = 10_000
# documents of a block, and weights of the documents in a shard (8 bytes each)
BLOCK_DOCUMENTS, SHARD_WEIGHTS = 64, 8_000_000
# random directions on which documents are compared for clustering
DIRECTIONS = 8

VECTOR_TYPE = "doc_id long, n long, terms array<int>, times array<long>"
FOUND_TYPE = "query int, doc_id long, score long"


def term_weight(n_documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency + 1)))


def vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, counts = [], []
            for text in batch["text"]:
                own = words(text.as_py())
                held = Counter(map(number, own))
                held.pop(None, None)
                sizes.append(len(own))
                counts.append(held)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, VECTOR_TYPE)


class Search:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.n_documents, self.n_terms = n_documents, n_terms
        self.asks = np.zeros((len(weights), len(queries)))
        for number, terms in enumerate(queries):
            self.asks[terms, number] = 1
        self.directions = np.random.default_rng(0).choice([-1.0, 1.0], size=(len(weights), DIRECTIONS))
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]  # scores, ids
        # A document has to reach its query's least score to enter the results.
        self.least = np.ones(len(queries))
        self.n_scored = 0

    def blocks(self, postings: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One term's documents clustered by their nearest of some evenly spread leaders, and where each block starts."""
        if len(postings) <= BLOCK_DOCUMENTS:
            return postings, np.zeros(1, dtype=np.int64)
        leaders = place[postings[::BLOCK_DOCUMENTS]]
        nearest = np.argmax(place[postings] @ leaders.T - (leaders ** 2).sum(axis=1) / 2, axis=1)
        order = np.argsort(nearest, kind="stable")
        cluster = nearest[order]
        first = np.flatnonzero(np.diff(cluster, prepend=-1))
        within = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        return postings[order], np.flatnonzero(within % BLOCK_DOCUMENTS == 0)

    def add(self, ids: np.ndarray, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Search one shard; ``doc``, ``term`` and ``times`` have a row for each posting."""
        length = 50 + 50 * sizes * self.n_documents // self.n_terms
        value = self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        # Sums of whole numbers below 2 ** 53 are exact in doubles.
        table = np.zeros((len(ids), len(self.weights)))
        table[doc, term] = value
        place = table @ self.directions
        due = np.zeros((len(ids), len(self.queries)), dtype=bool)
        order = np.argsort(term, kind="stable")
        cuts = np.flatnonzero(np.diff(term[order], prepend=-1))
        for own, postings in zip(term[order[cuts]], np.split(doc[order], cuts[1:])):
            asking = np.flatnonzero(self.asks[own])
            asked = np.flatnonzero(self.asks[:, asking].any(axis=1))
            postings, starts = self.blocks(postings, place)
            summaries = np.maximum.reduceat(table[np.ix_(postings, asked)], starts)
            reaches = summaries @ self.asks[np.ix_(asked, asking)] >= self.least[asking]
            due[np.ix_(postings, asking)] |= np.repeat(reaches, np.diff(np.append(starts, len(postings))), axis=0)
        for number, terms in enumerate(self.queries):
            rows = np.flatnonzero(due[:, number])
            self.n_scored += len(rows)
            self._keep(number, table[np.ix_(rows, terms)].sum(axis=1).astype(np.int64), ids[rows])

    def _keep(self, number: int, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least[number]
        scores, ids = (np.concatenate(both) for both in zip(self.best[number], (scores[enough], ids[enough])))
        top = np.lexsort((ids, -scores))[:self.k]
        self.best[number] = scores[top], ids[top]
        if len(top) == self.k:
            self.least[number] = scores[top[-1]]

    def results(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.queries), dtype=np.int32), [len(ids) for _, ids in self.best])
        scores, ids = (np.concatenate([b[c] for b in self.best] or [np.zeros(0, dtype=np.int64)]) for c in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, items: list[tuple[str, list[bytes]]], k: int) -> DataFrame:
    """The best documents of a bounded number of queries."""
    spark = docs.sparkSession
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, own in items for w in own))}
    stored = run_dir(spark, "document_vectors")
    vectors(docs, vocabulary).write.parquet(stored)
    found = spark.read.schema(VECTOR_TYPE).parquet(stored)
    n_documents, n_terms = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each of the queries' terms
    weights = np.array([term_weight(n_documents, frequency.get(i, 0)) for i in range(len(vocabulary))], dtype=np.int64)
    queries = [np.array(sorted({vocabulary[w] for w in own}), dtype=np.int64) for _, own in items]
    shared = spark.sparkContext.broadcast((queries, weights))
    shard = max(BLOCK_DOCUMENTS, SHARD_WEIGHTS // len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*shared.value, n_documents, n_terms, k)
        for batch in batches:
            for start in range(0, len(batch), shard):
                rows = batch.slice(start, shard)
                state.add(rows["doc_id"].to_numpy(), rows["n"].to_numpy(), pc.list_parent_indices(rows["terms"]).to_numpy(),
                          rows["terms"].flatten().to_numpy(), rows["times"].flatten().to_numpy())
        yield state.results()

    best = found.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInArrow(search, FOUND_TYPE)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id string")
    ranked = top_n_per_group(best, ["query"], [F.desc("score"), F.asc("doc_id")], k, "doc_id")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank (from 1), doc_id and score.

    Terms are the lower-cased words of whole texts. With N documents that have a term, L terms in
    them and n in one of them, a term in df documents and tf times in this one adds
    ``floor(1000 ln((2N+2) / (2df+1))) * (1e9 tf // (1000 tf + 20 m))`` to its score, where
    ``m = 50 + 50 n N // L``. Each of the query's terms counts once. Only scores above 0 are ranked;
    equal ones by ascending doc_id.

    Queries are searched in blocks of at most ``block_words`` words (or one longer query), each of
    which reads the documents once; so work grows with documents times blocks of queries. Null and empty
    texts have no terms. A repeated query is answered again. Documents without a doc_id are counted but never returned; repeated rows are
    documents of their own. Of ``docs`` only doc_id and text are read, of ``queries`` item_id and text.
    """
    found = [_search_block(docs, items, k) for items in items_in_blocks(queries, block_words)]
    kind = queries.schema["item_id"].dataType
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long").withColumn("item_id", F.col("item_id").cast(kind))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumn("item_id", F.col("item_id").cast(kind))

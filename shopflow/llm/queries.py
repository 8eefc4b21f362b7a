"""Corpus jobs over the tables of one folder: documents, pages, embeddings, benchmark.

Each takes (spark, tables_dir), applies one operator of this package to its whole table and
returns a compact digest of the result. Tokenizer files are read from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (decontamination, language_id, licenses, near_duplicates, nearest, packing, page_text, ranked_search,
                          secrets, sharding, token_alignment, token_counts)

SHARDS = 40
NEAREST = 20
RANKED = 50
# every such document is held out from training the language model
HELD_OUT_ONE_IN = 5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named by each document, with the places of the plain licence names."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_distinct("labels")), ",").alias("labels"), "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, in SHARDS shards of near-equal bytes."""
    placed = sharding.balanced_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.tokenized_pieces(docs, _tokenizer("word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, docs.count())


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.with_overlap(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                         _table(spark, tables_dir, "benchmark"), "found")
    items = F.col("found.item_ids")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join(items, ","), "UTF-8"), 256).alias("items_sha256"), "found.contaminated")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, by inner product."""
    found = nearest.nearest(_table(spark, tables_dir, "embeddings"), lambda i: i % 20 == 0, NEAREST)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_articles(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by a model trained on the documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document together."""
    return token_alignment.align(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"),
                                 _tokenizer("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    def of(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = [kind.name for kind in secrets.PLAIN]
    return secrets.scan_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *(F.size(of([name])).cast("long").alias(f"n_{name}") for name in plain),
        F.sha2(F.encode(told(of(plain)), "UTF-8"), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return ranked_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), RANKED)

"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, tables_dir) and keeps the columns of documents,
except the last, which returns the packed pieces. Every stage's result is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontamination, language_id, near_duplicates, packing
from shopflow.session import run_dir


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, prolonged until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the language that their text is in; drop those in no language.

    The model learns from the documents that have one. Texts without a letter are in none.
    """
    found = _unused(docs, "found")
    model = language_id.fit(docs)
    known = docs.withColumn(found, language_id.language(spark, model, F.col("text")))
    known = known.where(~F.col(found)["lang"].eqNullSafe(language_id.UNKNOWN))
    return known.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items.

    From the others, passages of a window's length or more are cut out. Documents without any stay as they are.
    """
    found = _unused(docs, "found")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    kept = decontamination.with_overlap(docs, benchmark, found).where(~F.col(found)["contaminated"])
    is_hit = F.col(found)["n_hit"] > 0
    kept = kept.withColumn("text", F.when(is_hit, decontamination.without_spans(
        F.col("text"), F.col(found)["spans"], decontamination.WINDOW - 1)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(is_hit, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.drop(found)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of fixed length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer), docs.count())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs

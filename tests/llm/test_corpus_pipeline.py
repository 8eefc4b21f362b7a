from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def test_each_stage_does_its_part(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    clean = docs.where("lang = 'en' and length(text) > 500").orderBy("doc_id").limit(30).collect()
    rows = [(r["doc_id"], r["text"], r["lang"], "s", None, None) for r in clean]
    copy = (5_000_000, clean[3]["text"] + " again", "en", None, None, None)
    # Made up: what each stage should take out.
    bad = [copy, copy, (5_000_001, item, None, None, None, None), (5_000_002, None, None, None, None, None),
           (5_000_003, "", "en", None, None, None), (5_000_004, "12 !!", "en", None, None, None)]
    frame = spark.createDataFrame(rows + bad, SCHEMA)
    known = pipeline.identify_language(spark, frame, sf001)
    assert known.columns == frame.columns
    assert {r["doc_id"] for r in frame.collect()} - {r["doc_id"] for r in known.collect()} == {5_000_002, 5_000_003, 5_000_004}
    single = pipeline.drop_near_duplicates(spark, known, sf001)
    left = [r["doc_id"] for r in single.collect()]
    assert single.columns == frame.columns and len(left) == len(set(left)) and 5_000_000 not in left and 5_000_001 in left
    checked = pipeline.drop_benchmark_copies(spark, single, sf001)
    assert checked.columns == frame.columns and 5_000_001 not in {r["doc_id"] for r in checked.collect()}
    packed = pipeline.pack_sequences(spark, checked, sf001)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in checked.collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_missing_languages_are_filled_in(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 300")
    rows = [r for lang in ("en", "fr", "de") for r in docs.where(F.col("lang") == lang).orderBy("doc_id").limit(30).collect()]
    hidden = {r["doc_id"] for r in rows[::10]}
    frame = spark.createDataFrame([(r["doc_id"], r["text"], None if r["doc_id"] in hidden else r["lang"], "s", 1, None) for r in rows], SCHEMA)
    found = {r["doc_id"]: r["lang"] for r in pipeline.identify_language(spark, frame, sf001).collect()}
    assert found == {r["doc_id"]: r["lang"] for r in rows}


def test_benchmark_passages_are_cut_from_long_documents(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    # made-up filling that no item has
    filling = " ".join(f"w{i}" for i in range(3_000))
    frame = spark.createDataFrame([(1, f"{filling} {item} {filling}", "en", "s", 7, None), (2, filling, "en", "s", 7, None)], SCHEMA)
    found = {r["doc_id"]: r for r in pipeline.drop_benchmark_copies(spark, frame, sf001).collect()}
    assert found[2]["text"] == filling and found[2]["n_chars"] == 7
    assert item[:40] not in found[1]["text"] and found[1]["text"].startswith(filling) and filling in found[1]["text"][len(filling):]
    assert found[1]["n_chars"] == len(found[1]["text"])


def test_a_corpus_without_labels_stays(spark, sf001):
    docs = spark.createDataFrame([(1, "One text", None, None, None, None), (2, "12 !!", None, None, None, None)], SCHEMA)
    assert [r["doc_id"] for r in pipeline.identify_language(spark, docs, sf001).collect()] == [1]


def test_empty_and_whole_tables(spark, sf001):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
    assert pipeline.run(spark, sf001).count() > 500

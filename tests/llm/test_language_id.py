import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import language_id as li
from shopflow.llm import queries


def test_held_out_documents_are_told_apart(spark, sf001):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = found.join(docs, "doc_id").where("held_out and lang is not null")
    right, n = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_chunks_give_the_probabilities_of_one_sweep():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 5, 64, 65, 300, 128, 2])
    scores, transition = rng.normal(size=(lengths.sum(), 3)), rng.uniform(0.1, 1, size=(3, 3))
    found, at = li.word_probabilities(scores, lengths, transition), 0
    for n in lengths:
        emission = np.exp(scores[at:at + n])
        forward, backward = [np.full(3, 1 / 3)], [np.full(3, 1 / 3)]
        for e in emission:
            forward.append(forward[-1] @ transition * e / (forward[-1] @ transition * e).sum())
        for e in emission[::-1]:
            backward.append((transition @ (e * backward[-1])) / (transition @ (e * backward[-1])).sum())
        both = np.array(forward[1:]) * np.array(backward[:-1][::-1])
        assert np.allclose(found[at:at + n], both / both.sum(axis=1, keepdims=True))
        at += n


def test_words_of_mixed_texts_are_labelled_one_by_one():
    english, german = "the house and the garden with this thing", "das haus und der garten mit einem ding"
    model = li.train([(f"{english} number {i}", "en") for i in range(20)] + [(f"{german} nummer {i}", "de") for i in range(20)])
    words = li.letter_words(f"{english} {german}")
    found = li.word_probabilities(model.word_scores(words), np.array([len(words)]), model.transition)
    assert [model.languages[i] for i in found.argmax(axis=1)] == ["en"] * 8 + ["de"] * 8


def test_odd_texts(spark, odd_docs, no_docs):
    model = li.train([("the house", "en"), ("das haus", "de"), ("", "xx")])
    rows = odd_docs.select("text", li.language(spark, model, F.col("text")).alias("own")).collect()
    for r in rows:
        has_letter = any(map(str.isalpha, r["text"] or ""))
        assert (r["own"]["lang"] in ("en", "de")) == has_letter and 0 <= r["own"]["score"] <= 1
    nobody = li.fit(no_docs)
    for r in odd_docs.select("text", li.language(spark, nobody, F.col("text")).alias("own")).collect():
        assert r["own"]["lang"] == (None if any(map(str.isalpha, r["text"] or "")) else "und")


def test_copies_of_a_text_do_not_change_the_sample(spark, monkeypatch):
    monkeypatch.setattr(li, "train", lambda rows: sorted(rows))
    texts = [(f"the house {i}", "en") for i in range(300)] + [(f"das haus {i}", "de") for i in range(5)]
    plain = li.fit(spark.createDataFrame(texts, "text string, lang string"), 20)
    assert [sum(lang == own for _, lang in plain) for own in ("en", "de")] == [20, 5] and len(set(plain)) == 25
    for copied in (plain[-1], next(t for t in texts if t not in plain)):
        copies = spark.createDataFrame(texts + [copied] * 2_000, "text string, lang string")
        assert li.fit(copies, 20) == plain

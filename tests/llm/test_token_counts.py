import os
import random

from shopflow.llm import token_counts as tc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram(pieces):
    from tokenizers import Tokenizer, models, normalizers

    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend(tc.SPACE), normalizers.Replace(" ", tc.SPACE)])
    return tokenizer


def test_counts_equal_a_unigram_tokenizers(spark, sf001, odd_docs, no_docs):
    tokenizer = unigram(tc.read_pieces(VOCABULARY))
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_docs.where("length(text) < 10000 or text is null")):
        got = sorted((r["doc_id"], r["n_tokens"]) for r in tc.count_tokens(docs, VOCABULARY).collect())
        assert got == sorted((r["doc_id"], len(tokenizer.encode(r["text"] or "").ids)) for r in docs.collect())
    assert tc.count_tokens(no_docs, VOCABULARY).count() == 0


def test_equal_scores_follow_the_tokenizers_choice():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {"<unk>": 0.0, **{f"<0x{b:02X}>": 0.0 for b in range(256)}}
        pieces |= {"".join(rng.choices("ab" + tc.SPACE, k=rng.randint(1, 4))): -float(rng.randint(1, 4)) for _ in range(12)}
        tokenizer, counter = unigram(list(pieces.items())), tc.TokenCounter(pieces.items())
        for _ in range(10):
            text = "".join(rng.choices("aabb cé", k=rng.randint(1, 14)))
            assert counter.count(text) == len(tokenizer.encode(text).ids), (text, pieces)

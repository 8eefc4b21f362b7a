"""Language identification with a linear-chain conditional random field.

Every word gets a score per language from its character n-grams (those at its ends are
affixes) and from a lexicon of whole words; learned transitions tie neighbouring words
together. The forward-backward algorithm turns them into each word's probabilities, also
in texts that switch between languages. A document's language is the one with the largest
mean probability.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.text import encode

UNKNOWN = "und"
FEATURES = 1 << 18
# different texts per language that the model is trained on, at most
TRAINED_DOCUMENTS = 60
TRAINING_STEPS = 30
# words of a training sequence; runs of one language within it
SEQUENCE_WORDS, RUN_WORDS = 64, (4, 40)
# words between which forward and backward messages are computed in one sweep
CHUNK_WORDS = 64
# words labelled together, and distinct words whose scores each Python worker keeps
BATCH_WORDS, CACHE_WORDS = 100_000, 150_000

_LETTERS = bytes(32 if c < 97 or 122 < c < 128 else c for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII digits and punctuation, as UTF-8."""
    return encode(text.lower()).translate(_LETTERS).split() if text else []


def features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and where each word's begin.

    N-grams of 2 to 4 bytes may take in the space before or after the word.
    """
    raw = np.frombuffer(b" " + b" ".join(words) + b"    ", dtype=np.uint8).astype(np.uint64)
    n = len(raw) - 4
    space = raw == 32
    word = np.cumsum(space[:n + 1]) - 1  # a word owns the space before it
    found, owner = [], []
    gram, crossed = raw[:n], np.zeros(n, dtype=bool)
    for size in (2, 3, 4):
        gram = (gram << np.uint64(8)) | raw[size - 1:n + size - 1]
        if size > 2:
            crossed = crossed | space[size - 2:n + size - 2]
        fits = ~crossed & ~(space[:n] & space[size - 1:n + size - 1])
        found.append(((gram[fits] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) >> np.uint64(46)).astype(np.int64))
        owner.append(word[:n][fits])
    found.append(np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % FEATURES)
    owner.append(np.arange(len(words)))
    owners = np.concatenate(owner)
    keep = owners < len(words)
    order = np.argsort(owners[keep], kind="stable")
    owners = owners[keep][order]
    return np.concatenate(found)[keep][order], np.searchsorted(owners, np.arange(len(words)))


def sweep(emission: np.ndarray, live: np.ndarray, transition: np.ndarray, before: np.ndarray,
          after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many sequences at once.

    ``emission`` is (word, sequence, language); at word t only the first ``live[t]``
    sequences go on. ``before`` and ``after`` are the messages that enter at both ends.
    """
    forward, backward = np.zeros_like(emission), np.zeros_like(emission)
    message = before.copy()
    for t, n in enumerate(live):
        message[:n] = (message[:n] @ transition) * emission[t, :n]
        message[:n] /= message[:n].sum(axis=1, keepdims=True)
        forward[t, :n] = message[:n]
    message = after.copy()
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        backward[t, :n] = message[:n]
        message[:n] = (message[:n] * emission[t, :n]) @ transition.T
        message[:n] /= message[:n].sum(axis=1, keepdims=True)
    return forward, backward


def word_probabilities(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probabilities of each word's languages, for documents of ``lengths`` words in a row.

    Documents are cut into chunks that are swept side by side. The product of a chunk's
    steps carries messages across it, so that the result is that of one long sweep.
    """
    k = scores.shape[1]
    chunks = -(-lengths // CHUNK_WORDS)
    doc = np.repeat(np.arange(len(lengths)), chunks)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    size = np.minimum(lengths[doc] - nth * CHUNK_WORDS, CHUNK_WORDS)
    start = np.repeat(np.cumsum(lengths) - lengths, chunks) + nth * CHUNK_WORDS
    order = np.argsort(-size, kind="stable")
    live = np.searchsorted(-size[order], -np.arange(CHUNK_WORDS), side="left")
    index = np.minimum(start[order][None, :] + np.arange(CHUNK_WORDS)[:, None], len(scores) - 1)
    emission = np.exp(scores - scores.max(axis=1, keepdims=True))[index]
    across = np.broadcast_to(np.eye(k), (len(doc), k, k)).copy()
    for t, n in enumerate(live):
        across[:n] = (across[:n] @ transition) * emission[t, :n, None, :]
        across[:n] /= across[:n].sum(axis=(1, 2), keepdims=True)
    at = np.empty(len(doc), dtype=np.int64)
    at[order] = np.arange(len(doc))
    first = np.cumsum(chunks) - chunks
    before, after = np.full((len(doc), k), 1 / k), np.full((len(doc), k), 1 / k)
    for step in range(1, chunks.max(initial=0)):
        here = first[chunks > step] + step
        carried = np.einsum("ni,nij->nj", before[at[here - 1]], across[at[here - 1]])
        before[at[here]] = carried / carried.sum(axis=1, keepdims=True)
        back = first[chunks > step] + chunks[chunks > step] - 1 - step
        carried = np.einsum("nij,nj->ni", across[at[back + 1]], after[at[back + 1]])
        after[at[back]] = carried / carried.sum(axis=1, keepdims=True)
    forward, backward = sweep(emission, live, transition, before, after)
    both = forward * backward
    inside = np.arange(CHUNK_WORDS)[:, None] < size[order][None, :]
    out = np.empty_like(scores)
    out[index[inside]] = both[inside] / both[inside].sum(axis=1, keepdims=True)
    return out


class LanguageModel:
    """Learned weights: (feature, language), and transitions (language, next language)."""

    def __init__(self, languages: list[str], weights: np.ndarray, transition: np.ndarray):
        self.languages, self.weights, self.transition = languages, weights, transition
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.weights, self.transition)

    def word_scores(self, words: Sequence[bytes]) -> np.ndarray:
        if len(self.known) > CACHE_WORDS:
            self._forget()
        new = list(set(words).difference(self.known))
        if new:
            found, starts = features(new)
            self.known.update(zip(new, itertools.count(len(self.known))))
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[found], starts, axis=0)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))]

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str | None], list[float]]:
        """Language and its mean word probability for each text."""
        labels, scores = [], []
        waiting: list[list[bytes]] = []

        def flush() -> None:
            lengths = np.array([len(w) for w in waiting])
            full = np.flatnonzero(lengths)
            mean = np.zeros((len(waiting), len(self.languages)))
            if len(full) and self.languages:
                found = word_probabilities(self.word_scores(list(itertools.chain.from_iterable(waiting))),
                                           lengths[full], self.transition)
                sums = np.add.reduceat(found, np.cumsum(lengths[full]) - lengths[full], axis=0)
                mean[full] = sums / lengths[full][:, None]
            for row, n in zip(mean, lengths):
                known = n > 0 and len(row) > 0
                labels.append(self.languages[int(row.argmax())] if known else None if n else UNKNOWN)
                scores.append(float(min(row.max(), 1.0)) if known else 0.0)
            waiting.clear()

        held = 0
        for text in texts:
            own = letter_words(text)
            waiting.append(own if own and any(map(str.isalpha, text)) else [])
            held += max(len(waiting[-1]), CHUNK_WORDS)  # short texts take a whole chunk
            if held > BATCH_WORDS:
                flush()
                held = 0
        if waiting:
            flush()
        return labels, scores


def train(rows: Sequence[tuple[str | None, str]], seed: int = 5) -> LanguageModel:
    """Fit the field to (text, language) rows by maximum likelihood.

    The texts' words are cut into runs, and runs of different texts are put in a row, so
    that the model also learns how languages follow each other.
    """
    rows = sorted((t, lang) for t, lang in rows if letter_words(t))
    languages = sorted({lang for _, lang in rows})
    k = len(languages)
    if not k:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    runs = []
    for text, lang in rows:
        own, at = letter_words(text), 0
        while at < len(own):
            size = int(rng.integers(*RUN_WORDS))
            runs.append((own[at:at + size], languages.index(lang)))
            at += size
    runs = [runs[i] for i in rng.permutation(len(runs))]
    words = [w for own, _ in runs for w in own]
    gold = np.repeat([lang for _, lang in runs], [len(own) for own, _ in runs])
    short = -len(words) % SEQUENCE_WORDS  # the last sequence is filled up from the first
    words += list(itertools.islice(itertools.cycle(words), short))
    gold = np.resize(gold, len(words))
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    which = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    found, starts = features(list(number))
    owner = np.repeat(np.arange(len(number)), np.diff(np.append(starts, len(found))))
    shape = (len(words) // SEQUENCE_WORDS, SEQUENCE_WORDS)
    wanted = np.eye(k)[gold]
    live = np.full(SEQUENCE_WORDS, shape[0])
    even = np.full((shape[0], k), 1 / k)
    rows_of = wanted.reshape(*shape, k)
    pairs = np.einsum("nti,ntj->ij", rows_of[:, :-1], rows_of[:, 1:])
    weights, steps = np.zeros((FEATURES, k)), np.zeros((k, k))
    size_w, size_s = np.full((FEATURES, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(TRAINING_STEPS):
        scores = np.add.reduceat(weights[found], starts, axis=0)[which]
        emission = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(*shape, k).transpose(1, 0, 2).copy()
        transition = np.exp(steps)
        forward, backward = sweep(emission, live, transition, even, even)
        both = forward * backward
        both /= both.sum(axis=2, keepdims=True)
        error = wanted - both.transpose(1, 0, 2).reshape(-1, k)
        joint = np.zeros((k, k))
        for t in range(1, SEQUENCE_WORDS):
            both_words = forward[t - 1][:, :, None] * transition * (emission[t] * backward[t])[:, None, :]
            joint += (both_words / both_words.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        by_word = np.column_stack([np.bincount(which, error[:, i], len(number)) for i in range(k)])
        slope = np.column_stack([np.bincount(found, by_word[owner, i], FEATURES) for i in range(k)]) / len(words)
        slope_s = (pairs - joint) / len(words)
        size_w += slope ** 2
        size_s += slope_s ** 2
        weights += 0.5 * slope / np.sqrt(size_w)
        steps += 0.5 * slope_s / np.sqrt(size_s)
    return LanguageModel(languages, weights.astype(np.float32), np.exp(steps))


def fit(labelled: DataFrame, documents: int = TRAINED_DOCUMENTS) -> LanguageModel:
    """Train on ``documents`` different whole texts of each language of ``labelled`` (text, lang).

    They are those with the smallest hashes, so the sample is the same in every run, and copies
    of a text neither take others' places nor add to it. Languages with fewer texts give all.
    Rows with a null text or language are not used.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = rows.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= documents).drop("place")
    sample = rows.join(F.broadcast(drawn), ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.min("text").alias("text"))
    return train([(r["text"], r["lang"]) for r in sample.collect()])


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang and score (0 to 1) for each text.

    A text without a letter is UNKNOWN with score 0. A model that was trained on no text
    gives null with score 0 for all others.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        labels, scores = shared.value.predict(texts)
        return pd.DataFrame({"lang": labels, "score": scores})

    return predict.asNondeterministic()(text)  # else a filter on the result predicts every text twice

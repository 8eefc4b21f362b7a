"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a text; dynamic programming
over their ends keeps the best score and its number of pieces. Of paths with equal
scores, the one whose last piece starts first wins, as in unigram tokenizers. Scores in
the vocabulary file are whole numbers, so sums are exact and a text can be cut wherever
no piece crosses, which lets repeated words be counted once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import WordCache

SPACE = "▁"
# below the worst piece, for a character that no piece covers
UNKNOWN_PENALTY = 10.0
# counted words that each Python worker keeps at least
CACHE_WORDS = 300_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in id order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]


class TokenCounter:
    """Counts the tokens of texts under pieces with scores.

    Spaces become SPACE and one is put before the text. A character outside the
    vocabulary counts as one token per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        import ahocorasick

        scores = dict(pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.characters = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # A piece with a space or line break after another character could cross a cut there.
        cuts = [c for c in (SPACE, "\n") if not any(c in p.lstrip(c) for p in scores)]
        self.segments = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*" if len(cuts) == 2 else r"(?s:.+)")
        self.words = WordCache(CACHE_WORDS, lambda segments: map(self._count_segment, segments))

    def _count_segment(self, segment: str) -> int:
        ending: list[list[tuple[int, float, int]]] = [[] for _ in segment]
        for end, match in self.automaton.iter(segment):  # longest first at each end
            ending[end].append(match)
        for i, c in enumerate(segment):
            if c not in self.characters:
                ending[i].append((1, self.unknown, len(c.encode("utf-8", "surrogatepass"))))
        best, count = [0.0], [0]
        for end, matches in enumerate(ending, 1):
            top, pieces = None, 0
            for size, score, n in matches:
                total = best[end - size] + score
                if top is None or total > top:
                    top, pieces = total, count[end - size] + n
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Number of tokens; 0 for a null or empty text."""
        if not text:
            return 0
        segments = self.segments.findall(SPACE + text.replace(" ", SPACE))
        return sum(map(self.words.covering(segments).__getitem__, segments))


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(read_pieces(path))


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each text under the vocabulary file at ``vocabulary``, a path that every
    executor can open. Null and empty texts have 0."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(vocabulary)
        return pd.Series([counter.count(x) for x in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every document; repeated rows give repeated results."""
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))

"""Benchmark decontamination with a suffix automaton of the benchmark's items.

The items' normalised words go into one generalised suffix automaton. A document's
words are streamed through it while the length of the longest match is tracked. Where
that length reaches a window (WINDOW words, or a whole shorter item), the words of the
match count as hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import items_in_blocks, words
from shopflow.session import shared_dir

WINDOW = 13
# a document is contaminated if at least one word in so many is hit
ONE_WORD_IN = 20
# Items of one automaton hold at most so many words (or one longer item). It takes about 0.9 KB a word in
# the driver and in every Python worker, and only one exists at a time.
BLOCK_WORDS = 100_000
# a word as it stands in a text
WORD = r"[^\x00-/:-@\[-`{-\x7f]+"


class SuffixAutomaton:
    """All word sequences of the items, with the items whose windows end in each state."""

    def __init__(self, items: Iterable[tuple[str, Sequence[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        ends: list[tuple[int, int, str]] = []  # state, window length, item
        for item, own in items:
            last = 0
            size = min(window, len(own))
            for n, word in enumerate(own, 1):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                if n >= size:
                    ends.append((last, size, item))
        # (window length, items) of the windows that are substrings of a state itself
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for state, size, item in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.windows[state].setdefault(size, set()).add(item)
        # nearest state above with windows, so that plain states cost one look-up
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if self.windows[up] else self.above[up]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` from ``state``, as long as that step makes it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def hits(self, own: Sequence[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [start, end) of words inside windows, merged and in order, and their items."""
        spans: list[list[int]] = []
        items: set[str] = set()
        if self.vocabulary.keys().isdisjoint(own):
            return spans, items
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for end, word in enumerate(map(self.vocabulary.get, own), 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word not in following[state]:
                continue
            state, matched = following[state][word], matched + 1
            at, longest = state, 0
            while at > 0:
                for size, named in self.windows[at].items():
                    if size <= matched:
                        longest = max(longest, size)
                        items |= named
                at = self.above[at]
            if longest:
                start = end - longest
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
        return spans, items


def overlap(shared: Broadcast[SuffixAutomaton], text: Column) -> Column:
    """Struct of n_words, spans (start and end of hit words) and item_ids for each text."""

    @F.pandas_udf("n_words long, spans array<array<int>>, item_ids array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            own = words(value)
            spans, items = shared.value.hits(own)
            rows.append((len(own), spans, sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "item_ids"])

    return scan.asNondeterministic()(text)  # else a filter on the result scans every text twice


def _merged(spans: Column) -> Column:
    """Spans in order, those that touch or overlap made one."""
    def add(so_far: Column, span: Column) -> Column:
        last = F.try_element_at(so_far, F.lit(-1))
        longer = F.array(last[0], F.greatest(last[1], span[1]))
        return F.when(span[0] <= last[1], F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(longer))).otherwise(
            F.concat(so_far, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<array<int>>"), add)


def _hit_words(spans: Column) -> Column:
    """Words covered by merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda hit, span: hit + span[1] - span[0])


def with_overlap(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
                 one_word_in: int = ONE_WORD_IN, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, spans, item_ids, contaminated.

    Null and empty texts have no words and are never contaminated; items without words hit
    nothing. Repeated rows are judged each by itself. A column that is called ``name`` already is replaced; all
    others stay. A benchmark larger than one automaton is applied block by block: each
    block's result is written before the next automaton is built.
    """
    spark = docs.sparkSession
    found, more = F.col(f"`{name}`"), F.col(f"`{name}+`")

    def share(block: list[tuple[str | None, list[bytes]]]) -> Broadcast[SuffixAutomaton]:
        return spark.sparkContext.broadcast(SuffixAutomaton(((item or "", own) for item, own in block), window))

    blocks = items_in_blocks(benchmark, block_words)
    shared = share(next(blocks, []))
    docs = docs.withColumn(name, overlap(shared, F.col("text")))
    for block in blocks:
        shared_dir(spark)  # reliable checkpoints need the shared folder
        docs = docs.checkpoint()
        shared.destroy()
        shared = share(block)
        docs = docs.withColumn(f"{name}+", overlap(shared, F.col("text"))).withColumn(name, F.struct(
            found["n_words"].alias("n_words"), _merged(F.concat(found["spans"], more["spans"])).alias("spans"),
            F.array_sort(F.array_union(found["item_ids"], more["item_ids"])).alias("item_ids"))).drop(f"{name}+")
    docs = docs.withColumn(name, F.struct(found["n_words"].alias("n_words"), _hit_words(found["spans"]).alias("n_hit"),
                                          found["spans"].alias("spans"), found["item_ids"].alias("item_ids")))
    enough = (found["n_hit"] > 0) & (found["n_hit"] * one_word_in >= found["n_words"])
    return docs.withColumn(name, found.withField("contaminated", enough))


def without_spans(text: Column, spans: Column, max_words: int, max_share: float = 1.0) -> Column:
    """Each text without its ``spans`` (as in ``with_overlap``) over either limit; null texts stay null.

    A text is a gap, a word, a gap and so on to a last gap. What lies between the spans is put together again.
    """
    gaps, own = F.split(text, WORD, -1), F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    size = lambda span: span[1] - span[0]
    cut = F.filter(spans, lambda s: (size(s) > max_words) | (size(s) > max_share * F.size(own)))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda s: s[1]))
    ends = F.concat(F.transform(cut, lambda s: s[0]), F.array(F.size(own)))

    def between(start: Column, end: Column) -> Column:
        both = F.zip_with(F.slice(gaps, start + 1, end - start), F.slice(own, start + 1, end - start), lambda gap, word: F.concat(gap, word))
        return F.concat(F.array_join(both, ""), gaps[end])

    return F.when(F.size(cut) > 0, F.array_join(F.zip_with(starts, ends, between), "")).otherwise(text)

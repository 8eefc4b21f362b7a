"""Licence scan: which licences a text names, and where.

The notices below are indexed by word and position. In each file, the licence words that
fewest documents contain (highest IDF over the whole corpus) serve as look-up keys: the
places of a notice's phrase are looked up by the rarest of its words, and each place, less the
phrase's position in the notice, proposes where the notice starts. A licence is named where
all mandatory phrases of one of its notices propose nearly the same start.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import words

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

_GNU_HEADER = ("this program is free software you can redistribute it and or modify it under the terms of the {} as published by "
               "the free software foundation either version {} of the license or at your option any later version")

# label, wording of a notice, the parts of it that must stand word for word
NOTICES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", ["affero general public license", "version 3"]),
    ("agpl-3.0", _GNU_HEADER.format("gnu affero general public license", 3), ["affero general public license", "either version 3"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
     "conditions are met redistributions of source code must retain the above copyright notice",
     ["redistribution and use in source and binary forms", "with or without modification are permitted"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0", ["cc by nc nd 4 0"]),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0", ["cc by nc sa 4 0"]),
    ("cc-by-nd", "licensed under cc by nd 4 0", ["cc by nd 4 0"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-2.0", _GNU_HEADER.format("gnu general public license", 2), ["gnu general public license", "either version 2"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-3.0", _GNU_HEADER.format("gnu general public license", 3), ["gnu general public license", "either version 3"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["gnu lesser general public license"]),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction",
     ["permission is hereby granted free of charge to any person obtaining a copy", "to deal in the software without restriction"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
]

# words by which a phrase may stand nearer to or further from the notice's start than in the wording above
SLACK = 4


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[int, tuple[bytes, ...]], ...]  # where each starts in ``words``, and its own words
    is_name: bool  # a plain licence name, of which all places are counted


def _place(part: tuple[bytes, ...], own: tuple[bytes, ...]) -> int:
    return next(i for i in range(len(own)) if own[i:i + len(part)] == part)


def templates() -> list[Template]:
    out = []
    for is_name, rows in ((True, [(label, name, [name]) for label, name in PHRASES.items()]), (False, NOTICES)):
        for label, text, phrases in rows:
            own = tuple(words(text))
            out.append(Template(label, own, tuple((_place(p, own), p) for p in map(tuple, map(words, phrases))), is_name))
    return out


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of documents, and of those holding each word of the templates.

    The result has one entry per template word, whatever the size of the corpus.
    """
    vocabulary = {w for t in templates() for w in t.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = defaultdict(int)
        rows = 0
        for batch in batches:
            rows += len(batch)
            for value in batch.iloc[:, 0]:
                for word in vocabulary.intersection(words(value)):
                    seen[word] += 1
        yield pd.DataFrame({"word": ["", *(w.decode() for w in seen)], "n": [rows, *seen.values()]})

    counted = docs.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"].encode(): r["n"] for r in counted.collect()}
    return found.pop(b"", 0), found


class Index:
    """All templates by their words, with the weight of each word."""

    def __init__(self, n_docs: int, frequencies: dict[bytes, int]):
        self.templates = templates()
        self.idf = {w: math.log((1 + n_docs) / (1 + frequencies.get(w, 0))) + 1e-6
                    for t in self.templates for w in t.words}
        self.phrases = {phrase for t in self.templates for _, phrase in t.phrases}

    def _phrase_places(self, own: list[bytes]) -> dict[tuple[bytes, ...], list[int]]:
        """All places of each phrase, looked up by the phrase's rarest word."""
        held = self.idf.keys() & set(own)
        keys: dict[bytes, list[tuple[int, tuple[bytes, ...]]]] = defaultdict(list)
        for phrase in self.phrases:
            if held.issuperset(phrase):
                rarest = max(range(len(phrase)), key=lambda i: self.idf[phrase[i]])
                keys[phrase[rarest]].append((rarest, phrase))
        places: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        for place, word in enumerate(own) if keys else ():
            for offset, phrase in keys.get(word, ()):
                first = place - offset
                if first >= 0 and tuple(own[first:first + len(phrase)]) == phrase:
                    places[phrase].append(first)
        return places

    def _starts(self, template: Template, places: dict[tuple[bytes, ...], list[int]]) -> list[int]:
        """Where the template starts by its first phrase, if all others agree."""
        (offset, phrase), *others = template.phrases
        starts = [place - offset for place in places.get(phrase, ())]
        for offset, phrase in others:
            proposed = [place - offset for place in places.get(phrase, ())]
            starts = [s for s in starts if (i := bisect.bisect_left(proposed, s - SLACK)) < len(proposed) and proposed[i] <= s + SLACK]
        return starts

    def scan(self, text: str | None) -> dict:
        own = words(text)
        places = self._phrase_places(own)
        names, labels, score = [], set(), 0.0
        for t in self.templates:
            starts = self._starts(t, places)
            if starts:
                labels.add((t.label, t.is_name))
                total = sum(self.idf[w] for w in t.words)
                score = max(score, *(sum(self.idf[w] for i, w in enumerate(t.words, s) if 0 <= i < len(own) and own[i] == w) / total
                                     for s in starts))
            if t.is_name:
                names += starts
        return {
            "n_words": len(own), "n_phrases": len(names),
            "first_word": min(names, default=None), "last_word": max(names, default=None),
            "phrase_labels": sorted({x for x, is_name in labels if is_name}),
            "labels": sorted({x for x, _ in labels}), "score": min(1.0, score),
        }


SCAN_TYPE = ("n_words long, n_phrases long, first_word long, last_word long, "
             "phrase_labels array<string>, labels array<string>, score double")


def license_scan(index: Index, text: Column) -> Column:
    """The licences named in a text, as one struct per row.

    ``n_phrases`` counts all places of the plain licence names in PHRASES; ``first_word``
    and ``last_word`` are the smallest and largest word number at which one starts (null
    without any). ``labels`` adds the notices. ``score`` is the best template's share of
    IDF weight found in place. Null and empty texts have no words and no labels.
    """

    @F.pandas_udf(SCAN_TYPE)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [index.scan(x) for x in texts]
        return pd.DataFrame({c.split()[0]: pd.Series([f[c.split()[0]] for f in found], dtype=kind) for c, kind in (
            ("n_words", "int64"), ("n_phrases", "int64"), ("first_word", "Int64"), ("last_word", "Int64"),
            ("phrase_labels", "object"), ("labels", "object"), ("score", "float64"))})

    return scan(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every document: doc_id and the fields of ``license_scan``.

    Only doc_id and text are read, so further columns cannot clash. Repeated rows give
    repeated results.
    """
    index = Index(*document_frequencies(docs))
    return docs.select("doc_id", license_scan(index, F.col("text")).alias("found")).select("doc_id", "found.*")

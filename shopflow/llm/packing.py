"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces; what remains of each document
is packed whole. The remainders are dealt into blocks of bounded size. In each block
they are first placed best-fit, longest first; then a local search moves documents and
swaps one for one or two for one between underfull sequences, each time raising the sum
of squared fills, until sequences become empty.
"""

from __future__ import annotations

import bisect
import functools
import math
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.llm.text import WordCache
from shopflow.session import run_dir

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
# remainders packed together in one task
BLOCK_DOCUMENTS = 10_000
# encoded words that each Python worker keeps at least
CACHE_WORDS = 150_000

PIECES_TYPE = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case and white space, never join words across a space, split
    punctuation from letters and mark the last token of a word with ``</w>``. Texts are cut
    accordingly and each distinct word is encoded once: words of letters together in bulk,
    all others one by one.
    """

    # Not "'" and "|", with which contractions and special tokens are written.
    trailing = re.compile(r"(?<=[a-zà-öø-ÿ])([!-&(-/:-@\[-`{}~]+)(?=[ \n]|$)")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.words = WordCache(CACHE_WORDS, self._learn)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        # The tokenizer composes and lower-cases first, which can turn one letter into a letter and a mark.
        is_letters = [unicodedata.normalize("NFC", w).lower().isalpha() for w in words]
        letters = [w for w, plain in zip(words, is_letters) if plain]
        ids = self._ids([" ".join(letters)])[0]
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(letters):
            raise ValueError("the tokenizer doesn't mark the ends of words")
        raw = ids.tobytes()
        bulk = (raw[a:b] for a, b in zip([0, *ends], ends))
        single = (i.tobytes() for i in self._ids([w for w, plain in zip(words, is_letters) if not plain]))
        return (next(bulk) if plain else next(single) for plain in is_letters)

    def _cut(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:  # case and accents of other scripts are left to the tokenizer
            return text.replace("\n", " ").split(" ")
        return self.trailing.sub(r" \1", text.lower()).replace("\n", " ").split(" ")

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        for first in range(0, len(texts), 200):
            cut = [self._cut(t) for t in texts[first:first + 200]]
            known = self.words.covering(chain.from_iterable(cut))
            for words in cut:
                yield b"".join(map(known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS,
                     separator: int = SEPARATOR_ID) -> DataFrame:
    """Each document's token ids, ended by ``separator``, in pieces of at most ``length``.

    ``tokenizer`` is a file that every executor can open. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null or empty text gives the separator alone. Repeated rows
    are repeated documents.
    """
    end = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = []
            texts = ["" if t is None else t for t in batch["text"]]
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                if len(rows) >= 2_000:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES_TYPE)


class Bins:
    """Sequences under construction, ordered by fill.

    The search tries an underfull sequence against all fuller ones, and its documents in all pairs, unless
    ``tried`` limits it to so many sequences and ``paired`` to so many of its shortest documents.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, tried: int | None = None, paired: int | None = None):
        self.lengths, self.capacity, self.tried, self.paired = lengths, capacity, tried, paired
        self.content: list[list[int]] = []
        self.fill: list[int] = []
        self.order: list[tuple[int, int]] = []  # (fill, bin) of bins that aren't full
        for doc in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            at = bisect.bisect_right(self.order, (capacity - lengths[doc], len(self.fill))) - 1
            if at >= 0:
                self.change(self.order[at][1], [], [doc])
            else:
                self.content.append([])
                self.fill.append(0)
                self.change(len(self.fill) - 1, [], [doc])

    def change(self, number: int, out: list[int], into: list[int]) -> None:
        """Take documents out of a bin and put others into it."""
        old = (self.fill[number], number)
        at = bisect.bisect_left(self.order, old)
        if at < len(self.order) and self.order[at] == old:
            del self.order[at]
        self.content[number] = [d for d in self.content[number] if d not in out] + into
        self.fill[number] += sum(self.lengths[d] for d in into) - sum(self.lengths[d] for d in out)
        if 0 < self.fill[number] < self.capacity:
            bisect.insort(self.order, (self.fill[number], number))

    def _exchange(self, low: int, sizes: np.ndarray, place: np.ndarray, fill: np.ndarray) -> tuple[int, list[int], list[int]] | None:
        """A fuller bin and the documents to swap with it for most gain.

        One or two documents of the less full bin go, none or one of the fuller bin comes back. For each document
        that may come back, the most that fits into its place is looked up among the sorted sums of one or two.
        """
        fuller = (fill < self.capacity) & ((fill > fill[low]) | ((fill == fill[low]) & (np.arange(len(fill)) > low)))
        if self.tried is not None:
            bins = np.flatnonzero(fuller)
            fuller[bins[np.argsort(fill[bins], kind="stable")[self.tried:]]] = False
        of_length: dict[int, list[int]] = {}
        for doc in self.content[low]:
            of_length.setdefault(self.lengths[doc], []).append(doc)
        ours = [doc for length in sorted(of_length) for doc in of_length[length][:2]]  # a third of one length adds no sum
        one, two = np.triu_indices(len(ours[:self.paired]), 1)
        sums = np.concatenate([sizes[ours], sizes[ours][one] + sizes[ours][two]])
        order = np.argsort(sums, kind="stable")
        sums = sums[order]

        bins, docs = np.flatnonzero(fuller), np.flatnonzero(fuller[place])
        into = np.concatenate([bins, place[docs]])
        back = np.concatenate([np.zeros(len(bins), dtype=np.int64), sizes[docs]])
        most = np.searchsorted(sums, self.capacity - fill[into] + back, side="right") - 1
        gain = np.where(most >= 0, sums[most] - back, 0)
        if not (gain > 0).any():
            return None
        best = int(np.argmax(gain))
        pick = int(order[most[best]])
        mine = [ours[pick]] if pick < len(ours) else [ours[one[pick - len(ours)]], ours[two[pick - len(ours)]]]
        return int(into[best]), mine, [int(docs[best - len(bins)])] if best >= len(bins) else []

    def search(self) -> None:
        """Shift tokens from the least full bins into fuller ones while any exchange fits.

        Every exchange makes a fuller bin fuller at the cost of a less full one, so the sum
        of squared fills rises and the search ends; it ends early once no packing could
        have fewer bins.
        """
        settled: set[int] = set()
        # No two documents of more than half a sequence fit into one.
        least = max(math.ceil(sum(self.lengths) / self.capacity), sum(2 * n > self.capacity for n in self.lengths))
        used = sum(map(bool, self.fill))
        sizes, fill = np.array(self.lengths, dtype=np.int64), np.array(self.fill, dtype=np.int64)
        place = np.zeros(len(sizes), dtype=np.int64)
        for number, content in enumerate(self.content):
            place[content] = number
        while used > least:
            low = next((n for _, n in self.order if n not in settled), None)
            if low is None:
                return
            if found := self._exchange(low, sizes, place, fill):
                high, mine, theirs = found
                self.change(low, mine, theirs)
                self.change(high, theirs, mine)
                place[mine], place[theirs] = high, low
                fill[[low, high]] = self.fill[low], self.fill[high]
                settled -= {low, high}
                used -= not self.fill[low]
            else:
                settled.add(low)


def pack(pieces: DataFrame, n_documents: int, capacity: int = SEQUENCE_TOKENS, tried: int | None = None,
         paired: int | None = None) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies.

    Needs doc_id, piece and length (1 to ``capacity``); all other columns are carried along.
    Offsets are gapless within a sequence. ``n_documents`` sets the number of blocks;
    ``tried`` and ``paired`` can limit the effort of the search (see Bins). The pieces are first
    written to the shared folder, since full and other pieces are read apart.
    """
    spark = pieces.sparkSession
    stored = run_dir(spark, "packed_pieces")
    pieces.write.parquet(stored)
    pieces = spark.read.schema(pieces.schema).parquet(stored)
    blocks = max(1, math.ceil(n_documents / BLOCK_DOCUMENTS))

    def solve(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        bins = Bins(rows["length"].to_pylist(), capacity, tried, paired)
        bins.search()
        place = np.zeros((2, len(rows)), dtype=np.int64)
        for number, content in enumerate(bins.content):
            at = 0
            for doc in content:
                place[:, doc] = (key[0].as_py() << 32) + number, at
                at += bins.lengths[doc]
        return rows.append_column("sequence_id", pa.array(place[0])).append_column("offset", pa.array(place[1]))

    is_full = F.col("length") == capacity
    # A full piece is a sequence of its own; the numbers below 0 are theirs.
    full = (pieces.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
            .where(is_full))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return full.unionByName(pieces.where(~is_full).groupBy(block).applyInArrow(solve, schema))

"""Which tokens of two tokenizers cover the same text, and how often over a corpus.

Both tokenizers cut a text at byte offsets. Offsets at which both end a token cut the text
into groups, and every token of one tokenizer in a group is linked with every token of the
other. Texts go through Arrow in slices of bounded size: token lists are flattened with
their parent indices, token sizes are summed to offsets, and a hash join on the offsets finds
the shared ones. Each distinct word of a slice is aligned once. Spark merges the partial
counts of the slices into the number of documents that link each pair of ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import run_dir

# How texts are split before byte-level ids are formed.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# characters of the texts aligned together (or one longer text)
SLICE_CHARS = 2_000_000
# distinct words encoded in one call
WORDS_TOGETHER = 256
# with more pairs of ids than this (17 bytes each), texts meet the counts in a join
BROADCAST_PAIRS = 4_000_000

# the character that stands for a space in pieces
_SPACE_MARK = "▁"
_ENDS_IN_WHITE_SPACE = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\p{Z}])$"
_ENDS_IN_SPACE = f"(?:^|[ {_SPACE_MARK}])$"

STORED_TYPE = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "is_text boolean, pairs array<long>, times array<long>")


def split_words(texts: pa.Array) -> pa.Array:
    """Lists of parts which, each after a space, have the same tokens alone as together.

    No token of either kind reaches over a space that follows another character than white space.
    """
    parts = pc.split_pattern(texts, " ")
    words = parts.flatten()
    known = words.dictionary_encode()
    uneven = pc.match_substring_regex(known.dictionary, _ENDS_IN_WHITE_SPACE).to_numpy(zero_copy_only=False)
    if not uneven.any():
        return parts
    text = pc.list_parent_indices(parts).to_numpy()
    after_uneven = np.append(False, uneven[known.indices.to_numpy()][:-1])
    # A space at the end of a text belongs to the part before it.
    closing = pc.equal(words, "").to_numpy(zero_copy_only=False) & (np.diff(text, append=-1) != 0)
    starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | ~(after_uneven | closing))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(words)), pa.int32()), words), " ")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[starts], np.arange(len(texts) + 1)), pa.int32()), joined)


class Groups(NamedTuple):
    """The groups of a list of words; equal groups have one number."""

    of_word: pa.ListArray  # numbers of each word's groups; null where a tokenizer changes the word's bytes
    texts: pa.Array  # each group as a1,a2|b1
    counts: np.ndarray  # tokens of A, tokens of B, groups (1) and links of each group
    pairs: pa.Table  # group, pair, times


class Aligner:
    """Aligns the ids of a byte-level vocabulary (A) with those of a piece vocabulary (B)."""

    def __init__(self, byte_ranks: str, piece_model: str):
        import sentencepiece
        import tiktoken

        with open(byte_ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.encode_b = functools.partial(model.encode, num_threads=1)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.bytes_a = pa.array(by_id, pa.binary())
        self.bytes_b = pa.array([bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()
                                 for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))], pa.binary())

    def _encode(self, words: pa.Array, order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Tokens of the words in ``order``, encoded in chunks that begin at ``starts``.

        Returns the words whose bytes both tokenizers keep; a changed chunk is tried word by word.
        """
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), words.take(pa.array(order))), " ")
        plain = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
        tokens = [pa.array(ids, pa.list_(pa.int32())) for ids in
                  ([self.encode_a(text) for text in plain.cast(pa.string()).to_pylist()], self.encode_b(texts.to_pylist()))]
        whole = pc.and_(*(pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, known.take(ids.values)), b""), plain)
                          for ids, known in zip(tokens, (self.bytes_a, self.bytes_b))))
        tokens = [ids.filter(whole) for ids in tokens]
        sizes = np.diff(np.append(starts, len(order)))
        good = whole.to_numpy(zero_copy_only=False)
        again = order[np.repeat(~good & (sizes > 1), sizes)]
        order = order[np.repeat(good, sizes)]
        if len(again):
            more, added = self._encode(words, again, np.arange(len(again)))
            return np.append(order, more), [pa.concat_arrays(both) for both in zip(tokens, added)]
        return order, tokens

    def groups(self, words: pa.Array) -> Groups:
        """Align the tokens of each word, with a space before it."""
        # A space at a word's end would form a token with that of the next word.
        apart = pc.match_substring_regex(words, _ENDS_IN_SPACE).to_numpy(zero_copy_only=False)
        joined = np.arange(0, np.count_nonzero(~apart), WORDS_TOGETHER)
        order = np.append(np.flatnonzero(~apart), np.flatnonzero(apart))
        order, tokens = self._encode(words, order, np.append(joined, np.arange(np.count_nonzero(~apart), len(words))))

        # Sums over the sizes of all tokens are offsets in the joined chunks.
        ids = [lists.flatten() for lists in tokens]
        ends = [pc.cumulative_sum(pc.binary_length(known).take(own).cast(pa.int64())) for own, known in zip(ids, (self.bytes_a, self.bytes_b))]
        sides = [pa.table({"end": end, side: np.arange(len(end))}) for side, end in zip("ab", ends)]
        shared = sides[0].join(sides[1], "end", join_type="inner", use_threads=False).sort_by("end")
        members = [pa.ListArray.from_arrays(pa.array(np.append(0, shared[side].to_numpy() + 1), pa.int32()), own)
                   for side, own in zip("ab", ids)]
        told = pc.binary_join_element_wise(*(pc.binary_join(pa.ListArray.from_arrays(m.offsets, m.values.cast(pa.string())), ",")
                                             for m in members), "|").dictionary_encode()

        sizes = pc.binary_length(words.take(pa.array(order))).to_numpy().astype(np.int64) + 1
        ended = np.append(0, np.searchsorted(shared["end"].to_numpy(), np.cumsum(sizes)) + 1)
        place = np.full(len(words), -1)
        place[order] = np.arange(len(order))
        of_word = pa.ListArray.from_arrays(pa.array(ended, pa.int32()), told.indices).take(pa.array(place, mask=place < 0))

        first = pa.array(np.unique(told.indices.to_numpy(), return_index=True)[1])
        members = [m.take(first) for m in members]
        n_a, n_b = (pc.list_value_length(m).to_numpy().astype(np.int64) for m in members)
        counted = [pa.table({"group": pc.list_parent_indices(m), side: m.flatten()}).group_by(["group", side], use_threads=False)
                   .aggregate([([], "count_all")]).rename_columns(["group", side, f"n_{side}"]) for side, m in zip("ab", members)]
        pairs = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
        pairs = pa.table({"group": pairs["group"], "pair": pair_of(pairs["a"], pairs["b"]), "times": pc.multiply(pairs["n_a"], pairs["n_b"])})
        return Groups(of_word, told.dictionary, np.stack([n_a, n_b, np.ones_like(n_a), n_a * n_b]), pairs)

    def texts(self, doc_ids: pa.Array, texts: pa.Array) -> pa.Table:
        """A row for each text, and one row with the number of these texts that hold each pair."""
        cut = split_words(pc.replace_with_mask(texts, pc.equal(texts, ""), pa.scalar(None, pa.string())))
        words = cut.flatten().dictionary_encode()
        found = self.groups(words.dictionary)
        doc = pc.list_parent_indices(cut).to_numpy()
        changed = found.of_word.is_null().to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
        kept = ~np.isin(doc, doc[changed])
        own = found.of_word.take(words.indices.filter(pa.array(kept)))
        doc, group = doc[kept][pc.list_parent_indices(own).to_numpy()], own.flatten()
        cuts = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
        told = pc.binary_join(pa.ListArray.from_arrays(cuts, found.texts.cast(pa.large_string()).take(group)), pa.scalar(";", pa.large_string()))
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() if n else "" for text, n in zip(told, np.diff(cuts))]
        counts = [np.bincount(doc, of_group[group.to_numpy()], len(texts)).astype(np.int64) for of_group in found.counts]

        held = pa.table({"doc": doc, "group": group.cast(pa.int64())}).group_by(["doc", "group"], use_threads=False).aggregate([([], "count_all")])
        linked = held.join(found.pairs, "group", join_type="inner", use_threads=False)
        linked = linked.append_column("n", pc.multiply(linked["count_all"], linked["times"])).group_by(
            ["doc", "pair"], use_threads=False).aggregate([("n", "sum")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
        partial = linked.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        ends = np.searchsorted(linked["doc"].to_numpy(), np.arange(len(texts) + 1))
        ends = pa.array(np.append(ends, len(linked) + len(partial)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([*linked[of].chunks, *partial[counted].chunks]))
                 for of, counted in (("pair", "pair"), ("n_sum", "count_all"))]
        columns = [pa.concat_arrays([doc_ids, pa.nulls(1, pa.int64())]), *(pa.array(np.append(c, 0)) for c in counts), pa.array([*digests, None], pa.string()),
                   pa.array([True] * len(texts) + [False]), *lists]
        return pa.table(columns, names=[c.split()[0] for c in STORED_TYPE.split(", ")])


def pair_of(a: pa.Array, b: pa.Array) -> pa.Array:
    """Both ids in one number, that of A first."""
    return pc.bit_wise_or(pc.shift_left(pc.cast(a, pa.int64()), 32), pc.cast(b, pa.int64()))


@functools.lru_cache(maxsize=1)
def _aligner(byte_ranks: str, piece_model: str) -> Aligner:
    return Aligner(byte_ranks, piece_model)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The rows of a batch, in slices of bounded length."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        rows = batch.slice(start, end - start)
        yield rows["doc_id"], rows["text"]


def align(docs: DataFrame, byte_ranks: str, piece_model: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Links between the tokens of two tokenizers for each document.

    ``byte_ranks`` is a file of base64 tokens and ranks (A), ``piece_model`` a sentencepiece
    model with byte fallback (B); every executor must be able to open both. Texts are encoded
    after a space, without special tokens. A pair's count is the number of documents that link it.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count no other
    pair with the same id of A exceeds), count_sum (counts of all links) and groups_sha256,
    the digest of all groups as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or whose bytes a
    tokenizer changes, have no tokens: zeros and an empty digest. Only doc_id and text
    are read; repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "token_alignment")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_ranks, piece_model)
        for batch in batches:
            for doc_ids, texts in _slices(batch):
                yield from aligner.texts(doc_ids, texts).to_batches()

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, STORED_TYPE).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{base}/texts")
    stored = spark.read.parquet(f"{base}/texts")
    partial = stored.where(~F.col("is_text")).select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = partial.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))  # as many rows as B has ids
    counts.withColumn("is_best", F.col("n") == highest).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    return with_counts(stored.where("is_text"), counts, broadcast_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def with_counts(texts: DataFrame, counts: DataFrame, broadcast_pairs: int) -> DataFrame:
    """Add n_best and count_sum from the corpus-wide counts of each text's pairs."""
    spark = texts.sparkSession
    if counts.count() > broadcast_pairs:
        links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), "p.times")
        sums = links.join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        return texts.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    table = counts.toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "is_best")])

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, n, is_best = shared.value
        place = np.searchsorted(known, pairs.flatten().to_numpy())
        often, text = times.flatten().to_numpy(), pc.list_parent_indices(pairs).to_numpy()
        # Running sums stay exact in 64-bit integers.
        ends = np.searchsorted(text, np.arange(len(pairs) + 1))
        sums = [np.diff(np.concatenate([[0], np.cumsum(values)])[ends]) for values in (often * is_best[place], often * n[place])]
        return pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in sums], ["n_best", "count_sum"])

    return texts.withColumn("found", look_up("pairs", "times")).select("*", "found.*")

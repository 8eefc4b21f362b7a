"""Word splitting shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_FOLDED = bytes(ord(chr(c).lower()) if c > 127 or c in _LETTERS_AND_DIGITS else 32 for c in range(128)) \
    + bytes(range(128, 256))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and any non-ASCII characters."""
    return encode(text).translate(_FOLDED).split()


def shingles(text: str | None, size: int) -> list[bytes]:
    """Every run of ``size`` consecutive white-space-separated words, repeats included.

    Only A-Z are lower-cased. A text of fewer words gives its whole word sequence as
    one shingle, and a text without words gives none.
    """
    own = encode(text).lower().split()
    if len(own) <= size:
        return [b" ".join(own)] if own else []
    return list(map(b" ".join, zip(*(own[i:] for i in range(size)))))


def items_in_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """item_id (as a string) and words of all items that have words, in blocks.

    A block has at most ``block_words`` words, or one longer item. Blocks are read one after
    another, so that no more than one is held.
    """
    block: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        own = words(row["text"])
        if block and size + len(own) > block_words:
            yield block
            block, size = [], 0
        if own:
            block.append((row["item"], own))
            size += len(own)
    if block:
        yield block


class WordCache:
    """What ``learn`` worked out for the latest words.

    ``learn`` gets new words and returns a value for each. Once ``size`` words are held,
    those that aren't asked for while the next ``size`` come in are dropped, so that common
    words stay and memory is bounded.
    """

    def __init__(self, size: int, learn: Callable[[list], Iterable]):
        self.size, self.learn = size, learn
        self.known: dict = {}
        self.older: dict = {}

    def covering(self, words: Iterable) -> dict:
        """A dictionary that has all of ``words``."""
        if len(self.known) > self.size:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        if missing := set(words).difference(known):
            known.update((w, older[w]) for w in missing if w in older)
            if new := [w for w in missing if w not in known]:
                known.update(zip(new, self.learn(new)))
        return known

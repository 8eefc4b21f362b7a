"""Secret scan: credentials in texts, with parts that only mean something together.

Plain secrets are reported wherever they stand. Other parts of a credential (the name of an
account, a random-looking string, the address of a service) are common in harmless text. They
are reported only within reach of the parts that complete them: an interval join finds those.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of one credential are at most so many characters apart.
REACH = 200


class Kind(NamedTuple):
    name: str
    part: str
    clues: tuple[str, ...]  # a text has one of these, in either case, if it has a match
    pattern: re.Pattern[str]
    group: int  # what has a least length
    least: int


PLAIN = [
    Kind("assign", "secret", ("password", "passwd", "secret", "token", "api"), re.compile(
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    Kind("access", "identity", ("akia",), re.compile("AKIA[A-Z0-9]+"), 0, 16),
    Kind("hex", "secret", (), re.compile("[0-9a-f]+"), 0, 32),
]
WEAK = [
    Kind("identity", "identity", ("user", "login", "account", "client", "access"), re.compile(
        r"""\b(?ai:user(?:_?name|_?id)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.+-]+)"""), 1, 3),
    Kind("endpoint", "endpoint", ("://", "host", "endpoint", "server"), re.compile(
        r"""\b(?:(?ai:https?|ftp|ssh|[a-z]{0,20}sql|mongodb|redis|amqp)://|(?ai:host(?:_?name)?|endpoint|server)["']?\x20*[:=]\x20*["']?)"""
        r"""([^\s"'<>,;]+)"""), 1, 4),
    Kind("random", "secret", (), re.compile(
        r"(?<![A-Za-z0-9+/_=-])(?=[a-zA-Z+/_=-]{0,60}[0-9])(?=[A-Z0-9+/_=-]{0,60}[a-z])(?=[a-z0-9+/_=-]{0,60}[A-Z])"
        r"[A-Za-z0-9+/_=-]{20,128}(?![A-Za-z0-9+/_=-])"), 0, 20),
]
KINDS = PLAIN + WEAK
COMPLETED_BY = {"identity": ["secret"], "secret": ["identity"], "endpoint": ["identity", "secret"]}
# Long runs of hexadecimal digits are looked for in a copy that shows nothing else.
_HEX_AS_ZERO = bytes(48 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def meets(start: np.ndarray, end: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Whether each interval has one of ``others`` (rows of start and end) less than ``reach`` away."""
    others = others[np.argsort(others[:, 0], kind="stable")]
    before = np.searchsorted(others[:, 0], end + reach)  # those that begin early enough
    furthest = np.append(-1 << 62, np.maximum.accumulate(others[:, 1]))
    return furthest[before] > start - reach


def _may_hold(kind: Kind, text: str, lower: str) -> bool:
    """A quick test that every text with a match passes."""
    if kind.name == "hex":
        return b"0" * kind.least in text.encode("utf-8", "surrogatepass").translate(_HEX_AS_ZERO)
    return not kind.clues or any(clue in lower for clue in kind.clues)


def find_spans(texts: list[str | None]) -> np.ndarray:
    """All reported spans as rows (text, kind, start, end) in the order of text, start and kind."""
    # All texts are laid on one line, too far apart for links between them.
    sizes = np.array([len(t or "") + 2 * REACH for t in texts], dtype=np.int64)
    offset = np.cumsum(sizes) - sizes
    lower = [(t or "").lower() for t in texts]
    searched = [i for i, t in enumerate(texts) if t]
    found: list[np.ndarray] = []
    for number, kind in enumerate(KINDS):
        if kind.name == "endpoint":  # from here on, all kinds need an identity beside them
            named = {int(i) for rows, k in zip(found, KINDS) if k.part == "identity" for i in rows[:, 0]}
            searched = [i for i in searched if i in named]
        rows = np.array([(i, number, *m.span()) for i in searched if _may_hold(kind, texts[i], lower[i])
                         for m in kind.pattern.finditer(texts[i]) if m.end(kind.group) - m.start(kind.group) >= kind.least],
                        dtype=np.int64).reshape(-1, 4)
        if number >= len(PLAIN):  # what is part of a span already isn't another
            taken = np.concatenate(found)
            line = taken[:, 2:] + offset[taken[:, 0], None]
            rows = rows[~meets(*(rows[:, 2:] + offset[rows[:, 0], None]).T, line, 0)]
        found.append(rows)
    spans = np.concatenate(found)
    line = spans[:, 2:] + offset[spans[:, 0], None]
    part = np.array([k.part for k in KINDS])[spans[:, 1]]
    kept = spans[:, 1] < len(PLAIN)
    for own, others in COMPLETED_BY.items():
        complete = [meets(*line.T, line[part == other], REACH) for other in others]
        kept |= (part == own) & np.logical_and.reduce(complete)
    spans = spans[kept]
    return spans[np.lexsort((spans[:, 1], spans[:, 2], spans[:, 0]))]


def secret_spans(text: Column) -> Column:
    """Spans of each text (kind, start, end; characters, end exclusive), ordered by start.

    Kinds ``assign``, ``access`` and ``hex`` are reported everywhere. ``identity`` (the name of
    an account), ``endpoint`` (the address of a service) and ``random`` (a string of mixed characters) are reported
    if what completes them is less than REACH characters away: a secret for an identity, an identity for a random string,
    and both for an endpoint. Null and empty texts have none.
    """
    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        spans = find_spans(texts.to_pylist())
        names = pa.array([k.name for k in KINDS]).take(pa.array(spans[:, 1]))
        rows = pa.StructArray.from_arrays([names, pa.array(spans[:, 2]), pa.array(spans[:, 3])], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(spans[:, 0], np.arange(len(texts) + 1)), pa.int32()), rows)

    return scan(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document. Only doc_id and text are read; repeated rows give repeated results."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))

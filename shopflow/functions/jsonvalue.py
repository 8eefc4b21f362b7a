"""Strict reading of JSON text into Spark variants.

Spark's JSON parsers ignore text after the first value. Request bodies must be
exactly one value, so the text is parsed inside an array followed by a marker
element: the body is valid only when the array holds two elements and the
second one is the marker. The marker is the text's own SHA-256, which no text
can contain, so it is neither forged nor met by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_OBJECT_PROBE = "struct<`#shopflow-object-probe#`:variant>"


def end_marker(text: Column) -> Column:
    return F.sha2(text, 256)


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: the variant of ``text`` when it is exactly one JSON
    value, else null.

    White space around the value is allowed; trailing text, single quotes,
    truncation, empty and null text are not. Repeated keys keep the last value
    (see ``shopflow.session.configure``). The parse is its own projection so
    the optimizer never copies it into each expression that reads it.
    """
    tmp = f"__{name}_wrapped"
    wrapped = df.withColumn(tmp, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end_marker(text), F.lit('"]'))))
    w = F.col(tmp)
    whole = ((F.try_variant_get(w, "$[1]", "string") == end_marker(text))
             & F.variant_get(w, "$[2]", "variant").isNull())
    return wrapped.withColumn(name, F.when(whole, F.variant_get(w, "$[0]", "variant"))).drop(tmp)


def is_object(value: Column) -> Column:
    """True when the variant is a JSON object; false otherwise, also for null.

    Casting to a struct succeeds for any object (absent fields become null)
    and fails for every other value, without converting the members.
    """
    return F.coalesce(F.try_variant_get(value, "$", _OBJECT_PROBE).isNotNull(), F.lit(False))


def with_members(df: DataFrame, source: str, members: dict[str, str]) -> DataFrame:
    """Add one variant column per ``{column: key}`` holding the source object's member."""
    return df.select("*", *[member(F.col(source), key).alias(name) for name, key in members.items()])


def member(value: Column, key: str) -> Column:
    """The member ``key`` of a variant object; SQL null when absent."""
    return F.variant_get(value, f"$['{key}']", "variant")


def has_key(value: Column, key: str) -> Column:
    return F.coalesce(member(value, key).isNotNull(), F.lit(False))


def compact_json(value: Column) -> Column:
    """Compact JSON text of a variant, escaping control characters the way
    Python's json module does (lower-case hex, e.g. ``\\u000f``)."""
    return _lower_escapes(F.to_json(value))


def _lower_escapes(text: Column) -> Column:
    lowered = text
    for letter in "ABCDEF":
        lowered = F.regexp_replace(lowered, r"(\\u00[01])" + letter, "$1" + letter.lower())
    return F.when(F.instr(text, "\\u00") > 0, lowered).otherwise(text)


def member_text(text: Column, key: str) -> Column:
    """Compact JSON text of the top-level member ``key`` of a JSON object text,
    with nested keys in their written order (the last of repeated keys wins)."""
    members = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"})
    # The parsed map keeps repeated keys in written order; the last one wins.
    matches = F.filter(F.map_entries(members), lambda e: e["key"] == F.lit(key))
    return _lower_escapes(F.try_element_at(matches, F.lit(-1))["value"])


def as_text(value: Column, ordered: Column | None = None) -> Column:
    """A JSON string unchanged, JSON null as null, any other value as compact JSON.

    Variants sort the keys of objects and shorten numbers such as ``100.0``; pass
    ``ordered`` (see ``member_text``) to render values as they were written. It is
    only evaluated for values that aren't strings.
    """
    kind = F.schema_of_variant(value)
    out = (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
           .when(kind == "STRING", F.variant_get(value, "$", "string")))
    return out.otherwise(compact_json(value) if ordered is None else ordered)


def as_string_only(value: Column) -> Column:
    """A JSON string unchanged; anything else is null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def as_integer(value: Column) -> Column:
    """A JSON integer that fits 64 bits; anything else (text, fractions) is null."""
    return F.when(F.schema_of_variant(value).isin(*INTEGER_TYPES), F.variant_get(value, "$", "bigint"))


def as_json(value: Column) -> Column:
    """Compact JSON text of a variant; ``null`` for JSON null, SQL null when absent."""
    return compact_json(value)


def as_array(value: Column) -> Column:
    """The variant as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(value, "$", "array<variant>")


def quote(text: Column) -> Column:
    """JSON string literal for a string column (null stays null)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)

"""Literal splitting of request URLs: no decoding, case kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority, then path up to '?' or '#', then '?query'.
_AUTHORITY = r"^[^:/?#]*://([^/?#]*)"


def host(url: Column) -> Column:
    """Text between '://' and the next '/', '?' or '#' (port included); null without '://'."""
    return F.when(url.rlike(_AUTHORITY), F.regexp_extract(url, _AUTHORITY, 1))


def _after_authority(url: Column) -> Column:
    return F.regexp_replace(url, _AUTHORITY, "")


def path(url: Column) -> Column:
    """Path after scheme://host[:port] up to the first '?' or '#'; '' becomes '/'."""
    p = F.regexp_extract(_after_authority(url), r"^([^?#]*)", 1)
    return F.when(url.isNull(), F.lit(None).cast("string")).when(p == "", F.lit("/")).otherwise(p)


def query(url: Column) -> Column:
    """Text after the first '?' up to any '#'; null when there is no '?'."""
    rest = _after_authority(url)
    return F.when(F.instr(rest, "?") > 0, F.regexp_extract(rest, r"\?([^#]*)", 1))

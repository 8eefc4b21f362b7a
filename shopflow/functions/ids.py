"""Product ids as written in a URL path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_product_id(raw: Column) -> Column:
    """A signed 64-bit id from text, or null.

    Leading and trailing ASCII spaces are removed; what is left must be an
    optional sign and ASCII digits that fit a BIGINT ('0007' is 7, '+5' is 5).
    Fractions, exponents, hex, other digits and overflow give null.
    """
    trimmed = F.regexp_replace(raw, r"^ +| +\z", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))

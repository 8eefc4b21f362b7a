"""Small building blocks used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def once_per_request(df: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; rows sharing an id are exact copies.

    The de-dup keeps one survivor per id, so every other column comes out of
    the aggregate rather than being a grouping key. That matters: filters on
    computed columns (token validity, verdicts) then stay above the de-dup
    instead of being pushed below it and copied into the per-row checks.
    Callers project to the few columns they need first, so the shuffle
    carries narrow rows.
    """
    return df.dropDuplicates([key])


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with ranks 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so no task sees the whole input. The rank
    window then runs over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    salt_col: str, rank_col: str = "rank", buckets: int = 32) -> DataFrame:
    """The first ``n`` rows of each group with ranks 1..n, safe for hot groups.

    A group is first split into ``buckets`` sub-groups by a hash of
    ``salt_col``; each keeps its own top ``n``, and the final ranking runs over
    at most ``n * buckets`` candidates per group. A group holding a third of
    all rows is thus sorted by many tasks, not one.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
    local = Window.partitionBy(*groups, "__salt").orderBy(*order)
    candidates = salted.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= n)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= n).drop("__salt", "__local"))


def single_row(df: DataFrame) -> DataFrame:
    """Mark a DataFrame known to hold exactly one row as safe to broadcast."""
    return F.broadcast(df)

"""Catalog names that misspelt product names probably mean: an edit-distance join."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.common import once_per_request
from shopflow.operators.orders import single_order_intake
from shopflow.session import shared_dir


# More pieces make more rows and fewer comparisons.
PIECES = 9


def _keys(df: DataFrame, column: str, max_edits: int, shifted: bool) -> DataFrame:
    """Hashes of each text without ``max_edits`` of its pieces.

    With ``shifted`` the text is cut as each name would be that it could come from: any left-out piece may
    have become longer or shorter, by ``max_edits`` characters in all.
    """
    number, text = F.col("way"), F.col(column)
    changes = [c for c in product(range(-max_edits, max_edits + 1), repeat=max_edits) if sum(map(abs, c)) <= max_edits] if shifted else [(0,) * max_edits]
    ways = [(i, [-1, *left_out, PIECES], [*accumulate(change, initial=0)])
            for i, left_out in enumerate(combinations(range(PIECES), max_edits)) for change in changes]
    ways = df.sparkSession.createDataFrame(ways, "way int, left_out array<int>, shift array<int>")
    length = F.length(column) - F.col("shift")[max_edits]
    start = lambda piece: F.floor(piece * length / PIECES).cast("int")
    kept = []
    for i in range(max_edits + 1):
        first, end = start(F.col("left_out")[i] + 1), start(F.col("left_out")[i + 1])
        kept.append(F.substring(text, first + F.col("shift")[i] + 1, end - first))
    return df.select(column).crossJoin(F.broadcast(ways)).where(length >= 0).select(column, F.xxhash64(number, length, *kept).alias("key"))


def near_names(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """All pairs of distinct ``text`` and ``name`` at most ``max_edits`` edits apart, with their ``distance``.

    A name is cut into nearly equal pieces. Edits change at most ``max_edits`` of them, so all others stand unchanged
    in the text, in order. Only texts and names that agree in all other pieces are compared; the number of
    pieces doesn't depend on a text's length.
    """
    pairs = _keys(texts, "text", max_edits, True).join(_keys(names, "name", max_edits, False), "key")
    return pairs.select("text", "name", F.levenshtein("text", "name", max_edits).alias("distance")).where("distance >= 0").distinct()


def nearest_names(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """The pairs of ``near_names`` at each text's smallest distance. More edits are tried only for texts without a nearer name."""
    found = []
    for edits in range(max_edits + 1):
        found.append(near_names(texts, names, edits).checkpoint())
        texts = texts.join(found[-1], "text", "left_anti")
    return reduce(DataFrame.unionByName, found)


def misspelt_products(single_requests: DataFrame, products: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each ordered product text that no catalog name equals, the nearest names and the number of such orders.

    Case and outer spaces don't count as edits. Names at the same distance give a row each.
    """
    accepted = single_order_intake(single_requests).where((F.col("status") == 200) & F.col("product").isNotNull())
    plain = lambda column: F.lower(F.trim(column))
    names = products.select(F.col("name").alias("called")).distinct().withColumn("name", plain(F.col("called")))
    ordered = once_per_request(accepted.select("request_id", "product")).groupBy("product").agg(F.count(F.lit(1)).alias("n_orders"))
    unknown = ordered.join(names.select(F.col("called").alias("product")), "product", "left_anti").withColumn("text", plain(F.col("product")))
    shared_dir(unknown.sparkSession)  # reliable checkpoints need the shared folder
    unknown = unknown.checkpoint()
    nearest = nearest_names(unknown.select("text").distinct(), names.select("name").distinct(), max_edits)
    return unknown.join(nearest, "text").join(names, "name").select("product", F.col("called").alias("name"), F.col("distance").cast("int"), "n_orders")

"""The price that was valid when an order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timefmt import local_day
from shopflow.operators.common import once_per_request
from shopflow.operators.order_log import catalog_price_history
from shopflow.operators.orders import single_order_intake


def _last(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def with_price_at(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``price_then`` to rows with product_id and ts: an as-of join with the price history.

    A version applies from its valid_from until the next begins. A product's versions are
    gathered by day, and the last of each day by product, so that an order meets at most one row of
    each and compares its time with a day's versions only. A best seller's orders are never
    gathered, so a skewed join can be split.
    """
    version = F.struct("version", "valid_from", "price")
    days = history.groupBy("product_id", local_day(F.col("valid_from")).alias("_day")).agg(F.array_sort(F.collect_list(version)).alias("_versions"))
    ends = days.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("_day", _last(F.col("_versions")).alias("last")))).alias("_ends"))
    joined = orders.withColumn("_day", local_day(F.col("ts"))).join(days, ["product_id", "_day"], "left").join(ends, "product_id", "left")
    same_day = _last(F.filter("_versions", lambda v: v["valid_from"] <= F.col("ts")))
    before = _last(F.filter("_ends", lambda e: e["_day"] < F.col("_day")))["last"]
    return joined.withColumn("price_then", F.coalesce(same_day, before)["price"]).select(*orders.columns, "price_then")


def price_at_order_time(single_requests: DataFrame, products: DataFrame, files: DataFrame) -> DataFrame:
    """The price in each accepted single order next to the catalog price valid at that moment.

    One row per order and product of that name; an order of an unknown product has one row
    without a product_id. Past prices come from the catalogs in stored bulk orders.
    """
    orders = once_per_request(single_order_intake(single_requests).where(F.col("status") == 200).select("request_id", "ts", "product", "price"))
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product"))
    priced = with_price_at(orders.join(named, "product", "left"), catalog_price_history(files))
    return priced.select("request_id", "ts", "product", "product_id", "price", "price_then", (F.col("price") - F.col("price_then")).alias("difference"))

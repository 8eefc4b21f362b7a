"""Order requests: validation, bulk and single intake, receipts and order reports.

A bulk order buys the whole current catalog. Its two figures (item count and
total) come from one global aggregate of the catalog, computed once per job
and broadcast as a single row, so the request side is never shuffled to meet
the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions.timefmt import local_day, python_text
from shopflow.operators.catalog import catalog_snapshot, catalog_summary
from shopflow.operators.common import once_per_request, single_row

MISSING_USER = "Missing user"
NOT_AN_OBJECT = "Body must be a single JSON object"


def _validated(requests: DataFrame) -> DataFrame:
    """Requests with ``status``, ``detail``, ``user`` and the body members
    ``_product`` and ``_price`` (variants)."""
    parsed = J.with_parsed(requests, F.col("body"), "_body")
    parsed = J.with_members(parsed, "_body", {"_user": "user", "_product": "product", "_price": "price"})
    parsed = parsed.withColumn("_is_obj", J.is_object(F.col("_body"))).drop("_body")
    is_obj = F.col("_is_obj")
    has_user = F.col("_user").isNotNull()
    status = F.when(~is_obj, F.lit(422)).when(~has_user, F.lit(400)).otherwise(F.lit(200))
    detail = (F.when(~is_obj, F.lit(NOT_AN_OBJECT))
              .when(~has_user, F.lit(MISSING_USER)))
    user = F.when(status == 200, J.as_text(F.col("_user"), J.member_text(F.col("body"), "user")))
    return parsed.select("*", status.cast("int").alias("status"), detail.alias("detail"),
                         user.alias("user")).drop("_user", "_is_obj")


def order_request_validate(requests: DataFrame) -> DataFrame:
    """Check bulk-order bodies: 200 for objects with a ``user`` key, else 400 or 422.

    ``user`` is the key's value for accepted rows: a string unchanged, JSON
    null as null, other values as compact JSON. Rejected rows stay, with
    their status and detail, so the job never fails on a bad body.
    """
    return _validated(requests).select("request_id", "ts", "status", "detail", "user")


def single_order_intake(requests: DataFrame) -> DataFrame:
    """Validate single-product orders and shape accepted ones as log rows.

    Same acceptance rule as bulk orders. ``product`` is a string value as is
    (other values as compact JSON), ``price`` a JSON integer (else null);
    the catalog is not consulted.
    """
    v = _validated(requests)
    ok = F.col("status") == 200
    return v.select(
        "request_id", "ts", "status", "user",
        F.when(ok, J.as_text(F.col("_product"), J.member_text(F.col("body"), "product"))).alias("product"),
        F.when(ok, J.as_integer(F.col("_price"))).alias("price"),
        F.when(ok, python_text(F.col("ts"))).alias("timestamp"),
    )


def bulk_order_create(requests: DataFrame, products: DataFrame) -> DataFrame:
    """One order per accepted bulk request, for the whole catalog.

    Every order carries the catalog's row count and price total (null prices
    as 0); body fields other than ``user`` are ignored and stock is not
    checked. ``order_ts`` is the request time.
    """
    accepted = _validated(requests).where(F.col("status") == 200)
    summary = single_row(catalog_summary(products))
    orders = accepted.select("request_id", "user", F.col("ts").alias("order_ts")).crossJoin(summary)
    return orders.select(
        "request_id", "user", "total_products", "total_price", "order_ts",
        python_text(F.col("order_ts")).alias("timestamp"),
    )


def bulk_order_receipts(orders: DataFrame) -> DataFrame:
    """The reply for each created bulk order."""
    return orders.select("request_id", F.lit("Bulk order created").alias("message"),
                         "total_products", "total_price")


def bulk_order_records(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Full stored records: each order with the catalog snapshot embedded.

    Every record holds the same array; at scale keep the snapshot stored once
    (see ``plans.orders``) and embed only when a full record is needed. The
    snapshot row grows with the catalog, so whether it is broadcast is left to
    the optimizer's size estimate.
    """
    snapshot = catalog_snapshot(products)
    return orders.crossJoin(snapshot).select("request_id", "user", "products", "total_price", "timestamp")


def _snapshot(orders: DataFrame) -> F.Column:
    known = F.col("snapshot") if "snapshot" in orders.columns else F.lit(None)
    return known.cast("string").alias("snapshot")


def order_log_rows(bulk_orders: DataFrame | None = None, single_orders: DataFrame | None = None) -> DataFrame:
    """Bulk orders and accepted single orders under the order-log schema (either may be omitted)."""
    parts = []
    if bulk_orders is not None:
        parts.append(bulk_orders.select(
            "request_id", F.lit("bulk").alias("kind"), "user",
            F.lit(None).cast("string").alias("product"), F.lit(None).cast("bigint").alias("price"),
            F.col("total_products").cast("bigint"), F.col("total_price").cast("bigint"),
            F.col("order_ts").alias("ts"), _snapshot(bulk_orders),
        ))
    if single_orders is not None:
        parts.append(single_orders.where(F.col("status") == 200).select(
            "request_id", F.lit("single").alias("kind"), "user", "product", "price",
            F.lit(None).cast("bigint").alias("total_products"),
            F.lit(None).cast("bigint").alias("total_price"), "ts", _snapshot(single_orders),
        ))
    if not parts:
        raise ValueError("order_log_rows needs bulk or single orders")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def order_rejections_daily(bulk_requests: DataFrame, single_requests: DataFrame) -> DataFrame:
    """Requests per day, endpoint and status, once per request id."""
    def counted(df: DataFrame, endpoint: str) -> DataFrame:
        v = order_request_validate(once_per_request(df.select("request_id", "ts", "body")))
        return v.select(local_day(F.col("ts")).alias("day"), F.lit(endpoint).alias("endpoint"), "status")

    both = counted(bulk_requests, "bulk").unionByName(counted(single_requests, "single"))
    return both.groupBy("day", "endpoint", "status").agg(F.count(F.lit(1)).alias("n_requests"))


def single_order_price_check(single_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted single orders naming an unknown product or a price no match has.

    Names may repeat in the catalog, so orders meet one row per name, with its number of
    products, and one per name and price.
    """
    orders = single_order_intake(once_per_request(single_requests)).where(F.col("status") == 200)
    by_name = products.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_matches")).withColumnRenamed("name", "product")
    priced = products.select(F.col("name").alias("product"), "price").distinct().withColumn("_known", F.lit(True))
    joined = orders.join(by_name, "product", "left").join(priced, ["product", "price"], "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    reason = (F.when(n == 0, "unknown_product")
              .when(F.col("price").isNull(), "no_price")
              .when(F.col("_known").isNull(), "price_mismatch"))
    return (joined.select("request_id", "product", "price", reason.alias("reason"), n.alias("n_matches"))
            .where(F.col("reason").isNotNull()))


def product_demand_daily(lookups: DataFrame, single_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and day: lookups that found it and accepted single orders naming it.

    Both signals are counted per key first; only the small per-key counts meet
    the catalog, and the two are merged with a full outer join.
    """
    from shopflow.operators.catalog import resolve_lookups

    ids = products.select(F.col("id").alias("product_id"))
    looked = (resolve_lookups(lookups).where(F.col("product_id").isNotNull())
              .groupBy("product_id", local_day(F.col("ts")).alias("day"))
              .agg(F.count(F.lit(1)).alias("n_lookups"))
              .join(ids, "product_id", "left_semi"))
    orders = single_order_intake(once_per_request(single_requests)).where(
        (F.col("status") == 200) & F.col("product").isNotNull())
    per_name = orders.groupBy(F.col("product").alias("name"), local_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"))
    named = products.where(F.col("name").isNotNull()).select(F.col("id").alias("product_id"), "name")
    ordered = per_name.join(named, "name").groupBy("product_id", "day").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"))
    merged = looked.join(ordered, ["product_id", "day"], "full_outer")
    return merged.select(
        "product_id", "day",
        F.coalesce(F.col("n_lookups"), F.lit(0)).cast("bigint").alias("n_lookups"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


def accepted_orders_with_users(bulk_requests: DataFrame, single_requests: DataFrame) -> DataFrame:
    """Accepted bulk and single order requests, once per request id, with the body user."""
    bulk = order_request_validate(once_per_request(bulk_requests.select("request_id", "ts", "body")))
    single = order_request_validate(once_per_request(single_requests.select("request_id", "ts", "body")))
    return (bulk.where(F.col("status") == 200).select("request_id", F.lit("bulk").alias("endpoint"),
                                                       F.col("user").alias("body_user"))
            .unionByName(single.where(F.col("status") == 200).select(
                "request_id", F.lit("single").alias("endpoint"), F.col("user").alias("body_user"))))


"""Orders whose customer was told another outcome than the order service reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefmt import epoch_micros
from shopflow.operators.common import once_per_request
from shopflow.operators.gateway import client_status, verdicts_once, with_route
from shopflow.operators.orders import order_request_validate, single_order_intake


def _accepted_bodies(bulk_requests: DataFrame, single_requests: DataFrame) -> DataFrame:
    bulk = order_request_validate(once_per_request(bulk_requests)).where("status = 200").select(
        "request_id", F.lit("/api/orders/bulk-auto").alias("path"), "user",
        F.lit(None).cast("string").alias("product"), F.lit(None).cast("bigint").alias("price"))
    single = single_order_intake(once_per_request(single_requests)).where("status = 200").select(
        "request_id", F.lit("/api/orders").alias("path"), "user", "product", "price")
    return bulk.unionByName(single).withColumn("_accepted", F.lit(True))


def order_outcome_conflicts(requests: DataFrame, routes: DataFrame, calls: DataFrame, bulk_requests: DataFrame,
                            single_requests: DataFrame, key: str, window_seconds: int = 3600) -> DataFrame:
    """Orders reported as failed that may be stored, or reported as placed that were refused.

    ``n_resent`` counts equal orders sent within the next ``window_seconds``. They are looked
    for in stretches of that length, each row also joining the stretch before its own, so
    that a user with most of all orders is spread over many tasks.
    """
    verdicts = verdicts_once(requests, key, ["request_id", "ts", "method", "path", "verdict"])
    orders = with_route(verdicts, routes).where(F.col("service") == "order").select("request_id", "ts", "path")
    answered = once_per_request(calls).select("request_id", "error_kind", "upstream_status", client_status(
        F.col("path"), F.col("error_kind"), F.col("upstream_status"), F.col("body_is_json")).alias("client_status"))
    orders = orders.join(answered, "request_id", "left").join(
        _accepted_bodies(bulk_requests, single_requests), ["request_id", "path"], "left")

    refused = F.col("upstream_status") >= 400
    maybe = (F.col("error_kind") == "timeout") | (F.col("upstream_status") < 400)
    orders = orders.withColumn("conflict", F.when((F.col("client_status") >= 500) & maybe, "maybe_stored")
                               .when((F.col("client_status") == 200) & refused, "refused_unseen"))

    span = window_seconds * 1_000_000
    timed = orders.withColumn("_us", epoch_micros(F.col("ts"))).withColumn("_own", F.floor(F.col("_us") / span))
    # Orders without a user are never matched, so each may stand alone.
    alone = F.when(F.col("user").isNull(), F.col("request_id"))
    stretches = F.when(F.col("user").isNull(), F.array("_own")).otherwise(F.array("_own", F.col("_own") - 1))
    timed = timed.withColumn("_alone", alone).withColumn("_stretch", F.explode(stretches))
    equal = Window.partitionBy("path", "user", "product", "price", "_alone", "_stretch").orderBy("_us")
    up_to = lambda us: F.count("_accepted").over(equal.rangeBetween(Window.unboundedPreceding, us))
    counted = timed.withColumn("n_resent", up_to(span) - up_to(0))
    return counted.where(F.col("conflict").isNotNull() & (F.col("_stretch") == F.col("_own"))).select(
        "request_id", "ts", "path", "conflict", "client_status", "user", "product", "price",
        F.when(F.col("user").isNull(), F.lit(0)).otherwise(F.col("n_resent")).cast("bigint").alias("n_resent"))

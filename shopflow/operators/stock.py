"""Stock against orders: neither order endpoint checks or reduces stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefmt import truncate
from shopflow.operators.common import single_row
from shopflow.operators.orders import order_request_validate, single_order_intake


def _numbered(rows: DataFrame, counted: F.Column, groups: list[str], order: list[F.Column], name: str) -> DataFrame:
    """Add how many ``counted`` rows of its group stand at or before each row, by time.

    Each hour is numbered on its own and starts from the total of earlier hours, so that a
    group may hold most of all rows.
    """
    keys = [*groups, "_hour"]
    per_hour = rows.groupBy(*keys).agg(F.count(F.when(counted, 1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, F.count(F.when(counted, 1)).over(so_far)).join(offsets, keys)
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))


def oversold_products(products: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame) -> DataFrame:
    """Products with more units ordered than in stock, and the time of the first order too many.

    A bulk order takes a unit of every product, a single order one of each product of its
    name. Bulk orders are never multiplied by products: each single order gets its place
    among all orders of its name, and an order too many that isn't among these is the
    bulk order that fills the gap.
    """
    stocked = products.where(F.col("stock").isNotNull()).withColumn("_units", F.greatest("stock", F.lit(0)))
    names = stocked.select("name").distinct()
    bulk = order_request_validate(bulk_requests).where("status = 200").select(F.lit(None).cast("string").alias("name"), "ts")
    single = single_order_intake(single_requests).where("status = 200").select(F.col("product").alias("name"), "ts")
    orders = bulk.unionByName(single.join(names, "name", "left_semi")).withColumn("_hour", truncate(F.col("ts"), 3600))

    is_bulk = F.col("name").isNull()
    placed = _numbered(orders, is_bulk, [], [F.col("ts"), F.col("name").asc_nulls_first()], "_bulk")
    singles = _numbered(placed.where(~is_bulk), F.lit(True), ["name"], [F.col("ts"), F.col("_bulk")], "_single")
    singles = singles.select("name", "ts", "_single", (F.col("_single") + F.col("_bulk")).alias("_place"))

    demand = stocked.select("name", "_units").distinct().join(singles, "name", "left")
    in_time = F.col("_place") <= F.col("_units") + 1
    demand = demand.groupBy("name", "_units").agg(
        F.count("_single").alias("_singles"), F.count(F.when(in_time, 1)).alias("_before"),
        F.max(F.when(F.col("_place") == F.col("_units") + 1, F.col("ts"))).alias("_single_ts"))
    n_bulk = single_row(bulk.agg(F.count(F.lit(1)).alias("_bulks")))
    short = demand.crossJoin(n_bulk).withColumn("n_ordered", F.col("_singles") + F.col("_bulks")).where(
        F.col("n_ordered") > F.col("_units")).withColumn("_bulk", F.col("_units") + 1 - F.col("_before"))
    bulk_times = placed.where(is_bulk).select("_bulk", F.col("ts").alias("_bulk_ts"))
    short = short.join(bulk_times, "_bulk", "left").select(
        "name", "_units", "n_ordered", F.coalesce("_single_ts", "_bulk_ts").alias("short_since"))
    return stocked.join(short, ["name", "_units"]).select(
        F.col("id").alias("product_id"), "name", "stock", "n_ordered",
        (F.col("n_ordered") - F.col("_units")).alias("n_short"), "short_since")

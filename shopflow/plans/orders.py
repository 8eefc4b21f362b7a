"""Order intake jobs: validation, bulk and single orders, the append-only log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import orders as O
from shopflow.operators import baskets, past_prices, spelling, stock
from shopflow.operators.catalog import product_struct
from shopflow.plans._io import Tables
from shopflow.schemas import ORDER_LOG


def append_to_order_log(rows: DataFrame, log_dir: str) -> None:
    """Append order-log rows under the declared schema, in one folder per order day.

    Existing files are never touched; readers filtering on ``day`` only open
    the folders they need. Rows are regrouped by day first, so that each folder
    gets a few large files.
    """
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LOG.fields])
    typed.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(log_dir)


def read_order_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The order log under its declared schema (plus the ``day`` folder column)."""
    schema = T.StructType([*ORDER_LOG.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(log_dir)


def store_catalog_snapshot(products: DataFrame, snapshot_dir: str) -> None:
    """Store the catalog once, in ascending id order, for the orders that embed it."""
    products.select(product_struct().alias("product")).select("product.*").orderBy("id").write.mode(
        "errorifexists").parquet(snapshot_dir)


def order_request_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_request_validate(Tables(spark, tables_dir).order_requests)


def bulk_order_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create bulk orders: keep every request's validation result, log the
    orders, store the catalog snapshot once and write receipts.

    Returns the orders as stored.
    """
    t = Tables(spark, tables_dir)
    base = t.out("bulk_orders")
    products = t.products
    O.order_request_validate(t.order_requests).write.mode("errorifexists").parquet(base + "/requests")
    orders = O.bulk_order_create(t.order_requests, products).withColumn("snapshot", F.lit(base + "/snapshot"))
    store_catalog_snapshot(products, base + "/snapshot")
    orders.write.mode("errorifexists").parquet(base + "/orders")
    stored = spark.read.parquet(base + "/orders")
    append_to_order_log(O.order_log_rows(bulk_orders=stored),
                        base + "/log")
    O.bulk_order_receipts(stored).write.mode("errorifexists").parquet(base + "/receipts")
    return stored.select("request_id", "user", "total_products", "total_price", "order_ts", "timestamp")


def bulk_order_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.bulk_order_receipts(O.bulk_order_create(t.order_requests, t.products))


def bulk_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.bulk_order_records(O.bulk_order_create(t.order_requests, t.products), t.products)


def single_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate single orders and append the accepted ones to the order log."""
    t = Tables(spark, tables_dir)
    base = t.out("single_orders")
    intake = O.single_order_intake(t.single_order_requests)
    intake.write.mode("errorifexists").parquet(base + "/intake")
    stored = spark.read.parquet(base + "/intake")
    append_to_order_log(O.order_log_rows(single_orders=stored), base + "/log")
    return stored.select("request_id", "ts", "status", "user", "product", "price", "timestamp")


def order_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start an empty log, append the bulk orders, then the single orders."""
    t = Tables(spark, tables_dir)
    log_dir = t.out("order_log") + "/log"
    bulk = O.bulk_order_create(t.order_requests, t.products)
    single = O.single_order_intake(t.single_order_requests)
    append_to_order_log(O.order_log_rows(bulk_orders=bulk), log_dir)
    append_to_order_log(O.order_log_rows(single_orders=single), log_dir)
    return read_order_log(spark, log_dir).drop("day", "snapshot")


def order_rejections_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.order_rejections_daily(t.order_requests, t.single_order_requests)


def single_order_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.single_order_price_check(t.single_order_requests, t.products)


def oversold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock.oversold_products(t.products, t.order_requests, t.single_order_requests)


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return baskets.bought_together(baskets.product_buyers(t.order_log_files, t.single_order_requests, t.products), k)


def price_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return past_prices.price_at_order_time(t.single_order_requests, t.products, t.order_log_files)


def misspelt_products(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spelling.misspelt_products(t.single_order_requests, t.products, max_edits)

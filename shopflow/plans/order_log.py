"""Jobs over the order service's JSON-array log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import order_log as L
from shopflow.operators import orders as O
from shopflow.plans._io import Tables
from shopflow.sources.order_log import order_log_read as _read


def order_log_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(Tables(spark, tables_dir).order_log_files)


def order_log_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every stored order as compact JSON-array files; return the files."""
    t = Tables(spark, tables_dir)
    out = t.out("order_log_export") + "/files"
    L.write_order_log_files(t.order_log_files, out)
    return L.read_written_files(spark, out)


def order_lines_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.order_lines_flatten(Tables(spark, tables_dir).order_log_files)


def catalog_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.catalog_price_history(Tables(spark, tables_dir).order_log_files)


def bulk_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bulk_total_audit(Tables(spark, tables_dir).order_log_files)


def repeated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.repeated_orders(Tables(spark, tables_dir).order_log_files)


def orders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.orders_per_user(Tables(spark, tables_dir).order_log_files)


def daily_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.daily_order_revenue(Tables(spark, tables_dir).order_log_files)


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_products_by_revenue(Tables(spark, tables_dir).order_log_files)


def order_log_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders from the legacy files and from the intake jobs, as one bag."""
    t = Tables(spark, tables_dir)
    files = _read(t.order_log_files).select(
        F.lit("file").alias("source"), F.lit(None).cast("bigint").alias("request_id"), "file_name", "pos",
        "kind", "user", "product", "price", "total_products", "total_price", "ts")
    intake = O.order_log_rows(O.bulk_order_create(t.order_requests, t.products),
                              O.single_order_intake(t.single_order_requests)).select(
        F.lit("intake").alias("source"), "request_id", F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("pos"), "kind", "user", "product", "price", "total_products",
        "total_price", "ts")
    return files.unionByName(intake)

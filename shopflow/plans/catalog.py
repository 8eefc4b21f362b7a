"""Catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import catalog as C
from shopflow.operators import orders as O
from shopflow.plans._io import Tables
from shopflow.schemas import PRODUCT_FIELDS


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the raw product table, unchanged, as the catalog table; return it."""
    t = Tables(spark, tables_dir)
    out = t.out("catalog") + "/products"
    t.products.select(*PRODUCT_FIELDS).write.mode("errorifexists").parquet(out)
    return spark.read.schema(t.products.schema).parquet(out)


def catalog_browse(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    return C.catalog_browse(Tables(spark, tables_dir).products, category)


def product_get(spark: SparkSession, tables_dir: str, product_id: int = 7) -> DataFrame:
    return C.product_get(spark, Tables(spark, tables_dir).products, product_id)


def product_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.product_lookup_batch(t.lookups, t.products)


def catalog_total_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_total_price(Tables(spark, tables_dir).products)


def catalog_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_count(Tables(spark, tables_dir).products)


def catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_snapshot(Tables(spark, tables_dir).products)


def catalog_import_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_import_parts(Tables(spark, tables_dir).part)


def catalog_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_category_stats(Tables(spark, tables_dir).products)


def catalog_brand_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_brand_category_counts(Tables(spark, tables_dir).products)


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_quality_report(Tables(spark, tables_dir).products)


def top_rated_products_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return C.top_rated_products_per_category(Tables(spark, tables_dir).products, k)


def most_looked_up_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.most_looked_up_products(t.lookups, t.products)


def lookup_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.lookup_outcomes_daily(t.lookups, t.products)


def product_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return O.product_demand_daily(t.lookups, t.single_order_requests, t.products)

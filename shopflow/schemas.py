"""Declared schemas of the shop's tables. Jobs never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_FIELDS = ("id", "name", "price", "category", "brand", "stock", "rating", "description")

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("stock", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("raw_id", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("authorization", T.StringType()),
])

# logins, order_requests and single_order_requests share this shape.
BODIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

CALLS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("upstream_status", T.IntegerType()),
    T.StructField("body_is_json", T.BooleanType()),
    T.StructField("elapsed_ms", T.DoubleType()),
])

REQUEST_HOSTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_host", T.StringType()),
])

ORDER_LOG_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

ROUTES = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("upstream_path", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])

TABLES = {
    "products": PRODUCTS,
    "lookups": LOOKUPS,
    "requests": REQUESTS,
    "logins": BODIES,
    "order_requests": BODIES,
    "single_order_requests": BODIES,
    "calls": CALLS,
    "request_hosts": REQUEST_HOSTS,
    "order_log_files": ORDER_LOG_FILES,
    "routes": ROUTES,
    "part": PART,
}

# The append-only order log: both order shapes under one schema.
ORDER_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("total_products", T.LongType()),
    T.StructField("total_price", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    # Folder of the stored catalog that a bulk order was priced from.
    T.StructField("snapshot", T.StringType()),
])

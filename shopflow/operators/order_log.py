"""Reports over the stored order log, and its export as JSON-array files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions.timefmt import local_day, parse_python_text
from shopflow.operators.common import top_n
from shopflow.sources.order_log import order_log_read, parse_orders, with_order_fields

# Exported log files have about this size; so many neighbouring orders stay together in one.
FILE_BYTES = 64_000_000
NEIGHBOURS = 1_000


def order_lines_flatten(files: DataFrame) -> DataFrame:
    """One row per ordered product line: each product object of a bulk order,
    and each single order as line 0."""
    parsed = with_order_fields(parse_orders(files))
    is_bulk = F.col("kind") == "bulk"
    items = F.when(is_bulk, F.col("_items")).otherwise(F.array("_order"))  # a single order is its own line
    lines = parsed.select("file_name", "pos", "kind", "user", "product", F.col("price").alias("_price"), "timestamp",
                          F.posexplode(items).alias("line", "_item"))
    lines = J.with_members(lines.where(J.is_object(F.col("_item"))), "_item",
                           {"_i_id": "id", "_i_name": "name", "_i_price": "price"})
    return lines.select(
        "file_name", "pos", F.col("line").cast("int"), "kind", "user",
        F.when(is_bulk, J.as_integer(F.col("_i_id"))).alias("product_id"),
        F.when(is_bulk, J.as_string_only(F.col("_i_name"))).otherwise(F.col("product")).alias("product_name"),
        F.when(is_bulk, J.as_integer(F.col("_i_price"))).otherwise(F.col("_price")).alias("price"),
        "timestamp")


def _runs(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Merge neighbours of equal price within each group, in the order of ``_at``."""
    order = Window.partitionBy(*groups).orderBy("_at")
    changed = F.lag("_n").over(order).isNull() | ~F.lag("price").over(order).eqNullSafe(F.col("price"))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy(*groups, "version").agg(
        F.max("price").alias("price"), F.min("_at").alias("_at"), F.sum("_n").alias("_n"))


def catalog_price_history(files: DataFrame) -> DataFrame:
    """Each product's prices over time, as the catalogs embedded in bulk orders show them.

    Prices are merged within each day first, so that the history of a product seen in every
    order is put together from a few rows a day.
    """
    lines = order_lines_flatten(files).where((F.col("kind") == "bulk") & F.col("product_id").isNotNull())
    seen = lines.withColumn("ts", parse_python_text(F.col("timestamp"))).where(F.col("ts").isNotNull()).select(
        "product_id", local_day(F.col("ts")).alias("_day"), "price", F.lit(1).cast("bigint").alias("_n"),
        F.struct("ts", "file_name", "pos", "line").alias("_at"))
    versions = _runs(_runs(seen, ["product_id", "_day"]).drop("version"), ["product_id"])
    start = F.col("_at.ts")
    return versions.select(
        "product_id", "version", "price", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("product_id").orderBy("version")).alias("valid_to"), F.col("_n").alias("n_seen"))


def embedded_price(items: F.Column) -> F.Column:
    """Sum of the prices in an array of products; a missing or non-integer price counts as 0."""
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda acc, item: acc + F.coalesce(J.as_integer(J.member(item, "price")), F.lit(0).cast("bigint")))


def bulk_total_audit(files: DataFrame) -> DataFrame:
    """Bulk orders whose stored total is null or differs from their products' prices."""
    bulk = with_order_fields(parse_orders(files)).where(F.col("kind") == "bulk")
    items = F.coalesce(F.col("_items"), F.array().cast("array<variant>"))
    audited = bulk.select("file_name", "pos", "user", F.col("total_price").alias("stored_total"),
                          embedded_price(items).alias("computed_total"))
    bad = F.col("stored_total").isNull() | (F.col("stored_total") != F.col("computed_total"))
    return audited.where(bad).withColumn("difference", F.col("stored_total") - F.col("computed_total"))


def repeated_orders(files: DataFrame) -> DataFrame:
    """Orders stored more than once, equal as JSON values, anywhere in the log.

    Variant objects keep their keys sorted, so ``to_json`` of an order is a
    canonical text; orders are grouped by its SHA-256, keeping the shuffle narrow.
    """
    parsed = with_order_fields(parse_orders(files))
    keyed = parsed.select(F.sha2(F.to_json(F.col("_order")), 256).alias("_digest"), "kind", "user", "timestamp")
    groups = keyed.groupBy("_digest").agg(
        F.first("kind").alias("kind"), F.first("user").alias("user"), F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select("kind", "user", "timestamp", "n_copies")


def _spend() -> F.Column:
    return F.coalesce(F.when(F.col("kind") == "single", F.col("price")).otherwise(F.col("total_price")), F.lit(0))


def orders_per_user(files: DataFrame) -> DataFrame:
    orders = order_log_read(files)
    return orders.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("kind") == "single", 1)).alias("n_single"),
        F.count(F.when(F.col("kind") == "bulk", 1)).alias("n_bulk"),
        F.sum(_spend()).cast("bigint").alias("spend"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_order_revenue(files: DataFrame) -> DataFrame:
    orders = order_log_read(files).where(F.col("ts").isNotNull())
    return orders.groupBy(local_day(F.col("ts")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(_spend()).cast("bigint").alias("revenue"),
        F.countDistinct("user").alias("n_users"),
    )


def top_products_by_revenue(files: DataFrame, n: int = 10) -> DataFrame:
    lines = order_lines_flatten(files).where(F.col("product_name").isNotNull())
    per_name = lines.groupBy("product_name").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"))
    ranked = top_n(per_name, [F.col("revenue").desc(), F.col("product_name").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "product_name", "revenue", "n_lines")


def order_json(order: F.Column, text: F.Column, kind: F.Column) -> F.Column:
    """One stored order as compact JSON with exactly its shape's keys, nulls kept.

    Values are copied as they were written, with their keys' order and number format.
    """
    def value(key: str) -> F.Column:
        own = J.member(order, key)
        is_text = F.schema_of_variant(own) == "STRING"
        return F.coalesce(F.when(is_text, F.to_json(own)).otherwise(J.member_text(text, key)), F.lit("null"))

    def shape(*keys: str) -> F.Column:
        members = [F.concat(F.lit(f'"{key}":'), value(key)) for key in keys]
        return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))

    return (F.when(kind == "bulk", shape("user", "products", "total_price", "timestamp"))
            .otherwise(shape("user", "product", "price", "timestamp")))


def order_log_lines(files: DataFrame, n_files: int) -> DataFrame:
    """The lines of ``n_files`` JSON arrays of all orders: ``line``, one order each.

    Every partition holds one array, in the order of its lines. Orders are dealt out in
    stretches of neighbours, so that one large input file fills several output files.
    """
    parsed = with_order_fields(parse_orders(files))
    orders = parsed.select("file_name", "pos", order_json(F.col("_order"), F.col("_text"), F.col("kind")).alias("_json"))
    stretch = F.xxhash64("file_name", F.floor(F.col("pos") / NEIGHBOURS))
    dealt = orders.withColumn("_part", F.pmod(stretch, F.lit(n_files)).cast("int")).repartitionById(n_files, F.col("_part"))
    order = Window.partitionBy("_part").orderBy("file_name", "pos")  # needs no other shuffle
    before, after = F.lag("pos").over(order), F.lead("pos").over(order)
    return dealt.select(F.concat(F.when(before.isNull(), "[").otherwise(","), "_json", F.when(after.isNull(), "]").otherwise("")).alias("line"))


def write_order_log_files(files: DataFrame, out_dir: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the orders as JSON-array text files of about ``file_bytes`` each, one per task.

    ``out_dir`` must not exist yet: existing log files are never overwritten.
    """
    total = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    order_log_lines(files, math.ceil(total / file_bytes) or 1).write.mode("errorifexists").text(out_dir)


def read_written_files(spark, out_dir: str) -> DataFrame:
    """The files written by ``write_order_log_files`` as (file_name, content).

    A log without orders leaves one empty file, which is no log file.
    """
    df = spark.read.text(out_dir, wholetext=True).where("value <> ''")
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))

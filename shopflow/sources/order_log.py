"""The order service's JSON-array log files, one table row per file.

A file holds a JSON array of orders in append order, in two shapes: single
``{user, product, price, timestamp}`` and bulk ``{user, products, total_price,
timestamp}``. Files that are not exactly one JSON array give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions.timefmt import parse_python_text


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_elements(files: DataFrame) -> DataFrame:
    """The files that are exactly one JSON array, with its elements as variants (``_values``)
    and as they were written (``_texts``), and one more element as an end mark.

    Each element is parsed into a variant of its own, so only single orders, not files, are
    bound by the size limit of variants. The marker is put in place of the closing bracket
    and has to come back as the last element; otherwise the file isn't exactly one array.
    """
    content = F.trim("content", F.lit(" \t\r\n"))
    marker = J.end_marker(F.col("content"))
    inner = F.expr("substring(_content, 1, length(_content) - 1)")
    marked = F.concat(inner, F.lit(',"'), F.col("_marker"), F.lit('"]'))
    array = files.withColumns({"_content": content, "_marker": marker}).where(
        F.col("_content").startswith("[") & F.col("_content").endswith("]"))
    parsed = array.select(*files.columns, "_marker", F.from_json(marked, "array<variant>", _STRICT).alias("_values"),
                          F.from_json(marked, "array<string>", _STRICT).alias("_texts"))
    whole = F.try_variant_get(F.try_element_at("_values", F.lit(-1)), "$", "string") == F.col("_marker")
    return parsed.where(whole).drop("_marker")


def parse_orders(files: DataFrame) -> DataFrame:
    """One row per object element of each file's array: file_name, pos, the order as a
    variant (``_order``) and as it was written (``_text``)."""
    exploded = with_elements(files).select("file_name", F.posexplode(F.arrays_zip("_values", "_texts")).alias("pos", "_both"))
    orders = exploded.select("file_name", F.col("pos").cast("int").alias("pos"), F.col("_both._values").alias("_order"),
                             F.col("_both._texts").alias("_text"))
    return orders.where(J.is_object(F.col("_order")))


ORDER_MEMBERS = {"_m_user": "user", "_m_product": "product", "_m_price": "price",
                 "_m_products": "products", "_m_total_price": "total_price", "_m_timestamp": "timestamp"}


def with_order_fields(orders: DataFrame, source: str = "_order") -> DataFrame:
    """Add the typed order-log columns of the orders in ``source`` and ``_text``:
    kind, user, product, price, total_products, total_price, timestamp, and
    ``_items`` (the products array as ``array<variant>``)."""
    staged = J.with_members(orders, source, ORDER_MEMBERS)
    staged = staged.withColumn("_items", J.as_array(F.col("_m_products")))
    bulk = F.col("_m_products").isNotNull()
    staged = staged.select(
        "*",
        F.when(bulk, "bulk").otherwise("single").alias("kind"),
        J.as_text(F.col("_m_user"), J.member_text(F.col("_text"), "user")).alias("user"),
        J.as_string_only(F.col("_m_product")).alias("product"),
        J.as_integer(F.col("_m_price")).alias("price"),
        F.when(bulk & F.col("_items").isNotNull(), F.size("_items")).cast("bigint").alias("total_products"),
        J.as_integer(F.col("_m_total_price")).alias("total_price"),
        J.as_text(F.col("_m_timestamp")).alias("timestamp"),
    )
    return staged.drop(*ORDER_MEMBERS)


ORDER_COLUMNS = ("kind", "user", "product", "price", "total_products", "total_price", "timestamp")


def order_log_read(files: DataFrame) -> DataFrame:
    """Stored orders: file_name, pos, kind, user, product, price, total_products,
    total_price, timestamp (as stored) and ts (parsed local time, or null)."""
    typed = with_order_fields(parse_orders(files)).select("file_name", "pos", *ORDER_COLUMNS)
    return typed.withColumn("ts", parse_python_text(F.col("timestamp")))

"""Erasing customers from everything the shop has stored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import erasure as E
from shopflow.plans._io import Tables
from shopflow.sources.order_log import order_log_read
from shopflow.sources.tables import table_path

BY_REQUEST = ("requests", "request_hosts", "calls", "logins", "order_requests", "single_order_requests")


def user_data_erasure(spark: SparkSession, tables_dir: str, users: Sequence[str] = ("storefront_kiosk",), out_dir: str | None = None) -> DataFrame:
    """Write all tables with customer data anew, without that of ``users``; return how much was erased.

    ``out_dir``, a new folder, gets ``tables``, which other jobs can read in place of ``tables_dir``;
    ``erased_requests``, the ids erased, for stores outside these tables; and ``review``, the log files
    that name a customer but can't be parsed. The source tables stay as they are: remove them once the
    new ones are in use. Running the job again on its own tables erases nothing.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or t.out("user_data_erasure")
    stored = {name: spark.read.parquet(table_path(tables_dir, name)) for name in (*BY_REQUEST, "order_log_files")}

    E.requests_of(users, t.requests, t.logins, t.order_requests, t.single_order_requests).write.parquet(f"{out}/erased_requests")
    erased = spark.read.parquet(f"{out}/erased_requests")
    for name in BY_REQUEST:
        stored[name].join(erased, "request_id", "left_anti").select(*stored[name].columns).write.parquet(table_path(f"{out}/tables", name))

    files = stored["order_log_files"]
    E.unreadable_files_naming(files, users).write.parquet(f"{out}/review/order_log_files.parquet")
    review = spark.read.parquet(f"{out}/review/order_log_files.parquet").select("file_name")
    readable = files.join(review, "file_name", "left_anti").select(*files.columns)
    E.without_orders_of(readable, users).write.parquet(table_path(f"{out}/tables", "order_log_files"))

    one, none = F.lit(1).alias("before"), F.lit(0).alias("after")
    rows = {name: stored[name].select(one, none).union(
        spark.read.parquet(table_path(f"{out}/tables", name)).select(F.lit(0), F.lit(1))) for name in BY_REQUEST}
    theirs = F.coalesce(F.col("user").isin(*users), F.lit(False))
    rows["order_log_files"] = order_log_read(files).select(one, F.when(theirs, 0).otherwise(1).alias("after"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return reduce(DataFrame.union, [df.select(F.lit(name).alias("table_name"), "before", "after").agg(
        F.lit(name).alias("table_name"), total(F.col("before")).alias("n_rows"), total(F.col("before") - F.col("after")).alias("n_erased"))
        for name, df in rows.items()])

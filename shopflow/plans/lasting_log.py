"""One lasting order log that weekly intake runs continue.

The log is a folder. There is a run for each calendar week of orders. A call writes the orders
that the log lacks, whatever their weeks, to one new folder, and the catalog that new weeks are
priced from to another; then it enters its weeks in ``runs``. Only entered folders belong to
the log, so what a stopped call left behind is never read, and the next call takes it up again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timefmt import monday, parse_python_text
from shopflow.operators import order_log as L
from shopflow.operators import orders as O
from shopflow.operators.catalog import catalog_summary
from shopflow.plans._io import Tables
from shopflow.plans.orders import store_catalog_snapshot
from shopflow.schemas import PRODUCTS
from shopflow.sources.order_log import ORDER_COLUMNS, parse_orders, with_order_fields
from shopflow.sources.tables import is_folder

# orders: the folder written for the run; catalog: the folder of its catalog, with that catalog's length and price
RUNS = "run date, orders string, catalog string, catalog_products long, catalog_price long"
ORDERS = ("run date, request_id long, file_name string, pos int, kind string, user string, product string, price long, "
          "total_products long, total_price long, ts timestamp_ntz, catalog_products long, catalog_price long")


def runs(spark: SparkSession, log_dir: str) -> DataFrame:
    """What was entered: a row for each call and week (null for the imported files)."""
    if not is_folder(spark, f"{log_dir}/runs"):
        return spark.createDataFrame([], RUNS)
    return spark.read.schema(RUNS).parquet(f"{log_dir}/runs")


def _enter(spark: SparkSession, log_dir: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(f"{log_dir}/runs")


def import_files(files: DataFrame, log_dir: str) -> None:
    """Start the log with the orders of JSON log files, each with the size and price of its catalog."""
    spark = files.sparkSession
    orders = with_order_fields(parse_orders(files)).withColumn("ts", parse_python_text(F.col("timestamp")))
    known = F.col("_items").isNotNull()
    rows = orders.select(
        "file_name", "pos", *(c for c in ORDER_COLUMNS if c != "timestamp"), "ts",
        F.when(known, F.size("_items")).cast("long").alias("catalog_products"),
        F.when(known, L.embedded_price(F.col("_items"))).alias("catalog_price"))
    out = f"{log_dir}/orders/files-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(out)
    _enter(spark, log_dir, [(None, out, None, None, None)])


def _priced(orders: DataFrame, weeks: DataFrame) -> DataFrame:
    """Bulk orders with the totals of the catalog that their week has kept, if it has one."""
    joined = orders.join(F.broadcast(weeks), "run", "left")  # a row for each week
    kept = (F.col("kind") == "bulk") & F.col("catalog_products").isNotNull()
    return joined.withColumns({
        "total_products": F.when(kept, F.col("catalog_products")).otherwise(F.col("total_products")),
        "total_price": F.when(kept, F.col("catalog_price")).otherwise(F.col("total_price"))}).select(*orders.columns)


def append_orders(bulk_requests: DataFrame, single_requests: DataFrame, products: DataFrame, log_dir: str) -> None:
    """Append all accepted orders that the log lacks, in one pass over the requests.

    Orders of a week that was entered before are priced from the catalog kept then, all others
    from today's ``products``, which is kept once for them.
    """
    spark = products.sparkSession
    name = uuid.uuid4().hex[:12]
    entered = [r for r in runs(spark, log_dir).collect() if r["run"]]  # a row for each week and call
    known = {r["run"]: (r["catalog"], r["catalog_products"], r["catalog_price"]) for r in entered}
    times = bulk_requests.select("ts").unionByName(single_requests.select("ts"))
    weeks = {r["run"] for r in times.select(monday(F.col("ts")).alias("run")).where("run is not null").distinct().collect()}
    if new := weeks - known.keys():
        store_catalog_snapshot(products, f"{log_dir}/catalogs/{name}")
        products = spark.read.schema(PRODUCTS).parquet(f"{log_dir}/catalogs/{name}")
        known |= dict.fromkeys(new, (f"{log_dir}/catalogs/{name}", *catalog_summary(products).first()))

    rows = O.order_log_rows(O.bulk_order_create(bulk_requests, products), O.single_order_intake(single_requests)).drop("snapshot")
    rows = rows.withColumn("run", monday(F.col("ts"))).where("run is not null")
    kept = [(week, n, price) for week, (_, n, price) in known.items()]
    rows = _priced(rows, spark.createDataFrame(kept, "run date, catalog_products long, catalog_price long"))
    if entered:
        stored = spark.read.schema(ORDERS).parquet(*{r["orders"] for r in entered}).select(*rows.columns)
        rows = rows.exceptAll(stored)  # of repeated orders, as many as are new
    orders = f"{log_dir}/orders/{name}"
    rows.write.parquet(orders)
    touched = {r["run"] for r in spark.read.schema(ORDERS).parquet(orders).select("run").distinct().collect()}
    if touched | new:
        _enter(spark, log_dir, [(week, orders, *known[week]) for week in sorted(touched | new)])


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every order of the log with the size and price of the catalog that a bulk order leads to."""
    entered = runs(spark, log_dir)
    folders = [r["orders"] for r in entered.select("orders").distinct().collect()]
    log = spark.read.schema(ORDERS).parquet(*folders)
    weeks = entered.where("run is not null").groupBy("run").agg(
        F.max("catalog_products").alias("_products"), F.max("catalog_price").alias("_price"))  # equal in all rows of a week
    bulk = F.col("kind") == "bulk"
    return log.join(F.broadcast(weeks), "run", "left").withColumns({
        "catalog_products": F.coalesce("catalog_products", F.when(bulk, F.col("_products"))),
        "catalog_price": F.coalesce("catalog_price", F.when(bulk, F.col("_price")))}).select(*log.columns)


def order_log_lasting(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Bring the log up to date and return it as stored.

    Called again with the same ``log_dir``, it appends only orders that the log lacks. Those of
    a week that was taken in before join that week's run and its catalog.
    """
    t = Tables(spark, tables_dir)
    log_dir = log_dir or t.out("lasting_order_log")
    if runs(spark, log_dir).where("run is null").isEmpty():
        import_files(t.order_log_files, log_dir)
    append_orders(t.order_requests, t.single_order_requests, t.products, log_dir)
    return read_log(spark, log_dir)

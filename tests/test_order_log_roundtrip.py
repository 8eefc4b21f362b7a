"""Exporting the order log and reading it back gives the same orders."""

import json
from collections import Counter

from shopflow.operators import order_log
from shopflow.operators.order_log import read_written_files, write_order_log_files
from shopflow.session import run_dir
from shopflow.sources.order_log import order_log_read
from shopflow.sources.tables import read_table

FIELDS = ["kind", "user", "product", "price", "total_products", "total_price", "timestamp"]


def _bag(df):
    return Counter(tuple(r[f] for f in FIELDS) for r in df.collect())


def test_write_then_read(spark, sf001, odd, monkeypatch):
    monkeypatch.setattr(order_log, "NEIGHBOURS", 5)
    for folder in (sf001, odd):
        files = read_table(spark, folder, "order_log_files")
        size = sum(len((r.content or "").encode()) for r in files.collect())
        out = run_dir(spark, "roundtrip") + "/files"
        write_order_log_files(files, out, file_bytes=size // 6 + 1)
        written = read_written_files(spark, out)
        assert _bag(order_log_read(written)) == _bag(order_log_read(files))
        contents = [json.loads(row.content) for row in written.collect()]
        assert 1 < len(contents) <= 6
        for orders in contents:
            assert isinstance(orders, list) and orders
            for o in orders:
                assert list(o) in (["user", "product", "price", "timestamp"], ["user", "products", "total_price", "timestamp"])


def test_orders_of_a_file_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(order_log, "NEIGHBOURS", 10)
    texts = [json.dumps([{"user": name, "product": str(i), "price": i, "timestamp": None} for i in range(200)]) for name in "ab"]
    files = spark.createDataFrame([("a", texts[0]), ("b", texts[1]), ("c", "[]"), ("d", None)], "file_name string, content string")
    out = run_dir(spark, "in_order") + "/files"
    write_order_log_files(files, out, file_bytes=5_000)
    for row in read_written_files(spark, out).collect():
        for name in "ab":
            own = [o["price"] for o in json.loads(row.content) if o["user"] == name]
            assert own == sorted(own)


def test_a_log_without_orders(spark):
    out = run_dir(spark, "empty") + "/files"
    write_order_log_files(spark.createDataFrame([("a", "[]")], "file_name string, content string"), out)
    assert read_written_files(spark, out).count() == 0

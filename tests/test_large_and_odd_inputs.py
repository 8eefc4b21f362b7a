"""Inputs that once lost rows: large files, forged endings, folder tables, time zones, chains."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shopflow.functions import timefmt
from shopflow.operators import order_log as L
from shopflow.operators import orders as O
from shopflow.operators.graph import connected_components
from shopflow.sources.order_log import order_log_read


def test_a_log_file_beyond_the_variant_limit_gives_all_orders(spark):
    order = F.concat(F.lit('{"user":"'), F.repeat(F.lit("u"), (900 + F.col("id")).cast("int")), F.lit('","product":"p","price":1,"timestamp":null}'))
    joined = F.array_join(F.array_repeat(order, 146_000), ",")
    files = spark.range(1).select(F.lit("big").alias("file_name"), F.concat(F.lit("["), joined, F.lit("]")).alias("content"))
    assert order_log_read(files).count() == 146_000


def test_only_exactly_one_array_counts(spark):
    one = '{"user":"a","product":"p","price":1,"timestamp":null}'
    texts = {f"[{one}]": 1, f" [ {one} , 3, {one} ]\n": 2, "[]": 0, "{}": 0, f"[{one}],[{one}]": 0, f"[{one}": 0, f"[[{one}]": 0,
             f"[{one}]]": 0, f"[{one},]": 0, f"{one}]": 0, None: 0, "": 0, f"[{one}] x": 0}
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_name string, content string")
    found = {r["file_name"]: r["count"] for r in order_log_read(files).groupBy("file_name").count().collect()}
    assert [found.get(str(i), 0) for i in range(len(texts))] == list(texts.values())


def test_endings_cannot_be_forged(spark):
    # Made-up bodies: text after the value, and a user named like an old end mark.
    bodies = ['{"user":"#shopflow-end-of-text#"}', '{"user":"a"},"\\u0023shopflow-end-of-text#"]', '{"user":"a"}]', '{"user":100.0}']
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, ts timestamp_ntz, body string")
    found = [(r["status"], r["user"]) for r in O.order_request_validate(rows).orderBy("request_id").collect()]
    assert found == [(200, "#shopflow-end-of-text#"), (422, None), (422, None), (200, "100.0")]


def test_exported_orders_keep_values_and_key_order(spark):
    text = ('[{"user":{"z":1,"a":[2.50]},"products":[{"price":100.0,"id":1,"x":{"b":1,"a":"é"},"name":"n","rating":4.0},"{}",7],'
            '"total_price":100.0,"timestamp":"t"},{"user":"{\\"q\\":1}","product":null,"price":5,"timestamp":null}]')
    files = spark.createDataFrame([("f", text)], "file_name string, content string")
    out = "\n".join(r["line"] for r in L.order_log_lines(files, 1).collect())
    ordered = lambda t: json.dumps(json.loads(t))
    assert ordered(out) == ordered(text)
    assert order_log_read(files).orderBy("pos").first()["user"] == '{"z":1,"a":[2.5]}'.replace("2.5", out.split("[")[2].split("]")[0])


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York", "UTC"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    times = [dt.datetime(2026, 3, 29, 2, 30), dt.datetime(2026, 3, 8, 2, 59, 59, 120_000), dt.datetime(1969, 7, 1, 0, 0, 1, 5)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(str(t),) for t in times], "t string").select("t", F.col("t").cast("timestamp_ntz").alias("ts"))
        for r in rows.select("t", timefmt.python_text(F.col("ts")).alias("text"), timefmt.epoch_micros(F.col("ts")).alias("us"),
                             timefmt.truncate(F.col("ts"), 3600).cast("string").alias("hour")).collect():
            t = dt.datetime.fromisoformat(r["t"])
            assert r["text"] == r["t"] and r["hour"] == str(t.replace(minute=0, second=0, microsecond=0))
            assert r["us"] == (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_long_chain_is_one_component(spark):
    names = [f"n{i:04}" for i in range(1, 1000)] + ["a"]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    found = connected_components(edges, "a", "b").collect()
    assert len(found) == 1000 and {r["component"] for r in found} == {"a"}

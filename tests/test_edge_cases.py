"""Hand-built rows for the rules' corner cases."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.timefmt import parse_python_text, python_text
from shopflow.operators import auth as A
from shopflow.operators import catalog as C
from shopflow.operators import gateway as G
from shopflow.operators import orders as O
from shopflow.schemas import BODIES, PRODUCTS, REQUESTS
from shopflow.sources.order_log import order_log_read

TS = dt.datetime(2024, 1, 1, 0, 0, 7)


def bodies(spark, texts):
    return spark.createDataFrame([(i, TS, t) for i, t in enumerate(texts)], BODIES)


def test_order_bodies(spark):
    texts = ['{"user":"ann"}', '{"user":""}', '{"user":null}', "{}", '{"User":"ann"}', "[1]",
             '{"user": "a", "user": "b"}', "{'user': 'x'}", '{"user":"ann"} trailing', '{"user":"ann"}]',
             "", None, '{"user": 12345}', ' {"user": "pad"} \n', '{"user": {"b": [1, 2.50]}}', '{"user"']
    got = {r.request_id: (r.status, r.user) for r in O.order_request_validate(bodies(spark, texts)).collect()}
    assert got == {
        0: (200, "ann"), 1: (200, ""), 2: (200, None), 3: (400, None), 4: (400, None), 5: (422, None),
        6: (200, "b"), 7: (422, None), 8: (422, None), 9: (422, None), 10: (422, None), 11: (422, None),
        12: (200, "12345"), 13: (200, "pad"), 14: (200, '{"b":[1,2.5]}'), 15: (422, None),
    }


def test_single_order_prices(spark):
    texts = ['{"user":"u","product":"Desk","price":250}', '{"user":"u","product":"Desk","price":"1000"}',
             '{"user":"u","product":"Desk","price":12.5}', '{"user":"u","product":" desk ","price":-3}',
             '{"user":"u","price":1,"qty":2}', '{"product":"Desk","price":1}']
    got = {r.request_id: (r.status, r.product, r.price, r.timestamp)
           for r in O.single_order_intake(bodies(spark, texts)).collect()}
    assert got[0] == (200, "Desk", 250, "2024-01-01 00:00:07")
    assert got[1][2] is None and got[2][2] is None
    assert got[3] == (200, " desk ", -3, "2024-01-01 00:00:07")
    assert got[4] == (200, None, 1, "2024-01-01 00:00:07")
    assert got[5] == (400, None, None, None)


def test_login_claims(spark):
    texts = ["{}", '{"username":null}', '{"username":""}', '{"username":"ann","password":"x"}', "[]", None]
    got = {r.request_id: (r.status, r.user, r.exp) for r in A.session_claims(bodies(spark, texts)).collect()}
    assert got == {0: (200, "guest", 1704070807), 1: (200, None, 1704070807), 2: (200, "", 1704070807),
                   3: (200, "ann", 1704070807), 4: (422, None, None), 5: (422, None, None)}


def test_token_vector(spark):
    # The key and claims are made up for this test.
    key = "fixture-key-not-for-production-0"
    row = A.token_sign(bodies(spark, ['{"username":"ann"}']), key).collect()[0]
    assert row.exp == 1704070807
    assert row.access_token.split(".")[2] == "7Rfxh9OfS-eP-kA9coygSx_XHVKRkdq-LQEithUb_uE"


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS)


def test_token_expiry_boundary(spark):
    # The key, tokens and headers are made up for this test.
    key = "fixture-key-not-for-production-0"
    token = A.token_sign(bodies(spark, ['{"username":"ann"}']), key).collect()[0].access_token
    exp = dt.datetime(2024, 1, 1, 1, 0, 7)
    rows = [(1, exp - dt.timedelta(microseconds=1), "GET", "http://h/api/products", "Bearer " + token),
            (2, exp, "GET", "http://h/api/products", "Bearer " + token),
            (3, TS, "GET", "http://h/api/products", "bearer " + token),
            (4, TS, "GET", "http://h/api/products", token),
            (5, TS, "GET", "http://h/api/products", "Bearer " + token + "\n"),
            (6, TS, "GET", "http://h/favicon.ico", None),
            (7, TS, "GET", "http://h/nowhere", None),
            (8, TS, "GET", "http://h/api/auth/login/", ""),
            (9, TS, "GET", "http://h", "Bearer  " + token)]
    got = {r.request_id: r.verdict for r in G.request_authorize(_requests(spark, rows), key).collect()}
    assert got == {1: "ok", 2: "invalid", 3: "invalid", 4: "ok", 5: "invalid", 6: "public", 7: "missing",
                   8: "missing", 9: "invalid"}


def test_routes(spark):
    key = "k"  # made up for this test; no request here carries a token
    routes = spark.createDataFrame([("POST", "/api/auth/login", "auth", "/login"),
                                    ("GET", "/api/products", "product", "/products")],
                                   "method string, path string, service string, upstream_path string")
    rows = [(1, TS, "POST", "http://h/api/auth/login?x=1", None), (2, TS, "post", "http://h/api/auth/login", None),
            (3, TS, "GET", "http://h/favicon.ico", None), (4, TS, "GET", "http://h/api/products", None)]
    got = {r.request_id: (r.outcome, r.status, r.service, r.upstream_path)
           for r in G.route_resolve(_requests(spark, rows), routes, key).collect()}
    assert got == {1: ("routed", None, "auth", "/login"), 2: ("method_not_allowed", 405, None, None),
                   3: ("not_found", 404, None, None), 4: ("unauthorized", 401, None, None)}


def test_generated_catalog(spark):
    products = C.catalog_generate(spark)
    first = {r.id: r for r in products.where(F.col("id").isin(1, 58, 500)).collect()}
    assert tuple(first[1]) == (1, "Electronics Item 1", 37, "Electronics", "Acme", 16, 4.3,
                               "Sample electronics product number 1.")
    assert tuple(first[500])[:7] == (500, "Fashion Item 500", 680, "Fashion", "Pulse", 90, 3.0)
    assert C.catalog_total_price(products).collect()[0].total_price == 248830
    assert C.catalog_browse(products, "Home").count() == 100
    assert C.catalog_browse(products, "").count() == 500
    assert C.catalog_browse(products, "home").count() == 0


def test_product_get_and_empty_catalog(spark):
    products = C.catalog_generate(spark, 3)
    assert C.product_get(spark, products, 2).collect()[0].name == "Accessories Item 2"
    miss = C.product_get(spark, products, 0).collect()[0]
    assert (miss.found, miss.error, miss.id) == (False, "Not found", None)
    empty = spark.createDataFrame([], PRODUCTS)
    assert C.catalog_total_price(empty).collect()[0].total_price == 0
    assert C.catalog_snapshot(empty).collect()[0].products == []
    orders = O.bulk_order_create(bodies(spark, ['{"user":"a","products":[1]}']), empty).collect()
    assert (orders[0].total_products, orders[0].total_price) == (0, 0)


def test_timestamp_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0),), (dt.datetime(2024, 1, 1, 10, 0, 0, 410000),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(python_text(F.col("ts"))).collect()] == [
        "2024-01-01 10:00:00", "2024-01-01 10:00:00.410000"]
    texts = spark.createDataFrame([("2024-01-01 10:00:00.5",), ("2024-01-01 10:00:00\n",), ("2024-02-30 10:00:00",)],
                                  "t string")
    got = [r[0] for r in texts.select(parse_python_text(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, None]


def test_lookup_ids(spark):
    from shopflow.functions.ids import parse_product_id

    raw = [" 12", "0007", "+5", "7.0", "", "abc", "99999999999999999999", "１２", "12\n", "-3", "1e3"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(parse_product_id(F.col("raw"))).collect()]
    assert got == [12, 7, 5, None, None, None, None, None, None, -3, None]


def test_order_log_files(spark):
    files = spark.createDataFrame([
        ("a", '[{"user": "ann", "product": "Desk", "price": 250, "timestamp": "2024-01-01 10:00:00.000001"},'
              ' {"user": null, "products": [{"id": 1, "price": 37}, 5], "total_price": 37,'
              ' "timestamp": "2024-01-01 10:00:00"}, 7]'),
        ("b", "[]"), ("c", "{}"), ("d", ""), ("e", None), ("f", '[{"user": "x"'), ("g", "[{}] tail"),
    ], "file_name string, content string")
    rows = order_log_read(files.withColumn("modified_at", F.lit(TS))).orderBy("file_name", "pos").collect()
    assert [(r.file_name, r.pos, r.kind, r.user, r.product, r.price, r.total_products, r.total_price)
            for r in rows] == [("a", 0, "single", "ann", "Desk", 250, None, None),
                               ("a", 1, "bulk", None, None, None, 2, 37)]
    assert rows[0].ts == dt.datetime(2024, 1, 1, 10, 0, 0, 1)

"""Reports on shared tokens, stock, prices, conflicts, load and the lasting log, against plain Python."""

import datetime as dt
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from shopflow.plans import gateway, lasting_log, order_log, orders
from shopflow.schemas import TABLES
from shopflow.sources.tables import read_table

import python_model as R
from shop_key import TEST_KEY
from test_gateway_reports import facts

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def shop(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, facts(spark, folder)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def once(spark, folder, table):
    return {r["request_id"]: r for r in read_table(spark, folder, table).collect()}


def test_kiosk_share(spark, shop):
    folder, requests = shop
    hours = defaultdict(list)
    for f in requests.values():
        if f["reason"] == "valid":
            hours[f["ts"].replace(minute=0, second=0, microsecond=0)].append(f["user"] == "storefront_kiosk")
    want = Counter((h, len(k), sum(k), sum(k) / len(k)) for h, k in hours.items())
    assert rows(gateway.kiosk_traffic_profile(spark, folder)) == want


def test_load_forecast(spark, shop):
    folder, requests = shop
    service = {(r.method, r.path): r.service for r in read_table(spark, folder, "routes").collect()}
    load = Counter((service[f["method"], f["path"]], f["ts"].replace(minute=0, second=0, microsecond=0))
                   for f in requests.values() if f["outcome"] == "routed")
    last = max(f["ts"] for f in requests.values()).date()
    start = dt.datetime.combine(last, dt.time()) - dt.timedelta(days=6)
    got = gateway.service_load_forecast(spark, folder).collect()
    if min(f["ts"] for f in requests.values()) >= start:
        assert not got
        return
    want = {(s, start + dt.timedelta(hours=h)) for s in service.values() for h in range(7 * 24)}
    assert len(got) == len(want) and {(r.service, r.hour) for r in got} == want
    assert all(r.n_requests == load[r.service, r.hour] and r.forecast >= 0 for r in got)
    naive = sum((r.n_requests - load[r.service, r.hour - dt.timedelta(days=7)]) ** 2 for r in got)
    assert sum((r.n_requests - r.forecast) ** 2 for r in got) <= 1.2 * naive


def test_price_history(spark, shop):
    folder, _ = shop
    seen = defaultdict(list)
    for f in read_table(spark, folder, "order_log_files").collect():
        for _, pos, order in R.stored_orders(f.file_name, f.content):
            ts = R.parse_timestamp(order.get("timestamp"))
            if ts is None or not isinstance(order.get("products"), list):
                continue
            for place, p in enumerate(order["products"]):
                if isinstance(p, dict) and R.is_int(p.get("id")):
                    price = p.get("price") if R.is_int(p.get("price")) else None
                    seen[p["id"]].append((ts, f.file_name.encode(), pos, place, price))
    want = Counter()
    for product, found in seen.items():
        versions = []
        for ts, *_, price in sorted(found, key=lambda x: x[:4]):
            if versions and versions[-1][0] == price:
                versions[-1][2] += 1
            else:
                versions.append([price, ts, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        want.update((product, n, price, ts, end, count) for n, ((price, ts, count), end) in enumerate(zip(versions, ends), 1))
    assert rows(order_log.catalog_price_history(spark, folder)) == want


def accepted(spark, folder):
    """(ts, product name or None for bulk) of accepted orders, repeats kept."""
    out = [(r.ts, None) for r in read_table(spark, folder, "order_requests").collect() if R.validate(r.body)[0] == 200]
    for r in read_table(spark, folder, "single_order_requests").collect():
        status, _, product, _ = R.single_order(r.body)
        if status == 200 and product is not None:
            out.append((r.ts, product))
    return out


def test_oversold(spark, shop):
    folder, _ = shop
    placed = accepted(spark, folder)
    times = defaultdict(list)
    for ts, product in placed:
        times[product].append(ts)
    want = Counter()
    for p in read_table(spark, folder, "products").collect():
        ordered = sorted(times[None] + times[p.name])
        if p.stock is not None and len(ordered) > max(p.stock, 0):
            units = max(p.stock, 0)
            want[p.id, p.name, p.stock, len(ordered), len(ordered) - units, ordered[units]] += 1
    assert rows(orders.oversold_products(spark, folder)) == want


def test_outcome_conflicts(spark, shop):
    folder, requests = shop
    calls = once(spark, folder, "calls")
    status = {r.request_id: r.client_status for r in gateway.upstream_outcome(spark, folder).collect()}
    bodies = {"/api/orders/bulk-auto": once(spark, folder, "order_requests"),
              "/api/orders": once(spark, folder, "single_order_requests")}
    sent, equal = {}, defaultdict(list)
    for rid, f in requests.items():
        if f["outcome"] != "routed" or f["path"] not in bodies:
            continue
        body = bodies[f["path"]].get(rid)
        ok, user, product, price = R.single_order(body.body) if body else (422, None, None, None)
        if f["path"] != "/api/orders":
            product = price = None
        sent[rid] = (f["path"], user, product, price)
        if ok == 200:
            equal[sent[rid]].append(f["ts"])
    for times in equal.values():
        times.sort()
    want = Counter()
    for rid, order in sent.items():
        c, told = calls.get(rid), status.get(rid)
        if c is None:
            continue
        done = c.error_kind == "timeout" or c.upstream_status is not None and c.upstream_status < 400
        conflict = ("maybe_stored" if told >= 500 and done else
                    "refused_unseen" if told == 200 and (c.upstream_status or 0) >= 400 else None)
        if conflict:
            ts, times = requests[rid]["ts"], equal[order]
            n = bisect_right(times, ts + dt.timedelta(hours=1)) - bisect_right(times, ts) if order[1] is not None else 0
            want[rid, ts, order[0], conflict, told, *order[1:], n] += 1
    assert rows(gateway.order_outcome_conflicts(spark, folder)) == want


def test_lasting_log_continues(spark, shop, tmp_path):
    folder, _ = shop
    log = str(tmp_path / "log")
    lasting_log.import_files(read_table(spark, folder, "order_log_files"), log)
    first = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    stored = rows(lasting_log.order_log_lasting(spark, folder, log))
    assert rows(lasting_log.order_log_lasting(spark, folder, log)) == stored
    assert len(list((tmp_path / "log" / "catalogs").iterdir())) == 1
    assert lasting_log.runs(spark, log).select("orders").distinct().count() == 2  # whatever the number of weeks
    assert all(p.stat().st_mtime_ns == t for p, t in first.items())

    catalog = [p.price or 0 for p in read_table(spark, folder, "products").collect()]
    want = Counter()
    for f in read_table(spark, folder, "order_log_files").collect():
        for name, pos, order in R.stored_orders(f.file_name, f.content):
            *typed, _ = R.order_row(order)
            items = order.get("products")
            embedded = (None, None)
            if isinstance(items, list):
                prices = [i.get("price") for i in items if isinstance(i, dict)]
                embedded = len(items), sum(p for p in prices if R.is_int(p))
            want[None, None, name, pos, *typed, R.parse_timestamp(order.get("timestamp")), *embedded] += 1
    monday = lambda ts: ts.date() - dt.timedelta(days=ts.weekday())
    for r in read_table(spark, folder, "order_requests").collect():
        status, user = R.validate(r.body)
        if status == 200:
            size = len(catalog), sum(catalog)
            want[monday(r.ts), r.request_id, None, None, "bulk", user, None, None, *size, r.ts, *size] += 1
    for r in read_table(spark, folder, "single_order_requests").collect():
        status, user, product, price = R.single_order(r.body)
        if status == 200:
            want[monday(r.ts), r.request_id, None, None, "single", user, product, price, None, None, r.ts, None, None] += 1
    assert stored == want


def test_lasting_log_takes_in_late_orders_of_a_week(spark, tmp_path):
    folder, log = str(tmp_path / "tables"), str(tmp_path / "log")

    def grow(table, *added):
        spark.createDataFrame(added, TABLES[table]).write.mode("append").parquet(f"{folder}/{table}.parquet")

    def stored():
        found = lasting_log.order_log_lasting(spark, folder, log)
        return rows(found.select("run", "request_id", "kind", "user", "catalog_products", "catalog_price"))

    # made-up orders of one week
    monday, bulk, single = dt.date(2026, 3, 2), '{"user": "ann"}', '{"user": "bob", "product": "pen", "price": 2}'
    at = lambda day: dt.datetime(2026, 3, day, 9)
    grow("order_log_files")
    grow("products", (1, "pen", 2, None, None, None, None, None))
    grow("order_requests", (1, at(2), bulk), (1, at(2), bulk))
    grow("single_order_requests", (2, at(2), single))
    want = Counter({(monday, 1, "bulk", "ann", 1, 2): 2, (monday, 2, "single", "bob", None, None): 1})
    assert stored() == want
    grow("products", (2, "ink", 5, None, None, None, None, None))
    grow("order_requests", (3, at(5), bulk), (4, at(9), bulk))
    grow("single_order_requests", (5, at(8), single), (6, at(6), "{}"))
    want += Counter([(monday, 3, "bulk", "ann", 1, 2), (monday, 5, "single", "bob", None, None),
                     (dt.date(2026, 3, 9), 4, "bulk", "ann", 2, 7)])
    assert stored() == want
    assert stored() == want

"""Products bought together, past prices, open calls and unanswered requests, against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from shopflow.operators import baskets, in_flight, past_prices
from shopflow.plans import gateway, orders
from shopflow.sources.tables import read_table

import python_model as R

FOLDERS = ["sf001", "odd"]
EPOCH = dt.datetime(1970, 1, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def best_pairs(buyers, k):
    """Every pair of products compared."""
    want = Counter()
    for p, own in buyers.items():
        scored = [(-len(own & other) / len(own | other), q.encode(), q, len(own & other)) for q, other in buyers.items() if q != p and len(own & other) > 1]
        want.update((p, rank, q, n, -score) for rank, (score, _, q, n) in enumerate(sorted(scored)[:k], 1))
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_bought_together(spark, request, folder):
    folder = request.getfixturevalue(folder)
    names = {p.name for p in read_table(spark, folder, "products").collect()}
    buyers = defaultdict(set)
    for r in read_table(spark, folder, "single_order_requests").collect():
        status, user, product, _ = R.single_order(r.body)
        if status == 200 and user is not None and product in names:
            buyers[product].add(user)
    for f in read_table(spark, folder, "order_log_files").collect():
        for *_, order in R.stored_orders(f.file_name, f.content):
            kind, user, product, *_ = R.order_row(order)
            if kind == "single" and user is not None and product in names:
                buyers[product].add(user)
    assert rows(orders.products_bought_together(spark, folder)) == best_pairs(buyers, 10)


@pytest.mark.parametrize("seed", range(3))
def test_heavy_buyers(spark, seed):
    """Some users buy everything, some nearly everything, most a few products."""
    rng = random.Random(seed)
    products = [f"p{i}" for i in range(60)] + ["é", "z"]
    bought = {"all": products, "all2": products, **{f"most{i}": rng.sample(products, rng.randint(20, 55)) for i in range(seed * 2)},
              **{f"u{i}": rng.sample(products, rng.randint(1, 5)) for i in range(40)}}
    buyers = defaultdict(set)
    for user, own in bought.items():
        for p in own:
            buyers[p].add(user)
    table = spark.createDataFrame([(u, p) for u, own in bought.items() for p in own], "user string, product string")
    for heavy in (5, 1_000):
        assert rows(baskets.bought_together(table, 4, heavy_products=heavy)) == best_pairs(buyers, 4)
    assert rows(baskets.bought_together(table, 4, heavy_products=5, wide_users=2)) == best_pairs(buyers, 4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_at_order_time(spark, request, folder):
    folder = request.getfixturevalue(folder)
    from shopflow.plans.order_log import catalog_price_history

    history = defaultdict(list)
    for v in sorted(catalog_price_history(spark, folder).collect(), key=lambda v: v.version):
        history[v.product_id].append(v)
    ids = defaultdict(list)
    for p in read_table(spark, folder, "products").collect():
        ids[p.name].append(p.id)
    want = Counter()
    for r in {r.request_id: r for r in read_table(spark, folder, "single_order_requests").collect()}.values():
        status, _, product, price = R.single_order(r.body)
        for i in ids.get(product) or [None] if status == 200 else []:
            then = next((v.price for v in reversed(history[i]) if v.valid_from <= r.ts), None)
            want[r.request_id, r.ts, product, i, price, then, None if price is None or then is None else price - then] += 1
    assert rows(orders.price_at_order_time(spark, folder)) == want


def test_price_of_a_product_in_most_orders(spark):
    at = lambda hours: dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)
    versions = [(7, n, at(start), price) for n, (start, price) in enumerate([(5, 1), (6, None), (6, 3), (30, 4), (100, 5)], 1)]
    history = spark.createDataFrame(versions, "product_id long, version int, valid_from timestamp_ntz, price long")
    placed = [(7 if i % 3 else 8, at(i / 2)) for i in range(300)]
    found = past_prices.with_price_at(spark.createDataFrame(placed, "product_id long, ts timestamp_ntz"), history)
    then = lambda p, ts: next((v[3] for v in reversed(versions) if v[0] == p and v[2] <= ts), None)
    assert rows(found) == Counter((p, ts, then(p, ts)) for p, ts in placed)


def most_open(calls):
    """Open calls counted at every start and at the start of every minute."""
    spans = defaultdict(list)
    for path, ts, elapsed in calls:
        took = round(elapsed * 1000) if math.isfinite(elapsed) else 0
        if took > 0:
            start = (ts - EPOCH) // dt.timedelta(microseconds=1)
            spans[path].append((start, start + took))
    want, minute = Counter(), 60_000_000
    for path, own in spans.items():
        times = {s for s, _ in own} | {m * minute for s, e in own for m in range(s // minute + 1, (e - 1) // minute + 1)}
        most = defaultdict(int)
        starts, ends = sorted(s for s, _ in own), sorted(e for _, e in own)
        from bisect import bisect_right
        for t in times:
            most[t // minute] = max(most[t // minute], bisect_right(starts, t) - bisect_right(ends, t))
        want.update({(path, EPOCH + dt.timedelta(minutes=m), n): 1 for m, n in most.items()})
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_calls_in_flight(spark, request, folder):
    folder = request.getfixturevalue(folder)
    calls = {r.request_id: (r.path, r.ts, r.elapsed_ms) for r in read_table(spark, folder, "calls").collect()}
    assert rows(gateway.calls_in_flight(spark, folder)) == most_open(calls.values())


def test_long_and_touching_calls(spark):
    at = lambda seconds: dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=seconds)
    calls = [("a", at(0), 60_000.0), ("a", at(60), 60_000.0), ("a", at(30), 600_000.0), ("a", at(5), float("nan")), ("a", at(5), 0.0004),
             ("a", at(1), float("inf")), ("a", at(2), -5.0), ("b", at(59), 1_000.0), ("b", at(60), 0.001), ("a", at(3000), 1.0)]
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(calls)] + [(0, *calls[0])], "request_id long, path string, ts timestamp_ntz, elapsed_ms double")
    assert rows(in_flight.calls_in_flight(table)) == most_open(calls)

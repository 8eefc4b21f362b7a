"""Misspelt product names against a comparison of all pairs; load levels against all possible cuts."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shopflow.operators import load_levels, spelling
from shopflow.plans import gateway, orders
from shopflow.sources.tables import read_table

import python_model as R
from test_gateway_reports import facts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_misspelt_products(spark, request, folder):
    folder = request.getfixturevalue(folder)
    names = {p.name for p in read_table(spark, folder, "products").collect()}
    ordered = Counter()
    for r in {r.request_id: r for r in read_table(spark, folder, "single_order_requests").collect()}.values():
        status, _, product, _ = R.single_order(r.body)
        if status == 200 and product is not None and product not in names:
            ordered[product] += 1
    plain = lambda text: text.strip(" ").lower()
    want = Counter()
    for product, n in ordered.items():
        near = {name: distance(plain(product), plain(name)) for name in names if abs(len(plain(product)) - len(plain(name))) <= 2}
        least = min(near.values(), default=3)
        want.update({(product, name, d, n): 1 for name, d in near.items() if d == least <= 2})
    assert want and Counter(tuple(r) for r in orders.misspelt_products(spark, folder).collect()) == want


@pytest.mark.parametrize("edits", [0, 1, 3])
def test_near_names_of_short_and_long_texts(spark, edits):
    rng = random.Random(edits)
    names = {"".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(60)} | {"long " * 500}
    texts = {"".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(60)} | {"long " * 250 + "x" + "long " * 250}
    found = spelling.near_names(*(spark.createDataFrame([(v,) for v in values], f"{c} string") for values, c in ((texts, "text"), (names, "name"))), edits)
    want = {(t, n, d) for t in texts for n in names if abs(len(t) - len(n)) <= edits and (d := distance(t, n)) <= edits}
    assert Counter(tuple(r) for r in found.collect()) == Counter(want)


def test_names_that_share_a_beginning_are_not_all_compared(spark):
    names = spark.range(2_000).selectExpr("concat('acme ultra water bottle ', lpad(id * 7919 % 1000000, 6, '0')) name")
    texts = names.selectExpr("concat(name, 'x') text")
    keys = spelling._keys(texts, "text", 1, True).join(spelling._keys(names, "name", 1, False), "key")
    assert keys.count() < 100 * 2_000
    assert spelling.nearest_names(texts, names, 2).where("text = concat(name, 'x') and distance = 1").count() == 2_000


def total(counts, usual, cuts):
    def misfit(a, b):
        return sum(c * c / u for c, u in zip(counts[a:b], usual[a:b]) if u) - sum(counts[a:b]) ** 2 / sum(usual[a:b])

    cost = max(20, 0.03 * misfit(0, len(counts)))
    return sum(misfit(a, b) + cost for a, b in itertools.pairwise(cuts))


@pytest.mark.parametrize("seed", range(4))
def test_the_best_cut_is_found(monkeypatch, seed):
    monkeypatch.setattr(load_levels, "LEAST_HOURS", 4)
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(rng.choice([5, 20, 60]), 5) for _ in range(4)]).astype(float)
    usual = rng.uniform(10, 30, 20)
    found = load_levels.cut_levels(counts, usual)
    cuts = [a for a, _ in found] + [20]
    assert all(b - a >= 4 for a, b in found) and [b for _, b in found] == cuts[1:]
    every = ([0, *inner, 20] for k in range(5) for inner in itertools.combinations(range(4, 17), k))
    best = min(total(counts, usual, c) for c in every if all(b - a >= 4 for a, b in itertools.pairwise(c)))
    assert total(counts, usual, cuts) == pytest.approx(best)


def test_many_series_are_cut_as_each_alone(monkeypatch):
    monkeypatch.setattr(load_levels, "LEAST_HOURS", 4)
    rng = np.random.default_rng(5)
    counts = rng.poisson(rng.choice([0.05, 1, 5, 40], (60, 5)).repeat(4, axis=1)).astype(float)
    counts[:, 0] += 1
    usual = np.repeat(counts.mean(axis=1, keepdims=True), 20, axis=1)
    every = [[0, *inner, 20] for k in range(5) for inner in itertools.combinations(range(4, 17), k)]
    every = [c for c in every if all(b - a >= 4 for a, b in itertools.pairwise(c))]
    for c, u, levels in zip(counts, usual, load_levels.cut_all_levels(counts, usual)):
        assert total(c, u, [a for a, _ in levels] + [20]) == pytest.approx(min(total(c, u, cuts) for cuts in every))


def test_planted_shifts_are_found(spark):
    start, rows = dt.datetime(2026, 3, 2), []
    for h in range(24 * 28):
        daily = 3 + h % 24
        for path, n in (("/same", daily), ("/doubled", daily * (2 if h >= 400 else 1)), ("/new", 5 if h >= 300 else 0)):
            rows += [(start + dt.timedelta(hours=h), f"http://x{path}")] * n
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "request_id long, ts timestamp_ntz, url string")
    found = {}
    for r in load_levels.traffic_level_shifts(table).collect():
        found.setdefault(r["path"], []).append((r["level_start"] - start) // dt.timedelta(hours=1))
    assert {p: sorted(s) for p, s in found.items()} == {"/same": [0], "/doubled": [0, 400], "/new": [0, 300]}


def test_levels_hold_all_requests(spark, sf001):
    found = Counter()
    for r in gateway.traffic_level_shifts(spark, sf001).collect():
        found[r["path"]] += r["n_requests"]
    assert found == Counter(f["path"] for f in facts(spark, sf001).values())

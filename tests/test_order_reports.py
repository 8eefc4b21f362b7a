"""Order, login and order-log reports against plain-Python aggregates."""

import base64
import json
import re
from collections import Counter, defaultdict

from shopflow.operators import approx as X
from shopflow.operators import auth as A
from shopflow.operators import identity as I
from shopflow.operators import order_log as L
from shopflow.operators import orders as O
from shopflow.sources.tables import read_table

import python_model as R
from shop_key import TEST_KEY


def once(df):
    seen = {}
    for r in df.collect():
        seen.setdefault(r.request_id, r)
    return list(seen.values())


def test_order_request_reports(spark, sf001):
    bulk_df, single_df, products_df, lookups_df = (
        read_table(spark, sf001, n) for n in ("order_requests", "single_order_requests", "products", "lookups"))
    bulk, single, products = once(bulk_df), once(single_df), products_df.collect()

    rejections = Counter()
    for endpoint, rows in (("bulk", bulk), ("single", single)):
        for r in rows:
            rejections[(r.ts.date(), endpoint, R.validate(r.body)[0])] += 1
    got = {(r.day, r.endpoint, r.status): r.n_requests
           for r in O.order_rejections_daily(bulk_df, single_df).collect()}
    assert got == dict(rejections)

    by_name = defaultdict(list)
    for p in products:
        if p.name is not None:
            by_name[p.name].append(p)
    checks = {}
    demand = defaultdict(lambda: [0, 0])
    for r in single:
        status, _, product, price = R.single_order(r.body)
        if status != 200:
            continue
        matches = by_name.get(product, []) if product is not None else []
        for p in matches:
            demand[(p.id, r.ts.date())][1] += 1
        if not matches:
            checks[r.request_id] = (product, price, "unknown_product", 0)
        elif price is None:
            checks[r.request_id] = (product, price, "no_price", len(matches))
        elif price not in {p.price for p in matches if p.price is not None}:
            checks[r.request_id] = (product, price, "price_mismatch", len(matches))
    got = {r.request_id: (r.product, r.price, r.reason, r.n_matches)
           for r in O.single_order_price_check(single_df, products_df).collect()}
    assert got == checks

    ids = {p.id for p in products}
    for r in lookups_df.collect():
        trimmed = re.sub(r"^ +| +\Z", "", r.raw_id)
        if re.fullmatch(r"[+-]?[0-9]+", trimmed) and -(2 ** 63) <= int(trimmed) < 2 ** 63 and int(trimmed) in ids:
            demand[(int(trimmed), r.ts.date())][0] += 1
    got = {(r.product_id, r.day): [r.n_lookups, r.n_orders]
           for r in O.product_demand_daily(lookups_df, single_df, products_df).collect()}
    assert got == dict(demand)

    prices = defaultdict(list)
    for r in single:
        status, _, _, price = R.single_order(r.body)
        if status == 200 and price is not None:
            prices[r.ts.date()].append(price)
    for r in X.order_price_quantiles_approx(single_df).collect():
        values = sorted(prices[r.day])
        n = len(values)
        assert r.n_orders == n
        for q, got_value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n), (r.day, q)


def test_login_and_token_reports(spark, sf001):
    logins_df, requests_df = read_table(spark, sf001, "logins"), read_table(spark, sf001, "requests")
    outcomes = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in once(logins_df):
        status, user, _ = R.claims(r.body, r.ts)
        o = outcomes[r.ts.date()]
        o[0] += 1
        if status == 422:
            o[1] += 1
        elif user == "guest":
            o[2] += 1
        elif user is None:
            o[3] += 1
        else:
            o[4] += 1
    got = {r.day: [r.n_logins, r.n_rejected, r.n_guest, r.n_null_user, r.n_named]
           for r in A.login_outcomes_daily(logins_df).collect()}
    assert got == dict(outcomes)

    usage = defaultdict(list)
    for r in once(requests_df):
        token = R.bearer(r.authorization)
        reason, user = R.token_reason(token, r.ts, TEST_KEY)
        if reason in ("valid", "expired"):
            seg = token.split(".")[1]
            payload = json.loads(base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4)))
            exp = payload.get("exp") if R.is_int(payload.get("exp")) else None
            usage[token].append((r.ts, user, exp))
    got = {r.token: (r.user, r.exp, r.n_requests, r.first_seen, r.last_seen, r.n_after_expiry)
           for r in A.token_usage_summary(requests_df, TEST_KEY).collect()}
    want = {}
    for token, uses in usage.items():
        exp = uses[0][2]
        after = sum(1 for ts, _, _ in uses if exp is not None and R.epoch_seconds(ts) >= exp)
        want[token] = (uses[0][1], exp, len(uses), min(u[0] for u in uses), max(u[0] for u in uses), after)
    assert got == want


def test_mismatch_and_log_reports(spark, sf001):
    requests_df, bulk_df, single_df, files_df = (
        read_table(spark, sf001, n) for n in ("requests", "order_requests", "single_order_requests", "order_log_files"))
    token_users = {}
    for r in once(requests_df):
        reason, user = R.token_reason(R.bearer(r.authorization), r.ts, TEST_KEY)
        if reason == "valid":
            token_users[r.request_id] = user
    want = {}
    for endpoint, df in (("bulk", bulk_df), ("single", single_df)):
        for r in once(df):
            status, user = R.validate(r.body)
            if status == 200 and r.request_id in token_users and user != token_users[r.request_id]:
                want[r.request_id] = (endpoint, user, token_users[r.request_id])
    got = {r.request_id: (r.endpoint, r.body_user, r.token_user)
           for r in I.order_user_token_mismatch(requests_df, bulk_df, single_df, TEST_KEY).collect()}
    assert got == want

    orders = []
    for f in files_df.collect():
        orders.extend(R.stored_orders(f.file_name, f.content))
    per_user = defaultdict(lambda: [0, 0, 0, 0, []])
    revenue = defaultdict(lambda: [0, 0, set()])
    for _, _, o in orders:
        kind, user, _, price, _, total, ts_text = R.order_row(o)
        spend = (price if kind == "single" else total) or 0
        u = per_user[user]
        u[0] += 1
        u[1 if kind == "single" else 2] += 1
        u[3] += spend
        ts = R.parse_timestamp(ts_text)
        if ts is not None:
            u[4].append(ts)
            d = revenue[(ts.date(), kind)]
            d[0] += 1
            d[1] += spend
            if user is not None:
                d[2].add(user)
    got = {r.user: (r.n_orders, r.n_single, r.n_bulk, r.spend, r.first_ts, r.last_ts)
           for r in L.orders_per_user(files_df).collect()}
    assert got == {u: (v[0], v[1], v[2], v[3], min(v[4], default=None), max(v[4], default=None))
                   for u, v in per_user.items()}
    got = {(r.day, r.kind): (r.n_orders, r.revenue, r.n_users) for r in L.daily_order_revenue(files_df).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in revenue.items()}

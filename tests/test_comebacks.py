"""Users by period, retention by week and orders after an expired session, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shopflow.functions import tokens
from shopflow.operators import comebacks
from shopflow.plans import gateway
from shopflow.sources.tables import read_table
from pyspark.sql import functions as F

import python_model as R
from shop_key import TEST_KEY
from test_gateway_reports import facts

FOLDERS = ["sf001", "odd"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_retention_weekly(spark, request, folder):
    folder = request.getfixturevalue(folder)
    weeks = defaultdict(set)
    for f in facts(spark, folder).values():
        if f["reason"] == "valid" and f["user"] is not None:
            weeks[f["user"]].add(f["day"] - dt.timedelta(days=f["day"].weekday()))
    last, want = max(w for own in weeks.values() for w in own), Counter()
    for cohort in {min(own) for own in weeks.values()}:
        users = [own for own in weeks.values() if min(own) == cohort]
        for k in range((last - cohort).days // 7 + 1):
            n = sum(cohort + dt.timedelta(weeks=k) in own for own in users)
            want[cohort, k, len(users), n, n / len(users)] += 1
    assert want and rows(gateway.user_retention_weekly(spark, folder)) == want


def test_distinct_users_rollup_over_two_parts_of_the_log(spark, sf001, tmp_path):
    """The second part repeats some requests of the first and adds to its days."""
    users = defaultdict(set)
    for f in facts(spark, sf001).values():
        if f["reason"] == "valid" and f["user"] is not None:
            monday = f["day"] - dt.timedelta(days=f["day"].weekday())
            for period in (("day", f["day"]), ("week", monday), ("month", f["day"].replace(day=1))):
                users[period].add(f["user"])
    requests = read_table(spark, sf001, "requests")
    for name, part in (("a", "request_id % 3 < 2"), ("b", "request_id % 3 > 0")):
        requests.where(part).write.parquet(f"{tmp_path}/{name}/requests.parquet")
        found = gateway.distinct_users_rollup(spark, f"{tmp_path}/{name}", f"{tmp_path}/sketches").collect()
    assert {(r.period, r.start) for r in found} == set(users)
    assert all(abs(r.est_users - len(users[r.period, r.start])) <= 0.05 * len(users[r.period, r.start]) for r in found)


def paths(refusals, logins, orders, limit=dt.timedelta(hours=1)):
    """Each user's rows searched from the start for every refusal; arguments map users to times."""
    want = Counter()
    for user, refused in refusals.items():
        episodes = defaultdict(list)
        for ts in refused:
            episodes[min((t for t in logins[user] if t > ts), default=None)].append(ts)
        for login, own in episodes.items():
            end = max(own) + limit
            order = min((t for t in orders[user] if login and t > login), default=None)
            login = login if login and login <= end else None
            want[user, min(own), max(own), len(own), login, order if login and order and order <= end else None] += 1
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_then_order_paths(spark, request, folder):
    folder = request.getfixturevalue(folder)
    services = {(r.method, r.path): r.service for r in read_table(spark, folder, "routes").collect()}
    refusals, logins, orders = defaultdict(list), defaultdict(list), defaultdict(list)
    for f in facts(spark, folder).values():
        if f["user"] is not None and f["verdict"] == "invalid" and f["reason"] == "expired":
            refusals[f["user"]].append(f["ts"])
        if f["user"] is not None and f["reason"] == "valid" and f["outcome"] == "routed" and services[f["method"], f["path"]] == "order":
            orders[f["user"]].append(f["ts"])
    for r in {r.request_id: r for r in read_table(spark, folder, "logins").collect()}.values():
        status, user, _ = R.claims(r.body, r.ts)
        if status == 200 and user is not None:
            logins[user].append(r.ts)
    want = paths(refusals, logins, orders)
    assert want and rows(gateway.login_then_order_paths(spark, folder)) == want


@pytest.mark.parametrize("seed", range(3))
def test_paths_across_stretches_and_at_equal_times(spark, seed):
    """Rows made up for the test: few times, so that many coincide, are in time to the second or hours apart."""
    rng = random.Random(seed)
    at = lambda: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=rng.choice([10, 30]) * rng.randrange(150))
    seen = {kind: {user: [at() for _ in range(n)] for user in "ab"} for kind, n in [("refusal", 60), ("login", 12 + 20 * seed), ("order", 25)]}
    sent = [(kind, user, ts) for kind in ("refusal", "order") for user, own in seen[kind].items() for ts in own]
    payload = F.format_string('{"user":"%s","exp":%s}', "user", F.when(F.col("kind") == "refusal", "1").otherwise("9999999999"))
    requests = spark.createDataFrame([(i, *r) for i, r in enumerate(sent)], "request_id long, kind string, user string, ts timestamp_ntz").select(
        "request_id", "ts", F.lit("POST").alias("method"), F.lit("http://shop/api/orders").alias("url"), tokens.sign(payload, TEST_KEY).alias("authorization"))
    logins = spark.createDataFrame([(i, ts, f'{{"username":"{user}"}}') for i, (user, ts) in enumerate((u, t) for u, own in seen["login"].items() for t in own)],
                                   "request_id long, ts timestamp_ntz, body string")
    routes = spark.createDataFrame([("POST", "/api/orders", "order", "/orders")], "method string, path string, service string, upstream_path string")
    found = comebacks.login_then_order_paths(requests.union(requests), routes, logins, TEST_KEY)
    assert rows(found) == paths(seen["refusal"], seen["login"], seen["order"])

"""Gateway reports against per-request facts computed in plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from shopflow.operators import approx as X
from shopflow.operators import auth as A
from shopflow.operators import gateway as G
from shopflow.sources.tables import read_table

import python_model as R
from shop_key import TEST_KEY

ROUTES = {("POST", "/api/auth/login"), ("GET", "/api/products"), ("POST", "/api/orders"),
          ("POST", "/api/orders/bulk-auto")}


def host(url):
    m = re.match(r"[^:/?#]*://([^/?#]*)", url)
    return m.group(1) if m else None


def facts(spark, folder):
    routes = {(r.method, r.path) for r in read_table(spark, folder, "routes").collect()}
    paths = {p for _, p in routes}
    out = {}
    for r in read_table(spark, folder, "requests").collect():
        if r.request_id in out:
            continue
        path, verdict = R.authorize(r.url, r.authorization, r.ts, TEST_KEY)
        token = R.bearer(r.authorization)
        reason, user = R.token_reason(token, r.ts, TEST_KEY)
        if verdict in ("missing", "invalid"):
            outcome = "unauthorized"
        elif (r.method, path) in routes:
            outcome = "routed"
        elif path in paths:
            outcome = "method_not_allowed"
        else:
            outcome = "not_found"
        out[r.request_id] = dict(ts=r.ts, day=r.ts.date(), path=path, verdict=verdict, token=token, reason=reason,
                                 user=user, outcome=outcome, host=host(r.url), method=r.method)
    return out


@pytest.fixture(scope="module")
def gateway_facts(spark, sf001):
    return facts(spark, sf001)


def test_hourly_minutely_and_reasons(spark, sf001, gateway_facts):
    requests = read_table(spark, sf001, "requests")
    hourly = defaultdict(lambda: [0, 0, 0, 0])
    minutely = defaultdict(lambda: [0, 0])
    reasons = Counter()
    for f in gateway_facts.values():
        h = hourly[(f["ts"].replace(minute=0, second=0, microsecond=0), f["path"])]
        h[0] += 1
        if f["verdict"] != "ok":
            h[1 + ["public", "missing", "invalid"].index(f["verdict"])] += 1
        if f["verdict"] in ("missing", "invalid"):
            minutely[f["ts"].replace(second=0, microsecond=0)][f["verdict"] == "invalid"] += 1
        if f["token"] is not None:
            reasons[(f["day"], f["reason"])] += 1
    got = {(r.hour, r.path): [r.n_requests, r.n_public, r.n_missing, r.n_invalid]
           for r in G.traffic_by_path_hourly(requests, TEST_KEY).collect()}
    assert got == dict(hourly)
    got = {r.minute: [r.n_missing, r.n_invalid] for r in G.auth_failures_per_minute(requests, TEST_KEY).collect()}
    assert got == dict(minutely)
    got = {(r.day, r.reason): r.n_requests for r in A.token_failure_reasons(requests, TEST_KEY).collect()}
    assert got == dict(reasons)


def test_user_reports(spark, sf001, gateway_facts):
    requests = read_table(spark, sf001, "requests")
    valid = [f for f in gateway_facts.values() if f["reason"] == "valid"]
    activity = defaultdict(lambda: [0, set()])
    for f in valid:
        a = activity[(f["user"], f["day"])]
        a[0] += 1
        a[1].add(f["path"])
    got = {(r.user, r.day): (r.n_requests, r.n_paths) for r in G.user_activity_daily(requests, TEST_KEY).collect()}
    assert got == {k: (n, len(p)) for k, (n, p) in activity.items()}

    counts = Counter(f["user"] for f in valid if f["user"] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    total = len(gateway_facts)
    got = [(r.rank, r.user, r.n_requests, r.share) for r in
           G.top_users_by_requests(requests, TEST_KEY).orderBy("rank").collect()]
    assert [(g[0], g[1], g[2]) for g in got] == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]
    assert all(abs(g[3] - g[2] / total) < 1e-12 for g in got)

    per_day = defaultdict(set)
    for f in valid:
        if f["user"] is not None:
            per_day[f["day"]].add(f["user"])
    got = {r.day: r.est_users for r in X.distinct_users_daily_approx(requests, TEST_KEY).collect()}
    assert set(got) == set(per_day)
    assert all(abs(got[d] - len(u)) <= 0.05 * len(u) for d, u in per_day.items())

    forged = defaultdict(list)
    for f in gateway_facts.values():
        if f["reason"] in ("bad_signature", "bad_algorithm"):
            forged[f["user"]].append(f)
    got = {r.claimed_user: (r.n_requests, r.n_tokens, r.first_seen, r.last_seen)
           for r in A.forged_token_report(requests, TEST_KEY).collect()}
    assert got == {u: (len(fs), len({f["token"] for f in fs}), min(f["ts"] for f in fs), max(f["ts"] for f in fs))
                   for u, fs in forged.items()}


def test_audit_and_probes(spark, sf001, gateway_facts):
    requests, routes, calls = (read_table(spark, sf001, n) for n in ("requests", "routes", "calls"))
    call_status = {}
    for c in calls.collect():
        if c.path == "/api/orders":
            if c.error_kind == "connect":
                s = 503
            elif c.error_kind is not None:
                s = 500
            elif c.upstream_status is not None and c.upstream_status >= 400:
                s = c.upstream_status
            else:
                s = 200 if c.body_is_json else 500
        else:
            s = 200 if c.error_kind is None and c.body_is_json else 500
        call_status[c.request_id] = s
    want = {}
    for rid, f in gateway_facts.items():
        status = {"unauthorized": 401, "method_not_allowed": 405, "not_found": 404}.get(f["outcome"])
        if f["outcome"] == "routed":
            status = call_status.get(rid)
        want[rid] = (f["day"], f["method"], f["path"], f["verdict"], f["outcome"], status)
    audit = G.gateway_request_audit(requests, routes, calls, TEST_KEY)
    got = {r.request_id: (r.day, r.method, r.path, r.verdict, r.outcome, r.client_status) for r in audit.collect()}
    assert got == want

    by_route = Counter((d, p, s) for d, _, p, _, o, s in want.values() if o == "routed")
    got = {(r.day, r.path, r.client_status): r.n_requests for r in G.client_status_by_route_daily(audit).collect()}
    assert got == dict(by_route)

    probes = defaultdict(list)
    for f in gateway_facts.values():
        if f["outcome"] == "not_found":
            probes[f["path"]].append(f)
    got = {r.path: (r.n_requests, r.n_hosts, r.first_seen, r.last_seen)
           for r in G.unknown_path_probes(requests, routes, TEST_KEY).collect()}
    assert got == {p: (len(fs), len({f["host"] for f in fs if f["host"] is not None}),
                       min(f["ts"] for f in fs), max(f["ts"] for f in fs)) for p, fs in probes.items()}

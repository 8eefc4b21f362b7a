"""The gateway's rules as jobs over the request log.

Access rule, routing and the client-visible outcome are pure per-row
expressions; only the reports group or join. The route table is
configuration (a handful of rows), reduced to one row per path and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import urls
from shopflow.functions.timefmt import epoch_micros, from_epoch_micros, local_day, python_text, truncate
from shopflow.operators.auth import checked_once, with_token_checks
from shopflow.operators.common import once_per_request, top_n

PUBLIC_PATHS = ("/api/auth/login", "/favicon.ico")
ORDER_PATHS = ("/api/orders", "/api/orders/bulk-auto")


def with_verdict(requests: DataFrame, key: str, public_paths=PUBLIC_PATHS) -> DataFrame:
    """Requests with ``path``, ``verdict``, ``status``, ``detail`` and token columns."""
    checked = with_token_checks(requests.withColumn("path", urls.path(F.col("url"))), key)
    public = F.col("path").isin(*public_paths)
    verdict = (F.when(public, "public")
               .when(F.col("token").isNull(), "missing")
               .when(~F.col("tok_valid"), "invalid")
               .otherwise("ok"))
    return (checked.withColumn("verdict", verdict)
            .withColumn("status", F.when(F.col("verdict").isin("missing", "invalid"), F.lit(401)).cast("int"))
            .withColumn("detail", F.when(F.col("verdict") == "missing", "Missing token")
                        .when(F.col("verdict") == "invalid", "Invalid token")))


def verdicts_once(requests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Verdicts per row, narrowed to ``columns``, then one row per request id."""
    return once_per_request(with_verdict(requests, key).select(*columns))


def request_authorize(requests: DataFrame, key: str, public_paths=PUBLIC_PATHS) -> DataFrame:
    """The gateway's access rule for each logged request.

    First rule that applies: a public path; no token (401 Missing token); a
    token that fails verification (401 Invalid token); otherwise ok.
    """
    return with_verdict(requests, key, public_paths).select("request_id", "path", "verdict", "status", "detail")


def access_log_format(requests: DataFrame) -> DataFrame:
    """The access-log line ``[ts] METHOD url`` of every request."""
    return requests.select("request_id", access_line().alias("line"))


def access_line() -> F.Column:
    return F.concat(F.lit("["), python_text(F.col("ts")), F.lit("] "), F.col("method"), F.lit(" "), F.col("url"))


def _routes_by_path(routes: DataFrame) -> DataFrame:
    """One row per route path with its (method, service, upstream_path) list.

    The route table is configuration (a handful of rows), so the result is
    broadcast; requests then need a single hash lookup on their path.
    """
    return F.broadcast(routes.groupBy(F.col("path").alias("_route_path")).agg(
        F.collect_list(F.struct("method", "service", "upstream_path")).alias("_methods")))


def with_route(verdicts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``outcome``, ``route_status``, ``service``, ``upstream_path`` to rows with a verdict.

    A request whose path has a route with exactly its method is routed; a
    known path with another method is 405, an unknown path 404. Rows repeating
    a (method, path) pair are copies, so the first match is the route.
    """
    joined = verdicts.join(_routes_by_path(routes), verdicts["path"] == F.col("_route_path"), "left")
    hit = F.try_element_at(F.filter(F.col("_methods"), lambda r: r["method"] == F.col("method")), F.lit(1))
    unauthorized = F.col("verdict").isin("missing", "invalid")
    outcome = (F.when(unauthorized, "unauthorized")
               .when(hit.isNotNull(), "routed")
               .when(F.col("_route_path").isNotNull(), "method_not_allowed")
               .otherwise("not_found"))
    out = joined.withColumn("outcome", outcome).withColumn("_hit", hit)
    routed = F.col("outcome") == "routed"
    return out.select(
        *verdicts.columns,
        "outcome",
        F.when(F.col("outcome") == "unauthorized", 401).when(F.col("outcome") == "method_not_allowed", 405)
        .when(F.col("outcome") == "not_found", 404).cast("int").alias("route_status"),
        F.when(routed, F.col("_hit.service")).alias("service"),
        F.when(routed, F.col("_hit.upstream_path")).alias("upstream_path"),
    )


def route_resolve(requests: DataFrame, routes: DataFrame, key: str) -> DataFrame:
    """Where the gateway sends each request: a service, or 401, 404 or 405."""
    routed = with_route(with_verdict(requests, key), routes)
    return routed.select("request_id", "verdict", "outcome", F.col("route_status").alias("status"),
                         "service", "upstream_path")


def client_status(path, error_kind, upstream_status, body_is_json) -> F.Column:
    """The status the client saw for one upstream call.

    Only '/api/orders' handles errors; other routes pass any JSON body on as
    200 and fail with 500 otherwise.
    """
    orders = (F.when(error_kind == "connect", 503)
              .when(error_kind == "timeout", 500)
              .when(error_kind.isNotNull(), 500)
              .when(upstream_status >= 400, upstream_status)
              .when(F.coalesce(body_is_json, F.lit(False)), 200)
              .otherwise(500))
    other = F.when(error_kind.isNull() & F.coalesce(body_is_json, F.lit(False)), 200).otherwise(500)
    return F.when(path == "/api/orders", orders).otherwise(other).cast("int")


def upstream_outcome(calls: DataFrame) -> DataFrame:
    return calls.select("request_id", "path", client_status(
        F.col("path"), F.col("error_kind"), F.col("upstream_status"), F.col("body_is_json")).alias("client_status"))


def gateway_request_audit(requests: DataFrame, routes: DataFrame, calls: DataFrame, key: str) -> DataFrame:
    """Per distinct request: day, verdict, route outcome and the client's status.

    Both logs are reduced to one row per request id; the two reductions hash
    by the same key, so the join that follows reuses their partitioning.
    """
    reqs = verdicts_once(requests, key, ["request_id", "ts", "method", "path", "verdict"])
    routed = with_route(reqs, routes)
    outcome = once_per_request(calls.select("request_id", "path", "error_kind", "upstream_status", "body_is_json"))
    outcome = outcome.select("request_id", client_status(
        F.col("path"), F.col("error_kind"), F.col("upstream_status"), F.col("body_is_json")).alias("_call_status"))
    joined = routed.join(outcome, "request_id", "left")
    status = F.when(F.col("outcome") == "routed", F.col("_call_status")).otherwise(F.col("route_status"))
    return joined.select("request_id", local_day(F.col("ts")).alias("day"), "method", "path", "verdict",
                         "outcome", "service", status.cast("int").alias("client_status"))


def request_log_ingest(requests: DataFrame) -> DataFrame:
    """A clean request table: one row per request id, URL split into parts."""
    reqs = once_per_request(requests)
    return reqs.select(
        "request_id", "ts", local_day(F.col("ts")).alias("day"), "method",
        urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"),
        urls.query(F.col("url")).alias("query"), "authorization",
    )


def traffic_by_path_hourly(requests: DataFrame, key: str) -> DataFrame:
    v = verdicts_once(requests, key, ["request_id", "ts", "path", "verdict"])
    return v.groupBy(truncate(F.col("ts"), 3600).alias("hour"), "path").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("verdict") == "public", 1)).alias("n_public"),
        F.count(F.when(F.col("verdict") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("verdict") == "invalid", 1)).alias("n_invalid"),
    )


def auth_failure_counts(verdicts: DataFrame, bucket: F.Column, name: str) -> DataFrame:
    refused = verdicts.where(F.col("verdict").isin("missing", "invalid"))
    return refused.groupBy(bucket.alias(name)).agg(
        F.count(F.when(F.col("verdict") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("verdict") == "invalid", 1)).alias("n_invalid"),
    )


def auth_failures_per_minute(requests: DataFrame, key: str) -> DataFrame:
    v = verdicts_once(requests, key, ["request_id", "ts", "verdict"])
    return auth_failure_counts(v, truncate(F.col("ts"), 60), "minute")


def client_status_by_route_daily(audit: DataFrame) -> DataFrame:
    routed = audit.where(F.col("outcome") == "routed")
    return routed.groupBy("day", "path", "client_status").agg(F.count(F.lit(1)).alias("n_requests"))


def valid_users(requests: DataFrame, key: str) -> DataFrame:
    """Distinct requests with a valid token, with ``user`` and ``path``."""
    checked = once_per_request(with_token_checks(requests, key).select(
        "request_id", "ts", "tok_valid", F.col("tok_user").alias("user"), urls.path(F.col("url")).alias("path")))
    return checked.where(F.col("tok_valid")).drop("tok_valid")


def user_activity_daily(requests: DataFrame, key: str) -> DataFrame:
    v = valid_users(requests, key)
    return v.groupBy("user", local_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("path").alias("n_paths"))


def kiosk_traffic_profile(requests: DataFrame, key: str, user: str = "storefront_kiosk") -> DataFrame:
    """Per hour with authenticated requests: how many there were, and how many came from ``user``."""
    of_user = F.count(F.when(F.col("user") == user, 1))
    return valid_users(requests, key).groupBy(truncate(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_authenticated"), of_user.alias("n_kiosk"),
        (of_user / F.count(F.lit(1))).alias("share"))


def service_load_forecast(requests: DataFrame, routes: DataFrame, key: str, horizon_days: int = 7) -> DataFrame:
    """Hourly requests per service over the last ``horizon_days`` days, next to a forecast.

    The forecast is the service's mean over the same hour of the week before the period,
    or of the day where less than a week came before. Hours without requests count as 0.
    The log is reduced to one row per service and hour before anything else is done.
    """
    hour_us = 3_600_000_000
    hour = F.floor(epoch_micros(F.col("ts")) / hour_us).cast("bigint")
    routed = with_route(verdicts_once(requests, key, ["request_id", "ts", "method", "path", "verdict"]), routes)
    counts = routed.where(F.col("outcome") == "routed").groupBy("service", hour.alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"))
    last_hour = F.unix_date(local_day(F.max("ts"))).cast("bigint") * 24 + 23
    bounds = requests.agg(F.min(hour).alias("_first"), last_hour.alias("_last"))
    bounds = bounds.withColumn("_start", F.col("_last") - (24 * horizon_days - 1)).where("_first < _start")
    hours = bounds.select("_start", F.explode(F.sequence("_first", "_last")).alias("_hour"))
    grid = F.broadcast(routes.select("service").distinct()).crossJoin(hours)
    load = grid.join(counts, ["service", "_hour"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    earlier = F.when(F.col("_hour") < F.col("_start"), F.col("_n"))

    def mean_over(*same: F.Column) -> F.Column:
        return F.avg(earlier).over(Window.partitionBy("service", *same))

    expected = F.coalesce(mean_over(F.pmod("_hour", F.lit(168))), mean_over(F.pmod("_hour", F.lit(24))), mean_over())
    return load.withColumn("forecast", expected).where("_hour >= _start").select(
        "service", from_epoch_micros(F.col("_hour") * hour_us).alias("hour"), F.col("_n").alias("n_requests"), "forecast")


def top_users_by_requests(requests: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` users with most valid-token requests; share of all distinct requests.

    Requests without a user are counted along, as one more group, for the total.
    """
    user = F.when(F.col("tok_valid"), F.col("tok_user"))
    counts = checked_once(requests, key, ["request_id", "tok_valid", "tok_user"]).groupBy(user.alias("user")).agg(
        F.count(F.lit(1)).alias("n_requests"))
    total = counts.agg(F.sum("n_requests").alias("_total"))
    ranked = top_n(counts, [F.col("user").isNull(), F.col("n_requests").desc(), F.col("user").asc()], n)
    return ranked.where(F.col("user").isNotNull()).crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "user", "n_requests", (F.col("n_requests") / F.col("_total")).alias("share"))


def unknown_path_probes(requests: DataFrame, routes: DataFrame, key: str) -> DataFrame:
    hosts = requests.withColumn("host", urls.host(F.col("url")))
    reqs = verdicts_once(hosts, key, ["request_id", "ts", "method", "host", "path", "verdict"])
    routed = with_route(reqs, routes).where(F.col("outcome") == "not_found")
    return routed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("host").alias("n_hosts"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def upstream_error_breakdown(calls: DataFrame) -> DataFrame:
    c = once_per_request(calls)
    return c.groupBy(local_day(F.col("ts")).alias("day"), "path").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("error_kind") == "connect", 1)).alias("n_connect"),
        F.count(F.when(F.col("error_kind") == "timeout", 1)).alias("n_timeout"),
        F.count(F.when(F.col("upstream_status") >= 400, 1)).alias("n_error_status"),
        F.count(F.when(F.col("body_is_json") == F.lit(False), 1)).alias("n_not_json"),
        F.avg("elapsed_ms").alias("avg_ms"),
    )


def user_sessions(requests: DataFrame, key: str, gap_seconds: int = 1800,
                  chunk_seconds: int = 3600) -> DataFrame:
    """Activity sessions per user, split by more than ``gap_seconds`` of silence.

    A plain window per user would send a heavy account (a kiosk sending a
    tenth of all traffic) to one task. Instead each user's requests are cut
    into time chunks and split into sessions within each; these few pieces
    are then joined where no silence lies between them.
    """
    v = valid_users(requests, key).where(F.col("user").isNotNull()).withColumn("_us", epoch_micros(F.col("ts")))
    timed = v.select("user", F.floor(F.col("_us") / (chunk_seconds * 1_000_000)).alias("_chunk"),
                         F.col("_us").alias("_first"), F.col("_us").alias("_last"), F.lit(1).alias("_requests"),
                         F.col("path").isin(*ORDER_PATHS).cast("int").alias("_orders"))
    pieces = _merge_close(timed, ["user", "_chunk"], gap_seconds)
    return _merge_close(pieces, ["user"], gap_seconds).select(
        "user", from_epoch_micros(F.col("_first")).alias("session_start"),
        from_epoch_micros(F.col("_last")).alias("session_end"),
        F.col("_requests").alias("n_requests"), F.col("_orders").alias("n_orders"))


def _merge_close(spans: DataFrame, groups: list[str], gap_seconds: int) -> DataFrame:
    """Join spans of time of each group that follow each other within ``gap_seconds``."""
    order = Window.partitionBy(*groups).orderBy("_first", "_last")
    before = F.lag("_last").over(order)
    opens = before.isNull() | (F.col("_first") - before > gap_seconds * 1_000_000)
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*groups, "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_requests").alias("_requests"), F.sum("_orders").alias("_orders")).drop("_session")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what queries of this module return; the tests compare the jobs with it.

# URL parts, literally: host after '://', path up to '?' or '#', query after '?'.
_URL_PARTS = """
  CASE WHEN regexp_matches(url, '^[^:/?#]*://') THEN regexp_extract(url, '^[^:/?#]*://([^/?#]*)', 1) END AS host,
  CASE WHEN regexp_extract(regexp_replace(url, '^[^:/?#]*://[^/?#]*', ''), '^([^?#]*)', 1) = '' THEN '/'
       ELSE regexp_extract(regexp_replace(url, '^[^:/?#]*://[^/?#]*', ''), '^([^?#]*)', 1) END AS path,
  CASE WHEN strpos(regexp_replace(url, '^[^:/?#]*://[^/?#]*', ''), '?') > 0
       THEN regexp_extract(regexp_replace(url, '^[^:/?#]*://[^/?#]*', ''), '\\?([^#]*)', 1) END AS query
"""

_LOG_LINE = """'[' || CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
                   ELSE strftime(ts, '%Y-%m-%d %H:%M:%S.%f') END || '] ' || method || ' ' || url"""

UPSTREAM_OUTCOME_SQL = """
SELECT request_id, path, CAST(CASE
  WHEN path = '/api/orders' THEN CASE
    WHEN error_kind = 'connect' THEN 503
    WHEN error_kind IS NOT NULL THEN 500
    WHEN upstream_status >= 400 THEN upstream_status
    WHEN body_is_json THEN 200 ELSE 500 END
  ELSE CASE WHEN error_kind IS NULL AND body_is_json THEN 200 ELSE 500 END END AS INTEGER) AS client_status
FROM calls
"""

UPSTREAM_ERROR_BREAKDOWN_SQL = """
WITH c AS (SELECT DISTINCT ON (request_id) * FROM calls)
SELECT CAST(ts AS DATE) AS day, path, COUNT(*) AS n_calls,
       COUNT(*) FILTER (WHERE error_kind = 'connect') AS n_connect,
       COUNT(*) FILTER (WHERE error_kind = 'timeout') AS n_timeout,
       COUNT(*) FILTER (WHERE upstream_status >= 400) AS n_error_status,
       COUNT(*) FILTER (WHERE body_is_json = false) AS n_not_json,
       AVG(elapsed_ms) AS avg_ms
FROM c GROUP BY 1, 2
"""

ACCESS_LOG_FORMAT_SQL = """
SELECT request_id,
       '[' || CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
                   ELSE strftime(ts, '%Y-%m-%d %H:%M:%S.%f') END || '] ' || method || ' ' || url AS line
FROM requests
"""

ACCESS_LOG_EXPORT_SQL = f"SELECT CAST(ts AS DATE) AS day, {_LOG_LINE} AS line FROM requests"

REQUEST_LOG_INGEST_SQL = f"""
SELECT request_id, ts, CAST(ts AS DATE) AS day, method, {_URL_PARTS}, "authorization"
FROM (SELECT DISTINCT ON (request_id) * FROM requests)
"""

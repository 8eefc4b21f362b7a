"""Gateway jobs over the request and call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import approx as X
from shopflow.operators import comebacks, conflicts, in_flight, load_levels
from shopflow.operators import gateway as G
from shopflow.operators import identity as I
from shopflow.plans._io import Tables


def request_authorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.request_authorize(t.requests, t.key)


def access_log_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.access_log_format(Tables(spark, tables_dir).requests)


def write_access_log(requests: DataFrame, out_dir: str) -> None:
    """Write access-log lines as text, one folder per day, lines in (ts, request_id) order.

    Rows are range-partitioned on (ts, request_id), so a busy day is spread
    over several tasks (several files in its folder), each file in order.
    """
    lines = requests.select(F.to_date("ts").alias("day"), "ts", "request_id", G.access_line().alias("line"))
    ordered = lines.repartitionByRange("ts", "request_id").sortWithinPartitions("day", "ts", "request_id")
    ordered.select("day", "line").write.mode("errorifexists").partitionBy("day").text(out_dir)


def write_by_day(df: DataFrame, out_dir: str) -> None:
    """Write a table partitioned by ``day`` without a file per task and day.

    The rows come hash-partitioned by request id, so every task holds every
    day. The rebalance hint regroups them by day, and adaptive execution
    splits a day too large for one task, so each folder gets a few large files.
    """
    df.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(out_dir)


def access_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the access log by day; return its lines, one per request row, with their day."""
    t = Tables(spark, tables_dir)
    out = t.out("access_log") + "/lines"
    write_access_log(t.requests, out)
    return t.requests.select(F.to_date("ts").alias("day"), G.access_line().alias("line"))


def route_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.route_resolve(t.requests, t.routes, t.key)


def upstream_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.upstream_outcome(Tables(spark, tables_dir).calls)


def gateway_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every distinct request and store the table partitioned by day; return it."""
    t = Tables(spark, tables_dir)
    out = t.out("gateway_audit") + "/audit"
    audit = G.gateway_request_audit(t.requests, t.routes, t.calls, t.key)
    write_by_day(audit, out)
    back = spark.read.schema(audit.schema).parquet(out)
    return back.select("request_id", F.col("day").cast("date"), "method", "path", "verdict", "outcome",
                       "service", "client_status")


def request_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the clean request table, stored partitioned by day; return it."""
    t = Tables(spark, tables_dir)
    out = t.out("requests_clean") + "/requests"
    clean = G.request_log_ingest(t.requests)
    write_by_day(clean, out)
    back = spark.read.schema(clean.schema).parquet(out)
    return back.select("request_id", "ts", F.col("day").cast("date"), "method", "host", "path", "query",
                       "authorization")


def traffic_by_path_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.traffic_by_path_hourly(t.requests, t.key)


def auth_failures_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.auth_failures_per_minute(t.requests, t.key)


def client_status_by_route_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.client_status_by_route_daily(G.gateway_request_audit(t.requests, t.routes, t.calls, t.key))


def user_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.user_activity_daily(t.requests, t.key)


def top_users_by_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.top_users_by_requests(t.requests, t.key)


def kiosk_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.kiosk_traffic_profile(t.requests, t.key)


def service_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.service_load_forecast(t.requests, t.routes, t.key)


def order_outcome_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return conflicts.order_outcome_conflicts(t.requests, t.routes, t.calls, t.order_requests,
                                             t.single_order_requests, t.key)


def unknown_path_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.unknown_path_probes(t.requests, t.routes, t.key)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.user_sessions(t.requests, t.key)


def upstream_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.upstream_error_breakdown(Tables(spark, tables_dir).calls)


def distinct_users_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return X.distinct_users_daily_approx(t.requests, t.key)


def distinct_users_rollup(spark: SparkSession, tables_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Add sketches of the users in ``tables_dir`` to ``sketch_dir``; count users by day, week and month over all stored ones.

    Called with each new part of the request log and the same ``sketch_dir``, it never reads older requests again.
    """
    t = Tables(spark, tables_dir)
    sketch_dir = sketch_dir or t.out("user_sketches")
    X.daily_user_sketches(t.requests, t.key).coalesce(1).write.mode("append").parquet(sketch_dir)
    return X.distinct_users_rollup(spark.read.parquet(sketch_dir))


def order_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.order_price_quantiles_approx(Tables(spark, tables_dir).single_order_requests)


def upstream_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.upstream_latency_quantiles_approx(Tables(spark, tables_dir).calls)


def heavy_hitter_paths_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.heavy_hitter_paths_approx(Tables(spark, tables_dir).requests)


def order_user_token_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.order_user_token_mismatch(t.requests, t.order_requests, t.single_order_requests, t.key)


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.identity_clusters(t.requests, t.order_requests, t.single_order_requests, t.key)


def calls_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_flight.calls_in_flight(Tables(spark, tables_dir).calls)


def traffic_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_levels.traffic_level_shifts(Tables(spark, tables_dir).requests)


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comebacks.user_retention_weekly(t.requests, t.key)


def login_then_order_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comebacks.login_then_order_paths(t.requests, t.routes, t.logins, t.key)

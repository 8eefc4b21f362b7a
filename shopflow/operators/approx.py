"""Approximate reports over the request and call logs.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so a day or route with a third of all rows
costs no more shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import urls
from shopflow.functions.timefmt import local_day, monday
from shopflow.operators.auth import with_token_checks
from shopflow.operators.common import once_per_request
from shopflow.operators.gateway import _URL_PARTS
from shopflow.operators.orders import single_order_intake

# Relative standard deviation of the distinct-count sketch; 5 sigma is still
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most count / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Stored sketches have 2 ** 14 registers, for a standard error of 0.8 %.
SKETCH_BITS = 14


def distinct_users_daily_approx(requests: DataFrame, key: str) -> DataFrame:
    """Distinct users with a valid token per day. Repeated rows can't change a distinct count,
    so the log is aggregated as it is, without a shuffle of its requests."""
    user = F.when(F.col("tok_valid"), F.col("tok_user"))
    return with_token_checks(requests, key).groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(user, DISTINCT_RSD).cast("double").alias("est_users")).where("est_users > 0")


def daily_user_sketches(requests: DataFrame, key: str) -> DataFrame:
    """A mergeable sketch of each day's users with a valid token: day and ``sketch``."""
    # Sketches ignore empty text, which is a user name like any other, so names get a prefix.
    user = F.when(F.col("tok_valid"), F.concat(F.lit("="), F.col("tok_user")))
    return with_token_checks(requests, key).groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg(user, SKETCH_BITS).alias("sketch"))


def distinct_users_rollup(sketches: DataFrame) -> DataFrame:
    """Approximate distinct users per day, week and month, from daily sketches alone.

    ``start`` is the period's first day, weeks beginning on Monday. A day may have several
    sketches, also of the same requests: merging one again changes nothing.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("day", F.col("day")), ("week", monday(F.col("day"))), ("month", F.trunc("day", "month")))])
    merged = sketches.select("sketch", F.inline(periods)).groupBy("period", "start").agg(F.hll_union_agg("sketch").alias("_merged"))
    return merged.select("period", "start", F.hll_sketch_estimate("_merged").cast("double").alias("est_users")).where("est_users > 0")


def order_price_quantiles_approx(single_requests: DataFrame) -> DataFrame:
    orders = single_order_intake(once_per_request(single_requests)).where(
        (F.col("status") == 200) & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = orders.groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return agg.select("day", "n_orders", *[F.col("_q")[i].cast("bigint").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def upstream_latency_quantiles_approx(calls: DataFrame) -> DataFrame:
    c = once_per_request(calls.select("request_id", "path", "elapsed_ms"))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = c.groupBy("path").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q"))
    return agg.select("path", "n_calls", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def heavy_hitter_paths_approx(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Paths holding at least ``min_share`` of all distinct requests, with counts.

    Counting per path with a map-side combine already has the cost of a
    sketch: the shuffle carries one partial count per path per task. The
    counts are exact, so every path at or above the threshold is reported and
    none far below it.
    """
    reqs = once_per_request(requests.select("request_id", urls.path(F.col("url")).alias("path")))
    per_path = reqs.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    total = per_path.agg(F.sum("_n").alias("_total"))
    return (per_path.crossJoin(F.broadcast(total))
            .where(F.col("_n") >= F.col("_total") * F.lit(min_share))
            .select("path", F.col("_n").cast("double").alias("est_requests")))


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what queries of this module return; the tests compare the jobs with it.

HEAVY_HITTER_PATHS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
p AS (SELECT path, COUNT(*) AS n FROM (SELECT {_URL_PARTS} FROM r) GROUP BY path)
SELECT path, CAST(n AS DOUBLE) AS est_requests FROM p WHERE n >= (SELECT COUNT(*) FROM r) * 0.01
"""

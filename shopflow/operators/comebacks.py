"""Customers who come back: week by week, and after an expired session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefmt import epoch_micros, from_epoch_micros, monday
from shopflow.operators.auth import sessions_issued, with_token_checks
from shopflow.operators.gateway import verdicts_once, with_route


def user_retention_weekly(requests: DataFrame, key: str) -> DataFrame:
    """How many users of each week's cohort were active in every week since.

    Requests are first reduced to a row per user and week, so that repeated rows change nothing
    and a busy user costs no more than another. What follows has one row per cohort and week.
    """
    named = F.col("tok_valid") & F.col("tok_user").isNotNull()
    seen = with_token_checks(requests, key).groupBy("tok_user", monday(F.col("ts")).alias("_week")).agg(F.max(named).alias("_named"))
    weeks = seen.groupBy("tok_user").agg(F.collect_set(F.when(F.col("_named"), F.col("_week"))).alias("_weeks"))
    active = weeks.where(F.size("_weeks") > 0).select(F.array_min("_weeks").alias("cohort"), F.explode("_weeks").alias("_week"))
    per_week = active.groupBy("cohort", "_week").agg(F.count(F.lit(1)).alias("_n"))
    cohorts = per_week.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("_week", "_n"))).alias("_active"), F.max("_week").alias("_last"))
    latest = F.datediff(F.max("_last").over(Window.partitionBy()), "cohort") / 7
    later = cohorts.withColumn("n_users", F.col("_active")[F.col("cohort")]).withColumn("_latest", latest.cast("int"))
    later = later.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), "_latest")))
    n_active = F.coalesce(F.try_element_at("_active", F.date_add("cohort", F.col("weeks_later") * 7)), F.lit(0))
    return later.select("cohort", "weeks_later", "n_users", n_active.cast("bigint").alias("n_active"), (n_active / F.col("n_users")).alias("share"))


def login_then_order_paths(requests: DataFrame, routes: DataFrame, logins: DataFrame, key: str, limit_seconds: int = 3600) -> DataFrame:
    """Refusals for an expired token, the user's next login and their first order after it.

    Refusals before the same login form one episode. Login and order are null where they came
    more than ``limit_seconds`` after the last refusal, or never.

    A user's rows are followed in stretches of that length, so that a busy account is spread over
    many tasks. Orders also join the stretch before their own, where the login may be. Only a
    stretch's first login and the refusals after its last one are then followed across stretches.
    """
    checked = with_route(verdicts_once(requests, key, ["request_id", "ts", "method", "path", "verdict", "tok_reason", "tok_valid", "tok_user"]), routes)
    refused = (F.col("verdict") == "invalid") & (F.col("tok_reason") == "expired")
    ordered = F.col("tok_valid") & (F.col("service") == "order")
    seen = checked.select(F.col("tok_user").alias("user"), "ts", F.when(refused, "refusal").when(ordered, "order").alias("_kind"))
    events = seen.unionByName(sessions_issued(logins).select("user", "ts", F.lit("login").alias("_kind")))
    events = events.where(F.col("user").isNotNull() & F.col("_kind").isNotNull()).withColumn("_us", epoch_micros(F.col("ts")))

    limit = limit_seconds * 1_000_000
    own = F.floor(F.col("_us") / max(limit, 1))
    is_order, is_login, is_refusal = (F.col("_kind") == kind for kind in ("order", "login", "refusal"))
    placed = events.withColumn("_stretch", F.explode(F.when(is_order, F.array(own, own - 1)).otherwise(F.array(own))))
    # Times are negated, so that all later rows stand before a row and are summed up as they are read.
    later = Window.partitionBy("user", "_stretch").orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_order", F.min(F.when(is_order, F.col("_us"))).over(later))
    login = F.when(is_login, F.struct(F.col("_us").alias("at"), F.col("_order").alias("order")))
    placed = placed.withColumn("_own", login).withColumn("_login", F.coalesce("_own", F.min("_own").over(later))).where(~is_order)
    groups = placed.groupBy("user", "_stretch", "_login").agg(
        F.min(F.when(is_refusal, F.col("_us"))).alias("_first"), F.max(F.when(is_refusal, F.col("_us"))).alias("_last"),
        F.count(F.when(is_refusal, 1)).alias("_n"))

    first_login = F.min("_login").over(Window.partitionBy("user", "_stretch"))
    inside = F.coalesce(F.col("_login") != F.col("_first_login"), F.lit(False))
    groups = groups.withColumn("_first_login", first_login).withColumn("_inside", F.when(inside, F.col("_stretch")))
    across = Window.partitionBy("user", "_inside").orderBy(F.col("_stretch").desc(), F.col("_login").desc_nulls_first())
    next_login = F.last("_login", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0))
    episodes = groups.withColumn("_next", next_login).where(F.col("_n") > 0).groupBy("user", "_next").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("n_refused"))

    in_time = lambda us: F.when(us <= F.col("_last") + limit, us)
    return episodes.select(
        "user", from_epoch_micros(F.col("_first")).alias("first_refused"), from_epoch_micros(F.col("_last")).alias("last_refused"), "n_refused",
        from_epoch_micros(in_time(F.col("_next.at"))).alias("login_ts"), from_epoch_micros(in_time(F.col("_next.order"))).alias("order_ts"))

"""Sessions and tokens: login claims, HS256 signing and verification.

The auth service reads the clock; these jobs read each row's ``ts`` instead,
treated as UTC, so a rerun gives the same tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions import tokens
from shopflow.functions.timefmt import epoch_seconds, local_day
from shopflow.operators.common import once_per_request

GUEST = "guest"


def _claims(logins: DataFrame, ttl_seconds: int) -> DataFrame:
    """Claims with ``user_json``, the claim's value as compact JSON text."""
    v = J.with_parsed(logins, F.col("body"), "_body")
    v = J.with_members(v, "_body", {"_username": "username"})
    v = v.withColumn("_ok", J.is_object(F.col("_body")))
    ok = F.col("_ok")
    value = F.col("_username")
    present = value.isNotNull()
    user = F.when(ok, F.when(present, J.as_text(value, J.member_text(F.col("body"), "username")))
                  .otherwise(F.lit(GUEST)))
    user_json = F.when(ok, F.when(present, J.as_json(value)).otherwise(F.lit(f'"{GUEST}"')))
    exp = F.when(ok, epoch_seconds(F.col("ts")) + F.lit(ttl_seconds))
    return v.select(
        "request_id", "ts",
        F.when(ok, F.lit(200)).otherwise(F.lit(422)).cast("int").alias("status"),
        user.alias("user"), exp.cast("bigint").alias("exp"), user_json.alias("user_json"),
    )


def session_claims(logins: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Each login's claims, as the auth service builds them, with no password check.

    ``user`` is 'guest' only when the body has no ``username`` key; an explicit
    null stays null. ``exp`` is the login time in whole UTC seconds plus the
    TTL. Bodies that are not one JSON object get status 422.
    """
    return _claims(logins, ttl_seconds).select("request_id", "status", "user", "exp")


def sessions_issued(logins: DataFrame) -> DataFrame:
    """Each accepted login once: request_id, ts and the session's user."""
    return _claims(once_per_request(logins), 0).where(F.col("status") == 200).select("request_id", "ts", "user")


def _payload(claims: DataFrame) -> F.Column:
    return F.concat(F.lit('{"user":'), F.col("user_json"), F.lit(',"exp":'),
                    F.col("exp").cast("string"), F.lit("}"))


def token_sign(logins: DataFrame, key: str, ttl_seconds: int = 3600) -> DataFrame:
    """An HS256 access token for every accepted login's claims."""
    claims = _claims(logins, ttl_seconds).where(F.col("status") == 200)
    return claims.select("request_id", "user", "exp",
                         tokens.sign(_payload(claims), key).alias("access_token"))


def login_token_issue(logins: DataFrame, key: str, ttl_seconds: int = 3600) -> DataFrame:
    """The login job: every login with status, claims and token (null for 422).

    Only the claims leave the job; the password and other body fields do not.
    """
    claims = _claims(logins, ttl_seconds)
    token = F.when(F.col("status") == 200, tokens.sign(_payload(claims), key))
    return claims.select("request_id", "status", "user", "exp", token.alias("access_token"))


def bearer_token(header: F.Column) -> F.Column:
    """The token a raw Authorization header presents.

    Null or empty: no token. An exact 'Bearer ' prefix is removed; any other
    header is the token as it is.
    """
    return (F.when(header.isNull() | (header == ""), F.lit(None).cast("string"))
            .when(header.startswith("Bearer "), F.substring(header, 8, 1 << 30))
            .otherwise(header))


def bearer_extract(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", bearer_token(F.col("authorization")).alias("token"))


def with_token_checks(requests: DataFrame, key: str) -> DataFrame:
    """Requests with ``token`` and the verification columns ``tok_*``."""
    with_token = requests.withColumn("token", bearer_token(F.col("authorization")))
    return tokens.add_checks(with_token, "token", "ts", key, prefix="tok_")


def token_verify(requests: DataFrame, key: str) -> DataFrame:
    """Whether each request's token is a genuine, unexpired HS256 token."""
    checked = with_token_checks(requests, key)
    return checked.select(
        "request_id",
        F.col("tok_valid").alias("token_valid"),
        F.when(F.col("tok_valid"), F.col("tok_user")).alias("token_user"),
    )


def checked_once(requests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Token checks per row, narrowed to ``columns``, then one row per request id.

    Checking before de-duplicating lets the de-dup aggregate carry only the
    narrow result, and keeps later filters on check results above it.
    """
    return once_per_request(with_token_checks(requests, key).select(*columns))


def token_failure_reasons(requests: DataFrame, key: str) -> DataFrame:
    """Per day, how many presented tokens fail at each check (or pass)."""
    checked = checked_once(requests, key, ["request_id", "ts", "token", "tok_reason"]).where(
        F.col("token").isNotNull())
    return checked.groupBy(local_day(F.col("ts")).alias("day"), F.col("tok_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_requests"))


def token_usage_summary(requests: DataFrame, key: str) -> DataFrame:
    """Per genuine token (expiry aside): user, exp, uses, first/last use, uses after expiry."""
    checked = checked_once(requests, key, ["request_id", "ts", "token", "tok_well_formed", "tok_alg_ok",
                                           "tok_signature_ok", "tok_user", "tok_exp"])
    genuine = checked.where(F.col("tok_well_formed") & F.col("tok_alg_ok") & F.col("tok_signature_ok"))
    after = F.col("tok_exp").isNotNull() & (epoch_seconds(F.col("ts")) >= F.col("tok_exp"))
    return genuine.groupBy("token").agg(
        F.first("tok_user").alias("user"),
        F.first("tok_exp").alias("exp"),
        F.count(F.lit(1)).alias("n_requests"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.when(after, F.lit(1))).alias("n_after_expiry"),
    )


def token_reuse_across_users(requests: DataFrame, hosts: DataFrame, key: str) -> DataFrame:
    """Genuine tokens, expired or not, that at least two client hosts presented, and since when.

    Requests are first counted per token and host; only the few tokens with several
    hosts are then verified.
    """
    presented = once_per_request(requests.select("request_id", "ts", "authorization")).select(
        "request_id", "ts", bearer_token(F.col("authorization")).alias("token")).where(F.col("token").isNotNull())
    known = once_per_request(hosts.where(F.col("client_host").isNotNull()))
    per_host = presented.join(known, "request_id").groupBy("token", "client_host").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    arrival = F.row_number().over(Window.partitionBy("token").orderBy("_first", "client_host"))
    shared = per_host.withColumn("_arrival", arrival).groupBy("token").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.sum("_n").alias("n_requests"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.min(F.when(F.col("_arrival") == 2, F.col("_first"))).alias("shared_since")).where(F.col("n_hosts") >= 2)
    checked = tokens.add_checks(shared, "token", "first_seen", key, prefix="tok_").select(
        *shared.columns, "tok_user", "tok_well_formed", "tok_alg_ok", "tok_signature_ok")
    # Tokens are unique already; the de-dup keeps the filter from copying the checks.
    return once_per_request(checked, "token").where(F.col("tok_well_formed") & F.col("tok_alg_ok") & F.col("tok_signature_ok")).select(
        "token", F.col("tok_user").alias("user"), "n_hosts", "n_requests", "first_seen", "last_seen", "shared_since")


def forged_token_report(requests: DataFrame, key: str) -> DataFrame:
    """Users named in tokens with a bad signature or algorithm."""
    checked = checked_once(requests, key, ["request_id", "ts", "token", "tok_reason", "tok_user"])
    forged = checked.where(F.col("tok_reason").isin("bad_signature", "bad_algorithm"))
    return forged.groupBy(F.col("tok_user").alias("claimed_user")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("token").alias("n_tokens"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def login_outcomes_daily(logins: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Logins per day split into rejected, guest, null-user and named sessions."""
    claims = _claims(once_per_request(logins), ttl_seconds)
    rejected = F.col("status") == 422
    guest = F.coalesce(F.col("user") == GUEST, F.lit(False))
    null_user = (F.col("status") == 200) & F.col("user").isNull()
    return claims.groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_logins"),
        F.count(F.when(rejected, 1)).alias("n_rejected"),
        F.count(F.when(guest, 1)).alias("n_guest"),
        F.count(F.when(null_user, 1)).alias("n_null_user"),
        F.count(F.when(~rejected & ~guest & ~null_user, 1)).alias("n_named"),
    )


def token_adoption_daily(logins: DataFrame, requests: DataFrame, key: str, ttl_seconds: int = 3600) -> DataFrame:
    """Per login day: sessions issued, and how many of their tokens the gateway
    later saw (at all, and at or after expiry).

    Logins are taken once per request id. The request log is first reduced to the latest
    use of each token, which repeated rows can't change, and only those rows meet the
    issued sessions.
    """
    claims = _claims(once_per_request(logins), ttl_seconds).where(F.col("status") == 200)
    issued = claims.select("ts", "exp", tokens.sign(_payload(claims), key).alias("access_token"))
    presented = requests.select(
        bearer_token(F.col("authorization")).alias("access_token"), epoch_seconds(F.col("ts")).alias("_sec"))
    per_token = presented.where(F.col("access_token").isNotNull()).groupBy("access_token").agg(
        F.max("_sec").alias("_last_sec"))
    joined = issued.join(per_token, "access_token", "left")
    seen = F.col("_last_sec").isNotNull()
    late = seen & (F.col("_last_sec") >= F.col("exp"))
    return joined.groupBy(local_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_issued"),
        F.count(F.when(seen, 1)).alias("n_presented"),
        F.count(F.when(late, 1)).alias("n_used_after_expiry"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what queries of this module return; the tests compare the jobs with it.

BEARER_EXTRACT_SQL = """
SELECT request_id, CASE WHEN "authorization" IS NULL OR "authorization" = '' THEN NULL
                        WHEN starts_with("authorization", 'Bearer ') THEN substr("authorization", 8)
                        ELSE "authorization" END AS token
FROM requests
"""

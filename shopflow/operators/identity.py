"""Who orders for whom: token users against the users named in order bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.auth import with_token_checks
from shopflow.operators.common import once_per_request
from shopflow.operators.graph import connected_components
from shopflow.operators.orders import accepted_orders_with_users
from shopflow.session import shared_dir


def _orders_with_token_users(requests: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame,
                             key: str) -> DataFrame:
    orders = accepted_orders_with_users(bulk_requests, single_requests)
    tokens = once_per_request(with_token_checks(requests, key).select(
        "request_id", "tok_valid", F.col("tok_user").alias("token_user")))
    joined = orders.join(tokens, "request_id")
    return joined.where(F.col("tok_valid")).select("request_id", "endpoint", "body_user", "token_user")


def order_user_token_mismatch(requests: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame,
                              key: str) -> DataFrame:
    """Accepted orders whose body user differs from their valid token's user."""
    pairs = _orders_with_token_users(requests, bulk_requests, single_requests, key)
    return pairs.where(~F.col("body_user").eqNullSafe(F.col("token_user")))


def identity_edges(requests: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame,
                   key: str) -> DataFrame:
    """Distinct undirected name pairs (a < b) of body user and token user."""
    pairs = _orders_with_token_users(requests, bulk_requests, single_requests, key).where(
        F.col("body_user").isNotNull() & F.col("token_user").isNotNull()
        & (F.col("body_user") != F.col("token_user")))
    return pairs.select(F.least("body_user", "token_user").alias("a"),
                        F.greatest("body_user", "token_user").alias("b")).distinct()


def identity_clusters(requests: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame,
                      key: str) -> DataFrame:
    """Connected clusters of names that place orders for each other."""
    edges = identity_edges(requests, bulk_requests, single_requests, key)
    shared_dir(edges.sparkSession)  # reliable checkpoints need the shared folder
    members = connected_components(edges, "a", "b")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "component").select(F.col("node").alias("user"), F.col("component").alias("cluster"),
                                                   "cluster_size")

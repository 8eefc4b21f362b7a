"""Products that the same users order: a top-k similarity join of buyer sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.common import top_n_per_group
from shopflow.operators.orders import single_order_intake
from shopflow.session import shared_dir
from shopflow.sources.order_log import order_log_read

# Users with more products than this are heavy: the pairs of their products are never formed.
HEAVY_PRODUCTS = 100
# Products with more heavy users than this are wide: the sets of their heavy users are never listed.
WIDE_USERS = 8


def product_buyers(files: DataFrame, single_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (user, product) of all stored and newly accepted single orders of catalog products."""
    stored = order_log_read(files).where(F.col("kind") == "single").select("user", "product")
    new = single_order_intake(single_requests).where(F.col("status") == 200).select("user", "product")
    orders = stored.unionByName(new).where(F.col("user").isNotNull() & F.col("product").isNotNull()).distinct()
    return orders.join(products.select(F.col("name").alias("product")).distinct(), "product", "left_semi")


def _score(common: Column, buyers: Column, other_buyers: Column) -> Column:
    return common / (buyers + other_buyers - common)


def _by_heavy_sets(sets: DataFrame, k: int, least_common: int) -> DataFrame:
    """Candidates among products that aren't wide, by each set of heavy users that two of them share.

    Of all products that such a set bought, those with the fewest buyers score best, so the first k + 1 are enough.
    """
    chosen = F.filter("heavy", lambda _, at: F.getbit(F.col("mask"), at) == 1)
    listed = sets.where(~F.col("is_wide") & (F.size("heavy") >= least_common)).withColumn(
        "mask", F.explode(F.sequence(F.lit(1), (F.pow(F.lit(2), F.size("heavy")) - 1).cast("int")))).where(F.bit_count("mask") >= least_common).select(
        "product", "buyers", chosen.alias("users"))
    best = top_n_per_group(listed, ["users"], [F.asc("buyers"), F.asc("product")], k + 1, "product").select(
        "users", F.col("product").alias("other"), F.col("buyers").alias("other_buyers"))
    return listed.join(best, "users").where("product <> other").select(
        "product", "other", F.size("users").cast("long").alias("common"), "buyers", "other_buyers")


def _by_classes(sets: DataFrame, met: DataFrame, k: int, least_common: int) -> DataFrame:
    """Candidates where one product or both are wide: the first k + 1 names of each class stand for all of it."""
    names = top_n_per_group(sets.where("class >= 0").select("class", "product", "buyers"), ["class"], [F.asc("product")], k + 1, "product").select(
        F.col("class").alias("other_class"), F.col("product").alias("other"), F.col("buyers").alias("other_buyers"))
    ranked = top_n_per_group(met.where(F.col("common") >= least_common).join(names, "other_class"), ["class"],
                             [_score(F.col("common"), F.col("buyers"), F.col("other_buyers")).desc(), F.asc("other")], k + 1, "other")
    return sets.select("class", "product").join(ranked, "class").where("product <> other").select("product", "other", "common", "buyers", "other_buyers")


def bought_together(buyers: DataFrame, k: int = 10, least_common: int = 2, heavy_products: int = HEAVY_PRODUCTS,
                    wide_users: int = WIDE_USERS) -> DataFrame:
    """For each product the ``k`` others whose buyers overlap most (shared buyers over all buyers).

    ``buyers`` has distinct (user, product) rows. Pairs of products are formed only for light users,
    which keeps their number below ``heavy_products`` times the rows. Heavy users (a kiosk, a
    tester who bought everything) are kept as one list per product. Where two products share heavy users only,
    the best others are looked up by the set of users they share. The few products with more than ``wide_users``
    heavy users have too many such sets. They are compared by classes, products with the same heavy users and the
    same number of buyers, whose scores are equal. Every product left out has k better ones before it, so the result is exact.
    """
    shared_dir(buyers.sparkSession)  # reliable checkpoints need the shared folder
    n_products = buyers.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    heavy = n_products.where(F.col("n") > heavy_products).select("user", F.lit(True).alias("is_heavy"))
    marked = buyers.join(heavy, "user", "left").select("user", "product", F.coalesce("is_heavy", F.lit(False)).alias("is_heavy"))
    sets = marked.groupBy("product").agg(
        F.count(F.lit(1)).alias("buyers"), F.array_sort(F.collect_list(F.when(F.col("is_heavy"), F.col("user")))).alias("heavy"))
    sets = sets.withColumn("is_wide", F.size("heavy") > wide_users).checkpoint()

    classes = sets.where(F.size("heavy") > 0).select("heavy", "buyers", "is_wide").distinct().withColumn("class", F.monotonically_increasing_id()).checkpoint()
    # From here on a class number stands for the long lists of wide products. Products without heavy users have numbers
    # of their own, below 0, so that joins by class deal them evenly.
    sets = sets.join(classes.drop("is_wide"), ["heavy", "buyers"], "left").withColumn(
        "class", F.coalesce("class", -1 - F.monotonically_increasing_id())).withColumn(
        "heavy", F.when(F.col("is_wide"), F.array().cast("array<string>")).otherwise(F.col("heavy"))).checkpoint()
    members = classes.select("class", "buyers", "is_wide", F.explode("heavy").alias("user"))
    others = members.select("user", F.col("class").alias("other_class"), F.col("buyers").alias("other_buyers"), F.col("is_wide").alias("other_wide"))
    wide = members.where("is_wide").join(others, "user").groupBy("class", "other_class", "buyers", "other_buyers", "other_wide").agg(
        F.count(F.lit(1)).alias("common")).checkpoint()
    met = wide.select("class", "other_class", "buyers", "common").unionByName(wide.where("not other_wide").select(
        F.col("other_class").alias("class"), F.col("class").alias("other_class"), F.col("other_buyers").alias("buyers"), "common"))

    light = marked.where(~F.col("is_heavy")).select("user", "product")
    shared = light.join(light.withColumnRenamed("product", "other"), "user").where("product <> other").groupBy("product", "other").agg(
        F.count(F.lit(1)).alias("common"))
    own = sets.select("product", "buyers", "heavy", "class")
    near = shared.join(own, "product").join(own.select(*(F.col(c).alias(n) for c, n in zip(own.columns, (
        "other", "other_buyers", "other_heavy", "other_class")))), "other")
    near = near.join(met.select("class", "other_class", F.col("common").alias("wide_common")), ["class", "other_class"], "left").select(
        "product", "other", (F.col("common") + F.size(F.array_intersect("heavy", "other_heavy")) + F.coalesce("wide_common", F.lit(0))).alias("common"),
        "buyers", "other_buyers")

    # A pair found several ways counts with all its shared buyers.
    pairs = near.where(F.col("common") >= least_common).unionByName(_by_heavy_sets(sets, k, least_common)).unionByName(
        _by_classes(sets, met, k, least_common)).groupBy("product", "other", "buyers", "other_buyers").agg(F.max("common").cast("long").alias("n_common"))
    scored = pairs.withColumn("score", _score(F.col("n_common"), F.col("buyers"), F.col("other_buyers")))
    return top_n_per_group(scored, ["product"], [F.desc("score"), F.asc("other")], k, "other").select(
        "product", F.col("rank").cast("int"), "other", "n_common", "score")

"""Approximate nearest neighbours by largest inner product, with shifted Hilbert curves.

Vectors are turned and shifted at random and projected to a few dimensions, once per
curve, and a Hilbert curve puts them in an order that keeps close points near each other.
Each order is cut into windows of WINDOW_ROWS rows. A query is compared with the windows
within ``reach`` of its own place on every curve, and with the longest vectors, which have
large products with many queries far from them; the finds are merged and ranked by the exact
inner product.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import shared_dir

CURVES = 4
# share of all rows looked at on either side of a query's place on each curve, and of longest rows
REACH = 0.2
WINDOW_ROWS = 4_096
# windows whose queries are compared together
QUERY_WINDOWS = 16
# vectors that the projections' scales are fitted on
FITTED_ROWS = 5_000

DIMENSIONS, BITS = 4, 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of whole-number points below 2**bits, (rows, dimensions)."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of each finer cell, coarse to fine
        low = q - 1
        for i in range(len(x)):
            inside = (x[i] & q) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


class Curves:
    """Random projections, each with its own shift, scaled to the spread of a sample."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int = CURVES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = longest
        width = sample.shape[1] + 1
        self.turns = [np.linalg.qr(rng.normal(size=(width, min(width, DIMENSIONS))))[0] for _ in range(curves)]
        self.lengths = np.quantile(np.linalg.norm(sample, axis=1), np.linspace(0, 1, 257))
        self.scales = []
        for turn in self.turns:
            flat = self._level(sample) @ turn
            spread = np.sort(flat, axis=0)[np.linspace(0, len(flat) - 1, 257).astype(int)]
            self.scales.append((spread, rng.uniform(0, 0.25, size=flat.shape[1])))

    def _level(self, vectors: np.ndarray) -> np.ndarray:
        """Append a component that gives all vectors one length, so that the largest inner
        product is the smallest distance."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Hilbert index on every curve, then the place by length, (rows, curves + 1)."""
        out = []
        for turn, (spread, shift) in zip(self.turns, self.scales):
            flat = self._level(vectors) @ turn
            even = np.column_stack([np.interp(flat[:, i], spread[:, i], np.linspace(0, 1, len(spread)))
                                    for i in range(flat.shape[1])])
            cell = ((even + shift) / 1.25 * ((1 << BITS) - 1)).astype(np.int64)
            out.append(hilbert_index(cell, BITS))
        length = np.interp(np.linalg.norm(vectors, axis=1), self.lengths, np.linspace(0, 1, len(self.lengths)))
        # equal lengths are told apart by the first curve
        return np.column_stack([*out, ((length * 0x7FFF).astype(np.int64) << (DIMENSIONS * BITS)) | out[0]])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), dtype=np.float64)


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, v) of the rows that can take part: an id, and a vector that is neither null nor
    zero, has only finite components, and has the length that most vectors have."""
    v = F.col(vector).cast("array<double>")
    rows = table.select(F.col(id_column).alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def _compare(k: int):
    """Best ``k`` rows of a window for each query; near-ties at the end are all kept."""

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "found": []}, dtype=object)
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"])
        out = []
        for first in range(0, len(queries), 512):
            part = queries.iloc[first:first + 512]
            own_ids, own = part["id"].to_numpy(), _matrix(part["v"])
            scores = own @ vectors.T
            scores[own_ids[:, None] == ids] = -np.inf
            last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
            for i, own_id in enumerate(own_ids):
                near = np.flatnonzero((scores[i] >= last[i] - 1e-9 * (1 + abs(last[i]))) & np.isfinite(scores[i])
                                      if np.isfinite(last[i]) else np.isfinite(scores[i]))
                exact = (vectors[near] * own[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                out.append((own_id, [{"far": -float(exact[j]), "id": int(ids[near[j]])} for j in best]))
        return pd.DataFrame(out, columns=["query_id", "found"])

    return search


def nearest(table: DataFrame, is_query: Callable[[Column], Column], k: int, id_column: str = "vec_id", vector: str = "embedding",
            curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """query_id, rank, id and score of the ``k`` nearest rows found for each query row.

    ``is_query`` tells from the id column which rows are queries.

    Nearest first, equal scores by id. A query never finds a row of its own id. Rows that
    ``usable_vectors`` leaves out are neither searched nor found. Of equal vectors only the
    k + 1 with the smallest ids can be among anyone's nearest, so only those are indexed.
    Repeated rows count once.
    """
    spark = table.sparkSession
    shared_dir(spark)
    rows = usable_vectors(table, id_column, vector)
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    result = "query_id long, rank int, id long, score double"
    if longest is None:
        return spark.createDataFrame([], result)
    sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(FITTED_ROWS).toPandas()
    index = Curves(_matrix(sample["v"]), math.sqrt(longest), curves)

    @F.pandas_udf("array<long>")
    def places(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(index.places(_matrix(vectors))))

    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    placed = (rows.distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
              .withColumn("place", places("v")).checkpoint())
    queries = rows.where(is_query(F.col("id"))).withColumn("place", places("v"))
    n_windows = max(1, math.ceil(placed.count() / WINDOW_ROWS))
    cuts = [i / n_windows for i in range(1, n_windows)]
    bounds = placed.agg(*(F.percentile_approx(F.col("place")[c], cuts or [0.5], 20 * max(n_windows, 500)).alias(str(c))
                          for c in range(curves + 1))).first()
    bounds = [np.array(b if cuts else []) for b in bounds]
    side = math.ceil(reach * n_windows)

    @F.pandas_udf("array<int>")
    def windows(places: pd.Series) -> pd.Series:
        table = np.array(places.to_list()).reshape(len(places), curves + 1)
        return pd.Series(list(np.column_stack([np.searchsorted(bounds[c], table[:, c]) for c in range(curves + 1)])))

    by_length, longest_from = F.col("curve") == curves, n_windows - max(side, 1)
    near = F.sequence(F.greatest(F.col("window") - side, F.lit(0)), F.least(F.col("window") + side, F.lit(n_windows - 1)))
    team = F.floor(F.col("window") / QUERY_WINDOWS).cast("int")
    teams = F.array_distinct(F.transform(near, lambda w: F.floor(w / QUERY_WINDOWS).cast("int")))
    # every query meets the longest rows; shorter ones are only met on the curves
    near = F.when(by_length, F.sequence(F.lit(longest_from), F.lit(n_windows - 1))).otherwise(near)
    all_teams = F.sequence(F.lit(0), F.lit((n_windows - 1) // QUERY_WINDOWS))
    teams = F.when(~by_length, teams).when(F.col("window") >= longest_from, all_teams)
    by_window = placed.select("id", "v", F.posexplode(windows("place")).alias("curve", "window"))
    by_window = by_window.select("id", "v", "curve", "window", F.explode(teams).alias("team"))
    asking = queries.select("id", "v", F.posexplode(windows("place")).alias("curve", "window"))
    asking = asking.select("id", "v", "curve", team.alias("team"), F.explode(near).alias("window"))
    keys = ["curve", "window", "team"]
    found = (asking.groupBy(*keys).cogroup(by_window.groupBy(*keys))
             .applyInPandas(_compare(k), "query_id long, found array<struct<far: double, id: long>>"))
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    best = F.slice(F.sort_array(F.array_distinct("found")), 1, k)
    return (merged.select("query_id", F.posexplode(best).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.far")).alias("score")))

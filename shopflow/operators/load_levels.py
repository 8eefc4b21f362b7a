"""Lasting changes of a path's request load."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import urls
from shopflow.functions.timefmt import epoch_micros
from shopflow.operators.common import once_per_request

HOUR = 3_600_000_000
# A level lasts at least a week. Each costs as much as this misfit or this share of the uncut series' misfit.
LEAST_HOURS = 168
LEAST_COST, COST_SHARE = 20.0, 0.03

# counts of so many hours are cut at a time, which keeps them in the processor's cache
CELLS = 16_384

LEVELS_TYPE = "path string, level_start timestamp_ntz, level_end timestamp_ntz, n_requests long, relative_load double"


def cut_all_levels(counts: np.ndarray, usual: np.ndarray) -> list[list[tuple[int, int]]]:
    """Cut each row's series into levels [start, end) with the least total of misfits and costs, by dynamic programming."""
    rows, n = counts.shape
    squares = np.divide(counts ** 2, usual, out=np.zeros((rows, n)), where=usual > 0)
    q, c, u = (np.concatenate([np.zeros((rows, 1)), np.cumsum(values, axis=1)], axis=1) for values in (squares, counts, usual))
    gain = c[:, n] ** 2 / u[:, n]
    cost = np.maximum(LEAST_COST, COST_SHARE * (q[:, n] - gain))
    levels = [[(0, n)] for _ in range(rows)]
    if n < 2 * LEAST_HOURS:
        return levels
    # A second level costs more than all cuts together can save where even the least usual load of a level leaves no more to gain.
    least = (u[:, LEAST_HOURS:] - u[:, :-LEAST_HOURS]).min(axis=1)
    open_rows = np.flatnonzero(~(c[:, n] ** 2 <= (cost + gain) * least))
    if not len(open_rows):
        return levels
    q, c, u, cost = q[open_rows], c[open_rows], u[open_rows], cost[open_rows]
    every = np.arange(len(open_rows))
    # best total up to each end, less the squares up to there
    best, came_from = np.full(q.shape, np.inf), np.zeros(q.shape, dtype=np.int64)
    best[:, 0] = 0
    for end in range(LEAST_HOURS, n + 1):
        starts = slice(0, end - LEAST_HOURS + 1)
        total = c[:, end, None] - c[:, starts]
        total *= total
        total /= u[:, end, None] - u[:, starts]
        np.subtract(best[:, starts], total, out=total)
        came_from[:, end] = total.argmin(axis=1)
        best[:, end] = total[every, came_from[:, end]] + cost
    for row, back in zip(open_rows, came_from):
        own = [(int(back[n]), n)]
        while own[-1][0]:
            own.append((int(back[own[-1][0]]), own[-1][0]))
        levels[row] = own[::-1]
    return levels


def cut_levels(counts: np.ndarray, usual: np.ndarray) -> list[tuple[int, int]]:
    """The levels of a single series."""
    return cut_all_levels(counts[None], usual[None])[0]


def traffic_level_shifts(requests: DataFrame) -> DataFrame:
    """Levels of each path's hourly load, next to what is usual at that hour of the day.

    Requests are counted by path and hour in Spark; the series, a count per hour, are then
    cut many at a time. Hours run from the first request of the table to the last.
    """
    hour = F.floor(epoch_micros(F.col("ts")) / HOUR)
    counted = once_per_request(requests.select("request_id", urls.path(F.col("url")).alias("path"), hour.alias("hour"))).groupBy("path", "hour").count()
    first, last = requests.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        return requests.sparkSession.createDataFrame([], LEVELS_TYPE)
    n = last - first + 1
    of_day = (first + np.arange(n)) % 24
    days = np.maximum(np.bincount(of_day, minlength=24), 1)
    time = lambda h: pd.Timestamp((first + h) * HOUR, unit="us")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, CELLS // n)
        for batch in batches:
            found = []
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                counts = np.zeros((len(part), n))
                counts[np.repeat(np.arange(len(part)), part["hours"].map(len)), np.concatenate([*part["hours"]])] = np.concatenate([*part["counts"]])
                usual = np.stack([np.bincount(of_day, own, 24) for own in counts])[:, of_day] / days[of_day]
                for path, own, mean, levels in zip(part["path"], counts, usual, cut_all_levels(counts, usual)):
                    found += [(path, time(a), time(b - 1), int(own[a:b].sum()), own[a:b].sum() / mean[a:b].sum()) for a, b in levels]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in LEVELS_TYPE.split(", ")])

    series = counted.groupBy("path").agg(F.collect_list((F.col("hour") - first).cast("int")).alias("hours"), F.collect_list("count").alias("counts"))
    return series.mapInPandas(cut, LEVELS_TYPE)

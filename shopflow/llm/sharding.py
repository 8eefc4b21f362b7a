"""Balanced shards of a corpus by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together. Groups are dealt into
blocks of bounded size, and each block is solved on its own: starting from one partial
partition per group, the two with the largest spread are added again and again, one in
descending and the other in ascending order, so that their differences cancel. The
blocks' partitions are then combined the same way, level by level.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import shared_dir

# groups solved together in one task; partitions combined together on a higher level
BLOCK_GROUPS = 20_000
BLOCK_PARTITIONS = 1_000
# bytes a document takes beside its text
ROW_BYTES = 16
# documents numbered together within a shard
NUMBERED_TOGETHER = 500_000


def difference(partitions: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Combine partial partitions into one of near-equal sums.

    Each partition is an array of sums, one per shard. Returned is, for each, the final
    shard of each of its parts.
    """
    sums = list(partitions)
    made: list[tuple[int, np.ndarray, int, np.ndarray]] = []
    heap = [(int(s.min() - s.max()), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        down, up = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        both = sums[a][down] + sums[b][up]
        made.append((a, down, b, up))
        sums.append(both)
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(both.min() - both.max()), len(sums) - 1))
    place: list[np.ndarray | None] = [None] * len(sums)
    if sums:
        place[-1] = np.arange(len(sums[-1]))
    for k in range(len(made) - 1, -1, -1):
        a, down, b, up = made[k]
        whole = place[len(partitions) + k]
        for part, order in ((a, down), (b, up)):
            place[part] = np.empty_like(whole)
            place[part][order] = whole
    return place[:len(partitions)]


def _assign_groups(groups: DataFrame, shards: int, blocks: int) -> DataFrame:
    """(block, group_key, part): the part of its block's partition each group falls in."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "group_key"], ascending=False, ignore_index=True)
        single = np.zeros((len(rows), shards), dtype=np.int64)
        single[:, 0] = rows["bytes"]
        rows["part"] = [p[0] for p in difference(list(single))]
        return rows

    return (groups.withColumn("block", F.pmod(F.xxhash64("group_key"), F.lit(blocks)))
            .groupBy("block").applyInPandas(solve, "group_key binary, bytes long, block long, part int"))


def _combine_blocks(sums: DataFrame, shards: int, blocks: int) -> DataFrame:
    """(block, part, shard) from the bytes of each block's parts, (block, part, bytes)."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="block", columns="part", values="bytes", fill_value=0, aggfunc="sum")
        table = table.reindex(columns=range(shards), fill_value=0).sort_index()
        places = difference(list(table.to_numpy(dtype=np.int64)))
        out = pd.DataFrame({"block": np.repeat(table.index.to_numpy(), shards),
                            "part": np.tile(np.arange(shards), len(table)), "shard": np.concatenate(places)})
        return out.assign(upper=rows["upper"].iloc[0], bytes=table.to_numpy(dtype=np.int64).ravel())

    solved = (sums.withColumn("upper", F.floor(F.col("block") / BLOCK_PARTITIONS))
              .groupBy("upper").applyInPandas(solve, "block long, part int, shard int, upper long, bytes long"))
    if blocks <= BLOCK_PARTITIONS:
        return solved.select("block", "part", "shard")
    solved = solved.checkpoint()
    above = solved.groupBy(F.col("upper").alias("block"), F.col("shard").alias("part")).agg(F.sum("bytes").alias("bytes"))
    above = _combine_blocks(above, shards, math.ceil(blocks / BLOCK_PARTITIONS))
    above = above.select(F.col("block").alias("upper"), F.col("part").alias("middle"), "shard")
    return (solved.withColumnRenamed("shard", "middle").join(above, ["upper", "middle"])
            .select("block", "part", "shard"))


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ROW_BYTES; a null text counts as empty. Slots number a shard's rows from 0 without gaps, by
    doc_id. A group larger than an even share of the bytes still goes to one shard.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("group_key")).checkpoint()
    n_rows = rows.count()
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    blocks = max(1, math.ceil(n_rows / BLOCK_GROUPS))
    assigned = _assign_groups(groups, shards, blocks).checkpoint()
    sums = assigned.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
    placed = assigned.join(_combine_blocks(sums, shards, blocks), ["block", "part"]).select("group_key", "shard")
    placed = rows.join(placed, "group_key").drop("group_key")
    return with_slots(placed, shards, n_rows)


def with_slots(rows: DataFrame, shards: int, n_rows: int) -> DataFrame:
    """Number each shard's rows from 0 by parts of bounded size, each from its own offset."""
    parts = max(1, math.ceil(n_rows / shards / NUMBERED_TOGETHER))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
               .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return (rows.join(offsets, ["shard", "run"]).withColumn("slot", F.col("offset") + within - 1)
            .drop("run", "offset"))

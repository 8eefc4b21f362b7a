"""How many upstream calls are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timefmt import epoch_micros, from_epoch_micros
from shopflow.operators.common import once_per_request

MINUTE = 60_000_000


def calls_in_flight(calls: DataFrame) -> DataFrame:
    """Most calls of each path open at one instant, for every minute with an open call.

    Starts and ends are events of their own minute. Each minute is swept by itself; what is open
    when it begins comes from a running sum over the minutes' totals. So a busy path is spread over as
    many groups as it has minutes, and only one row per minute meets in one task.
    """
    start = epoch_micros(F.col("ts"))
    took = F.expr("try_cast(round(elapsed_ms * 1000) AS bigint)")  # null if it isn't a finite number
    spans = once_per_request(calls.select("request_id", "path", start.alias("start"), took.alias("took"))).where(F.col("took") > 0)
    # An end belongs to the last microsecond of its call, and comes before a start at the next.
    events = spans.select("path", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.col("start").alias("within")),
        F.struct((F.col("start") + F.col("took")).alias("at"), F.lit(-1).alias("change"), (F.col("start") + F.col("took") - 1).alias("within")),
    )).alias("e")).select("path", "e.at", "e.change", (F.col("e.within") - F.pmod(F.col("e.within"), F.lit(MINUTE))).alias("minute"))

    swept = Window.partitionBy("path", "minute").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    minutes = events.withColumn("open", F.sum("change").over(swept)).groupBy("path", "minute").agg(
        F.sum("change").alias("change"), F.greatest(F.max("open"), F.lit(0)).alias("most"))
    order = Window.partitionBy("path").orderBy("minute")
    carried = minutes.withColumns({
        "after": F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("minute").over(order)})
    own = carried.select("path", "minute", (F.col("after") - F.col("change") + F.col("most")).alias("max_in_flight"))
    # Minutes without an event in which calls stay open.
    quiet = carried.where((F.col("after") > 0) & (F.col("next") > F.col("minute") + MINUTE)).select(
        "path", F.explode(F.sequence(F.col("minute") + MINUTE, F.col("next") - MINUTE, F.lit(MINUTE))).alias("minute"),
        F.col("after").alias("max_in_flight"))
    return own.unionByName(quiet).select("path", from_epoch_micros(F.col("minute")).alias("minute"), F.col("max_in_flight").cast("long"))

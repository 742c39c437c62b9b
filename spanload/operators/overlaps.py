"""Intervals that overlap others of their group, found from running sums and not from pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.plans.ranges import running_weight

DAY = 86_400_000_000


def interval_overlaps(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Adds ``others``, how many other intervals of the group share an instant with this one
    (both ends included), and ``covered``, how much of it they cover together.

    Bounds are whole microseconds. Others overlap unless they start after this one's end or
    end before its start, so two running counts give their number. The time up to an instant
    that two or more intervals cover is a running sum too; its growth over an interval is
    what others cover of it. The sums run day by day, so a busy group is spread over tasks.
    Intervals without a group or a bound overlap nothing.
    """
    known = intervals.where(F.col(group).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull())
    bounds = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(c == start).cast("long").alias("s")) for c in (start, end)]))
    times = known.select(F.col(group).alias("_group"), bounds.alias("b")).groupBy("_group", F.col("b.at").alias("_at"))
    times = times.agg(F.sum("b.s").alias("_starting"), F.sum(1 - F.col("b.s")).alias("_ending"))

    def running(rows: DataFrame, weight: str, name: str) -> DataFrame:
        summed = running_weight(rows, "_at", weight, "_group", F.floor(F.col("_at") / DAY))
        return summed.withColumnRenamed("cum", name).drop("total")

    times = running(running(times, "_starting", "_started"), "_ending", "_ended")
    after = F.col("_started") - F.col("_ended")
    before = after - F.col("_starting") + F.col("_ending")
    shared: Column = (after >= 2).cast("int")
    # Time is counted from where it becomes shared to where it stops being so.
    times = times.withColumn("_turn", ((before >= 2).cast("int") - shared) * F.col("_at").cast("decimal(20,0)"))
    times = running(times, "_turn", "_closed").withColumn("_shared", F.col("_closed") + shared * F.col("_at"))

    first = times.select("_group", F.col("_at").alias("_from"), (F.col("_ended") - F.col("_ending")).alias("_gone"), F.col("_shared").alias("_shared_before"))
    last = times.select("_group", F.col("_at").alias("_to"), "_started", "_shared")
    found = intervals.join(first, (F.col(group) == first["_group"]) & (F.col(start) == F.col("_from")), "left").drop("_group")
    found = found.join(last, (F.col(group) == last["_group"]) & (F.col(end) == F.col("_to")), "left")
    return found.select(
        *intervals.columns,
        F.coalesce(F.col("_started") - F.col("_gone") - 1, F.lit(0)).cast("long").alias("others"),
        F.coalesce(F.col("_shared") - F.col("_shared_before"), F.lit(0)).cast("long").alias("covered"),
    )

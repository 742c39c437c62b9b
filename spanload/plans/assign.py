"""Giving rows the number of the planned range that holds their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.plans.ranges import RangePlan


def range_lookup(key: Column, plan: RangePlan) -> Column:
    """part_num of the range holding ``key``; 0 for NULL keys and keys in no range.

    The plan has at most n rows, so it is compiled into a balanced CASE tree of
    its bounds: a narrow expression, evaluated in the scan's stage, with no join
    and no shuffle.
    """
    plan.check()
    ranges = plan.ranges
    if not ranges:
        return F.lit(0).cast("int")
    lo = [F.lit(r[1]).cast(plan.dtype) for r in ranges]
    hi = [F.lit(r[2]).cast(plan.dtype) for r in ranges]

    def tree(a: int, b: int) -> Column:
        if a == b:
            return F.when(key.between(lo[a], hi[a]), F.lit(ranges[a][0])).otherwise(F.lit(0))
        mid = (a + b + 1) // 2
        return F.when(key < lo[mid], tree(a, mid - 1)).otherwise(tree(mid, b))

    return F.when(key.isNull(), F.lit(0)).otherwise(tree(0, len(ranges) - 1)).cast("int")


def assign_ranges(df: DataFrame, plan: RangePlan, key: str, name: str = "part_num") -> DataFrame:
    """Adds ``part_num``: the number of the range holding each row's key, or 0."""
    return df.withColumn(name, range_lookup(F.col(key), plan))


def cross_segments(plan: RangePlan, df: DataFrame, segment_cols: list[str]) -> DataFrame:
    """The (segment, range) work list: every distinct segment of ``df`` with every
    planned range. The plan holds at most n rows, so it is attached to each
    segment as a literal array and exploded; no join is planned."""
    ranges = F.array(
        *[
            F.struct(
                F.lit(p).cast("int").alias("part_num"),
                F.lit(lo).cast(plan.dtype).alias("lo"),
                F.lit(hi).cast(plan.dtype).alias("hi"),
                F.lit(w).cast("long").alias("weight"),
            )
            for p, lo, hi, w in plan.ranges
        ]
    )
    segments = df.select(*segment_cols).distinct()
    if not plan.ranges:
        return segments.select(*segment_cols, *[F.lit(None).alias(c) for c in ("part_num", "lo", "hi", "weight")]).limit(0)
    return segments.select(*segment_cols, F.explode(ranges).alias("_r")).select(*segment_cols, "_r.*")

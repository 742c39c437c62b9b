"""How balanced plans of many range counts turn out, from one running sum."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.plans.ranges import KeyProfile
from spanload.plans.zones import zone_of


def compare_counts(profile: KeyProfile, least: int, most: int) -> DataFrame:
    """(n, ranges, max_weight): the ranges that a plan of n has and the weight of its heaviest,
    for every n from ``least`` to ``most``, as :meth:`KeyProfile.plan` would make them. Keys must
    weigh at least 1; without any key there are no rows.

    A range ends at the last key whose running weight lies within its share, so each plan is known
    from where its shares end on the running sum. All shares of all plans, about most² / 2, are
    looked up there in one sorted pass over each zone of the profile.
    """
    spark, total = profile.keyed.sparkSession, profile.total
    ends = list(accumulate(z.weight for z in profile.zones))
    if not total:
        return spark.createDataFrame([], "n int, ranges int, max_weight bigint")
    key = F.col(profile.key)
    zone = zone_of(key, [z.hi for z in profile.zones[:-1]], profile.dtype)
    keys = profile.keyed.groupBy(zone.alias("zone"), key.alias("key")).agg(F.sum("_w").alias("w"))
    # The weight before a zone goes in as a row without a key, which sorts first.
    before = spark.createDataFrame(list(enumerate([0, *ends[:-1]])), "zone int, w long")
    keys = keys.unionByName(before, allowMissingColumns=True)
    reached = keys.select("zone", F.sum("w").over(Window.partitionBy("zone").orderBy("key")).alias("at"), F.lit(0).alias("n"))

    shares = spark.range(least, most + 1).select(F.col("id").cast("int").alias("n"), F.explode(F.sequence(F.lit(1), F.col("id"))).alias("share"))
    # The largest running weight c with ((100 c - 1) n) div (100 total) < share.
    last = F.expr(f"cast((100 * cast({total} as decimal(20)) * share + n - 1) div (100 * n) as long)")
    shares = shares.withColumn("at", F.least(last, F.lit(total)))
    shares = shares.select(zone_of(F.col("at"), ends[:-1], T.LongType()).alias("zone"), "at", "n")

    upto = Window.partitionBy("zone").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, 0)
    found = reached.unionByName(shares).withColumn("end", F.max(F.when(F.col("n") == 0, F.col("at"))).over(upto))
    weight = F.col("end") - F.lag("end", 1, 0).over(Window.partitionBy("n").orderBy("end"))
    weights = found.where("n > 0").select("n", weight.alias("weight"))
    return weights.groupBy("n").agg(F.count_if(F.col("weight") > 0).cast("int").alias("ranges"), F.max("weight").alias("max_weight"))

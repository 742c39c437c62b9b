"""Sizing the restart of a failed run before it starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.load.restart import last_run
from spanload.plans.assign import range_lookup
from spanload.plans.ranges import RangePlan
from spanload.sources.tables import read_table, scan_ranges

#: The source and the target of the copy that these jobs look after.
LAST_COPY = ("LDG.TXN_FACTS", "STG.TXN_TARGET")


def requests_and_log(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "load_requests"), read_table(spark, root, "job_log")


def chunk_restart_plan(spark: SparkSession, root: str) -> DataFrame:
    """The ranges of the last copy that are still to reload, with their rows in the source and
    those that the run's filter keeps."""
    src = read_table(spark, root, "txn_facts")
    run = last_run(src, *requests_and_log(spark, root), *LAST_COPY, "txn_id")
    schema = "request_id bigint, part_num int, lo bigint, hi bigint, source_rows bigint, expected_rows bigint"
    if run is None or not run.open_parts:
        return spark.createDataFrame([], schema)
    left = RangePlan(run.plan.key, run.plan.dtype, tuple(r for r in run.plan.ranges if r[0] in run.open_parts))
    kept = F.expr(run.predicate) if run.predicate else F.lit(True)
    inside = scan_ranges(src, "txn_id", [(r[1], r[2]) for r in left.ranges])
    rows = inside.select(range_lookup(F.col("txn_id"), left).alias("part_num"), kept.alias("kept"))
    counts = rows.groupBy("part_num").agg(F.count(F.lit(1)).alias("source_rows"), F.count_if("kept").alias("expected_rows"))
    return left.to_df(spark).join(counts, "part_num").select(
        F.lit(run.request_id).cast("bigint").alias("request_id"), "part_num", "lo", "hi", "source_rows", "expected_rows"
    )

"""Bringing a loaded target up to date by the ranges whose source rows have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.functions.exact import row_digest
from spanload.load.jobs import chunk_rows, stage_and_swap
from spanload.plans.ranges import RangePlan, resolve_column
from spanload.sinks.tables import PART, clustered
from spanload.sinks.tables import table_schema as schema_of


def range_above(key: Column, plan: RangePlan) -> Column:
    """The first range that ends at the key or after it, or the last one; every key has one."""
    out = F.lit(max(len(plan.ranges), 1))
    for part, _, hi, _ in reversed(plan.ranges[:-1]):
        out = F.when(key <= F.lit(hi).cast(plan.dtype), part).otherwise(out)
    return out.cast("int")


def bag_sums(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(part_num, rows, sum, mix) of each partition; equal for equal bags of rows, in whatever order. Summed within tasks first."""
    digest = rows.select(PART, row_digest(columns).alias("a"))
    exact = digest.select(PART, F.col("a").cast("decimal(38,0)").alias("a"), F.xxhash64("a", F.lit(name[:0])).cast("decimal(38,0)").alias("b"))
    return exact.groupBy(PART).agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.struct(F.sum("a"), F.sum("b")).alias(f"{name}_sums"))


def refresh_changed(df: DataFrame, target: str, key: str, plan: RangePlan) -> DataFrame:
    """Reloads the ranges whose rows differ between source and target, each swapped in as the
    whole content of its partition; others are not written.

    Returns (part_num, target_rows before the refresh, source_rows, changed) for each range.
    Repeated rows count, and NULL equals NULL. New keys belong to the range that
    ``range_above`` gives. Only sums of digests leave the tasks, not the rows.
    """
    spark = df.sparkSession
    rows = chunk_rows(df, target, range_above(F.col(resolve_column(df, key)), plan))
    columns = [c for c in schema_of(spark, target).fieldNames() if c != PART]
    parts = spark.createDataFrame([(r[0],) for r in plan.ranges] or [(1,)], f"{PART} int")
    both = parts.join(bag_sums(spark.table(target), columns, "target"), PART, "left").join(bag_sums(rows, columns, "source"), PART, "left")
    report = both.select(
        PART,
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        (~(F.col("target_rows").eqNullSafe(F.col("source_rows")) & F.col("target_sums").eqNullSafe(F.col("source_sums")))).alias("changed"),
    ).collect()
    changed = {r[0] for r in report if r["changed"]}
    if changed:
        stage_and_swap(clustered(rows.where(F.col(PART).isin(list(changed)))), target, changed)
    return spark.createDataFrame(report, f"{PART} int, target_rows bigint, source_rows bigint, changed boolean")

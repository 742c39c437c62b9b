"""Full refresh of tables without a usable key, in chunks cut by row position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanload.functions.exact import bucket_number
from spanload.load.jobs import chunk_rows
from spanload.sinks.tables import refresh_target
from spanload.workspace import new_location

#: The low bits of a row's id, which count the rows of its task.
TASK_BITS = 33


def load_by_position(df: DataFrame, target: str, n: int = 16) -> None:
    """Replaces all rows of ``target`` by those of ``df``, in ``n`` partitions whose sizes
    differ by one row at most, whatever values, repeats or NULLs the rows hold.

    The fitted rows are staged once, numbered within their task; the totals of the tasks,
    a small row each, turn these numbers into positions 1..N, and position p goes to
    group ((100 p - 1) n) div (100 N). Nothing is sorted, and reading the staged rows
    back gives the same numbers when a task is repeated.
    """
    spark = df.sparkSession
    staged = new_location(spark, "numbered-rows")
    rows = chunk_rows(df, target, F.lit(0)).withColumn("_row", F.monotonically_increasing_id())
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged).withColumn("_task", F.shiftright("_row", TASK_BITS))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("_task").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    total = rows.count()
    rows = rows.join(F.broadcast(tasks.select("_task", "_before")), "_task")
    position = (F.col("_before") + F.col("_row").bitwiseAND((1 << TASK_BITS) - 1) + 1).cast("long")
    numbered = rows.withColumn("_position", position).withColumn("_total", F.lit(total).cast("long"))
    # Groups are numbered from 1 without gaps: with fewer rows than groups, each row is a chunk.
    part = F.col("_position") if total < n else bucket_number("_position", "_total", n) + 1
    refresh_target(numbered.withColumn("part_num", part.cast("int")).drop("_task", "_row", "_before", "_position", "_total"), target)

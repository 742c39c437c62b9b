"""Live progress of loads from the loader's log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.streaming.arrivals import arrivals_like, keep_arrivals
from spanload.streaming.publish import publish_version, restore_table

PROGRESS = "request_id bigint, chunks_succeeded bigint, rows_loaded bigint, last_success_at timestamp_ntz"


def request_progress(lines: DataFrame) -> DataFrame:
    """Per request: distinct parts, rows written and the last time, each log_id counting once."""
    parts = lines.dropDuplicates(["log_id"]).groupBy("request_id", "part_num").agg(
        F.sum("row_count").alias("rows"), F.max("logged_at").alias("last_at")
    )
    return parts.groupBy("request_id").agg(
        F.count("part_num").alias("chunks_succeeded"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.max("last_at").alias("last_success_at"),
    )


def progress_stream(
    spark: SparkSession, log_path: str, log_schema: T.StructType, table: str, root: str, checkpoint: str
) -> DataFrame:
    """Maintains ``table``: per request, chunks succeeded (distinct parts), rows
    written and the last success time, from the SUCCESS lines that have arrived.

    The stream holds no state: lines are kept in order of their request, and each
    micro-batch counts anew only the requests that it names, from all their lines. So
    late and redelivered lines are right however old, and a restart neither loses nor
    double-counts, even if the catalog has forgotten the table.
    """
    if not restore_table(spark, table, root):
        publish_version(spark, spark.createDataFrame([], PROGRESS), table, root, "empty")
    lines = spark.readStream.schema(log_schema).parquet(log_path)
    ok = lines.where((F.col("level") == "SUCCESS") & F.col("request_id").isNotNull())
    kept = f"{root.rstrip('/')}/lines"

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = keep_arrivals(batch, kept, batch_id, "request_id")
        if new.isEmpty():
            return
        spark.catalog.refreshTable(table)
        others = spark.table(table).join(new.select("request_id").distinct(), "request_id", "left_anti")
        counted = request_progress(arrivals_like(new, kept, "request_id", "request_id"))
        publish_version(spark, others.unionByName(counted), table, root, batch_id)

    query = (
        ok.select("log_id", "request_id", "part_num", "row_count", "logged_at")
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)

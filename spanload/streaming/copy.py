"""Continuous copy of a source into a list-partitioned target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.operators.shaping import target_columns

PART = "part_num"


def copy_stream(
    spark: SparkSession,
    source_path: str,
    source_schema: T.StructType,
    target_schema: T.StructType,
    target_path: str,
    checkpoint: str,
    part: Callable[[DataFrame], Column],
    max_files_per_trigger: int = 1000,
    spread: int | None = None,
) -> DataFrame:
    """Copies every file that has arrived at ``source_path`` into ``target_path``,
    fitted by name to ``target_schema`` (row_id NULL) and partitioned by
    ``part(rows)``, then returns the target as read back.

    The file sink commits each micro-batch in its log, and the checkpoint
    records which source files were taken, so a stopped copy resumes without
    losing or repeating rows. Readers of ``target_path`` see committed batches only.

    Adaptive execution does not run in streaming, so each micro-batch is
    repartitioned on (part_num, a hash of the row modulo ``spread``): a batch
    writes at most about ``spread`` files per partition instead of one per input
    task, and a heavy partition is written by ``spread`` tasks, not one. Without
    a value it follows ``spark.sql.shuffle.partitions``. A batch takes at most
    ``max_files_per_trigger`` new files, so a backlog is copied in steps.
    """
    spread = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    shaped = rows.select(*target_columns(rows, target_schema), part(rows).cast("int").alias(PART))
    atomic = [f.name for f in shaped.schema.fields if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in atomic]), F.lit(spread)) if atomic else F.lit(0)
    shaped = shaped.repartition(F.col(PART), salt)
    query = (
        shaped.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PART)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out_schema = T.StructType(
        [f for f in target_schema.fields if f.name != PART] + [T.StructField(PART, T.IntegerType(), True)]
    )
    return spark.read.schema(out_schema).parquet(target_path)

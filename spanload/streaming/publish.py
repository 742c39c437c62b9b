"""Publishing one version of a table per micro-batch."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: When each version was complete (nanoseconds), and where it lies.
VERSIONS = "at bigint, location string"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _point_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str, version: int | str) -> None:
    """Writes ``df`` to a new folder for ``version`` and points catalog table
    ``table`` at it. Each attempt gets its own folder, so a replayed batch never
    overwrites the version it is reading from. Complete versions are listed beside
    them, from where :func:`restore_table` finds the last one.

    Pass the session that will read the table: a micro-batch runs on a clone
    of it, whose cache refresh would not reach the original."""
    location = f"{root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(location)
    listed = spark.createDataFrame([(time.time_ns(), location)], VERSIONS).coalesce(1)
    listed.write.mode("append").parquet(f"{root.rstrip('/')}/published")
    _point_table(spark, table, df.schema, location)


def restore_table(spark: SparkSession, table: str, root: str) -> bool:
    """Whether ``table`` exists, after registering its last complete version again if the
    catalog has lost it, as one kept in memory does when its process ends."""
    if table_exists(spark, table):
        return True
    try:
        last = spark.read.schema(VERSIONS).parquet(f"{root.rstrip('/')}/published").orderBy(F.desc("at")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    if last is None:
        return False
    _point_table(spark, table, spark.read.parquet(last["location"]).schema, last["location"])
    return True

"""Writers for list-partitioned Parquet catalog tables.

A target is an external Parquet table partitioned by ``part_num``. Chunks are
published either by appending into their partition or by writing them to a
staging folder of their own and repointing the partition at it, which is a
catalog change on the driver; the rows are never rewritten. Displaced files
stay where they were and can still be read as the previous content.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.operators.shaping import list_partition
from spanload.workspace import new_location

PART = "part_num"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_target(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None, column: str = PART) -> str:
    """Creates an empty Parquet table partitioned by ``column`` at ``location``, or else in the warehouse."""
    at = f" LOCATION '{location}'" if location else ""
    if column not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(column, T.IntegerType(), True)])
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet PARTITIONED BY (`{column}`){at}"
    )
    return name


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def partition_location(spark: SparkSession, name: str, part: int, column: str = PART) -> str | None:
    if part not in partitions(spark, name, column):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (`{column}` = {int(part)})").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def partitions(spark: SparkSession, name: str, column: str = PART) -> set[int]:
    """The partition values the catalog lists for a table."""
    out = set()
    for r in spark.sql(f"SHOW PARTITIONS {name}").collect():
        for piece in r[0].split("/"):
            k, _, v = piece.partition("=")
            if k == column and v not in ("", "__HIVE_DEFAULT_PARTITION__"):
                out.add(int(v))
    return out


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.table(name).schema


def payload_schema(spark: SparkSession, name: str, column: str = PART) -> T.StructType:
    return T.StructType([f for f in table_schema(spark, name).fields if f.name != column])


def clustered(rows: DataFrame, key: str | None = None, column: str = PART) -> DataFrame:
    """Rows laid out for a write partitioned by ``column``: rebalanced on it
    (adaptive execution splits a heavy partition and packs small ones, so each
    task writes files of about the advisory size into one partition, instead of
    every input task writing a small file into every partition), and sorted by
    ``key`` within each task so every file covers a narrow key range for later
    range pruning."""
    out = rows.hint("rebalance", column)
    return out.sortWithinPartitions(column, key) if key else out.sortWithinPartitions(column)


def write_list_partitioned(
    df: DataFrame,
    target: str,
    column: str | Column | None,
    values: Iterable[int] = range(1, 33),
    location: str | None = None,
) -> str:
    """Creates table ``target`` with every column of ``df`` plus ``part_num``, one
    partition per listed value of ``column`` and partition 0 for every other
    value and NULL, and writes ``df`` into it. ``column`` may be None when
    ``df`` already carries ``part_num``."""
    spark = df.sparkSession
    if column is None:
        data = df
    else:
        data = df.withColumn(PART, list_partition(F.col(column) if isinstance(column, str) else column, values))
    create_target(spark, target, data.schema, location)
    insert(clustered(data), target)
    return target


def insert(df: DataFrame, target: str, overwrite: bool = False) -> None:
    """Writes rows into ``target`` by column name. With ``overwrite`` every old
    partition is dropped (static overwrite), even when ``df`` is empty."""
    spark = df.sparkSession
    cols = table_schema(spark, target).fieldNames()
    ordered = df.select(*cols)
    if not overwrite:
        ordered.write.insertInto(target)
        spark.catalog.refreshTable(target)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "static")
    try:
        ordered.write.insertInto(target, overwrite=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    spark.catalog.refreshTable(target)


def refresh_target(df: DataFrame, target: str) -> None:
    """Replaces all rows of ``target`` and keeps its definition; no old partition survives."""
    insert(df, target, overwrite=True)


def stage_table(df: DataFrame, location: str, partition_by: str | None = None) -> int:
    """Writes rows to fresh storage without touching any table; returns the row count,
    observed during the write (no second pass)."""
    return stage_partitions(df, location, partition_by)[0] if partition_by else _stage(df, location, None)[0]


def stage_partitions(df: DataFrame, location: str, partition_by: str) -> tuple[int, set[int]]:
    """Writes rows partitioned by ``partition_by`` to fresh storage; returns the row
    count and the partition values written, both observed during the write (the
    values are the list partitions of a target, so the set is small)."""
    return _stage(df, location, partition_by)


def _stage(df: DataFrame, location: str, partition_by: str | None) -> tuple[int, set[int]]:
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if partition_by:
        metrics.append(F.collect_set(partition_by).alias("parts"))
    writer = df.observe(obs, *metrics).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(location)
    got = obs.get
    return int(got["rows"]), {int(p) for p in got.get("parts") or []}


def staging_root(spark: SparkSession, target: str) -> str:
    """A new folder for staged chunks of ``target``, inside the table's own folder
    (hidden from path listings by its leading underscore)."""
    return f"{table_location(spark, target).rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"


def exchange_partition(spark: SparkSession, target: str, part: int, staged: str | None) -> DataFrame:
    """Makes the files at ``staged`` the whole content of partition ``part`` and
    returns the rows it displaced. ``staged`` None empties the partition. Other
    partitions are untouched."""
    payload = payload_schema(spark, target)
    old = partition_location(spark, target, part)
    displaced = (
        spark.read.schema(payload).parquet(old).withColumn(PART, F.lit(int(part)))
        if old is not None
        else spark.createDataFrame([], table_schema(spark, target))
    )
    displaced = displaced.select(*table_schema(spark, target).fieldNames())
    _point_partition(spark, target, part, staged, exists=old is not None)
    spark.catalog.refreshTable(target)
    return displaced


def swap_partitions(spark: SparkSession, target: str, staged: dict[int, str | None]) -> None:
    """Points each listed partition at its staged folder (None empties it), with
    one catalog listing before and one cache refresh after, for loads that swap
    many partitions and do not need the displaced rows."""
    existing = partitions(spark, target)
    for part in sorted(staged):
        _point_partition(spark, target, part, staged[part], exists=part in existing)
    spark.catalog.refreshTable(target)


def _point_partition(spark: SparkSession, target: str, part: int, staged: str | None, exists: bool) -> None:
    spec = f"PARTITION (`{PART}` = {int(part)})"
    if staged is None:
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {spec}")
    elif not exists:
        spark.sql(f"ALTER TABLE {target} ADD {spec} LOCATION '{staged}'")
    else:
        spark.sql(f"ALTER TABLE {target} {spec} SET LOCATION '{staged}'")


def write_side_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes a report or quarantine table below the shared folder and returns it as read back."""
    path = new_location(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Loading into list-partitioned targets: the laws of a full refresh and the failure cases."""

import pytest
from pyspark.sql import functions as F

from bags import bag
from spanload.operators.shaping import project_to_target
from spanload.sinks.tables import create_target, exchange_partition, insert, table_schema
from spanload.workspace import new_location, new_name

SRC_SCHEMA = "id long, amount decimal(10,2), status string, note string"
TARGET_SCHEMA = "note string, id long, row_id string, amount decimal(10,2), part_num int"


def _source(spark):
    rows = [(i, i * 1.5, "F" if i % 3 else "P", f"n{i}") for i in range(60)]
    rows += [(7, 10.5, "F", "n7"), (7, 10.5, "F", "n7"), (None, 1.0, "F", "nokey"), (61, 2.0, "f", "lower")]
    df = spark.createDataFrame(rows, "id long, amount double, status string, note string")
    return df.withColumn("amount", F.col("amount").cast("decimal(10,2)"))


def _target(spark, old_rows=True):
    name = new_name("t")
    schema = spark.createDataFrame([], TARGET_SCHEMA).schema
    create_target(spark, name, schema, new_location(spark, name))
    if old_rows:
        old = spark.createDataFrame([("old", 999, "r", 1.0, 3), ("old", 998, None, 2.0, 40)], "note string, id long, row_id string, amount double, part_num int")
        insert(old.withColumn("amount", F.col("amount").cast("decimal(10,2)")), name)
    return name




def _filtered_bag(spark, src, target, predicate):
    rows = project_to_target(src.where(predicate), table_schema(spark, target)).collect()
    return bag(rows)


def test_exchange_returns_displaced_rows(spark):
    target = _target(spark)
    displaced = exchange_partition(spark, target, 3, None)
    assert [r["id"] for r in displaced.collect()] == [999]
    assert spark.table(target).count() == 1

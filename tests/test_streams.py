"""Streams resume from their checkpoint without losing or repeating input."""

import datetime as dt

from pyspark.sql import functions as F

from bags import bag
from spanload.operators.shaping import list_partition
from spanload.streaming.copy import copy_stream
from spanload.streaming.progress import progress_stream
from spanload.workspace import new_location, new_name

SRC = "id long, booking_date date, memo string, extra string"
TGT = "id long, booking_date date, memo string, row_id string, part_num int"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SRC).write.mode("append").parquet(folder)


def test_copy_stream_resumes(spark):
    where = new_location(spark, "copy_test")
    src, table, ckpt = f"{where}/in", f"{where}/out", f"{where}/ck"
    schema = spark.createDataFrame([], SRC).schema
    target = spark.createDataFrame([], TGT).schema
    first = [(1, dt.date(2026, 3, 5), "a", "x"), (1, dt.date(2026, 3, 5), "a", "x"), (2, None, None, "y")]
    _write(spark, src, first)

    def part(rows):
        return list_partition(F.month(rows["booking_date"]), range(1, 13))

    out = copy_stream(spark, src, schema, target, table, ckpt, part)
    assert bag(out.collect()) == bag([(1, dt.date(2026, 3, 5), "a", None, 3)] * 2 + [(2, None, None, None, 0)])
    again = copy_stream(spark, src, schema, target, table, ckpt, part)
    assert again.count() == 3
    _write(spark, src, [(3, dt.date(2026, 12, 1), " b ", "z")])
    final = copy_stream(spark, src, schema, target, table, ckpt, part)
    assert final.count() == 4 and final.where("part_num = 12").count() == 1


def test_progress_stream_counts_each_line_once(spark):
    where = new_location(spark, "progress_test")
    src = f"{where}/in"
    cols = "log_id long, logged_at timestamp_ntz, level string, request_id long, part_num int, row_count long"
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, "SUCCESS", 9, 1, 10), (1, t, "SUCCESS", 9, 1, 10), (2, t, "SUCCESS", 9, 2, None),
            (3, t, "ERROR", 9, 3, None), (4, t, "SUCCESS", None, 1, 5)]
    spark.createDataFrame(rows, cols).write.parquet(src)
    schema = spark.createDataFrame([], cols).schema
    table = new_name("progress")
    got = progress_stream(spark, src, schema, table, f"{where}/v", f"{where}/ck").collect()
    assert [tuple(r) for r in got] == [(9, 2, 10, t)]
    spark.createDataFrame([(5, t + dt.timedelta(hours=1), "SUCCESS", 9, 1, 1), (2, t, "SUCCESS", 9, 2, None)], cols).write.mode(
        "append"
    ).parquet(src)
    again = progress_stream(spark, src, schema, table, f"{where}/v", f"{where}/ck").collect()
    assert [tuple(r) for r in again] == [(9, 2, 11, t + dt.timedelta(hours=1))]


def test_copy_stream_carries_nested_payloads_and_spreads_a_hot_partition(spark):
    where = new_location(spark, "copy_nested")
    src = f"{where}/in"
    rows = [(i, {"k": str(i)}, [i, None]) for i in range(200)] + [(999, None, None)]
    spark.createDataFrame(rows, "id long, attrs map<string,string>, tags array<long>").write.parquet(src)
    schema = spark.read.parquet(src).schema
    target = spark.createDataFrame([], "id long, attrs map<string,string>, tags array<long>, row_id string, part_num int").schema

    def part(rows):
        return F.when(rows["id"] < 999, F.lit(1)).otherwise(F.lit(0))  # all but one row in partition 1

    out = copy_stream(spark, src, schema, target, f"{where}/out", f"{where}/ck", part, spread=4)
    got = out.collect()
    assert sorted((r["id"], r["part_num"]) for r in got) == sorted((r[0], 0 if r[0] == 999 else 1) for r in rows)
    assert {r["id"]: r["attrs"] for r in got}[5] == {"k": "5"}
    hot_files = [f for f in out.inputFiles() if "part_num=1" in f]
    assert 1 <= len(hot_files) <= 4

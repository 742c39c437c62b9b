from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spanload.functions.exact import row_digest

AT = datetime(2024, 5, 1, 12, 0, 0, 123456)


def rows_a_microsecond_apart(spark):
    rows = [(1, AT, AT), (1, AT, AT + timedelta(microseconds=1)), (2, AT, AT), (2, AT, AT)]
    return spark.createDataFrame(rows, "txn_id long, loaded_at timestamp, booked_at timestamp")


def test_digest_of_timestamps_without_a_zone_and_nested_ones(spark):
    rows = rows_a_microsecond_apart(spark).select(F.array(F.struct(F.col("booked_at").cast("timestamp_ntz"))).alias("a"))
    assert rows.select(row_digest(["a"])).distinct().count() == 2

"""Reading the loader's log: each line once, chunks, outcomes and timings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A verification line: round number, source count and target count.
TEST_LINE = r"^Test#:([0-9]+) -> Source:([0-9]+) Target:([0-9]+)\z"


def distinct_lines(log: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Each log_id once, of the ``wanted`` lines if given. A line written twice is an exact
    copy, so unwanted lines go first and only the others are shuffled."""
    return (log if wanted is None else log.where(wanted)).dropDuplicates(["log_id"])


def is_start(level: str = "level", message: str = "message") -> Column:
    return (F.col(level) == "INFO") & F.col(message).startswith("Started")


def latest(value: Column, cond: Column | None = None) -> Column:
    """The value of the latest line by logged_at, ties broken by the larger log_id."""
    order = F.struct("logged_at", "log_id")
    if cond is None:
        return F.max_by(value, order)
    return F.max_by(F.when(cond, value), F.when(cond, order))


def chunk_summary(log: DataFrame) -> DataFrame:
    """One row per (request_id, part_num) with non-NULL parts: started, succeeded,
    error lines, last error message, last level and time, and line count."""
    lines = distinct_lines(log, F.col("request_id").isNotNull() & F.col("part_num").isNotNull())
    err = F.col("level") == "ERROR"
    return lines.groupBy("request_id", "part_num").agg(
        F.max(is_start()).alias("started"),
        F.max(F.col("level") == "SUCCESS").alias("succeeded"),
        F.count(F.when(err, 1)).alias("errors"),
        latest(F.col("message"), err).alias("last_error"),
        latest(F.col("level")).alias("last_level"),
        F.max("logged_at").alias("last_logged_at"),
        F.count(F.lit(1)).alias("lines"),
    )


def test_mismatches(log: DataFrame) -> DataFrame:
    """Verification lines whose source and target counts differ."""
    lines = distinct_lines(log, F.col("logger").startswith("LOADER.TEST:") & F.col("message").rlike(TEST_LINE))
    parsed = lines.select(
        "log_id",
        "logged_at",
        F.regexp_extract("message", TEST_LINE, 1).cast("int").alias("round"),
        F.regexp_extract("message", TEST_LINE, 2).cast("long").alias("source_rows"),
        F.regexp_extract("message", TEST_LINE, 3).cast("long").alias("target_rows"),
    )
    return parsed.where(F.col("source_rows") != F.col("target_rows"))

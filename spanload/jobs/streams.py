"""Streaming jobs over the loader's tables, each run until the input that has
arrived is processed; progress lives under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.operators.shaping import list_partition
from spanload.sources.tables import read_table, table_glob
from spanload.streaming.copy import copy_stream
from spanload.streaming.progress import progress_stream
from spanload.streaming.replay import replay_stream
from spanload.workspace import new_location, new_name


def source_copy_stream(spark: SparkSession, root: str) -> DataFrame:
    """txn_facts copied as a stream into an empty target with txn_target's layout,
    partitioned by the month of booking_date (0 when NULL)."""
    schema = read_table(spark, root, "txn_facts").schema
    target = read_table(spark, root, "txn_target").schema
    where = new_location(spark, "txn_copy")
    return copy_stream(
        spark,
        table_glob(root, "txn_facts"),
        schema,
        target,
        f"{where}/table",
        f"{where}/checkpoint",
        lambda rows: list_partition(F.month(rows["booking_date"]), range(1, 13)),
    )


SOURCE_COPY_STREAM_SQL = """
SELECT txn_id, account_id, amount, booking_date, branch_code, channel, currency, memo, status, txn_ts,
       NULL::VARCHAR AS row_id, coalesce(month(booking_date), 0)::INT AS part_num
FROM txn_facts
"""


def load_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per request: chunks succeeded, rows written and last success, from the log as a stream."""
    schema = read_table(spark, root, "job_log").schema
    where = new_location(spark, "load_progress")
    table = new_name("load_progress")
    out = progress_stream(spark, table_glob(root, "job_log"), schema, table, f"{where}/versions", f"{where}/checkpoint")
    return out.select("request_id", "chunks_succeeded", "rows_loaded", "last_success_at")


LOAD_PROGRESS_STREAM_SQL = """
SELECT request_id, count(DISTINCT part_num)::BIGINT AS chunks_succeeded, coalesce(sum(row_count), 0)::BIGINT AS rows_loaded,
       max(logged_at) AS last_success_at
FROM (SELECT DISTINCT * FROM job_log) WHERE level = 'SUCCESS' AND request_id IS NOT NULL GROUP BY 1
"""


def param_event_replay_stream(spark: SparkSession, root: str) -> DataFrame:
    """job_params after every event of param_events, read as a stream and applied in time order."""
    base = read_table(spark, root, "job_params")
    schema = read_table(spark, root, "param_events").schema
    where = new_location(spark, "param_state")
    table = new_name("param_state")
    return replay_stream(spark, base, table_glob(root, "param_events"), schema, table, where, f"{where}/checkpoint")

"""Restarts: finishing a failed run, and streams whose table the catalog has forgotten."""

import datetime as dt

import pytest

from spanload.jobs.restarts import chunk_restart_plan
from spanload.streaming.progress import progress_stream
from spanload.streaming.replay import replay_stream
from spanload.workspace import new_location, new_name

DAY = dt.datetime(2026, 1, 1)
REQUESTS = "request_id long, requested_at timestamp_ntz, proc string, source_table string, target_table string, parallel int, filter_text string"
LOG = "log_id long, logged_at timestamp_ntz, level string, request_id long, part_num int, row_count long"


def tables(spark, root):
    src = spark.range(100).selectExpr("id as txn_id", "if(id % 2 = 0, 'F', 'P') as status")
    requests = [
        (1, DAY, "RUN", "LDG.TXN_FACTS", "STG.TXN_TARGET", 8, None),
        (2, DAY + dt.timedelta(1), "run", " ldg.txn_facts", "STG.TXN_TARGET", 4, "status = 'F' or txn_id = 99"),
        (3, DAY + dt.timedelta(2), "RUN", "LDG.TXN_FACTS", "STG.TXN_TARGET", 4, "status = 'F"),
        (4, DAY + dt.timedelta(3), "TEST", "LDG.TXN_FACTS", "STG.TXN_TARGET", 4, None),
    ]
    log = [(1, DAY, "SUCCESS", 2, 1, 5), (2, DAY, "ERROR", 2, 2, None), (3, DAY, "SUCCESS", 1, 4, 5), (4, DAY, "SUCCESS", 2, 3, 5)]
    out = {"txn_facts": src, "load_requests": spark.createDataFrame(requests, REQUESTS), "job_log": spark.createDataFrame(log, LOG)}
    for name, df in out.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return out.values()


def test_a_stream_goes_on_after_the_catalog_lost_its_table(spark):
    where, table = new_location(spark, "restart"), new_name("restart")
    line = lambda i, part: spark.createDataFrame([(i, DAY, "SUCCESS", 7, part, 10)], LOG).write.mode("append").parquet(f"{where}/log")
    schema = spark.createDataFrame([], LOG).schema
    run = lambda: progress_stream(spark, f"{where}/log", schema, table, f"{where}/out", f"{where}/ck").first()
    line(1, 1)
    assert run().rows_loaded == 10
    spark.sql(f"DROP TABLE {table}")
    assert run().rows_loaded == 10
    spark.sql(f"DROP TABLE {table}")
    line(2, 2)
    assert (run().rows_loaded, run().chunks_succeeded) == (20, 2)


def test_replayed_state_survives_a_lost_catalog(spark):
    where, table = new_location(spark, "replay"), new_name("replay")
    base = spark.createDataFrame([("A", "1", None), ("B", "0", None)], "name string, value string, description string")
    events = "event_id long, event_ts timestamp_ntz, op string, name string, value string, job_name string, session_id long"
    event = lambda i, name: spark.createDataFrame([(i, DAY, "DONE", name, None, "j", 1)], events).write.mode("append").parquet(f"{where}/events")
    schema = spark.createDataFrame([], events).schema
    run = lambda: {r.name: r.value for r in replay_stream(spark, base, f"{where}/events", schema, table, f"{where}/out", f"{where}/ck").collect()}
    event(1, "b")
    assert run() == {"A": "1", "B": "1"}
    spark.sql(f"DROP TABLE {table}")
    event(2, "a")
    event(1, "b")
    assert run() == {"A": "2", "B": "1"}

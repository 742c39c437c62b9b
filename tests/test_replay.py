"""The keyed-state replay against a plain Python fold over the sorted events."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from bags import bag, diff
from brute import replay
from spanload.jobs.streams import param_event_replay_stream
from spanload.operators.replay import condense_events, replay_events
from spanload.sources.tables import read_table
from spanload.streaming.arrivals import arrivals_like, keep_arrivals
from spanload.workspace import new_location, new_name

T0 = dt.datetime(2026, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=m), op, name, value, "job", 1) for i, m, op, name, value in rows],
        "event_id long, event_ts timestamp_ntz, op string, name string, value string, job_name string, session_id long",
    )


def test_small_histories(spark):
    # Made-up keys and counter texts covering every operation and odd value.
    base_rows = [("A:COMPLETED", " 7 ", None), ("a:completed", "x", "d"), ("B", None, None), ("C", "", None),
                 (None, "5", None), ("D", "1", "keep")]
    base = spark.createDataFrame(base_rows, "name string, value string, description string")
    ev_rows = [
        (1, 5, "DONE", "a:Completed", None), (2, 1, "DONE", "A:COMPLETED", None),
        (3, 2, "ERROR", "b", None), (4, 3, "DONE", "b", None), (5, 4, "DONE", "c", None), (6, 6, "ERROR", "c", None),
        (7, 1, "RESET", "d", None), (8, 2, "DONE", "d", None), (9, 3, "SET", "d", " 41"), (10, 4, "DONE", "D", None),
        (11, 1, "SET", "new", None), (12, 2, "ERROR", "NEW", None), (13, 9, "RESET", "gone", None),
        (14, 1, "DONE", "fresh", None), (15, 2, "DONE", "fresh", None), (15, 2, "DONE", "fresh", None),
        (16, 3, "SET", "b", ""), (17, 0, "RESET", "A:completed", None),
    ]
    events = _events(spark, ev_rows)
    want = replay(base_rows, [(r[0], T0 + dt.timedelta(minutes=r[1]), r[2], r[3], r[4]) for r in ev_rows])
    got = replay_events(base, events.dropDuplicates(["event_id"])).collect()
    assert bag(got) == bag(want), diff(bag(got), bag(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    base = read_table(spark, root, "job_params")
    ev = read_table(spark, root, "param_events")
    want = replay(base.collect(), [tuple(r) for r in ev.select("event_id", "event_ts", "op", "name", "value").collect()])
    got = replay_events(base, ev.dropDuplicates(["event_id"])).collect()
    assert bag(got) == bag(want), diff(bag(got), bag(want))
    streamed = param_event_replay_stream(spark, root).collect()
    assert bag(streamed) == bag(want), diff(bag(streamed), bag(want))


def test_stream_over_several_batches_with_late_events(spark):
    from spanload.streaming.replay import replay_stream

    where = new_location(spark, "replay_test")
    base_rows = [("K", "5", None)]
    base = spark.createDataFrame(base_rows, "name string, value string, description string")
    batches = [
        [(1, 10, "DONE", "k", None), (2, 20, "DONE", "k", None)],
        [(3, 5, "SET", "k", "100"), (1, 10, "DONE", "k", None)],
        [(4, 15, "RESET", "K", None), (5, 1, "ERROR", "other", None)],
    ]
    seen = []
    table = new_name("state")
    schema = _events(spark, batches[0]).schema
    for rows in batches:
        _events(spark, rows).write.mode("append").parquet(f"{where}/in")
        seen += rows
        got = replay_stream(spark, base, f"{where}/in", schema, table, f"{where}/state", f"{where}/ck").collect()
        want = replay(base_rows, [(r[0], T0 + dt.timedelta(minutes=r[1]), r[2], r[3], r[4]) for r in seen])
        assert bag(got) == bag(want), diff(bag(got), bag(want))



def test_condensed_days_replay_like_all_their_events(spark):
    # Made-up histories: every order of operations, over counters that are numbers, blank, text or missing.
    draw = random.Random(5)
    base_rows = [("K1", "5", "d"), ("k2", None, None), ("K3", " ", None), ("K4", "text", None), ("K1", "9", None)]
    rows = [
        (i, draw.randrange(4 * 24 * 60), draw.choice(["DONE"] * 4 + ["ERROR"] * 2 + ["SET", "RESET"]), f"K{draw.randrange(60)}", draw.choice([None, "", "7", "x"]))
        for i in range(700)
    ]
    events = _events(spark, rows).withColumn("day", F.to_date("event_ts"))
    steps = condense_events(events, "name", "day")
    assert steps.where(F.size("steps") > 4).isEmpty()
    base = spark.createDataFrame(base_rows, "name string, value string, description string")
    got = replay_events(base, steps.select("name", F.inline("steps"))).collect()
    want = replay(base_rows, [(r[0], T0 + dt.timedelta(minutes=r[1]), r[2], r[3], r[4]) for r in rows])
    assert bag(got) == bag(want), diff(bag(got), bag(want))


def test_stream_reads_only_the_days_that_a_batch_touches(spark):
    where = new_location(spark, "arrivals_test")
    schema = "event_key string, event_day int, event_id long"
    keep_arrivals(spark.createDataFrame([("A", 1, 1), ("A", 2, 2), ("B", 2, 3)], schema), where, 0, "event_day")
    new = keep_arrivals(spark.createDataFrame([("A", 2, 4)], schema), where, 1, "event_day")
    found = arrivals_like(new, where, "event_day", "event_key", "event_day")
    assert sorted(r["event_id"] for r in found.collect()) == [2, 4]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_day,2), LessThanOrEqual(event_day,2)" in plan

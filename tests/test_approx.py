"""Approximate jobs checked against exact counts on the same tables."""

import math
import os
from collections import Counter

import pytest

from spanload.jobs import logs, planning
from spanload.plans.approx import heavy_hitters
from spanload.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_hot_keys_bounds(spark, root):
    src = read_table(spark, root, "txn_facts")
    exact = Counter(r[0] for r in src.select("account_id").collect() if r[0] is not None)
    total = sum(exact.values())
    got = {r["account_id"]: r["approx_rows"] for r in planning.approx_hot_keys(spark, root).collect()}
    for k, c in exact.items():
        if c >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.009 * total
        assert abs(est - exact[k]) <= 0.001 * total


def test_heavy_hitters_on_many_small_keys(spark):
    rows = [(i % 5000,) for i in range(40000)] + [(-1,)] * 3000
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r["k"]: r["approx_count"] for r in heavy_hitters(df, "k", 0.05, 0.001).collect()}
    assert set(got) == {-1} and abs(got[-1] - 3000) <= 43


def test_approx_range_plan_laws(spark, root):
    src = read_table(spark, root, "txn_facts")
    keys = Counter(r[0] for r in src.select("txn_id").collect() if r[0] is not None)
    total = sum(keys.values())
    plan = [tuple(r) for r in planning.approx_range_plan(spark, root).orderBy("part_num").collect()]
    assert 1 <= len(plan) <= 16 and [p[0] for p in plan] == list(range(1, len(plan) + 1))
    for i, (_, lo, hi, w) in enumerate(plan):
        assert lo <= hi and (i == 0 or lo > plan[i - 1][2])
        assert w == sum(c for k, c in keys.items() if lo <= k <= hi)
        heaviest = max(c for k, c in keys.items() if lo <= k <= hi)
        assert total / 16 - 0.01 * total <= w <= total / 16 + 0.01 * total + heaviest
    assert sum(p[3] for p in plan) == total


def test_distinct_accounts_within_five_percent(spark, root):
    src = read_table(spark, root, "txn_facts")
    plan = {r[0]: (r[1], r[2]) for r in planning.key_range_plan(spark, root).collect()}
    rows = src.select("txn_id", "account_id").collect()
    for r in planning.distinct_accounts_per_range(spark, root).collect():
        lo, hi = plan[r["part_num"]]
        mine = [x for x in rows if lo <= x[0] <= hi]
        exact = len({x[1] for x in mine if x[1] is not None})
        assert r["row_count"] == len(mine)
        assert abs(r["accounts"] - exact) <= 0.05 * exact


def test_latency_quantile_ranks(spark, root):
    lines = read_table(spark, root, "job_log").dropDuplicates(["log_id"]).where("level = 'SUCCESS' AND elapsed_ms IS NOT NULL")
    values = {}
    for r in lines.select("logger", "elapsed_ms").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in logs.chunk_latency_quantiles(spark, root).collect():
        vals = sorted(values[r["logger"]])
        m = len(vals)
        assert r["lines"] == m
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * m)


def test_large_integers_beside_nulls_stay_exact(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big,)] * 50 + [(None,)] * 5 + [(i,) for i in range(20)], "k long").coalesce(1)
    assert [tuple(r) for r in heavy_hitters(df, "k", 0.5, 0.01).collect()] == [(big, 50)]

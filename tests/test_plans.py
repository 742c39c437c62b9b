"""Range planning: the bucket cases, the two-phase running sums, and the laws of a plan."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from spanload.functions.exact import bucket_of
from spanload.plans.assign import assign_ranges, cross_segments
from spanload.plans.ranges import (
    KeyProfile,
    RangePlan,
    balanced_buckets,
    plan_block_ranges,
    range_bounds,
    running_weight,
)

EXTENT_CASES = [
    ("exact boundary", 2, [(1, 0, 8), (1, 8, 8), (1, 16, 8), (1, 24, 8)], {0: ((1, 0), (1, 15), 16), 1: ((1, 16), (1, 31), 16)}),
    (
        "several files, unsorted",
        3,
        [(2, 128, 8), (1, 256, 8), (1, 128, 8), (2, 512, 16), (3, 0, 8)],
        {0: ((1, 128), (1, 263), 16), 1: ((2, 128), (2, 135), 8), 2: ((2, 512), (3, 7), 24)},
    ),
    ("one heavy unit", 4, [(1, 0, 8), (1, 8, 8), (1, 16, 128), (1, 144, 16)], {0: ((1, 0), (1, 15), 16), 3: ((1, 16), (1, 159), 144)}),
    ("fewer units than n", 16, [(1, 0, 8), (1, 8, 8)], {7: ((1, 0), (1, 7), 8), 15: ((1, 8), (1, 15), 8)}),
    ("one unit", 4, [(1, 0, 8)], {3: ((1, 0), (1, 7), 8)}),
]


@pytest.mark.parametrize("label,n,units,expected", EXTENT_CASES, ids=[c[0] for c in EXTENT_CASES])
def test_extent_buckets(spark, label, n, units, expected):
    df = spark.createDataFrame(units, "file int, start long, w long")
    b = balanced_buckets(df, ["file", "start"], "w", n)
    bounds = range_bounds(b, ["file", "start"], "w", F.col("start") + F.col("w") - 1).collect()
    got = {r["grp"]: ((r["lo"][0], r["lo"][1]), (r["hi"][0], r["hi"][1]), r["weight"]) for r in bounds}
    assert got == expected
    plan = plan_block_ranges(
        df.withColumnRenamed("file", "relative_fno").withColumnRenamed("start", "block_id").withColumnRenamed("w", "blocks"),
        n,
        partition_by=(),
    ).collect()
    assert sorted(r["part_num"] for r in plan) == list(range(1, len(expected) + 1))


def test_bucket_formula_matches_truncated_division():
    rnd = random.Random(5)
    for _ in range(20000):
        total = rnd.randint(1, 10**6)
        cum = rnd.randint(0, total)
        n = rnd.randint(1, 64)
        exact = (cum * 100 - 1) * n / (100 * total)
        assert bucket_of(cum, total, n) == max(int(exact), 0)


def test_grouped_running_weight_equals_global_window(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(1, 4), rnd.randint(0, 300), rnd.randint(0, 9)) for g in "abc" for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, f int, b int, w long")
    got = {
        (r["g"], r["f"], r["b"], r["w"], r["cum"], r["total"])
        for r in running_weight(df, ["f", "b"], "w", "g").collect()
    }
    want = set()
    for g in "abc":
        mine = [r for r in rows if r[0] == g]
        total = sum(r[3] for r in mine)
        for r in mine:
            cum = sum(x[3] for x in mine if (x[1], x[2]) <= (r[1], r[2]))
            want.add((g, r[1], r[2], r[3], cum, total))
    assert got == want


def _check_laws(plan: RangePlan, pairs, n):
    keys = [k for k, _ in pairs if k is not None]
    units = {}
    for k, w in pairs:
        if k is not None:
            units[k] = units.get(k, 0) + w
    total = sum(units.values())
    assert plan.k <= n
    assert plan.total == total
    prev = None
    for part, lo, hi, w in plan.ranges:
        assert lo <= hi and (prev is None or lo > prev)
        prev = hi
        heaviest = max(v for k, v in units.items() if lo <= k <= hi)
        assert w <= total / n + heaviest
    for k in keys:
        assert sum(1 for _, lo, hi, _ in plan.ranges if lo <= k <= hi) == 1


pairs_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-50, 400)), st.integers(0, 40)), min_size=0, max_size=120
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=pairs_strategy, n=st.integers(1, 12), per_zone=st.sampled_from([1, 5, 1000]))
def test_plan_matches_brute_force(spark, pairs, n, per_zone):
    df = spark.createDataFrame(pairs, "k int, w long")
    profile = KeyProfile(df, "k", "w", zones=16, rows_per_zone=per_zone)
    plan = profile.plan(n)
    assert list(plan.ranges) == brute.plan(pairs, n)
    _check_laws(plan, pairs, n)
    approx = profile.approx_plan(n)
    assert approx.k <= n and approx.total == plan.total


def test_hot_key_is_never_split(spark):
    rows = [(7, 1)] * 400 + [(k, 1) for k in range(100)]
    df = spark.createDataFrame(rows, "k int, w long")
    plan = KeyProfile(df, "k", "w", rows_per_zone=10).plan(8)
    holding = [r for r in plan.ranges if r[1] <= 7 <= r[2]]
    assert len(holding) == 1 and holding[0][3] >= 400
    assert list(plan.ranges) == brute.plan(rows, 8)


def test_zero_weights_and_empty_input(spark):
    zero = spark.createDataFrame([(1, 0), (2, 0), (3, 5)], "k int, w long")
    assert list(KeyProfile(zero, "k", "w").plan(4).ranges) == brute.plan([(1, 0), (2, 0), (3, 5)], 4)
    all_zero = spark.createDataFrame([(1, 0), (2, 0)], "k int, w long")
    assert list(KeyProfile(all_zero, "k", "w").plan(4).ranges) == [(1, 1, 2, 0)]
    empty = spark.createDataFrame([], "k int, w long")
    assert KeyProfile(empty, "k", "w").plan(4).ranges == ()


def test_negative_weights_and_bad_n_are_rejected(spark):
    df = spark.createDataFrame([(1, -1)], "k int, w long")
    with pytest.raises(ValueError):
        KeyProfile(df, "k", "w")
    ok = spark.createDataFrame([(1, 1)], "k int, w long")
    with pytest.raises(ValueError):
        KeyProfile(ok, "k", "w").plan(0)


def test_string_and_timestamp_keys(spark):
    words = [("b",), ("a",), ("c",), ("a",), (None,), ("d",)]
    df = spark.createDataFrame(words, "k string")
    plan = KeyProfile(df, "k", rows_per_zone=2).plan(2)
    assert list(plan.ranges) == brute.plan([(w[0], 1) for w in words], 2)
    ts = spark.createDataFrame([(i,) for i in range(50)], "i int").select(
        F.timestamp_seconds(F.col("i") * 3600).cast("timestamp_ntz").alias("t")
    )
    assert KeyProfile(ts, "t", rows_per_zone=5).plan(5).total == 50


def test_assignment_gives_zero_to_nulls_and_gaps(spark):
    plan = RangePlan("k", spark.createDataFrame([], "k int").schema["k"].dataType, ((1, 0, 9, 3), (2, 20, 29, 2)))
    df = spark.createDataFrame([(None,), (-1,), (0,), (9,), (15,), (20,), (29,), (30,)], "k int")
    got = [(r["k"], r["part_num"]) for r in assign_ranges(df, plan, "k").collect()]
    assert got == [(None, 0), (-1, 0), (0, 1), (9, 1), (15, 0), (20, 2), (29, 2), (30, 0)]
    with pytest.raises(ValueError):
        RangePlan("k", plan.dtype, ((1, 0, 10, 1), (2, 5, 20, 1))).check()


def test_cross_segments_pairs_each_segment_with_each_range(spark):
    plan = RangePlan("k", spark.createDataFrame([], "k int").schema["k"].dataType, ((1, 0, 9, 3), (2, 20, 29, 2)))
    segs = spark.createDataFrame([("x",), ("y",), ("x",)], "s string")
    got = sorted((r["s"], r["part_num"]) for r in cross_segments(plan, segs, ["s"]).collect())
    assert got == [("x", 1), ("x", 2), ("y", 1), ("y", 2)]


@pytest.mark.parametrize("n", [1, 3, 7, 16])
def test_oversized_boundary_zones_are_split_level_by_level(spark, n):
    rows = [(k % 997, 1 + k % 5) for k in range(3000)] + [(500, 1)] * 900 + [(None, 4)] * 7
    df = spark.createDataFrame(rows, "k int, w long")
    profile = KeyProfile(df, "k", "w", zones=4, rows_per_zone=3)
    assert list(profile.plan(n).ranges) == brute.plan(rows, n)
    if n > 1:
        assert profile._splits  # boundary zones of ~1000 rows were split before the exact pass
        assert any(len(sub) > 1 for sub in profile._splits.values())
    assert list(profile.plan(n).ranges) == brute.plan(rows, n)  # splits are reused


def test_string_boundary_zones_are_split(spark):
    words = [(f"w{i % 211:04d}",) for i in range(1500)] + [("hot",)] * 400 + [(None,)] * 3
    df = spark.createDataFrame(words, "k string")
    profile = KeyProfile(df, "k", zones=4, rows_per_zone=5)
    assert list(profile.plan(6).ranges) == brute.plan([(w[0], 1) for w in words], 6)
    assert any(len(sub) > 1 for sub in profile._splits.values())


@pytest.mark.parametrize("rows", [100, 20_000])
def test_approximate_ranges_are_balanced_at_any_size(spark, rows):
    plan = KeyProfile(spark.range(rows), "id").approx_plan(16)
    assert plan.k == 16 and plan.total == rows
    assert plan.max_weight <= rows / 16 + max(1, rows * 0.01)

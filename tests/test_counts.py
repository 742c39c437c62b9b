"""Comparing many range counts at once gives what planning each of them gives."""

import random

import pytest

from spanload.plans.counts import compare_counts
from spanload.plans.ranges import KeyProfile


@pytest.mark.parametrize("rows_per_zone", [40, 1_000_000])
def test_equals_planning_each_count(spark, rows_per_zone):
    draw = random.Random(4)
    rows = [(draw.randrange(150),) for _ in range(300)] + [(77,)] * 120 + [(None,)] * 9
    profile = KeyProfile(spark.createDataFrame(rows, "k int"), "k", rows_per_zone=rows_per_zone)
    assert len(profile.zones) > 1 or rows_per_zone > 40
    got = {r.n: (r.ranges, r.max_weight) for r in compare_counts(profile, 1, 500).collect()}
    assert sorted(got) == list(range(1, 501))
    for n in [1, 3, 7, 60, 420]:
        plan = profile.plan(n)
        assert got[n] == (plan.k, plan.max_weight), n


def test_weights_beyond_32_bits_and_text_keys(spark):
    rows = [(f"k{i:03}", 10**15 + i) for i in range(60)]
    profile = KeyProfile(spark.createDataFrame(rows, "k string, size long"), "k", "size", rows_per_zone=20)
    got = {r.n: (r.ranges, r.max_weight) for r in compare_counts(profile, 5, 7).collect()}
    assert got == {n: (profile.plan(n).k, profile.plan(n).max_weight) for n in range(5, 8)}


def test_no_keys_and_no_counts(spark):
    empty = KeyProfile(spark.createDataFrame([(None,)], "k int"), "k")
    assert compare_counts(empty, 1, 9).collect() == []
    assert compare_counts(KeyProfile(spark.range(5), "id"), 7, 6).collect() == []

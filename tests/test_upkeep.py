"""History, late columns, related copies, changed ranges, linked sources and superseded requests, against plain versions."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanload.functions.exact import add_to_integer
from spanload.operators.history import backfill, version_history
from spanload.operators.keyed import accumulate_by_key
from spanload.operators.subset import Reference, broken_references, copy_related
from spanload.sources.tables import scan_ranges

DAY = dt.datetime(2026, 1, 1)
REQUESTS = (
    "request_id long, requested_at timestamp_ntz, proc string, source_table string, target_table string, db_link string, "
    "parallel int, filter_text string, expar boolean, num_tests int, part_num int"
)


def test_counters_of_any_length(spark):
    draw = random.Random(1)
    values = [0, 7, -1, -5, 10**37 - 1, 10**38 - 1, -(10**38), -(10**40), 10**60 - 1, 10**59, -(10**59) - 3]
    values += [draw.choice([1, -1]) * draw.randrange(10 ** draw.choice([5, 37, 38, 39, 55, 80])) for _ in range(200)]
    counts = [1, 3, 10**18 - 1, 12345]
    rows = [(f" {v} " if i % 2 else f"{v:+}", c, str(v + c)) for i, v in enumerate(values) for c in counts]
    got = spark.createDataFrame(rows, "v string, c long, want string").select(add_to_integer(F.col("v"), F.col("c")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_long_counters_are_counted_up(spark):
    table = spark.createDataFrame([("a", "9" * 38), ("b", "9" * 39), ("c", "x")], "name string, value string")
    events = spark.createDataFrame([("A",), ("b",), ("B",), ("c",)], "name string")
    assert {r.name: r.value for r in accumulate_by_key(table, events).collect()} == {"a": "1" + "0" * 38, "b": "1" + "0" * 38 + "1", "c": "x"}


def plain_history(rows):
    """Walks each key's states in order of time."""
    out, by_key = [], {}
    for key, at, *values in rows:
        by_key.setdefault(key, {}).setdefault(at, set()).add(tuple(values))
    for key, states in by_key.items():
        begun = []
        for at in sorted(states):
            if not begun or begun[-1][1] != states[at]:
                begun.append((at, states[at]))
        for i, (at, values) in enumerate(begun):
            out += [(key, *v, at, begun[i + 1][0] if i + 1 < len(begun) else None) for v in values]
    return Counter(out)


def test_history(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(30), draw.randrange(6), draw.choice(["a", "A", None, ""]), draw.choice([1, None])) for _ in range(400)]
    df = spark.createDataFrame(rows + rows[:50], "id long, at int, name string, n int")
    assert Counter(map(tuple, version_history(df, "id", "at", ["name", "n"]).collect())) == plain_history(rows)


def test_backfilled_columns_need_agreement(spark):
    source = [
        (1, 1, ["old"], (1,)), (1, 2, ["x"], (1,)), (1, 2, ["x"], (None,)), (2, 1, [], None), (3, 1, None, (None,)), (3, 1, [], (None,)),
        (4, 5, None, None), (4, 5, None, None), (5, 1, ["a", "b"], None), (5, 1, ["b", "a"], None),
    ]
    old = spark.createDataFrame([(i, "v") for i in (1, 1, 2, 3, 4, 5, 6, None)], "id long, v string")
    new = spark.createDataFrame(source, "id long, at int, tags array<string>, attrs struct<n:int>")
    got = backfill(old, new, "id", "at", ["tags", "attrs", "at"])
    assert got.columns == ["id", "v", "tags", "attrs", "at"]
    found = sorted(((r.id, r.tags, r.attrs and tuple(r.attrs), r.at) for r in got.collect()), key=str)
    want = [(1, ["x"], None, 2), (1, ["x"], None, 2), (2, [], None, 1), (3, None, (None,), 1), (4, None, None, 5), (5, None, None, 1), (6, None, None, None), (None, None, None, None)]
    assert found == sorted(want, key=str)


def test_related_rows_are_copied_and_lost_ones_found(spark):
    tables = {
        "orders": spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 99)], "o long, c long"),
        "items": spark.createDataFrame([(1, 7), (1, 7), (2, 8), (None, 7)], "o long, p long"),
        "customers": spark.createDataFrame([(10, 1), (11, 2), (12, 1)], "c long, n long"),
        "parts": spark.createDataFrame([(7, "x"), (8, "y")], "p long, name string"),
        "nations": spark.createDataFrame([(1, "n"), (2, "m")], "n long, name string"),
    }
    parts = [Reference("items", "o", "orders", "o")]
    references = [Reference("orders", "c", "customers", "c"), Reference("items", "p", "parts", "p"), Reference("customers", "n", "nations", "n")]
    copies = copy_related(tables, "orders", tables["orders"].where("o <> 2"), parts, references)
    assert {n: sorted(map(tuple, c.collect()), key=str) for n, c in copies.items()} == {
        "orders": [(1, 10), (3, None), (4, 99)], "items": [(1, 7), (1, 7)], "customers": [(10, 1)], "parts": [(7, "x")], "nations": [(1, "n")],
    }
    assert broken_references(tables, copies, parts + references) == {}
    copies["parts"] = copies["parts"].limit(0)
    assert broken_references(tables, copies, parts + references) == {references[1]: 2}


def request(i, proc="RUN", link=None, parallel=2, text=None, target="S.T", expar=None, tests=None, part=None):
    return (i, DAY + dt.timedelta(i), proc, "S.SRC", target, link, parallel, text, expar, tests, part)


def test_open_ranges_reach_the_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "t"))
    df = scan_ranges(spark.read.parquet(str(tmp_path / "t")), "id", [(3, 5), (90, 91)])
    assert sorted(r.id for r in df.collect()) == [3, 4, 5, 90, 91]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,3)" in plan.split("PushedFilters")[1]
    assert scan_ranges(df, "id", []).count() == 0

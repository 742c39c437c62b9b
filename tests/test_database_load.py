"""Loading a table from another database, with a stand-in for Spark's JDBC reader that answers from a DataFrame."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bags import bag
from spanload.load.database import load_database_table
from spanload.sinks.tables import create_target
from spanload.workspace import new_location, new_name

ROWS = [(None, "none", 1), (-4, "below", 2), *[(i, f"n{i}", i) for i in range(40)], *[(7, "hot", i) for i in range(30)]]


@pytest.fixture
def database(spark, monkeypatch):
    """Tables by name, and the calls that read them."""
    tables, calls = {}, []

    def jdbc(reader, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        calls.append({"url": url, "column": column, "predicates": predicates, "properties": properties})
        rows = tables[table]
        if predicates is None:
            return rows
        return reduce(DataFrame.union, [rows.where(p).coalesce(1) for p in predicates])

    monkeypatch.setattr(type(spark.read), "jdbc", jdbc)
    return tables, calls


def _target(spark, key="long"):
    schema = spark.createDataFrame([], f"K {key}, name string, row_id string").schema
    target = new_name("from_database")
    create_target(spark, target, schema, new_location(spark, "from_database"))
    return target


@pytest.mark.parametrize("mode", ["append", "exchange"])
def test_every_row_lands_once_in_the_partition_of_its_range(spark, database, mode):
    tables, calls = database
    tables["facts"] = spark.createDataFrame(ROWS, "k long, name string, other int")
    target = _target(spark)
    for _ in range(2):  # a second load replaces the first
        done = load_database_table(spark, "jdbc:x", "facts", target, "K", 4, mode, "other < 25", {"user": "u"}, quote="`")
    wanted = [(k, name) for k, name, other in ROWS if other < 25]
    landed = spark.table(target).collect()
    assert done.rows_written == len(wanted)
    assert bag([(r["K"], r["name"]) for r in landed]) == bag(wanted)
    part = {k: p for p, lo, hi, _ in done.plan.ranges for k in range(lo, hi + 1)}
    assert all(r["part_num"] == part.get(r["K"], 0) for r in landed)
    assert len(calls[-1]["predicates"]) == done.plan.k + 1
    assert all(c["url"] == "jdbc:x" and c["properties"] == {"user": "u"} for c in calls)


def test_keys_that_arrive_after_the_plan_go_to_partition_0(spark, database, monkeypatch):
    from spanload.load import database as module

    tables, _ = database
    tables["facts"] = spark.createDataFrame(ROWS, "k long, name string, other int")
    plan_first = module.plan_jdbc

    def then_grow(*args):
        plan = plan_first(*args)
        tables["facts"] = tables["facts"].union(spark.createDataFrame([(999, "new", 0)], tables["facts"].schema))
        return plan

    monkeypatch.setattr(module, "plan_jdbc", then_grow)
    target = _target(spark)
    load_database_table(spark, "jdbc:x", "facts", target, "k", 3, quote="`")
    assert spark.table(target).count() == len(ROWS) + 1
    assert {r["K"] for r in spark.table(target).where("part_num = 0").collect()} == {None, 999}


def test_text_keys_are_read_in_one_piece(spark, database):
    tables, calls = database
    tables["names"] = spark.createDataFrame([(c, c) for c in "aBbAcC"] + [(None, "x")], "k string, name string")
    target = _target(spark, "string")
    done = load_database_table(spark, "jdbc:x", "names", target, "k", 3)
    assert done.plan.k == 3 and spark.table(target).count() == 7
    assert all(c["predicates"] is None for c in calls)


def test_a_wrong_filter_keeps_the_old_rows_and_an_empty_table_replaces_them(spark, database):
    tables, _ = database
    tables["facts"] = spark.createDataFrame(ROWS, "k long, name string, other int")
    target = _target(spark)
    load_database_table(spark, "jdbc:x", "facts", target, "k", 3, quote="`")
    with pytest.raises(Exception, match="nothing_like_it"):
        load_database_table(spark, "jdbc:x", "facts", target, "k", 3, predicate="nothing_like_it = 1", quote="`")
    assert spark.table(target).where(F.col("K") == 7).count() == 31
    tables["facts"] = tables["facts"].limit(0)
    assert load_database_table(spark, "jdbc:x", "facts", target, "k", 3, quote="`").rows_written == 0
    assert spark.table(target).isEmpty()

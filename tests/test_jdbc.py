"""The predicates of a ranged JDBC read cover every row exactly once."""

from pyspark.sql import functions as F

from spanload.plans.ranges import KeyProfile
from spanload.sources.jdbc import range_predicates, sql_literal


def test_predicates_partition_the_rows(spark):
    rows = [(None,), (-5,), (0,), (3,), (3,), (10,), (11,), (12,), (40,), (41,), (100,)]
    df = spark.createDataFrame(rows, "k long")
    plan = KeyProfile(df.where(F.col("k").between(0, 41)), "k").plan(3)
    preds = range_predicates(plan, "k", quote="`")
    assert len(preds) == plan.k + 1
    total = 0
    seen = []
    for p in preds:
        part = [r[0] for r in df.where(p).collect()]
        total += len(part)
        seen += part
    assert total == len(rows)
    assert sorted(seen, key=lambda v: (v is not None, v)) == sorted([r[0] for r in rows], key=lambda v: (v is not None, v))


def test_literals_are_quoted():
    assert sql_literal("it's") == "'it''s'"
    assert sql_literal(5) == "5"

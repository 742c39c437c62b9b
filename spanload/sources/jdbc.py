"""Ranged extracts from a JDBC database: one database read per planned range,
plus one for rows whose key is NULL or lies in no range, so no row is lost or
read twice.

Spark's own ``numPartitions`` split uses equal-width strides of the key; here
the ranges come from a balanced plan, so each read moves about the same
number of rows even when the key is skewed.
"""

from __future__ import annotations

import datetime as dt
import decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.plans.ranges import KeyProfile, RangePlan


def sql_literal(value: Any) -> str:
    """A SQL literal for a range bound."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, decimal.Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("'", "''")
    return f"'{text}'"


def range_predicates(plan: RangePlan, column: str, quote: str = '"') -> list[str]:
    """WHERE clauses for a partitioned JDBC read: one per range, both ends
    included, and a last one for NULL keys and keys in the gaps of the plan."""
    plan.check()
    col = f"{quote}{column}{quote}"
    preds = [f"{col} >= {sql_literal(lo)} AND {col} <= {sql_literal(hi)}" for _, lo, hi, _ in plan.ranges]
    outside = [f"{col} IS NULL"]
    if plan.ranges:
        outside.append(f"{col} < {sql_literal(plan.ranges[0][1])}")
        for (_, _, hi, _), (_, lo, _, _) in zip(plan.ranges, plan.ranges[1:]):
            outside.append(f"({col} > {sql_literal(hi)} AND {col} < {sql_literal(lo)})")
        outside.append(f"{col} > {sql_literal(plan.ranges[-1][2])}")
    preds.append(" OR ".join(outside))
    return preds


def plan_jdbc(
    spark: SparkSession, url: str, table: str, key: str, n: int, properties: dict[str, str], parallel: int = 16
) -> RangePlan:
    """A balanced plan of ``key`` for a JDBC table. The key column alone is read,
    split into ``parallel`` equal-width strides between its pushed-down
    minimum and maximum, and profiled in Spark."""
    whole = spark.read.jdbc(url, table, properties=properties).select(key)
    lo, hi = whole.agg(F.min(key), F.max(key)).first()
    if lo is None or not can_stride(whole.schema[key].dataType):
        return KeyProfile(whole, key).plan(n)
    strides = spark.read.jdbc(
        url, table, column=key, lowerBound=str(lo), upperBound=str(hi), numPartitions=parallel, properties=properties
    )
    return KeyProfile(strides.select(key), key).plan(n)


def can_stride(dtype: T.DataType) -> bool:
    """Whether Spark can split a JDBC read into strides of a key of this type; text is read in one piece."""
    return isinstance(dtype, (T.NumericType, T.DateType, T.TimestampType))


def can_chunk(plan: RangePlan) -> bool:
    """Whether a database finds each key in just one range of the plan. It may order text
    otherwise than Spark, for instance without regard to case, and would then read rows twice."""
    return not isinstance(plan.dtype, T.StringType)


def scan_chunked(
    spark: SparkSession, url: str, table: str, key: str, plan: RangePlan, properties: dict[str, str], quote: str = '"'
) -> DataFrame:
    """The whole table, read with one task per planned range plus one for the rest; in one piece if the key is text."""
    if not can_chunk(plan):
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(plan, key, quote), properties=properties)

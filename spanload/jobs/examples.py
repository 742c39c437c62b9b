"""Loads and plans on the shared order tables, showing the loader on data that
is not the transaction source: balanced copies, list partitions and work lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.jobs.planning import _plan_sql
from spanload.load.jobs import copy_table
from spanload.operators.shaping import filter_rows
from spanload.plans.assign import cross_segments, range_lookup
from spanload.plans.ranges import KeyProfile, resolve_column, size_profile
from spanload.sinks.tables import PART, write_list_partitioned
from spanload.sources.tables import read_table, scan_source
from spanload.workspace import new_name


def returned_lineitems_copy(spark: SparkSession, root: str) -> DataFrame:
    """The returned line items copied into 8 balanced l_orderkey ranges (planned on
    all line items), with what landed in each partition."""
    li = read_table(spark, root, "lineitem")
    return copy_table(li, new_name("lineitem_returns"), "l_orderkey", 8, "append", "l_returnflag = 'R'").audit


RETURNED_LINEITEMS_COPY_SQL = f"""
WITH p AS ({_plan_sql('l_orderkey', 8, table='lineitem')})
SELECT p.part_num, p.lo, p.hi, p.weight,
  (SELECT count(*) FROM lineitem t WHERE t.l_returnflag = 'R' AND t.l_orderkey BETWEEN p.lo AND p.hi)::BIGINT AS rows_loaded
FROM p
"""


def orders_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """4 ranges of the unique o_orderkey."""
    return KeyProfile(read_table(spark, root, "orders"), "o_orderkey").plan(4).to_df(spark)


ORDERS_RANGE_PLAN_SQL = _plan_sql("o_orderkey", 4, table="orders")


def documents_size_plan(spark: SparkSession, root: str) -> DataFrame:
    """4 doc_id ranges balanced on n_chars, so chunks hold about equal text."""
    return KeyProfile(read_table(spark, root, "documents"), "doc_id", "n_chars").plan(4).to_df(spark)


DOCUMENTS_SIZE_PLAN_SQL = _plan_sql("doc_id", 4, "n_chars", table="documents")


def lineitem_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per l_orderkey, the units that line item plans are cut from."""
    return size_profile(read_table(spark, root, "lineitem"), "l_orderkey")


LINEITEM_SIZE_PROFILE_SQL = "SELECT l_orderkey, count(*)::BIGINT AS weight FROM lineitem GROUP BY 1"


def orders_status_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Orders per range of a 4-range o_orderkey plan under an OR filter, applied
    apart from the range condition so no chunk picks up other chunks' rows."""
    orders = read_table(spark, root, "orders")
    plan = KeyProfile(orders, "o_orderkey").plan(4)
    kept = filter_rows(orders, "o_orderstatus = 'F' OR o_orderstatus = 'P'")
    return kept.groupBy(range_lookup(F.col("o_orderkey"), plan).alias(PART)).agg(F.count(F.lit(1)).alias("rows"))


ORDERS_STATUS_CHUNKS_SQL = f"""
SELECT p.part_num, count(*)::BIGINT AS rows FROM orders o JOIN ({_plan_sql('o_orderkey', 4, table='orders')}) p
  ON o.o_orderkey BETWEEN p.lo AND p.hi WHERE o.o_orderstatus = 'F' OR o.o_orderstatus = 'P' GROUP BY 1
"""


def events_user_partitions(spark: SparkSession, root: str) -> DataFrame:
    """events written list-partitioned on user_id 1..32 (others in 0), counted per partition."""
    name = new_name("events_by_user")
    write_list_partitioned(read_table(spark, root, "events"), name, "user_id")
    return spark.table(name).groupBy(PART).agg(F.count(F.lit(1)).alias("row_count"))


EVENTS_USER_PARTITIONS_SQL = """
SELECT (CASE WHEN user_id BETWEEN 1 AND 32 THEN user_id ELSE 0 END)::INT AS part_num, count(*)::BIGINT AS row_count
FROM events GROUP BY 1
"""


def orders_status_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Every o_orderstatus value paired with every range of a 4-range o_orderkey plan."""
    orders = read_table(spark, root, "orders")
    plan = KeyProfile(orders, "o_orderkey").plan(4)
    return cross_segments(plan, orders, ["o_orderstatus"])


ORDERS_STATUS_WORK_LIST_SQL = f"""
SELECT s.o_orderstatus, p.* FROM (SELECT DISTINCT o_orderstatus FROM orders) s, ({_plan_sql('o_orderkey', 4, table='orders')}) p
"""


#: The order tables with the key that each is split by.
SCHEMA_KEYS = {
    "region": "r_regionkey",
    "nation": "n_nationkey",
    "customer": "c_custkey",
    "supplier": "s_name",
    "part": "p_name",
    "orders": "o_orderdate",
    "lineitem": "l_shipdate",
}


def order_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All order tables copied by name, each in up to 16 balanced ranges of its own key, with
    the rows per partition of the written tables."""
    found = {t: scan_source(spark, t, {"path": f"{root}/{t}.parquet"}) for t in SCHEMA_KEYS}
    keys = {t: resolve_column(found[t], k) for t, k in SCHEMA_KEYS.items()}
    counts = []
    for table, df in found.items():
        target = new_name(f"{table}_copy")
        copy_table(df, target, keys[table], 16)
        counts.append(spark.table(target).groupBy(F.lit(table).alias("table_name"), PART).agg(F.count(F.lit(1)).alias("rows_loaded")))
    return reduce(DataFrame.union, counts)


ORDER_SCHEMA_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, part_num, weight AS rows_loaded FROM ({_plan_sql(k, 16, table=t)})
    UNION ALL SELECT '{t}', 0, count(*)::BIGINT FROM {t} WHERE {k} IS NULL HAVING count(*) > 0"""
    for t, k in SCHEMA_KEYS.items()
)

"""Planning jobs on the source fact table: balanced key ranges, their skew, and
where each row lands."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.functions.exact import utf8_bytes
from spanload.plans.assign import range_lookup
from spanload.plans.approx import heavy_hitters
from spanload.plans.counts import compare_counts
from spanload.plans.ranges import KeyProfile
from spanload.sources.tables import read_table

# Shared SQL pieces: units of a key, the bucket of each unit, and ranges numbered 1..k.
_PLAN_SQL = """
WITH u AS (
  SELECT {key} AS k, sum({weight})::BIGINT AS w FROM {table} WHERE {key} IS NOT NULL GROUP BY 1),
c AS (SELECT k, w, sum(w) OVER (ORDER BY k) AS cum, sum(w) OVER () AS total FROM u),
g AS (SELECT k, w, CASE WHEN total = 0 THEN 0
        ELSE greatest(((100 * cum::HUGEINT - 1) * {n}) // (100 * total::HUGEINT), 0) END AS grp FROM c),
p AS (SELECT grp, min(k) AS lo, max(k) AS hi, sum(w)::BIGINT AS weight FROM g GROUP BY grp)
SELECT (row_number() OVER (ORDER BY grp))::INT AS part_num, lo, hi, weight FROM p
"""


def _plan_sql(key: str, n: int, weight: str = "1", table: str = "txn_facts") -> str:
    return _PLAN_SQL.format(key=key, n=n, weight=weight, table=table)


def txn_facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_facts")


def key_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """16 ranges of txn_id, one weight per row."""
    return KeyProfile(txn_facts(spark, root), "txn_id").plan(16).to_df(spark)


KEY_RANGE_PLAN_SQL = _plan_sql("txn_id", 16)


def weighted_key_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """32 ranges of txn_id balanced on the UTF-8 bytes of memo, so chunks move about equal bytes."""
    src = txn_facts(spark, root)
    return KeyProfile(src, "txn_id", utf8_bytes(F.col("memo"))).plan(32).to_df(spark)


WEIGHTED_KEY_RANGE_PLAN_SQL = _plan_sql("txn_id", 32, "coalesce(strlen(memo), 0)")


def hot_account_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """16 ranges of the skewed account_id; the hot account forms one oversized range."""
    return KeyProfile(txn_facts(spark, root), "account_id").plan(16).to_df(spark)


HOT_ACCOUNT_RANGE_PLAN_SQL = _plan_sql("account_id", 16)


def range_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """How uneven account_id plans are for n = 8, 16, 32, 64 (one profile, four cuts)."""
    profile = KeyProfile(txn_facts(spark, root), "account_id")
    rows = []
    for n in (8, 16, 32, 64):
        plan = profile.plan(n)
        total = profile.total
        ideal = total / n
        max_w = plan.max_weight
        skew = None if total == 0 or max_w is None else max_w / ideal
        rows.append((n, plan.k, total, max_w, float(ideal), skew))
    schema = "n int, ranges int, total bigint, max_weight bigint, ideal double, skew double"
    return spark.createDataFrame(rows, schema)


RANGE_SKEW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT {n}::INT AS n, count(*)::INT AS ranges,
      (SELECT count(account_id) FROM txn_facts)::BIGINT AS total, max(weight)::BIGINT AS max_weight,
      (SELECT count(account_id) FROM txn_facts) / {n} AS ideal,
      max(weight) / ((SELECT count(account_id) FROM txn_facts) / {n}) AS skew
    FROM ({_plan_sql('account_id', n)})"""
    for n in (8, 16, 32, 64)
)


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts heavier than total / 16: they cannot fit a balanced chunk of a 16-range plan."""
    src = txn_facts(spark, root).where(F.col("account_id").isNotNull())
    total = src.count()
    counts = src.groupBy("account_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") * 16 > F.lit(total)).select(
        "account_id", "row_count", (F.col("row_count") / F.lit(total)).cast("double").alias("share")
    )


HOT_KEY_REPORT_SQL = """
SELECT account_id, count(*)::BIGINT AS row_count, count(*) / (SELECT count(account_id) FROM txn_facts) AS share
FROM txn_facts WHERE account_id IS NOT NULL GROUP BY 1
HAVING count(*) * 16 > (SELECT count(account_id) FROM txn_facts)
"""


def min_ranges_for_cap(spark: SparkSession, root: str, cap: int = 65000, max_n: int = 1024) -> DataFrame:
    """The smallest n (up to max_n) whose txn_id plan keeps every range at most ``cap`` rows.

    No n below ceil(total / cap) can succeed, since some range weighs at least total / n.
    Even weights need few more than that, so the next 32 are compared in one pass, and all
    others in a second one, however far the answer lies from the bound.
    """
    profile = KeyProfile(txn_facts(spark, root), "txn_id")
    schema = "n_ranges int, ranges int, max_weight bigint"
    if profile.total == 0:
        return spark.createDataFrame([(1, 0, None)], schema)
    least = math.ceil(profile.total / cap)
    for first, last in ((least, min(least + 31, max_n)), (least + 32, max_n)):
        best = compare_counts(profile, first, last).where(F.col("max_weight") <= cap).orderBy("n").first()
        if best:
            return spark.createDataFrame([tuple(best)], schema)
    return spark.createDataFrame([(None, None, None)], schema)


MIN_RANGES_FOR_CAP_SQL = f"""
WITH u AS (SELECT txn_id AS k, count(*)::BIGINT AS w FROM txn_facts WHERE txn_id IS NOT NULL GROUP BY 1),
c AS (SELECT k, w, sum(w) OVER (ORDER BY k) AS cum, sum(w) OVER () AS total FROM u),
ns AS (SELECT range::INT AS n FROM range(1, 1025)),
g AS (SELECT n, greatest(((100 * cum::HUGEINT - 1) * n) // (100 * total::HUGEINT), 0) AS grp, w FROM c, ns),
p AS (SELECT n, grp, sum(w) AS weight FROM g GROUP BY n, grp),
s AS (SELECT n, count(*)::INT AS ranges, max(weight)::BIGINT AS max_weight FROM p GROUP BY n),
best AS (SELECT * FROM s WHERE max_weight <= 65000 ORDER BY n LIMIT 1)
SELECT n AS n_ranges, ranges, max_weight FROM best
UNION ALL SELECT NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM best)
"""


def approx_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """A 16-range txn_id plan cut from quantile zone totals alone, with exact weights."""
    profile = KeyProfile(txn_facts(spark, root), "txn_id", zones=256, rows_per_zone=1)
    return profile.approx_plan(16).to_df(spark)


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding at least 1% of rows, found in one pass with a mergeable
    frequent-items summary per task (no shuffle of all distinct accounts)."""
    src = txn_facts(spark, root)
    return heavy_hitters(src, "account_id", share=0.0095, error=0.0002).withColumnRenamed("approx_count", "approx_rows")


def range_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every source row with the number of the account_id range holding it (0: NULL or unplanned)."""
    src = txn_facts(spark, root)
    plan = KeyProfile(src, "account_id").plan(16)
    return src.select("txn_id", "account_id", range_lookup(F.col("account_id"), plan).alias("part_num"))


def _assign_sql(key: str, n: int, table: str, cols: str) -> str:
    return f"""
SELECT {cols}, coalesce((SELECT p.part_num FROM ({_plan_sql(key, n)}) p
                         WHERE t.{key} BETWEEN p.lo AND p.hi), 0)::INT AS part_num
FROM {table} t"""


RANGE_ASSIGNMENT_SQL = _assign_sql("account_id", 16, "txn_facts", "txn_id, account_id")


def distinct_accounts_per_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an HyperLogLog estimate of distinct accounts per txn_id range."""
    src = txn_facts(spark, root)
    plan = KeyProfile(src, "txn_id").plan(16)
    return (
        src.select(range_lookup(F.col("txn_id"), plan).alias("part_num"), "account_id")
        .where(F.col("part_num") > 0)
        .groupBy("part_num")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("account_id", 0.01).cast("long").alias("accounts"),
        )
    )


def filter_precedence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per txn_id range: rows the OR filter should load, and rows it loads when
    pasted before the range condition without parentheses (every 'F' row of the
    table lands in every chunk)."""
    src = txn_facts(spark, root)
    plan = KeyProfile(src, "txn_id").plan(16)
    per = src.groupBy(range_lookup(F.col("txn_id"), plan).alias("part_num")).agg(
        F.count(F.when(F.col("status") == "F", 1)).alias("f_rows"),
        F.count(F.when(F.col("status") == "P", 1)).alias("p_rows"),
    )
    total_f = F.sum("f_rows").over(Window.partitionBy(F.lit(0)))
    out = per.withColumn("all_f", total_f).where(F.col("part_num") > 0)
    return out.select(
        "part_num",
        (F.col("f_rows") + F.col("p_rows")).cast("long").alias("correct_rows"),
        (F.col("all_f") + F.col("p_rows")).cast("long").alias("unparenthesised_rows"),
        (F.col("all_f") - F.col("f_rows")).cast("long").alias("extra_rows"),
    )


FILTER_PRECEDENCE_AUDIT_SQL = f"""
SELECT p.part_num,
  (SELECT count(*) FROM txn_facts t WHERE t.txn_id BETWEEN p.lo AND p.hi AND (t.status = 'F' OR t.status = 'P'))::BIGINT AS correct_rows,
  (SELECT count(*) FROM txn_facts t WHERE t.status = 'F' OR t.status = 'P' AND t.txn_id BETWEEN p.lo AND p.hi)::BIGINT AS unparenthesised_rows,
  (SELECT count(*) FROM txn_facts t WHERE t.status = 'F' OR t.status = 'P' AND t.txn_id BETWEEN p.lo AND p.hi)::BIGINT
  - (SELECT count(*) FROM txn_facts t WHERE t.txn_id BETWEEN p.lo AND p.hi AND (t.status = 'F' OR t.status = 'P'))::BIGINT AS extra_rows
FROM ({_plan_sql('txn_id', 16)}) p
"""

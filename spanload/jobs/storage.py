"""Jobs on the storage catalogue: extents, segments and the object dictionary.

These are the inputs of block-range planning: a parallel copy splits a
segment's extents into balanced block ranges and pairs each range with the
segment's data objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.plans.ranges import balanced_buckets, plan_block_ranges, running_weight
from spanload.sources.tables import read_table

# Extents are compared inside buckets of this many blocks of one file; a bucket
# of a consistent catalogue holds at most OVERLAP_BUCKET_BLOCKS / 8 extents.
OVERLAP_BUCKET_BLOCKS = 256


def _extents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seg_extents")


def _segment_extents(spark: SparkSession, root: str, owner: str, segment: str) -> DataFrame:
    ext = _extents(spark, root)
    return ext.where((F.col("owner") == owner) & (F.col("segment_name") == segment))


def extent_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of extents of one file that share a block; empty when the catalogue is consistent.

    Each extent is listed under every fixed-size block bucket it touches and
    extents are joined on (file, bucket), so no file is compared all-pairs and
    a file holding many extents spreads over many join keys. A pair is kept
    only in the bucket of its first shared block, so it appears once.
    """
    w = OVERLAP_BUCKET_BLOCKS
    ext = _extents(spark, root).select(
        "relative_fno",
        "block_id",
        (F.col("block_id") + F.col("blocks") - 1).alias("last_block"),
        F.concat_ws(".", "owner", "segment_name").alias("segment"),
        F.struct("block_id", "owner", "segment_name", "partition_name", "extent_id").alias("place"),
        F.explode(
            F.sequence(F.floor(F.col("block_id") / w), F.floor((F.col("block_id") + F.col("blocks") - 1) / w))
        ).alias("bucket"),
    )
    a = ext.alias("a")
    b = ext.alias("b")
    pairs = a.join(
        b,
        (F.col("a.relative_fno") == F.col("b.relative_fno"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.place") < F.col("b.place"))
        & (F.col("b.block_id") <= F.col("a.last_block")),
    )
    first_shared = F.greatest(F.col("a.block_id"), F.col("b.block_id"))
    return pairs.where(F.col("a.bucket") == F.floor(first_shared / w)).select(
        F.col("a.relative_fno").alias("relative_fno"),
        F.col("a.block_id").alias("block_a"),
        F.col("b.block_id").alias("block_b"),
        F.col("a.segment").alias("segment_a"),
        F.col("b.segment").alias("segment_b"),
    )


EXTENT_OVERLAP_CHECK_SQL = """
SELECT a.relative_fno, a.block_id AS block_a, b.block_id AS block_b,
       a.owner || '.' || a.segment_name AS segment_a, b.owner || '.' || b.segment_name AS segment_b
FROM seg_extents a JOIN seg_extents b
  ON a.relative_fno = b.relative_fno AND b.block_id <= a.block_id + a.blocks - 1
 AND (a.block_id, a.owner, a.segment_name, coalesce(a.partition_name, ''), a.extent_id)
   < (b.block_id, b.owner, b.segment_name, coalesce(b.partition_name, ''), b.extent_id)
"""


def segment_object_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every segment with its data object ids; NULLs where the dictionary does not know it."""
    segs = _extents(spark, root).select("owner", "segment_name", "partition_name").distinct()
    objs = read_table(spark, root, "seg_objects").where(F.col("data_object_id").isNotNull())
    o = objs.select(
        F.col("owner").alias("o_owner"),
        F.col("object_name").alias("o_name"),
        F.col("subobject_name").alias("o_sub"),
        "data_object_id",
        F.col("status").alias("object_status"),
    )
    joined = segs.join(
        o,
        (segs["owner"] == o["o_owner"])
        & (segs["segment_name"] == o["o_name"])
        & segs["partition_name"].eqNullSafe(o["o_sub"]),
        "left",
    )
    return joined.select("owner", "segment_name", "partition_name", "data_object_id", "object_status")


SEGMENT_OBJECT_IDS_SQL = """
WITH s AS (SELECT DISTINCT owner, segment_name, partition_name FROM seg_extents)
SELECT s.owner, s.segment_name, s.partition_name, o.data_object_id, o.status AS object_status
FROM s LEFT JOIN seg_objects o
  ON o.owner = s.owner AND o.object_name = s.segment_name
 AND o.subobject_name IS NOT DISTINCT FROM s.partition_name AND o.data_object_id IS NOT NULL
"""


def tablespace_usage(spark: SparkSession, root: str) -> DataFrame:
    """Segments, extents and bytes per (tablespace, owner)."""
    return (
        _extents(spark, root)
        .groupBy("tablespace_name", "owner")
        .agg(
            F.countDistinct(F.struct("segment_name", "partition_name")).cast("long").alias("segments"),
            F.count(F.lit(1)).alias("extents"),
            F.sum("bytes").cast("long").alias("bytes"),
        )
    )


TABLESPACE_USAGE_SQL = """
SELECT tablespace_name, owner, count(DISTINCT (segment_name, coalesce(partition_name, chr(0))))::BIGINT AS segments,
       count(*)::BIGINT AS extents, sum(bytes)::BIGINT AS bytes
FROM seg_extents GROUP BY 1, 2
"""


def segment_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Extents, blocks, bytes and file span of every segment and segment partition."""
    return (
        _extents(spark, root)
        .groupBy("owner", "segment_name", "partition_name")
        .agg(
            F.count(F.lit(1)).alias("extents"),
            F.sum("blocks").cast("long").alias("blocks"),
            F.sum("bytes").cast("long").alias("bytes"),
            F.min("relative_fno").alias("first_fno"),
            F.max("relative_fno").alias("last_fno"),
        )
    )


SEGMENT_SIZE_PROFILE_SQL = """
SELECT owner, segment_name, partition_name, count(*)::BIGINT AS extents, sum(blocks)::BIGINT AS blocks,
       sum(bytes)::BIGINT AS bytes, min(relative_fno) AS first_fno, max(relative_fno) AS last_fno
FROM seg_extents GROUP BY 1, 2, 3
"""


def extent_running_weight(spark: SparkSession, root: str) -> DataFrame:
    """Running block count along the extents of LDG.TXN_FACTS in storage order."""
    ext = _segment_extents(spark, root, "LDG", "TXN_FACTS").select("relative_fno", "block_id", "blocks")
    rw = running_weight(ext, ["relative_fno", "block_id"], "blocks")
    return rw.select(
        "relative_fno",
        "block_id",
        "blocks",
        F.col("cum").alias("cum_blocks"),
        F.col("total").alias("total_blocks"),
    )


_LDG_EXTENTS_SQL = """
SELECT relative_fno, block_id, blocks,
       (sum(blocks) OVER (ORDER BY relative_fno, block_id))::BIGINT AS cum_blocks,
       (sum(blocks) OVER ())::BIGINT AS total_blocks
FROM seg_extents WHERE owner = 'LDG' AND segment_name = 'TXN_FACTS'
"""
EXTENT_RUNNING_WEIGHT_SQL = _LDG_EXTENTS_SQL


def extent_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Bucket 0..15 of every extent of LDG.TXN_FACTS; an extent is never split."""
    ext = _segment_extents(spark, root, "LDG", "TXN_FACTS").select("relative_fno", "block_id", "blocks")
    return balanced_buckets(ext, ["relative_fno", "block_id"], "blocks", 16).select(
        "relative_fno", "block_id", "blocks", "grp"
    )


EXTENT_BUCKETS_SQL = f"""
SELECT relative_fno, block_id, blocks,
  (CASE WHEN total_blocks = 0 THEN 0 ELSE
     greatest(((100 * cum_blocks::HUGEINT - 1) * 16) // (100 * total_blocks::HUGEINT), 0) END)::INT AS grp
FROM ({_LDG_EXTENTS_SQL})
"""


def _segment_plans(spark: SparkSession, root: str, n: int) -> DataFrame:
    ext = _extents(spark, root).where(~F.col("segment_name").startswith("BIN$"))
    return plan_block_ranges(ext, n)


def all_segment_range_plans(spark: SparkSession, root: str) -> DataFrame:
    """8 balanced block ranges for every segment (recycle-bin names left out), in one pass."""
    return _segment_plans(spark, root, 8)


_SEGMENT_PLANS_SQL = """
WITH c AS (
  SELECT owner, segment_name, relative_fno, block_id, blocks,
         sum(blocks) OVER (PARTITION BY owner, segment_name ORDER BY relative_fno, block_id) AS cum,
         sum(blocks) OVER (PARTITION BY owner, segment_name) AS total
  FROM seg_extents WHERE {where}),
g AS (SELECT *, CASE WHEN total = 0 THEN 0 ELSE
        greatest(((100 * cum::HUGEINT - 1) * {n}) // (100 * total::HUGEINT), 0) END AS grp FROM c),
b AS (SELECT owner, segment_name, grp,
        arg_min(relative_fno, (relative_fno, block_id)) AS lo_fno, min((relative_fno, block_id))[2] AS lo_block,
        arg_max(relative_fno, (relative_fno, block_id)) AS hi_fno,
        arg_max(block_id + blocks - 1, (relative_fno, block_id)) AS hi_block,
        sum(blocks)::BIGINT AS blocks
      FROM g GROUP BY owner, segment_name, grp)
SELECT owner, segment_name, (row_number() OVER (PARTITION BY owner, segment_name ORDER BY grp))::INT AS part_num,
       lo_fno::INT AS lo_fno, lo_block::BIGINT AS lo_block, hi_fno::INT AS hi_fno, hi_block::BIGINT AS hi_block, blocks
FROM b
"""
ALL_SEGMENT_RANGE_PLANS_SQL = _SEGMENT_PLANS_SQL.format(where="NOT starts_with(segment_name, 'BIN$')", n=8)


def _object_ids(spark: SparkSession, root: str) -> DataFrame:
    objs = read_table(spark, root, "seg_objects").where(F.col("data_object_id").isNotNull())
    return objs.select(
        F.col("owner").alias("owner"), F.col("object_name").alias("segment_name"), "data_object_id"
    ).distinct()


def segment_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Every planned block range (8 per segment) paired with every data object of its segment."""
    plans = _segment_plans(spark, root, 8)
    return plans.join(_object_ids(spark, root), ["owner", "segment_name"]).select(
        "owner", "segment_name", "part_num", "data_object_id", "lo_fno", "lo_block", "hi_fno", "hi_block"
    )


SEGMENT_WORK_LIST_SQL = f"""
SELECT p.owner, p.segment_name, p.part_num, o.data_object_id, p.lo_fno, p.lo_block, p.hi_fno, p.hi_block
FROM ({ALL_SEGMENT_RANGE_PLANS_SQL}) p
JOIN (SELECT DISTINCT owner, object_name, data_object_id FROM seg_objects WHERE data_object_id IS NOT NULL) o
  ON o.owner = p.owner AND o.object_name = p.segment_name
"""


def extent_range_plan(spark: SparkSession, root: str) -> DataFrame:
    """16 block ranges of LDG.TXN_FACTS, each paired with every data object of the segment."""
    ext = _segment_extents(spark, root, "LDG", "TXN_FACTS")
    plan = plan_block_ranges(ext, 16)
    return plan.join(_object_ids(spark, root), ["owner", "segment_name"]).select(
        "data_object_id", "part_num", "lo_fno", "lo_block", "hi_fno", "hi_block", "blocks"
    )


EXTENT_RANGE_PLAN_SQL = f"""
SELECT o.data_object_id, p.part_num, p.lo_fno, p.lo_block, p.hi_fno, p.hi_block, p.blocks
FROM ({_SEGMENT_PLANS_SQL.format(where="owner = 'LDG' AND segment_name = 'TXN_FACTS'", n=16)}) p
JOIN (SELECT DISTINCT owner, object_name, data_object_id FROM seg_objects WHERE data_object_id IS NOT NULL) o
  ON o.owner = p.owner AND o.object_name = p.segment_name
"""

# The list partitions a copy target needs: P0 (the default) and P1 to P32.
PARTITION_NAMES = ["P0"] + [f"P{i}" for i in range(1, 33)]


def target_partition_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """For every copy target (a table with a PART_NUM column): its partitions and
    which of P0..P32 are missing."""
    cols = read_table(spark, root, "tab_cols")
    targets = cols.where(F.upper("column_name") == "PART_NUM").select("owner", "table_name").distinct()
    parts = (
        read_table(spark, root, "seg_objects")
        .where(F.col("object_type") == "TABLE PARTITION")
        .select("owner", F.col("object_name").alias("table_name"), F.col("subobject_name").alias("pname"))
    )
    counts = targets.join(parts, ["owner", "table_name"]).groupBy("owner", "table_name").agg(
        F.count(F.lit(1)).alias("partitions")
    )
    wanted = targets.select(
        "owner",
        "table_name",
        F.posexplode(F.array(*[F.lit(p) for p in PARTITION_NAMES])).alias("pos", "pname"),
    )
    missing = wanted.join(parts, ["owner", "table_name", "pname"], "left_anti").groupBy("owner", "table_name").agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("pos", "pname"))), lambda s: s["pname"])).alias(
            "missing"
        )
    )
    out = targets.join(counts, ["owner", "table_name"], "left").join(missing, ["owner", "table_name"], "left")
    return out.select(
        "owner",
        "table_name",
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        "missing",
        F.col("missing").isNull().alias("ok"),
    )


TARGET_PARTITION_LAYOUT_CHECK_SQL = """
WITH t AS (SELECT DISTINCT owner, table_name FROM tab_cols WHERE upper(column_name) = 'PART_NUM'),
p AS (SELECT owner, object_name AS table_name, subobject_name AS pname FROM seg_objects WHERE object_type = 'TABLE PARTITION'),
w AS (SELECT t.owner, t.table_name, i, 'P' || i AS pname FROM t, range(0, 33) r(i)),
m AS (SELECT owner, table_name, string_agg(pname, ',' ORDER BY i) AS missing FROM w
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.owner = w.owner AND p.table_name = w.table_name AND p.pname = w.pname)
      GROUP BY 1, 2)
SELECT t.owner, t.table_name,
       (SELECT count(*) FROM p WHERE p.owner = t.owner AND p.table_name = t.table_name)::BIGINT AS partitions,
       m.missing, m.missing IS NULL AS ok
FROM t LEFT JOIN m USING (owner, table_name)
"""

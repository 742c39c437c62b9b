"""Balanced key-range planning.

A plan splits ordered units (distinct keys, or storage extents) into at most
``n`` contiguous ranges of about equal weight. A unit is never split: it goes
to the bucket in which its running weight ends (see
:func:`spanload.functions.bucket_number`).

Two implementations share the formula:

* :class:`KeyProfile` plans one key over a whole table. It sums weights per
  quantile zone (one map-side combined aggregate), works out on the driver
  which of those few zone totals straddle a bucket boundary, and runs a
  unit-level running sum only inside those zones. A plan of ``n`` ranges
  touches at most ``n - 1`` zones at unit level, and the zone filter is pushed
  to the scan.
* :func:`running_weight` / :func:`balanced_buckets` / :func:`range_bounds`
  keep every unit and work per group (for example per storage segment). They
  sum per (group, zone) first, take offsets over those small totals, and run
  the unit-level window partitioned by (group, zone), so one heavy group is
  spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.functions.exact import bucket_number, bucket_of
from spanload.plans.zones import (
    DEFAULT_ZONES,
    COARSE_ZONES,
    ROWS_PER_ZONE,
    cut_points,
    is_quantile_type,
    pick_cuts,
    quantile_column,
    refine_cuts,
    sampled_cuts,
    zone_of,
    zones_wanted,
)
from spanload.plans.zones import _literal as typed_literal


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _weight_column(weight: str | Column | None) -> Column:
    if weight is None:
        return F.lit(1).cast("long")
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.coalesce(w.cast("long"), F.lit(0).cast("long"))


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case."""
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name
    raise ValueError(f"column {name!r} not found among {df.columns}")


def size_profile(df: DataFrame, key: str | Sequence[str], weight: str | Column | None = None) -> DataFrame:
    """(key..., weight): rows per distinct non-NULL key, or the sum of a size expression.

    The aggregate combines map-side, so a hot key costs one row per task in the shuffle.
    """
    keys = _cols(key)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.sum(_weight_column(weight)).cast("long").alias("weight"))


def running_weight(
    units: DataFrame,
    order_by: str | Sequence[str],
    weight: str = "weight",
    partition_by: str | Sequence[str] = (),
    zone: Column | None = None,
    zones: int = DEFAULT_ZONES,
) -> DataFrame:
    """Adds ``cum`` (weight of all units ordered at or before this one, ties
    sharing a value) and ``total`` (weight of the whole group).

    ``zone`` must be non-decreasing along the order within a group; it defaults
    to the leading order column for composite orders and to quantile zones of
    the key for a single order column.
    """
    order = _cols(order_by)
    part = _cols(partition_by)
    if zone is None:
        if len(order) > 1:
            zone = F.col(order[0])
        else:
            dtype = units.schema[order[0]].dataType
            zone = zone_of(F.col(order[0]), cut_points(units, order[0], zones), dtype)
    z = units.withColumn("_zone", zone)
    totals = z.groupBy(*part, "_zone").agg(F.sum(weight).alias("_zw"))
    spec = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    totals = totals.select(
        *part,
        "_zone",
        F.coalesce(
            F.sum("_zw").over(spec.orderBy("_zone").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_zoff"),
        F.sum("_zw").over(spec).cast("long").alias("total"),
    )
    joined = z.join(totals, [*part, "_zone"])
    inner = Window.partitionBy(*part, "_zone").orderBy(*order)
    return joined.withColumn("cum", (F.col("_zoff") + F.sum(weight).over(inner)).cast("long")).drop(
        "_zone", "_zoff"
    )


def balanced_buckets(
    units: DataFrame,
    order_by: str | Sequence[str],
    weight: str,
    n: int,
    partition_by: str | Sequence[str] = (),
    zone: Column | None = None,
) -> DataFrame:
    """Adds ``grp`` in 0..n-1: the bucket in which each unit ends. Not ``ntile``,
    which ignores weight and splits equal keys."""
    if n < 1:
        raise ValueError("n must be at least 1")
    rw = running_weight(units, order_by, weight, partition_by, zone)
    return rw.withColumn("grp", bucket_number("cum", "total", n))


def range_bounds(
    bucketed: DataFrame,
    order_by: str | Sequence[str],
    weight: str,
    end: Column | None = None,
    partition_by: str | Sequence[str] = (),
) -> DataFrame:
    """One row per (group, grp): ``lo`` (struct of the first unit's position),
    ``hi`` (struct of the last unit's position, its last field replaced by
    ``end`` when given), and the summed ``weight``."""
    order = _cols(order_by)
    part = _cols(partition_by)
    last = [F.col(c) for c in order]
    if end is not None:
        last = last[:-1] + [end]
    pos = F.struct(*[F.col(c) for c in order])
    hi_fields = F.struct(*[c.alias(f"_h{i}") for i, c in enumerate(last)])
    return bucketed.groupBy(*part, "grp").agg(
        F.min(pos).alias("lo"),
        F.max_by(hi_fields, pos).alias("hi"),
        F.sum(weight).cast("long").alias("weight"),
    )


def number_ranges(bounds: DataFrame, partition_by: str | Sequence[str] = ()) -> DataFrame:
    """Numbers each group's ranges 1..k by ascending bucket, without gaps (at most n rows per group)."""
    part = _cols(partition_by)
    spec = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    return bounds.withColumn("part_num", F.row_number().over(spec.orderBy("grp")).cast("int"))


def plan_block_ranges(
    extents: DataFrame,
    n: int,
    partition_by: str | Sequence[str] = ("owner", "segment_name"),
    fno: str = "relative_fno",
    block: str = "block_id",
    blocks: str = "blocks",
) -> DataFrame:
    """Block-range plans for every group of storage extents in one pass.

    Units are extents ordered by (file, first block), weighing their block
    count. One row per (group, part_num): lo_fno, lo_block, hi_fno, hi_block
    (last block of the last extent) and blocks.
    """
    part = _cols(partition_by)
    units = extents.select(*part, fno, block, F.col(blocks).cast("long").alias("_w"))
    bucketed = balanced_buckets(units, [fno, block], "_w", n, part)
    bounds = range_bounds(bucketed, [fno, block], "_w", F.col(block) + F.col("_w") - 1, part)
    numbered = number_ranges(bounds, part)
    return numbered.select(
        *part,
        "part_num",
        F.col("lo")[fno].cast("int").alias("lo_fno"),
        F.col("lo")[block].cast("long").alias("lo_block"),
        F.col("hi")["_h0"].cast("int").alias("hi_fno"),
        F.col("hi")["_h1"].cast("long").alias("hi_block"),
        F.col("weight").alias("blocks"),
    )


@dataclass(frozen=True)
class RangePlan:
    """A plan of disjoint, ordered, inclusive key ranges numbered 1..k."""

    key: str
    dtype: T.DataType
    ranges: tuple[tuple[int, Any, Any, int], ...]

    @property
    def k(self) -> int:
        return len(self.ranges)

    @property
    def total(self) -> int:
        return sum(r[3] for r in self.ranges)

    @property
    def max_weight(self) -> int | None:
        return max((r[3] for r in self.ranges), default=None)

    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("part_num", T.IntegerType(), False),
                T.StructField("lo", self.dtype, True),
                T.StructField("hi", self.dtype, True),
                T.StructField("weight", T.LongType(), False),
            ]
        )

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.ranges), self.schema())

    def check(self) -> RangePlan:
        """Raises if ranges overlap or are out of order, which would duplicate rows."""
        prev = None
        for part, lo, hi, _ in self.ranges:
            if lo is None or hi is None or lo > hi:
                raise ValueError(f"range {part} has bounds {lo!r}..{hi!r}")
            if prev is not None and lo <= prev:
                raise ValueError(f"range {part} overlaps the range before it")
            prev = hi
        return self




@dataclass(frozen=True)
class _Zone:
    weight: int
    rows: int
    lo: Any
    hi: Any


class KeyProfile:
    """Zone totals of one key over a table, from which plans for any n are cut.

    Building the profile costs one pass over the key and weight columns (count,
    totals and quantile cuts together), and a second for the zone totals when
    the table needs more than one zone; the at most ``zones + 1`` totals are
    kept on the driver. Each exact plan then costs one pass restricted to the
    zones that straddle a bucket boundary. A boundary zone holding more than
    ``rows_per_zone`` rows is first split by a finer quantile pass over its key
    range alone, so no single task ever orders more than about one zone's
    worth of keys, however large the table.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        weight: str | Column | None = None,
        zones: int = DEFAULT_ZONES,
        rows_per_zone: int = ROWS_PER_ZONE,
    ):
        self.spark = df.sparkSession
        self.key = resolve_column(df, key)
        self.dtype = df.schema[self.key].dataType
        self.max_zones = zones
        self.rows_per_zone = rows_per_zone
        keycol = F.col(self.key)
        self.keyed = df.where(keycol.isNotNull()).select(keycol.alias(self.key), _weight_column(weight).alias("_w"))
        quantiles = is_quantile_type(self.dtype) and zones > 1
        coarse = quantile_column(self.key, min(zones, COARSE_ZONES) if rows_per_zone > 1 else zones).alias("q")
        first = self.keyed.agg(*self._stats(), *([coarse] if quantiles else [])).first()
        if zones < 2:
            cuts = []
        elif quantiles:
            cuts = refine_cuts(self.keyed, self.key, first["rows"], first["q"] or [], zones, rows_per_zone)
        else:
            cuts = sampled_cuts(self.keyed, self.key, first["rows"], zones_wanted(first["rows"], zones, rows_per_zone))
        if not cuts:
            rows = [{"_zone": 0, **first.asDict()}] if first["rows"] else []
        else:
            rows = self.keyed.groupBy(zone_of(keycol, cuts, self.dtype).alias("_zone")).agg(*self._stats()).collect()
        if any(r["minw"] is not None and r["minw"] < 0 for r in rows):
            raise ValueError("weights must not be negative")
        self.zones = self._to_zones(rows)
        self.total = sum(z.weight for z in self.zones)
        self._splits: dict[int, list[_Zone]] = {}

    def _stats(self) -> list[Column]:
        return [
            F.count(F.lit(1)).alias("rows"),
            F.sum("_w").alias("w"),
            F.min("_w").alias("minw"),
            F.min(self.key).alias("lo"),
            F.max(self.key).alias("hi"),
        ]

    @staticmethod
    def _to_zones(rows) -> list[_Zone]:
        """Zones in key order (Spark's zone index, so NaN and collation follow Spark)."""
        return [_Zone(int(r["w"]), int(r["rows"]), r["lo"], r["hi"]) for r in sorted(rows, key=lambda r: r["_zone"])]

    def _lit(self, value) -> Column:
        return typed_literal(value, self.dtype)

    def _among(self, zones: list[_Zone]) -> tuple[Column, Column]:
        """A filter keeping the keys of ``zones`` (sorted, disjoint), as range
        comparisons that reach the scan, and each kept key's index in ``zones``."""
        key = F.col(self.key)
        cond = None
        for z in zones:
            part = key.between(self._lit(z.lo), self._lit(z.hi))
            cond = part if cond is None else (cond | part)
        return cond, zone_of(key, [z.hi for z in zones[:-1]], self.dtype)

    def _classify(self, zones: list[_Zone], n: int):
        """Zones inside one bucket (bucket, lo, hi, weight), and zones that hold
        a bucket boundary, with the weight before them."""
        pure, boundary, off = [], [], 0
        for z in zones:
            if bucket_of(off, self.total, n) == bucket_of(off + z.weight, self.total, n):
                pure.append((bucket_of(off, self.total, n), z.lo, z.hi, z.weight))
            else:
                boundary.append((z, off))
            off += z.weight
        return pure, boundary

    def _split(self, zones: list[_Zone]) -> None:
        """Splits each of ``zones`` into sub-zones of about ``rows_per_zone`` rows:
        one quantile pass and one totals pass, both over these zones' keys only."""
        wanted = [zones_wanted(z.rows, self.max_zones, self.rows_per_zone) for z in zones]
        cond, index = self._among(zones)
        rows = self.keyed.where(cond)
        cuts: list = []
        if is_quantile_type(self.dtype):
            k = max(wanted)
            sketches = rows.groupBy(index.alias("_i")).agg(quantile_column(self.key, k).alias("q")).collect()
            by_zone = {r["_i"]: r["q"] or [] for r in sketches}
            for i, z in enumerate(zones):
                cuts += [c for c in pick_cuts(by_zone.get(i, []), wanted[i], k) if z.lo <= c < z.hi]
        else:
            for i, z in enumerate(zones):
                inside = rows.where(index == i)
                cuts += [c for c in sampled_cuts(inside, self.key, z.rows, wanted[i]) if z.lo <= c < z.hi]
        bounds = sorted(set(cuts) | {z.hi for z in zones[:-1]})
        sub = zone_of(F.col(self.key), bounds, self.dtype)
        found = rows.groupBy(index.alias("_p"), sub.alias("_zone")).agg(*self._stats()).collect()
        for i, z in enumerate(zones):
            self._splits[id(z)] = self._to_zones([r for r in found if r["_p"] == i])

    def _zones_for(self, n: int) -> list[_Zone]:
        """The profile's zones with every oversized boundary zone split, level by
        level, until boundary zones are small or hold a single key. Splits are
        kept, so later plans on this profile reuse them."""
        zones = list(self.zones)
        while True:
            _, boundary = self._classify(zones, n)
            big = [z for z, _ in boundary if z.rows > self.rows_per_zone and z.lo != z.hi]
            todo = [z for z in big if id(z) not in self._splits]
            if todo:
                self._split(todo)
            splittable = {id(z) for z in big if len(self._splits[id(z)]) > 1}
            if not splittable:
                break
            zones = [s for z in zones for s in (self._splits[id(z)] if id(z) in splittable else [z])]
        return zones

    def plan(self, n: int) -> RangePlan:
        """The exact balanced plan with at most ``n`` ranges."""
        if n < 1:
            raise ValueError("n must be at least 1")
        pure, boundary = self._classify(self._zones_for(n), n)
        groups: dict[int, list] = {}
        for g, lo, hi, w in pure:
            groups.setdefault(g, []).append((lo, hi, w))
        if boundary:
            for r in self._boundary_buckets(n, boundary):
                groups.setdefault(r["grp"], []).append((r["lo"], r["hi"], int(r["w"])))
        ranges = []
        for i, g in enumerate(sorted(groups), start=1):
            parts = groups[g]
            ranges.append((i, min(p[0] for p in parts), max(p[1] for p in parts), sum(p[2] for p in parts)))
        return RangePlan(self.key, self.dtype, tuple(ranges)).check()

    def _boundary_buckets(self, n: int, boundary: list) -> list:
        """Exact buckets of the keys in the boundary zones: per-key weights (one
        row per key and task before the shuffle), then a running sum inside
        each zone, offset by the weight of every zone before it. A bucket has
        one row for each zone that holds keys of it."""
        zones = [z for z, _ in boundary]
        cond, index = self._among(zones)
        units = self.keyed.where(cond).groupBy(index.alias("_zone"), self.key).agg(F.sum("_w").alias("_w"))
        pairs = []
        for i, (_, off) in enumerate(boundary):
            pairs += [F.lit(i), F.lit(off).cast("long")]
        offset = F.create_map(*pairs)[F.col("_zone")]
        inner = Window.partitionBy("_zone").orderBy(self.key)
        bucketed = units.withColumn("cum", offset + F.sum("_w").over(inner)).withColumn(
            "total", F.lit(self.total).cast("long")
        )
        bucketed = bucketed.withColumn("grp", bucket_number("cum", "total", n))
        return (
            bucketed.groupBy("_zone", "grp")
            .agg(F.min(self.key).alias("lo"), F.max(self.key).alias("hi"), F.sum("_w").alias("w"))
            .collect()
        )

    def approx_plan(self, n: int) -> RangePlan:
        """A plan cut from zone totals alone, without ordering any keys.

        A profile with fewer than 16 zones for each range is first cut anew at
        finer quantiles, so the balance is the same for tables of any size.
        Zones are merged greedily, each range aiming at the remaining weight
        divided by the remaining ranges. Weights are exact; each range is off
        its target by at most about one zone (total / zones), or by the weight
        of a heavy key that forms its own zone.
        """
        if n < 1:
            raise ValueError("n must be at least 1")
        if self.rows_per_zone > 1 and len(self.zones) < 16 * n:
            return KeyProfile(self.keyed, self.key, "_w", 16 * n, rows_per_zone=1).approx_plan(n)
        ranges = []
        remaining = self.total
        zones = list(self.zones)
        i = 0
        while i < len(zones):
            left = n - len(ranges)
            if left == 1:
                chunk = zones[i:]
                i = len(zones)
            else:
                target = remaining / left
                acc = zones[i].weight
                j = i + 1
                while j < len(zones) and abs(acc + zones[j].weight - target) <= abs(acc - target):
                    acc += zones[j].weight
                    j += 1
                chunk = zones[i:j]
                i = j
            w = sum(z.weight for z in chunk)
            ranges.append((len(ranges) + 1, chunk[0].lo, chunk[-1].hi, w))
            remaining -= w
        return RangePlan(self.key, self.dtype, tuple(ranges)).check()

    def heaviest_unit(self) -> int | None:
        """Weight of the heaviest single key value."""
        row = self.keyed.groupBy(self.key).agg(F.sum("_w").alias("w")).agg(F.max("w")).first()
        return None if row[0] is None else int(row[0])


def plan_ranges(
    df: DataFrame, key: str, n: int = 16, weight: str | Column | None = None, zones: int = DEFAULT_ZONES
) -> DataFrame:
    """(part_num, lo, hi, weight): at most n balanced ranges of ``key``, numbered 1..k
    by ascending key. NULL keys are in no range; an empty input gives no rows."""
    return KeyProfile(df, key, weight, zones).plan(n).to_df(df.sparkSession)

"""Coarse key zones: the first phase of every prefix sum over a large table.

A global ``Window.orderBy`` moves every row to one task. Instead the key space
is cut at approximate quantiles into at most ``zones`` intervals, weights are
summed per zone with a map-side combined aggregate, and only then are running
sums taken, inside each zone. The result does not depend on where the cuts
fall; they only decide how the work is spread.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ZONES = 1024
# The first pass over a table carries a sketch this fine; only tables needing
# more zones than this pay a second, finer quantile pass.
COARSE_ZONES = 64
# Zones are sized to hold about this many rows; small tables get few zones.
ROWS_PER_ZONE = 1_000_000

_QUANTILE_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType,
)


def is_quantile_type(dtype: T.DataType) -> bool:
    """Whether ``percentile_approx`` can cut this key type."""
    return isinstance(dtype, _QUANTILE_TYPES)


def quantile_column(key: str, zones: int = DEFAULT_ZONES) -> Column:
    """Approximate quantiles of ``key`` at 1/zones, 2/zones, ... (cut placement only
    spreads work, so a sketch of about 16 entries per zone suffices)."""
    fractions = [i / zones for i in range(1, zones)]
    return F.percentile_approx(key, fractions, max(1000, 16 * zones))


def zones_wanted(rows: int, zones: int = DEFAULT_ZONES, rows_per_zone: int = ROWS_PER_ZONE) -> int:
    return min(zones, max(1, math.ceil(rows / rows_per_zone)))


def pick_cuts(quantiles: Sequence, wanted: int, zones: int = DEFAULT_ZONES) -> list:
    """Every (zones / wanted)-th of the zones - 1 quantiles, distinct and sorted."""
    if wanted < 2 or not quantiles:
        return []
    step = zones / wanted
    values = [quantiles[int(round(step * i)) - 1] for i in range(1, wanted)]
    return sorted(set(v for v in values if v is not None))


def refine_cuts(
    keyed: DataFrame, key: str, rows: int, coarse_quantiles: Sequence, zones: int, rows_per_zone: int
) -> list:
    """Cuts for ``rows`` rows: taken from the coarse sketch when it is fine
    enough, else from one more quantile pass with as many zones as needed."""
    wanted = zones_wanted(rows, zones, rows_per_zone)
    coarse = len(coarse_quantiles) + 1
    if wanted <= coarse:
        return pick_cuts(coarse_quantiles, wanted, coarse)
    fine = keyed.agg(quantile_column(key, wanted).alias("q")).first()["q"] or []
    return pick_cuts(fine, wanted, wanted)


def sampled_cuts(keyed: DataFrame, key: str, rows: int, wanted: int) -> list:
    """Cuts of a key that has no quantile sketch (strings), from a sample of about
    64 rows per zone, sorted on the driver."""
    if wanted < 2 or rows == 0:
        return []
    target = 64 * wanted
    fraction = min(1.0, target / rows)
    sample = sorted(r[0] for r in keyed.select(key).sample(False, fraction, seed=17).collect())
    step = max(1, len(sample) // wanted)
    return sorted(set(v for v in sample[step - 1 :: step] if v is not None))


def cut_points(
    df: DataFrame, key: str, zones: int = DEFAULT_ZONES, rows_per_zone: int = ROWS_PER_ZONE
) -> list:
    """Sorted distinct cut values splitting the non-NULL keys into at most
    ``zones`` parts of about ``rows_per_zone`` rows each."""
    if zones < 2:
        return []
    keyed = df.where(F.col(key).isNotNull())
    if is_quantile_type(df.schema[key].dataType):
        coarse = min(zones, COARSE_ZONES)
        row = keyed.agg(F.count(F.lit(1)).alias("rows"), quantile_column(key, coarse).alias("q")).first()
        return refine_cuts(keyed, key, row["rows"], row["q"] or [], zones, rows_per_zone)
    rows = keyed.count()
    return sampled_cuts(keyed, key, rows, zones_wanted(rows, zones, rows_per_zone))


def _literal(value, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype)


def zone_of(key: Column, cuts: Sequence, dtype: T.DataType) -> Column:
    """Zone index of ``key``: the number of cuts strictly below it (0..len(cuts)).

    Written as a balanced CASE tree, so a row costs log2(len(cuts)) comparisons
    and the expression stays inside whole-stage code generation.
    """
    lits = [_literal(c, dtype) for c in cuts]

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= lits[mid], tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(cuts)).cast("int")

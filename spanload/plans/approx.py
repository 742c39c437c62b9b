"""Heavy key values in one pass, with a mergeable frequent-items summary.

Each task keeps a Misra-Gries summary of at most ``1 / error`` counters over
its rows (vectorised with pandas per Arrow batch), and the summaries are
summed by key in a small shuffle. Estimates never exceed the true count and
fall short of it by at most ``error * total``, so every key at or above
``share + error`` is reported and none below ``share``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.workspace import scratch_root


def _summaries(key: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[key].dropna()
            total += len(values)
            if values.empty:
                continue
            acc = acc.add(values.value_counts(), fill_value=0).astype("int64")
            if len(acc) > counters:
                kth = acc.nlargest(counters + 1).iloc[-1]
                acc = acc[acc > kth] - kth
        keys = list(acc.index) + [None]
        counts = list(acc.values.astype("int64")) + [total]
        flags = [False] * len(acc) + [True]
        yield pd.DataFrame({key: pd.Series(keys, dtype="object"), "_count": counts, "_total": flags})

    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float, error: float) -> DataFrame:
    """(key, approx_count) for keys holding at least about ``share`` of the non-NULL rows."""
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    counters = math.ceil(1 / error)
    dtype = df.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField(key, dtype, True),
            T.StructField("_count", T.LongType(), False),
            T.StructField("_total", T.BooleanType(), False),
        ]
    )
    # Python would turn a column of integers with NULLs into floats, so NULLs go first.
    summaries = df.where(F.col(key).isNotNull()).select(key).mapInPandas(_summaries(key, counters), schema)
    scratch_root(df.sparkSession)
    merged = summaries.groupBy("_total", key).agg(F.sum("_count").alias("_count")).checkpoint()
    total = merged.where("_total").first()
    return merged.where(~F.col("_total") & (F.col("_count") >= F.lit(share * (total["_count"] if total else 0)))).select(
        key, F.col("_count").cast("long").alias("approx_count")
    )

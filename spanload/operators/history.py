"""Values of a table over time, and values that were left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanload.functions.exact import row_digest


def version_history(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """Every state of each key with the time from which and to which it held.

    A state is the set of distinct values of ``columns`` that the rows with one ``version``
    hold, mostly one. A state equal to the one before continues it. Columns: the key, the
    compared columns, valid_from and valid_to (NULL for the last state); one row for each
    version in a state. Repeated rows and their order make no difference.
    """
    rows = df.select(key, version, F.struct(*columns).alias("_values"), row_digest(columns).alias("_digest"))
    states = rows.groupBy(key, version).agg(F.sort_array(F.collect_set("_digest")).alias("_state"), F.collect_set("_values").alias("_rows"))
    order = Window.partitionBy(key).orderBy(version)
    begun = states.withColumn("_before", F.lag("_state").over(order)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    spans = begun.withColumn("valid_to", F.lead(version).over(order))
    return spans.select(key, F.explode("_rows").alias("_v"), F.col(version).alias("valid_from"), "valid_to").select(key, "_v.*", "valid_from", "valid_to")


def backfill(old: DataFrame, source: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """``old`` with ``columns`` from the source row with the same key and the latest ``version``.

    If several rows tie there, a column takes its value only if they all agree on it, NULLs
    and nested values included, else NULL. Rows of ``old`` stay as they are, repeated or not.
    """
    agreed = [F.struct(F.min(row_digest([c])) == F.max(row_digest([c])), F.first(c)).alias(c) for c in columns]
    tied = source.groupBy(key, F.col(version).alias("_version")).agg(*agreed)
    last = tied.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "_version").alias("_new"))
    joined = old.join(last, old[key] == last["_key"], "left")
    return joined.select(*[old[c] for c in old.columns], *[F.when(F.col(f"_new.{c}.col1"), F.col(f"_new.{c}.col2")).alias(c) for c in columns])

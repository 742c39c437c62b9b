"""Keyed table maintenance with case-insensitive keys.

A keyed table has a key column (``name``), a value column (``value``) and any
other columns; keys match on ``upper(key)`` and nothing enforces uniqueness, so
one key may exist in several spellings. Every operator takes a whole batch of
changes and returns the new table as a DataFrame; nothing is applied row by
row. Rows with a NULL key never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.functions.exact import add_to_integer, is_integer_text

UKEY = "_ukey"


def _ukey(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def single_matches(table: DataFrame, key: str = "name", value: str = "value") -> DataFrame:
    """(_ukey, value) for keys held by exactly one row; others give NULL."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(_ukey(key).alias(UKEY))
        .agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
        .select(UKEY, F.when(F.col("_n") == 1, F.col("_v")).alias(value))
    )


def lookup_keys(
    probes: DataFrame, probe_key: str | Column, table: DataFrame, key: str = "name", value: str = "value",
    name: str = "value",
) -> DataFrame:
    """Adds ``name``: the value of the one table row whose key matches the probe
    key ignoring case; NULL when none or more than one row matches, or the
    probe key is NULL."""
    found = single_matches(table, key, value).withColumnRenamed(value, name)
    pk = probe_key if isinstance(probe_key, Column) else F.col(probe_key)
    return probes.withColumn(UKEY, _ukey(pk)).join(found, UKEY, "left").drop(UKEY)


def upsert_by_key(table: DataFrame, updates: DataFrame, key: str = "name", value: str = "value") -> DataFrame:
    """Matched rows (all spellings) take the update's value, even NULL, and keep
    their key spelling and other columns; update keys matching no row are
    added upper-cased with NULL in the other columns.

    ``updates`` has columns (key, value) with one row per upper-cased key.
    """
    upd = updates.select(_ukey(key).alias(UKEY), F.col(value).alias("_new")).where(F.col(UKEY).isNotNull())
    marked = upd.withColumn("_hit", F.lit(True))
    t = table.withColumn(UKEY, _ukey(key))
    merged = t.join(marked, UKEY, "left")
    kept = merged.withColumn(value, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(value))).select(
        *table.columns
    )
    fresh = upd.join(t.select(UKEY).where(F.col(UKEY).isNotNull()).distinct(), UKEY, "left_anti")
    added = fresh.select(
        *[
            F.col(UKEY).alias(c) if c == key else (F.col("_new").alias(c) if c == value else F.lit(None).cast(
                table.schema[c].dataType).alias(c))
            for c in table.columns
        ]
    )
    return kept.unionByName(added)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str = "name", keys_col: str = "name") -> DataFrame:
    """Removes every row whose key matches one of ``keys`` ignoring case; unknown keys change nothing."""
    gone = keys.select(_ukey(keys_col).alias(UKEY)).where(F.col(UKEY).isNotNull()).distinct()
    return table.withColumn(UKEY, _ukey(key)).join(gone, UKEY, "left_anti").drop(UKEY)


def _add_to_counter(c: Column, null_as_zero: bool) -> Column:
    out = F.when(is_integer_text(F.col("_value_")), add_to_integer(F.col("_value_"), c))
    if null_as_zero:
        out = out.when(F.col("_value_").isNull() | (F.trim(F.col("_value_")) == ""), c.cast("string"))
    return out.otherwise(F.col("_value_"))


def event_counts(events: DataFrame, key: str = "name") -> DataFrame:
    """(_ukey, _c): events per upper-cased key; the count combines map-side."""
    return (
        events.where(F.col(key).isNotNull())
        .groupBy(_ukey(key).alias(UKEY))
        .agg(F.count(F.lit(1)).cast("long").alias("_c"))
    )


def accumulate_by_key(
    table: DataFrame, events: DataFrame, key: str = "name", value: str = "value", null_as_zero: bool = False
) -> DataFrame:
    """Adds the number of events per key to the matching rows' counters.

    A counter whose trimmed text is an integer becomes that integer plus the
    count, as plain decimal text. A NULL counter stays NULL, unless
    ``null_as_zero``, which also counts empty and blank text as 0. Other text
    is left as it is. Keys without a row are added upper-cased with the count.
    """
    counts = event_counts(events, key)
    t = table.withColumn(UKEY, _ukey(key))
    merged = t.join(counts, UKEY, "left").withColumn("_value_", F.col(value))
    new_value = F.when(F.col("_c").isNotNull(), _add_to_counter(F.col("_c"), null_as_zero)).otherwise(
        F.col(value)
    )
    kept = merged.withColumn(value, new_value).select(*table.columns)
    fresh = counts.join(t.select(UKEY).where(F.col(UKEY).isNotNull()).distinct(), UKEY, "left_anti")
    added = fresh.select(
        *[
            F.col(UKEY).alias(c) if c == key else (F.col("_c").cast("string").alias(c) if c == value else F.lit(
                None).cast(table.schema[c].dataType).alias(c))
            for c in table.columns
        ]
    )
    return kept.unionByName(added)


def unreadable_counters(
    table: DataFrame, events: DataFrame, key: str = "name", value: str = "value", null_as_zero: bool = False
) -> DataFrame:
    """Rows that events would bump but whose counter text is not an integer, so they stay as they are."""
    counts = event_counts(events, key).select(UKEY)
    t = table.withColumn(UKEY, _ukey(key)).join(counts, UKEY, "left_semi")
    v = F.col(value)
    readable = F.coalesce(is_integer_text(v), F.lit(False))
    if null_as_zero:
        readable = readable | v.isNull() | (F.trim(v) == "")
    return t.where(~readable).drop(UKEY)


def key_collisions(table: DataFrame, key: str = "name") -> DataFrame:
    """Keys held by more than one row when case is ignored: (key_upper, spellings, row_count)."""
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(_ukey(key).alias("key_upper"))
        .agg(F.array_sort(F.collect_set(key)).alias("spellings"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )

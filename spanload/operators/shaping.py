"""Fitting source rows to a target: the caller's filter, projection by name,
and the chunk number."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESERVED = ("row_id", "part_num")


def filter_rows(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """Keeps rows satisfying the caller's Spark SQL predicate; None, empty or
    blank keeps all. The predicate is applied on its own ``where``, so an OR in
    it can never absorb a later range condition. It may use any source
    column, copied or not."""
    if predicate is None:
        return df
    if isinstance(predicate, str):
        if not predicate.strip():
            return df
        predicate = F.expr(predicate)
    return df.where(predicate)


def payload_fields(target: T.StructType, reserved: Sequence[str] = RESERVED) -> list[T.StructField]:
    """The target's fields other than the generated ones, in target order."""
    low = {r.lower() for r in reserved}
    return [f for f in target.fields if f.name.lower() not in low]


def target_columns(
    df: DataFrame,
    target: T.StructType,
    reserved: Sequence[str] = RESERVED,
    columns: Sequence[str] | None = None,
) -> list[Column]:
    """Columns fitting ``df`` to ``target`` by name (see :func:`project_to_target`).

    With ``columns``, only those payload columns are copied and the others are NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    wanted = None if columns is None else {c.strip().lower() for c in columns}
    payload = [f for f in payload_fields(target, reserved) if wanted is None or f.name.lower() in wanted]
    missing = [f.name for f in payload if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"source lacks target columns: {', '.join(missing)}")
    copied = {f.name.lower() for f in payload}
    cols = []
    for f in target.fields:
        low = f.name.lower()
        if low == "part_num":
            continue
        if low not in copied:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(by_lower[low])
        if df.schema[by_lower[low]].dataType != f.dataType:
            src = src.cast(f.dataType)
        cols.append(src.alias(f.name))
    return cols


def project_to_target(
    df: DataFrame,
    target: T.StructType,
    reserved: Sequence[str] = RESERVED,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Selects the target's columns (without ``part_num``) in target order, each
    taken by name, ignoring case, from the source; ``row_id`` is NULL. Source
    columns the target lacks are dropped. Raises before anything runs if a
    target payload column is missing from the source."""
    return df.select(*target_columns(df, target, reserved, columns))


def tag_partition(df: DataFrame, part_num: int | Column, name: str = "part_num") -> DataFrame:
    """Stamps every row with its chunk number."""
    value = part_num if isinstance(part_num, Column) else F.lit(int(part_num))
    return df.withColumn(name, value.cast("int"))


def list_partition(column: Column, values: Iterable[int] = range(1, 33)) -> Column:
    """The value itself when it is one of the listed values, else 0 (the default partition); NULL goes to 0."""
    vals = [int(v) for v in values]
    return F.when(column.isin(vals), column).otherwise(F.lit(0)).cast("int")


def list_columns(
    catalog: DataFrame,
    group_cols: Sequence[str] = ("owner", "table_name"),
    value: str = "column_name",
    exclude: Sequence[str] = ("ROW_ID", "PART_NUM"),
) -> DataFrame:
    """The sorted (binary order), comma-joined names per group, less the excluded
    ones (exact match), with their number."""
    kept = catalog.where(~F.col(value).isin(list(exclude)))
    return kept.groupBy(*group_cols).agg(
        F.expr(f"listagg(`{value}`, ',') within group (order by `{value}`)").alias("column_list"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
    )

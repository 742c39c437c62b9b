"""Source scans. Filters and projections applied to these DataFrames reach the
Parquet or JDBC scan, so a range read touches only the row groups (or database
rows) that can hold the range."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_glob(root: str, name: str) -> str:
    """A path pattern matching the table's file(s), usable as a file stream source:
    ``<root>/<name>.parquet`` as a directory of files or as one file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def scan_source(spark: SparkSession, ref: str, connection: dict[str, Any] | None = None) -> DataFrame:
    """Reads a source table.

    * No connection: ``ref`` is a catalog table name (``db.table``).
    * ``{"format": "parquet", "path": ...}`` (or any file format): files at that path.
    * ``{"url": "jdbc:...", ...}``: the table ``ref`` over JDBC; other entries
      are passed as JDBC options (user, password, driver, fetchsize, ...).
    """
    if not connection:
        return spark.table(ref)
    if "url" in connection:
        reader = spark.read.format("jdbc").option("dbtable", ref)
        for k, v in connection.items():
            reader = reader.option(k, v)
        return reader.load()
    fmt = connection.get("format", "parquet")
    path = connection.get("path", ref)
    reader = spark.read.format(fmt)
    for k, v in connection.items():
        if k not in ("format", "path"):
            reader = reader.option(k, v)
    return reader.load(path)


def scan_range(df: DataFrame, key: str, lo: Any, hi: Any) -> DataFrame:
    """Rows with lo <= key <= hi, both ends included; the range is pushed to the scan."""
    return df.where(F.col(key).between(F.lit(lo), F.lit(hi)))


def scan_ranges(df: DataFrame, key: str, bounds: list[tuple[Any, Any]]) -> DataFrame:
    """Rows whose key lies in one of a few ranges, both ends included; the ranges are pushed to the scan."""
    inside = [F.col(key).between(F.lit(lo), F.lit(hi)) for lo, hi in bounds]
    return df.where(reduce(Column.__or__, inside) if inside else F.lit(False))

"""Copies of part of a schema in which every reference still finds its row."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanload.workspace import new_location


class Reference(NamedTuple):
    """A column of one table that holds keys of another."""

    table: str
    column: str
    to: str
    key: str


def with_keys(df: DataFrame, column: str, keys: list[DataFrame]) -> DataFrame:
    """Rows whose ``column`` is among the keys, each table of which has one column."""
    wanted = reduce(DataFrame.union, [k.toDF("_wanted") for k in keys]).distinct()
    return df.join(wanted, df[column] == wanted["_wanted"], "left_semi")


def copy_related(tables: dict[str, DataFrame], start: str, chosen: DataFrame, parts: list[Reference], references: list[Reference]) -> dict[str, DataFrame]:
    """Writes the ``chosen`` rows of ``start`` with all that belongs to them; returns the written copy of each table.

    ``parts`` are references whose rows come along with the row that they point to, as line
    items do with their order. Then the rows that copied ones refer to are copied, table
    after table in the order of ``references``. Copies keep all columns and repeated rows.
    """
    spark, copies = chosen.sparkSession, {}

    def write(name: str, rows: DataFrame) -> None:
        at = new_location(spark, f"subset-{name}")
        rows.write.parquet(at)
        copies[name] = spark.read.parquet(at)

    write(start, chosen)
    for r in parts:
        write(r.table, with_keys(tables[r.table], r.column, [copies[r.to].select(r.key)]))
    for to in dict.fromkeys(r.to for r in references if r.to not in copies):
        holders = [r for r in references if r.to == to]
        write(to, with_keys(tables[to], holders[0].key, [copies[r.table].select(r.column) for r in holders]))
    return copies


def broken_references(tables: dict[str, DataFrame], copies: dict[str, DataFrame], references: list[Reference]) -> dict[Reference, int]:
    """How many copied rows lost the row they refer to, for each reference that lost any."""
    lost = {}
    for r in references:
        missing = copies[r.table].join(copies[r.to], copies[r.table][r.column] == copies[r.to][r.key], "left_anti")
        n = with_keys(missing, r.column, [tables[r.to].select(r.key)]).count()
        if n:
            lost[r] = n
    return lost

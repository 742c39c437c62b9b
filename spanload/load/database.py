"""Full refreshes of a target straight from a table in another database."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spanload.load.jobs import LoadResult, chunk_rows, load_planned
from spanload.plans.ranges import resolve_column
from spanload.sources.jdbc import can_chunk, plan_jdbc, scan_chunked


def load_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    key: str,
    n: int = 16,
    mode: str = "append",
    predicate: str | Column | None = None,
    properties: dict[str, str] | None = None,
    quote: str = '"',
) -> LoadResult:
    """Plans n ranges of ``key`` on the whole table, then reads each range with a query of its
    own and writes it to its partition; rows without a key, or with one that arrived since the
    plan was made and lies in no range, go to partition 0. No old row of the target survives.

    ``properties`` are JDBC options such as user, password, driver and fetchsize; ``quote`` is
    the mark that the database puts around column names. The filter reaches the database as
    far as Spark can translate it. Each query's rows are written where they were read, without
    a shuffle. A text key is read in one piece and then spread, since databases may
    order text otherwise than Spark.
    """
    options = dict(properties or {})
    whole = spark.read.jdbc(url, table, properties=options)
    keycol = resolve_column(whole, key)
    chunk_rows(whole, target, F.lit(0), predicate)  # a wrong filter or column stops the load before the plan is made
    plan = plan_jdbc(spark, url, table, keycol, n, options)
    rows = scan_chunked(spark, url, table, keycol, plan, options, quote)
    return load_planned(rows, target, keycol, plan, mode, predicate, spread=not can_chunk(plan))

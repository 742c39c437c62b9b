"""Refreshes from other databases, each read through the link that a request names."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.load.jobs import load_table
from spanload.load.restart import latest_usable, ranges_wanted
from spanload.sinks.tables import write_side_table

RESULT = "db_link string, request_id bigint, part_num int, lo bigint, hi bigint, weight bigint, rows_loaded bigint"


def refresh_linked(spark: SparkSession, requests: DataFrame, sources: dict[str, DataFrame], target_for: Callable[[str], str], key: str) -> DataFrame:
    """Runs the last usable full load of each link; gives the rows that landed in each planned range.

    ``sources`` holds the source as read through each link, by the link's upper-case name;
    tables of one name may differ between databases, so plans and filters are made on the
    link's own. A link's requests share a target, which each load replaces, so only the last
    one runs. Requests whose link is missing or unknown are set aside in a side table.
    """
    runs = requests.where(F.upper(F.trim("proc")) == "RUN").withColumn("_link", F.upper(F.trim("db_link")))
    known = F.coalesce(F.col("_link").isin(list(sources)), F.lit(False))
    write_side_table(spark, runs.where(~known).drop("_link"), "unlinked_requests")
    loaded = []
    for link, df in sources.items():
        run = latest_usable(df, runs.where(F.col("_link") == link))
        if run is not None:
            predicate = (run["filter_text"] or "").strip() or None
            audit = load_table(df, target_for(link), key, ranges_wanted(run), "append", predicate).audit
            loaded.append(audit.where("part_num > 0").select(F.lit(link).alias("db_link"), F.lit(run["request_id"]).cast("long").alias("request_id"), "*"))
    return reduce(DataFrame.unionByName, loaded) if loaded else spark.createDataFrame([], RESULT)

"""Finishing a failed run: which of its ranges are still to load, and loading them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spanload.load.jobs import restart_chunks
from spanload.operators.shaping import filter_rows
from spanload.plans.ranges import KeyProfile, RangePlan


@dataclass(frozen=True)
class FailedRun:
    """A run's id, filter and plan, and the part numbers that its log doesn't show as done."""

    request_id: int
    predicate: str | None
    plan: RangePlan
    open_parts: set[int]


def filter_applies(df: DataFrame, predicate: str | None) -> bool:
    """Whether the rows can be filtered by this text; none or a blank one keeps all."""
    try:
        filter_rows(df, predicate)
    except AnalysisException:
        return False
    return True


def latest_usable(df: DataFrame, runs: DataFrame) -> Row | None:
    """The latest of the requests whose filter can be applied to ``df``."""
    latest = runs.orderBy(F.desc("requested_at"), F.desc("request_id")).select("request_id", "parallel", "filter_text")
    return next((r for r in latest.toLocalIterator() if filter_applies(df, (r["filter_text"] or "").strip() or None)), None)


def ranges_wanted(request: Row) -> int:
    """How many ranges a request asks for; 16 if it gives no usable number."""
    return request["parallel"] if (request["parallel"] or 0) >= 1 else 16


def last_run(df: DataFrame, requests: DataFrame, log: DataFrame, source: str, target: str, key: str) -> FailedRun | None:
    """The latest full load of ``df`` from ``source`` into ``target`` whose filter is usable.

    Names are compared trimmed and in any case. The plan has as many ranges as the request
    asked for, or 16. A range is done if the log has a SUCCESS line with its number.
    """
    same = lambda column, name: F.upper(F.trim(column)) == name.upper()
    run = latest_usable(df, requests.where(same("proc", "RUN") & same("source_table", source) & same("target_table", target)))
    if run is None:
        return None
    predicate = (run["filter_text"] or "").strip() or None
    plan = KeyProfile(df, key).plan(ranges_wanted(run))
    lines = log.where((F.col("request_id") == run["request_id"]) & (F.col("level") == "SUCCESS"))
    done = {r[0] for r in lines.select("part_num").distinct().collect()}
    return FailedRun(run["request_id"], predicate, plan, {r[0] for r in plan.ranges} - done)


def resume(df: DataFrame, target: str, run: FailedRun) -> int:
    """Reloads the open ranges of a run, each staged apart and then swapped in as the whole
    content of its partition. Others stay untouched, and so does everything if staging
    fails. Resuming twice gives the same target. Returns the rows written."""
    return restart_chunks(df, target, run.plan.key, run.plan, run.open_parts, run.predicate)


def restart_failed(df: DataFrame, target: str, chunks: DataFrame, requests: DataFrame, source_name: str, target_name: str, key: str) -> int:
    """Reloads the chunks that the last full load of a table never completed; returns the rows written.

    ``chunks`` lists (request_id, part_num) as the log shows them. Those of earlier loads are
    left alone, since the last one replaced all they had written.
    """
    run = last_run(df, requests, chunks.limit(0).withColumn("level", F.lit("")), source_name, target_name, key)
    if run is None:
        return 0
    failed = {r[0] for r in chunks.where(F.col("request_id") == run.request_id).select("part_num").collect()}
    return restart_chunks(df, target, run.plan.key, run.plan, failed & run.open_parts, run.predicate)

"""Jobs on the loader's log: run summaries, chunk states, errors, throughput and timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.operators.logs import chunk_summary, distinct_lines, is_start, test_mismatches
from spanload.operators.overlaps import interval_overlaps
from spanload.sinks.tables import write_side_table
from spanload.sources.tables import read_table

_LOG_SQL = "(SELECT DISTINCT * FROM job_log)"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_log")


def test_log_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Verification rounds whose logged source and target counts differ."""
    return test_mismatches(_log(spark, root))


TEST_LOG_MISMATCHES_SQL = f"""
WITH t AS (SELECT log_id, logged_at, regexp_extract(message, '^Test#:([0-9]+) -> Source:([0-9]+) Target:([0-9]+)$', ['r', 's', 't']) AS m
           FROM {_LOG_SQL} WHERE starts_with(logger, 'LOADER.TEST:')
             AND regexp_full_match(message, 'Test#:([0-9]+) -> Source:([0-9]+) Target:([0-9]+)'))
SELECT log_id, logged_at, m.r::INT AS round, m.s::BIGINT AS source_rows, m.t::BIGINT AS target_rows
FROM t WHERE m.s::BIGINT <> m.t::BIGINT
"""


def chunk_last_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every chunk of every load."""
    return chunk_summary(_log(spark, root)).select("request_id", "part_num", "last_level", "last_logged_at", "lines")


CHUNK_LAST_STATUS_SQL = f"""
SELECT request_id, part_num, arg_max(level, (logged_at, log_id)) AS last_level, max(logged_at) AS last_logged_at,
       count(*)::BIGINT AS lines
FROM {_LOG_SQL} WHERE request_id IS NOT NULL AND part_num IS NOT NULL GROUP BY 1, 2
"""


def failed_chunk_restart(spark: SparkSession, root: str) -> DataFrame:
    """Chunks that started or failed and never succeeded: the ones a restart must reload."""
    s = chunk_summary(_log(spark, root))
    return s.where((F.col("started") | (F.col("errors") > 0)) & ~F.col("succeeded")).select(
        "request_id", "part_num", "last_error", F.col("errors").cast("long").alias("errors")
    )


FAILED_CHUNK_RESTART_SQL = f"""
SELECT request_id, part_num,
       arg_max(message, (logged_at, log_id)) FILTER (WHERE level = 'ERROR') AS last_error,
       count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS errors
FROM {_LOG_SQL} WHERE request_id IS NOT NULL AND part_num IS NOT NULL
GROUP BY 1, 2
HAVING (bool_or(level = 'INFO' AND starts_with(message, 'Started')) OR count(*) FILTER (WHERE level = 'ERROR') > 0)
   AND NOT bool_or(level = 'SUCCESS')
"""


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per load request: chunks started and finished, rows, errors, outcome."""
    req = read_table(spark, root, "load_requests").select("request_id", "proc")
    lines = distinct_lines(_log(spark, root), F.col("request_id").isNotNull())
    success = F.col("level") == "SUCCESS"
    per_chunk = lines.groupBy("request_id", "part_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
        F.sum(F.when(success, F.col("row_count"))).alias("rows"),
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
        F.max(is_start()).alias("started"),
        F.max(success).alias("succeeded"),
    )
    chunk = F.col("part_num").isNotNull()
    per_request = per_chunk.groupBy("request_id").agg(
        F.sum("lines").cast("long").alias("log_lines"),
        F.count(F.when(chunk & F.col("started"), 1)).alias("chunks_started"),
        F.count(F.when(chunk & F.col("succeeded"), 1)).alias("chunks_succeeded"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.sum("errors").cast("long").alias("errors"),
        F.min("first").alias("first_logged_at"),
        F.max("last").alias("last_logged_at"),
        F.count(F.when(chunk & F.col("started") & ~F.col("succeeded"), 1)).alias("_unfinished"),
    )
    out = req.join(per_request, "request_id", "left")
    outcome = (
        F.when(F.col("log_lines").isNull(), "no_log")
        .when(F.col("errors") > 0, "failed")
        .when((F.col("chunks_started") > 0) & (F.col("_unfinished") == 0), "complete")
        .otherwise("incomplete")
    )
    return out.select(
        "request_id",
        "proc",
        F.coalesce("log_lines", F.lit(0)).cast("long").alias("log_lines"),
        F.coalesce("chunks_started", F.lit(0)).cast("long").alias("chunks_started"),
        F.coalesce("chunks_succeeded", F.lit(0)).cast("long").alias("chunks_succeeded"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        "first_logged_at",
        "last_logged_at",
        outcome.alias("outcome"),
    )


RUN_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM {_LOG_SQL} WHERE request_id IS NOT NULL),
c AS (SELECT request_id, part_num, bool_or(level = 'INFO' AND starts_with(message, 'Started')) AS st,
             bool_or(level = 'SUCCESS') AS su FROM l WHERE part_num IS NOT NULL GROUP BY 1, 2),
a AS (SELECT request_id, count(*) AS log_lines, count(*) FILTER (WHERE level = 'ERROR') AS errors,
             coalesce(sum(row_count) FILTER (WHERE level = 'SUCCESS'), 0) AS rows_loaded,
             min(logged_at) AS f, max(logged_at) AS t FROM l GROUP BY 1),
b AS (SELECT request_id, count(*) FILTER (WHERE st) AS cs, count(*) FILTER (WHERE su) AS cu,
             count(*) FILTER (WHERE st AND NOT su) AS un FROM c GROUP BY 1)
SELECT r.request_id, r.proc, coalesce(a.log_lines, 0)::BIGINT AS log_lines, coalesce(b.cs, 0)::BIGINT AS chunks_started,
       coalesce(b.cu, 0)::BIGINT AS chunks_succeeded, coalesce(a.rows_loaded, 0)::BIGINT AS rows_loaded,
       coalesce(a.errors, 0)::BIGINT AS errors, a.f AS first_logged_at, a.t AS last_logged_at,
       CASE WHEN a.log_lines IS NULL THEN 'no_log' WHEN a.errors > 0 THEN 'failed'
            WHEN coalesce(b.cs, 0) > 0 AND coalesce(b.un, 0) = 0 THEN 'complete' ELSE 'incomplete' END AS outcome
FROM load_requests r LEFT JOIN a USING (request_id) LEFT JOIN b USING (request_id)
"""


def error_digest(spark: SparkSession, root: str) -> DataFrame:
    """Errors per day and error code, with the number of requests affected."""
    lines = distinct_lines(_log(spark, root), F.col("level") == "ERROR")
    return lines.groupBy(
        F.to_date("logged_at").alias("day"), F.substring_index("message", ":", 1).alias("code")
    ).agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("request_id").cast("long").alias("requests"))


ERROR_DIGEST_SQL = f"""
SELECT logged_at::DATE AS day, split_part(message, ':', 1) AS code, count(*)::BIGINT AS errors,
       count(DISTINCT request_id)::BIGINT AS requests
FROM {_LOG_SQL} WHERE level = 'ERROR' GROUP BY 1, 2
"""


def log_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per logger, lines without a request or naming an unknown one; the bad lines
    are written to a quarantine table."""
    lines = distinct_lines(_log(spark, root))
    known = read_table(spark, root, "load_requests").select("request_id", F.lit(True).alias("_known"))
    marked = lines.join(known, "request_id", "left").withColumn(
        "problem",
        F.when(F.col("request_id").isNull(), "null_request").when(F.col("_known").isNull(), "unknown_request"),
    )
    bad = write_side_table(spark, marked.where(F.col("problem").isNotNull()).drop("_known"), "log_quarantine")
    return bad.groupBy("logger").agg(
        F.count(F.when(F.col("problem") == "null_request", 1)).alias("null_request"),
        F.count(F.when(F.col("problem") == "unknown_request", 1)).alias("unknown_request"),
    )


LOG_REFERENCE_CHECK_SQL = f"""
SELECT logger, count(*) FILTER (WHERE request_id IS NULL)::BIGINT AS null_request,
       count(*) FILTER (WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM load_requests))::BIGINT AS unknown_request
FROM {_LOG_SQL} GROUP BY 1
HAVING count(*) FILTER (WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM load_requests)) > 0
"""


def _success_timings(spark: SparkSession, root: str, usable: Column) -> DataFrame:
    return distinct_lines(_log(spark, root), (F.col("level") == "SUCCESS") & usable)


def load_throughput_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows written and rows per second per day and loading mode."""
    lines = _success_timings(spark, root, F.col("row_count").isNotNull() & (F.col("elapsed_ms") > 0))
    daily = lines.groupBy(F.to_date("logged_at").alias("day"), "logger").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("row_count").cast("long").alias("rows_written"),
        (F.sum("elapsed_ms") / 1000.0).cast("double").alias("seconds"),
    )
    return daily.withColumn("rows_per_sec", (F.col("rows_written") / F.col("seconds")).cast("double"))


LOAD_THROUGHPUT_DAILY_SQL = f"""
SELECT logged_at::DATE AS day, logger, count(*)::BIGINT AS chunks, sum(row_count)::BIGINT AS rows_written,
       sum(elapsed_ms) / 1000.0 AS seconds, sum(row_count) / (sum(elapsed_ms) / 1000.0) AS rows_per_sec
FROM {_LOG_SQL} WHERE level = 'SUCCESS' AND row_count IS NOT NULL AND elapsed_ms > 0 GROUP BY 1, 2
"""


def chunk_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail chunk durations per loading mode (rank error below 0.01%)."""
    lines = _success_timings(spark, root, F.col("elapsed_ms").isNotNull())
    q = lines.groupBy("logger").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], 10000).alias("q"),
    )
    return q.select("logger", "lines", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def chunk_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line elapsed_ms = intercept + slope * row_count over chunk success lines."""
    lines = _success_timings(spark, root, F.col("row_count").isNotNull() & F.col("elapsed_ms").isNotNull())
    y, x = F.col("elapsed_ms").cast("double"), F.col("row_count").cast("double")
    fit = lines.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.regr_intercept(y, x).alias("_b"),
        F.regr_slope(y, x).alias("_m"),
        F.regr_r2(y, x).alias("_r2"),
        F.avg(y).alias("_mean"),
        (F.min("row_count") == F.max("row_count")).alias("_flat"),
    )
    flat = F.coalesce(F.col("_flat"), F.lit(True))
    return fit.select(
        "training_rows",
        F.when(flat, F.col("_mean")).otherwise(F.col("_b")).alias("intercept"),
        F.when(flat, F.lit(0.0)).otherwise(F.col("_m")).alias("slope"),
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"),
    )


CHUNK_DURATION_MODEL_SQL = f"""
SELECT count(*)::BIGINT AS training_rows,
       CASE WHEN coalesce(min(row_count) = max(row_count), true) THEN avg(elapsed_ms) ELSE regr_intercept(elapsed_ms, row_count) END AS intercept,
       CASE WHEN coalesce(min(row_count) = max(row_count), true) THEN 0.0 ELSE regr_slope(elapsed_ms, row_count) END AS slope,
       CASE WHEN coalesce(min(row_count) = max(row_count), true) THEN NULL ELSE regr_r2(elapsed_ms, row_count) END AS r2
FROM {_LOG_SQL} WHERE level = 'SUCCESS' AND row_count IS NOT NULL AND elapsed_ms IS NOT NULL
"""


def load_request_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each load request ran, and how many others ran on the same target meanwhile and for how long."""
    requests = read_table(spark, root, "load_requests").select("request_id", F.upper(F.trim("target_table")).alias("target_table"))
    spans = _log(spark, root).where(F.col("request_id").isNotNull()).groupBy("request_id")
    spans = spans.agg(F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"))
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {c})")
    timed = requests.join(spans, "request_id", "left").withColumns({"_start": micros("started_at"), "_end": micros("ended_at")})
    return interval_overlaps(timed, "target_table", "_start", "_end").select(
        "request_id",
        "target_table",
        "started_at",
        "ended_at",
        F.col("others").alias("overlapping_requests"),
        (F.col("covered") / 1e6).alias("overlap_seconds"),
    )


LOAD_REQUEST_TIMELINE_SQL = """
WITH l AS (SELECT request_id, min(logged_at) AS s, max(logged_at) AS e FROM job_log GROUP BY 1),
r AS (SELECT request_id, upper(trim(target_table)) AS target, s, e FROM load_requests LEFT JOIN l USING (request_id)),
t AS (SELECT target, s AS a FROM r WHERE s IS NOT NULL UNION SELECT target, e FROM r WHERE e IS NOT NULL),
g AS (SELECT target, a, lead(a) OVER (PARTITION BY target ORDER BY a) AS b FROM t),
c AS (SELECT g.target, a, b FROM g JOIN r ON r.target = g.target AND s <= a AND e >= b GROUP BY ALL HAVING count(*) > 1)
SELECT request_id, target AS target_table, s AS started_at, e AS ended_at,
       (SELECT count(*) FROM r o WHERE o.target = r.target AND o.request_id <> r.request_id AND o.s <= r.e AND o.e >= r.s)::BIGINT AS overlapping_requests,
       coalesce((SELECT sum(epoch_us(b) - epoch_us(a)) FROM c WHERE c.target = r.target AND a >= r.s AND b <= r.e), 0) / 1e6 AS overlap_seconds
FROM r
"""

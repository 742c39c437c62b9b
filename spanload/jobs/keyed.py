"""Jobs on the keyed job-state table and its change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanload.functions.exact import counter_problem
from spanload.operators.keyed import (
    accumulate_by_key,
    delete_by_key,
    key_collisions,
    lookup_keys,
    unreadable_counters,
    upsert_by_key,
)
from spanload.sinks.tables import write_side_table
from spanload.sources.tables import read_table


def _params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_params")


def _events(spark: SparkSession, root: str, op: str) -> DataFrame:
    """Events of one operation, each event_id once (redelivered events are exact copies)."""
    ev = read_table(spark, root, "param_events").where(F.col("op") == op)
    return ev.dropDuplicates(["event_id"])


def param_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The completed and error counters of every load request's source."""
    req = read_table(spark, root, "load_requests")
    params = _params(spark, root)
    base = F.concat(F.col("source_table"), F.lit("@"), F.col("db_link"))
    probes = req.select(
        "request_id",
        F.concat(base, F.lit(":COMPLETED")).alias("_kc"),
        F.concat(base, F.lit(":ERROR")).alias("_ke"),
    )
    out = lookup_keys(probes, "_kc", params, name="completed")
    out = lookup_keys(out, "_ke", params, name="error")
    return out.select("request_id", "completed", "error")


PARAM_LOOKUP_SQL = """
WITH one AS (SELECT upper(name) AS k, CASE WHEN count(*) = 1 THEN min(value) END AS v
             FROM job_params WHERE name IS NOT NULL GROUP BY 1)
SELECT r.request_id, c.v AS completed, e.v AS error
FROM load_requests r
LEFT JOIN one c ON c.k = upper(r.source_table || '@' || r.db_link || ':COMPLETED')
LEFT JOIN one e ON e.k = upper(r.source_table || '@' || r.db_link || ':ERROR')
"""


def param_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Applies the latest SET per key (by event time, then event id) to the state table."""
    sets = _events(spark, root, "SET").where(F.col("name").isNotNull())
    latest = sets.groupBy(F.upper("name").alias("name")).agg(
        F.max_by("value", F.struct("event_ts", "event_id")).alias("value")
    )
    return upsert_by_key(_params(spark, root), latest)


_EVENTS_SQL = "(SELECT DISTINCT * FROM param_events WHERE op = '{op}')"

PARAM_UPSERT_SQL = f"""
WITH s AS (SELECT upper(name) AS k, arg_max(value, (event_ts, event_id)) AS v
           FROM {_EVENTS_SQL.format(op='SET')} WHERE name IS NOT NULL GROUP BY 1)
SELECT p.name, CASE WHEN s.k IS NOT NULL THEN s.v ELSE p.value END AS value, p.description
FROM job_params p LEFT JOIN s ON s.k = upper(p.name)
UNION ALL
SELECT s.k, s.v, NULL FROM s WHERE NOT EXISTS (SELECT 1 FROM job_params p WHERE upper(p.name) = s.k)
"""


def param_delete(spark: SparkSession, root: str) -> DataFrame:
    """Removes every key named by a RESET event, all spellings."""
    return delete_by_key(_params(spark, root), _events(spark, root, "RESET"))


PARAM_DELETE_SQL = f"""
SELECT * FROM job_params p
WHERE p.name IS NULL OR upper(p.name) NOT IN (SELECT upper(name) FROM {_EVENTS_SQL.format(op='RESET')} WHERE name IS NOT NULL)
"""


def _accumulate(spark: SparkSession, root: str, op: str, null_as_zero: bool) -> DataFrame:
    params = _params(spark, root)
    events = _events(spark, root, op)
    write_side_table(spark, unreadable_counters(params, events, null_as_zero=null_as_zero), f"{op.lower()}_counter_rejects")
    return accumulate_by_key(params, events, null_as_zero=null_as_zero)


def done_counter_accumulate(spark: SparkSession, root: str) -> DataFrame:
    """Adds one per DONE event to its key's counter; a NULL counter stays NULL."""
    return _accumulate(spark, root, "DONE", False)


def error_counter_accumulate(spark: SparkSession, root: str) -> DataFrame:
    """Adds one per ERROR event to its key's counter; NULL, empty or blank counts as 0."""
    return _accumulate(spark, root, "ERROR", True)


_ACCUMULATE_SQL = """
WITH c AS (SELECT upper(name) AS k, count(*) AS c FROM {events} WHERE name IS NOT NULL GROUP BY 1)
SELECT p.name,
  CASE WHEN c.k IS NULL THEN p.value
       WHEN regexp_full_match(trim(p.value), '[+-]?[0-9]+') THEN (trim(p.value)::DECIMAL(38,0) + c.c)::VARCHAR
       {blank}
       ELSE p.value END AS value,
  p.description
FROM job_params p LEFT JOIN c ON c.k = upper(p.name)
UNION ALL
SELECT c.k, c.c::VARCHAR, NULL FROM c WHERE NOT EXISTS (SELECT 1 FROM job_params p WHERE upper(p.name) = c.k)
"""
DONE_COUNTER_ACCUMULATE_SQL = _ACCUMULATE_SQL.format(events=_EVENTS_SQL.format(op="DONE"), blank="")
ERROR_COUNTER_ACCUMULATE_SQL = _ACCUMULATE_SQL.format(
    events=_EVENTS_SQL.format(op="ERROR"), blank="WHEN p.value IS NULL OR trim(p.value) = '' THEN c.c::VARCHAR"
)


def param_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys that exist in more than one spelling (or row), which makes lookups return nothing."""
    return key_collisions(_params(spark, root))


PARAM_KEY_COLLISIONS_SQL = """
SELECT upper(name) AS key_upper, list_sort(list(DISTINCT name)) AS spellings, count(*)::BIGINT AS row_count
FROM job_params WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def counter_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Counter rows whose text cannot be read as a number; they are also written to a quarantine table."""
    params = _params(spark, root)
    counters = params.where(F.upper("name").endswith(":COMPLETED") | F.upper("name").endswith(":ERROR"))
    bad = counters.select("name", "value", counter_problem(F.col("value")).alias("problem")).where(
        F.col("problem").isNotNull()
    )
    return write_side_table(spark, bad, "counter_quarantine")


COUNTER_VALUE_CHECK_SQL = """
SELECT name, value,
  CASE WHEN value IS NULL THEN 'null' WHEN trim(value) = '' THEN 'blank' ELSE 'not_integer' END AS problem
FROM job_params
WHERE (ends_with(upper(name), ':COMPLETED') OR ends_with(upper(name), ':ERROR'))
  AND (value IS NULL OR NOT regexp_full_match(trim(value), '[+-]?[0-9]+'))
"""

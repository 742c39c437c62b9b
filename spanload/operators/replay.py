"""The keyed state table after a history of set, reset, done and error events.

Events apply per key (upper-cased name) in order of (event_ts, event_id):

* SET v: matching rows take v (even NULL); with none, a row (KEY, v, NULL) is added.
* RESET: matching rows are removed.
* DONE: an integer counter (after trimming) goes up by one, NULL stays NULL,
  other text stays; with no row, (KEY, '1', NULL) is added.
* ERROR: as DONE, but NULL, empty and blank count as 0.

The result only depends on a few positions per key: the last RESET, the first
event after it, the last SET after that, and the first ERROR after the SET.
Each is found with a map-side combined aggregate and an equi-join on the key,
so no key's events are ever sorted or gathered in one task. The events and
the per-key summaries are checkpointed, because every step reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.functions.exact import add_to_integer, is_integer_text
from spanload.workspace import scratch_root

K = "_k"


def _after(ev: DataFrame, marks: DataFrame, mark: str) -> DataFrame:
    """Events of each key strictly after the position in column ``mark`` (all when it is NULL)."""
    j = ev.join(marks.select(K, mark), K, "left")
    return j.where(F.col(mark).isNull() | (F.col("_pos") > F.col(mark))).drop(mark)


def _bump(v: Column, n: Column, first_error: Column, from_error: Column) -> Column:
    """Applies a tail of n DONE/ERROR events to the counter text ``v``."""
    readable = F.coalesce(is_integer_text(v), F.lit(False))
    blank = v.isNull() | (F.trim(v) == "")
    return (
        F.when(readable & (n > 0), add_to_integer(v, n))
        .when(blank & first_error.isNotNull(), from_error.cast("string"))
        .otherwise(v)
    )


def replay_events(base: DataFrame, events: DataFrame, key: str = "name", value: str = "value") -> DataFrame:
    """The table ``base`` after applying ``events`` (op, key, value, event_ts,
    event_id; each event once) in order. A DONE or ERROR event counts as often as its
    column ``times`` says, if there is one."""
    scratch_root(events.sparkSession)
    ev = events.where(F.col(key).isNotNull()).select(
        F.upper(key).alias(K), F.struct("event_ts", "event_id").alias("_pos"), "op", F.col(value).alias("_val"),
        (F.col("times") if "times" in events.columns else F.lit(1)).alias("_times"),
    )
    # The events feed every step below; checkpointing them (to the shared
    # folder) keeps each step from re-reading and re-deduplicating the input.
    ev = ev.checkpoint()
    # 1. The last RESET of each key: only later events matter.
    resets = ev.groupBy(K).agg(F.max(F.when(F.col("op") == "RESET", F.col("_pos"))).alias("_reset"))
    live = _after(ev, resets, "_reset")
    # 2. The first event after it (it creates the row when none is left) and the last SET.
    marks = live.groupBy(K).agg(
        F.min(F.struct("_pos", "op", "_val", "_times")).alias("_first"),
        F.max(F.when(F.col("op") == "SET", F.struct("_pos", "_val"))).alias("_set"),
    )
    has_base = base.where(F.col(key).isNotNull()).select(F.upper(key).alias(K)).distinct().withColumn("_base", F.lit(True))
    keys = resets.join(marks, K, "left").join(has_base, K, "left")
    created = F.col("_reset").isNotNull() | F.col("_base").isNull()
    keys = keys.select(
        K,
        created.alias("_created"),
        F.col("_first").isNotNull().alias("_alive"),
        F.when(F.col("_first.op") == "SET", F.col("_first._val")).otherwise(F.col("_first._times").cast("string")).alias("_v0"),
        F.col("_set._val").alias("_setval"),
        F.col("_set").isNotNull().alias("_hasset"),
        F.coalesce(F.col("_set._pos"), F.when(created, F.col("_first._pos"))).alias("_start"),
    ).checkpoint()
    # 3. The counter events after the last value was set: how many, and the first ERROR.
    tail = _after(live, keys, "_start")
    counts = tail.groupBy(K).agg(
        F.sum("_times").alias("_n"), F.min(F.when(F.col("op") == "ERROR", F.col("_pos"))).alias("_err")
    )
    # 4. Events from that first ERROR on, which count for a counter that was blank until then.
    flagged = counts.where(F.col("_err").isNotNull())
    from_err = tail.join(flagged.select(K, "_err"), K).where(F.col("_pos") >= F.col("_err")).groupBy(K).agg(
        F.sum("_times").alias("_from_err")
    )
    summary = keys.join(counts, K, "left").join(from_err, K, "left").select(
        K, "_created", "_alive", "_v0", "_setval", "_hasset",
        F.coalesce("_n", F.lit(0)).alias("_n"), "_err", "_from_err",
    ).checkpoint()

    def final(v0: Column) -> Column:
        return F.when(F.col("_hasset"), F.col("_setval")).otherwise(v0)

    b = base.withColumn(K, F.upper(key))
    untouched = b.join(summary.select(K), K, "left_anti").drop(K)
    kept = (
        b.join(summary.where(~F.col("_created")), K)
        .withColumn("_v", final(F.col(value)))
        .withColumn(value, _bump(F.col("_v"), F.col("_n"), F.col("_err"), F.col("_from_err")))
        .select(*base.columns)
    )
    born = summary.where(F.col("_created") & F.col("_alive")).withColumn("_v", final(F.col("_v0")))
    born = born.select(
        *[
            F.col(K).alias(c) if c == key else (
                _bump(F.col("_v"), F.col("_n"), F.col("_err"), F.col("_from_err")).alias(c) if c == value
                else F.lit(None).cast(base.schema[c].dataType).alias(c)
            )
            for c in base.columns
        ]
    )
    return untouched.unionByName(kept).unionByName(born)


def condense_events(events: DataFrame, *groups: str) -> DataFrame:
    """(groups..., steps): what the events of each group do, in at most four steps that
    :func:`replay_events` takes in their place.

    ``events`` has op, value, event_ts and event_id, each event once. Of one key's events
    between two moments only these matter: the last RESET, the last SET after it, and
    of the counts that follow, how many come before the first ERROR and how many from it on.
    """
    scratch_root(events.sparkSession)
    by = list(groups)
    ev = events.select(*by, F.struct("event_ts", "event_id").alias("_pos"), "op", "value").checkpoint()
    last = lambda op: F.max(F.when(F.col("op") == op, F.struct("_pos", "value")))
    marks = ev.groupBy(*by).agg(last("RESET").alias("_reset"), last("SET").alias("_set"), F.max(F.when(F.col("op").isin("RESET", "SET"), F.col("_pos"))).alias("_start"))
    tail = ev.join(marks.select(*by, "_start"), by).where(F.col("_start").isNull() | (F.col("_pos") > F.col("_start"))).drop("_start")
    errors = tail.where(F.col("op") == "ERROR").groupBy(*by).agg(F.min("_pos").alias("_error"))
    late = F.coalesce(F.col("_pos") >= F.col("_error"), F.lit(False))
    counted = tail.join(errors, by, "left").groupBy(*by).agg(
        F.min(F.when(~late, F.col("_pos"))).alias("_done"), F.count_if(~late).alias("_dones"), F.first("_error").alias("_error"), F.count_if(late).alias("_errors")
    )

    def step(pos: str, op: str, value: Column, times: Column) -> Column:
        fields = F.col(f"{pos}.event_ts").alias("event_ts"), F.col(f"{pos}.event_id").alias("event_id")
        return F.when(F.col(pos).isNotNull(), F.struct(*fields, F.lit(op).alias("op"), value.alias("value"), times.alias("times")))

    none, once = F.lit(None).cast("string"), F.lit(1).cast("long")
    live_set = F.when(F.col("_set._pos") == F.col("_start"), F.col("_set._pos"))
    found = marks.join(counted, by, "left").withColumn("_reset", F.col("_reset._pos")).withColumn("_live", live_set)
    steps = [step("_reset", "RESET", none, once), step("_live", "SET", F.col("_set.value"), once),
             step("_done", "DONE", none, F.col("_dones")), step("_error", "ERROR", none, F.col("_errors"))]
    return found.select(*by, F.array_compact(F.array(*steps)).alias("steps"))

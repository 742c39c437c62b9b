"""The keyed state table maintained continuously from its event stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.operators.replay import condense_events, replay_events
from spanload.streaming.arrivals import arrivals_like, keep_arrivals
from spanload.streaming.publish import publish_version, restore_table

KEY, DAY = "event_key", "event_day"
#: The day of events without a time, which apply before all others.
BEFORE_ALL = -(2**31)


def replay_stream(
    spark: SparkSession,
    base: DataFrame,
    events_path: str,
    events_schema: T.StructType,
    table: str,
    root: str,
    checkpoint: str,
    key: str = "name",
    value: str = "value",
) -> DataFrame:
    """Keeps ``table`` equal to ``base`` with every event that has arrived applied
    in (event_ts, event_id) order, each event_id once.

    Each micro-batch keeps its events in order of their day and condenses anew only the days
    of the keys it touched, to at most four steps for a key and day. The keys' values follow
    from the steps of all their days, so a late event takes its place in time without a second
    look at the other days. The new state is published as a table version. A batch that
    runs again changes nothing. Events without a key are left out; those without a time come first.
    """
    root = root.rstrip("/")
    events_root, steps_root, state_root = f"{root}/events", f"{root}/steps", f"{root}/state"
    if not restore_table(spark, table, state_root):
        publish_version(spark, base, table, state_root, "initial")
    stream = spark.readStream.schema(events_schema).parquet(events_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.unix_date(F.to_date("event_ts")), F.lit(BEFORE_ALL))
        rows = batch.where(F.col(key).isNotNull()).select(
            F.upper(key).alias(KEY), day.alias(DAY), "event_ts", "event_id", "op", F.col(value).alias("value")
        )
        new = keep_arrivals(rows, events_root, batch_id, DAY)
        if new.isEmpty():
            return
        history = arrivals_like(new, events_root, DAY, KEY, DAY).dropDuplicates(["event_id"])
        version = F.struct(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"))
        condensed = condense_events(history, KEY, DAY).withColumn("version", version)
        touched = keep_arrivals(condensed, steps_root, batch_id, KEY)
        # Of a day that was condensed more than once, the last version holds all its events.
        latest = arrivals_like(touched, steps_root, KEY, KEY).groupBy(KEY, DAY).agg(F.max_by("steps", "version").alias("steps"))
        steps = latest.select(F.col(KEY).alias(key), F.inline("steps")).withColumnRenamed("value", value)

        keys = touched.select(KEY).distinct()
        spark.catalog.refreshTable(table)
        current = spark.table(table)
        others = current.join(keys, F.upper(current[key]) == keys[KEY], "left_anti")
        mine = base.join(keys, F.upper(base[key]) == keys[KEY], "left_semi")
        publish_version(spark, others.unionByName(replay_events(mine, steps, key, value)), table, state_root, batch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)

"""Known answers on the shared tables: the returned line item copy, order plans,
filters, list partitions and the keyed-table cases."""

import os

import pytest
from pyspark.sql import functions as F

from bags import bag

from spanload.jobs import examples
from spanload.operators.keyed import accumulate_by_key, delete_by_key, lookup_keys, upsert_by_key
from spanload.operators.shaping import filter_rows
from spanload.plans.ranges import KeyProfile
from spanload.sources.tables import read_table

RETURNED = {
    "sf0.001": [
        (1, 0, 184, 746, 249), (2, 185, 379, 753, 255), (3, 380, 557, 748, 225), (4, 559, 751, 752, 240),
        (5, 752, 936, 750, 239), (6, 937, 1119, 751, 234), (7, 1120, 1315, 749, 265), (8, 1316, 1499, 751, 261),
    ],
    "sf0.01": [
        (1, 0, 1912, 7500, 2454), (2, 1913, 3791, 7498, 2513), (3, 3792, 5650, 7498, 2484),
        (4, 5651, 7517, 7503, 2539), (5, 7518, 9399, 7499, 2555), (6, 9400, 11244, 7499, 2528),
        (7, 11245, 13131, 7502, 2475), (8, 13132, 14999, 7501, 2498),
    ],
}


@pytest.mark.parametrize("folder", sorted(RETURNED))
def test_returned_lineitems_copy(spark, data_dir, folder):
    rows = examples.returned_lineitems_copy(spark, os.path.join(data_dir, folder)).orderBy("part_num").collect()
    assert [tuple(r) for r in rows] == RETURNED[folder]


def test_orders_plan_and_or_filter(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "sf0.01"), "orders")
    plan = KeyProfile(orders, "o_orderkey").plan(4)
    assert list(plan.ranges) == [(1, 0, 3749, 3750), (2, 3750, 7499, 3750), (3, 7500, 11249, 3750), (4, 11250, 14999, 3750)]
    pred = "o_orderstatus = 'F' OR o_orderstatus = 'P'"
    correct = sum(
        filter_rows(orders.where(F.col("o_orderkey").between(lo, hi)), pred).count() for _, lo, hi, _ in plan.ranges
    )
    pasted = sum(
        orders.where(f"{pred} AND o_orderkey BETWEEN {lo} AND {hi}").count() for _, lo, hi, _ in plan.ranges
    )
    assert (correct, pasted) == (10021, 24820)


def test_documents_weighted_plan(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    plan = KeyProfile(docs, "doc_id", "n_chars").plan(4)
    assert [(lo, hi, w) for _, lo, hi, w in plan.ranges] == [
        (0, 251, 600092), (252, 495, 602633), (496, 744, 603965), (745, 999, 603180)
    ]


def test_events_default_partition(spark, data_dir):
    rows = examples.events_user_partitions(spark, os.path.join(data_dir, "sf0.01")).where("part_num = 0").collect()
    assert rows[0]["row_count"] == 7809


@pytest.fixture()
def params(spark):
    return spark.createDataFrame(
        [("batch_size", "100", "rows"), ("DONE", "2", None), ("blank", None, None), ("dup", "1", None), ("DUP", "2", None)],
        "name string, value string, description string",
    )


def _rows(df):
    return bag(df.collect())


def test_lookup(spark, params):
    probes = spark.createDataFrame([(1, "Batch_Size"), (2, "dup"), (3, "nope"), (4, None)], "id int, k string")
    got = sorted((r["id"], r["value"]) for r in lookup_keys(probes, "k", params).collect())
    assert got == [(1, "100"), (2, None), (3, None), (4, None)]


def test_upsert(spark, params):
    updates = spark.createDataFrame([("Batch_Size", "200"), ("mode", "x"), ("dup", "9")], "name string, value string")
    assert _rows(upsert_by_key(params, updates)) == bag(
        [("batch_size", "200", "rows"), ("DONE", "2", None), ("blank", None, None), ("dup", "9", None),
         ("DUP", "9", None), ("MODE", "x", None)]
    )


def test_upsert_to_null_overwrites(spark, params):
    updates = spark.createDataFrame([("done", None)], "name string, value string")
    assert _rows(upsert_by_key(params, updates))[("DONE", None, None)] == 1


def test_delete(spark, params):
    keys = spark.createDataFrame([("Dup",), ("nope",)], "name string")
    assert _rows(delete_by_key(params, keys)) == bag(
        [("batch_size", "100", "rows"), ("DONE", "2", None), ("blank", None, None)]
    )


def test_accumulate(spark, params):
    events = spark.createDataFrame([("done",), ("Done",), ("new",), ("blank",)], "name string")
    assert _rows(accumulate_by_key(params, events)) == bag(
        [("batch_size", "100", "rows"), ("DONE", "4", None), ("blank", None, None), ("dup", "1", None),
         ("DUP", "2", None), ("NEW", "1", None)]
    )
    errors = _rows(accumulate_by_key(params, events, null_as_zero=True))
    assert errors[("blank", "1", None)] == 1 and errors[("DONE", "4", None)] == 1

"""Versioned store, upserts and update-only merges."""

import tempfile

from pyspark.sql import functions as F

from lotsight.functions import text_to_epoch_millis
from lotsight.sources import TableStore, update_only, upsert


def test_versions_switch_only_after_write(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="lotsight-store-"))
    assert store.read("t") is None
    store.write_version(spark.createDataFrame([(1,)], "a int"), "t")
    store.write_version(spark.createDataFrame([(2,), (3,)], "a int"), "t")
    assert store.current_version("t") == 2
    assert sorted(r.a for r in store.read("t").collect()) == [2, 3]
    # Appends with the same batch id replace that batch.
    store.append(spark.createDataFrame([(1,)], "a int"), "log", "b1")
    store.append(spark.createDataFrame([(1,), (2,)], "a int"), "log", "b1")
    assert store.read_appended("log").count() == 2


def test_appended_rows_are_matched_by_folder_without_a_regular_expression(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="lotsight-store-"))
    for batch_id, values in (("b1", [1, None]), ("b2", [2, 2]), ("b10", [3]), ("b1", [4, None])):
        store.append(spark.createDataFrame([(v,) for v in values], "a int"), "log", batch_id)
    rows = store.read_appended("log")
    assert sorted(map(str, rows.collect())) == sorted(map(str, rows.sparkSession.createDataFrame(
        [(4, "b1"), (None, "b1"), (2, "b2"), (2, "b2"), (3, "b10")], "a int, batch string").collect()))
    assert [r.a for r in store.read_batch("log", "b2").collect()] == [2, 2] and store.read_batch("log", "b3") is None
    # The match is made for every row, where a regular expression costs more than the scan.
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_upsert_and_update_only(spark):
    old = spark.createDataFrame([("k1", 1.0), ("k2", 2.0)], "k string, v double")
    new = spark.createDataFrame([("k2", 20.0), ("k3", 30.0)], "k string, v double")
    assert sorted(map(tuple, upsert(old, new, ["k"]).collect())) == [("k1", 1.0), ("k2", 20.0), ("k3", 30.0)]
    assert sorted(map(tuple, update_only(old, new, ["k"], ["v"]).collect())) == [("k1", 1.0), ("k2", 20.0)]


def test_text_to_epoch_millis(spark):
    df = spark.createDataFrame([("1970-01-01 00:00:01",), ("",), ("garbage",), (None,)], "s string")
    assert [r[0] for r in df.select(text_to_epoch_millis(F.col("s"))).collect()] == [1000, 0, 0, 0]


def test_failed_write_keeps_the_current_version(spark):
    import pytest

    store = TableStore(spark, tempfile.mkdtemp(prefix="lotsight-store-"))
    store.write_version(spark.createDataFrame([(1,)], "a int"), "t")
    failing = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("a"))
    with pytest.raises(Exception):
        store.write_version(failing, "t")
    assert store.current_version("t") == 1
    assert [r.a for r in store.read("t").collect()] == [1]

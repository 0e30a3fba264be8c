"""Column functions on hand-made values, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from lotsight.functions import draw_int, epoch_millis, hex_id, iso_week_id, model_number, month_id, round_cents, trim_ws


def test_trim_and_draw_numbers(spark):
    df = spark.createDataFrame(
        [(" 2024006 ", "　Anost Province ", "\u0085\ufeffx\t"), ("20x4006", "  ", None)], "d string, p string, q string"
    )
    rows = df.select(draw_int("d").alias("d"), trim_ws("p").alias("p"), trim_ws("q").alias("q")).collect()
    # U+0085 is white space, the byte-order mark U+FEFF is not.
    assert rows[0] == (2024006, "Anost Province", "\ufeffx")
    assert rows[1] == (None, "", None)


def test_week_and_month_ids(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2026, 1, 4),), (dt.date(2026, 6, 30),)], "d date")
    got = df.select(iso_week_id("d"), month_id("d")).collect()
    assert [tuple(r) for r in got] == [(2025001, 2024012), (2026001, 2026001), (2026027, 2026006)]


def test_model_number_pads_to_three_digits_without_truncating(spark):
    df = spark.createDataFrame([(9,), (10,), (1000,)], "s int")
    got = [r[0] for r in df.select(model_number(F.lit("RandomForest"), F.lit(dt.date(2017, 7, 7)), F.col("s"))).collect()]
    assert got == ["RandomForest||20170707009", "RandomForest||20170707010", "RandomForest||201707071000"]


def test_round_cents_and_ids(spark):
    df = spark.createDataFrame([(3448.6,), (200676.66666,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [3448.6, 200676.67, 2.5]
    ids = df.select(hex_id("x")).collect()
    assert all(len(r[0]) == 32 for r in ids) and len({r[0] for r in ids}) == 3


def test_epoch_millis_reads_wall_clock_as_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 21, 0, 0),)], "t timestamp_ntz")
    assert df.select(epoch_millis("t")).first()[0] == 1782853200000

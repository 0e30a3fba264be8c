"""Streams equal the batch jobs, whatever the batching, and restarts count nothing twice."""

import os
import tempfile

from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.plans import risk, sales
from lotsight.sources import TableStore, read_table
from lotsight.sources.tables import SCHEMA_DDL
from lotsight.streaming import flows, incremental


def _split(df, folder, name, parts):
    """Write ``df`` as several files in random order, each later file repeating some
    rows of the one before it (late, repeated deliveries)."""
    shuffled = df.withColumn("_k", F.rand(11)).orderBy("_k").drop("_k")
    chunks = shuffled.randomSplit([1.0] * parts, seed=5)
    for i, chunk in enumerate(chunks):
        # Later files repeat a few rows that an earlier file already delivered.
        extra = chunks[i - 1].limit(5) if i > 0 else chunk.limit(0)
        chunk.unionByName(extra).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp_{i}"))
        part = [f for f in os.listdir(os.path.join(folder, f"tmp_{i}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(folder, f"tmp_{i}", part), os.path.join(folder, f"{name}_{i:03d}.parquet"))


def _state(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="lotsight-state-"))


def test_streaming_totals_equal_batch_and_survive_restart(spark, small):
    folder = tempfile.mkdtemp(prefix="lotsight-stream-")
    ds = read_table(spark, small, "draw_sales")
    _split(ds, folder, "draw_sales", 4)
    store = _state(spark)

    def source():
        return incremental.stream_files(spark, folder, SCHEMA_DDL["draw_sales"], "draw_sales_*.parquet", max_files=1)

    got = flows.draw_totals(source(), store)
    want = sorted(map(tuple, sales.draw_totals(ds, "cityid").collect()))
    assert sorted(map(tuple, got.collect())) == want
    assert store.current_version("draw_totals") == 4
    again = flows.draw_totals(source(), store)
    assert sorted(map(tuple, again.collect())) == want and store.current_version("draw_totals") == 4


def test_streaming_streaks_equal_whole_log(spark, small):
    folder = tempfile.mkdtemp(prefix="lotsight-stream-")
    log = read_table(spark, small, "score_log")
    _split(log, folder, "score_log", 3)
    source = incremental.stream_files(spark, folder, SCHEMA_DDL["score_log"], "score_log_*.parquet", max_files=1)
    got = flows.risk_streaks(source, _state(spark))
    want = risk.account_streak_state(log)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streaks_keep_late_repeated_and_incomplete_results_right(spark, tmp_path):
    # Results made up for the test: (result_uuid, account, preds_time, prediction_label).
    batches = [
        [("r1", "a", "2026-06-01 10:05:00", 3), ("r4", "a", "2026-06-01 12:00:00", 3), ("r5", "b", "2026-06-02 09:00:00", 3),
         ("r6", None, "2026-06-01 10:00:00", 3), ("r7", "b", None, 3), ("r8", "c", None, 3), ("r9", "d", "2026-06-01 10:00:00", None)],
        [("r2", "a", "2026-06-01 10:10:00", 3), ("r1", "a", "2026-06-01 10:05:00", 3), ("r10", "d", "2026-06-01 10:30:00", 3)],
        [("r3", "a", "2026-06-01 10:07:00", 0), ("r11", None, None, None), ("r12", "e", "2026-06-03 00:00:00", 0)],
    ]
    schema = "result_uuid string, account string, preds_time string, prediction_label int"
    store = _state(spark)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/score_log_{i}.parquet")
        source = incremental.stream_files(spark, str(tmp_path), SCHEMA_DDL["score_log"], "score_log_*.parquet")
        got = {tuple(r) for r in flows.risk_streaks(source, store).collect()}
        known = spark.createDataFrame(list({r for batch in batches[: i + 1] for r in batch if r[2]}), schema)
        assert got == {tuple(r) for r in risk.account_streak_state(known).collect()}  # results without a time don't count
    assert ("a", "2026-06-01 12:00:00", "r4", 2) in got and len(got) == 4
    # Later batches read these rows again, so they hold no more than the streaks need.
    assert set(store.read_appended("accepted").columns) == {"result_uuid", "account", "preds_time", "prediction_label", "_day", "batch"}


def test_streaming_history_roll_equals_batch_roll(spark, small):
    folder = tempfile.mkdtemp(prefix="lotsight-stream-")
    ds = read_table(spark, small, "draw_sales")
    _split(ds, folder, "draw_sales", 3)
    start, cal = read_table(spark, small, "history_state"), read_table(spark, small, "draw_calendar")
    source = incremental.stream_files(spark, folder, SCHEMA_DDL["draw_sales"], "draw_sales_*.parquet", max_files=1)
    got = flows.history_roll(source, _state(spark), start, cal, jobs.AS_OF, jobs.GAMES)
    want = sales.roll_histories(start, ds, cal, jobs.AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_reads_tables_that_are_folders(spark, small, tmp_path):
    sales = spark.read.parquet(f"{small}/draw_sales.parquet")
    sales.repartition(3).write.parquet(f"{tmp_path}/draw_sales.parquet")
    got = {tuple(r) for r in jobs.streaming_draw_totals(spark, str(tmp_path)).collect()}
    assert got and got == {tuple(r) for r in jobs.streaming_draw_totals(spark, small).collect()}


def test_streaming_score_report_equals_the_daily_reports(spark, small):
    folder = tempfile.mkdtemp(prefix="lotsight-stream-")
    log = read_table(spark, small, "score_log")
    for i, part in enumerate(log.randomSplit([1.0, 1.0, 1.0], seed=5)):
        part.write.parquet(f"{folder}/score_log_{i}.parquet")
    store = _state(spark)

    def report():
        source = incremental.stream_files(spark, folder, SCHEMA_DDL["score_log"], "score_log_*.parquet", max_files=1)
        return {tuple(r) for r in flows.score_report(source, store).collect()}

    got = report()
    assert store.current_version("score_report") > 1
    for day in ("2026-05-22", "2026-06-11", "2026-06-30"):
        want = {tuple(r) for r in risk.daily_report(log, day).drop("uuid").collect()}
        assert want == {r for r in got if str(r[0]) == day}
    assert report() == got  # a restart finds nothing new


def test_histories_at_several_times_equal_batch_rolls(spark, small):
    folder = tempfile.mkdtemp(prefix="lotsight-stream-")
    ds, state, cal = (read_table(spark, small, name) for name in ("draw_sales", "history_state", "draw_calendar"))
    _split(ds, folder, "draw_sales", 2)
    source = incremental.stream_files(spark, folder, SCHEMA_DDL["draw_sales"], "draw_sales_*.parquet", max_files=1)
    times = ["2026-06-26 12:00:00", "2026-08-31 12:00:00"]
    got = flows.histories_at(source, _state(spark), state, cal, times, sales.FORECAST_GAMES)
    for as_of in times:
        known = ds.filter(F.col("loadtime") < F.lit(as_of).cast("timestamp_ntz"))
        want = sales.roll_histories(state, known, cal, as_of, sales.FORECAST_GAMES)
        rows = got.filter(F.col("as_of") == F.lit(as_of).cast("timestamp_ntz")).select(want.columns)
        round_off = lambda df: sorted(repr([round(v, 4) if isinstance(v, float) else v for v in r]) for r in df.collect())
        assert round_off(rows) == round_off(want)


def test_histories_with_incomplete_and_repeated_reports_equal_batch_rolls(spark, small, tmp_path):
    ds, state, cal = (read_table(spark, small, name) for name in ("draw_sales", "history_state", "draw_calendar"))
    some = ds.filter(F.col("sale_id") % 7 == 0)
    # Reports made up for the test: without city, game, draw or amount, and a city that is first known late.
    odd = [
        some.withColumn("cityid", F.lit(None).cast("string")), some.withColumn("gameid", F.lit(None).cast("string")),
        some.withColumn("saledrawnumber", F.lit("none")), some.withColumn("drawsaleamount", F.lit(None).cast("decimal(18,2)")),
        some.withColumn("cityid", F.lit("late")).withColumn("loadtime", F.lit("2026-07-15 00:00:00").cast("timestamp_ntz")),
        some.withColumn("cityid", F.lit("unpaid")).withColumn("drawsaleamount", F.lit(None).cast("decimal(18,2)")),
    ]
    for n, rows in enumerate(odd, 1):
        ds = ds.unionByName(rows.withColumn("sale_id", F.col("sale_id") + n * 10**12))
    ds.unionByName(some).write.parquet(f"{tmp_path}/draw_sales.parquet")
    source = incremental.stream_files(spark, str(tmp_path), SCHEMA_DDL["draw_sales"])
    times = ["2026-06-26 12:00:00", "2026-08-31 12:00:00"]
    got = flows.histories_at(source, _state(spark), state, cal, times, sales.FORECAST_GAMES).collect()
    for as_of in times:
        known = ds.filter(F.col("loadtime") < F.lit(as_of).cast("timestamp_ntz"))
        want = sales.roll_histories(state, known, cal, as_of, sales.FORECAST_GAMES)
        plain = lambda rows: sorted(repr([round(r[c], 4) if isinstance(r[c], float) else r[c] for c in want.columns]) for r in rows)
        rows = [r for r in got if str(r.as_of) == as_of]
        assert plain(rows) == plain(want.collect())
        assert any(r.cityid == "late" for r in rows) == (as_of == times[1]) and any(r.cityid == "unpaid" for r in rows)


def test_rolls_at_several_times_share_one_pass_over_the_totals(spark, small, monkeypatch):
    columns, kept, values, roll = [], [], sales.name_values, sales.roll_histories

    def seen(start, known, *rest):
        kept.append("InMemoryRelation" in known._jdf.queryExecution().withCachedData().toString())
        return roll(start, known, *rest)

    monkeypatch.setattr(sales, "name_values", lambda batch, *rest: columns.append(batch.columns) or values(batch, *rest))
    monkeypatch.setattr(sales, "roll_histories", seen)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    start, cal = read_table(spark, small, "history_state"), read_table(spark, small, "draw_calendar")
    source = incremental.stream_files(spark, small, SCHEMA_DDL["draw_sales"], "draw_sales*.parquet")
    flows.histories_at(source, _state(spark), start, cal, ["2026-06-26 12:00:00", "2026-08-31 12:00:00"], jobs.GAMES)
    assert kept == [True, True] and spark.sparkContext._jsc.getPersistentRDDs().size() <= before
    assert not {"terminal_id", "saletime"} & set(columns[0])  # neither totals nor names need them


def test_a_repeated_batch_changes_nothing(spark):
    store, rows = _state(spark), spark.createDataFrame([("a", 1), ("a", 2), (None, 4)], "k string, n long")
    for batch_id in (0, 1, 1, 0, 2):
        table = incremental.merge_once(store, "sums", rows, batch_id, ["k"], [F.sum("n").alias("n")])
    assert {tuple(r) for r in table.collect()} == {("a", 9), (None, 12)} and store.current_version("sums") == 3


def test_history_roll_keeps_a_batch_while_it_uses_it(spark, small, monkeypatch):
    kept, values = [], sales.name_values
    monkeypatch.setattr(sales, "name_values", lambda batch, *rest: kept.append(batch.storageLevel.useDisk) or values(batch, *rest))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    start, cal = read_table(spark, small, "history_state"), read_table(spark, small, "draw_calendar")
    source = incremental.stream_files(spark, small, SCHEMA_DDL["draw_sales"], "draw_sales*.parquet")
    flows.history_roll(source, _state(spark), start, cal, jobs.AS_OF, jobs.GAMES)
    assert kept == [True, True]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before

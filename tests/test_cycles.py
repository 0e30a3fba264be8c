"""Chained runs build on what the run before stored."""

from collections import defaultdict

from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.plans import risk
from lotsight.sources import read_table


def test_second_forecasting_day_starts_from_the_first(spark, small):
    rows = jobs.forecast_daily_cycle(spark, small).collect()
    runs = defaultdict(dict)
    for r in rows:
        runs[r.preds_time][r.period, r.cityid, r.gameid] = r
    first, second = (runs[t] for t in sorted(runs))
    assert first.keys() == second.keys() and len(rows) == 2 * len(first)
    # Actual sales as known at the second run, for forecasts of the draw that closed before it.
    known = read_table(spark, small, "draw_sales").filter("loadtime < timestamp_ntz'2026-07-01 12:00:00'").distinct()
    sold = known.groupBy("cityid", "gameid", F.trim("saledrawnumber").cast("int").alias("draw"))
    totals = {tuple(r)[:3]: float(r.total or 0) for r in sold.agg(F.sum("drawsaleamount").alias("total")).collect()}
    moved = [key for key, r in first.items() if second[key].lotterynum > r.lotterynum]
    assert moved
    for key in moved:
        assert abs(first[key].true_amount - totals.get((*key[1:], first[key].lotterynum), 0.0)) < 0.01
    assert all(r.forecast_amount > 0 for r in rows if r.history_mean > 0)
    store = jobs.store_for(spark, small, "forecast_daily_cycle")
    assert store.current_version("history_state") == store.current_version("forecast_errors") == 2


def test_second_scoring_day_continues_the_streaks_of_the_first(spark, small):
    rows = jobs.risk_daily_cycle(spark, small).collect()
    runs = defaultdict(lambda: defaultdict(list))
    for r in rows:
        runs[r.preds_time][r.account].append(r)
    first, second = (runs[t] for t in sorted(runs))
    assert len({r.result_uuid for r in rows}) == len(rows) and len({r.model_uuid for r in rows}) == 1
    assert {a: len(x) for a, x in first.items()} == {a: len(x) for a, x in second.items()}
    single = [(x[0], second[a][0]) for a, x in first.items() if len(x) == 1]
    assert all(a.prediction_label == b.prediction_label for a, b in single)
    heavy = [(a, b) for a, b in single if a.prediction_label == 3]
    assert heavy and all(b.status == a.status + 1 for a, b in heavy)
    assert jobs.store_for(spark, small, "risk_daily_cycle").read_appended("risk_report").select("run_date").distinct().count() == 2


def test_reports_continue_stored_streaks_as_if_from_the_whole_log(spark, small):
    rows = jobs.risk_daily_cycle(spark, small)
    store = jobs.store_for(spark, small, "risk_daily_cycle")
    log = read_table(spark, small, "score_log")
    known = {r.account: r.status for r in risk.account_streak_state(log).collect()}
    assert {r.account: r.status for r in store.read("streak_state").collect()} == known
    log = log.unionByName(rows.select(*log.columns))
    reports = [tuple(r) for r in store.read_appended("risk_report").drop("batch", "uuid").filter("run_date = '2026-07-02'").collect()]
    expected = [tuple(r) for r in risk.daily_report(log, "2026-07-02").drop("uuid").collect()]
    assert sorted(reports, key=str) == sorted(expected, key=str) and sum(r[-1] for r in expected)

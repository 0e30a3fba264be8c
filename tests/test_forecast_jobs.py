"""Open-ended jobs checked by their laws and against already verified jobs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.plans import risk
from lotsight.sources import read_table


def test_rule_labels_follow_one_band(spark, medium):
    rows = jobs.risk_label_by_rules(spark, medium).collect()
    chosen = set()
    for r in rows:
        bands = [risk.MEASURE_CUTS[m] for m in risk.MEASURES]
        got = []
        for m, cuts in zip(risk.MEASURES, bands):
            x = r[m]
            if x is None or math.isnan(x):
                got.append(None)
            else:
                got.append(0 if x <= cuts[0] else 1 if x <= cuts[1] else 2 if x <= cuts[2] else 3)
        present = [b for b in got if b is not None]
        if not present:
            assert r.label is None
        else:
            assert r.label in present
            chosen.update(i for i, b in enumerate(got) if b == r.label)
    assert len(chosen) == 11
    again = jobs.risk_label_by_rules(spark, medium).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_next_draw_forecast_one_per_state_row(spark, small):
    state = read_table(spark, small, "history_state")
    out = jobs.next_draw_forecast(spark, small)
    got = {r.uuid: r for r in out.collect()}
    assert set(got) == {r.uuid for r in state.collect()}
    for s in state.collect():
        r = got[s.uuid]
        hist = [s[f"amount{i}"] for i in range(1, 11)]
        assert r.method in ("arima", "mean") and r.true_amount == 0.0
        assert r.forecast_amount is not None and math.isfinite(r.forecast_amount)
        if r.method == "mean":
            assert abs(r.forecast_amount - round(sum(hist) / 10, 2)) < 0.011
        else:
            assert r.forecast_amount > 0
        assert r.preds_time == jobs.AS_OF and r.lotterynum == s.lotterynum


def test_backtest_pairs_forecasts_with_verified_totals(spark, small):
    bt = jobs.city_draw_backtest(spark, small)
    totals = {
        (r.cityid, r.gameid, int(r.drawnumber)): float(r.total)
        for r in jobs.draw_totals_city(spark, small).collect()
        if r.total is not None
    }
    rows = bt.collect()
    cities = read_table(spark, small, "draw_sales").filter(F.col("cityid").isNotNull()).select("cityid").distinct().count()
    assert len(rows) == cities * 2 * 10
    for r in rows:
        assert len(r.history) == 10 and all(v is not None for v in r.history)
        assert abs(r.true_amount - totals.get((r.cityid, r.gameid, r.lotterynum), 0.0)) < 1e-6
        assert r.method in ("arima", "mean") and r.period == "draw"
    prov = jobs.province_draw_backtest(spark, small).collect()
    assert all(r.cityid == "" and r.cityname == "" for r in prov)


def test_weekly_forecast_actual_is_week_to_date(spark, small):
    wk = jobs.weekly_sales_forecast(spark, small).collect()
    as_of = dt.date(2026, 6, 30)
    monday = as_of - dt.timedelta(days=as_of.weekday())
    week_id = monday.isocalendar()[0] * 1000 + monday.isocalendar()[1]
    weekly = {
        (r.cityid, r.gameid): float(r.total)
        for r in jobs.weekly_sales_totals(spark, small).collect()
        if r.week_id == week_id and r.total is not None
    }
    assert wk and all(r.lotterynum == week_id and len(r.history) == 5 for r in wk)
    for r in wk:
        assert abs(r.true_amount - weekly.get((r.cityid, r.gameid), 0.0)) < 1e-6
    mo = jobs.monthly_sales_forecast(spark, small).collect()
    assert mo and all(r.lotterynum == 2026006 and r.period == "month" for r in mo)


def test_line_forecast_with_and_without_intercept(spark):
    from lotsight.plans.forecast import line_forecast

    df = spark.createDataFrame([([2630.0, 2630.0, 2630.0],), ([2560.0, 2561.0, 2562.0],)], "h array<double>")
    got = df.select(line_forecast(F.col("h"), True).alias("a"), line_forecast(F.col("h"), False).alias("b")).collect()
    assert [round(r.a, 2) for r in got] == [2630.0, 2563.0]
    assert [round(r.b, 2) for r in got] == [4508.57, 4390.86]


def test_slot_offsets_lift_a_flat_history(spark):
    from lotsight.plans import sales
    from lotsight.plans.forecast import next_draw_forecasts

    cols = ", ".join(f"{c} {'int' if c == 'lotterynum' else ('double' if c.startswith('amount') else 'string')}" for c in sales.STATE_COLUMNS)
    row = ("u", "draw", 2026001, "t", "P", "1", "C", "c", "G", "g") + (100.0,) * 10
    state = spark.createDataFrame([row], cols)
    plain = next_draw_forecasts(state, "2026-06-30 21:00:00").first()
    shifted = next_draw_forecasts(state, "2026-06-30 21:00:00", offsets=True).first()
    assert plain.forecast_amount == 100.0
    assert shifted.forecast_amount > 100.0


def test_past_baseline_uses_only_earlier_draws(spark):
    from lotsight.plans import forecast
    from tests.test_sales import calendar, sale, tables

    draws = [2025001, 2025002, 2025003, 2025004, 2025005, 2025006]
    ds, cal = tables(
        spark,
        [sale(1, "c", 2025001, 10), sale(2, "c", 2025002, 20), sale(3, "c", 2025004, 40), sale(4, "c", 2025006, 60)],
        calendar("g1", draws),
    )
    kw = dict(games=["g1"], n_targets=1, n_history=4)
    past = forecast.rolling_backtest(ds, cal, "2030-01-01 00:00:00", baseline="past", **kw).first()
    full = forecast.rolling_backtest(ds, cal, "2030-01-01 00:00:00", baseline="all", **kw).first()
    assert past.lotterynum == full.lotterynum == 2025006 and past.true_amount == 60.0
    for row, mean in ((past, 70.0 / 3), (full, 32.5)):
        assert row.history == pytest.approx([20.0, mean + 1, 40.0, mean + 1])

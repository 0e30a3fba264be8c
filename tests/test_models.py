"""AR and ARIMA: recovery of known coefficients, round trips and guarded forecasts."""

import math

import numpy as np
import pytest

from lotsight import jobs
from lotsight.operators import models, numeric
from tests.panels import column, panel


def _ar2(n, c, p1, p2, seed):
    rng = np.random.default_rng(seed)
    x = np.zeros(n)
    for t in range(2, n):
        x[t] = c + p1 * x[t - 1] + p2 * x[t - 2] + rng.normal()
    return x


def test_ar_fit_recovers_coefficients(spark):
    x = _ar2(3000, 2.0, 0.5, -0.3, 1)
    row = models.ar_fit(panel(spark, x.tolist(), "x"), 2).first()
    assert abs(row.phi1 - 0.5) < 0.05 and abs(row.phi2 + 0.3) < 0.05 and abs(row.intercept - 2.0) < 0.3
    assert row.n_obs == 2998


def test_ar_fit_constant_series_is_null(spark):
    row = models.ar_fit(panel(spark, [3] * 10, "x"), 2).first()
    assert row.intercept is None and row.phi1 is None


def test_ar_residuals_and_root_checks(spark):
    p = panel(spark, _ar2(200, 1.0, 0.4, 0.2, 2).tolist(), "x")
    m = models.ar_fit(p, 2)
    res = models.ar_residuals(p, m)
    assert res.count() == 200
    flags = models.ar2_root_checks(m).first()
    assert flags.is_stationary is True and flags.is_invertible is True


def test_fixed_arima_residuals_add_effects_round_trip(spark):
    xs = [5.0, 7.0, 6.0, 9.0, 12.0, 11.0, 15.0]
    p = panel(spark, xs, "x")
    res = models.arima_residuals_fixed(p, 0.5, 0.3)
    first = spark.createDataFrame([("c1", "g", 5.0)], "cityid string, gameid string, x0 double")
    back = models.arima_add_effects_fixed(res, first, 0.5, 0.3)
    assert np.allclose(column(back, "value"), xs)


def test_fixed_arima_forecast_recursion(spark):
    xs = [1.0, 2.0, 4.0]
    rows = models.arima_forecast_fixed(panel(spark, xs, "x"), 0.5, 0.3, 3).orderBy("step").collect()
    # y = [0, 1, 2]; e1 = 1, e2 = 2 - 0.5 - 0.3 = 1.2; yhat3 = 1 + 0.36 = 1.36
    assert math.isclose(rows[0].forecast, 5.36)
    assert math.isclose(rows[1].forecast, 5.36 + 0.68)
    assert math.isclose(rows[2].forecast, 5.36 + 0.68 + 0.34)


def test_arima_fit_recovers_ar1_after_differencing():
    rng = np.random.default_rng(3)
    y = np.zeros(2000)
    for t in range(1, 2000):
        y[t] = 0.6 * y[t - 1] + rng.normal()
    x = np.cumsum(y) + 100
    m = numeric.arima_fit(x, 1, 1, 0, False)
    assert abs(m["ar"][0] - 0.6) < 0.05 and m["stationary"]


def test_arma_fit_recovers_ma_term():
    rng = np.random.default_rng(4)
    e = rng.normal(size=3001)
    y = e[1:] + 0.5 * e[:-1]
    m = numeric.arima_fit(y, 0, 0, 1, False)
    assert abs(m["ma"][0] - 0.5) < 0.06 and m["invertible"]


def test_guarded_forecasts_on_short_histories():
    cases = {
        (6, 7, 8, 6, 8): 7.0,
        (1680, 3872, 3090, 2846, 4988, 2574, 3906, 5976, 2888, 2666): 3448.6,
        (194052, 216666, 191358, 201418, 211778, 188788): 200676.67,
        (2, 2, 2, 2, 2, 2, 2, 2, 2, 3): 2.1,
        (2016.3, 2016.7, 2017, 2018): 2017.0,
    }
    for hist, mean in cases.items():
        value, method = numeric.guarded_forecast(np.array(hist, float))
        assert value is not None and math.isfinite(value) and value > 0
        if method == "mean":
            assert math.isclose(value, mean, rel_tol=1e-6)
    value, method = numeric.guarded_forecast(np.array([5.0] * 10))
    assert math.isclose(value, 5.0) and method in ("mean", "arima")


def test_guarded_forecasts_on_spark_rows(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]), ("b", [None, 2.0, 2.0]), ("c", [])], "k string, history array<double>")
    got = {r.k: r for r in models.guarded_forecasts(df).collect()}
    assert got["a"].forecast_amount > 0
    assert got["b"].forecast_amount == 2.0
    assert got["c"].forecast_amount is None


def test_kpss_picks_differencing_order():
    rng = np.random.default_rng(5)
    walk = np.cumsum(rng.normal(size=300)) * 10
    m = numeric.arima_auto_fit(walk)
    assert m is not None and m["d"] >= 1
    stationary = rng.normal(size=300)
    m0 = numeric.arima_auto_fit(stationary)
    assert m0 is not None and m0["d"] == 0


def test_apply_models_matches_direct_recursion(spark):
    x = _ar2(400, 1.0, 0.6, 0.0, 9)
    p = panel(spark, x.tolist(), "x")
    fitted = models.arima_fit(p, 1, 0, 0, True)
    row = fitted.first()
    forecasts, residuals = models.apply_models(p, fitted, 2)
    c, phi = row.intercept, row.ar[0]
    pre = float(x.mean())
    want_e = [x[0] - c - phi * pre] + [x[t] - c - phi * x[t - 1] for t in range(1, len(x))]
    got_e = [r.residual for r in residuals.orderBy("pos").collect()]
    assert np.allclose(got_e, want_e)
    f1 = c + phi * x[-1]
    got_f = [r.forecast for r in forecasts.orderBy("step").collect()]
    assert np.allclose(got_f, [f1, c + phi * f1])


def test_lags_of_several_columns(spark):
    df = spark.createDataFrame(
        [("c1", "g", i, float(i), float(10 * i)) for i in range(4)], "cityid string, gameid string, pos int, a double, b double"
    )
    from lotsight.operators import series

    out = series.lags_of_columns(df, ["a", "b"], 2).orderBy("pos")
    assert out.columns[3:] == ["a_lag1", "a_lag2", "b_lag1", "b_lag2"]
    assert [tuple(r)[3:] for r in out.collect()] == [(1.0, 0.0, 10.0, 0.0), (2.0, 1.0, 20.0, 10.0)]


def test_ar_add_effects_undoes_residuals(spark):
    p = panel(spark, _ar2(120, 3.0, 0.3, 0.2, 12).tolist(), "x")
    m = models.ar_fit(p, 2)
    back = models.ar_add_effects(models.ar_residuals(p, m), m)
    assert np.allclose(column(back, "value"), column(p, "x"))


def test_series_rebuilt_from_ar_residuals_equal_the_panel(spark, small):
    panel = {(r.cityid, r.gameid, r.pos): r.x for r in jobs._zero_panel(spark, small).collect()}
    rebuilt = jobs.ar_add_effects(spark, small).collect()
    assert rebuilt and all(abs(r.value - panel[r.cityid, r.gameid, r.pos]) < 0.01 for r in rebuilt)


def test_own_model_leaves_no_more_than_the_variance(spark, small):
    series = {}
    for r in jobs._zero_panel(spark, small).orderBy("pos").collect():
        series.setdefault((r.cityid, r.gameid), []).append(r.x)
    rows = jobs.model_residual_check(spark, small).collect()
    assert {(r.cityid, r.gameid) for r in rows} == series.keys()
    for r in rows:
        y = np.diff(np.array(series[r.cityid, r.gameid]), r.d)
        rest = np.array(r.residuals)[max(r.p, r.q) :]
        assert len(r.residuals) == len(y) and rest @ rest <= 1.1 * ((y - y.mean()) ** 2).sum()


def test_fit_says_whether_it_converged():
    x = _ar2(300, 1.0, 0.4, 0.2, 5)
    assert numeric.arima_fit(x, 2, 0, 0)["converged"] and numeric.arima_fit(x, 1, 0, 1)["converged"]
    assert not numeric.arma_fit_css(x, 1, 1, True, max_iter=1)[-1]


def test_orders_of_many_series_are_searched_together(monkeypatch):
    pick = np.random.default_rng(4)
    series = [np.cumsum(pick.normal(size=n)) if n % 2 else pick.normal(50, 3, n) for n in range(4, 30)]
    series += [np.full(12, 3.0), np.zeros(0), np.array([1.0]), np.array([1.0, np.nan] * 9)]
    alone = [numeric.arima_auto_fit(x) for x in series]
    fit, calls = numeric.arma_fits_css, []
    monkeypatch.setattr(numeric, "arma_fits_css", lambda tasks, *rest: calls.append(len(tasks)) or fit(tasks, *rest))
    together = numeric.arima_auto_fits(series)
    assert len(calls) < len(series)
    for a, b in zip(alone, together, strict=True):
        assert (a is None) == (b is None)
        if a is not None:
            assert (a["p"], a["d"], a["q"], a["has_intercept"]) == (b["p"], b["d"], b["q"], b["has_intercept"])
            assert a["aic"] is None or a["aic"] == pytest.approx(b["aic"], rel=1e-6, nan_ok=True)


def test_errors_found_together_are_those_of_each_series():
    pick = np.random.default_rng(6)
    tasks = [(pick.normal(5, 2, n), p, q, c) for n, p, q, c in [(391, 2, 5, True), (45, 0, 1, False), (12, 1, 1, True), (400, 3, 2, False)]]
    model = numeric._Together(tasks)
    params = [pick.uniform(-0.3, 0.3, p + q + c) for _, p, q, c in tasks]
    found = model.errors(np.stack([model.spread(v, *task[1:]) for v, task in zip(params, tasks, strict=True)]), np.arange(len(tasks)))
    for e, v, (y, p, q, c) in zip(found, params, tasks, strict=True):
        level, phi, theta = numeric._unpack(v, p, q, c)
        assert e[: len(y)] == pytest.approx(numeric.arma_residuals(y, level, phi, theta, y.mean() if c else 0.0), abs=1e-9)
        assert not e[len(y) :].any()


def test_tasks_of_an_order_search_have_many_series(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        found = models.arima_auto_fit(panel(spark, [1.0, 2.0, 4.0] * 5, "x"))
        assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

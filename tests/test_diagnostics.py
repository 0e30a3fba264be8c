"""Diagnostics on hand-computed cases."""

import math

import numpy as np
import pytest

from lotsight.operators import diagnostics, numeric
from tests.panels import panel


def test_autocorr_uses_each_sides_own_moments(spark):
    r = diagnostics.autocorr(panel(spark, [1, 2, 3, 4, 5], "x"), 1).first()
    assert math.isclose(r.r, 1.0)
    flat = diagnostics.autocorr(panel(spark, [2, 2, 2, 2], "x"), 2).collect()
    assert all(row.r is None for row in flat)


def test_durbin_watson(spark):
    assert math.isclose(diagnostics.durbin_watson(panel(spark, [1, -1, 1, -1], "x")).first().dw, 3.0)
    assert diagnostics.durbin_watson(panel(spark, [5, 5, 5], "x")).first().dw is None


def test_kpss_level_case(spark):
    rows = {r.regression: r for r in diagnostics.kpss(panel(spark, [6, 7, 8, 6, 8], "x")).collect()}
    assert rows["c"].lag == 0 and math.isclose(rows["c"].stat, 0.15, rel_tol=1e-9)
    assert rows["c"].crit_5 == 0.463 and rows["ct"].crit_1 == 0.216


def test_long_run_variance_matches_direct_sum(spark):
    xs = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    got = diagnostics.long_run_variance(panel(spark, xs, "x"), 4).first().lrv
    m = sum(xs) / len(xs)
    e = [x - m for x in xs]
    assert math.isclose(got, numeric.long_run_variance(np.array(e), 4), rel_tol=1e-12)


def test_ljung_box_and_chi2_tails(spark):
    xs = [1, 3, 2, 5, 4, 6, 5, 8, 7, 9, 8, 11]
    row = diagnostics.ljung_box(panel(spark, xs, "x"), 3).first()
    assert row.stat > 0 and 0 <= row.p_value <= 1
    assert math.isclose(numeric.chi2_sf(2.0, 2), math.exp(-1.0))
    assert math.isclose(numeric.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(numeric.chi2_sf(7.814727903251178, 3), 0.05, rel_tol=1e-6)


def test_adf_p_value_is_monotone_and_bounded():
    stats = [-20, -5, -3.5, -2.86, -1.61, -1.0, 0.0, 1.0, 3.0]
    ps = [numeric.mackinnon_p(s) for s in stats]
    assert ps[0] == 0.0 and ps[-1] == 1.0
    assert all(a <= b for a, b in zip(ps, ps[1:]))
    assert math.isclose(numeric.mackinnon_p(-2.86), 0.05, abs_tol=0.01)


def test_adf_collinear_series_gives_null(spark):
    row = diagnostics.adf(panel(spark, [4, 4, 4, 4, 4, 4, 4], "x")).first()
    assert row.stat is None and row.n_obs == 5


def test_breusch_tests(spark):
    xs = [1, 5, 2, 8, 3, 12, 2, 15, 1, 19, 3, 22]
    bg = diagnostics.breusch_godfrey(panel(spark, xs, "x"), 2).first()
    bp = diagnostics.breusch_pagan(panel(spark, xs, "x")).first()
    assert bg.stat >= 0 and 0 <= bg.p_value <= 1
    assert bp.stat >= 0 and 0 <= bp.p_value <= 1


def test_adf_p_values_are_published_and_continuous():
    assert round(numeric.mackinnon_p(-1.0), 3) == 0.753
    assert round(numeric.mackinnon_p(-0.5), 3) == 0.892
    assert abs(numeric.mackinnon_p(-1.6101) - numeric.mackinnon_p(-1.6099)) < 0.01


@pytest.mark.parametrize("level", [3.0, 0.1, 1234.56])
def test_constant_series_have_no_variance_to_test(level):
    x = np.full(40, level)
    assert numeric.kpss(x, "c")[1] is None and numeric.kpss(x, "ct")[1] is None
    trend = np.arange(40.0)[:, None]
    assert numeric.breusch_pagan(numeric.regression(x, trend)[1], trend) == (None, None)


def test_all_zero_series_get_a_model_and_forecasts():
    x = np.zeros(30)
    assert numeric.arima_forecast(x, numeric.arima_auto_fit(x), 3).tolist() == [0.0, 0.0, 0.0]


def test_unit_root_p_values_under_every_trend_assumption():
    at = {r: (round(numeric.mackinnon_p(-1.0, r), 3), round(numeric.mackinnon_p(-4.0, r), 4)) for r in numeric.ADF_SURFACE}
    assert at == {"nc": (0.288, 0.0001), "c": (0.753, 0.0014), "ct": (0.944, 0.0088), "ctt": (0.987, 0.0315)}


def test_unit_root_statistic_by_normal_equations():
    x = np.cumsum(np.random.default_rng(3).normal(size=60)) + 5
    d, t = np.diff(x), np.arange(3.0, 60)
    X = np.column_stack([x[2:-1], np.ones(57), t, t * t, d[1:-1], d[:-2]])
    inverse = np.linalg.inv(X.T @ X)
    beta = inverse @ X.T @ d[2:]
    e = d[2:] - X @ beta
    n_obs, stat, _ = numeric.adf(x, "ctt", 2)
    assert n_obs == 57 and math.isclose(stat, beta[0] / math.sqrt(e @ e / 51 * inverse[0, 0]), rel_tol=1e-6)
    assert numeric.adf(np.arange(30.0), "ct", 1)[1:] == (None, None)


def test_cross_regression_recovers_its_coefficients(spark):
    rng = np.random.default_rng(8)
    z, y = rng.normal(size=400), np.zeros(400)
    for t in range(2, 400):
        y[t] = 2 + 0.4 * y[t - 1] - 0.3 * y[t - 2] + 0.8 * z[t - 1] + 0.5 * z[t - 2] + 0.01 * rng.normal()
    rows = [("a", i, float(u), float(v)) for i, (u, v) in enumerate(zip(y, z))] + [("b", i, float(i % 3), 0.0) for i in range(9)]
    weekly = spark.createDataFrame(rows, "city string, pos int, y double, z double")
    got = {r.city: r for r in diagnostics.cross_regression(weekly, "city", "y", "z").collect()}
    assert np.allclose(got["a"][1:6], [2, 0.4, -0.3, 0.8, 0.5], atol=0.01) and got["a"].r_squared > 0.99
    assert 0 < got["a"].bg_p_value <= 1 and 0 < got["a"].bp_p_value <= 1
    assert set(got["b"][1:]) == {None}  # the other series never changes

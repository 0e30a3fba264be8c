"""Fitted paths, rebuilding from residuals and refits, against hand-computed and brute-force values."""

import numpy as np
import pytest

from lotsight.operators import models, numeric


def made_up_series(seed: int, n: int = 120) -> np.ndarray:
    pick = np.random.default_rng(seed)
    e, y = pick.normal(size=n) * 50, np.zeros(n)
    for t in range(1, n):
        y[t] = 3 + 0.6 * y[t - 1] + e[t] + 0.4 * e[t - 1]
    return 1000 + np.cumsum(y)


@pytest.mark.parametrize(("p", "q", "intercept"), [(0, 1, True), (1, 1, True), (2, 0, False), (3, 2, True)])
def test_gradient_matches_numeric_differences(p, q, intercept):
    pick = np.random.default_rng(4)
    y, params, pre = pick.normal(size=60), pick.uniform(-0.3, 0.3, p + q + intercept), 0.7
    errors = lambda par: numeric.arma_residuals(y, *numeric._unpack(par, p, q, intercept), pre)
    got = numeric.residual_gradient(y, errors(params), p, numeric._unpack(params, p, q, intercept)[2], intercept, pre)
    for i in range(len(params)):
        step = np.eye(len(params))[i] * 1e-6
        assert got[:, i] == pytest.approx((errors(params + step) - errors(params - step)) / 2e-6, abs=1e-6)


@pytest.mark.parametrize("d", [0, 1, 2, 3])
def test_series_come_back_from_their_residuals(d):
    x, phi, theta = made_up_series(1), np.array([0.4, -0.2]), np.array([0.3])
    e = numeric.arma_residuals(numeric.difference(x, d), 2.0, phi, theta, 2.0)
    y = numeric.with_arma_effects(e, 2.0, phi, theta, 2.0)
    assert numeric.undifference(x[:d], y) == pytest.approx(x, abs=1e-6)


def panel_of(spark, series: dict):
    rows = [(city, "g", pos, float(v)) for city, x in series.items() for pos, v in enumerate(x)]
    return spark.createDataFrame(rows, "cityid string, gameid string, pos int, x double")


def test_fitted_path_by_hand(spark, monkeypatch):
    model = {"p": 1, "d": 1, "q": 0, "intercept": 0.0, "ar": np.array([0.5]), "ma": np.zeros(0), "has_intercept": False}
    monkeypatch.setattr(numeric, "arima_auto_fit", lambda x: model)
    monkeypatch.setattr(numeric, "differencing_order", lambda x: 1)
    monkeypatch.setattr(models, "per_series", lambda panel, fn, *rest: fn(panel))
    row = models.fitted_path(np.array([10.0, 12.0, 13.0]))[0]
    assert row["fitted"] == [10.0, 10.0, 13.0] and row["future"] == [13.5, 13.75, 13.875]


def test_paths_and_shocks_of_own_models(spark):
    series = {"a": made_up_series(2), "b": made_up_series(3), "flat": np.full(30, 5.0), "short": [1.0, 2.0]}
    series["a"][70:] += 5000  # one sudden step
    panel = panel_of(spark, series)
    for row in models.fitted_path(panel).collect():
        x = np.array(series[row.cityid])
        assert row.observed == x.tolist() and (row.fitted is None) == (row.cityid == "short")
        if row.fitted:
            assert len(row.fitted) == len(x) and row.fitted[: row.d] == x[: row.d].tolist() and len(row.future) == 3
    shocks = {row.cityid: row for row in models.shock_removal(panel).collect()}
    for city in ("a", "b", "flat"):
        assert shocks[city].rebuilt == pytest.approx(list(series[city]), abs=0.01)
        at = shocks[city].shock_pos
        assert shocks[city].without_shock[:at] == pytest.approx(shocks[city].rebuilt[:at])
    assert shocks["a"].shock_pos == 70 and shocks["short"].rebuilt is None
    assert abs(shocks["a"].rebuilt[70] - shocks["a"].without_shock[70]) > 3000


def test_refit_finds_the_least_sum_of_squares(spark):
    series = {f"s{i}": made_up_series(i, 40 + i) for i in range(8)}
    # White noise has many almost equal optima; differenced noise has one on the bound.
    series |= {f"n{i}": 1e6 * np.random.default_rng(i).normal(size=50) for i in range(8)}
    series |= {"flat": np.full(20, 3.0), "short": [1.0, 5.0, 2.0]}
    panel = panel_of(spark, series)
    fitted = models.warm_refit(panel)
    side = np.linspace(-0.95, 0.95, 77)
    phi, theta = (v.ravel() for v in np.meshgrid(side, side))
    for row in fitted.collect():
        if row.cityid in ("flat", "short"):
            assert row.c is None and row.css is None and row.old_c is None
            continue
        y = np.diff(series[row.cityid])
        assert row.css <= row.css_start * (1 + 1e-9)
        assert row.css <= 1.001 * numeric.css_over_grid(y, phi, theta)[0].min()
        assert numeric.css_111(y[:-1], np.array([row.old_c, row.old_phi, row.old_theta])) <= 1.001 * numeric.css_over_grid(y[:-1], phi, theta)[0].min()
        assert max(abs(row.phi), abs(row.theta)) <= 1
    again = {row.cityid: row for row in models.warm_refit(panel, fitted).collect()}
    for row in fitted.collect():
        assert again[row.cityid].old_c == row.c
        assert row.css is None or again[row.cityid].css <= row.css * (1 + 1e-9)

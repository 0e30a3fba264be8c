"""Jobs without reference SQL, checked against plain Python/NumPy recomputation of
every series of the draw panel."""

import math
from collections import defaultdict

import numpy as np
import pytest

from lotsight import jobs


@pytest.fixture(scope="module")
def series_by_key(spark, small):
    grid = jobs.city_game_grid(spark, small).collect()
    out = defaultdict(dict)
    for r in grid:
        out[(r.cityid, r.gameid)][r.pos] = r.total
    return {k: [v[i] for i in range(len(v))] for k, v in out.items()}


def _by_key_pos(df, value):
    return {(r.cityid, r.gameid, r.pos): r[value] for r in df.collect()}


def _close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _fill_brute(vals, method):
    n = len(vals)
    obs = [i for i, v in enumerate(vals) if v is not None]
    out = []
    for i, v in enumerate(vals):
        if v is not None:
            out.append(v)
            continue
        before = [j for j in obs if j < i]
        after = [j for j in obs if j > i]
        p = before[-1] if before else None
        q = after[0] if after else None
        if method == "previous":
            out.append(vals[p] if p is not None else None)
        elif method == "next":
            out.append(vals[q] if q is not None else None)
        elif method == "nearest":
            if p is None and q is None:
                out.append(None)
            elif p is None or (q is not None and q - i <= i - p):
                out.append(vals[q])
            else:
                out.append(vals[p])
        elif method == "linear":
            out.append(None if p is None or q is None else vals[p] + (vals[q] - vals[p]) * (i - p) / (q - p))
    assert len(out) == n
    return out


@pytest.mark.parametrize("method", ["previous", "next", "nearest", "linear"])
def test_fills(spark, small, series_by_key, method):
    got = _by_key_pos(getattr(jobs, f"series_fill_{method}")(spark, small), "filled")
    for (c, g), vals in series_by_key.items():
        for i, want in enumerate(_fill_brute(vals, method)):
            assert _close(got[(c, g, i)], want)


def _zero(vals):
    return np.array([0.0 if v is None else v for v in vals])


def test_durbin_watson_lrv_autocorr_ljung_box(spark, small, series_by_key):
    dw = {(r.cityid, r.gameid): r.dw for r in jobs.series_durbin_watson(spark, small).collect()}
    lrv = {(r.cityid, r.gameid): r.lrv for r in jobs.series_long_run_variance(spark, small).collect()}
    ac = {(r.cityid, r.gameid, r.lag): r.r for r in jobs.series_autocorr(spark, small).collect()}
    lb = {(r.cityid, r.gameid): r.stat for r in jobs.series_ljung_box(spark, small).collect()}
    for key, vals in series_by_key.items():
        x = _zero(vals)
        n = len(x)
        e = x - x.mean()
        den = float(e @ e)
        assert _close(dw[key], None if den == 0 else float(np.sum(np.diff(e) ** 2)) / den)
        total = den + sum(2 * (1 - k / 5) * float(e[k:] @ e[:-k]) for k in range(1, 5) if k < n)
        assert _close(lrv[key], total / n)
        rs = []
        for k in (1, 2, 3):
            a, b = x[k:], x[:-k]
            r = None if len(a) < 2 or a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])
            assert _close(ac[key + (k,)], r, 1e-6)
            rs.append(r)
        want = None if any(r is None for r in rs) else n * (n + 2) * sum(r * r / (n - k) for k, r in zip((1, 2, 3), rs))
        assert _close(lb[key], want, 1e-6)


def test_ar_fit_and_residuals(spark, small, series_by_key):
    fits = {(r.cityid, r.gameid): r for r in jobs.ar_fit(spark, small).collect()}
    res = _by_key_pos(jobs.ar_residuals(spark, small), "residual")
    for key, vals in series_by_key.items():
        x = _zero(vals)
        X = np.column_stack([np.ones(len(x) - 2), x[1:-1], x[:-2]])
        if len(x) - 2 < 3 or np.linalg.matrix_rank(X) < 3:
            assert fits[key].intercept is None
            continue
        beta = np.linalg.lstsq(X, x[2:], rcond=None)[0]
        f = fits[key]
        assert np.allclose([f.intercept, f.phi1, f.phi2], beta, rtol=1e-6, atol=1e-6)
        for t in range(len(x)):
            lag1 = x[t - 1] if t >= 1 else 0.0
            lag2 = x[t - 2] if t >= 2 else 0.0
            assert _close(res[key + (t,)], x[t] - f.intercept - f.phi1 * lag1 - f.phi2 * lag2, 1e-6)


def test_fixed_arima_queries(spark, small, series_by_key):
    res = _by_key_pos(jobs.arima_residuals(spark, small), "residual")
    fc = {(r.cityid, r.gameid, r.step): r.forecast for r in jobs.arima_forecast(spark, small).collect()}
    css = {(r.cityid, r.gameid): r for r in jobs.arima_css_aic(spark, small).collect()}
    back = _by_key_pos(jobs.arima_add_effects(spark, small), "value")
    for key, vals in series_by_key.items():
        x = _zero(vals)
        n = len(x)
        y = [0.0] + [x[t] - x[t - 1] for t in range(1, n)]
        e = [0.0] * n
        for t in range(1, n):
            e[t] = y[t] - 0.5 * y[t - 1] - 0.3 * e[t - 1]
            assert _close(res[key + (t,)], e[t], 1e-6)
        yhat = 0.5 * y[n - 1] + 0.3 * e[n - 1]
        level = x[n - 1] + yhat
        assert _close(fc[key + (1,)], level, 1e-6)
        s = sum(v * v for v in e[2:])
        m = n - 1
        if s > 0:
            ll = -(m / 2) * math.log(2 * math.pi * s / m) - s / (2 * s / m)
            assert _close(css[key].loglik, ll, 1e-9) and _close(css[key].aic, -2 * ll + 4, 1e-9)
        for t in range(n):
            assert _close(back[key + (t,)], x[t], 1e-6)


def test_kpss_and_adf(spark, small, series_by_key):
    kp = {(r.cityid, r.gameid, r.regression): r for r in jobs.series_kpss(spark, small).collect()}
    adf = {(r.cityid, r.gameid): r for r in jobs.series_adf(spark, small).collect()}
    for key, vals in series_by_key.items():
        x = _zero(vals)
        n = len(x)
        lag = int(3 * math.sqrt(n) / 13)
        t = np.arange(1, n + 1, dtype=float)
        for reg in ("c", "ct"):
            if reg == "c":
                e = x - x.mean()
            else:
                X = np.column_stack([np.ones(n), t])
                e = x - X @ np.linalg.lstsq(X, x, rcond=None)[0]
            v = (float(e @ e) + sum(2 * (1 - k / (lag + 1)) * float(e[k:] @ e[:-k]) for k in range(1, lag + 1))) / n
            s = np.cumsum(e)
            want = None if v == 0 else float(s @ s) / (n * n * v)
            assert kp[key + (reg,)].lag == lag and _close(kp[key + (reg,)].stat, want, 1e-6)
        d = np.diff(x)
        X = np.column_stack([np.ones(n - 2), x[1:-1], d[:-1]])
        beta, *_ = np.linalg.lstsq(X, d[1:], rcond=None)
        r = d[1:] - X @ beta
        s2 = float(r @ r) / (n - 2 - 3)
        se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
        assert _close(adf[key].stat, float(beta[1]) / se, 1e-6)


def _spline_dense(vals):
    """Natural cubic spline by a dense solve of the second-derivative system."""
    xs = [i for i, v in enumerate(vals) if v is not None]
    ys = [vals[i] for i in xs]
    out = [None] * len(vals)
    if len(xs) == 1:
        out[xs[0]] = ys[0]
        return out
    if not xs:
        return out
    m = len(xs)
    A = np.zeros((m, m))
    r = np.zeros(m)
    A[0, 0] = A[-1, -1] = 1.0
    for i in range(1, m - 1):
        h0, h1 = xs[i] - xs[i - 1], xs[i + 1] - xs[i]
        A[i, i - 1], A[i, i], A[i, i + 1] = h0, 2 * (h0 + h1), h1
        r[i] = 6 * ((ys[i + 1] - ys[i]) / h1 - (ys[i] - ys[i - 1]) / h0)
    M = np.linalg.solve(A, r)
    for p in range(xs[0], xs[-1] + 1):
        j = max(k for k in range(m - 1) if xs[k] <= p) if p < xs[-1] else m - 2
        x0, x1, h = xs[j], xs[j + 1], xs[j + 1] - xs[j]
        out[p] = (M[j] * (x1 - p) ** 3 / (6 * h) + M[j + 1] * (p - x0) ** 3 / (6 * h)
                  + (ys[j] / h - M[j] * h / 6) * (x1 - p) + (ys[j + 1] / h - M[j + 1] * h / 6) * (p - x0))
    for i in xs:
        out[i] = vals[i]
    return out


def test_spline_fill(spark, small, series_by_key):
    got = _by_key_pos(jobs.series_fill_spline(spark, small), "filled")
    for (c, g), vals in series_by_key.items():
        for i, want in enumerate(_spline_dense(vals)):
            assert _close(got[(c, g, i)], want, 1e-6)

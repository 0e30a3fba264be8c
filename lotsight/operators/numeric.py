"""NumPy routines run inside Spark tasks on short series.

Only what Spark's built-in functions cannot express lives here: least-squares
fits with several regressors, distribution tails, and ARMA estimation. Each
function takes a plain array and returns numbers; the Spark side (grouped
``applyInPandas`` / ``mapInPandas``) distributes the series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# --------------------------------------------------------------- distributions


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """P(X > x) for a chi-squared variable with integer degrees of freedom."""
    if x is None or not math.isfinite(x):
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    for i in range(1, (df - 1) // 2 + 1):
        total += math.exp((i - 0.5) * math.log(half) - half - math.lgamma(i + 0.5))
    return min(1.0, total)


# MacKinnon (1994) response-surface constants of the Dickey-Fuller test for one series,
# by deterministic terms: none, a constant, a linear and a quadratic trend. They are the
# statistic's least and greatest value, the value up to which the small-p polynomial
# holds, and the coefficients of both polynomials in increasing powers of the statistic.
ADF_SURFACE = {
    "nc": (-19.04, math.inf, -1.04, (0.6344, 1.2378, 0.032496), (0.4797, 0.93557, -0.06999, 0.033066)),
    "c": (-18.83, 2.74, -1.61, (2.1659, 1.4412, 0.038269), (1.7339, 0.93202, -0.12745, -0.010368)),
    "ct": (-16.18, 0.7, -2.89, (3.2512, 1.6047, 0.049588), (2.5261, 0.61654, -0.37956, -0.060285)),
    "ctt": (-17.17, 0.54, -3.21, (4.0003, 1.658, 0.048288), (3.0778, 0.49529, -0.41477, -0.059359)),
}


def mackinnon_p(stat: float, regression: str = "c") -> float:
    """Approximate p-value of an augmented Dickey-Fuller statistic."""
    least, greatest, switch, small_p, large_p = ADF_SURFACE[regression]
    if stat is None or not math.isfinite(stat):
        return float("nan")
    if stat > greatest:
        return 1.0
    if stat < least:
        return 0.0
    return normal_cdf(sum(c * stat**i for i, c in enumerate(small_p if stat <= switch else large_p)))


# --------------------------------------------------------------- least squares


def ols(y: np.ndarray, X: np.ndarray):
    """(beta, residuals, standard errors) or None when X is rank deficient. Columns are
    scaled to unit length first, so that their units do not decide about the rank."""
    n, k = X.shape
    if n < k:
        return None
    size = np.sqrt((X * X).sum(axis=0))
    size[size == 0] = 1.0
    Z = X / size
    beta, _, rank, _ = np.linalg.lstsq(Z, y, rcond=None)
    if rank < k:
        return None
    resid = y - Z @ beta
    dof = n - k
    if dof > 0:
        s2 = float(resid @ resid) / dof
        se = np.sqrt(np.clip(s2 * np.diag(np.linalg.inv(Z.T @ Z)), 0.0, None))
    else:
        se = np.full(k, np.nan)
    return beta / size, resid, se / size


def r_squared(y: np.ndarray, resid: np.ndarray) -> float | None:
    tss = float(((y - y.mean()) ** 2).sum())
    if tss == 0.0:
        return None
    return 1.0 - float(resid @ resid) / tss


def without_noise(e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Residuals of ``x`` as exact zeros where they are only rounding noise."""
    return np.zeros_like(e) if len(e) and np.abs(e).max() <= 1e-12 * np.abs(x).max() else e


def regression(y: np.ndarray, factors: np.ndarray):
    """(coefficients with the constant first, residuals) of ``y`` on a constant and the
    columns of ``factors``, or None when those are collinear."""
    fit = ols(y, np.column_stack([np.ones(len(y)), factors]))
    return None if fit is None else (fit[0], without_noise(fit[1], y))


# ------------------------------------------------------------------ tests


def kpss(x: np.ndarray, regression: str = "c"):
    """(lag, stat) of the KPSS test; stat None when the long-run variance is 0."""
    n = len(x)
    if n == 0:
        return 0, None
    if regression == "c":
        e = x - x.mean()
    else:
        t = np.arange(1, n + 1, dtype=float)
        fit = ols(x, np.column_stack([np.ones(n), t]))
        if fit is None:
            return int(math.floor(3 * math.sqrt(n) / 13)), None
        e = fit[1]
    e = without_noise(e, x)
    lag = int(math.floor(3.0 * math.sqrt(n) / 13.0))
    v = long_run_variance(e, lag)
    s = np.cumsum(e)
    if v == 0.0:
        return lag, None
    return lag, float((s @ s) / (float(n) * float(n) * v))


def long_run_variance(e: np.ndarray, lag: int) -> float:
    n = len(e)
    total = float(e @ e)
    for k in range(1, lag + 1):
        if k >= n:
            break
        total += 2.0 * (1.0 - k / (lag + 1.0)) * float(e[k:] @ e[:-k])
    return total / n


def adf(x: np.ndarray, regression: str = "c", max_lag: int = 1):
    """Augmented Dickey-Fuller test with ``max_lag`` lagged differences and the
    deterministic terms of ``ADF_SURFACE``: (n_obs, stat, p). stat and p are None when
    regressors are collinear, the fit is exact or no degrees of freedom remain."""
    n_obs = max(len(x) - 1 - max_lag, 0)
    t = np.arange(max_lag + 1, len(x), dtype=float)
    trend = [t**power for power in range(("nc", "c", "ct", "ctt").index(regression))]
    if n_obs <= len(trend) + 1 + max_lag:
        return n_obs, None, None
    d = np.diff(x)  # d[i] = x[i + 1] - x[i]
    lagged = [d[max_lag - k : len(d) - k] for k in range(1, max_lag + 1)]
    fit = ols(d[max_lag:], np.column_stack([x[max_lag:-1], *trend, *lagged]))
    if fit is None or not without_noise(fit[1], x).any():
        return n_obs, None, None
    stat = float(fit[0][0] / fit[2][0])
    return n_obs, stat, mackinnon_p(stat, regression)


def _score_test(y: np.ndarray, X: np.ndarray, df: int):
    """Observations times R^2 of ``y`` on a constant and ``X``, with its chi-squared tail;
    (None, None) for collinear regressors or a constant ``y``."""
    fit = ols(y, np.column_stack([np.ones(len(y)), X]))
    r2 = None if fit is None else r_squared(y, fit[1])
    return (None, None) if r2 is None else (len(y) * r2, chi2_sf(len(y) * r2, df))


def breusch_godfrey(e: np.ndarray, factors: np.ndarray, max_lag: int = 2):
    """(stat, p) for serial correlation in the residuals ``e`` of a regression on the
    columns of ``factors``; the first ``max_lag`` rows only serve as lags."""
    if len(e) <= max_lag:
        return None, None
    lagged = [e[max_lag - k : len(e) - k] for k in range(1, max_lag + 1)]
    return _score_test(e[max_lag:], np.column_stack([factors[max_lag:], *lagged]), max_lag)


def breusch_pagan(e: np.ndarray, factors: np.ndarray):
    """(stat, p) for a variance of the residuals ``e`` that changes with ``factors``."""
    return _score_test(e * e, factors, factors.shape[1])


def ljung_box(x: np.ndarray, max_lag: int):
    """(stat, p) over ``max_lag`` lags, each lag's correlation with the means and deviations
    of its own two sides; (None, None) where a side is constant or has under two values."""
    n, total = len(x), 0.0
    for k in range(1, max_lag + 1):
        a, b = x[k:], x[: max(n - k, 0)]
        if len(a) < 2 or not np.ptp(a) or not np.ptp(b):
            return None, None
        a, b = a - a.mean(), b - b.mean()
        total += float(a @ b) ** 2 / (float(a @ a) * float(b @ b)) / (n - k)
    stat = n * (n + 2.0) * total
    return stat, chi2_sf(stat, max_lag)


# ------------------------------------------------------------------ AR / ARMA


def ar_fit(x: np.ndarray, p: int, intercept: bool = True):
    """Least squares AR(p): (c, phi) or None when singular or too short."""
    n = len(x)
    n_obs = n - p
    k = p + (1 if intercept else 0)
    if n_obs < max(k, 3):
        return None
    cols = [x[p - j : n - j] for j in range(1, p + 1)]
    if intercept:
        cols = [np.ones(n_obs)] + cols
    fit = ols(x[p:], np.column_stack(cols))
    if fit is None:
        return None
    beta = fit[0]
    return (float(beta[0]) if intercept else 0.0), beta[1:] if intercept else beta


def arma_residuals(y: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray, presample: float = 0.0) -> np.ndarray:
    """One-step errors e(t) = y(t) - c - sum phi y(t-j) - sum theta e(t-j);
    pre-sample values of y are ``presample`` and pre-sample errors are 0.

    The autoregressive part is a vectorised sum of shifted copies; only the
    moving-average recursion, which feeds on its own output, runs as a loop (over
    plain floats, which is several times faster than indexing NumPy arrays)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    a = y - c
    for j, ph in enumerate(np.asarray(phi, dtype=float), start=1):
        shifted = np.full(n, presample)
        if j < n:
            shifted[j:] = y[: n - j]
        a = a - ph * shifted
    return without_ma_effects(a, theta)


def without_ma_effects(a: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """e(t) = a(t) - sum theta e(t-j), with errors of 0 before the start."""
    q, n = len(theta), len(a)
    if q == 0:
        return a
    th = [float(v) for v in theta]
    av = a.tolist()
    e = [0.0] * n
    if q == 1:
        t1 = th[0]
        prev = 0.0
        for t in range(n):
            prev = av[t] - t1 * prev
            e[t] = prev
        return np.array(e)
    for t in range(n):
        v = av[t]
        for j in range(1, min(q, t) + 1):
            v -= th[j - 1] * e[t - j]
        e[t] = v
    return np.array(e)


def residual_gradient(
    y: np.ndarray, e: np.ndarray, p: int, theta: np.ndarray, intercept: bool, presample: float = 0.0
) -> np.ndarray:
    """The exact derivative of each error of :func:`arma_residuals` by every coefficient, one
    column each: the intercept if there is one, then phi and theta.

    An error depends on a coefficient directly and through earlier errors; the second part
    follows the same recursion as the errors themselves."""

    def earlier(x: np.ndarray, j: int, before: float) -> np.ndarray:
        return np.concatenate([np.full(min(j, len(x)), before), x[: max(0, len(x) - j)]])

    direct = [-np.ones(len(y))] if intercept else []
    direct += [-earlier(y, j, presample) for j in range(1, p + 1)]
    direct += [-earlier(e, j, 0.0) for j in range(1, len(theta) + 1)]
    return np.column_stack([without_ma_effects(column, theta) for column in direct])


def with_arma_effects(e: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray, presample: float = 0.0) -> np.ndarray:
    """The series whose errors are ``e``: the inverse of :func:`arma_residuals`."""
    y: list[float] = []
    for t in range(len(e)):
        level = c + e[t] + sum(f * (y[t - j] if t >= j else presample) for j, f in enumerate(phi, 1))
        y.append(level + sum(f * e[t - j] for j, f in enumerate(theta, 1) if t >= j))
    return np.array(y)


def undifference(first: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The series that begins with ``first`` and has ``y`` as its len(first)-fold differences."""
    for d in range(len(first) - 1, -1, -1):
        start = np.diff(first[: d + 1], d)[0]
        y = start + np.concatenate([[0.0], np.cumsum(y)])
    return y


def css_loglik(e: np.ndarray, skip: int, m: int | None = None):
    """(css, loglik) from one-step errors, skipping the first ``skip``; m defaults to len(e)."""
    m = len(e) if m is None else m
    css = float((e[skip:] ** 2).sum())
    return css, loglik(css, m)


def loglik(css: float, m: int) -> float | None:
    if css <= 0 or m <= 0:
        return None
    sigma2 = css / m
    return -(m / 2.0) * math.log(2 * math.pi * sigma2) - css / (2 * sigma2)


def difference(x: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        x = np.diff(x)
    return x


def roots_outside_unit_circle(coefs: np.ndarray, sign: float) -> bool:
    """True when every root of 1 + sign * sum c_j z^j lies strictly outside |z| = 1."""
    coefs = np.asarray(coefs, dtype=float)
    if len(coefs) == 0 or np.all(coefs == 0):
        return True
    poly = np.concatenate([[1.0], sign * coefs])  # increasing powers
    poly = np.trim_zeros(poly, "b")
    if len(poly) <= 1:
        return True
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-9))


def _unpack(params, p, q, intercept):
    c = params[0] if intercept else 0.0
    off = 1 if intercept else 0
    return c, params[off : off + p], params[off + p : off + p + q]


def least_squares(errors, gradient, params: np.ndarray, skip: int, max_iter: int = 200) -> tuple[np.ndarray, bool]:
    """The parameters with the least sum of squared errors near ``params``, by damped
    Gauss-Newton steps, and whether the search came to rest. ``errors(params)`` gives the
    errors, of which the first ``skip`` don't count, ``gradient(params, errors)`` their
    derivatives."""
    e = errors(params)
    cost, lam = float(e[skip:] @ e[skip:]), 1e-3
    for _ in range(max_iter):
        J = gradient(params, e)[skip:]
        g, A = J.T @ e[skip:], J.T @ J
        improved = False
        for _ in range(10):
            try:
                candidate = params + np.linalg.solve(A + lam * np.diag(np.diag(A) + 1e-12), -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            found = errors(candidate)
            less = float(found[skip:] @ found[skip:])
            if np.isfinite(less) and less < cost:
                gain = (cost - less) / max(cost, 1e-300)
                params, e, cost, improved = candidate, found, less, True
                lam = max(lam / 10, 1e-12)
                break
            lam *= 10
        if not improved or gain < 1e-6:
            return params, True
    return params, False


def _without_ma_effects_together(a: np.ndarray, theta: np.ndarray, size: int) -> np.ndarray:
    """:func:`without_ma_effects` for many series: ``a`` by series, column and time, ``theta``
    by series and lag. Time is worked out in blocks of ``size`` values, at least the lags.

    Errors are sums over the values of their block, weighted by how a value acts on later
    errors, and over the last errors of the block before."""
    count, columns, _ = a.shape
    q = theta.shape[1]
    if not q:
        return a
    response, latest_last = np.zeros((count, 2 * size - 1)), theta[:, ::-1]
    response[:, size - 1] = 1.0
    for t in range(size, 2 * size - 1):
        response[:, t] = -(latest_last * response[:, t - q : t]).sum(axis=1)
    within = np.lib.stride_tricks.sliding_window_view(response, size, axis=1)[:, ::-1].copy()
    e = (a.reshape(count, -1, size) @ within).reshape(count, columns, -1, size)
    last = np.zeros((count, q, size))
    for i in range(q):
        last[:, i, : i + 1] = -theta[:, q - i - 1 :]
    last = last @ within
    for block in range(1, e.shape[2]):
        e[:, :, block] += e[:, :, block - 1, -q:] @ last
    return e.reshape(a.shape)


def _solve_each(A: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many small systems, NaN for singular ones."""
    try:
        return np.linalg.solve(A, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(A) == 1:
            return np.full(b.shape, np.nan)
        half = len(A) // 2
        return np.concatenate([_solve_each(A[:half], b[:half]), _solve_each(A[half:], b[half:])])


class _Together:
    """ARMA errors of many series and their derivatives, a few array operations for all of them.

    Series end in zeros and orders in zero coefficients where others are longer; neither
    counts. Coefficients are by series and kind (intercept, phi, theta)."""

    def __init__(self, tasks: list[tuple[np.ndarray, int, int, bool]]):
        self.p, self.q = max(p for _, p, _, _ in tasks), max(q for _, _, q, _ in tasks)
        lengths = np.array([len(y) for y, *_ in tasks])
        self.size = min(int(lengths.max()), max(20, self.q))
        self.y = np.zeros((len(tasks), -(-int(lengths.max()) // self.size) * self.size))
        for row, (y, *_) in zip(self.y, tasks, strict=True):
            row[: len(y)] = y
        self.before = np.array([y.mean() if intercept else 0.0 for y, _, _, intercept in tasks])
        t = np.arange(self.y.shape[1])
        self.counts = (t >= np.array([[max(p, q)] for _, p, q, _ in tasks])) & (t < lengths[:, None])
        self.ended = t >= lengths[:, None]
        self.free = np.array([self.spread([True] * (p + q + intercept), p, q, intercept) for _, p, q, intercept in tasks]) > 0

    def spread(self, params, p: int, q: int, intercept: bool) -> np.ndarray:
        c, phi, theta = _unpack(params, p, q, intercept)
        return np.concatenate([[c], phi, np.zeros(self.p - p), theta, np.zeros(self.q - q)])

    def errors(self, params: np.ndarray, at: np.ndarray) -> np.ndarray:
        y, before = self.y[at], self.before[at, None]
        e = y - params[:, :1]
        for j in range(1, self.p + 1):
            phi = params[:, j : j + 1]
            e[:, :j] -= phi * before
            e[:, j:] -= phi * y[:, :-j]
        e = _without_ma_effects_together(e[:, None], params[:, 1 + self.p :], self.size)[:, 0]
        e[self.ended[at]] = 0.0
        return e

    def squares(self, e: np.ndarray, at: np.ndarray) -> np.ndarray:
        e = np.where(self.counts[at], e, 0.0)
        return np.einsum("ij,ij->i", e, e)

    def normal_equations(self, params: np.ndarray, e: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """J'J and J'e for the derivatives J of :func:`residual_gradient`. Earlier values
        without moving-average effects are those of now, moved: three series give all."""
        y, before, counts, free = self.y[at], self.before[at, None], self.counts[at], self.free[at]
        parts = _without_ma_effects_together(np.stack([np.ones(y.shape), y, e], axis=1), params[:, 1 + self.p :], self.size)
        level, value, error = parts[:, 0], parts[:, 1], parts[:, 2]
        J = np.zeros((len(y), params.shape[1], y.shape[1]))
        J[:, 0] = -level
        for j in range(1, self.p + 1):
            J[:, j, :j] = -before * level[:, :j]
            J[:, j, j:] = -value[:, :-j] - before * (level[:, j:] - level[:, :-j])
        for j in range(1, self.q + 1):
            J[:, self.p + j, j:] = -error[:, :-j]
        J = np.where(free[:, :, None] & counts[:, None], J, 0.0)
        e = np.where(counts, e, 0.0)[..., None]
        return J @ J.transpose(0, 2, 1), (J @ e)[..., 0]


def _least_squares_together(model: _Together, params: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`least_squares` of every series: coefficients, sums of squares, and whether each
    search came to rest. Series that rest take no part in further steps."""
    open_ = np.arange(len(params))
    e = model.errors(params, open_)
    cost, lam, rested = model.squares(e, open_), np.full(len(open_), 1e-3), np.zeros(len(open_), bool)
    for _ in range(max_iter):
        blocks = np.array_split(open_, 1 + e.shape[1] * len(open_) // 50_000)
        parts = [model.normal_equations(params[at], e[at], at) for at in blocks]
        A, g = (np.concatenate(part) for part in zip(*parts, strict=True))
        diagonal, gain, left = np.einsum("ijj->ij", A).copy(), np.zeros(len(open_)), np.arange(len(open_))
        for _ in range(10):
            at, damped = open_[left], A[left]
            np.einsum("ijj->ij", damped)[:] += lam[at, None] * (diagonal[left] + 1e-12)
            candidate = params[at] + _solve_each(damped, -g[left])
            found = model.errors(candidate, at)
            less = model.squares(found, at)
            better = np.isfinite(less) & (less < cost[at])
            won = at[better]
            gain[left[better]] = (cost[won] - less[better]) / np.maximum(cost[won], 1e-300)
            params[won], e[won], cost[won] = candidate[better], found[better], less[better]
            lam[won] = np.maximum(lam[won] / 10, 1e-12)
            left = left[~better]
            if not len(left):
                break
            lam[open_[left]] *= 10
        rested[open_[gain < 1e-6]] = True
        open_ = open_[gain >= 1e-6]
        if not len(open_):
            break
    return params, cost, rested


def arma_fits_css(tasks: list[tuple[np.ndarray, int, int, bool]], max_iter: int = 200) -> list[tuple | None]:
    """Fit ARMA(p, q) to y by minimising the conditional sum of squares, for many
    (y, p, q, intercept) at once.

    Start: Hannan-Rissanen (long AR residuals, then least squares on p lags of y
    and q lagged residuals), then damped Gauss-Newton with exact
    derivatives. Without moving-average terms least squares are already the
    optimum. Each fit is (c, phi, theta, css, loglik, converged) or None.
    """
    fits: list[tuple | None] = [None] * len(tasks)
    searched, starts = [], []
    for i, (y, p, q, intercept) in enumerate(tasks):
        k, skip = p + q + (1 if intercept else 0), max(p, q)
        if len(y) - skip < k + 2:
            continue
        if k == 0:
            fits[i] = (0.0, np.zeros(0), np.zeros(0), *css_loglik(y, skip), True)
            continue
        try:
            start = _hannan_rissanen(y, p, q, intercept)
        except np.linalg.LinAlgError:
            continue
        if q or start is None:
            searched.append(i)
            starts.append(np.zeros(k) if start is None else start)
        elif np.all(np.isfinite(start)):
            c, phi, theta = _unpack(start, p, q, intercept)
            e = arma_residuals(y, c, phi, theta, float(y.mean()) if intercept else 0.0)
            fits[i] = (float(c), phi, theta, *css_loglik(e, skip), True)
    if searched:
        model = _Together([tasks[i] for i in searched])
        first = np.stack([model.spread(start, *tasks[i][1:]) for i, start in zip(searched, starts, strict=True)])
        found, css, rested = _least_squares_together(model, first, max_iter)
        for i, params, cost, rest in zip(searched, found, css, rested, strict=True):
            y, p, q, _ = tasks[i]
            if np.all(np.isfinite(params)):
                phi, theta = params[1 : 1 + p].copy(), params[1 + model.p : 1 + model.p + q].copy()
                fits[i] = (float(params[0]), phi, theta, float(cost), loglik(float(cost), len(y)), bool(rest))
    return fits


def arma_fit_css(y: np.ndarray, p: int, q: int, intercept: bool, max_iter: int = 200):
    """One fit of :func:`arma_fits_css`."""
    return arma_fits_css([(y, p, q, intercept)], max_iter)[0]


def _hannan_rissanen(y, p, q, intercept):
    n = len(y)
    if q == 0:
        fit = ar_fit(y, p, intercept)
        if fit is None:
            return None
        c, phi = fit
        return np.concatenate([[c] if intercept else [], phi])
    m = max(p, q) + 1
    long_ar = ar_fit(y, m, True)
    if long_ar is None:
        return None
    c0, phi0 = long_ar
    e = np.zeros(n)
    e[m:] = y[m:] - c0 - sum(phi0[j - 1] * y[m - j : n - j] for j in range(1, m + 1))
    start = m + q
    if n - start < p + q + 2:
        return None
    cols = [y[start - j : n - j] for j in range(1, p + 1)] + [e[start - j : n - j] for j in range(1, q + 1)]
    if intercept:
        cols = [np.ones(n - start)] + cols
    fit = ols(y[start:], np.column_stack(cols))
    return None if fit is None else fit[0]


def arma_forecast(y: np.ndarray, c: float, phi, theta, steps: int, presample: float = 0.0) -> np.ndarray:
    """Textbook recursion: future errors are 0, observed values are used as known."""
    phi, theta = np.asarray(phi, float), np.asarray(theta, float)
    e = arma_residuals(y, c, phi, theta, presample)
    hist = list(y)
    errs = list(e)
    out = []
    for _ in range(steps):
        t = len(hist)
        pred = c
        for j in range(1, len(phi) + 1):
            pred += phi[j - 1] * (hist[t - j] if t - j >= 0 else presample)
        for j in range(1, len(theta) + 1):
            if t - j >= 0:
                pred += theta[j - 1] * errs[t - j]
        hist.append(pred)
        errs.append(0.0)
        out.append(pred)
    return np.array(out)


def integrate(last_values: np.ndarray, diffs: np.ndarray, d: int) -> np.ndarray:
    """Undo d-fold differencing of forecasts given the series' observed values."""
    if d == 0:
        return diffs
    levels = [np.asarray(last_values, float)]
    for _ in range(d - 1):
        levels.append(np.diff(levels[-1]))
    out = np.asarray(diffs, float)
    for level in reversed(levels):
        out = level[-1] + np.cumsum(out)
    return out


def arima_fit(x: np.ndarray, p: int, d: int, q: int, intercept: bool = True):
    """Fit ARIMA(p, d, q) by CSS on the d-times differenced series (first d dropped)."""
    y = difference(np.asarray(x, float), d)
    # Trial steps may overflow; such candidates have a non-finite cost and are rejected.
    with np.errstate(over="ignore", invalid="ignore"):
        fit = arma_fit_css(y, p, q, intercept)
    return None if fit is None else _arima_model(fit, p, d, q, intercept)


def _arima_model(fit: tuple, p: int, d: int, q: int, intercept: bool) -> dict:
    c, phi, theta, css, ll, converged = fit
    k = p + q + (1 if intercept else 0)
    aic = None if ll is None else -2.0 * ll + 2.0 * k
    return {
        "p": p, "d": d, "q": q, "intercept": c, "has_intercept": intercept,
        "ar": phi, "ma": theta, "css": css, "loglik": ll, "aic": aic, "converged": converged,
        "stationary": roots_outside_unit_circle(phi, -1.0),
        "invertible": roots_outside_unit_circle(theta, 1.0),
    }


KPSS_C_5PCT = 0.463


def differencing_order(x: np.ndarray, max_d: int = 2) -> int | None:
    """The fewest differences after which ``x`` is constant or level-stationary by KPSS
    (5 %); None when ``max_d`` do not suffice."""
    for d in range(max_d + 1):
        y = difference(x, d)
        if len(y) < 3:
            return None
        _, stat = kpss(y, "c")
        if stat is None or stat < KPSS_C_5PCT:
            return d
    return None


#: Values of the series whose orders are searched together; bounds the memory of a search.
_TOGETHER = 250_000


def in_parts(series: list[np.ndarray]) -> Iterator[slice]:
    """Slices of ``series`` with about ``_TOGETHER`` values each."""
    first, values = 0, 0
    for i, x in enumerate(series):
        values += len(x)
        if values >= _TOGETHER or i == len(series) - 1:
            yield slice(first, i + 1)
            first, values = i + 1, 0


def arima_auto_fit(x: np.ndarray, max_p: int = 5, max_d: int = 2, max_q: int = 5):
    """One model of :func:`arima_auto_fits`."""
    return arima_auto_fits([x], max_p, max_d, max_q)[0]


def arima_auto_fits(series: list[np.ndarray], max_p: int = 5, max_d: int = 2, max_q: int = 5) -> list[dict | None]:
    """For every series, choose d by KPSS (level, 5 %), then p, q and the intercept by a
    stepwise AIC search (Hyndman-Khandakar) over stationary and invertible fits, which ends
    when no neighbour is better. A series without any variation after differencing gets the
    model that reproduces it, without AR or MA terms.

    Each series follows its own steps; what all of them try next is fitted together."""
    series = [np.asarray(x, float) for x in series]
    with np.errstate(over="ignore", invalid="ignore"):
        return [model for part in in_parts(series) for model in _auto_fits(series[part], max_p, max_d, max_q)]


def _auto_fits(series: list[np.ndarray], max_p: int, max_d: int, max_q: int) -> list[dict | None]:
    best: list[dict | None] = [None] * len(series)
    moves: dict[int, list[tuple[int, int, bool]]] = {}
    ds, ys = [], []
    for i, x in enumerate(series):
        found = differencing_order(x, max_d)
        ds.append(max_d if found is None else found)
        ys.append(difference(x, ds[i]))
        if len(ys[i]) and not np.ptp(ys[i]):
            best[i] = arima_fit(x, 0, ds[i], 0, ds[i] <= 1)
        else:
            moves[i] = [(p, q, ds[i] <= 1) for p, q in [(0, 0), (2, 2), (1, 0), (0, 1)] if p <= max_p and q <= max_q]
    tried: set[tuple] = set()
    while moves:
        new = [(i, *move) for i, wanted in moves.items() for move in wanted if (i, *move) not in tried]
        tried.update(new)
        better = set()
        for (i, p, q, c), fit in zip(new, arma_fits_css([(ys[i], p, q, c) for i, p, q, c in new]), strict=True):
            if fit is None or fit[4] is None:
                continue
            aic = -2.0 * fit[4] + 2.0 * (p + q + c)
            if best[i] is None or aic < best[i]["aic"] - 1e-9:
                try:
                    model = _arima_model(fit, p, ds[i], q, c)
                except np.linalg.LinAlgError:  # no roots for coefficients that are almost 0
                    continue
                if model["stationary"] and model["invertible"]:
                    best[i] = model
                    better.add(i)
        moves = {}
        for i in better:
            p, q, c = best[i]["p"], best[i]["q"], best[i]["has_intercept"]
            near = [(p + dp, q + dq, c) for dp in (-1, 0, 1) for dq in (-1, 0, 1)] + [(p, q, not c)]
            moves[i] = [(a, b, c) for a, b, c in near if 0 <= a <= max_p and 0 <= b <= max_q]
    return best


def arima_forecast(x: np.ndarray, model: dict, steps: int) -> np.ndarray:
    x = np.asarray(x, float)
    y = difference(x, model["d"])
    pre = float(y.mean()) if model["has_intercept"] else 0.0
    f = arma_forecast(y, model["intercept"], model["ar"], model["ma"], steps, pre)
    return integrate(x, f, model["d"])


def guarded_forecast(history: np.ndarray):
    """One forecast of :func:`guarded_forecasts`."""
    return guarded_forecasts([history])[0]


def guarded_forecasts(histories: list[np.ndarray]) -> list[tuple[float | None, str]]:
    """ARIMA forecast of each history's next value, or the history mean when no valid model
    exists or the forecast is not a positive finite number, as (value, method)."""
    known = [np.asarray([v for v in h if v is not None and np.isfinite(v)], float) for h in histories]
    out: list[tuple[float | None, str]] = []
    for h, model in zip(known, arima_auto_fits(known), strict=True):
        f = math.nan if model is None else float(arima_forecast(h, model, 1)[0])
        mean = float(h.mean()) if len(h) else None
        out.append((f, "arima") if np.isfinite(f) and f > 0 else (mean, "mean"))
    return out


def round_half_even_cents(v: float | None) -> float | None:
    if v is None or not math.isfinite(v):
        return None
    return float(np.rint(v * 100.0) / 100.0)


# ------------------------------------------------------- refitting ARIMA(1,1,1)
def css_over_grid(y: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of coefficients, the least sum of squares over all intercepts, without
    the first error, and that intercept. Before the start ``y`` is the intercept.

    Errors are linear in the intercept: e(t) = a(t) - c b(t)."""
    a, b = np.full(phi.shape, y[0]), 1 + phi
    aa, ab, bb = np.zeros(phi.shape), np.zeros(phi.shape), np.zeros(phi.shape)
    for t in range(1, len(y)):
        a = y[t] - phi * y[t - 1] - theta * a
        b = 1 - theta * b
        aa, ab, bb = aa + a * a, ab + a * b, bb + b * b
    c = np.divide(ab, bb, out=np.zeros(phi.shape), where=bb > 1e-12)
    return aa - c * ab, c


def _errors_111(y: np.ndarray, params: np.ndarray) -> np.ndarray:
    c, phi, theta = params
    return arma_residuals(y, c, np.array([phi]), np.array([theta]), c)


def _gradient_111(y: np.ndarray, params: np.ndarray, e: np.ndarray) -> np.ndarray:
    out = residual_gradient(y, e, 1, params[2:], True, params[0])
    first = np.zeros(len(y))
    first[0] = -params[1]  # the value before the start is the intercept as well
    out[:, 0] += without_ma_effects(first, params[2:])
    return out


def css_111(y: np.ndarray, params: np.ndarray) -> float:
    """Sum of squared one-step errors of ``y`` without the first; params are c, phi, theta."""
    return float((_errors_111(y, params)[1:] ** 2).sum())


def refit_111(y: np.ndarray, start: np.ndarray | None = None, steps: int = 21) -> np.ndarray | None:
    """c, phi and theta with the least sum of squares, phi and theta from -1 to 1; None if
    ``y`` is constant or has under five values.

    The first search follows the derivatives from ``start``. It has failed if it leaves the
    bounds, finds no rest, or ends above the best of a coarse grid. Then a second search
    narrows the grid around its best places, which needs no derivatives and stays within the
    bounds."""
    if len(y) < 5 or not np.ptp(y):
        return None
    scale = float(np.abs(y).max())
    y = y / scale  # so that tolerances mean the same for any currency
    side = np.linspace(-1, 1, steps)
    phi, theta = (side_values.ravel() for side_values in np.meshgrid(side, side))
    coarse, levels = css_over_grid(y, phi, theta)
    order = np.argsort(coarse)[:4]
    best, least = None, np.inf
    first = np.array([levels[order[0]], phi[order[0]], theta[order[0]]]) if start is None else start / [scale, 1, 1]
    with np.errstate(over="ignore", invalid="ignore"):
        found, rested = least_squares(lambda par: _errors_111(y, par), lambda par, e: _gradient_111(y, par, e), first, 1)
    if rested and np.isfinite(found).all() and np.abs(found[1:]).max() <= 1:
        best, least = found, css_111(y, found)
    if best is None or least > coarse[order[0]]:
        near = np.array([(i, j) for i in (-1, -0.5, 0, 0.5, 1) for j in (-1, -0.5, 0, 0.5, 1)])
        centres, width = np.column_stack([phi[order], theta[order]]), 2 / (steps - 1)
        while width > 1e-7:
            around = np.clip(centres[:, None] + width * near, -1, 1)
            costs, _ = css_over_grid(y, around[..., 0], around[..., 1])
            centres = around[np.arange(len(centres)), costs.argmin(axis=1)]
            width /= 2
        costs, levels = css_over_grid(y, centres[:, 0], centres[:, 1])
        n = int(costs.argmin())
        other = np.array([levels[n], *centres[n]])
        if css_111(y, other) < least:
            best, least = other, css_111(y, other)
    if start is not None and np.abs(start[1:]).max() <= 1 and css_111(y, start / [scale, 1, 1]) <= least:
        best = start / [scale, 1, 1]
    return best * [scale, 1, 1]

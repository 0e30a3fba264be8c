"""Panel operators over many series at once.

A panel has one row per (keys..., pos) with a value column; ``pos`` numbers each
series' points from 0 and must be dense (see ``plans.sales.city_game_grid``). Each
operator is a window function partitioned by the series keys, so a whole series is
processed inside one task and parallelism comes from the number of series. All
windows share the same partitioning, so chaining operators adds sorts, not shuffles.
Backward fills use a descending running frame instead of an unbounded-following
frame, which Spark evaluates in quadratic time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotsight.operators.parallel import spread_by_keys

KEYS = ("cityid", "gameid")


def _w(keys: Sequence[str], pos: str = "pos"):
    return Window.partitionBy(*keys).orderBy(pos)


def _w_desc(keys: Sequence[str], pos: str = "pos"):
    return Window.partitionBy(*keys).orderBy(F.col(pos).desc())


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


# ------------------------------------------------------------------------- fills
def fill_constant(panel: DataFrame, v: float, keys=KEYS, value="value", out="filled") -> DataFrame:
    return panel.select(*keys, "pos", F.coalesce(F.col(value), F.lit(float(v))).alias(out))


def _prev_obs(keys, value):
    w = _running(_w(keys))
    return (
        F.last(F.col(value), ignorenulls=True).over(w),
        F.last(F.when(F.col(value).isNotNull(), F.col("pos")), ignorenulls=True).over(w),
    )


def _next_obs(keys, value):
    w = _running(_w_desc(keys))
    return (
        F.last(F.col(value), ignorenulls=True).over(w),
        F.last(F.when(F.col(value).isNotNull(), F.col("pos")), ignorenulls=True).over(w),
    )


def fill_previous(panel: DataFrame, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Carry the last observed value forward; leading gaps stay null."""
    prev_v, _ = _prev_obs(keys, value)
    return panel.select(*keys, "pos", prev_v.alias(out))


def fill_next(panel: DataFrame, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Carry the next observed value backward; trailing gaps stay null."""
    next_v, _ = _next_obs(keys, value)
    return panel.select(*keys, "pos", next_v.alias(out))


def _neighbours(panel, keys, value):
    prev_v, prev_p = _prev_obs(keys, value)
    next_v, next_p = _next_obs(keys, value)
    return panel.select(
        *keys, "pos", F.col(value).alias("_v"),
        prev_v.alias("_pv"), prev_p.alias("_pp"), next_v.alias("_nv"), next_p.alias("_np"),
    )


def fill_nearest(panel: DataFrame, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Nearest observed value by position; a tie takes the later one; an all-gap
    series stays null."""
    nb = _neighbours(panel, keys, value)
    d_prev = F.col("pos") - F.col("_pp")
    d_next = F.col("_np") - F.col("pos")
    filled = (
        F.when(F.col("_v").isNotNull(), F.col("_v"))
        .when(F.col("_pp").isNull(), F.col("_nv"))
        .when(F.col("_np").isNull(), F.col("_pv"))
        .when(d_next <= d_prev, F.col("_nv"))
        .otherwise(F.col("_pv"))
    )
    return nb.select(*keys, "pos", filled.alias(out))


def fill_linear(panel: DataFrame, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Linear interpolation of interior gaps by position; edge gaps stay null."""
    nb = _neighbours(panel, keys, value)
    frac = (F.col("pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = F.when(F.col("_v").isNotNull(), F.col("_v")).when(
        F.col("_pp").isNotNull() & F.col("_np").isNotNull(), F.col("_pv") + (F.col("_nv") - F.col("_pv")) * frac
    )
    return nb.select(*keys, "pos", filled.alias(out))


def _natural_spline(pos: np.ndarray, val: np.ndarray) -> np.ndarray:
    """Natural cubic spline through the observed points, evaluated at every position
    between the first and last observation (NaN elsewhere)."""
    out = np.full(len(pos), np.nan)
    obs = ~np.isnan(val)
    xs, ys = pos[obs].astype(float), val[obs]
    m = len(xs)
    if m == 0:
        return out
    if m == 1:
        out[obs] = ys
        return out
    h = np.diff(xs)
    # Second derivatives M with M[0] = M[-1] = 0 solve a tridiagonal system.
    M = np.zeros(m)
    if m > 2:
        a = h[:-1]
        b = 2.0 * (h[:-1] + h[1:])
        c = h[1:]
        rhs = 6.0 * (np.diff(ys[1:]) / h[1:] - np.diff(ys[:-1]) / h[:-1])
        n = m - 2
        cp, dp = np.zeros(n), np.zeros(n)
        cp[0], dp[0] = c[0] / b[0], rhs[0] / b[0]
        for i in range(1, n):
            den = b[i] - a[i] * cp[i - 1]
            cp[i] = c[i] / den if i < n - 1 else 0.0
            dp[i] = (rhs[i] - a[i] * dp[i - 1]) / den
        sol = np.zeros(n)
        sol[-1] = dp[-1]
        for i in range(n - 2, -1, -1):
            sol[i] = dp[i] - cp[i] * sol[i + 1]
        M[1:-1] = sol
    inside = (pos >= xs[0]) & (pos <= xs[-1])
    p = pos[inside].astype(float)
    j = np.clip(np.searchsorted(xs, p, side="right") - 1, 0, m - 2)
    x0, x1, hj = xs[j], xs[j + 1], h[j]
    y0, y1, m0, m1 = ys[j], ys[j + 1], M[j], M[j + 1]
    s = (
        m0 * (x1 - p) ** 3 / (6 * hj)
        + m1 * (p - x0) ** 3 / (6 * hj)
        + (y0 / hj - m0 * hj / 6) * (x1 - p)
        + (y1 / hj - m1 * hj / 6) * (p - x0)
    )
    out[inside] = s
    out[obs] = ys  # observed values are never changed
    return out


def fill_spline(panel: DataFrame, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Natural cubic spline fill inside each series' observed range (pandas per series)."""
    schema = ", ".join([f"{k} string" for k in keys] + ["pos int", f"{out} double"])
    keys = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        vals = pdf[value].astype(float).to_numpy()
        filled = _natural_spline(pdf["pos"].to_numpy(), vals)
        res = pdf[keys + ["pos"]].copy()
        res[out] = np.where(np.isnan(filled), None, filled)
        return res

    rows = spread_by_keys(panel.select(*keys, "pos", value), keys)
    return rows.groupBy(*keys).applyInPandas(fit, schema)


FILL_METHODS = ("linear", "nearest", "next", "previous", "spline", "zero")


def fill(panel: DataFrame, method: str, keys=KEYS, value="value", out="filled") -> DataFrame:
    """Fill gaps by method name: linear, nearest, next, previous, spline or zero."""
    if method == "linear":
        return fill_linear(panel, keys, value, out)
    if method == "nearest":
        return fill_nearest(panel, keys, value, out)
    if method == "next":
        return fill_next(panel, keys, value, out)
    if method == "previous":
        return fill_previous(panel, keys, value, out)
    if method == "spline":
        return fill_spline(panel, keys, value, out)
    if method == "zero":
        return fill_constant(panel, 0.0, keys, value, out)
    raise ValueError(f"unknown fill method {method!r}; expected one of {FILL_METHODS}")


# ----------------------------------------------------------------- bounds, trims
def observed_bounds(panel: DataFrame, keys=KEYS, value="value") -> DataFrame:
    """n, n_observed, first_pos (n if none) and last_pos (-1 if none) per series."""
    obs_pos = F.when(F.col(value).isNotNull(), F.col("pos"))
    n = F.count(F.lit(1))
    return panel.groupBy(*keys).agg(
        n.cast("int").alias("n"),
        F.count(F.col(value)).cast("int").alias("n_observed"),
        F.coalesce(F.min(obs_pos), n).cast("int").alias("first_pos"),
        F.coalesce(F.max(obs_pos), F.lit(-1)).cast("int").alias("last_pos"),
    )


def trim(panel: DataFrame, keys=KEYS, value="value", leading=True, trailing=True) -> DataFrame:
    """Drop leading and/or trailing gaps; positions restart at 0 (new_pos)."""
    w = Window.partitionBy(*keys)
    obs_pos = F.when(F.col(value).isNotNull(), F.col("pos"))
    first = F.min(obs_pos).over(w)
    last = F.max(obs_pos).over(w)
    df = panel.select(*keys, "pos", value, first.alias("_f"), last.alias("_l"))
    cond = F.col("_f").isNotNull()
    if leading:
        cond = cond & (F.col("pos") >= F.col("_f"))
    if trailing:
        cond = cond & (F.col("pos") <= F.col("_l"))
    start = F.col("_f") if leading else F.lit(0)
    return df.filter(cond).select(*keys, (F.col("pos") - start).cast("int").alias("new_pos"), F.col(value).alias("value"))


def downsample(panel: DataFrame, n: int, phase: int = 0, keys=KEYS, value="value") -> DataFrame:
    """Keep every n-th position from ``phase``; renumber from 0."""
    keep = (F.col("pos") >= phase) & (((F.col("pos") - phase) % n) == 0)
    return panel.filter(keep).select(
        *keys, ((F.col("pos") - phase) / n).cast("int").alias("new_pos"), F.col(value).alias("value")
    )


def upsample(panel: DataFrame, n: int, phase: int = 0, use_zero: bool = False, keys=KEYS, value="value") -> DataFrame:
    """Stretch each series n-fold: value j lands at j*n + phase, the rest null (or 0)."""
    gap = F.lit(0.0) if use_zero else F.lit(None).cast("double")
    df = panel.select(*keys, "pos", value, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    return df.select(
        *keys,
        (F.col("pos") * n + F.col("_k")).cast("int").alias("new_pos"),
        F.when(F.col("_k") == phase, F.col(value)).otherwise(gap).alias("value"),
    )


# -------------------------------------------------------- lags and differences
def lags(panel: DataFrame, max_lag: int, include_original: bool = True, keys=KEYS, value="x") -> DataFrame:
    """Lag matrix: value beside its max_lag previous values; the first max_lag rows drop."""
    w = _w(keys)
    cols = [F.col(value).alias("x")] if include_original else []
    cols += [F.lag(value, k).over(w).alias(f"lag{k}") for k in range(1, max_lag + 1)]
    return panel.select(*keys, "pos", *cols).filter(F.col("pos") >= max_lag)


def lags_of_columns(panel: DataFrame, columns: Sequence[str], max_lag: int, include_original: bool = False, keys=KEYS) -> DataFrame:
    """Lag matrix of several columns, ordered a_lag1, a_lag2, b_lag1, b_lag2, ...;
    rows before max_lag are dropped (both ends trimmed to complete rows)."""
    w = _w(keys)
    cols = []
    for c in columns:
        if include_original:
            cols.append(F.col(c))
        cols += [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for k in range(1, max_lag + 1)]
    return panel.select(*keys, "pos", *cols).filter(F.col("pos") >= max_lag)


def quotients(panel: DataFrame, lag: int = 1, keys=KEYS, value="x", out="quotient") -> DataFrame:
    prev = F.lag(value, lag).over(_w(keys))
    q = F.when(prev != 0, F.col(value) / prev)
    return panel.select(*keys, "pos", q.alias(out)).filter(F.col("pos") >= lag)


def returns(panel: DataFrame, lag: int = 1, keys=KEYS, value="x", out="ret") -> DataFrame:
    prev = F.lag(value, lag).over(_w(keys))
    r = F.when(prev != 0, F.col(value) / prev - 1.0)
    return panel.select(*keys, "pos", r.alias(out)).filter(F.col("pos") >= lag)


def differences_at_lag(panel: DataFrame, lag: int, start: int | None = None, keys=KEYS, value="x", out="diff") -> DataFrame:
    """x(t) - x(t - lag) for t >= start (default lag); earlier values unchanged."""
    start = lag if start is None else start
    if start < lag:
        raise ValueError("start must be at least lag")
    if lag == 0:
        return panel.select(*keys, "pos", F.col(value).alias(out))
    d = F.when(F.col("pos") < start, F.col(value)).otherwise(F.col(value) - F.lag(value, lag).over(_w(keys)))
    return panel.select(*keys, "pos", d.alias(out))


def inverse_differences_at_lag(panel: DataFrame, lag: int, start: int | None = None, keys=KEYS, value="diff", out="value") -> DataFrame:
    """Undo :func:`differences_at_lag`: a running sum along each residue class pos % lag,
    starting from the values kept below ``start``."""
    start = lag if start is None else start
    if lag == 0:
        return panel.select(*keys, "pos", F.col(value).alias(out))
    w = _running(Window.partitionBy(*keys, F.col("pos") % lag).orderBy("pos"))
    rebuilt = F.sum(F.when(F.col("pos") >= start - lag, F.col(value))).over(w)
    v = F.when(F.col("pos") < start, F.col(value)).otherwise(rebuilt)
    return panel.select(*keys, "pos", v.alias(out))


def differences_of_order(panel: DataFrame, d: int, keys=KEYS, value="x", out="diff") -> DataFrame:
    """Lag-1 differences d times; pass i starts at position i, so the length is kept."""
    cur = panel.select(*keys, "pos", F.col(value).alias(out))
    for i in range(1, d + 1):
        cur = differences_at_lag(cur, 1, i, keys, out, out)
    return cur


def inverse_differences_of_order(panel: DataFrame, d: int, keys=KEYS, value="diff", out="value") -> DataFrame:
    """Undo :func:`differences_of_order`, passes d down to 1."""
    cur = panel.select(*keys, "pos", F.col(value).alias(out))
    for i in range(d, 0, -1):
        cur = inverse_differences_at_lag(cur, 1, i, keys, out, out)
    return cur


def roll_sum(panel: DataFrame, n: int, keys=KEYS, value="x", out="roll_sum") -> DataFrame:
    """Sums over full windows of n; a series shorter than n gives one partial sum."""
    w = _w(keys)
    s = F.sum(value).over(w.rowsBetween(1 - n, 0))
    length = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = panel.select(*keys, "pos", s.alias(out), length.alias("_n"))
    keep = (F.col("pos") >= n - 1) | ((F.col("_n") < n) & (F.col("pos") == F.col("_n") - 1))
    return df.filter(keep).select(*keys, "pos", out)


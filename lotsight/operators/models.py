"""AR and ARIMA models fitted and applied per series.

A model table has one row per series: keys, orders, intercept, AR and MA
coefficient arrays and validity flags. Fitting runs NumPy inside tasks, per series or, where
orders are searched, for many series of a task at once; applying a model with fixed coefficients that
Spark can express (AR residuals, root checks for order two) stays in the JVM.
Histories stored as arrays are fitted with ``mapInPandas``, which needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lotsight.operators import numeric
from lotsight.operators.diagnostics import finite, per_series
from lotsight.operators.parallel import spread_by_keys

KEYS = ("cityid", "gameid")


# ------------------------------------------------------------------------- AR
def ar_fit(panel: DataFrame, max_lag: int = 2, intercept: bool = True, keys=KEYS, value="x") -> DataFrame:
    """Least-squares AR(max_lag) per series: intercept, phi1..phiK, n_obs."""
    names = [f"phi{j}" for j in range(1, max_lag + 1)]

    def fn(x):
        n_obs = len(x) - max_lag
        fit = numeric.ar_fit(x, max_lag, intercept) if n_obs >= 3 else None
        row = {"intercept": None, "n_obs": n_obs, **{nm: None for nm in names}}
        if fit is not None:
            c, phi = fit
            row["intercept"] = finite(c)
            for nm, v in zip(names, phi):
                row[nm] = finite(v)
        return [row]

    schema = ", ".join(["intercept double"] + [f"{nm} double" for nm in names] + ["n_obs int"])
    return per_series(panel, fn, schema, keys, value)


def ar_residuals(panel: DataFrame, model: DataFrame, keys=KEYS, value="x") -> DataFrame:
    """e(t) = x(t) - c - sum phi_j x(t-j), values before position 0 read as 0."""
    phis = sorted(c for c in model.columns if c.startswith("phi"))
    fitted = model.filter(F.col("intercept").isNotNull())
    w = Window.partitionBy(*keys).orderBy("pos")
    pred = F.col("intercept")
    for nm in phis:
        j = int(nm[3:])
        pred = pred + F.col(nm) * F.lag(value, j, 0.0).over(w)
    return (
        panel.join(fitted.select(*keys, "intercept", *phis), list(keys))
        .select(*keys, "pos", (F.col(value) - pred).alias("residual"))
    )


def ar_add_effects(residuals: DataFrame, model: DataFrame, keys=KEYS) -> DataFrame:
    """Rebuild each series from its AR residuals: x(t) = e(t) + c + sum phi_j x(t-j),
    values before position 0 read as 0 (the inverse of :func:`ar_residuals`)."""
    keys = list(keys)
    phis = sorted((c for c in model.columns if c.startswith("phi")), key=lambda c: int(c[3:]))
    rows = residuals.join(model.filter(F.col("intercept").isNotNull()).select(*keys, "intercept", *phis), keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        e = pdf["residual"].to_numpy(float)
        c = float(pdf["intercept"].iloc[0])
        phi = [float(pdf[nm].iloc[0]) for nm in phis]
        x = np.zeros(len(e))
        for t in range(len(e)):
            x[t] = e[t] + c + sum(ph * (x[t - j] if t - j >= 0 else 0.0) for j, ph in enumerate(phi, start=1))
        out = pdf[keys + ["pos"]].copy()
        out["value"] = x
        return out

    schema = ", ".join([f"{k} string" for k in keys] + ["pos int", "value double"])
    return spread_by_keys(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def ar2_root_checks(model: DataFrame, keys=KEYS) -> DataFrame:
    """Stationarity of an AR(2) (the triangle conditions) and invertibility of its
    empty MA part; null when the model has no coefficients."""
    p1, p2 = F.col("phi1"), F.col("phi2")
    ok = p1.isNotNull() & p2.isNotNull()
    stationary = ((p1 + p2) < 1) & ((p2 - p1) < 1) & (F.abs(p2) < 1)
    return model.select(
        *keys,
        F.when(ok, stationary).alias("is_stationary"),
        F.when(ok, F.lit(True)).alias("is_invertible"),
    )


# ------------------------------------------------- ARIMA with fixed coefficients
def _fixed_111_errors(x: np.ndarray, phi: float, theta: float) -> np.ndarray:
    """e(t), t = 1..n-1, for ARIMA(1,1,1) without intercept; y(0) = e(0) = 0."""
    n = len(x)
    e = np.zeros(n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = x[t] - x[t - 1]
        e[t] = y[t] - phi * y[t - 1] - theta * e[t - 1]
    return e


def arima_residuals_fixed(panel: DataFrame, phi: float, theta: float, keys=KEYS, value="x") -> DataFrame:
    def fn(x):
        e = _fixed_111_errors(x, phi, theta)
        return [{"pos": t, "residual": float(e[t])} for t in range(1, len(x))]

    return per_series(panel, fn, "pos int, residual double", keys, value)


def arima_add_effects_fixed(residuals: DataFrame, first: DataFrame, phi: float, theta: float, keys=KEYS) -> DataFrame:
    """Rebuild x from residuals e(t), t >= 1, and x(0): the inverse of removing effects.

    ``residuals`` has (keys, pos, residual); ``first`` has (keys, x0).
    """
    keys = list(keys)
    rows = residuals.join(first, keys).select(*keys, "pos", "residual", "x0")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        e = pdf["residual"].to_numpy(float)
        x0 = float(pdf["x0"].iloc[0])
        n = len(e) + 1
        x = np.zeros(n)
        x[0] = x0
        y_prev, e_prev = 0.0, 0.0
        for i, t in enumerate(range(1, n)):
            y = e[i] + phi * y_prev + theta * e_prev
            x[t] = x[t - 1] + y
            y_prev, e_prev = y, e[i]
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(n))
        out["pos"] = np.arange(n, dtype="int32")
        out["value"] = x
        return out

    schema = ", ".join([f"{k} string" for k in keys] + ["pos int", "value double"])
    return spread_by_keys(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def arima_forecast_fixed(panel: DataFrame, phi: float, theta: float, steps: int, keys=KEYS, value="x") -> DataFrame:
    def fn(x):
        n = len(x)
        if n < 2:
            return []
        e = _fixed_111_errors(x, phi, theta)
        y_last = x[-1] - x[-2]
        yhat = phi * y_last + theta * e[-1]
        level = x[-1] + yhat
        rows = [{"step": 1, "forecast": float(level)}]
        for h in range(2, steps + 1):
            yhat = phi * yhat
            level = level + yhat
            rows.append({"step": h, "forecast": float(level)})
        return rows

    return per_series(panel, fn, "step int, forecast double", keys, value)


def arima_css_aic_fixed(panel: DataFrame, phi: float, theta: float, keys=KEYS, value="x") -> DataFrame:
    """CSS, log-likelihood and approximate AIC of ARIMA(1,1,1) with fixed coefficients."""

    def fn(x):
        n = len(x)
        m = n - 1
        e = _fixed_111_errors(x, phi, theta)[1:]
        css = float((e[1:] ** 2).sum())
        if css == 0 or m <= 0:
            return [{"css": css, "loglik": None, "aic": None}]
        sigma2 = css / m
        ll = -(m / 2.0) * math.log(2 * math.pi * sigma2) - css / (2 * sigma2)
        return [{"css": css, "loglik": ll, "aic": -2 * ll + 4.0}]

    return per_series(panel, fn, "css double, loglik double, aic double", keys, value)


# -------------------------------------------------------------- fitted ARIMA
MODEL_SCHEMA = (
    "p int, d int, q int, intercept double, ar array<double>, ma array<double>, "
    "css double, loglik double, aic double, is_stationary boolean, is_invertible boolean, converged boolean, status string"
)


def _model_row(m):
    if m is None:
        return {"p": None, "d": None, "q": None, "intercept": None, "ar": None, "ma": None, "css": None,
                "loglik": None, "aic": None, "is_stationary": None, "is_invertible": None, "converged": None, "status": "failed"}
    return {
        "p": m["p"], "d": m["d"], "q": m["q"], "intercept": finite(m["intercept"]),
        "ar": [float(v) for v in m["ar"]], "ma": [float(v) for v in m["ma"]],
        "css": finite(m["css"]), "loglik": finite(m["loglik"]), "aic": finite(m["aic"]),
        "is_stationary": bool(m["stationary"]), "is_invertible": bool(m["invertible"]),
        "converged": m["converged"], "status": "ok",
    }


def arima_fit(panel: DataFrame, p: int, d: int, q: int, intercept: bool = True, keys=KEYS, value="x") -> DataFrame:
    """Fit ARIMA(p, d, q) to every series by conditional sum of squares."""

    def fn(x):
        try:
            m = numeric.arima_fit(x, p, d, q, intercept)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError, OverflowError):
            m = None
        return [_model_row(m)]

    return per_series(panel, fn, MODEL_SCHEMA, keys, value)


def arima_auto_fit(panel: DataFrame, max_p: int = 5, max_d: int = 2, max_q: int = 5, keys=KEYS, value="x") -> DataFrame:
    """Choose d by KPSS and (p, q, intercept) by stepwise AIC, for every series."""

    def fit(series):
        return numeric.arima_auto_fits(series, max_p, max_d, max_q)

    return per_series(panel, lambda _, model: [_model_row(model)], MODEL_SCHEMA, keys, value, fit)


def guarded_forecasts(df: DataFrame, history_col: str = "history") -> DataFrame:
    """Add ``forecast_amount`` and ``method`` to rows carrying a history array: an
    automatically chosen ARIMA's next value, or the history mean when the fit fails
    or is not a positive finite number; rounded to cents. No shuffle: each task
    fits the histories of its own rows."""
    schema = StructType(
        list(df.schema.fields) + [StructField("forecast_amount", DoubleType()), StructField("method", StringType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = numeric.guarded_forecasts([[] if h is None else h for h in pdf[history_col]])
            out = pdf.copy()
            out["forecast_amount"] = [numeric.round_half_even_cents(v) for v, _ in found]
            out["method"] = [method for _, method in found]
            yield out

    return df.mapInPandas(run, schema)


# ------------------------------------------------------------ model tables
def _model_from_row(r) -> dict:
    return {
        "p": int(r["p"]), "d": int(r["d"]), "q": int(r["q"]),
        "intercept": 0.0 if r["intercept"] is None else float(r["intercept"]),
        "has_intercept": r["intercept"] is not None and float(r["intercept"]) != 0.0,
        "ar": np.asarray(r["ar"] if r["ar"] is not None else [], float),
        "ma": np.asarray(r["ma"] if r["ma"] is not None else [], float),
    }


def apply_models(panel: DataFrame, model_table: DataFrame, steps: int = 1, keys=KEYS, value="x"):
    """Forecasts and one-step residuals of each series under its own fitted model.

    ``model_table`` is the output of :func:`arima_fit` or :func:`arima_auto_fit`
    (keys, p, d, q, intercept, ar, ma, status). Returns (forecasts, residuals):
    forecasts (keys, step, forecast) for steps 1..``steps``; residuals (keys, pos,
    residual) for the differenced positions pos >= d. Series without a usable model
    give no rows."""
    keys = list(keys)
    usable = model_table.filter(F.col("status") == "ok").select(*keys, "p", "d", "q", "intercept", "ar", "ma")
    rows = spread_by_keys(panel.select(*keys, "pos", value).join(usable, keys), keys)

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        m = _model_from_row(pdf.iloc[0])
        x = pdf[value].to_numpy(float)
        f = numeric.arima_forecast(x, m, steps)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(steps))
        out["step"] = np.arange(1, steps + 1, dtype="int32")
        out["forecast"] = f
        return out

    def residuals(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        m = _model_from_row(pdf.iloc[0])
        x = pdf[value].to_numpy(float)
        y = numeric.difference(x, m["d"])
        pre = float(y.mean()) if m["has_intercept"] and len(y) else 0.0
        e = numeric.arma_residuals(y, m["intercept"], m["ar"], m["ma"], pre)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(e)))
        out["pos"] = (pdf["pos"].to_numpy()[m["d"]:]).astype("int32")
        out["residual"] = e
        return out

    key_schema = [f"{k} string" for k in keys]
    f_df = rows.groupBy(*keys).applyInPandas(forecast, ", ".join(key_schema + ["step int", "forecast double"]))
    r_df = rows.groupBy(*keys).applyInPandas(residuals, ", ".join(key_schema + ["pos int", "residual double"]))
    return f_df, r_df


def residual_check(panel: DataFrame, max_lag: int = 3, keys=KEYS, value="x") -> DataFrame:
    """The residuals that each series' own automatically chosen model leaves, as one array,
    and their Ljung-Box test over ``max_lag`` lags. A series that no allowed differencing
    makes stationary has only its keys filled."""

    def fn(x, fitted_model=None):
        model, e = own_model(x, fitted_model)
        if model is None:
            return [dict.fromkeys(["residuals", "lb_stat", "lb_p_value", *_COEFFICIENTS])]
        stat, p_value = numeric.ljung_box(e, max_lag)
        return [_coefficients(model) | {"residuals": e.tolist(), "lb_stat": stat, "lb_p_value": p_value}]

    return per_series(panel, fn, f"{_OWN_MODEL}, residuals array<double>, lb_stat double, lb_p_value double", keys, value, numeric.arima_auto_fits)


_COEFFICIENTS = ("p", "d", "q", "intercept", "ar", "ma")
_OWN_MODEL = "p int, d int, q int, intercept double, ar array<double>, ma array<double>"


def _coefficients(model: dict) -> dict:
    return {name: model[name].tolist() if name in ("ar", "ma") else model[name] for name in _COEFFICIENTS}


def own_model(x: np.ndarray, model: dict | None = None) -> tuple[dict | None, np.ndarray | None]:
    """A series' automatically chosen model and its residuals, one per differenced value;
    (None, None) if no allowed differencing makes the series stationary. Before its start the
    differenced series is read as the intercept and errors as 0. ``model`` spares the search
    if it is known."""
    if numeric.differencing_order(x) is None:
        return None, None
    model = model or numeric.arima_auto_fit(x)
    if model is None:
        return None, None
    y, c = numeric.difference(x, model["d"]), model["intercept"]
    return model, numeric.arma_residuals(y, c, model["ar"], model["ma"], c)


def fitted_path(panel: DataFrame, steps: int = 3, keys=KEYS, value="x") -> DataFrame:
    """What each series' own model would have forecast for every value one draw earlier
    (``fitted``; the first d values are those observed), beside the ``observed`` values and
    the next ``steps`` forecasts (``future``)."""

    def fn(x, fitted_model=None):
        model, e = own_model(x, fitted_model)
        if model is None:
            return [dict.fromkeys([*_COEFFICIENTS, "fitted", "future"]) | {"observed": x.tolist()}]
        d, c = model["d"], model["intercept"]
        fitted = np.concatenate([x[:d], x[d:] - e])
        ahead = numeric.arma_forecast(numeric.difference(x, d), c, model["ar"], model["ma"], steps, c)
        future = numeric.integrate(x, ahead, d)
        return [_coefficients(model) | {"observed": x.tolist(), "fitted": fitted.tolist(), "future": future.tolist()}]

    schema = f"{_OWN_MODEL}, observed array<double>, fitted array<double>, future array<double>"
    return per_series(panel, fn, schema, keys, value, numeric.arima_auto_fits)


def shock_removal(panel: DataFrame, keys=KEYS, value="x") -> DataFrame:
    """Each series rebuilt from the residuals of its own model (``rebuilt``), and once more
    with its largest residual set to 0 (``without_shock``), which changes the values from
    ``shock_pos`` on. The first max(p, q) residuals are not looked at."""

    def fn(x, fitted_model=None):
        model, e = own_model(x, fitted_model)
        if model is None:
            return [dict.fromkeys([*_COEFFICIENTS, "residuals", "rebuilt", "shock_pos", "without_shock"])]
        d, skip = model["d"], max(model["p"], model["q"])

        def rebuild(errors):
            y = numeric.with_arma_effects(errors, model["intercept"], model["ar"], model["ma"], model["intercept"])
            return numeric.undifference(x[:d], y).tolist()

        at = skip + int(np.abs(e[skip:]).argmax())
        calm = np.where(np.arange(len(e)) == at, 0.0, e)
        found = {"residuals": e.tolist(), "rebuilt": rebuild(e), "shock_pos": d + at, "without_shock": rebuild(calm)}
        return [_coefficients(model) | found]

    schema = f"{_OWN_MODEL}, residuals array<double>, rebuilt array<double>, shock_pos int, without_shock array<double>"
    return per_series(panel, fn, schema, keys, value, numeric.arima_auto_fits)


def warm_refit(panel: DataFrame, known: DataFrame | None = None, keys=KEYS, value="x") -> DataFrame:
    """ARIMA(1,1,1) coefficients of each series with its newest draw (``c, phi, theta``),
    found from those without it (``old_``), and the sum of squares of both over all draws.

    ``known`` has the keys and ``c, phi, theta`` from an earlier refit; series not in it are
    first fitted without their newest draw. Coefficients are null for constant series and for
    those with under five differences."""
    names = ["c", "phi", "theta"]
    if known is not None:
        start = F.when(F.col("c").isNotNull(), F.array(*names)).alias("start")
        panel = panel.join(known.select(*keys, start), list(keys), "left")
        pair = F.struct(F.col(value).alias("x"), "start")
    else:
        pair = F.struct(F.col(value).alias("x"), F.lit(None).cast("array<double>").alias("start"))
    rows = spread_by_keys(panel.select(*keys, "pos", pair.alias("v")).select(*keys, "pos", "v.*"), keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y, start = np.diff(pdf["x"].to_numpy(float)), pdf["start"].iloc[0]
        old = numeric.refit_111(y[:-1]) if start is None else np.asarray(start, float)
        new = numeric.refit_111(y, old)
        row = {k: pdf[k].iloc[0] for k in keys}
        for prefix, found, css in (("old_", old, "css_start"), ("", new, "css")):
            row |= {f"{prefix}{n}": None if found is None else float(v) for n, v in zip(names, found if found is not None else names, strict=True)}
            row[css] = None if found is None else numeric.css_111(y, found)
        return pd.DataFrame([row]).astype({c: float for c in row if c not in keys})

    columns = ["old_c", "old_phi", "old_theta", "css_start", "c", "phi", "theta", "css"]
    schema = ", ".join([*(f"{k} string" for k in keys), *(f"{c} double" for c in columns)])
    return rows.groupBy(*keys).applyInPandas(run, schema)

"""Series diagnostics over a panel: one row per series (or per series and lag).

Statistics that reduce to sums of lagged products (autocorrelation, Durbin-Watson,
long-run variance, Ljung-Box) are window functions plus a grouped aggregate, so
they run in the JVM with partial aggregation. Tests that need a multi-regressor
least-squares fit (KPSS with trend, ADF, Breusch-Godfrey, Breusch-Pagan) run NumPy
per series through a grouped ``applyInPandas``; a series is bounded by the number
of draws, never by the number of sales rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import DoubleType

from lotsight.operators import numeric
from lotsight.operators.parallel import spread_by_keys

KEYS = ("cityid", "gameid")

# KPSS critical values at 10 %, 5 %, 2.5 % and 1 % (Kwiatkowski et al., 1992),
# for a level ('c') and a trend ('ct') null hypothesis.
KPSS_CRITICAL = {
    "c": (0.347, 0.463, 0.574, 0.739),
    "ct": (0.119, 0.146, 0.176, 0.216),
}


def _w(keys):
    return Window.partitionBy(*keys).orderBy("pos")


def autocorr(panel: DataFrame, max_lag: int, keys=KEYS, value="x") -> DataFrame:
    """r(k), k = 1..max_lag: Pearson correlation of (x(t), x(t-k)), each side with its
    own mean and deviation; null with fewer than two pairs or a constant side."""
    w = _w(keys)
    lagged = panel.select(*keys, F.col(value).alias("a"), *[F.lag(value, k).over(w).alias(f"b{k}") for k in range(1, max_lag + 1)])
    pairs = lagged.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col("a"), F.col(f"b{k}").alias("b")) for k in range(1, max_lag + 1)])).alias("p"),
    ).select(*keys, "p.lag", "p.a", "p.b")
    n = F.count(F.col("b"))
    va, vb = F.var_pop(F.when(F.col("b").isNotNull(), F.col("a"))), F.var_pop("b")
    cov = F.covar_pop(F.when(F.col("b").isNotNull(), F.col("a")), "b")
    r = F.when((n >= 2) & (va > 0) & (vb > 0), F.try_divide(cov, F.sqrt(va) * F.sqrt(vb)))
    return pairs.groupBy(*keys, "lag").agg(r.alias("r")).withColumn("lag", F.col("lag").cast("int"))


@pandas_udf(DoubleType())
def chi2_sf_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    """Chi-squared tail probability, vectorised over Arrow batches."""
    return pd.Series(
        [None if s is None or pd.isna(s) else numeric.chi2_sf(float(s), int(k)) for s, k in zip(stat, df)], dtype="float64"
    )


def ljung_box(panel: DataFrame, max_lag: int, keys=KEYS, value="x") -> DataFrame:
    """n(n+2) * sum r(k)^2 / (n-k) over k = 1..max_lag, with a chi-squared p-value."""
    r = autocorr(panel, max_lag, keys, value)
    n = panel.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"))
    terms = r.join(n, list(keys)).select(
        *keys, "r", (F.col("r") * F.col("r") / (F.col("n") - F.col("lag"))).alias("t"), "n"
    )
    stat = F.when(F.count(F.col("r")) == max_lag, F.first("n") * (F.first("n") + 2.0) * F.sum("t"))
    out = terms.groupBy(*keys).agg(stat.alias("stat"))
    return out.select(*keys, "stat", chi2_sf_udf(F.col("stat"), F.lit(max_lag)).alias("p_value"))


def durbin_watson(panel: DataFrame, keys=KEYS, value="x") -> DataFrame:
    """sum (e(t) - e(t-1))^2 / sum e(t)^2 with e the deviations from the series mean; null
    for a constant series, whose deviations are 0 but for rounding."""
    e = F.col(value) - F.avg(value).over(Window.partitionBy(*keys))
    df = panel.select(*keys, "pos", value, e.alias("e"))
    df = df.select(*keys, value, "e", (F.col("e") - F.lag("e", 1).over(_w(keys))).alias("de"))
    den = F.sum(F.col("e") * F.col("e"))
    return df.groupBy(*keys).agg(
        F.when(F.min(value) != F.max(value), F.try_divide(F.sum(F.col("de") * F.col("de")), den)).alias("dw")
    )


def long_run_variance(panel: DataFrame, lag: int, keys=KEYS, value="x") -> DataFrame:
    """Newey-West variance of deviations from the mean with Bartlett weights."""
    e = F.col(value) - F.avg(value).over(Window.partitionBy(*keys))
    df = panel.select(*keys, "pos", e.alias("e"))
    w = _w(keys)
    weighted = F.col("e") * F.col("e")
    for k in range(1, lag + 1):
        weighted = weighted + F.coalesce(2.0 * (1.0 - k / (lag + 1.0)) * F.col("e") * F.lag("e", k).over(w), F.lit(0.0))
    return df.select(*keys, weighted.alias("c")).groupBy(*keys).agg((F.sum("c") / F.count(F.lit(1))).alias("lrv"))


def _per_series(panel: DataFrame, keys, value, fn, schema: str) -> DataFrame:
    """Run ``fn(values) -> list[dict]`` on each whole series (ordered by pos)."""
    keys = list(keys)
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = pdf[value].astype(float).to_numpy()
        head = {k: pdf[k].iloc[0] for k in keys}
        rows = [{**head, **r} for r in fn(x)]
        return pd.DataFrame(rows, columns=keys + names)

    rows = spread_by_keys(panel.select(*keys, "pos", value), keys)
    return rows.groupBy(*keys).applyInPandas(run, ", ".join([f"{k} string" for k in keys] + [schema]))


def kpss(panel: DataFrame, keys=KEYS, value="x") -> DataFrame:
    """KPSS statistics around a level and a trend, with fixed critical values."""

    def fn(x):
        out = []
        for reg in ("c", "ct"):
            lag, stat = numeric.kpss(x, reg)
            c10, c5, c25, c1 = KPSS_CRITICAL[reg]
            out.append({"regression": reg, "lag": lag, "stat": stat, "crit_10": c10, "crit_5": c5, "crit_2_5": c25, "crit_1": c1})
        return out

    schema = "regression string, lag int, stat double, crit_10 double, crit_5 double, crit_2_5 double, crit_1 double"
    return _per_series(panel, keys, value, fn, schema)


def adf(panel: DataFrame, keys=KEYS, value="x") -> DataFrame:
    """Augmented Dickey-Fuller with a constant and one lagged difference."""

    def fn(x):
        n_obs, stat, p = numeric.adf(x, "c", 1)
        return [{"n_obs": n_obs, "stat": stat, "p_value": p}]

    return _per_series(panel, keys, value, fn, "n_obs int, stat double, p_value double")


def unit_roots(panel: DataFrame, max_lags: int = 3, keys=KEYS, value="x") -> DataFrame:
    """Augmented Dickey-Fuller tests of each series under every trend assumption (none,
    constant, linear, quadratic) and with 0 to ``max_lags`` lagged differences."""

    def fn(x):
        tests = [(regression, lag) for regression in numeric.ADF_SURFACE for lag in range(max_lags + 1)]
        results = [numeric.adf(x, *test) for test in tests]
        return [
            {"regression": regression, "max_lag": lag, "n_obs": n_obs, "stat": stat, "p_value": p}
            for (regression, lag), (n_obs, stat, p) in zip(tests, results, strict=True)
        ]

    return _per_series(panel, keys, value, fn, "regression string, max_lag int, n_obs int, stat double, p_value double")


def _on_trend(panel: DataFrame, test, keys, value) -> DataFrame:
    """``test(residuals, factors)`` on the residuals of each series' linear trend."""

    def fn(x):
        trend = np.arange(len(x), dtype=float)[:, None]
        fit = numeric.regression(x, trend)
        stat, p = (None, None) if fit is None else test(fit[1], trend)
        return [{"stat": stat, "p_value": p}]

    return _per_series(panel, keys, value, fn, "stat double, p_value double")


def breusch_godfrey(panel: DataFrame, max_lag: int = 2, keys=KEYS, value="x") -> DataFrame:
    return _on_trend(panel, lambda e, factors: numeric.breusch_godfrey(e, factors, max_lag), keys, value)


def breusch_pagan(panel: DataFrame, keys=KEYS, value="x") -> DataFrame:
    return _on_trend(panel, numeric.breusch_pagan, keys, value)


def cross_regression(weekly: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """Per ``key``, least squares of ``own`` on two lags of itself and of ``other``, in the
    order of ``pos``, with Breusch-Godfrey and Breusch-Pagan tests of the residuals. All
    results are null for collinear regressors or a constant response."""
    names = ["intercept", "own_lag1", "own_lag2", "other_lag1", "other_lag2", "r_squared"]
    names += ["bg_stat", "bg_p_value", "bp_stat", "bp_p_value"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y, z = pdf[own].to_numpy(float), pdf[other].to_numpy(float)
        results = [None] * len(names)
        if len(y) > 2 and np.ptp(y[2:]):
            factors = np.column_stack([y[1:-1], y[:-2], z[1:-1], z[:-2]])
            if (fit := numeric.regression(y[2:], factors)) is not None:
                beta, e = fit
                tests = *numeric.breusch_godfrey(e, factors, 2), *numeric.breusch_pagan(e, factors)
                results = [*beta, numeric.r_squared(y[2:], e), *tests]
        return pd.DataFrame([[pdf[key].iloc[0], *results]], columns=[key, *names])

    rows = spread_by_keys(weekly.select(key, "pos", own, other), [key])
    return rows.groupBy(key).applyInPandas(run, ", ".join([f"{key} string", *(f"{n} double" for n in names)]))


def per_series(panel: DataFrame, fn, schema: str, keys=KEYS, value="x", prepare=None) -> DataFrame:
    """Public form of the per-series runner for model operators.

    With ``prepare``, tasks take many series at a time: ``prepare(series)`` gives one result
    for each, which ``fn`` gets as its second argument."""
    if prepare is None:
        return _per_series(panel, keys, value, fn, schema)
    keys = list(keys)
    names = [part.strip().split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            series = [np.asarray(x, float) for x in pdf["series"]]
            heads = pdf[keys].to_dict("records")
            for part in numeric.in_parts(series):
                rows = [
                    {**head, **row}
                    for head, x, result in zip(heads[part], series[part], prepare(series[part]), strict=True)
                    for row in fn(x, result)
                ]
                # As objects, integers beside nulls stay integers.
                yield pd.DataFrame(rows, columns=keys + names, dtype=object)

    rows = spread_by_keys(panel.select(*keys, "pos", F.col(value).cast("double").alias("x")), keys, per_core=2)
    series = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("series"))
    series = series.select(*keys, F.col("series.x").alias("series"))
    return series.mapInPandas(run, ", ".join([f"{k} string" for k in keys] + [schema]))


def finite(v):
    return None if v is None or not np.isfinite(v) else float(v)

"""Every job bound to a folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

A job reads the Parquet tables it needs from ``tables_dir``, runs one plan over all
keys and returns the result. Jobs that store results write them into a versioned
store in the cluster's shared folder (``spark.checkpoint.dir``) and return what
they stored. The business parameters of the scheduled runs (forecast games, the
as-of time, seeds) are the defaults below and can be changed per call.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.functions import hex_id
from lotsight.operators import diagnostics, models, series
from lotsight.plans import behaviour, cycles, forecast, registry, risk, sales
from lotsight.session import shared_dir
from lotsight.sources import TableStore, ingest, read_table
from lotsight.sources.tables import SCHEMA_DDL
from lotsight.streaming import flows, incremental

AS_OF = "2026-06-30 21:00:00"
REPORT_DAY = "2026-06-30"
GAMES = sales.FORECAST_GAMES

RUN_NAMESPACE_CONF = "spark.lotsight.namespace"
# Default namespace, named after the store layout so that state written by an
# incompatible layout is never picked up.
STORE_LAYOUT = "layout3"


def store_for(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """The versioned store of one job over one input folder.

    Stores live below the shared folder; the optional session setting
    ``spark.lotsight.namespace`` separates environments (or benchmark runs) that
    read the same input folder."""
    tag = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    namespace = spark.conf.get(RUN_NAMESPACE_CONF, STORE_LAYOUT)
    return TableStore(spark, f"{shared_dir(spark)}/lotsight/{namespace}/{tag}/{job}")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ sales totals
def draw_totals_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per city, game and draw; each report counted once."""
    return sales.draw_totals(_t(spark, tables_dir, "draw_sales"), "cityid")


def draw_totals_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per province, game and draw, including reports without a city."""
    return sales.draw_totals(_t(spark, tables_dir, "draw_sales"), "provinceid")


def weekly_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per city, game and ISO week (Monday to Sunday), with week id and bounds."""
    return sales.weekly_totals(_t(spark, tables_dir, "draw_sales"))


def monthly_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per city, game and calendar month, with the number of selling days."""
    return sales.monthly_totals(_t(spark, tables_dir, "draw_sales"))


def weekly_run_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven times the mean daily total per city and game, over days that had sales."""
    return sales.weekly_run_rate(_t(spark, tables_dir, "draw_sales"))


def raw_sale_mean_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean single-report amount per city and game, falling back to the city's mean report."""
    return sales.raw_sale_mean_fallback(_t(spark, tables_dir, "draw_sales"))


def sales_baseline_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filling baseline per city and game: mean draw total, else the city's mean over games."""
    return sales.sales_baseline_means(_t(spark, tables_dir, "draw_sales"))


def latest_draw_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest draw number, last sale day and report count per game."""
    return sales.latest_draw_per_game(_t(spark, tables_dir, "draw_sales"))


def area_names_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's province id, province name and city name, chosen deterministically."""
    return sales.area_names(_t(spark, tables_dir, "draw_sales"))


# ----------------------------------------------------------- draws and histories
def _sales_and_calendar(spark, tables_dir):
    return _t(spark, tables_dir, "draw_sales"), _t(spark, tables_dir, "draw_calendar")


def draw_target_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw to forecast per forecast game at the as-of time."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.draw_targets(ds, cal, AS_OF, GAMES).select("gameid", "latest_draw", "is_open", "target_draw")


def city_game_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense draw panel: every city with sales x every draw of each forecast game."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.city_game_grid(ds, cal, GAMES)


def draw_history_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw totals of the ten draws before each target, oldest first, gaps left null."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.draw_history_window(ds, cal, AS_OF, GAMES)


def history_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-draw history slots with gaps filled from the baseline by alternating offsets."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.history_gap_fill(ds, cal, AS_OF, GAMES)


def next_draw_mean_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-draw forecast as the mean of the gap-filled history, rounded to cents."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.next_draw_mean_forecast(ds, cal, AS_OF, GAMES)


def sales_history_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First preparation run: build the state, store it as a new version, and backfill
    the actuals of the draw before each target into a new version of the forecast log."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    store = store_for(spark, tables_dir, "sales_history_first_run")
    log = _t(spark, tables_dir, "forecast_log")
    store.write_version(sales.backfill_actuals(log, ds, cal, AS_OF, GAMES), "forecast_log")
    return store.write_version(sales.first_run_histories(ds, cal, AS_OF, GAMES), "history_state")


def sales_history_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later preparation run over the stored ten-draw histories.

    The starting state is the ``history_state`` table of ``tables_dir``; with no such
    state the first run builds it. The rolled state and the backfilled log are each
    written as a new version before readers switch to them.
    """
    ds, cal = _sales_and_calendar(spark, tables_dir)
    store = store_for(spark, tables_dir, "sales_history_roll")
    state = _optional(spark, tables_dir, "history_state")
    if state is None:
        new_state = sales.first_run_histories(ds, cal, AS_OF, GAMES)
    else:
        new_state = sales.roll_histories(state, ds, cal, AS_OF, GAMES)
    log = _t(spark, tables_dir, "forecast_log")
    store.write_version(sales.backfill_actuals(log, ds, cal, AS_OF, GAMES), "forecast_log")
    return store.write_version(new_state, "history_state")


def forecast_actuals_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast log with the actual sales of the draw before each target filled in, stored as a new version."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    store = store_for(spark, tables_dir, "forecast_actuals_backfill")
    log = _t(spark, tables_dir, "forecast_log")
    return store.write_version(sales.backfill_actuals(log, ds, cal, AS_OF, GAMES), "forecast_log")


def forecast_actuals_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged forecast paired with its period's actual sales (draw or ISO week)."""
    return sales.attach_actuals(_t(spark, tables_dir, "forecast_log"), _t(spark, tables_dir, "draw_sales"))


def forecast_rmse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast RMSE per period type, method and forecast day."""
    return sales.forecast_rmse(_t(spark, tables_dir, "forecast_log"))


def forecast_method_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast method that came closest to actual sales, per city and game."""
    return sales.method_choice(_t(spark, tables_dir, "forecast_log"))


def _optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """A table that may not exist yet (a first run has no state)."""
    from pyspark.errors import AnalysisException

    try:
        df = _t(spark, tables_dir, name)
        df.limit(0).count()
        return df
    except AnalysisException:
        return None


# ------------------------------------------------------------- series operators
def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw panel with gaps as null, value column ``value``."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.city_game_grid(ds, cal, GAMES).withColumnRenamed("total", "value")


def _zero_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw panel with gaps read as 0, value column ``x``."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return sales.zero_panel(sales.city_game_grid(ds, cal, GAMES))


def series_fill_constant(spark, tables_dir):
    """Draw panel with gaps set to -1."""
    return series.fill_constant(_panel(spark, tables_dir), -1.0)


def series_fill_previous(spark, tables_dir):
    """Draw panel with the last observed total carried forward."""
    return series.fill_previous(_panel(spark, tables_dir))


def series_fill_next(spark, tables_dir):
    """Draw panel with the next observed total carried backward."""
    return series.fill_next(_panel(spark, tables_dir))


def series_fill_nearest(spark, tables_dir):
    """Draw panel with gaps taking the nearest observed total (ties to the later)."""
    return series.fill_nearest(_panel(spark, tables_dir))


def series_fill_linear(spark, tables_dir):
    """Draw panel with interior gaps linearly interpolated."""
    return series.fill_linear(_panel(spark, tables_dir))


def series_fill_spline(spark, tables_dir):
    """Draw panel with gaps filled from a natural cubic spline."""
    return series.fill_spline(_panel(spark, tables_dir))


def series_fill_method(spark, tables_dir, method: str = "nearest"):
    """Draw panel filled by a named method (default nearest); unknown names are rejected."""
    return series.fill(_panel(spark, tables_dir), method)


def series_observed_bounds(spark, tables_dir):
    """First and last observed position of each draw series."""
    return series.observed_bounds(_panel(spark, tables_dir))


def series_trim(spark, tables_dir):
    """Draw series with leading and trailing gaps removed."""
    return series.trim(_panel(spark, tables_dir))


def series_downsample(spark, tables_dir):
    """Every third position of each draw series from phase 1."""
    return series.downsample(_panel(spark, tables_dir), 3, 1)


def series_upsample(spark, tables_dir):
    """Each draw series stretched threefold, values at phase 1 of each block."""
    return series.upsample(_panel(spark, tables_dir), 3, 1)


def series_lags(spark, tables_dir):
    """Lag matrix: each zero-panel value beside its two previous values."""
    return series.lags(_zero_panel(spark, tables_dir), 2)


def weekly_lag_matrix(spark, tables_dir):
    """Training matrix: each city's weekly sales of all games beside the two weeks before."""
    games = ("10001", "10002", "10003", "10004", "10005")
    weekly = sales.weekly_panel(_t(spark, tables_dir, "draw_sales"), games)
    lagged = series.lags_of_columns(weekly, ["week", *games], 2, include_original=True, keys=("cityid",))
    lags = [f"`{g}_lag{k}`" for g in games for k in (1, 2)]
    return lagged.select("cityid", F.col("week").alias("week_start"), F.array(*games).alias("totals"), F.array(*lags).alias("lags"))


def series_quotients(spark, tables_dir):
    """Ratio of each zero-panel value to the previous one."""
    return series.quotients(_zero_panel(spark, tables_dir), 1)


def series_returns(spark, tables_dir):
    """Period-over-period growth of each zero-panel series."""
    return series.returns(_zero_panel(spark, tables_dir), 1)


def series_differences(spark, tables_dir):
    """Lag-3 differences of each zero-panel series, first values kept."""
    return series.differences_at_lag(_zero_panel(spark, tables_dir), 3, 3)


def series_inverse_differences(spark, tables_dir):
    """Series rebuilt from their lag-3 differences (round trip)."""
    diffs = series.differences_at_lag(_zero_panel(spark, tables_dir), 3, 3)
    return series.inverse_differences_at_lag(diffs, 3, 3)


def series_differences_order_d(spark, tables_dir):
    """Lag-1 differences applied twice, length kept."""
    return series.differences_of_order(_zero_panel(spark, tables_dir), 2)


def series_inverse_differences_order_d(spark, tables_dir):
    """Series rebuilt from their order-2 differences (round trip)."""
    diffs = series.differences_of_order(_zero_panel(spark, tables_dir), 2)
    return series.inverse_differences_of_order(diffs, 2)


def series_rolling_sum(spark, tables_dir):
    """Sums of five consecutive zero-panel values over full windows."""
    return series.roll_sum(_zero_panel(spark, tables_dir), 5)


# ---------------------------------------------------------------- diagnostics
def series_autocorr(spark, tables_dir):
    """Lag 1..3 correlations of each series, each side with its own moments."""
    return diagnostics.autocorr(_zero_panel(spark, tables_dir), 3)


def series_ljung_box(spark, tables_dir):
    """Ljung-Box statistic and p-value of each series over three lags."""
    return diagnostics.ljung_box(_zero_panel(spark, tables_dir), 3)


def series_durbin_watson(spark, tables_dir):
    """Durbin-Watson statistic of each series' deviations from its mean."""
    return diagnostics.durbin_watson(_zero_panel(spark, tables_dir))


def series_long_run_variance(spark, tables_dir):
    """Newey-West long-run variance of each series (four lags)."""
    return diagnostics.long_run_variance(_zero_panel(spark, tables_dir), 4)


def series_kpss(spark, tables_dir):
    """KPSS statistics around a level and a trend with critical values."""
    return diagnostics.kpss(_zero_panel(spark, tables_dir))


def series_adf(spark, tables_dir):
    """Augmented Dickey-Fuller statistic and p-value (constant, one lagged difference)."""
    return diagnostics.adf(_zero_panel(spark, tables_dir))


def series_breusch_godfrey(spark, tables_dir):
    """Breusch-Godfrey serial-correlation test on trend residuals (two lags)."""
    return diagnostics.breusch_godfrey(_zero_panel(spark, tables_dir), 2)


def series_breusch_pagan(spark, tables_dir):
    """Breusch-Pagan changing-variance test on trend residuals."""
    return diagnostics.breusch_pagan(_zero_panel(spark, tables_dir))


def unit_root_report(spark, tables_dir):
    """Unit-root tests of each series under four trend assumptions and four lag lengths."""
    return diagnostics.unit_roots(_zero_panel(spark, tables_dir), 3)


def cross_game_regression(spark, tables_dir):
    """Whether the recent sales of one forecast game help explain the other's, per city."""
    weekly = sales.weekly_pairs(_t(spark, tables_dir, "draw_sales"), *GAMES)
    first = diagnostics.cross_regression(weekly, "cityid", "first", "second").withColumn("gameid", F.lit(GAMES[0]))
    second = diagnostics.cross_regression(weekly, "cityid", "second", "first").withColumn("gameid", F.lit(GAMES[1]))
    both = first.unionByName(second)
    return both.select("cityid", "gameid", *[c for c in both.columns if c not in ("cityid", "gameid")])


# --------------------------------------------------------------------- models
FIXED_PHI, FIXED_THETA = 0.5, 0.3


def ar_fit(spark, tables_dir):
    """Least-squares AR(2) with intercept for every series."""
    return models.ar_fit(_zero_panel(spark, tables_dir), 2, True)


def ar_residuals(spark, tables_dir):
    """Residuals of every series under its fitted AR(2)."""
    panel = _zero_panel(spark, tables_dir)
    return models.ar_residuals(panel, models.ar_fit(panel, 2, True))


def ar_add_effects(spark, tables_dir):
    """Series rebuilt from their AR(2) residuals and coefficients (round trip)."""
    panel = _zero_panel(spark, tables_dir)
    fitted = models.ar_fit(panel, 2, True)
    return models.ar_add_effects(models.ar_residuals(panel, fitted), fitted)


def arima_root_checks(spark, tables_dir):
    """Stationarity and invertibility flags of the fitted AR(2) models."""
    return models.ar2_root_checks(models.ar_fit(_zero_panel(spark, tables_dir), 2, True))


def arima_residuals(spark, tables_dir):
    """One-step residuals under a fixed ARIMA(1,1,1)."""
    return models.arima_residuals_fixed(_zero_panel(spark, tables_dir), FIXED_PHI, FIXED_THETA)


def arima_forecast(spark, tables_dir):
    """Three-step forecasts under a fixed ARIMA(1,1,1)."""
    return models.arima_forecast_fixed(_zero_panel(spark, tables_dir), FIXED_PHI, FIXED_THETA, 3)


def arima_css_aic(spark, tables_dir):
    """Conditional sum of squares, log-likelihood and AIC under a fixed ARIMA(1,1,1)."""
    return models.arima_css_aic_fixed(_zero_panel(spark, tables_dir), FIXED_PHI, FIXED_THETA)


def arima_add_effects(spark, tables_dir):
    """Series rebuilt from fixed ARIMA(1,1,1) residuals (round trip)."""
    panel = _zero_panel(spark, tables_dir)
    resid = models.arima_residuals_fixed(panel, FIXED_PHI, FIXED_THETA)
    first = panel.filter(F.col("pos") == 0).select("cityid", "gameid", F.col("x").alias("x0"))
    return models.arima_add_effects_fixed(resid, first, FIXED_PHI, FIXED_THETA)


def arima_fit(spark, tables_dir, p: int = 1, d: int = 1, q: int = 1):
    """ARIMA(p, d, q) of given orders fitted to every series by conditional sum of squares."""
    return models.arima_fit(_zero_panel(spark, tables_dir), p, d, q, True)


def arima_auto_fit(spark, tables_dir):
    """ARIMA orders chosen per series by KPSS and stepwise AIC, then fitted."""
    return models.arima_auto_fit(_zero_panel(spark, tables_dir))


def model_residual_check(spark, tables_dir):
    """Residuals of every series under its own chosen ARIMA, tested for what is left in them."""
    return models.residual_check(_zero_panel(spark, tables_dir))


def arima_fitted_path(spark, tables_dir):
    """What each series' own ARIMA model would have forecast for every past draw."""
    return models.fitted_path(_zero_panel(spark, tables_dir))


def arima_shock_removal(spark, tables_dir):
    """Every series rebuilt from its own model's residuals, as it was and without its largest shock."""
    return models.shock_removal(_zero_panel(spark, tables_dir))


def arima_warm_refit(spark, tables_dir):
    """ARIMA(1,1,1) of every series refitted with its newest draw and stored as the start of
    the next refit."""
    store = store_for(spark, tables_dir, "arima_warm_refit")
    return store.write_version(models.warm_refit(_zero_panel(spark, tables_dir)), "arima_coefficients")


# ------------------------------------------------------------------------ risk
SEED = 42


def behaviour_measures_build(spark, tables_dir):
    """The eleven behaviour measures of every account from its events, stored as a new version."""
    store = store_for(spark, tables_dir, "behaviour_measures_build")
    return store.write_version(behaviour.behaviour_measures(_t(spark, tables_dir, "events")), "user_index")


def measure_bands(spark, tables_dir):
    """Risk band 0..3 of each behaviour measure per account row."""
    return risk.measure_bands(_t(spark, tables_dir, "user_index"))


def gender_index(spark, tables_dir):
    """Gender values indexed by descending frequency."""
    return risk.gender_index(_t(spark, tables_dir, "user_index"))


def citytype_one_hot(spark, tables_dir):
    """City types indexed by frequency with one-hot vectors (last category dropped)."""
    return risk.citytype_one_hot(_t(spark, tables_dir, "user_index"))


def feature_min_max_scale(spark, tables_dir):
    """The thirteen classifier features per labelled account scaled to [0, 1]."""
    return risk.scaled_features(_t(spark, tables_dir, "risk_train"))


def train_test_split(spark, tables_dir):
    """Seeded per-account 70/30 split of the labelled accounts."""
    return risk.train_test_split(_t(spark, tables_dir, "risk_train"), SEED, 0.3)


def latest_score_per_account(spark, tables_dir):
    """Each account's newest scoring result."""
    cols = ["account", "result_uuid", "preds_time", "prediction", "prediction_label", "provinceid", "provincename"]
    return risk.latest_scores(_t(spark, tables_dir, "score_log")).select(*cols)


def prediction_confusion_counts(spark, tables_dir):
    """Confusion counts of latest scores against training labels, all 16 cells."""
    pairs = risk.scored_pairs(_t(spark, tables_dir, "score_log"), _t(spark, tables_dir, "risk_train"))
    return risk.confusion_counts(pairs)


def prediction_metrics(spark, tables_dir):
    """Accuracy, mean recall, their harmonic mean and macro F1 of latest scores."""
    pairs = risk.scored_pairs(_t(spark, tables_dir, "score_log"), _t(spark, tables_dir, "risk_train"))
    return risk.classification_metrics(pairs)


def score_user_enrichment(spark, tables_dir):
    """Each account's latest scoring result with current account details."""
    return risk.enrich_latest(_t(spark, tables_dir, "score_log"), _t(spark, tables_dir, "user_info"))


def risk_levels_by_day(spark, tables_dir):
    """Scoring results per day and province, pivoted into four level counts."""
    return risk.levels_by_day(_t(spark, tables_dir, "score_log"))


def risk_streaks_from_log(spark, tables_dir):
    """Heavy-result streak of every scoring result over the whole log."""
    return risk.streaks(_t(spark, tables_dir, "score_log")).select(
        "result_uuid", "account", "preds_time", "prediction_label", "status"
    )


def risk_alert_accounts(spark, tables_dir):
    """Accounts per day whose heavy streak exceeds two."""
    return risk.alert_accounts(_t(spark, tables_dir, "score_log"))


def risk_daily_report(spark, tables_dir, day: str = REPORT_DAY):
    """Daily province report; the rows are appended to the report table (one batch per day)."""
    store = store_for(spark, tables_dir, "risk_daily_report")
    report = risk.daily_report(_t(spark, tables_dir, "score_log"), day)
    return store.append(report, "risk_report", day)


def user_profile_merge(spark, tables_dir):
    """Every account row with its behaviour measures, keeping accounts without."""
    return risk.profile_merge(_t(spark, tables_dir, "user_info"), _t(spark, tables_dir, "user_index"))


def risk_label_by_rules(spark, tables_dir):
    """Rule labelling; the training table is overwritten with a new version."""
    store = store_for(spark, tables_dir, "risk_label_by_rules")
    rows = risk.label_by_rules(_t(spark, tables_dir, "user_info"), _t(spark, tables_dir, "user_index"), SEED)
    return store.write_version(rows, "risk_train")


def risk_label_by_clusters(spark, tables_dir):
    """Cluster labelling; saves the gender index and writes a new training-table version."""
    store = store_for(spark, tables_dir, "risk_label_by_clusters")
    rows, indexer = risk.label_by_clusters(_t(spark, tables_dir, "user_info"), _t(spark, tables_dir, "user_index"))
    indexer.write().save(f"{store.root}/gender_index/{uuid.uuid4().hex[:12]}")
    return store.write_version(rows, "risk_train")


def kmeans_run_store(spark, tables_dir):
    """Cluster accounts and store the run, its clusters and the memberships."""
    store = store_for(spark, tables_dir, "kmeans_run_store")
    rows = risk.complete_features(_t(spark, tables_dir, "user_index")).filter(F.col("gender").isNotNull())
    members, clusters, run, _ = risk.kmeans_members(rows)
    members = store.write_version(members.select("account", "cluster", "distance"), "kmeans_members")
    clusters = store.write_version(clusters, "kmeans_clusters")
    info = spark.createDataFrame(
        [(risk.CLUSTERING_TYPE, "KMeans", run["k"], run["iterations"], float(run["tolerance"]), run["seed"])],
        "model_type string, algorithm string, k int, iterations int, tolerance double, seed int",
    ).select("*", members.select(F.avg("distance")).scalar().alias("mean_distance"))
    store.write_version(info, "kmeans_runs")
    return members


def naive_bayes_eval(spark, tables_dir):
    """Held-out accuracy of a multinomial naive Bayes classifier (60/40 split)."""
    return risk.naive_bayes_eval(_t(spark, tables_dir, "risk_train"), seed=11, test_fraction=0.4)


def model_number_assign(spark, tables_dir):
    """Model number, day, serial and run time of every classifier training run."""
    return risk.model_numbers(_t(spark, tables_dir, "model_runs"))


def latest_model_resolve(spark, tables_dir):
    """The newest finished RandomForest run in the registry."""
    return risk.latest_model(_t(spark, tables_dir, "model_runs"), "RandomForest")


def risk_model_train(spark, tables_dir):
    """Train, evaluate, save and register the risk classifier (see ``registry``)."""
    store = store_for(spark, tables_dir, "risk_model")
    return registry.train_and_register(
        spark, store, _t(spark, tables_dir, "risk_train"), _t(spark, tables_dir, "model_runs"), AS_OF, SEED
    )


def risk_scoring(spark, tables_dir):
    """Score with the newest registered forest and append the results to the log.

    The registry is the given model runs plus the runs this library registered; when
    no registered forest has a saved model yet, one is trained first."""
    store = store_for(spark, tables_dir, "risk_model")
    model_runs = _t(spark, tables_dir, "model_runs")
    resolved = registry.resolve_saved(spark, store, model_runs)
    if resolved is None:
        registry.train_and_register(spark, store, _t(spark, tables_dir, "risk_train"), model_runs, AS_OF, SEED)
        resolved = registry.resolve_saved(spark, store, model_runs)
    model_uuid, model = resolved
    rows = risk.score_accounts(
        model, model_uuid, _t(spark, tables_dir, "user_index"), _t(spark, tables_dir, "user_info"),
        _t(spark, tables_dir, "score_log"), AS_OF,
    )
    return store.append(rows, "score_log", AS_OF.replace(" ", "T").replace(":", ""))


# ------------------------------------------------------------------- ingest
def draw_sales_ingest(spark, tables_dir):
    """Validate raw reports, quarantine bad rows, drop repeats, write the clean table."""
    store = store_for(spark, tables_dir, "draw_sales_ingest")
    raw = ingest.read_sales(spark, f"{tables_dir.rstrip('/')}/draw_sales.parquet")
    return ingest.ingest_sales(store, raw)


def user_feed_load(spark, tables_dir):
    """Parse and validate the raw user export lines into a typed user table."""
    store = store_for(spark, tables_dir, "user_feed_load")
    return ingest.load_feed(store, _t(spark, tables_dir, "user_feed"))


def incremental_sales_load(spark, tables_dir):
    """Load reports newer than the stored mark, then advance it; the first run starts from
    the marks table, later ones from the mark that the run before stored."""
    store = store_for(spark, tables_dir, "incremental_sales_load")
    marks = store.read("sync_marks") or _t(spark, tables_dir, "sync_marks")
    clean = store_for(spark, tables_dir, "draw_sales_ingest")
    return ingest.incremental_load(store, _t(spark, tables_dir, "draw_sales"), marks, clean_store=clean)


def late_sales_profile(spark, tables_dir):
    """How late each draw's sales are loaded: which draw of the game was open by then."""
    return sales.late_sales(*_sales_and_calendar(spark, tables_dir))


def load_backlog_report(spark, tables_dir):
    """How far each load is behind its table: rows waiting, newest time and lag."""
    names = ("sync_marks", "draw_sales", "score_log", "user_feed")
    return ingest.load_backlog(*[_t(spark, tables_dir, name) for name in names])


# ----------------------------------------------------------------- forecasts
def next_draw_forecast(spark, tables_dir):
    """Guarded ARIMA forecast of every stored history, appended to the forecast log."""
    store = store_for(spark, tables_dir, "next_draw_forecast")
    rows = forecast.next_draw_forecasts(_t(spark, tables_dir, "history_state"), AS_OF)
    return store.append(rows, "forecast_log", AS_OF.replace(" ", "T").replace(":", ""))


def city_draw_backtest(spark, tables_dir):
    """Rolling-origin ARIMA backtest of the last ten draws per city and forecast game."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return forecast.rolling_backtest(ds, cal, AS_OF, GAMES, "cityid")


def province_draw_backtest(spark, tables_dir):
    """Rolling-origin ARIMA backtest of the last ten draws per province and forecast game."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    return forecast.rolling_backtest(ds, cal, AS_OF, GAMES, "provinceid")


def linear_draw_backtest(spark, tables_dir):
    """Straight-line backtest; its rows are appended to the forecast log as well."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    store = store_for(spark, tables_dir, "linear_draw_backtest")
    result = forecast.linear_backtest(ds, cal, GAMES)
    log_rows = result.join(sales.area_names(ds), "cityid", "left").join(sales.game_names(ds, GAMES), "gameid", "left")
    log_rows = log_rows.select(
        hex_id(F.lit("linear"), "cityid", "gameid", "lotterynum").alias("uuid"), F.lit("draw").alias("period"),
        "lotterynum", F.lit(AS_OF).alias("preds_time"), "provincename", "provinceid", "cityname", "cityid",
        "gamename", "gameid", F.lit("linear").alias("method"), "forecast_amount", "true_amount",
    )
    store.append(log_rows, "forecast_log", "linear")
    return result


WEEK_AS_OF = "2026-06-30 21:00:00"


def weekly_sales_forecast(spark, tables_dir):
    """Forecast of the current ISO week per city and forecast game from the previous five weeks."""
    return forecast.period_forecast(_t(spark, tables_dir, "draw_sales"), WEEK_AS_OF, "week", GAMES)


def monthly_sales_forecast(spark, tables_dir):
    """Forecast of the current month per city and forecast game from the previous five months."""
    return forecast.period_forecast(_t(spark, tables_dir, "draw_sales"), WEEK_AS_OF, "month", GAMES)


# -------------------------------------------------------------- chained runs
def forecast_daily_cycle(spark, tables_dir):
    """Two forecasting days in a row; the second builds on what the first stored."""
    ds, cal = _sales_and_calendar(spark, tables_dir)
    added = cycles.forecast_days(
        store_for(spark, tables_dir, "forecast_daily_cycle"), ds, cal, _t(spark, tables_dir, "history_state"),
        _t(spark, tables_dir, "forecast_log"), ("2026-06-30 12:00:00", "2026-07-01 12:00:00"), GAMES,
    )
    return added.select(
        "preds_time", "period", "cityid", "gameid", "lotterynum", "history_mean", "forecast_amount", "true_amount"
    )


def risk_daily_cycle(spark, tables_dir):
    """Label, train, then score and report on two days in a row from one growing log."""
    tables = [_t(spark, tables_dir, name) for name in ("user_info", "user_index", "model_runs", "score_log")]
    store = store_for(spark, tables_dir, "risk_daily_cycle")
    return cycles.risk_days(store, *tables, AS_OF, ("2026-07-01 03:00:00", "2026-07-02 03:00:00"), SEED)


# ---------------------------------------------------------------- streaming
def _sales_stream(spark, tables_dir):
    return incremental.stream_files(spark, tables_dir, SCHEMA_DDL["draw_sales"], "draw_sales*.parquet")


def streaming_draw_totals(spark, tables_dir):
    """Running draw totals per city while sales reports stream in; each report is
    accepted once, so late and repeated deliveries and restarts cannot double count."""
    store = store_for(spark, tables_dir, "streaming_draw_totals")
    return flows.draw_totals(_sales_stream(spark, tables_dir), store)


def streaming_history_roll(spark, tables_dir):
    """Roll the stored histories as sales stream in: after every batch the state is
    the batch roll of the starting state over all reports accepted so far, written
    as a new version; the end state equals the batch roll over the whole table."""
    store = store_for(spark, tables_dir, "streaming_history_roll")
    start = _t(spark, tables_dir, "history_state")
    cal = _t(spark, tables_dir, "draw_calendar")
    return flows.history_roll(_sales_stream(spark, tables_dir), store, start, cal, AS_OF, GAMES)


HISTORY_TIMES = ("2026-06-22 12:00:00", "2026-06-26 12:00:00", "2026-06-30 12:00:00", "2026-08-31 12:00:00")


def incremental_history_roll(spark, tables_dir):
    """The stored histories at four times, advanced from running totals while reports stream
    in; a late report counts from the first time after it was loaded."""
    store = store_for(spark, tables_dir, "incremental_history_roll")
    start, cal = _t(spark, tables_dir, "history_state"), _t(spark, tables_dir, "draw_calendar")
    states = flows.histories_at(_sales_stream(spark, tables_dir), store, start, cal, HISTORY_TIMES, GAMES)
    return states.select("as_of", "period", "cityid", "gameid", "lotterynum", *[f"amount{i}" for i in range(1, 11)])


def streaming_risk_streaks(spark, tables_dir):
    """Heavy-result streaks kept current while scoring results stream in, in any
    order: after each batch the accounts it touched are recomputed in time order
    from their accepted rows, and the per-account state table is upserted."""
    store = store_for(spark, tables_dir, "streaming_risk_streaks")
    source = incremental.stream_files(spark, tables_dir, SCHEMA_DDL["score_log"], "score_log*.parquet")
    return flows.risk_streaks(source, store)


def streaming_score_report(spark, tables_dir):
    """The daily province report of every day, kept current while results stream in."""
    store = store_for(spark, tables_dir, "streaming_score_report")
    return flows.score_report(incremental.stream_files(spark, tables_dir, SCHEMA_DDL["score_log"], "score_log*.parquet"), store)


def arima_model_forecast(spark, tables_dir, steps: int = 3):
    """Forecast every draw series three draws ahead with its own automatically
    chosen ARIMA model (orders and coefficients from the per-series search)."""
    panel = _zero_panel(spark, tables_dir)
    fitted = models.arima_auto_fit(panel)
    forecasts, _ = models.apply_models(panel, fitted, steps)
    return forecasts

"""Plan checks: native jobs stay in the JVM, the sales facts are scanned once, and
results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from lotsight import jobs
from lotsight.plans import risk, sales
from lotsight.sources import read_table

NATIVE = [
    "draw_totals_city", "draw_totals_province", "weekly_sales_totals", "monthly_sales_totals", "weekly_run_rate",
    "raw_sale_mean_fallback", "sales_baseline_means", "latest_draw_per_game", "area_names_lookup",
    "draw_target_select", "city_game_grid", "draw_history_window", "history_gap_fill", "next_draw_mean_forecast",
    "forecast_actuals_attach", "forecast_rmse_report", "series_fill_constant", "series_fill_previous",
    "series_fill_next", "series_fill_nearest", "series_fill_linear", "series_observed_bounds", "series_trim",
    "series_downsample", "series_upsample", "series_lags", "series_quotients", "series_returns",
    "series_differences", "series_inverse_differences", "series_differences_order_d",
    "series_inverse_differences_order_d", "series_rolling_sum", "series_autocorr", "series_durbin_watson",
    "series_long_run_variance", "measure_bands", "gender_index", "citytype_one_hot", "train_test_split",
    "latest_score_per_account", "prediction_confusion_counts", "prediction_metrics", "score_user_enrichment",
    "risk_levels_by_day", "risk_streaks_from_log", "risk_alert_accounts", "user_profile_merge",
    "model_number_assign", "latest_model_resolve", "linear_draw_backtest",
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", NATIVE)
def test_native_jobs_have_no_python_stage(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_history_job_scans_sales_once(spark, small):
    ds, cal = read_table(spark, small, "draw_sales"), read_table(spark, small, "draw_calendar")
    df = sales.next_draw_mean_forecast(ds, cal, "2026-06-30 21:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The shared per-cell aggregate is written once; the plan reads it, not the facts.
    assert plan.count("draw_sales.parquet") == 0


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, small):
    ds, cal = read_table(spark, small, "draw_sales"), read_table(spark, small, "draw_calendar")
    log = read_table(spark, small, "score_log")
    for parts in (1, 7):
        ds2 = ds.repartition(parts, F.rand(3))
        assert _rows(sales.draw_totals(ds2)) == _rows(sales.draw_totals(ds))
        assert _rows(sales.history_gap_fill(ds2, cal, "2026-06-30 21:00:00")) == _rows(
            sales.history_gap_fill(ds, cal, "2026-06-30 21:00:00")
        )
        log2 = log.repartition(parts, F.rand(5))
        assert _rows(risk.streaks(log2).select("result_uuid", "status")) == _rows(risk.streaks(log).select("result_uuid", "status"))


def _jobs_for(spark, fn):
    sc = spark.sparkContext
    group = f"count-{id(fn)}-{len(sc.statusTracker().getActiveJobsIds())}"
    sc.setJobGroup(group, "job count check")
    try:
        fn().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_keys(spark, small, medium):
    def run(tables_dir):
        ds, cal = read_table(spark, tables_dir, "draw_sales"), read_table(spark, tables_dir, "draw_calendar")
        return lambda: sales.next_draw_mean_forecast(ds, cal, "2026-06-30 21:00:00")

    n_small_cities = read_table(spark, small, "draw_sales").select("cityid").distinct().count()
    n_medium_cities = read_table(spark, medium, "draw_sales").select("cityid").distinct().count()
    a, b = _jobs_for(spark, run(small)), _jobs_for(spark, run(medium))
    assert a > 0 and b > 0
    # Adaptive execution may add or merge a stage job; the count must not follow the keys.
    assert abs(a - b) <= 2, (a, b, n_small_cities, n_medium_cities)


def test_per_series_fits_are_spread_over_tasks(spark, small):
    from lotsight.operators import models

    panel = jobs._zero_panel(spark, small)
    fitted = models.arima_auto_fit(panel)
    assert fitted.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_roll_derives_its_inputs_from_the_totals_once(spark, small, tmp_path):
    ds, state, cal = (read_table(spark, small, name) for name in ("draw_sales", "history_state", "draw_calendar"))
    sales.sale_cells(ds).write.parquet(f"{tmp_path}/drawn_cells")
    names = [sales.name_values(ds, part, columns()) for part, columns in (("cityid", sales.city_columns), ("gameid", sales.game_columns))]
    known = sales.known_by_totals(spark.read.parquet(f"{tmp_path}/drawn_cells"), *names)
    rolled = sales.roll_histories(state, known, cal, jobs.AS_OF)
    assert rolled.count() and not [f for f in rolled.inputFiles() if "/drawn_cells/" in f]

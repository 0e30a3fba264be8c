"""Scheduled chains of jobs, in which each run starts from what the one before stored."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.functions import hex_id
from lotsight.plans import forecast, registry, risk, sales
from lotsight.sources import TableStore


def forecast_days(
    store: TableStore,
    draw_sales: DataFrame,
    draw_calendar: DataFrame,
    state: DataFrame,
    log: DataFrame,
    runs: Sequence[str],
    games: Sequence[str] = sales.FORECAST_GAMES,
) -> DataFrame:
    """Forecast at each time of ``runs``, from the reports loaded before it.

    A run rolls the histories, records actual sales in the log, adds a forecast for every
    history and reports the log's errors; it stores each of these, and the next run starts
    from them. Only the first takes ``state`` and ``log`` as given. Returns the added rows as
    the last run leaves them."""
    log = log.withColumns({"history_mean": F.lit(None).cast("double"), "added_at": F.lit(None).cast("string")})
    slots = [F.col(f"amount{i}") for i in range(1, sales.HISTORY_LENGTH + 1)]
    mean = functools.reduce(lambda a, b: a + b, slots) / len(slots)
    for as_of in runs:
        known = draw_sales.filter(F.col("loadtime") < F.lit(as_of).cast("timestamp_ntz"))
        rolled = sales.roll_histories(state, known, draw_calendar, as_of, games)
        state = store.write_version(rolled, "history_state")
        # The log needs ids of its own: a history keeps its id from run to run.
        named = state.withColumn("uuid", hex_id("uuid", F.lit(as_of)))
        added = forecast.next_draw_forecasts(named, as_of).join(named.select("uuid", mean.alias("history_mean")), "uuid")
        recorded = sales.backfill_actuals(log, known, draw_calendar, as_of, games)
        log = store.write_version(recorded.unionByName(added.withColumn("added_at", F.lit(as_of))), "forecast_log")
        store.write_version(sales.forecast_rmse(log), "forecast_errors")
    return log.filter("added_at is not null")


def risk_days(
    store: TableStore,
    user_info: DataFrame,
    user_index: DataFrame,
    model_runs: DataFrame,
    log: DataFrame,
    trained_at: str,
    runs: Sequence[str],
    seed: int,
) -> DataFrame:
    """Label accounts by clusters, train and register a classifier on the stored labels, and
    score all accounts with it at each time of ``runs``.

    Every run appends its results to the log that the next one reads the accounts' streaks
    from, and stores the day's province report. Returns the appended results.

    Streaks over the log before the first day of ``runs`` are worked out and stored once;
    every run and report continues them with the rows since."""
    labelled, _ = risk.label_by_clusters(user_info, user_index)
    training = store.write_version(labelled, "risk_train")
    run = registry.train_and_register(user_info.sparkSession, store, training, model_runs, trained_at, seed)
    model_uuid = run.first()["model_record_uuid"]
    own = registry.registry(store, model_runs).filter(F.col("model_record_uuid") == model_uuid)
    model = PipelineModel.load(own.first()["model_file_path"])
    day, first = F.substring("preds_time", 1, 10), min(runs)[:10]
    before = store.write_version(risk.account_streak_state(log.filter(F.coalesce(day < first, F.lit(True)))), "streak_state")
    results = []
    for as_of in runs:
        streaks = risk.advanced_streaks(before, log.filter(day >= first))
        scored = risk.score_accounts(model, model_uuid, user_index, user_info, log, as_of, streaks)
        results.append(store.append(scored, "score_log", as_of.replace(" ", "T").replace(":", "")))
        log = log.unionByName(results[-1].drop("status"))
        streaks = risk.advanced_streaks(before, log.filter((day >= first) & (day < as_of[:10])))
        store.append(risk.daily_report(log, as_of[:10], streaks), "risk_report", as_of[:10])
    return functools.reduce(DataFrame.unionByName, results)

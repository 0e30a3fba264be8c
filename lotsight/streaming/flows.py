"""The streaming flows: draw totals, history roll, risk streaks and the score report.

Each takes a streaming source frame and a store, runs the stream to completion
(trigger availableNow) and returns the latest published result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.functions import draw_int
from lotsight.plans import risk, sales
from lotsight.sources.store import TableStore, upsert
from lotsight.streaming.incremental import batch_name, merge_once, run_new_reports, run_stream


def draw_totals(source: DataFrame, store: TableStore) -> DataFrame:
    """Running totals per city, game and draw; each sale_id counts once. A batch adds its own
    reports' totals to the stored ones."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = sales.draw_totals(sales.unique_reports(batch), "cityid")
        sums = [F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("n_sales").alias("n_sales")]
        merge_once(store, "draw_totals", totals, batch_id, ["cityid", "gameid", "drawnumber"], sums)

    run_new_reports(source, store, publish)
    return store.read("draw_totals").drop("batch_id")


def histories_at(
    source: DataFrame,
    store: TableStore,
    start: DataFrame,
    calendar: DataFrame,
    times: Sequence[str],
    games: Sequence[str],
    by_loadtime: bool = True,
) -> DataFrame:
    """The stored histories rolled from ``start`` to each of ``times``, with a column
    ``as_of``, after every batch of reports.

    Only totals per city, game and draw and the names in the reports are kept from batch to
    batch. With ``by_loadtime``, a report counts from the first time after its loadtime on, so
    its totals are kept apart by the number of times that it came too late for."""
    times = sorted(times)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # totals and both kinds of names come from one look for new reports
        try:
            roll(batch, batch_id)
        finally:
            batch.unpersist()

    def roll(batch: DataFrame, batch_id: int) -> None:
        missed = F.size(F.filter(F.array(*[F.lit(t).cast("timestamp_ntz") for t in times]), lambda t: t <= F.col("loadtime")))
        reports = batch.select(
            "cityid", "gameid", draw_int("saledrawnumber").alias("draw"), (missed if by_loadtime else F.lit(0)).alias("missed"),
            F.col("drawsaleamount").cast("decimal(28,2)").alias("total"), F.lit(1).cast("long").alias("n_sales"),
            F.when(F.col("drawsaleamount").isNotNull(), 1).otherwise(0).cast("long").alias("n_amounts"),
        )
        key = ["cityid", "gameid", "draw"]
        sums = [F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("n_sales").alias("n_sales"), F.sum("n_amounts").alias("n_amounts")]
        totals = merge_once(store, "running_totals", reports, batch_id, [*key, "missed"], sums)
        names = []
        for part, columns in (("cityid", sales.city_columns()), ("gameid", sales.game_columns())):
            values = sales.name_values(batch, part, columns)
            names.append(merge_once(store, f"names_by_{part}", values, batch_id, [part, "c", "v"], [F.min("o").alias("o")]))
        # Every cell's numbers at all times side by side: one pass over the running totals serves every roll.
        numbers = ("total", "n_sales", "n_amounts")
        at = [F.sum(F.when(F.col("missed") <= n, F.col(c))).alias(f"{c}_{n}") for n in range(len(times)) for c in numbers]
        cells = totals.groupBy(*key).agg(*at).persist()
        try:
            states = None
            for n, as_of in enumerate(times):
                total = F.col(f"total_{n}").cast("double").alias("total")
                known = cells.filter(F.col(f"n_sales_{n}").isNotNull()).select(*key, total, *[F.col(f"{c}_{n}").alias(c) for c in numbers[1:]])
                state = sales.roll_histories(start, sales.known_by_totals(known, *names), calendar, as_of, games)
                state = state.withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
                states = state if states is None else states.unionByName(state)
            store.write_version(states, "history_state")
        finally:
            cells.unpersist()

    used = ["sale_id", "cityid", "cityname", "provinceid", "provincename", "gameid", "gamename", "saledrawnumber", "drawsaleamount"]
    run_new_reports(source.select(*used, *["loadtime"] * by_loadtime), store, publish)
    return store.read("history_state")


def history_roll(
    source: DataFrame, store: TableStore, start: DataFrame, calendar: DataFrame, as_of: str, games: Sequence[str]
) -> DataFrame:
    """Stored histories rolled to ``as_of`` over every report so far, whenever it was loaded;
    after each batch the state is that of a batch roll of ``start``."""
    return histories_at(source, store, start, calendar, [as_of], games, by_loadtime=False).drop("as_of")


def risk_streaks(source: DataFrame, store: TableStore) -> DataFrame:
    """Per-account heavy streaks kept current in any arrival order.

    The streak is derived from one summary per account and hour. A batch makes the summaries
    of the hours in it anew, from its own rows and the earlier ones of these hours, and then
    the states of its accounts from their summaries; other accounts keep their state."""

    def publish(accepted: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        hour = F.date_trunc("hour", F.to_timestamp("preds_time", "yyyy-MM-dd HH:mm:ss"))
        rows = new = store.read_batch("accepted", name).filter(F.col("account").isNotNull() & hour.isNotNull())
        known = store.read("streak_hours")
        if known is not None:
            days = [row[0] for row in new.select("_day").distinct().collect()]  # of one batch: a handful
            earlier = accepted.filter((F.col("batch") != name) & F.col("_day").isin(days)).withColumn("_hour", hour)
            hours = new.select("account", hour.alias("_hour")).distinct()
            rows = new.unionByName(earlier.join(hours, ["account", "_hour"], "left_semi").select(new.columns))
        fresh = risk.hour_summaries(rows)
        summaries = store.write_version(fresh if known is None else upsert(known, fresh, ["account", "_chunk"]), "streak_hours")
        previous = store.read("streak_state")
        if previous is None:
            states = risk.streak_state_from_hours(summaries)
        else:
            touched = summaries.join(new.select("account").distinct(), "account", "left_semi")
            states = upsert(previous, risk.streak_state_from_hours(touched), ["account"])
        store.write_version(states, "streak_state")

    day = F.to_date(F.substring("preds_time", 1, 10))
    results = source.select("result_uuid", "account", "preds_time", "prediction_label")
    run_stream(source.sparkSession, results, store, "result_uuid", publish, day=day)
    return store.read("streak_state")


def score_report(source: DataFrame, store: TableStore) -> DataFrame:
    """The daily province report of every day, kept current in any arrival order.

    A batch can change earlier and later statuses of the accounts in it, and of no others.
    It therefore adds the difference that these accounts' rows now make to the report,
    under its own name: a replayed batch replaces its difference. Every delivered row
    counts."""
    numbers = ["normalnum", "mildlynum", "moderatenum", "heavynum", "alertnum"]

    def publish(accepted: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        touched = accepted.filter(F.col("batch") == name).select("account").distinct()
        rows = accepted.filter(F.col("batch") <= name).join(touched, "account", "left_semi")
        after = risk.report_counts(risk.streaks(rows))
        before = risk.report_counts(risk.streaks(rows.filter(F.col("batch") < name)))
        before = before.withColumns({n: -F.col(n) for n in numbers})
        store.append(after.unionByName(before), "report_changes", name)
        store.write_version(risk.all_days_report(store.read_appended("report_changes")), "score_report")

    run_stream(source.sparkSession, source, store, None, publish, accepted="scores")
    return store.read("score_report")

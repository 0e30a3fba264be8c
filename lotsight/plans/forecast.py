"""Forecast jobs: next-draw ARIMA forecasts, rolling backtests, weekly and monthly forecasts.

Histories are built with joins and aggregations; model fitting then runs on the
executors with ``mapInPandas``, one short history per row. The rows to fit are
spread evenly over tasks first (round-robin ``repartition``), because a single
aggregation partition may hold many histories while others hold none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotsight.functions import draw_int, hex_id, iso_week_id, month_id, seeded_uniform, trim_ws
from lotsight.operators.models import guarded_forecasts
from lotsight.plans import sales
from lotsight.plans.shared import once_per_input

def _spread(df: DataFrame) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def _preds_time(as_of: str) -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")


# --------------------------------------------------------------- next draw
# Optional per-slot offsets added to a history before fitting, slot 1 first.
SLOT_OFFSETS = (0.0, 1.0, 2.0, 3.0, 4.0, 0.0, 1.0, 2.0, 3.0, 4.0)


def next_draw_forecasts(state: DataFrame, as_of: str, offsets: bool = False) -> DataFrame:
    """One guarded ARIMA forecast per stored history row, as forecast-log rows that
    reuse the state row's uuid; ``true_amount`` is 0 until backfilled.

    ``offsets`` adds :data:`SLOT_OFFSETS` to the slots first, which breaks ties in
    perfectly flat histories but also lifts the fallback mean by 2; it is off by
    default, so a constant history forecasts itself."""
    slots = [F.col(f"amount{i}") for i in range(1, sales.HISTORY_LENGTH + 1)]
    if offsets:
        slots = [c + off for c, off in zip(slots, SLOT_OFFSETS)]
    hist = F.array(*slots)
    rows = state.select(
        "uuid", "period", "lotterynum", "provincename", "provinceid", "cityname", "cityid", "gamename", "gameid",
        hist.alias("history"),
    )
    fitted = guarded_forecasts(_spread(rows))
    return fitted.select(
        "uuid", "period", "lotterynum", _preds_time(as_of).alias("preds_time"), "provincename", "provinceid",
        "cityname", "cityid", "gamename", "gameid", "method", "forecast_amount", F.lit(0.0).alias("true_amount"),
    )


# ---------------------------------------------------------------- backtests
def _backtest_targets(
    draw_sales: DataFrame, draw_calendar: DataFrame, games: Sequence[str], n_targets: int, as_of: str | None = None
) -> DataFrame:
    """(gameid, draws, target_pos, lotterynum): in each game's draw order the last n draws
    that had closed at ``as_of``, or without it the n draws just before the game's greatest
    draw with sales."""
    latest = sales.sale_cells(draw_sales).filter(F.col("gameid").isin(list(games))).groupBy("gameid").agg(
        F.max("draw").alias("latest")
    )
    arrays = sales.draw_arrays(sales.draw_order(draw_calendar, draw_sales, games))
    latest_pos = F.size(F.filter("draws", lambda d: d < F.col("latest")))
    if as_of is not None:
        closed = draw_calendar.filter(F.col("drawendtime") <= F.lit(as_of).cast("timestamp_ntz"))
        latest = closed.filter(F.col("gameid").isin(list(games))).groupBy("gameid").agg(
            F.max(draw_int("drawnumber")).alias("latest")
        )
        latest_pos = F.size(F.filter("draws", lambda d: d <= F.col("latest")))
    t = latest.join(arrays, "gameid").withColumn("_lp", latest_pos)
    t = t.select("gameid", "draws", F.explode(F.sequence(F.lit(1), F.lit(n_targets))).alias("_k"), "_lp")
    t = t.withColumn("target_pos", F.col("_lp") - F.col("_k")).filter(F.col("target_pos") >= 0)
    return t.select("gameid", "draws", "target_pos", F.element_at("draws", F.col("target_pos") + 1).alias("lotterynum"))


def _histories(
    keys: DataFrame, totals: DataFrame, targets: DataFrame, n: int, offsets: bool, baseline: str = "all"
) -> DataFrame:
    """``history`` and ``true_amount`` for every area and game of ``keys`` and each target:
    the totals of the ``n`` draws before it, gaps from the baseline (-1 or +1 by slot when
    ``offsets``), and its own total, 0 if none.

    Only the totals of these draws are joined, and each goes to the targets it serves."""
    area = keys.columns[0]
    slots = targets.select("gameid", "draws", "lotterynum", "target_pos", F.explode(F.sequence(F.lit(1), F.lit(n + 1))).alias("slot"))
    place = F.col("target_pos") - n + F.col("slot")
    slots = slots.filter(place > 0).select("gameid", "lotterynum", "slot", F.element_at("draws", place.cast("int")).alias("draw"))
    # Targets and their slots are a few dozen rows per game: safe to broadcast.
    key = [area, "gameid", "lotterynum"]
    sold = totals.join(F.broadcast(slots), ["gameid", "draw"]).groupBy(*key)
    sold = sold.agg(*[F.max(F.when(F.col("slot") == i, F.col("total"))).alias(f"t{i}") for i in range(1, n + 2)])
    targets = F.broadcast(targets.select("gameid", "lotterynum"))
    rows = (
        keys.join(targets, "gameid")
        .join(sold, key, "left")
        .join(totals.groupBy(area, "gameid").agg(F.avg("total").alias("game_mean")), [area, "gameid"], "left")
        .join(totals.groupBy(area).agg(F.avg("total").alias("area_mean")), area, "left")
        .withColumn("baseline", F.coalesce("game_mean", "area_mean"))
    )
    if baseline == "past":
        past = totals.join(targets, "gameid").filter(F.col("draw") < F.col("lotterynum")).groupBy(*key).agg(F.avg("total").alias("past"))
        rows = rows.join(past, key, "left").withColumn("baseline", F.coalesce("past", "baseline"))
    shift = lambda i: (-1.0 if i % 2 else 1.0) if offsets else 0.0
    history = F.array(*[F.coalesce(F.col(f"t{i}"), F.col("baseline") + shift(i)) for i in range(1, n + 1)])
    return rows.select(*key, history.alias("history"), F.coalesce(f"t{n + 1}", F.lit(0.0)).alias("true_amount"))


def _build_province_totals(draw_sales: DataFrame) -> DataFrame:
    facts = sales.sale_reports(draw_sales, "provinceid", "gameid", "draw", "amount").filter(
        F.col("provinceid").isNotNull() & F.col("draw").isNotNull() & F.col("amount").isNotNull()
    )
    return facts.groupBy("provinceid", "gameid", "draw").agg(F.sum("amount").cast("double").alias("total"))


def _area_totals(draw_sales: DataFrame, area: str) -> DataFrame:
    if area == "cityid":
        return sales.cell_totals(draw_sales)
    return once_per_input(draw_sales, "province_totals", _build_province_totals)


def rolling_backtest(
    draw_sales: DataFrame,
    draw_calendar: DataFrame,
    as_of: str,
    games: Sequence[str] = sales.FORECAST_GAMES,
    area: str = "cityid",
    n_targets: int = 10,
    n_history: int = 10,
    baseline: str = "all",
) -> DataFrame:
    """Rolling-origin backtest: each of the last ``n_targets`` draws per area and game
    is forecast (guarded ARIMA) from the ``n_history`` draws before it, gap-filled
    from the area's baselines, and paired with its actual total (0 when none).

    ``area`` is ``cityid`` or ``provinceid``; at province level the city columns are
    empty strings. ``baseline="all"`` fills gaps from means over every draw;
    ``"past"`` uses only the game's draws before each target (no look-ahead), falling
    back to the all-draw means when the area sold nothing earlier."""
    if baseline not in ("all", "past"):
        raise ValueError("baseline must be 'all' or 'past'")
    totals = _area_totals(draw_sales, area)
    areas = totals.select(area).distinct() if area != "cityid" else sales.sales_cities(draw_sales)
    keys = areas.select(area, F.explode(F.array(*[F.lit(g) for g in games])).alias("gameid"))
    targets = _backtest_targets(draw_sales, draw_calendar, games, n_targets, as_of)
    rows = _histories(keys, totals, targets, n_history, True, baseline)
    fitted = guarded_forecasts(_spread(rows))
    if area == "cityid":
        names = sales.area_names(draw_sales)
        out = fitted.join(names, "cityid", "left")
    else:
        names = sales.first_set_values(draw_sales, "provinceid", {"provincename": trim_ws("provincename")})
        out = fitted.join(names, "provinceid", "left").withColumn("cityid", F.lit("")).withColumn("cityname", F.lit(""))
    out = out.join(F.broadcast(sales.game_names(draw_sales, games)), "gameid", "left")
    out = out.withColumn("period", F.lit("draw")).withColumn("preds_time", _preds_time(as_of))
    return out.select(
        hex_id(F.lit("backtest"), F.lit(area), "cityid", "provinceid", "gameid", "lotterynum", "preds_time").alias("uuid"),
        "period", "lotterynum", "preds_time",
        F.coalesce("provincename", F.lit("")).alias("provincename"), F.coalesce("provinceid", F.lit("")).alias("provinceid"),
        F.coalesce("cityname", F.lit("")).alias("cityname"), F.coalesce("cityid", F.lit("")).alias("cityid"),
        F.coalesce("gamename", F.lit("")).alias("gamename"), "gameid", "method", "forecast_amount", "true_amount", "history",
    )


def line_forecast(history: Column, intercept: bool = True) -> Column:
    """Least-squares line through (1, h1), (2, h2), (3, h3), evaluated at x = 4.

    With an intercept that is mean(h) + h3 - h1; through the origin (y = b x) it is
    4 * sum(x h) / sum(x^2) = 4 (h1 + 2 h2 + 3 h3) / 14. Closed forms, no solver."""
    h = history
    if intercept:
        return (h[0] + h[1] + h[2]) / 3.0 + h[2] - h[0]
    return 4.0 * (h[0] + 2.0 * h[1] + 3.0 * h[2]) / 14.0


def linear_backtest(
    draw_sales: DataFrame,
    draw_calendar: DataFrame,
    games: Sequence[str] = sales.FORECAST_GAMES,
    n_targets: int = 10,
    intercept: bool = True,
) -> DataFrame:
    """Straight-line backtest: each of the last ten draws per city and game from the
    three draws before it (see :func:`line_forecast`)."""
    totals = sales.cell_totals(draw_sales)
    keys = sales.city_game_keys(draw_sales, games)
    targets = _backtest_targets(draw_sales, draw_calendar, games, n_targets)
    rows = _histories(keys, totals, targets, 3, False)
    forecast = line_forecast(F.col("history"), intercept).alias("forecast_amount")
    return rows.select("cityid", "gameid", F.col("lotterynum").cast("int").alias("lotterynum"), "history", forecast, "true_amount")


# ----------------------------------------------------------- weeks, months
def _jitter(seed: int, *cols) -> Column:
    """A deterministic uniform value in [0, 1) per key and seed."""
    return seeded_uniform(seed, *cols)


def _week_start(c: Column) -> Column:
    return F.date_trunc("week", c).cast("date")


def _month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def period_forecast(
    draw_sales: DataFrame,
    as_of: str,
    period: str = "week",
    games: Sequence[str] = sales.FORECAST_GAMES,
    n_history: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Forecast the current ISO week (or calendar month) per city and game from the
    previous ``n_history`` periods.

    Gaps take the city's run rate (seven times its mean selling-day total; scaled to
    the month's days for months) minus or plus a seeded uniform jitter of up to one
    unit, alternating by slot. The actual is the current period so far (0 if none).
    Period ids: ISO week-year * 1000 + week, or year * 1000 + month.
    """
    day = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    daily = sales.daily_totals(draw_sales)
    facts = daily.filter(F.col("gameid").isin(list(games)))
    if period == "week":
        start_of = _week_start
        current = start_of(day)
        starts = [F.date_sub(current, 7 * k) for k in range(n_history, 0, -1)]
        pid = iso_week_id(current)
    elif period == "month":
        start_of = _month_start
        current = start_of(day)
        starts = [F.add_months(current, -k) for k in range(n_history, 0, -1)]
        pid = month_id(current)
    else:
        raise ValueError("period must be 'week' or 'month'")
    by_period = facts.filter(F.col("saletime") <= day).groupBy("cityid", "gameid", start_of(F.col("saletime")).alias("p")).agg(
        F.sum("total").alias("total")
    )
    window = F.array(*starts, current)
    picked = by_period.filter(F.array_contains(window, F.col("p")))
    pivot = picked.groupBy("cityid", "gameid").agg(
        *[F.max(F.when(F.col("p") == s, F.col("total"))).alias(f"t{i}") for i, s in enumerate(starts, start=1)],
        F.max(F.when(F.col("p") == current, F.col("total"))).alias("actual"),
    )
    rate = sales.weekly_run_rate(draw_sales).select("cityid", "gameid", "run_rate")
    city_rate = daily.groupBy("cityid").agg((F.avg("total") * 7.0).alias("city_rate"))
    keys = sales.city_game_keys(draw_sales, games)
    base = (
        keys.join(pivot, ["cityid", "gameid"], "left")
        .join(rate, ["cityid", "gameid"], "left")
        .join(city_rate, "cityid", "left")
        .withColumn("rate", F.coalesce("run_rate", "city_rate"))
    )
    slots = []
    for i, s in enumerate(starts, start=1):
        scale = F.lit(1.0) if period == "week" else F.dayofmonth(F.last_day(s)) / 7.0
        jit = _jitter(seed, "cityid", "gameid", F.lit(i))
        sign = -1.0 if i % 2 == 1 else 1.0
        slots.append(F.coalesce(F.col(f"t{i}"), F.col("rate") * scale + sign * jit))
    rows = base.select("cityid", "gameid", F.array(*slots).alias("history"), F.coalesce("actual", F.lit(0.0)).alias("true_amount"))
    fitted = guarded_forecasts(_spread(rows))
    names = sales.area_names(draw_sales)
    out = fitted.join(names, "cityid", "left").join(F.broadcast(sales.game_names(draw_sales, games)), "gameid", "left")
    out = out.withColumn("period", F.lit(period)).withColumn("lotterynum", pid).withColumn("preds_time", _preds_time(as_of))
    return out.select(
        hex_id("period", "cityid", "gameid", "lotterynum", "preds_time").alias("uuid"),
        "period", "lotterynum", "preds_time",
        F.coalesce("provincename", F.lit("")).alias("provincename"), F.coalesce("provinceid", F.lit("")).alias("provinceid"),
        F.coalesce("cityname", F.lit("")).alias("cityname"), "cityid",
        F.coalesce("gamename", F.lit("")).alias("gamename"), "gameid", "method", "forecast_amount", "true_amount", "history",
    )

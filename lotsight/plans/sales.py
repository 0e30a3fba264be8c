"""Sales forecasting plans: totals, draw order, histories, state and actuals.

Every function handles all keys in one plan. Raw sales reports are the largest
input; they are always reduced by an aggregation with map-side partial combine
before any shuffle on area keys, so a city that holds a large share of the rows
cannot overload a single task. Broadcasts are limited to per-game draw tables,
whose size is bounded by the calendar (draw numbers ``yyyyNNN`` allow at most 999
draws per game and year), never by the number of sales rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions import draw_int, hex_id, iso_week_id, month_id, round_cents, trim_ws
from lotsight.operators.intervals import containing
from lotsight.plans.shared import once_per_input

FORECAST_GAMES = ("10001", "10003")
HISTORY_LENGTH = 10
STATE_COLUMNS = [
    "uuid", "period", "lotterynum", "preds_time", "provincename", "provinceid", "cityname",
    "cityid", "gamename", "gameid",
] + [f"amount{i}" for i in range(1, HISTORY_LENGTH + 1)]


def _ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _games_col(games: Sequence[str]) -> Column:
    return F.array(*[F.lit(g) for g in games])


# --------------------------------------------------------------------------- facts
def unique_reports(draw_sales: DataFrame) -> DataFrame:
    """Declare that ``draw_sales`` holds each sale_id once (for example the clean table
    written by the ingest job), so plans over it skip the repeated-delivery shuffle.

    On a large cluster this is the intended layout: deduplicate once at ingest, then
    let every analytic job aggregate with map-side combine only."""
    draw_sales._lotsight_unique_reports = True
    return draw_sales


def known_by_totals(cells: DataFrame, cities: DataFrame | None = None, games: DataFrame | None = None) -> DataFrame:
    """Stands in for sales reports of which only totals are kept: ``cells`` as from
    :func:`sale_cells`, and what :func:`name_values` gives per city and per game. Plans that
    need no more than totals and names take it in place of the reports."""
    cells._lotsight_cells = cells
    cells._lotsight_names = {"cityid": cities, "gameid": games}
    return cells


def sale_reports(draw_sales: DataFrame, *columns: str) -> DataFrame:
    """One row per sales report: repeated deliveries (same ``sale_id``) collapse to one.

    Only ``sale_id`` and the requested columns travel through the shuffle. Adds
    ``drawnumber`` (trimmed text), ``draw`` (integer) and ``amount`` when asked for.
    """
    derived = {
        "drawnumber": trim_ws("saledrawnumber").alias("drawnumber"),
        "draw": draw_int("saledrawnumber").alias("draw"),
        "amount": F.col("drawsaleamount").alias("amount"),
    }
    cols = [F.col("sale_id")] + [derived.get(c, F.col(c)) for c in columns]
    if getattr(draw_sales, "_lotsight_unique_reports", False):
        return draw_sales.select(*cols)
    # Repeated deliveries are exact copies, so DISTINCT over the projected columns
    # keeps one row per sale_id. Unlike a per-key first() (a sort-based aggregate
    # for strings), it is a hash aggregate with map-side combine, and its shuffle
    # key includes sale_id, so no single key can skew it.
    return draw_sales.select(*cols).distinct()


def _build_cells(draw_sales: DataFrame) -> DataFrame:
    facts = sale_reports(draw_sales, "cityid", "gameid", "draw", "amount")
    return facts.groupBy("cityid", "gameid", "draw").agg(
        F.sum("amount").cast("double").alias("total"), F.count(F.lit(1)).alias("n_sales"), F.count("amount").alias("n_amounts")
    )


def sale_cells(draw_sales: DataFrame) -> DataFrame:
    """(cityid, gameid, draw, total, n_sales, n_amounts) for every city (null kept), game
    and draw number (null when unparsable) with reports.

    Targets, draw orders, city lists, baselines and totals are all derived from this
    one aggregate, materialised once per input (see ``plans.shared``)."""
    return once_per_input(draw_sales, "cells", _build_cells)


def draw_totals(draw_sales: DataFrame, area: str = "cityid") -> DataFrame:
    """Exact decimal total and report count per (area, game, trimmed draw number).

    ``area="cityid"`` skips reports without a city; ``area="provinceid"`` keeps them,
    so province totals include reports that name no city.
    """
    facts = sale_reports(draw_sales, area, "gameid", "drawnumber", "amount")
    if area == "cityid":
        facts = facts.filter(F.col("cityid").isNotNull())
    return (
        facts.filter(F.col("drawnumber").isNotNull())
        .groupBy(area, "gameid", "drawnumber")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("n_sales"))
    )


def cell_totals(draw_sales: DataFrame, games: Sequence[str] | None = None) -> DataFrame:
    """(cityid, gameid, draw int, total double) over reports with a city, draw and amount."""
    cells = sale_cells(draw_sales).filter(
        F.col("cityid").isNotNull() & F.col("draw").isNotNull() & F.col("total").isNotNull()
    )
    if games is not None:
        cells = cells.filter(F.col("gameid").isin(list(games)))
    return cells.select("cityid", "gameid", "draw", "total")


def sales_cities(draw_sales: DataFrame) -> DataFrame:
    """Distinct non-null city ids of the sales facts."""
    return sale_cells(draw_sales).select("cityid").filter(F.col("cityid").isNotNull()).distinct()


def city_game_keys(draw_sales: DataFrame, games: Sequence[str]) -> DataFrame:
    """Every city with sales times every listed game (a generated product, not a join)."""
    return sales_cities(draw_sales).select("cityid", F.explode(_games_col(games)).alias("gameid"))


# --------------------------------------------------------------------- draw order
def draw_order(draw_calendar: DataFrame, draw_sales: DataFrame, games: Sequence[str] | None = None) -> DataFrame:
    """(gameid, draw, pos): distinct draw numbers of each game from the calendar and the
    sales facts, ascending, numbered from 0. Crossing a year boundary is just the next
    number in this order."""
    cal = draw_calendar.select("gameid", draw_int("drawnumber").alias("draw"))
    sold = sale_cells(draw_sales).select("gameid", "draw")
    draws = cal.unionByName(sold).filter(F.col("draw").isNotNull() & F.col("gameid").isNotNull())
    if games is not None:
        draws = draws.filter(F.col("gameid").isin(list(games)))
    draws = draws.distinct()
    w = Window.partitionBy("gameid").orderBy("draw")
    return draws.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def draw_arrays(order: DataFrame) -> DataFrame:
    """(gameid, draws): each game's sorted draw numbers as one bounded array."""
    return order.groupBy("gameid").agg(F.array_sort(F.collect_list("draw")).alias("draws"))


def _pos_in(draws: Column, x: Column) -> Column:
    """Number of draws strictly before ``x``: its position, also for draws not listed."""
    return F.size(F.filter(draws, lambda d: d < x)).cast("int")


def draw_targets(
    draw_sales: DataFrame, draw_calendar: DataFrame, as_of: str, games: Sequence[str] = FORECAST_GAMES
) -> DataFrame:
    """The draw to forecast per game (latest draw with sales if still open, else the next).

    Columns: gameid, latest_draw, is_open, target_draw, target_pos, draws (the game's
    draw order as an array, for position arithmetic downstream).
    """
    spark = draw_sales.sparkSession
    listed = spark.createDataFrame([(g,) for g in games], "gameid string")
    latest = (
        sale_cells(draw_sales).filter(F.col("gameid").isin(list(games)))
        .groupBy("gameid")
        .agg(F.max("draw").alias("latest_draw"))
    )
    t = _ts(as_of)
    open_draws = (
        draw_calendar.filter(
            F.col("gameid").isin(list(games))
            & (F.col("drawbegintime") < t)
            & F.col("drawendtime").isNotNull()
            & (t < F.col("drawendtime"))
        )
        .select("gameid", draw_int("drawnumber").alias("latest_draw"))
        .distinct()
        .withColumn("is_open", F.lit(True))
    )
    arrays = draw_arrays(draw_order(draw_calendar, draw_sales, games))
    latest_draw = F.col("latest_draw")
    nxt = F.array_min(F.filter(F.col("draws"), lambda d: d > latest_draw))
    out = (
        listed.join(latest, "gameid", "left")
        .join(open_draws, ["gameid", "latest_draw"], "left")
        .join(arrays, "gameid", "left")
        .withColumn("draws", F.coalesce(F.col("draws"), F.array().cast("array<int>")))
        .withColumn("is_open", F.coalesce(F.col("is_open"), F.lit(False)))
        .withColumn(
            "target_draw",
            F.when(F.col("is_open"), latest_draw).otherwise(F.coalesce(nxt, latest_draw + 1)).cast("int"),
        )
    )
    return out.withColumn("target_pos", _pos_in(F.col("draws"), F.col("target_draw"))).select(
        "gameid", "latest_draw", "is_open", "target_draw", "target_pos", "draws"
    )


def window_slots(targets: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """(gameid, slot 1..n, draw): the n draws before each game's target, oldest first.

    ``draw`` is null for a slot that falls before the first known draw. At most
    games x n rows, so it is always safe to broadcast.
    """
    slots = targets.select(
        "gameid", "draws", "target_pos", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot")
    )
    idx = F.col("target_pos") - n + F.col("slot") - 1  # 0-based position in the order
    return slots.select(
        "gameid",
        F.col("slot").cast("int").alias("slot"),
        F.when(idx >= 0, F.element_at("draws", (idx + 1).cast("int"))).alias("draw"),
    )


# --------------------------------------------------------------------------- grids
def city_game_grid(
    draw_sales: DataFrame, draw_calendar: DataFrame, games: Sequence[str] = FORECAST_GAMES
) -> DataFrame:
    """The dense draw panel: every city with sales x every draw of each game between the
    game's first and last draw with sales, with the city's total or null.

    Columns: cityid, gameid, pos, drawnumber, total. Positions restart at 0 per game.
    """
    sold_range = (
        sale_cells(draw_sales).filter(F.col("gameid").isin(list(games)))
        .groupBy("gameid")
        .agg(F.min("draw").alias("lo"), F.max("draw").alias("hi"))
    )
    order = draw_order(draw_calendar, draw_sales, games)
    panel_draws = (
        order.join(sold_range, "gameid")
        .filter((F.col("draw") >= F.col("lo")) & (F.col("draw") <= F.col("hi")))
        .select("gameid", "draw")
    )
    w = Window.partitionBy("gameid").orderBy("draw")
    panel_draws = panel_draws.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    # Bounded by games x draws per game: safe to broadcast.
    grid = city_game_keys(draw_sales, games).join(F.broadcast(panel_draws), "gameid")
    totals = cell_totals_any_amount(draw_sales, games)
    return grid.join(totals, ["cityid", "gameid", "draw"], "left").select(
        "cityid", "gameid", "pos", F.col("draw").cast("string").alias("drawnumber"), "total"
    )


def cell_totals_any_amount(draw_sales: DataFrame, games: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`cell_totals`, but keeps cells whose amounts are all null (total null)."""
    cells = sale_cells(draw_sales).filter(F.col("cityid").isNotNull() & F.col("draw").isNotNull())
    if games is not None:
        cells = cells.filter(F.col("gameid").isin(list(games)))
    return cells.select("cityid", "gameid", "draw", "total")


def zero_panel(grid: DataFrame) -> DataFrame:
    """The draw panel with gaps read as 0, value column ``x``."""
    return grid.select("cityid", "gameid", "pos", F.coalesce(F.col("total"), F.lit(0.0)).alias("x"))


# ----------------------------------------------------------------------- baselines
def baseline_means(totals: DataFrame) -> DataFrame:
    """Per (cityid, gameid) with totals: game_mean; per city: area_mean (all games).

    ``totals`` is :func:`cell_totals`. Returns (cityid, gameid, game_mean) and
    (cityid, area_mean) frames joined to every city x game seen in ``totals``.
    """
    game = totals.groupBy("cityid", "gameid").agg(F.avg("total").alias("game_mean"))
    area = totals.groupBy("cityid").agg(F.avg("total").alias("area_mean"))
    return game, area


def sales_baseline_means(draw_sales: DataFrame) -> DataFrame:
    """Per city x game of the facts: the gap-filling baseline (game mean, else city mean)."""
    totals = cell_totals(draw_sales)
    game, area = baseline_means(totals)
    games = draw_sales.select("gameid").filter(F.col("gameid").isNotNull()).distinct()
    keys = sales_cities(draw_sales).select(
        "cityid", F.explode(games.select(F.sort_array(F.collect_list("gameid"))).scalar()).alias("gameid")
    )
    return (
        keys.join(game, ["cityid", "gameid"], "left")
        .join(area, "cityid", "left")
        .select(
            "cityid", "gameid", "game_mean", "area_mean",
            F.coalesce("game_mean", "area_mean").alias("baseline"),
        )
    )


# ------------------------------------------------------------------------ histories
def _history_inputs(draw_sales, draw_calendar, as_of, games, n=HISTORY_LENGTH, targets: DataFrame | None = None):
    """Keys with target, baseline and the raw slot totals t1..tn (null when missing).
    ``targets`` are the :func:`draw_targets` of the same arguments, if already known."""
    if targets is None:
        targets = draw_targets(draw_sales, draw_calendar, as_of, games)
    slots = window_slots(targets, n).filter(F.col("draw").isNotNull())
    totals = cell_totals(draw_sales)
    game_mean, area_mean = baseline_means(totals)
    # Only the window's draws survive this broadcast join (games x n rows), then one
    # aggregation per (city, game) pivots them into slot columns.
    pivot = (
        totals.join(F.broadcast(slots), ["gameid", "draw"])
        .groupBy("cityid", "gameid")
        .agg(*[F.max(F.when(F.col("slot") == i, F.col("total"))).alias(f"t{i}") for i in range(1, n + 1)])
    )
    keys = city_game_keys(draw_sales, games)
    return (
        keys.join(F.broadcast(targets.select("gameid", "target_draw", "target_pos")), "gameid")
        .join(pivot, ["cityid", "gameid"], "left")
        .join(game_mean, ["cityid", "gameid"], "left")
        .join(area_mean, "cityid", "left")
        .withColumn("baseline", F.coalesce("game_mean", "area_mean"))
    )


def draw_history_window(draw_sales, draw_calendar, as_of, games=FORECAST_GAMES, n=HISTORY_LENGTH) -> DataFrame:
    """Raw totals of the n draws before each target, oldest first, gaps left null."""
    base = _history_inputs(draw_sales, draw_calendar, as_of, games, n)
    hist = F.array(*[F.col(f"t{i}") for i in range(1, n + 1)])
    return base.select(
        "cityid",
        "gameid",
        F.col("target_draw").alias("lotterynum"),
        hist.alias("history"),
        F.size(F.filter(hist, lambda v: v.isNull())).cast("int").alias("n_missing"),
    )


def _filled(i: int) -> Column:
    """Slot i (1-based): the total, or the baseline - 1 (odd slot) / + 1 (even slot)."""
    offset = -1.0 if i % 2 == 1 else 1.0
    return F.coalesce(F.col(f"t{i}"), F.col("baseline") + offset)


def history_gap_fill(draw_sales, draw_calendar, as_of, games=FORECAST_GAMES, n=HISTORY_LENGTH) -> DataFrame:
    """One row per (city, game, slot): the gap-filled amount and whether it was filled."""
    base = _history_inputs(draw_sales, draw_calendar, as_of, games, n)
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), _filled(i).alias("amount"), F.col(f"t{i}").isNull().alias("filled"))
            for i in range(1, n + 1)
        ]
    )
    return base.select("cityid", "gameid", F.explode(cells).alias("c")).select(
        "cityid", "gameid", F.col("c.slot").cast("int").alias("slot"), "c.amount", "c.filled"
    )


def first_set_values(df: DataFrame, key: str, columns: dict[str, Column], order: str = "sale_id") -> DataFrame:
    """Per ``key``: each named column's value on the row with the smallest ``order``
    among rows where that column is set (null when never set).

    One scan: every row is exploded into (column, value) pairs and a hash aggregate
    keeps the smallest ``order`` per (key, column, value). A key has few distinct
    values per column, so map-side combine leaves a handful of rows per key before
    the shuffle, and only that small result is reduced to one value per column.
    Nothing sorts the input, as a min over (order, value) structs would."""
    return earliest_values(name_values(df, key, columns, order), key, columns)


def name_values(df: DataFrame, key: str, columns: dict[str, Column], order: str = "sale_id") -> DataFrame:
    """``key, c, v, o``: every value ``v`` of each named column ``c`` with the smallest
    ``order`` of its rows. Such tables merge by keeping the smallest ``o``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("c"), col.cast("string").alias("v")) for name, col in columns.items()])
    exploded = df.filter(F.col(key).isNotNull()).select(key, order, F.explode(pairs).alias("p"))
    return exploded.groupBy(key, F.col("p.c").alias("c"), F.col("p.v").alias("v")).agg(F.min(order).alias("o"))


def earliest_values(firsts: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Per ``key`` one column per name in ``columns``: its value ``v`` with the smallest
    order ``o`` among the rows that have the name in ``c``."""
    best = firsts.groupBy(key, "c").agg(F.min_by("v", F.when(F.col("v").isNotNull(), F.col("o"))).alias("v"))
    return best.groupBy(key).agg(*[F.max(F.when(F.col("c") == name, F.col("v"))).alias(name) for name in columns])


def city_columns() -> dict[str, Column]:
    """What a report says about its city."""
    return {"provinceid": F.col("provinceid"), "provincename": trim_ws("provincename"), "cityname": F.col("cityname")}


def game_columns() -> dict[str, Column]:
    """What a report says about its game."""
    return {"gamename": F.col("gamename")}


def area_names(draw_sales: DataFrame) -> DataFrame:
    """Per city: provinceid, provincename (trimmed) and cityname, each from the city's
    report with the smallest sale_id among those where that column is set; '' if none."""
    names = _names(draw_sales, "cityid", city_columns())
    return names.select("cityid", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("provinceid", "provincename", "cityname")])


def game_names(draw_sales: DataFrame, games: Sequence[str] = FORECAST_GAMES) -> DataFrame:
    """Per game: the name on its report with the smallest sale_id that names it."""
    return _names(draw_sales, "gameid", game_columns()).filter(F.col("gameid").isin(list(games)))


def _names(draw_sales: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    kept = getattr(draw_sales, "_lotsight_names", None)
    return first_set_values(draw_sales, key, columns) if kept is None else earliest_values(kept[key], key, columns)


def _with_names(df: DataFrame, draw_sales: DataFrame, games) -> DataFrame:
    names = area_names(draw_sales)
    gnames = game_names(draw_sales, games)
    return (
        df.join(names, "cityid", "left")
        .join(F.broadcast(gnames), "gameid", "left")
        .withColumn("provinceid", F.coalesce("provinceid", F.lit("")))
        .withColumn("provincename", F.coalesce("provincename", F.lit("")))
        .withColumn("cityname", F.coalesce("cityname", F.lit("")))
        .withColumn("gamename", F.coalesce("gamename", F.lit("")))
    )


def first_run_histories(draw_sales, draw_calendar, as_of, games=FORECAST_GAMES) -> DataFrame:
    """First forecast-preparation run: a gap-filled ten-draw history per city x game."""
    n = HISTORY_LENGTH
    base = _history_inputs(draw_sales, draw_calendar, as_of, games, n)
    preds_time = F.date_format(_ts(as_of), "yyyy-MM-dd HH:mm:ss")
    out = base.select(
        "cityid", "gameid", F.col("target_draw").alias("lotterynum"), *[_filled(i).alias(f"amount{i}") for i in range(1, n + 1)]
    )
    out = _with_names(out, draw_sales, games).withColumn("period", F.lit("draw")).withColumn("preds_time", preds_time)
    out = out.withColumn("uuid", hex_id("period", "cityid", "gameid", "lotterynum", "preds_time"))
    return out.select(*STATE_COLUMNS)


def next_draw_mean_forecast(draw_sales, draw_calendar, as_of, games=FORECAST_GAMES) -> DataFrame:
    """Mean of the gap-filled history, rounded to cents: the fallback forecast."""
    n = HISTORY_LENGTH
    base = _history_inputs(draw_sales, draw_calendar, as_of, games, n)
    mean = sum((_filled(i) for i in range(1, n + 1)), F.lit(0.0)) / n
    return base.select(
        "cityid", "gameid", F.col("target_draw").alias("lotterynum"), round_cents(mean).alias("forecast_amount")
    )


def roll_histories(state: DataFrame, draw_sales, draw_calendar, as_of, games=FORECAST_GAMES) -> DataFrame:
    """Advance stored histories to the current targets; add new keys; keep the rest.

    For a row of a listed game, ``k`` = positions from its draw to the target: k <= 0
    leaves it unchanged; otherwise the k oldest slots drop out and the totals of the k
    draws before the target come in (baseline - 1 when missing). Idempotent: after one
    run every row sits at its target, so a rerun has k = 0 everywhere.

    The targets (a row per game) and the inputs (a row per city and game) take part in
    several joins. They are written once, so that no join derives them from the totals again.
    """
    n = HISTORY_LENGTH
    targets = once_per_input(draw_targets(draw_sales, draw_calendar, as_of, games), "targets", lambda rows: rows)
    base = once_per_input(
        _history_inputs(draw_sales, draw_calendar, as_of, games, n, targets), "history_inputs", lambda rows: rows
    )
    recent = F.array(*[F.coalesce(F.col(f"t{i}"), F.col("baseline") - 1.0) for i in range(1, n + 1)])
    inputs = base.select("cityid", "gameid", "baseline", recent.alias("recent"))
    preds_time = F.date_format(_ts(as_of), "yyyy-MM-dd HH:mm:ss")

    listed = (F.col("period") == "draw") & F.col("gameid").isin(list(games))
    movable = state.filter(listed)
    passthrough = state.filter(~listed | F.col("period").isNull() | F.col("gameid").isNull())

    hist = F.array(*[F.col(f"amount{i}") for i in range(1, n + 1)])
    k = F.col("target_pos") - _pos_in(F.col("draws"), F.col("lotterynum"))
    moved = (
        movable.join(F.broadcast(targets.select("gameid", "target_draw", "target_pos", "draws")), "gameid")
        .join(inputs, ["cityid", "gameid"], "left")
        .withColumn("recent", F.coalesce(F.col("recent"), F.array_repeat(F.lit(None).cast("double"), n)))
        .withColumn("k", k)
        .withColumn(
            "h",
            F.when(F.col("k") >= n, F.col("recent"))
            .when(
                F.col("k") >= 1,
                F.concat(F.slice(hist, F.col("k") + 1, F.lit(n) - F.col("k")), F.slice("recent", F.lit(n + 1) - F.col("k"), F.col("k"))),
            )
            .otherwise(hist),
        )
        .withColumn("lotterynum", F.when(F.col("k") >= 1, F.col("target_draw")).otherwise(F.col("lotterynum")))
        .withColumn("preds_time", F.when(F.col("k") >= 1, preds_time).otherwise(F.col("preds_time")))
    )
    moved = moved.select(
        *[c for c in STATE_COLUMNS if not c.startswith("amount")],
        *[F.element_at("h", i).alias(f"amount{i}") for i in range(1, n + 1)],
    )

    new_keys = base.join(movable.select("cityid", "gameid"), ["cityid", "gameid"], "left_anti")
    fresh = new_keys.select(
        "cityid",
        "gameid",
        F.col("target_draw").alias("lotterynum"),
        *[F.col("baseline").alias(f"amount{i}") for i in range(1, n)],
        F.coalesce(F.col(f"t{n}"), F.col("baseline") - 1.0).alias(f"amount{n}"),
    )
    fresh = _with_names(fresh, draw_sales, games).withColumn("period", F.lit("draw")).withColumn("preds_time", preds_time)
    fresh = fresh.withColumn("uuid", hex_id("period", "cityid", "gameid", "lotterynum", "preds_time")).select(*STATE_COLUMNS)
    return moved.unionByName(fresh).unionByName(passthrough.select(*STATE_COLUMNS))


# -------------------------------------------------------------------------- actuals
def previous_draws(draw_sales, draw_calendar, as_of, games=FORECAST_GAMES) -> DataFrame:
    """(gameid, prev_draw): the draw just before each game's target."""
    targets = draw_targets(draw_sales, draw_calendar, as_of, games)
    return targets.select(
        "gameid", F.when(F.col("target_pos") >= 1, F.element_at("draws", F.col("target_pos"))).alias("prev_draw")
    ).filter(F.col("prev_draw").isNotNull())


def backfill_actuals(forecast_log: DataFrame, draw_sales, draw_calendar, as_of, games=FORECAST_GAMES) -> DataFrame:
    """Set ``true_amount`` of the draw before each target on every matching log row.

    Update only: the output has exactly the log's rows; matched rows get the city's
    total of that draw (0 when it sold nothing).
    """
    prev = previous_draws(draw_sales, draw_calendar, as_of, games)
    sold = (
        cell_totals(draw_sales, games)
        .join(F.broadcast(prev.withColumnRenamed("prev_draw", "draw")), ["gameid", "draw"])
        .select("cityid", "gameid", F.col("total").alias("actual"))
    )
    cols = forecast_log.columns
    matched = (F.col("period") == "draw") & F.col("prev_draw").isNotNull() & (F.col("lotterynum") == F.col("prev_draw"))
    return (
        forecast_log.join(F.broadcast(prev), "gameid", "left")
        .join(sold, ["cityid", "gameid"], "left")
        .withColumn("true_amount", F.when(matched, F.coalesce("actual", F.lit(0.0))).otherwise(F.col("true_amount")))
        .select(*cols)
    )


def attach_actuals(forecast_log: DataFrame, draw_sales: DataFrame) -> DataFrame:
    """(uuid, actual_amount): the actual sales of each logged forecast's draw or ISO week."""
    facts = sale_reports(draw_sales, "cityid", "gameid", "draw", "saletime", "amount").filter(
        F.col("cityid").isNotNull() & F.col("amount").isNotNull()
    )
    by_draw = facts.groupBy("cityid", "gameid", F.col("draw").alias("k_draw")).agg(F.sum("amount").cast("double").alias("a_draw"))
    by_week = facts.groupBy("cityid", "gameid", iso_week_id("saletime").alias("k_week")).agg(
        F.sum("amount").cast("double").alias("a_week")
    )
    log = forecast_log.select(
        "uuid", "period", "cityid", "gameid",
        F.when(F.col("period") == "draw", F.col("lotterynum")).alias("k_draw"),
        F.when(F.col("period") == "week", F.col("lotterynum")).alias("k_week"),
    )
    joined = log.join(by_draw, ["cityid", "gameid", "k_draw"], "left").join(by_week, ["cityid", "gameid", "k_week"], "left")
    actual = (
        F.when(F.col("period") == "draw", F.coalesce("a_draw", F.lit(0.0)))
        .when(F.col("period") == "week", F.coalesce("a_week", F.lit(0.0)))
    )
    return joined.select("uuid", actual.alias("actual_amount"))


def forecast_rmse(forecast_log: DataFrame) -> DataFrame:
    """RMSE of logged forecasts against recorded actuals per (period, method, day)."""
    f = F.col("forecast_amount")
    ok = F.col("true_amount").isNotNull() & f.isNotNull() & ~F.isnan(f) & (F.abs(f) != float("inf"))
    return (
        forecast_log.filter(ok)
        .groupBy("period", "method", F.to_date(F.substring("preds_time", 1, 10)).alias("pred_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(f - F.col("true_amount"), 2))).alias("rmse"))
    )


def method_choice(forecast_log: DataFrame) -> DataFrame:
    """Per period type, city and game, the errors of the ``arima`` and ``mean`` forecasts and
    the method with the smaller one (``mean`` if equal).

    Only periods that both methods forecast and whose actual sales are recorded (not 0)
    count; of repeated forecasts the newest does."""

    def finite(name: str) -> Column:
        return F.abs(name) < float("inf")  # false for NaN, which sorts above infinity

    key = ["period", "cityid", "gameid"]
    known = forecast_log.filter(
        F.col("method").isin("arima", "mean") & finite("forecast_amount") & finite("true_amount") & (F.col("true_amount") != 0)
    )
    newest = F.struct("preds_time", "uuid", F.pow(F.col("forecast_amount") - F.col("true_amount"), 2).alias("error"))
    errors = [F.max(F.when(F.col("method") == m, newest))["error"].alias(m) for m in ("arima", "mean")]
    both = known.groupBy(*key, "lotterynum").agg(*errors).filter(F.col("arima").isNotNull() & F.col("mean").isNotNull())
    rmse = [F.sqrt(F.avg(m)).alias(f"rmse_{m}") for m in ("arima", "mean")]
    best = F.when(F.col("rmse_arima") < F.col("rmse_mean"), "arima").otherwise("mean")
    return both.groupBy(*key).agg(F.count("*").alias("n_periods"), *rmse).withColumn("best_method", best)


# ---------------------------------------------------------------- calendar totals
def latest_draw_per_game(draw_sales: DataFrame) -> DataFrame:
    return (
        draw_sales.filter(F.col("gameid").isNotNull())
        .groupBy("gameid")
        .agg(
            F.max(draw_int("saledrawnumber")).alias("latest_draw"),
            F.max("saletime").alias("last_sale_day"),
            F.count_distinct("sale_id").alias("n_sales"),
        )
    )


def weekly_totals(draw_sales: DataFrame) -> DataFrame:
    """Totals per city, game and ISO week (Monday to Sunday)."""
    facts = sale_reports(draw_sales, "cityid", "gameid", "saletime", "amount").filter(F.col("cityid").isNotNull())
    week_start = F.date_trunc("week", F.col("saletime")).cast("date")
    return (
        facts.groupBy("cityid", "gameid", week_start.alias("week_start"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("n_sales"))
        .select(
            "cityid", "gameid", iso_week_id("week_start").alias("week_id"), "week_start",
            F.date_add("week_start", 6).alias("week_end"), "total", "n_sales",
        )
    )


def monthly_totals(draw_sales: DataFrame) -> DataFrame:
    """Totals per city, game and calendar month, with the number of selling days."""
    facts = sale_reports(draw_sales, "cityid", "gameid", "saletime", "amount").filter(F.col("cityid").isNotNull())
    month_start = F.trunc("saletime", "month")
    return (
        facts.groupBy("cityid", "gameid", month_start.alias("month_start"))
        .agg(
            F.sum("amount").cast("decimal(28,2)").alias("total"),
            F.count_distinct("saletime").alias("n_days"),
            F.count(F.lit(1)).alias("n_sales"),
        )
        .select("cityid", "gameid", month_id("month_start").alias("month_id"), "month_start", "total", "n_days", "n_sales")
    )


def _build_daily(draw_sales: DataFrame) -> DataFrame:
    facts = sale_reports(draw_sales, "cityid", "gameid", "saletime", "amount").filter(
        F.col("cityid").isNotNull() & F.col("amount").isNotNull()
    )
    return facts.groupBy("cityid", "gameid", "saletime").agg(F.sum("amount").cast("double").alias("total"))


def daily_totals(draw_sales: DataFrame) -> DataFrame:
    """(cityid, gameid, saletime, total) over reports with a city and an amount;
    materialised once per input (see ``plans.shared``)."""
    return once_per_input(draw_sales, "daily", _build_daily)


def weekly_run_rate(draw_sales: DataFrame) -> DataFrame:
    """Seven times the mean daily total over the days that had sales."""
    return daily_totals(draw_sales).groupBy("cityid", "gameid").agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg("total") * 7.0).alias("run_rate")
    )


def raw_sale_mean_fallback(draw_sales: DataFrame) -> DataFrame:
    """Mean single-report amount per city x game, falling back to the city's mean."""
    cells = sale_cells(draw_sales)
    mean = F.try_divide(F.sum("total"), F.sum("n_amounts"))
    game = cells.groupBy("cityid", "gameid").agg(mean.alias("game_mean"))
    city = cells.groupBy("cityid").agg(mean.alias("city_mean"))
    games = cells.select("gameid").filter(F.col("gameid").isNotNull()).distinct()
    keys = sales_cities(draw_sales).select(
        "cityid", F.explode(games.select(F.sort_array(F.collect_list("gameid"))).scalar()).alias("gameid")
    )
    return (
        keys.join(game, ["cityid", "gameid"], "left")
        .join(city, "cityid", "left")
        .select("cityid", "gameid", "game_mean", "city_mean", F.coalesce("game_mean", "city_mean").alias("mean_amount"))
    )


def weekly_panel(draw_sales: DataFrame, games: Sequence[str]) -> DataFrame:
    """``cityid, pos, week`` and one column per game with its weekly total: every city with
    sales and every ISO week from the first to the last sale, 0 without sales."""
    week = F.date_trunc("week", "saletime").cast("date")
    span = draw_sales.agg(F.min(week).alias("start"), F.max(week).alias("end"))
    weeks = span.select(F.sequence("start", "end", F.expr("INTERVAL 7 DAYS")))
    cities = sales_cities(draw_sales).select("cityid", F.posexplode(weeks.scalar()).alias("pos", "week"))
    totals = daily_totals(draw_sales).filter(F.col("gameid").isin(list(games))).groupBy("cityid", week.alias("week"))
    sums = totals.agg(*[F.sum(F.when(F.col("gameid") == g, F.col("total"))).alias(g) for g in games])
    joined = cities.join(sums, ["cityid", "week"], "left")
    return joined.select("cityid", "pos", "week", *[F.coalesce(g, F.lit(0.0)).alias(g) for g in games])


def weekly_pairs(draw_sales: DataFrame, first_game: str, second_game: str) -> DataFrame:
    """``cityid, pos, first, second``: the weekly totals of two games."""
    panel = weekly_panel(draw_sales, [first_game, second_game])
    return panel.select("cityid", "pos", F.col(first_game).alias("first"), F.col(second_game).alias("second"))


# --------------------------------------------------------------------- late loads
def late_sales(draw_sales: DataFrame, draw_calendar: DataFrame) -> DataFrame:
    """Reports and amount per game, draw and the draw that was open when the reports were
    loaded (null: none was). Of several open draws the greatest number counts."""
    reports = sale_reports(draw_sales, "gameid", "drawnumber", "loadtime", "amount").filter(F.col("drawnumber").isNotNull())
    # Reports loaded together share their open draw, so only their sums are joined.
    loads = reports.groupBy("gameid", "drawnumber", "loadtime").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    draws = draw_calendar.select("gameid", trim_ws("drawnumber").alias("open_draw"), "drawbegintime", "drawendtime")
    found = containing(loads, draws, ["gameid"], "loadtime", "drawbegintime", "drawendtime")
    last = found.groupBy("gameid", "drawnumber", "loadtime", "n", "amount").agg(F.max("open_draw").alias("open_draw"))
    sums = [F.sum("n").alias("n_reports"), F.sum("amount").cast("decimal(28,2)").alias("amount")]
    return last.groupBy("gameid", "drawnumber", "open_draw").agg(*sums)

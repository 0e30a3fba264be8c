"""Sales plans on small tables built here (made-up cities, games and draws)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lotsight.plans import sales

SALES_DDL = (
    "sale_id bigint, provinceid string, provincename string, cityid string, cityname string, terminal_id bigint, "
    "gameid string, gamename string, saledrawnumber string, saletime date, drawsaleamount decimal(18,2), loadtime timestamp_ntz"
)
CAL_DDL = "gameid string, drawnumber string, drawbegintime timestamp_ntz, drawendtime timestamp_ntz"


def sale(i, city, draw, amount, game="g1", province=" P1 "):
    day = dt.date(2025, 1, 1) + dt.timedelta(days=int(str(draw)[-3:]))
    amt = None if amount is None else Decimal(str(amount))
    return (i, "1", province, city, "C-" + str(city), 1, game, "Game", f" {draw} ", day, amt, dt.datetime(2025, 6, 1))


def calendar(game, draws, start=dt.datetime(2025, 1, 1)):
    rows = []
    for k, d in enumerate(draws):
        b = start + dt.timedelta(days=2 * k)
        rows.append((game, str(d), b, b + dt.timedelta(days=2)))
    return rows


def tables(spark, sales_rows, cal_rows):
    return spark.createDataFrame(sales_rows, SALES_DDL), spark.createDataFrame(cal_rows, CAL_DDL)


def test_gap_fill_alternating_offsets(spark):
    ds, cal = tables(
        spark,
        [sale(1, "c", 2025001, 10), sale(2, "c", 2025004, 30), sale(3, "c", 2025004, None), sale(2, "c", 2025004, 30)],
        calendar("g1", [2025001, 2025002, 2025003, 2025004, 2025005]),
    )
    out = sales.history_gap_fill(ds, cal, "2026-01-01 00:00:00", ["g1"], n=4).orderBy("slot").collect()
    assert [r.amount for r in out] == [10.0, 21.0, 19.0, 30.0]
    assert [r.filled for r in out] == [False, True, True, False]


def test_target_is_next_draw_at_boundaries(spark):
    cal_rows = calendar("g1", [2025001, 2025002])
    ds, cal = tables(spark, [sale(1, "c", 2025001, 5)], cal_rows)
    begin, end = cal_rows[0][2], cal_rows[0][3]
    for t in (begin, end):
        row = sales.draw_targets(ds, cal, t.strftime("%Y-%m-%d %H:%M:%S"), ["g1"]).first()
        assert row.is_open is False and row.target_draw == 2025002
    inside = (begin + dt.timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S")
    row = sales.draw_targets(ds, cal, inside, ["g1"]).first()
    assert row.is_open is True and row.target_draw == 2025001
    # No calendar row for the latest draw and nothing after it: latest + 1.
    ds2, cal2 = tables(spark, [sale(1, "c", 2025009, 5)], cal_rows)
    assert sales.draw_targets(ds2, cal2, inside, ["g1"]).first().target_draw == 2025010


def test_draw_order_crosses_year_boundary(spark):
    ds, cal = tables(spark, [sale(1, "c", 2024152, 5), sale(2, "c", 2025001, 7)], calendar("g1", [2024151, 2024152, 2025001, 2025002]))
    row = sales.draw_targets(ds, cal, "2030-01-01 00:00:00", ["g1"]).first()
    assert row.target_draw == 2025002
    hist = sales.draw_history_window(ds, cal, "2030-01-01 00:00:00", ["g1"], n=3).first()
    assert hist.history == [None, 5.0, 7.0] and hist.n_missing == 1


def _state_row(city, game, lotterynum, amounts, uuid="u1"):
    return (uuid, "draw", lotterynum, "2025-01-01 00:00:00", "P1", "1", "C", city, "Game", game, *amounts)


def test_roll_new_key_gets_baselines_and_is_idempotent(spark):
    draws = [2025001, 2025002, 2025003]
    ds, cal = tables(spark, [sale(1, "c", 2025001, 15), sale(2, "c", 2025002, 25)], calendar("g1", draws + [2025004]))
    as_of = "2030-01-01 00:00:00"
    empty = spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'lotterynum' else ('double' if c.startswith('amount') else 'string')}" for c in sales.STATE_COLUMNS))
    once = sales.roll_histories(empty, ds, cal, as_of, ["g1"])
    row = once.first()
    # Target 2025003 (the draw after the latest with sales); baseline 20; newest total 25.
    assert row.lotterynum == 2025003
    assert [row[f"amount{i}"] for i in range(1, 11)] == [20.0] * 9 + [25.0]
    twice = sales.roll_histories(once, ds, cal, as_of, ["g1"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_roll_shifts_by_positions_and_passes_other_games(spark):
    draws = [2025001, 2025002, 2025003, 2025004]
    ds, cal = tables(
        spark, [sale(1, "c", 2025001, 10), sale(2, "c", 2025002, 20), sale(3, "c", 2025003, 30)], calendar("g1", draws)
    )
    state = spark.createDataFrame(
        [_state_row("c", "g1", 2025002, [float(i) for i in range(1, 11)]), _state_row("c", "g9", 2025002, [1.0] * 10, "u9")],
        ", ".join(f"{c} {'int' if c == 'lotterynum' else ('double' if c.startswith('amount') else 'string')}" for c in sales.STATE_COLUMNS),
    )
    rolled = {r.gameid: r for r in sales.roll_histories(state, ds, cal, "2030-01-01 00:00:00", ["g1"]).collect()}
    g1 = rolled["g1"]
    # Target 2025004 is two positions after 2025002: two oldest slots drop, totals of 2025002 and 2025003 come in.
    assert g1.lotterynum == 2025004 and g1.uuid == "u1"
    assert [g1[f"amount{i}"] for i in range(1, 11)] == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 20.0, 30.0]
    assert rolled["g9"].lotterynum == 2025002 and rolled["g9"].amount1 == 1.0


def test_first_run_then_roll_changes_nothing(spark, small):
    from lotsight.sources import read_table

    ds, cal = read_table(spark, small, "draw_sales"), read_table(spark, small, "draw_calendar")
    as_of = "2026-06-30 21:00:00"
    first = sales.first_run_histories(ds, cal, as_of)
    rolled = sales.roll_histories(first, ds, cal, as_of)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, first.collect()))


def test_backfill_updates_only_matching_rows(spark, small):
    from lotsight.sources import read_table

    ds, cal, log = (read_table(spark, small, t) for t in ("draw_sales", "draw_calendar", "forecast_log"))
    out = sales.backfill_actuals(log, ds, cal, "2026-06-30 21:00:00")
    assert out.count() == log.count()
    changed = out.join(log.select("uuid", F.col("true_amount").alias("old")), "uuid").filter(
        ~F.col("true_amount").eqNullSafe(F.col("old"))
    )
    prev = sales.previous_draws(ds, cal, "2026-06-30 21:00:00").collect()
    allowed = {(r.gameid, r.prev_draw) for r in prev}
    assert all((r.gameid, r.lotterynum) in allowed and r.period == "draw" for r in changed.collect())


def test_roll_keeps_old_slots_for_a_city_without_sales(spark):
    draws = [2025001, 2025002, 2025003]
    ds, cal = tables(spark, [sale(1, "c", 2025001, 10), sale(2, "c", 2025002, 20)], calendar("g1", draws))
    state = spark.createDataFrame(
        [_state_row("gone", "g1", 2025002, [float(i) for i in range(1, 11)])],
        ", ".join(f"{c} {'int' if c == 'lotterynum' else ('double' if c.startswith('amount') else 'string')}" for c in sales.STATE_COLUMNS),
    )
    rolled = {r.cityid: r for r in sales.roll_histories(state, ds, cal, "2030-01-01 00:00:00", ["g1"]).collect()}
    gone = rolled["gone"]
    assert gone.lotterynum == 2025003
    assert [gone[f"amount{i}"] for i in range(1, 11)] == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, None]


def test_roll_equals_first_run_on_gap_free_data(spark):
    draws = list(range(2025001, 2025017))
    cal = calendar("g1", draws)
    sold = {d: 100 + 7 * (d % 100) for d in draws}

    def upto(last):
        rows = [sale(i, c, d, sold[d] + (5 if c == "c2" else 0)) for i, (c, d) in enumerate(
            [(c, d) for d in draws if d <= last for c in ("c1", "c2")])]
        return tables(spark, rows, cal)

    as_of = "2030-01-01 00:00:00"
    early_sales, cal_df = upto(2025012)
    late_sales, _ = upto(2025015)
    state = sales.first_run_histories(early_sales, cal_df, as_of, ["g1"])
    rolled = sales.roll_histories(state, late_sales, cal_df, as_of, ["g1"]).drop("uuid")
    fresh = sales.first_run_histories(late_sales, cal_df, as_of, ["g1"]).drop("uuid")
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, fresh.collect()))

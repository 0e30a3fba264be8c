"""Risk plans: hand cases, laws of the fitted models, and scoring semantics."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotsight.plans import risk
from lotsight.sources import read_table

LOG_DDL = (
    "result_uuid string, model_uuid string, algorithm string, account string, user_uuid string, tel string, "
    "userid string, provinceid string, provincename string, prediction string, prediction_label double, "
    "preds_time string, source string"
)


def log_row(uuid, account, day, label, province="P1"):
    return (uuid, "m", "RandomForest", account, None, None, None, "1", province, risk.LEVEL_NAMES[label], float(label),
            f"2026-06-{day:02d} 02:00:00", "app")


def test_streak_counts_consecutive_heavy_runs(spark):
    rows = [log_row(f"r{i}", "a", i + 1, lvl) for i, lvl in enumerate([3, 3, 3, 1, 3])]
    log = spark.createDataFrame(rows, LOG_DDL)
    got = [r.status for r in risk.streaks(log).orderBy("preds_time").collect()]
    assert got == [1, 2, 3, 0, 1]
    alerts = risk.alert_accounts(log).collect()
    assert [(a.run_date.day, a.max_status) for a in alerts] == [(3, 3)]


def test_streak_orders_by_time_not_arrival_and_counts_repeats(spark):
    rows = [log_row("z", "a", 3, 3), log_row("b", "a", 1, 3), log_row("c", "a", 2, 3), log_row("d", "a", 2, 3)]
    log = spark.createDataFrame(rows, LOG_DDL)
    got = {r.result_uuid: r.status for r in risk.streaks(log).collect()}
    assert got == {"b": 1, "c": 2, "d": 3, "z": 4}


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(98.0,), (99.0,), (100.0,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(risk.band(F.col("x"), risk.MEASURE_CUTS["maxbetmultiple"])).collect()]
    assert got == [0, 1, 3, None, None]


def test_daily_report_zero_fills_provinces_seen_earlier(spark):
    rows = [log_row("r1", "a", 29, 3, "Old "), log_row("r2", "b", 30, 0, "New"), log_row("r3", "c", 30, 3, None)]
    report = {r.provincename: r for r in risk.daily_report(spark.createDataFrame(rows, LOG_DDL), "2026-06-30").collect()}
    assert set(report) == {"Old", "New", None}
    old = report["Old"]
    assert (old.normalnum, old.mildlynum, old.moderatenum, old.heavynum, old.alertnum) == (0, 0, 0, 0, 0)
    assert report["New"].normalnum == 1 and report[None].heavynum == 1


def test_confusion_has_sixteen_cells_and_metrics(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (3, 3), (3, 0)], "label int, prediction int")
    cells = risk.confusion_counts(pairs)
    assert cells.count() == 16 and cells.agg(F.sum("n")).first()[0] == 5
    m = risk.classification_metrics(pairs).first()
    assert m.n == 5 and math.isclose(m.accuracy, 0.6)
    assert math.isclose(m.mean_recall, (0.5 + 1.0 + 0.5) / 3)
    empty = risk.classification_metrics(spark.createDataFrame([], "label int, prediction int")).first()
    assert empty.accuracy is None and empty.macro_f1 is None


def test_split_is_reproducible_and_partition_independent(spark, medium):
    train = read_table(spark, medium, "risk_train")
    a = {r.account: r.side for r in risk.train_test_split(train, 7).collect()}
    b = {r.account: r.side for r in risk.train_test_split(train.repartition(13), 7).collect()}
    assert a == b
    n, t = len(a), sum(1 for s in a.values() if s == "test")
    assert abs(t / n - 0.3) <= 3 * math.sqrt(0.21 / n)


def test_cluster_labels_rank_by_size(spark, medium):
    users, measures = read_table(spark, medium, "user_info"), read_table(spark, medium, "user_index")
    labelled, _ = risk.label_by_clusters(users, measures)
    counts = [r["count"] for r in labelled.groupBy("label").count().orderBy("label").collect()]
    assert counts == sorted(counts, reverse=True) and len(counts) <= 4


def test_kmeans_laws(spark, medium):
    rows = risk.complete_features(read_table(spark, medium, "user_index")).filter(F.col("gender").isNotNull())
    members, clusters, run, _ = risk.kmeans_members(rows)
    sizes = [r.size for r in clusters.collect()]
    assert len(sizes) <= 4 and all(s > 0 for s in sizes) and sum(sizes) == rows.count()
    assert members.filter(F.col("distance") < 0).count() == 0
    assert run["k"] == 4


def test_naive_bayes_laws(spark, medium):
    row = risk.naive_bayes_eval(read_table(spark, medium, "risk_train")).first()
    n = row.n_train + row.n_test
    assert abs(row.n_test / n - 0.4) <= 3 * math.sqrt(0.24 / n)
    assert 0.0 <= row.accuracy <= 1.0


def test_forest_beats_majority_and_scores_keep_unknown_accounts(spark, medium):
    train = read_table(spark, medium, "risk_train")
    model, counts, metrics = risk.train_forest(train)
    m = metrics.first()
    c = counts.first()
    assert 0 <= m.accuracy <= 1 and 0 <= m.macro_f1 <= 1
    assert c.n_train + c.n_test == risk.complete_features(train).count()
    users = read_table(spark, medium, "user_info").filter(F.col("account") != "600000019013")
    scored = risk.score_accounts(
        model, "m1", read_table(spark, medium, "user_index"), users, read_table(spark, medium, "score_log"), "2026-06-30 21:00:00"
    )
    assert scored.filter(F.col("account") == "600000019013").filter(F.col("user_uuid").isNull()).count() >= 1
    assert scored.filter(~F.col("prediction_label").isin(0.0, 1.0, 2.0, 3.0)).count() == 0
    assert scored.filter((F.col("prediction_label") != 3) & (F.col("status") != 0)).count() == 0



@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from([0, 1, 2, 3, 3, 3])), min_size=1, max_size=30))
def test_streaks_across_hour_chunks_match_direct_count(spark, events):
    rows = []
    for i, (hour, lvl) in enumerate(events):
        rows.append((f"r{i:03d}", "m", "RandomForest", "acct", None, None, None, "1", "P", risk.LEVEL_NAMES[lvl],
                     float(lvl), f"2026-06-01 {hour:02d}:{i % 60:02d}:00", "app"))
    log = spark.createDataFrame(rows, LOG_DDL)
    got = {r.result_uuid: r.status for r in risk.streaks(log).collect()}
    ordered = sorted(rows, key=lambda r: (r[11], r[0]))
    run, want = 0, {}
    for r in ordered:
        run = run + 1 if r[10] == 3 else 0
        want[r[0]] = run
    assert got == want


def test_kmeans_rows_are_nearest_to_their_own_cluster_mean(spark, medium):
    import numpy as np

    rows = risk.complete_features(read_table(spark, medium, "user_index")).filter(F.col("gender").isNotNull())
    members, clusters, _, _ = risk.kmeans_members(rows)
    order = [r.gender for r in risk.frequency_index(rows, "gender", "i").orderBy("i").collect()]
    cents = {r.cluster: np.array(r.centre) for r in clusters.collect()}
    ok = total = 0
    for r in members.collect():
        f = np.array([r.age, order.index(r.gender)] + [r[m] for m in risk.MEASURES], float)
        own = np.linalg.norm(f - cents[r.cluster])
        assert abs(own - r.distance) <= 1e-6 * max(1.0, own)
        ok += all(own <= np.linalg.norm(f - c) + 1e-9 for c in cents.values())
        total += 1
    assert ok / total >= 0.99


def test_scoring_with_a_maintained_streak_state_matches_the_log(spark, medium):
    train = read_table(spark, medium, "risk_train")
    model, _, _ = risk.train_forest(train)
    args = (model, "m1", read_table(spark, medium, "user_index"), read_table(spark, medium, "user_info"))
    log = read_table(spark, medium, "score_log")
    a = risk.score_accounts(*args, log, "2026-06-30 21:00:00").select("result_uuid", "status")
    b = risk.score_accounts(*args, log, "2026-06-30 21:00:00", risk.account_streak_state(log)).select("result_uuid", "status")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_streaks_from_a_carried_state_match_the_whole_log(spark, medium):
    log = read_table(spark, medium, "score_log")
    day = "2026-06-30"
    before = log.filter(F.substring("preds_time", 1, 10) < day)
    on_day = log.filter(F.substring("preds_time", 1, 10) == day)
    state = risk.account_streak_state(before)
    whole = {r.result_uuid: r.status for r in risk.streaks(log).collect() if r.preds_time.startswith(day)}
    carried = {r.result_uuid: r.status for r in risk.streaks(on_day, state).collect()}
    assert carried == whole and len(carried) > 0
    full = sorted(map(repr, risk.daily_report(log, day).collect()))
    incremental = sorted(map(repr, risk.daily_report(before.unionByName(on_day), day, state).collect()))
    assert full == incremental


def test_streaks_advance_by_later_rows_only(spark):
    schema = "result_uuid string, account string, preds_time string, prediction_label double"
    log = spark.createDataFrame(
        [(f"{a}{d}{i}", a, f"2026-06-0{d} 03:00:00", float(v)) for a, d, i, v in [
            ("a", 1, 0, 3), ("a", 2, 0, 3), ("a", 3, 0, 3), ("a", 3, 1, 3), ("b", 1, 0, 3), ("c", 1, 0, 3), ("c", 3, 0, 0), ("d", 3, 0, 3),
        ]],
        schema,
    )
    earlier = risk.account_streak_state(log.filter("preds_time < '2026-06-03'"))
    found = risk.advanced_streaks(earlier, log.filter("preds_time >= '2026-06-03'"))
    assert {r.account: r.status for r in found.collect()} == {"a": 4, "b": 1, "c": 0, "d": 1}

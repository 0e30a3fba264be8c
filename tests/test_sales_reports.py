"""Late loads, interval joins, the clean table after loads and the user export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lotsight.operators.intervals import containing
from lotsight.plans import risk
from lotsight.sources import read_table


def test_points_find_intervals_of_any_length(spark):
    day = dt.datetime(2025, 3, 1)
    at = lambda seconds: day + dt.timedelta(seconds=seconds)
    spans = [(0, 10), (3, 4), (9, 100_000), (-5_000_000, 40), (20, 20), (50, 30), (0, 10)]
    intervals = [("g", n, at(a), at(b)) for n, (a, b) in enumerate(spans)] + [("g", 90, at(0), None), ("h", 91, at(0), at(99))]
    points = [("g", s) for s in (-9_000_000, -1, 0, 3, 4, 9, 10, 20, 45, 99_999, 100_000)]
    frame = spark.createDataFrame([(g, s, at(s)) for g, s in points], "g string, s long, t timestamp_ntz")
    known = spark.createDataFrame(intervals, "g string, n long, a timestamp_ntz, b timestamp_ntz")
    found = containing(frame, known, ["g"], "t", "a", "b")
    got = {(r.s, r.n) for r in found.collect() if r.n is not None}
    assert got == {(s, n) for _, s in points for n, (a, b) in enumerate(spans) if a < s < b}
    assert {r.s for r in found.collect()} == {s for _, s in points}
    assert {r.n for r in containing(frame, known.limit(0), ["g"], "t", "a", "b").collect()} == {None}


def test_accounts_of_unknown_gender_get_no_score(spark, small):
    train, index = read_table(spark, small, "risk_train"), read_table(spark, small, "user_index")
    model, counts, _ = risk.train_forest(train)
    known = set(model.stages[0].labels)
    odd = index.limit(3).withColumn("gender", F.lit("never seen")).withColumn("account", F.concat(F.lit("odd"), "account"))
    users, log = read_table(spark, small, "user_info"), read_table(spark, small, "score_log")
    scored = risk.score_accounts(model, "m", index.unionByName(odd), users, log, "2026-06-30 21:00:00")
    accounts = {r.account for r in scored.select("account").collect()}
    want = {r.account for r in risk.complete_features(index).filter(F.col("gender").isin(list(known))).collect()}
    assert accounts == want

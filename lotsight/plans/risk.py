"""Player-risk plans: measures -> labels -> classifier -> scores -> streaks -> reports.

Accounts, measures and scoring logs grow with the data; every plan here is a join,
an aggregation or a window keyed by account, so each scales with the number of
accounts. Only results bounded by the problem's structure are ever gathered into
one place: the four risk levels, a handful of gender or city-type values, the
k cluster centres and one model's metadata.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.functions import hex_id, model_number, seeded_uniform, trim_ws
from lotsight.sources.tables import MEASURES

# Risk levels and their names as stored in the scoring log.
LEVEL_NAMES = {0: "正常", 1: "轻度沉迷", 2: "中度沉迷", 3: "重度沉迷"}
HEAVY = 3

# Registry values: classifier model type, clustering model type, automatic run.
CLASSIFIER_TYPE = "分类模型"
CLUSTERING_TYPE = "聚类模型"
AUTO_RUN = "自动运行"

# Right-closed band cut points (c1, c2, c3) per behaviour measure: the level is 0
# when x <= c1, 1 when x <= c2, 2 when x <= c3, otherwise 3.
MEASURE_CUTS = {
    "avgdailyvisit": (2.1, 2.2, 2.3),
    "avgdailyvisittime": (400, 450, 500),
    "ratioofvisitwith3page": (0.13, 0.17, 0.21),
    "avgdailyvisitsatworktime": (0.09, 0.12, 0.15),
    "avgdailyvisitsatofftime": (0.27, 0.31, 0.37),
    "avgdailymoney": (2300, 2900, 3400),
    "avgweekvisitsatofftime": (1.4, 1.7, 2),
    "maxdailymoney": (12000, 16000, 20000),
    "avgbetmultiple": (32, 37, 40),
    "maxbetmultiple": (98, 99, 99),
    "avgweekbuycount": (7.8, 13, 14.5),
}

FEATURES = ["age", "Indexed_gender"] + MEASURES
TRAIN_COLUMNS = ["account", "age", "gender", "provinceid", "provincename", "cityname", "citytype"] + MEASURES + ["label"]


def _ok(c: str) -> Column:
    col = F.col(c)
    if c == "age":
        return col.isNotNull()
    return col.isNotNull() & ~F.isnan(col)


def complete_features(df: DataFrame, nonnegative: bool = False) -> DataFrame:
    """Rows whose age and eleven measures are all present (no null, no NaN)."""
    cond = F.lit(True)
    for c in ["age"] + MEASURES:
        cond = cond & _ok(c)
        if nonnegative:
            cond = cond & (F.col(c) >= 0)
    return df.filter(cond)


# ------------------------------------------------------------------------ bands
def band(x: Column, cuts) -> Column:
    c1, c2, c3 = cuts
    valid = x.isNotNull() & ~F.isnan(x)
    level = F.when(x <= c1, 0).when(x <= c2, 1).when(x <= c3, 2).otherwise(3)
    return F.when(valid, level).cast("int")


def measure_bands(user_index: DataFrame, cuts=MEASURE_CUTS) -> DataFrame:
    return user_index.select("account", *[band(F.col(m), cuts[m]).alias(f"{m}_band") for m in MEASURES])


def label_by_rules(users: DataFrame, measures: DataFrame, seed: int = 42, cuts=MEASURE_CUTS) -> DataFrame:
    """Training rows labelled with the band of one banded measure, chosen per account
    by a seeded pseudo-random value."""
    joined = join_accounts(users, measures)
    bands = F.filter(F.array(*[band(F.col(m), cuts[m]) for m in MEASURES]), lambda b: b.isNotNull())
    pick = F.floor(seeded_uniform(seed, "account") * F.size(bands))
    label = F.when(F.size(bands) > 0, F.element_at(bands, (pick + 1).cast("int")))
    return joined.withColumn("label", label.cast("int")).select(*TRAIN_COLUMNS)


def join_accounts(users: DataFrame, measures: DataFrame) -> DataFrame:
    """Inner join on account, gender and city type, all exactly equal."""
    u = users.select("account", "gender", "citytype", "provinceid", "provincename", "cityname")
    return measures.join(u, ["account", "gender", "citytype"], "inner").select(*TRAIN_COLUMNS[:-1])


# ----------------------------------------------------------------- indexing
def frequency_index(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Distinct values by descending frequency (ties by code point): n and index.

    The ranking runs over the distinct values only, a handful of rows."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.withColumn(index_col, (F.row_number().over(w) - 1).cast("int"))


def gender_index(user_index: DataFrame) -> DataFrame:
    return frequency_index(user_index, "gender", "gender_index").select("gender", "n", "gender_index")


def citytype_one_hot(user_index: DataFrame) -> DataFrame:
    idx = frequency_index(user_index, "citytype", "citytype_index")
    k = F.count(F.lit(1)).over(Window.partitionBy())
    idx = idx.withColumn("_k", k)
    i = F.col("citytype_index")
    vec = F.when(
        F.col("_k") > 1,
        F.transform(F.sequence(F.lit(0), F.col("_k") - 2), lambda j: F.when(j == i, 1.0).otherwise(0.0)),
    ).otherwise(F.array().cast("array<double>"))
    return idx.select("citytype", "n", "citytype_index", vec.alias("citytype_vec"))


def _indexer(unseen: str = "skip") -> StringIndexer:
    """``unseen`` says what becomes of rows whose gender the fit did not see: ``skip`` or
    ``keep`` (one more index for all of them)."""
    return StringIndexer(inputCol="gender", outputCol="Indexed_gender", stringOrderType="frequencyDesc", handleInvalid=unseen)


def _assembler(out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol=out)


def scaled_features(train: DataFrame) -> DataFrame:
    """Thirteen features per account rescaled to [0, 1] (0.5 for a constant feature)."""
    rows = complete_features(train)
    pipe = Pipeline(stages=[_indexer(), _assembler("raw"), MinMaxScaler(inputCol="raw", outputCol="scaled")])
    model = pipe.fit(rows)
    return model.transform(rows).select("account", vector_to_array("scaled").alias("features"))


# ------------------------------------------------------------------- splits
def split_side(key: Column, seed: int, test_fraction: float) -> Column:
    """'test' or 'train' from a seeded hash of the key: independent of partitioning."""
    return F.when(seeded_uniform(seed, key) < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    return df.select("account", split_side(F.col("account"), seed, test_fraction).alias("side"))


# ------------------------------------------------------------------ metrics
def confusion_counts(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """All 16 (label, prediction) cells of levels 0..3 with their pair counts."""
    spark = pairs.sparkSession
    cells = spark.range(16).select((F.col("id") / 4).cast("int").alias("label"), (F.col("id") % 4).cast("int").alias("prediction"))
    counts = pairs.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return cells.join(counts, ["label", "prediction"], "left").select("label", "prediction", F.coalesce("n", F.lit(0)).alias("n"))


def classification_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, mean recall (over present labels), their harmonic mean and macro F1
    (over classes present as label or prediction); one row, nulls when empty."""
    lab, pred = F.col(label).cast("int"), F.col(prediction).cast("int")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.when(lab == pred, 1).otherwise(0)).alias("correct")]
    for c in range(4):
        aggs += [
            F.sum(F.when(lab == c, 1).otherwise(0)).alias(f"a{c}"),
            F.sum(F.when(pred == c, 1).otherwise(0)).alias(f"p{c}"),
            F.sum(F.when((lab == c) & (pred == c), 1).otherwise(0)).alias(f"t{c}"),
        ]
    s = pairs.agg(*aggs)
    n = F.col("n")
    acc = F.when(n > 0, F.col("correct") / n)
    recalls = [F.when(F.col(f"a{c}") > 0, F.col(f"t{c}") / F.col(f"a{c}")) for c in range(4)]
    present = sum((F.when(F.col(f"a{c}") > 0, 1).otherwise(0) for c in range(4)), F.lit(0))
    mean_recall = F.when(present > 0, sum((F.coalesce(r, F.lit(0.0)) for r in recalls), F.lit(0.0)) / present)
    f1s, seen = [], []
    for c in range(4):
        prec = F.when(F.col(f"p{c}") > 0, F.col(f"t{c}") / F.col(f"p{c}")).otherwise(0.0)
        rec = F.when(F.col(f"a{c}") > 0, F.col(f"t{c}") / F.col(f"a{c}")).otherwise(0.0)
        f1s.append(F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0))
        seen.append(F.when((F.col(f"a{c}") > 0) | (F.col(f"p{c}") > 0), 1).otherwise(0))
    n_seen = sum(seen, F.lit(0))
    macro = F.when(n_seen > 0, sum((F.when(sn == 1, f) .otherwise(0.0) for sn, f in zip(seen, f1s)), F.lit(0.0)) / n_seen)
    out = s.select(n.alias("n"), acc.alias("accuracy"), mean_recall.alias("mean_recall"), macro.alias("macro_f1"))
    hmean = F.when(
        F.col("accuracy").isNotNull() & F.col("mean_recall").isNotNull(),
        F.when(F.col("accuracy") + F.col("mean_recall") > 0,
               2 * F.col("accuracy") * F.col("mean_recall") / (F.col("accuracy") + F.col("mean_recall"))).otherwise(0.0),
    )
    return out.select(
        F.col("n").cast("long").alias("n"), "accuracy", "mean_recall", hmean.alias("accuracy_recall_hmean"),
        F.when(F.col("n") > 0, F.col("macro_f1")).alias("macro_f1"),
    )


# --------------------------------------------------------------- score logs
def _ts_of(preds_time: str = "preds_time") -> Column:
    return F.to_timestamp(F.col(preds_time), "yyyy-MM-dd HH:mm:ss")


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Each account's row with the greatest (preds_time, result_uuid)."""
    cols = [c for c in score_log.columns if c != "account"]
    latest = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("_u"), *[F.col(c) for c in cols]))
    return score_log.groupBy("account").agg(latest.alias("r")).select("account", *[F.col(f"r.{c}").alias(c) for c in cols])


def scored_pairs(score_log: DataFrame, risk_train: DataFrame) -> DataFrame:
    latest = latest_scores(score_log).select("account", F.col("prediction_label").cast("int").alias("prediction"))
    return latest.join(risk_train.select("account", "label"), "account", "inner")


def streaks(score_log: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Status of every log row: consecutive heavy results of its account so far.

    ``initial`` (account, status) is the run each account carries into these rows,
    for example a maintained state as of just before them; accounts without a row
    there start at 0. With it, a daily job needs only that day's rows.

    Rows of an account are ordered by (preds_time, result_uuid). The scan is split in
    two levels so that no task ever holds all rows of one account, however many it
    has: rows are windowed within (account, hour) chunks, and only one small summary
    row per chunk is scanned per account to carry a run across chunk boundaries.

    Within a chunk, a running count of non-heavy rows splits the rows into runs and a
    row's local status is the number of heavy rows so far in its run. A chunk's exit
    run is its last row's local status, or the entry run plus its size when every row
    is heavy; the entry run of a chunk is the previous chunk's exit run. Rows in the
    leading heavy run of a chunk add the entry run to their local status.
    """
    rows = _runs_in_hours(score_log)
    entries = _runs_over_hours(_hour_summaries(rows), initial).select(*_HOUR, "_entry")
    heavy = F.col("prediction_label") == HEAVY
    status = F.when(heavy & (F.col("_breaks") == 0), F.col("_local") + F.col("_entry")).otherwise(F.col("_local"))
    out = rows.join(entries, _HOUR).withColumn("status", status.cast("int"))
    return out.drop("_chunk", "_breaks", "_local", "_entry")


_HOUR = ["account", "_chunk"]


def _runs_in_hours(score_log: DataFrame) -> DataFrame:
    """Rows with their hour, the non-heavy rows so far in it and the length of their run."""
    order = [_ts_of(), F.col("result_uuid")]
    heavy = F.col("prediction_label") == HEAVY
    chunk = _HOUR
    running = (Window.unboundedPreceding, Window.currentRow)
    rows = score_log.withColumn("_chunk", F.date_trunc("hour", _ts_of()))
    w_rows = Window.partitionBy(*chunk).orderBy(*order).rowsBetween(*running)
    rows = rows.withColumn("_breaks", F.sum(F.when(heavy, 0).otherwise(1)).over(w_rows))
    w_run = Window.partitionBy(*chunk, "_breaks").orderBy(*order).rowsBetween(*running)
    return rows.withColumn("_local", F.sum(F.when(heavy, 1).otherwise(0)).over(w_run))


def _hour_summaries(rows: DataFrame) -> DataFrame:
    """Per account and hour: rows, non-heavy rows, the last row and the run that ends in it."""
    last = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("u"), "preds_time", F.col("_local").alias("v")))
    chunks = rows.groupBy(*_HOUR).agg(F.count(F.lit(1)).alias("_n"), F.max("_breaks").alias("_nb"), last.alias("_last"))
    return chunks.select(
        *_HOUR, "_n", "_nb", F.col("_last.v").alias("_trailing"), F.col("_last.preds_time").alias("last_preds_time"),
        F.col("_last.u").alias("last_result_uuid"),
    )


def hour_summaries(score_log: DataFrame) -> DataFrame:
    """What each account's streak needs to know of every hour. A late row changes only the
    summary of its own hour."""
    return _hour_summaries(_runs_in_hours(score_log))


def streak_state_from_hours(summaries: DataFrame) -> DataFrame:
    """The state of :func:`account_streak_state` from all :func:`hour_summaries`."""
    newest = F.max(F.struct("_chunk", "last_preds_time", "last_result_uuid", F.col("_exit").cast("int").alias("status")))
    found = _runs_over_hours(summaries).groupBy("account").agg(newest.alias("r"))
    return found.select("account", "r.last_preds_time", "r.last_result_uuid", "r.status")


def _runs_over_hours(chunks: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Hour summaries with the run that enters and the run that leaves each hour."""
    running = (Window.unboundedPreceding, Window.currentRow)
    # One row per (account, hour): windows over them are bounded by the number of hours.
    w_acc = Window.partitionBy("account").orderBy("_chunk")
    chunks = chunks.withColumn("_all_heavy", F.col("_nb") == 0).withColumn(
        "_group", F.sum(F.when(F.col("_all_heavy"), 0).otherwise(1)).over(w_acc.rowsBetween(*running))
    )
    if initial is not None:
        chunks = chunks.join(initial.select("account", F.col("status").alias("_initial")), "account", "left")
    else:
        chunks = chunks.withColumn("_initial", F.lit(None).cast("int"))
    start = F.coalesce(F.col("_initial"), F.lit(0))
    w_group = Window.partitionBy("account", "_group").orderBy("_chunk").rowsBetween(*running)
    base = F.first(F.when(~F.col("_all_heavy"), F.col("_trailing")), ignorenulls=True).over(w_group)
    before_any_break = F.when(F.col("_group") == 0, start)
    exit_run = F.coalesce(base, before_any_break, F.lit(0)) + F.sum(
        F.when(F.col("_all_heavy"), F.col("_n")).otherwise(0)
    ).over(w_group)
    chunks = chunks.withColumn("_exit", exit_run)
    return chunks.withColumn("_entry", F.coalesce(F.lag("_exit").over(w_acc), start))


def last_status(score_log: DataFrame) -> DataFrame:
    """(account, status) of each account's newest log row."""
    s = streaks(score_log)
    picked = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("_u"), F.col("status")))
    return s.groupBy("account").agg(picked["status"].alias("previous"))


def account_streak_state(score_log: DataFrame) -> DataFrame:
    """Per account: its newest row by (preds_time, result_uuid) and that row's status."""
    s = streaks(score_log)
    newest = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("_u"), "preds_time", "result_uuid", "status"))
    return s.groupBy("account").agg(newest.alias("r")).select(
        "account", F.col("r.preds_time").alias("last_preds_time"), F.col("r.result_uuid").alias("last_result_uuid"),
        F.col("r.status").alias("status"),
    )


def advanced_streaks(state: DataFrame, rows: DataFrame) -> DataFrame:
    """(account, status) after ``rows``, which are all later than those that gave ``state``."""
    later = streaks(rows, state)
    newest = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("_u"), F.col("status")))
    later = later.groupBy("account").agg(newest["status"].alias("_later"))
    known = state.select("account", "status").join(later, "account", "full")
    return known.select("account", F.coalesce("_later", "status").alias("status"))


def alert_accounts(score_log: DataFrame) -> DataFrame:
    s = streaks(score_log).withColumn("run_date", F.to_date(F.substring("preds_time", 1, 10)))
    newest = F.max(F.struct(_ts_of().alias("_t"), F.col("result_uuid").alias("_u"), trim_ws("provincename").alias("p")))
    out = s.groupBy("account", "run_date").agg(
        F.max(F.when(F.col("status") > 2, F.col("status"))).alias("max_status"), newest["p"].alias("provincename")
    )
    return out.filter(F.col("max_status").isNotNull())


def _level_counts(day_filter: Column | None = None) -> list[Column]:
    names = ["normalnum", "mildlynum", "moderatenum", "heavynum"]
    out = []
    for lvl, nm in zip(range(4), names):
        cond = F.col("prediction") == LEVEL_NAMES[lvl]
        if day_filter is not None:
            cond = cond & day_filter
        out.append(F.count_if(cond).alias(nm))
    return out


def levels_by_day(score_log: DataFrame) -> DataFrame:
    df = score_log.withColumn("run_date", F.to_date(F.substring("preds_time", 1, 10))).withColumn(
        "provincename", trim_ws("provincename")
    )
    return df.groupBy("run_date", "provincename").agg(*_level_counts())


def daily_report(score_log: DataFrame, day: str, streak_state: DataFrame | None = None) -> DataFrame:
    """One row per province ever seen: level counts and alerts of ``day``, zero-filled.

    Statuses come from the whole log, or - when ``streak_state`` (account, status) as
    of just before ``day`` is given - from that state and the day's rows only, which
    keeps a daily run proportional to one day of results."""
    if streak_state is None:
        statuses = streaks(score_log)
    else:
        on_day_rows = score_log.filter(F.substring("preds_time", 1, 10) == day)
        statuses = streaks(on_day_rows, streak_state).unionByName(
            score_log.filter(F.substring("preds_time", 1, 10) != day).withColumn("status", F.lit(0))
        )
    s = statuses.withColumn("provincename", trim_ws("provincename"))
    on_day = F.substring("preds_time", 1, 10) == day
    pid = F.min(F.when(F.col("provinceid").isNotNull(), F.struct("result_uuid", "provinceid")))
    out = s.groupBy("provincename").agg(
        pid["provinceid"].alias("provinceid"),
        *_level_counts(on_day),
        F.count_if(on_day & (F.col("status") > 2)).alias("alertnum"),
    )
    run_date = F.to_date(F.lit(day))
    return out.select(
        hex_id(F.lit(day), "provincename").alias("uuid"), run_date.alias("run_date"), "provinceid", "provincename",
        "normalnum", "mildlynum", "moderatenum", "heavynum", "alertnum",
    )


def report_counts(statuses: DataFrame) -> DataFrame:
    """Per day and province of scoring results with their ``status``: the number in each
    level, the alerts, and ``place``, the province id of the smallest ``result_uuid``."""
    place = F.min(F.when(F.col("provinceid").isNotNull(), F.struct("result_uuid", "provinceid")))
    days = statuses.withColumn("run_date", F.to_date(F.substring("preds_time", 1, 10)))
    return days.groupBy("run_date", trim_ws("provincename").alias("provincename")).agg(
        *_level_counts(), F.count_if(F.col("status") > 2).alias("alertnum"), place.alias("place")
    )


def all_days_report(counts: DataFrame) -> DataFrame:
    """The daily report of every day, from ``report_counts`` of parts of the log, added up:
    one row per day and province ever seen, zero-filled."""
    numbers = ["normalnum", "mildlynum", "moderatenum", "heavynum", "alertnum"]
    days = counts.filter("run_date is not null").groupBy("run_date", "provincename").agg(*[F.sum(n).alias(n) for n in numbers])
    places = counts.groupBy("provincename").agg(F.min("place")["provinceid"].alias("provinceid"))
    # One array of all provinces, whose number has nothing to do with the log's size.
    provinces = places.select(F.collect_list(F.struct("provinceid", "provincename"))).scalar()
    grid = days.select("run_date").distinct().select("run_date", F.inline(provinces))
    same = (F.col("g.run_date") == F.col("d.run_date")) & F.col("g.provincename").eqNullSafe(F.col("d.provincename"))
    filled = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers]
    return grid.alias("g").join(days.alias("d"), same, "left").select("g.run_date", "g.provinceid", "g.provincename", *filled)


# ----------------------------------------------------------------- profiles
def profile_merge(user_info: DataFrame, user_index: DataFrame) -> DataFrame:
    m = user_index.select("account", "age", *MEASURES)
    return user_info.join(m, "account", "left").select(*user_info.columns, "age", *MEASURES)


def enrich_latest(score_log: DataFrame, user_info: DataFrame) -> DataFrame:
    latest = latest_scores(score_log).select("account", "result_uuid", "prediction", "prediction_label")
    users = user_info.select(
        "account", F.col("uuid").alias("user_uuid"), "tel", "userid", "source", "provinceid", "provincename", "cityname"
    )
    return latest.join(users, "account", "left")


# ------------------------------------------------------------ clustering
def kmeans_members(rows: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40, tol: float = 1e-4):
    """Cluster rows on the thirteen raw features. Returns (members, clusters, run, index):
    members (account, cluster, distance to its cluster's mean), clusters (cluster,
    size, centre), the run's parameters, and the fitted gender index."""
    indexer = _indexer().fit(rows)
    assembled = _assembler().transform(indexer.transform(rows))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster")
    model = km.fit(assembled)
    pred = model.transform(assembled).withColumn("fv", vector_to_array("features"))
    dims = len(FEATURES)
    centres = pred.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(F.col("fv")[i]).alias(f"c{i}") for i in range(dims)]
    )
    # k rows: bounded by the number of clusters.
    joined = pred.join(F.broadcast(centres), "cluster")
    dist = F.sqrt(sum(((F.col("fv")[i] - F.col(f"c{i}")) ** 2 for i in range(dims)), F.lit(0.0)))
    members = joined.select(*[c for c in rows.columns], F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
    clusters = centres.select(
        F.col("cluster").cast("int").alias("cluster"), "size", F.array(*[F.col(f"c{i}") for i in range(dims)]).alias("centre")
    )
    summary = model.summary
    run = {"k": k, "iterations": summary.numIter, "tolerance": tol, "seed": seed}
    return members, clusters, run, indexer


def label_by_clusters(users: DataFrame, measures: DataFrame, k: int = 4, seed: int = 7):
    """Training rows labelled by cluster size rank, the largest cluster 0 (normal), and the
    gender index that scoring needs."""
    joined = complete_features(join_accounts(users, measures))
    members, clusters, _, indexer = kmeans_members(joined, k, seed)
    w = Window.orderBy(F.col("size").desc(), F.col("cluster").asc())
    ranks = clusters.select("cluster", (F.row_number().over(w) - 1).cast("int").alias("label"))
    # k rows: bounded by the number of clusters.
    labelled = members.join(F.broadcast(ranks), "cluster")
    return labelled.select(*TRAIN_COLUMNS), indexer


# --------------------------------------------------------------- classifiers
def naive_bayes_eval(risk_train: DataFrame, seed: int = 11, test_fraction: float = 0.4) -> DataFrame:
    rows = complete_features(risk_train, nonnegative=True).withColumn("side", split_side(F.col("account"), seed, test_fraction))
    train, test = rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "test")
    pipe = Pipeline(stages=[_indexer("keep"), _assembler(), NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="label")])
    model = pipe.fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"))
    counts = rows.agg(F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "test").alias("n_test"))
    return counts.select(
        "n_train", "n_test", acc.select(F.coalesce(F.col("accuracy"), F.lit(0.0))).scalar().alias("accuracy")
    )


def random_forest_pipeline(seed: int = 42, num_trees: int = 3, max_depth: int = 4, max_bins: int = 32) -> Pipeline:
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="scaled", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", featureSubsetStrategy="auto", seed=seed,
    )
    return Pipeline(stages=[_indexer("keep"), _assembler("raw"), MinMaxScaler(inputCol="raw", outputCol="scaled"), forest])


def train_forest(risk_train: DataFrame, seed: int = 42, test_fraction: float = 0.3):
    """Split first, fit the pipeline on the training part, evaluate on the rest.

    Returns (model, metrics row DataFrame with n_train and n_test)."""
    rows = complete_features(risk_train).withColumn("side", split_side(F.col("account"), seed, test_fraction))
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    model = random_forest_pipeline(seed).fit(train)
    scored = model.transform(test).select("label", "prediction")
    metrics = classification_metrics(scored)
    counts = rows.agg(F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "test").alias("n_test"))
    return model, counts, metrics


def model_numbers(model_runs: DataFrame) -> DataFrame:
    """Model number, day, serial and run time of every classifier training run."""
    runs = model_runs.filter(F.col("model_type") == CLASSIFIER_TYPE).withColumn("run_day", F.to_date("start_time"))
    w = Window.partitionBy("run_day").orderBy("start_time", "model_record_uuid")
    runs = runs.withColumn("serial", F.row_number().over(w).cast("int"))
    take = F.when(
        F.col("end_time").isNotNull(),
        F.timestamp_diff("MILLISECOND", F.col("start_time"), F.col("end_time")),
    ).cast("long")
    return runs.select(
        "model_record_uuid", "run_day", "serial", model_number(F.col("algorithm"), F.col("run_day"), F.col("serial")).alias("modelnumber"),
        take.alias("take_time"),
    )


def latest_model(model_runs: DataFrame, algorithm: str = "RandomForest") -> DataFrame:
    """The newest finished run of an algorithm (ties: greatest id); at most one row."""
    return (
        model_runs.filter((F.col("algorithm") == algorithm) & F.col("end_time").isNotNull())
        .orderBy(F.col("start_time").desc(), F.col("model_record_uuid").desc())
        .limit(1)
        .select("model_record_uuid", "algorithm", "model_file_path", "start_time")
    )


def score_accounts(
    model: PipelineModel,
    model_uuid: str,
    user_index: DataFrame,
    user_info: DataFrame,
    score_log: DataFrame,
    as_of: str,
    streak_state: DataFrame | None = None,
) -> DataFrame:
    """Score measures with a fitted pipeline, add account details (keeping unknown
    accounts), and carry each account's heavy streak forward.

    The previous streak comes from ``streak_state`` (account, status), one row per
    account as kept by the streaming streak flow, when given; otherwise it is
    recomputed from the whole scoring log. Accounts whose gender the model never saw in
    training get no score."""
    rows = complete_features(user_index).filter(F.col("gender").isin(list(model.stages[0].labels)))
    scored = model.transform(rows).select("account", "age", *MEASURES, F.col("prediction").cast("double").alias("prediction_label"))
    names = F.create_map(*[x for lvl, nm in LEVEL_NAMES.items() for x in (F.lit(float(lvl)), F.lit(nm))])
    users = user_info.select(
        "account", F.col("uuid").alias("user_uuid"), "tel", "userid", "provinceid", "provincename", "source"
    )
    if streak_state is not None:
        prev = streak_state.select("account", F.col("status").alias("previous"))
    else:
        prev = last_status(score_log)
    out = (
        users.join(scored, "account", "right")
        .join(prev, "account", "left")
        .withColumn("prediction", names[F.col("prediction_label")])
        .withColumn(
            "status",
            F.when(F.col("prediction_label") == HEAVY, F.coalesce("previous", F.lit(0)) + 1).otherwise(0).cast("int"),
        )
        .withColumn("preds_time", F.lit(as_of))
        .withColumn("model_uuid", F.lit(model_uuid))
        .withColumn("algorithm", F.lit("RandomForest"))
    )
    key = hex_id("model_uuid", "preds_time", "account", "user_uuid", "age", *MEASURES)
    same = Window.partitionBy("_key").orderBy("_key")  # repeated rows get ids of their own
    out = out.withColumn("_key", key).withColumn("result_uuid", hex_id("_key", F.row_number().over(same)))
    return out.select(
        "result_uuid", "model_uuid", "algorithm", "account", "user_uuid", "tel", "userid", "provinceid",
        "provincename", "prediction", "prediction_label", "preds_time", "status", "source",
    )

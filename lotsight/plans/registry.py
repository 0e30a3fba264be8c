"""Model registry: train-and-register runs, model numbers and model resolution.

The registry is a table of training runs. Runs this library makes are appended to
the store's own registry table; resolution considers them together with an
existing registry table, and only runs whose saved model can be loaded.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.functions import model_number
from lotsight.plans import risk
from lotsight.sources import TableStore

REGISTRY_COLUMNS = [
    "model_record_uuid", "model_type", "algorithm", "num_trees", "max_depth", "runtype", "runuser",
    "start_time", "end_time", "model_file_path",
]


def registry(store: TableStore, model_runs: DataFrame) -> DataFrame:
    own = store.read_appended("model_runs")
    if own is None:
        return model_runs.select(*REGISTRY_COLUMNS)
    return model_runs.select(*REGISTRY_COLUMNS).unionByName(own.select(*REGISTRY_COLUMNS))


def train_and_register(
    spark: SparkSession, store: TableStore, risk_train: DataFrame, model_runs: DataFrame, as_of: str, seed: int
) -> DataFrame:
    """Split, fit, evaluate, save the pipeline and append a registry row.

    The run's logical start is ``as_of``; its end adds the measured training time.
    Returns one row: id, model number, split sizes and metrics (also stored)."""
    started = time.time()
    model, counts, metrics = risk.train_forest(risk_train, seed)
    run_id = hashlib.md5("\u0001".join(["RandomForest", as_of, str(seed)]).encode()).hexdigest()
    # A fresh folder per attempt; the registry row points at the one just written.
    path = f"{store.root}/models/{run_id}-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    took_ms = int((time.time() - started) * 1000)
    start = F.lit(as_of).cast("timestamp_ntz")
    day = F.to_date(start)
    same_day = registry(store, model_runs).filter(
        (F.col("model_type") == risk.CLASSIFIER_TYPE) & (F.to_date("start_time") == day) & (F.col("model_record_uuid") != run_id)
    )
    # One number, read before this run's registry row is written.
    serial = int(same_day.count()) + 1
    row = spark.range(1).select(
        F.lit(run_id).alias("model_record_uuid"),
        F.lit(risk.CLASSIFIER_TYPE).alias("model_type"),
        F.lit("RandomForest").alias("algorithm"),
        F.lit(3).alias("num_trees"),
        F.lit(4).alias("max_depth"),
        F.lit(risk.AUTO_RUN).alias("runtype"),
        F.lit("lotsight").alias("runuser"),
        start.alias("start_time"),
        (start + F.make_dt_interval(secs=F.lit(took_ms / 1000.0))).alias("end_time"),
        F.lit(path).alias("model_file_path"),
        model_number(F.lit("RandomForest"), day, F.lit(serial)).alias("modelnumber"),
    )
    stored = store.append(row, "model_runs", run_id)
    result = stored.select("model_record_uuid", "modelnumber").join(
        counts.select(F.lit(run_id).alias("model_record_uuid"), "n_train", "n_test"), "model_record_uuid"
    ).join(metrics.withColumn("model_record_uuid", F.lit(run_id)).drop("n"), "model_record_uuid")
    return store.append(result, "model_metrics", run_id)


def resolve_saved(spark: SparkSession, store: TableStore, model_runs: DataFrame):
    """(model_record_uuid, PipelineModel) of the newest finished forest whose model
    folder exists, or None. Runs are visited newest first, streamed to the driver one
    partition at a time; a model that is there but does not load is an error."""
    ordered = (
        registry(store, model_runs)
        .filter((F.col("algorithm") == "RandomForest") & F.col("end_time").isNotNull())
        .orderBy(F.col("start_time").desc(), F.col("model_record_uuid").desc())
        .select("model_record_uuid", "model_file_path")
    )
    for row in ordered.toLocalIterator():
        try:
            return row["model_record_uuid"], PipelineModel.load(row["model_file_path"])
        except AnalysisException as error:
            # Only a model that is gone gives way to an older one; other errors are raised.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return None

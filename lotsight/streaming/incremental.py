"""Structured Streaming forms of the incremental jobs.

Every stream keeps its state in tables of the shared store, not in executor memory:
each micro-batch first appends its new, not yet accepted records to an "accepted"
table (repeats within the batch and against earlier batches are dropped), and the
results are then derived from what has been accepted. A batch writes into its own
folder named by the batch id, so when Spark replays a batch after a failure it
overwrites that folder instead of counting anything twice; the stream's checkpoint
records which batches are committed.

Records are deduplicated against earlier batches with a left-anti join whose
build side is the micro-batch (bounded by the trigger's file and byte limits). A
repeated delivery is an exact copy, so it shares its day (sale day, scoring time)
with the original: only earlier rows of the days present in the micro-batch are
read, through a Parquet filter on that column, and accepted rows are sorted by it
within each file so that row groups of other days are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.sources.store import TableStore


def batch_name(batch_id: int) -> str:
    """Folder name of a micro-batch in an accepted-rows table (kept non-numeric so that
    the partition column is read back as text)."""
    return f"b{batch_id:010d}"


def _accept(
    store: TableStore, batch: DataFrame, batch_id: int, key: str | None, table: str, day: Column | None = None
) -> DataFrame:
    """Append batch rows whose key was never accepted before (all rows without a ``key``);
    returns all accepted rows with a ``batch`` column naming the micro-batch that accepted
    each row.

    Accepted rows carry a ``_day`` column (``day`` evaluated on the row, a date)."""
    name = batch_name(batch_id)
    if key is None:
        store.append(batch, table, name)
        return store.read_appended(table)
    fresh = batch.dropDuplicates([key]).withColumn("_day", day if day is not None else F.lit(None).cast("date"))
    earlier = store.read_appended(table)
    if earlier is not None:
        earlier = earlier.filter(F.col("batch") != name)
        if day is not None:
            # The distinct days of one micro-batch: a handful of values.
            days = [r[0] for r in fresh.select("_day").distinct().collect()]
            earlier = earlier.filter(F.col("_day").isin(days))
        fresh = fresh.join(earlier.select(key), key, "left_anti")
    store.append(fresh.sortWithinPartitions("_day"), table, name)
    return store.read_appended(table)


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    store: TableStore,
    key: str | None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    accepted: str = "accepted",
    day: Column | None = None,
) -> None:
    """Drive ``source`` (a streaming frame) to completion with trigger(availableNow).

    ``on_batch(accepted_rows, batch_id)`` derives the results after each batch; the
    rows carry a ``batch`` column (see :func:`batch_name`) to tell this batch's rows;
    ``day`` is a date expression that repeated deliveries share (see the module notes)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _accept(store, batch, batch_id, key, accepted, day)
        if on_batch is not None:
            on_batch(rows, batch_id)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Keeps keys on local disk and in the checkpoint instead of in memory.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_new_reports(source: DataFrame, store: TableStore, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Drive a stream of sales reports to completion and hand over each batch's new ones:
    every ``sale_id`` once, however often or late it is delivered.

    Spark's keyed state remembers the ids, so no batch reads earlier reports. A batch that
    is repeated after a failure comes with the same number and reports."""
    conf, name = source.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, _STATE_STORE)
    try:
        stream = source.dropDuplicates(["sale_id"]).writeStream.foreachBatch(on_batch)
        stream.option("checkpointLocation", f"{store.root}/_reports").trigger(availableNow=True).start().awaitTermination()
    finally:
        conf.set(name, before)


def merge_once(store: TableStore, name: str, batch: DataFrame, batch_id: int, keys: list[str], merged: list[Column]) -> DataFrame:
    """Merge a batch's rows into the running table ``name``, grouped by ``keys``, and return
    the table. It records the last batch in it, so a repeated batch changes nothing."""
    running = store.read(name)
    last = None if running is None else running.select("batch_id").first()
    if last is not None and last[0] >= batch_id:
        return running.drop("batch_id")
    rows = batch if running is None else running.drop("batch_id").unionByName(batch)
    return store.write_version(rows.groupBy(*keys).agg(*merged).withColumn("batch_id", F.lit(batch_id)), name).drop("batch_id")


def stream_files(spark: SparkSession, folder: str, schema: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` whose names match ``pattern``, single
    files or folders of part files, read with a declared schema. ``max_files`` bounds the
    files of a micro-batch; by default each takes all that are there."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")

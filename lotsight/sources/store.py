"""A versioned table store on any Hadoop-compatible file system.

Parquet has no transactions, so a job never overwrites the table it reads. It
writes a complete new version into its own folder and only then appends one row
to the store's version log; readers take the newest logged version. A job that
dies before the log row is written leaves the current version untouched, and the
half-written folder is simply never referenced. Every write goes to a fresh folder;
the store never overwrites or deletes anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Versioned tables below ``root`` (a folder on the cluster's shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_versions"

    # -- version log -------------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._log_path)
        except AnalysisException:
            return None

    def current_version(self, name: str) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.filter(F.col("table") == name).agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def _new_path(self, name: str, version: int) -> str:
        # A fresh folder per attempt: a retried or repeated write never replaces
        # (and so never deletes) anything written before.
        return f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}"

    def _current_path(self, name: str) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = (
            log.filter(F.col("table") == name)
            .orderBy(F.col("version").desc(), F.col("written_ms").desc())
            .select("path")
            .first()
        )
        return None if row is None else row["path"]

    # -- reads -------------------------------------------------------------------
    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None when it was never written."""
        path = self._current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    # -- writes ------------------------------------------------------------------
    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name``, then switch readers to it."""
        previous = self.current_version(name)
        version = 1 if previous is None else previous + 1
        path = self._new_path(name, version)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker = self.spark.createDataFrame(
            [(name, version, path, int(time.time() * 1000))],
            "table string, version int, path string, written_ms long",
        )
        marker.coalesce(1).write.mode("append").parquet(self._log_path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, name: str, batch_id: str) -> DataFrame:
        """Append rows as one batch of ``name``, with a ``batch`` column holding
        ``batch_id``; writing the same batch id again supersedes it (the new rows
        replace the old ones for readers; nothing is deleted).

        Returns the rows of that batch as stored (without the ``batch`` column)."""
        stored = self.write_version(df.withColumn("batch", F.lit(str(batch_id))), f"{name}/batch-{batch_id}")
        return stored.drop("batch")

    def read_batch(self, name: str, batch_id: str) -> DataFrame | None:
        """The current rows of one appended batch of ``name``, or None if there is none."""
        rows = self.read(f"{name}/batch-{batch_id}")
        return None if rows is None else rows.drop("batch")

    def read_appended(self, name: str) -> DataFrame | None:
        """The current rows of every batch of ``name``, or None before the first.

        Files are matched with the version log in Spark, so that the number of batches
        puts no load on the driver."""
        log = self._log()
        if log is None:
            return None
        batches = log.filter(F.col("table").startswith(f"{name}/batch-"))
        if batches.isEmpty():
            return None
        latest = batches.groupBy("table").agg(F.max(F.struct("version", "written_ms", "path")).alias("v"))
        folders = latest.select(F.substring_index("v.path", "/", -1).alias("_folder"))
        rows = self.spark.read.parquet(f"{self.root}/{name}/batch-*/v*")
        # Evaluated for every row: a regular expression here costs more than the rest of the scan.
        folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
        return rows.withColumn("_folder", folder).join(folders, "_folder", "left_semi").drop("_folder")


def upsert(old: DataFrame, updated: DataFrame, keys: list[str]) -> DataFrame:
    """Updated rows plus the old rows they do not replace (matched on ``keys``)."""
    return updated.unionByName(old.join(updated.select(*keys), keys, "left_anti"))


def update_only(old: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``old`` with ``columns`` replaced where ``updates`` has a matching key row;
    no row is added or removed (``updates`` must have one row per key)."""
    renamed = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))
    joined = old.join(renamed, keys, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in old.columns
    ]
    return joined.select(*out)

"""What the corpus operators share: row identity, stored tables, file access.

Operators recognise a row by its ``doc_id`` together with a hash of its text, so
repeated ids with different texts stay apart. Rows equal in both are one document
to the operators and come back as often as they were given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotsight.session import shared_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_key() -> Column:
    """64-bit hash of the text that, with the document id, identifies a row."""
    return F.xxhash64("text")


def row_identity(key: str = "row_key") -> Column:
    """Never null, and equal for null ids too, so that plain joins work on it."""
    return F.struct(F.col("doc_id"), F.col(key).alias("row_key"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a fresh folder on the storage that all executors share."""
    return f"{shared_dir(spark)}/lotsight-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back: later steps
    neither recompute it nor lose it with an executor."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path behind a URI or local path."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that working columns beside it cannot
    clash with names the caller uses."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def take_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as ``chosen`` says.

    ``chosen`` has ``doc_id, row_key, copies``. Copies of rows equal in id and text are
    added up, and one of those rows comes back that often."""
    copies = chosen.groupBy(row_identity().alias("row")).agg(F.sum("copies").cast("int").alias("copies"))
    keyed = docs.select(packed(docs).alias("doc"), F.struct("doc_id", text_key().alias("row_key")).alias("row"))
    nth = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    joined = keyed.join(copies.filter("copies > 0"), "row").withColumn("nth", nth).filter("nth = 1")
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in smaller ones, to bound what a task builds from it at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` values from each position on."""
    base = np.full(1, 0x9E3779B97F4A7C15, np.uint64)
    out, done = np.zeros(max(0, len(values) - length + 1), np.uint64), 0
    power, factor, size = values.astype(np.uint64) + np.uint64(1), base, 1
    while size <= length <= len(values):  # power: hashes of runs of 1, 2, 4, ... values
        if length & size:
            out = out * factor + power[done : done + len(out)]
            done += size
        power = power[:-size] * factor + power[size:]
        factor, size = factor * factor, 2 * size
    return out * base

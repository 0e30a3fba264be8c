"""Materialise a small aggregate of a large input once per job.

When several branches of one job derive different results from the same aggregate
of a large table, each branch pushes its own filters below the aggregate and Spark
cannot share the work. Aggregates that are far smaller than their input (per city,
game and draw or day) are therefore computed once per input frame and written as a
Parquet table in the shared checkpoint folder, then read back. Writing computes the
aggregate once (a reliable ``checkpoint()`` computes it twice: once to count, once
to save), reads back column-pruned, and cuts the lineage, so a lost executor later
in the job does not recompute the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotsight.session import shared_dir


def once_per_input(source: DataFrame, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(source)`` written once per ``source`` frame and read back."""
    attr = f"_lotsight_{name}"
    cached = getattr(source, attr, None)
    if cached is None:
        spark = source.sparkSession
        path = f"{shared_dir(spark)}/lotsight-materialized/{name}-{uuid.uuid4().hex}"
        build(source).write.parquet(path)
        cached = spark.read.parquet(path)
        setattr(source, attr, cached)
    return cached

"""Spread costly per-group Python work over tasks.

A panel is small in bytes but costly per row group (model fits, splines), so
adaptive execution would merge its shuffle into a few partitions and fit every
series in one task. An explicit ``repartition(n, keys)`` keeps one series per
group whole while spreading the series over ``n`` tasks; adaptive execution does
not merge a repartition with an explicit count, and the following grouping by the
same keys reuses this partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread_by_keys(df: DataFrame, keys: Sequence[str], per_core: int | None = None) -> DataFrame:
    """``per_core`` limits the tasks to so many for each core, for work that takes less time a
    series the more of them a task has."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if per_core:
        n = min(n, per_core * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)

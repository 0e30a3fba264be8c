"""Joining points in time to the intervals that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def containing(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str, begin: str, end: str) -> DataFrame:
    """Every row of ``points`` with each interval of its keys for which begin < time < end.
    Rows with nulls are added, so that no point is lost; an aggregate per point ignores them.

    An interval up to 2^k seconds long touches at most two of the stretches of 2^k seconds
    into which time is cut. Intervals are therefore listed under their own length and
    stretches, and a point looks into one stretch per length that occurs. This keeps an
    equality join whatever the mix of lengths. An interval that ends before it begins, or
    lacks a bound, contains nothing."""

    def stretch(column, level):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.floor(F.timestamp_diff("SECOND", epoch, column) / F.pow(F.lit(2.0), level))

    keys = list(keys)
    known = intervals.filter(F.col(begin) < F.col(end))
    seconds = F.timestamp_diff("SECOND", F.col(begin), F.col(end)) + 1
    known = known.withColumn("_level", F.ceil(F.log2(seconds)).cast("int"))
    touched = F.sequence(stretch(F.col(begin), F.col("_level")), stretch(F.col(end), F.col("_level")))
    listed = known.withColumn("_stretch", F.explode(touched)).distinct()
    levels = known.select(F.coalesce(F.collect_set("_level"), F.array().cast("array<int>"))).scalar()
    looked = points.withColumn("_level", F.explode_outer(levels)).withColumn("_stretch", stretch(F.col(time), F.col("_level")))
    found = looked.join(listed, [*keys, "_level", "_stretch"], "left")
    inside = (F.col(begin) < F.col(time)) & (F.col(time) < F.col(end))
    columns = [F.when(inside, F.col(c)).alias(c) for c in intervals.columns if c not in keys]
    return found.select(*points.columns, *columns)

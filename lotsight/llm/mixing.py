"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies. Documents are put in an
order within their source, the expected copies are summed up along it from one random
offset, and a document is emitted once for each whole number its share crosses. Sizes
grow along the order, so that each stretch of it takes its part of long and short
documents alike and the words taken stay near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.common import WORD, stored, text_key


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target exceeds ``max_repeat`` times its source's size;
    what is cut off goes to the others by weight. ``share`` may not exceed
    ``max_repeat``.
    """
    if share > max_repeat:
        raise ValueError("the sources cannot fill that share")
    # From here on there is one row per source.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = sources.select("source", "source_size", weight.alias("weight"))
    most = max_repeat * F.col("source_size")
    # Sources fill up in the order of most / weight. The level is what a weight of one
    # gets once all before are full; the first source that it does not fill sets it.
    by_level = Window.orderBy(most / F.col("weight"), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    levels = levels.withColumn("final", F.max(fits).over(everything))
    target = F.least(most, F.coalesce(F.col("final") * F.col("weight"), most))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 7,
    strands: int = 64,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, row_key, source, size, source_size, target, copies`` for every
    row; size is the number of words, 0 for null texts. Reruns agree for equal ``seed``.
    Each source's order is cut by size class and ``strands`` hash classes, so that no
    task sorts a whole source. Repeated rows are sampled one by one. An empty table
    gives an empty result. ``common.take_rows`` applies the result to the documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", text_key().alias("row_key"), "source", size.alias("size"))
    # Eight size classes to each doubling.
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    strand = F.pmod(F.xxhash64("row_key", "doc_id"), F.lit(strands)).cast("int")
    rows = stored(sizes.withColumn("size_class", size_class).withColumn("strand", strand), "mix-sizes")

    targets = source_targets(rows, weights, share, max_repeat)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    cell = ["source", "size_class", "strand"]
    along = Window.partitionBy("source").orderBy("size_class", "strand").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    starts = cells.select(*cell, F.coalesce(F.sum("n").over(along), F.lit(0)).alias("start"))
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    plan = starts.alias("r").join(targets.withColumn("rate", rate).withColumn("offset", offset).alias("t"), same)
    plan = plan.select("r.*", "source_size", "target", "rate", "offset")

    in_cell = Window.partitionBy(*cell).orderBy("size", "doc_id", "row_key")
    numbered = rows.withColumn("rank", F.row_number().over(in_cell))
    on = F.col("d.source").eqNullSafe(F.col("p.source"))
    on = on & (F.col("d.size_class") == F.col("p.size_class")) & (F.col("d.strand") == F.col("p.strand"))
    upto = F.col("start") + F.col("rank")
    crossed = F.floor(F.col("offset") + upto * F.col("rate")) - F.floor(F.col("offset") + (upto - 1) * F.col("rate"))
    return (
        numbered.alias("d")
        .join(plan.alias("p"), on)
        .select("d.doc_id", "d.row_key", "d.source", "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )

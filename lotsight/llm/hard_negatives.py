"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Vectors are sorted along a Hilbert curve, so that neighbours lie together, and written in
Parquet blocks. A block's zone map holds the least and greatest value of each dimension. From
it, interval arithmetic bounds the inner product of an anchor with every row of the block, and
only blocks that can hold a wanted score are read for that anchor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.common import file_system, new_folder, stored

#: Bits of the curve per dimension.
_BITS = 4
#: Anchors that a task compares with its blocks at once.
_ANCHORS = 4096
_ANY = 1 << 62
_ROWS = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("block", pa.string())])
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_ZONES = "file string, row_group int, block string, low array<long>, high array<long>"


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of ``levels`` (unsigned, below 2**bits, one column per
    dimension) on a Hilbert curve, as big-endian bytes that sort in curve order."""
    x = levels.astype(np.uint64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrors of each level
        below = np.uint64((1 << bit) - 1)
        for i in range(n):
            upper = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)  # Gray code over the dimensions
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    planes = [(x >> np.uint64(bit)) & np.uint64(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    offsets = vectors.offsets.to_numpy()
    lengths, out = np.diff(offsets), np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.values.to_numpy()[offsets[0] : offsets[-1]]
    return out


def _place(size: int, least: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = (_matrix(batch["vector"], size) - float(least)) / (float(most) - float(least) + 1)
            keys = hilbert_keys((share * (1 << _BITS)).astype(np.int64), _BITS)
            yield batch.append_column("place", pa.array([key.tobytes() for key in keys], pa.binary()))

    return run


def _write_blocks(folder: str, size: int, block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.parquet"
        files, path = file_system(f"{folder}/{name}")
        writer, zones, waiting = None, [], []

        def write(rows: pa.Table) -> None:
            block = f"{name}-{len(zones)}"
            rows = rows.append_column("block", pa.array([block] * len(rows))).cast(_ROWS)
            writer.write_table(rows, row_group_size=block_rows)
            vectors = _matrix(rows["vector"].combine_chunks(), size)
            zones.append((name, len(zones), block, vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist()))

        for batch in batches:
            if writer is None:
                files.create_dir(path.rsplit("/", 1)[0])
                writer = pq.ParquetWriter(path, _ROWS, filesystem=files)
            waiting.append(batch.select(["vec_id", "label", "vector"]))
            rows = pa.Table.from_batches(waiting)
            while len(rows) >= block_rows:
                write(rows.slice(0, block_rows))
                rows = rows.slice(block_rows)
            waiting = rows.to_batches()
        if waiting:
            write(pa.Table.from_batches(waiting))
        if writer:
            writer.close()
        columns = zip(*zones, strict=True) if zones else [[]] * 5
        types = [pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        arrays = [pa.array(list(values), t) for values, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["file", "row_group", "block", "low", "high"])

    return run


def _first(found: list[np.ndarray], most: int) -> np.ndarray:
    """Of rows (query, score, id), the first ``most`` of each query: by score, then id."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    new = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
    nth = np.arange(len(rows)) - np.repeat(new, np.diff(np.append(new, len(rows))))
    return rows[nth < most]


def _search(
    folder: str, anchors: str, size: int, exact: str, same_label: bool, own_block: bool, most: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each window of scores of each anchor, the best rows of the task's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = list(batches)
        if not some:
            return
        zones = pa.Table.from_batches(some)
        low, high = (_matrix(zones[name].combine_chunks(), size).astype(float) for name in ("low", "high"))
        names, places = zones["file"].to_pylist(), zones["row_group"].to_pylist()
        blocks, opened = np.array(zones["block"].to_pylist()), {}

        def block(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if n not in opened:
                files, path = file_system(f"{folder}/{names[n]}")
                with files.open_input_file(path) as file:
                    rows = pq.ParquetFile(file).read_row_group(places[n])
                vectors = _matrix(rows["vector"].combine_chunks(), size).astype(exact)
                opened[n] = vectors, rows["label"].to_numpy(), rows["vec_id"].to_numpy()
            return opened[n]

        files, path = file_system(anchors)
        for part in pads.dataset(path, filesystem=files).to_batches(batch_size=_ANCHORS):
            if not part.num_rows:
                continue
            vectors, ids, labels = _matrix(part["vector"], size), part["vec_id"].to_numpy(), part["label"].to_numpy()
            windows = max(1, int(np.diff(part["lows"].offsets.to_numpy()).max()))
            # Missing windows get a limit that no score meets.
            lows = np.where(np.arange(windows) < np.diff(part["lows"].offsets.to_numpy())[:, None], _matrix(part["lows"], windows), _ANY)
            highs = _matrix(part["highs"], windows)
            up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
            greatest, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            own = np.array(part["block"].to_pylist())[:, None] == blocks if own_block else True
            vectors, best = vectors.astype(exact), [np.empty((0, 3), np.int64)]
            for n in np.argsort(-greatest.max(axis=0)):
                reached = (greatest[:, n, None] >= lows) & (least[:, n, None] <= highs)
                at = np.flatnonzero(reached.any(axis=1) & (own[:, n] if own_block else True))
                if not len(at):
                    continue
                rows, row_labels, row_ids = block(int(n))
                scores = vectors[at] @ rows.T
                fits = ((labels[at, None] == row_labels) == same_label) & (ids[at, None] != row_ids)
                for w in range(windows):
                    i, j = np.nonzero(fits & (scores >= lows[at, w, None].astype(exact)) & (scores <= highs[at, w, None].astype(exact)))
                    best.append(np.stack([at[i] * windows + w, scores[i, j].astype(np.int64), row_ids[j]], axis=1))
                best = [_first(best, most)]
                queries, counts = np.unique(best[0][:, 0], return_counts=True)
                full = queries[counts == most]  # nothing below their last score is wanted any more
                last = best[0][np.cumsum(counts)[counts == most] - 1, 1]
                lows[full // windows, full % windows] = last
            query, score, partner = best[0].T if len(best[0]) else np.empty((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["anchor"].take(pa.array(query // windows)), pa.array(query % windows), pa.array(partner), pa.array(score)],
                names=["anchor", "nth", "partner", "score"],
            )

    return run


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with each component times ``scale``, rounded down. Rows
    with a null id, label or vector, or with a component that is null or not finite, are left
    out; exact copies count once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector")).distinct()


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    block_rows: int = 1024,
    task_blocks: int = 128,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and integer components in ``vector``, as from
    ``whole_vectors``; ``is_anchor`` is a condition on them. A score is the inner product with
    the anchor; greater ones come first, ties by smaller id. The anchor's ``n_positives`` best
    rows of its label are its positives. For each of them, the ``n_negatives`` best rows of
    other labels whose score lies between the two percentages of the positive's score are
    returned. A row is never paired with rows of its own id; different rows with one id all
    take part. Shorter vectors count as filled up with zeros. Scores must fit into 64 bits.
    An empty table, or one without anchors, gives no rows.
    """
    spark, slots = rows.sparkSession, rows.sparkSession.sparkContext.defaultParallelism
    rows = stored(rows.select("vec_id", "label", "vector"), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, least, most, longest, n = rows.agg(
        F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(norm), F.count("*")
    ).first()
    if not n:
        return spark.createDataFrame([], _RESULT)
    size = max(size, 1)
    # No sum within an inner product exceeds the longest vector's square, so these are exact.
    exact = next((kind for kind, limit in (("f4", 1 << 24), ("f8", 1 << 53)) if longest < limit), "i8")

    folder = new_folder(spark, "vector-blocks")
    placed = rows.mapInArrow(_place(size, least or 0, most or 0), "vec_id long, label long, vector array<long>, place binary")
    ranged = placed.repartitionByRange(max(slots, n // (block_rows * task_blocks) + 1), "place", "vec_id")
    blocks = ranged.sortWithinPartitions("place", "vec_id", "label").mapInArrow(_write_blocks(folder, size, block_rows), _ZONES)
    zones = stored(blocks, "zone-maps")
    zones = zones.repartition(max(slots, n // (block_rows * task_blocks) + 1))

    def best(anchors: DataFrame, same_label: bool, own_block: bool, k: int) -> DataFrame:
        path = new_folder(spark, "anchors")
        anchors.write.parquet(path)
        search = _search(folder, path, size, exact, same_label, own_block, k)
        found = zones.mapInArrow(search, "anchor long, nth long, partner long, score long")
        order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "partner")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # A lost task may leave a file that no zone map names.
    written = spark.read.schema("vec_id long, label long, vector array<long>, block string").parquet(folder)
    anchors = written.filter(is_anchor).join(zones.select("block"), "block", "left_semi")
    anchors = stored(anchors.withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    whole = anchors.withColumns({"lows": F.array(F.lit(-_ANY)), "highs": F.array(F.lit(_ANY))})
    # The anchor's own block gives a first limit, below which no other block is read.
    near = best(whole, True, True, n_positives).groupBy("anchor").agg(F.min("score").alias("last"), F.count("*").alias("found"))
    limit = F.when(F.col("found") == n_positives, F.col("last")).otherwise(-_ANY)
    whole = whole.join(near, "anchor", "left").withColumn("lows", F.array(limit)).drop("last", "found")
    positives = stored(best(whole, True, False, n_positives), "positives")

    share = lambda score, part: score.cast("decimal(20,0)") * F.lit(part) / F.lit(100)
    windows = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("windows")).select(
        "anchor",
        F.transform("windows", lambda w: F.ceil(share(w["score"], percent[0])).cast("long")).alias("lows"),
        F.transform("windows", lambda w: F.floor(share(w["score"], percent[1])).cast("long")).alias("highs"),
    )
    negatives = best(anchors.join(windows, "anchor"), False, False, n_negatives)
    chosen = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("nth"), F.col("partner").alias("positive_id"), F.col("score").alias("positive_score"))
    named = chosen.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return negatives.join(named, ["anchor", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

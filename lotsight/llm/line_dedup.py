"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by (line, document, position). One pass
streams each run of equal hashes and names the positions to drop; a line whose run
crosses a partition border leaves a few open rows, which a small second step settles.
No task therefore needs a whole run, however common the line. The result is one
compressed bitmap of kept lines per touched document; texts are read again only to
apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import row_identity, stored, text_key

_BLANK = b" \t\n\x0b\x0c\r"
_LINES = "doc_id long, row_key long, n_lines int, pos int, line long"
_RUNS = f"{_LINES}, run_docs long, open boolean"


def _line_keys(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            ids, rows, counts, positions, hashes = [], [], [], [], []
            for doc_id, row, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row_key", "text")), strict=True):
                lines = text.encode().split(b"\n")
                for pos, line in enumerate(lines):
                    key = line.strip(_BLANK).lower()
                    if len(key.decode()) >= min_chars:
                        ids.append(doc_id)
                        rows.append(row)
                        counts.append(len(lines))
                        positions.append(pos)
                        hashes.append(xxhash.xxh64_intdigest(key))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(rows, pa.int64()),
                    pa.array(counts, pa.int32()),
                    pa.array(positions, pa.int32()),
                    pa.array(np.array(hashes, np.uint64).view(np.int64)),
                ],
                names=["doc_id", "row_key", "n_lines", "pos", "line"],
            )

    return run


def _runs(min_docs: int, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Streams sorted lines and returns the rows to drop. Of the first and last line of
    the partition, rows that other partitions must settle come out open instead; one of
    them carries the number of documents seen here."""
    fields = [("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_lines", pa.int32()), ("pos", pa.int32())]
    schema = pa.schema([*fields, ("line", pa.int64()), ("run_docs", pa.int64()), ("open", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        line = doc = None
        docs = 0
        at_border = True
        waiting: list[tuple] = []

        def close() -> None:
            if at_border:
                out.extend((*row, docs if i == 0 else 0, True) for i, row in enumerate(waiting))
            elif docs >= min_docs and not keep_first:
                out.append((*waiting[0], 0, False))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[4] != line:
                    if line is not None:
                        close()
                        at_border = False
                    line, doc, docs, waiting = row[4], None, 0, []
                if row[:2] != doc:
                    doc, docs = row[:2], docs + 1
                waiting.append(row)
                if docs >= min_docs:  # common: only its first row may still be kept
                    out.extend((*r, 0, False) for r in waiting[1:])
                    del waiting[1:]
            if len(out) > 50_000:
                yield batch_of(out)
                out.clear()
        at_border = True
        close()
        yield batch_of(out)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist(), strict=True):
            keep = np.ones(n, np.uint8)
            keep[dropped] = 0
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], batch["n_lines"], pa.array(bitmaps, pa.binary())],
            names=["doc_id", "row_key", "n_lines", "keep"],
        )


def shared_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines that each document keeps.

    A line's key is the line without ASCII white space at its ends, A-Z in lower case.
    Keys of at least ``min_chars`` characters found in at least ``min_docs`` documents
    lose their lines everywhere, or everywhere but at their first occurrence (by
    ``doc_id``, nulls first, then position) with ``keep_first``.

    Returns ``doc_id, row_key, n_lines, keep`` (zlib-compressed bits, first line first)
    for documents that lose a line; all others keep every line. Rows equal in id and
    text count as one document; null and empty texts have no key; an empty table gives
    an empty result.
    """
    texts = docs.select("doc_id", text_key().alias("row_key"), "text").filter("text is not null")
    lines = texts.mapInArrow(_line_keys(min_chars), _LINES)
    order = ["line", "doc_id", "row_key", "pos"]
    ranged = lines.repartitionByRange("line", "doc_id", "row_key").sortWithinPartitions(*order)
    runs = stored(ranged.mapInArrow(_runs(min_docs, keep_first), _RUNS), "line-runs")

    left_open = runs.filter("open")
    totals = left_open.groupBy("line").agg(
        F.sum("run_docs").alias("docs"), F.min(F.struct("doc_id", "row_key", "pos")).alias("first")
    )
    settled = left_open.join(totals.filter(F.col("docs") >= min_docs), "line")
    if keep_first:
        settled = settled.filter(~F.struct("doc_id", "row_key", "pos").eqNullSafe(F.col("first")))
    columns = ["doc_id", "row_key", "n_lines", "pos"]
    dropped = runs.filter("not open").select(columns).unionByName(settled.select(columns))
    per_doc = dropped.groupBy("doc_id", "row_key").agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped")
    )
    return per_doc.mapInArrow(_bitmaps, "doc_id long, row_key long, n_lines int, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, packed_bits in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
            lines = (text or "").split("\n")
            stay = lines
            if packed_bits is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(packed_bits), np.uint8), count=len(lines))
                stay = [line for line, bit in zip(lines, bits.tolist(), strict=True) if bit]
            kept.append("\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            names=["doc_id", "text", "n_lines", "n_dropped"],
        )


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every document with its kept lines: ``doc_id, text, n_lines, n_dropped``.

    A null text is one empty line and comes back as an empty text."""
    keyed = docs.select("doc_id", F.struct("doc_id", text_key().alias("row_key")).alias("row"), "text")
    marks = bitmaps.select(row_identity().alias("row"), "keep")
    joined = keyed.join(marks, "row", "left").select("doc_id", "text", "keep")
    return joined.mapInArrow(_apply, "doc_id long, text string, n_lines long, n_dropped long")

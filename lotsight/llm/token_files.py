"""Token ids in Parquet: list columns with small row groups and page indexes.

Documents lie in ascending order of ``doc_id`` over the files. Readers that want a few
documents or only the metadata columns read just those pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotsight.llm.common import text_key
from lotsight.llm.word_encoder import RememberingEncoder, text_slices

_STORED = "part int, doc_id long, part_start long, n_tokens long, tokens array<int>"


class PieceEncoder(RememberingEncoder):
    """For byte-level BPE tokenizers, which keep every character."""


@cache
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(tokenizer_json)


def _encode(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json)
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in text_slices(whole):
                encoded = [ids + end for ids in encoder.encode(batch["text"].to_pylist())]
                sizes = np.array([len(x) // 4 for x in encoded], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part, np.int32)),
                        batch["doc_id"],
                        pa.array(start + offsets[:-1]),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values),
                    ],
                    names=["part", "doc_id", "part_start", "n_tokens", "tokens"],
                )
                start += int(offsets[-1])

    return run


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Encode every text, append ``end_id`` and write the ids to the new folder ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library.
    ``encoding`` is ``dictionary`` (few distinct ids) or ``delta``. Null texts count as
    empty; rows with equal ids follow each other by text hash, null ids come first. An
    empty table writes files without rows.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", text_key())
    ranged = texts.repartitionByRange("doc_id", "row_key").sortWithinPartitions("doc_id", "row_key")
    encoded = ranged.select("doc_id", "text").mapInArrow(_encode(tokenizer_json, end_id), _STORED)
    (
        encoded.write.option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``: ``start`` counts the ids of all documents
    before. Select what is needed: Parquet reads only those columns and pages."""
    rows = spark.read.parquet(path)
    # One row per file that was written: small at any size of the corpus.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["tokens"]
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the crc32 of each document's ids as little-endian
    32-bit integers, from the rows of ``read_token_files``."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Packing documents into training sequences of one length by harmonic classes.

A piece of length L belongs to the class k = capacity // L: k such pieces fit into one
sequence, whatever their exact lengths. Every sequence of class k therefore takes exactly k
pieces, and no search for a fitting partner is needed. Each task fills its own sequences.
Where a class would leave too much padding, the piece is cut to the size that fills the next
class, and its rest is packed on.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.word_encoder import text_slices, word_encoder

#: Bytes of text that are packed at once. Their sequences are in memory together.
_AT_ONCE = 1 << 20
_PIECE = ["doc_id", "start", "length", "doc_tokens"]
_SEQUENCES = "sequence_id long, tokens array<int>, pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long>>"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive tokens of one document: little-endian 32-bit ids and where they lie."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        doc_id, start, doc_tokens, ids = self
        at = 4 * length
        return Piece(doc_id, start, doc_tokens, ids[:at]), Piece(doc_id, start + length, doc_tokens, ids[at:])


class HarmonicPacker:
    """Sorts pieces into classes and returns each sequence when it is full."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._least = capacity * (1 - max_padding)
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, rest: Piece) -> Iterator[list[Piece]]:
        while length := rest.length:
            count = max(1, self._capacity // length)
            if count * min(length, self._capacity) < self._least:
                count += 1
            piece, rest = rest.cut(self._capacity // count)
            self._open[count].append(piece)
            if len(self._open[count]) == count:
                yield self._open.pop(count)

    def close(self) -> Iterator[list[Piece]]:
        """What waits in all classes, end to end: whole sequences, then ever smaller powers
        of two, which need no padding."""
        waiting = [piece for count in sorted(self._open) for piece in self._open[count]]
        left = sum(piece.length for piece in waiting)
        while left:
            room = size = self._capacity if left >= self._capacity else 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                piece, rest = waiting.pop(0).cut(room)
                sequence.append(piece)
                room -= piece.length
                if rest.length:
                    waiting.insert(0, rest)
            left -= size
            yield sequence


def _to_rows(sequences: list[list[Piece]], first_id: int, capacity: int, pad_id: int) -> pa.RecordBatch:
    padding, tokens = np.full(capacity, pad_id, "<i4").tobytes(), []
    for sequence in sequences:
        ids = b"".join(piece.ids for piece in sequence)
        size = len(ids) // 4
        tokens.append(ids if size & (size - 1) == 0 else ids + padding[len(ids) :])
    ends = np.cumsum([0, *(len(ids) // 4 for ids in tokens)], dtype=np.int32)
    pieces = [(p.doc_id, p.start, p.length, p.doc_tokens) for sequence in sequences for p in sequence]
    columns = [pa.array(c, pa.int64()) for c in (zip(*pieces, strict=True) if pieces else [[]] * len(_PIECE))]
    counts = np.cumsum([0, *map(len, sequences)], dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(first_id, first_id + len(sequences))),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), "<i4"))),
            pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(columns, names=_PIECE)),
        ],
        names=["sequence_id", "tokens", "pieces"],
    )


def _pack(
    tokenizer_json: str, end_id: int, capacity: int, pad_id: int, max_padding: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_json), HarmonicPacker(capacity, max_padding)
        next_id = TaskContext.get().partitionId() << 40
        for whole in batches:
            for batch in text_slices(whole, _AT_ONCE):
                full = []
                encoded = encoder.encode(batch["text"].to_pylist())
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                    full += packer.add(Piece(doc_id, 0, len(ids) // 4 + 1, ids + end))
                yield _to_rows(full, next_id, capacity, pad_id)
                next_id += len(full)
        yield _to_rows(list(packer.close()), next_id, capacity, pad_id)

    return run


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048, pad_id: int = 0, max_padding: float = 0.01
) -> DataFrame:
    """One row per training sequence: ``sequence_id``, its ``tokens``, and its ``pieces`` in
    order (``doc_id, start, length, doc_tokens``).

    Each text is encoded whole and ends with ``end_id``; every one of its tokens lies in one
    piece. Sequences are padded to ``capacity`` with ``pad_id``, unless their length is a
    power of two. Null texts count as empty and consist of the end id. Rows with equal or
    null ids are documents of their own. An empty table gives no sequences. Other columns of
    ``docs`` play no part.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_pack(tokenizer_json, end_id, capacity, pad_id, max_padding), _SEQUENCES)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, pieces = batch["tokens"], batch["pieces"]
        doc_id, start, length, doc_tokens = pieces.flatten().flatten()
        counts = np.diff(pieces.offsets.to_numpy())
        lengths = length.to_numpy()
        # Where each piece begins among all pieces, and where the first of its sequence does.
        begins = np.cumsum(lengths) - lengths
        offsets = begins - np.repeat(begins[(np.cumsum(counts) - counts)[counts > 0]], counts[counts > 0])
        places = np.repeat(tokens.offsets.to_numpy()[:-1], counts) + offsets
        ids = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(places.tolist(), (places + lengths).tolist(), strict=True)]
        sequence_id = np.repeat(batch["sequence_id"].to_numpy(), counts)
        yield pa.RecordBatch.from_arrays(
            [doc_id, start, length, pa.array(sums, pa.int64()), doc_tokens, pa.array(sequence_id), pa.array(offsets)],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed sequences: where it lies in its document and in its
    sequence, and the crc32 of its ids as little-endian 32-bit integers."""
    return sequences.mapInArrow(_checksums, _PIECES)

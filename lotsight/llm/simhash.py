"""Near-duplicates by SimHash, with candidates from a Golay code.

Documents whose 64-bit fingerprints differ in up to three bits are linked. Of the four
16-bit blocks of two such fingerprints one is equal; of the two halves of the other 48
bits one differs in a single bit at most. The binary Golay code puts every 23-bit word
within three bits of exactly one codeword. A fingerprint is filed under its equal block
and the codeword of the half, and looked up under all codewords within four bits of the
half: those include the codeword of any half that is one bit away. So no link is missed,
and keys of 28 bits keep the candidates few.

Only distinct fingerprints take part; copies share one and cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import stored, text_key
from lotsight.llm.components import connected_components

#: Most bits in which linked fingerprints may differ; the keys below are built for it.
MAX_BITS = 3
#: Generator polynomial of the binary Golay code of 23-bit words.
_GENERATOR = 0b110001110101


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The check bits of every 12-bit message; and error patterns of up to four bits by
    syndrome, lightest first, with where each syndrome's patterns begin."""
    checks = np.zeros(1 << 12, np.int64)
    for message in range(1 << 12):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= _GENERATOR << (bit - 11)
        checks[message] = rest
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = checks[errors >> 11] ^ (errors & 0x7FF)
    order = np.argsort(syndromes, kind="stable")
    return checks, errors[order], np.searchsorted(syndromes[order], np.arange((1 << 11) + 1))


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For 23-bit words: the codewords within four bits as (position of the word, 12-bit
    message, whether it is the word's own codeword)."""
    checks, errors, begins = golay_tables()
    syndromes = checks[words >> 11] ^ (words & 0x7FF)
    first, count = begins[syndromes], begins[syndromes + 1] - begins[syndromes]
    owner = np.repeat(np.arange(len(words)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, (words[owner] ^ errors[first[owner] + nth]) >> 11, nth == 0


def fingerprint(text: str, shingle: int) -> int:
    """A bit is set if it is set in over half of the hashes of the word shingles."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins.tolist(), last.tolist(), strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, row_key, print`` for every row. Null texts and texts without words have
    fingerprint zero; texts shorter than a shingle are one shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text or "", shingle) for text in batch["text"].to_pylist()]
            arrays = [batch["doc_id"], batch["row_key"], pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "row_key", "print"])

    rows = docs.select("doc_id", text_key().alias("row_key"), "text")
    return rows.mapInArrow(run, "doc_id long, row_key long, print long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 10_000):
            prints = whole["print"].slice(at, 10_000).to_numpy()
            blocks = prints.view("<u2").reshape(-1, 4).astype(np.int64)
            for exact in range(4):
                others = np.delete(blocks, exact, axis=1)
                rest = others[:, 0] | others[:, 1] << 16 | others[:, 2] << 32
                for half in range(2):
                    owner, message, own = near_codewords(rest >> (24 * half) & 0x7FFFFF)
                    key = (2 * exact + half) << 28 | blocks[owner, exact] << 12 | message
                    arrays = [pa.array(key), pa.array(prints[owner]), pa.array(own)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["key", "print", "own"])


def near_prints(prints: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of distinct ``print`` values that differ in up to ``MAX_BITS``
    bits."""
    keys = stored(prints.select("print").distinct().mapInArrow(_keys, "key long, print long, own boolean"), "simhash-keys")
    filed = keys.filter("own").select("key", F.col("print").alias("a"))
    sought = keys.select("key", F.col("print").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return filed.join(sought, "key").filter(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Groups of documents connected by near fingerprints.

    Returns ``doc_id, row_key, print, group, component_id`` for every row: ``group`` is one
    fingerprint of the group and ``component_id`` its smallest ``doc_id`` (null if no member
    has an id). Repeated rows are copies of each other. An empty table gives an empty
    result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(near_prints(prints)).select(F.col("node").alias("print"), "root")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(roots, "print", "left")
    members = firsts.select("print", "first", F.coalesce("root", "print").alias("group"))
    groups = members.groupBy("group").agg(F.min("first").alias("component_id"))
    named = members.join(groups, "group").select("print", "group", "component_id")
    return prints.join(named, "print").select("doc_id", "row_key", "print", "group", "component_id")


def one_of_each(groups: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` (nulls last) of every group, for
    ``common.take_rows``."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = groups.groupBy("group").agg(F.min(order).alias("first"))
    return first.select("first.doc_id", "first.row_key", F.lit(1).alias("copies"))

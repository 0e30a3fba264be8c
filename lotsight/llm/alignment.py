"""Which tokens of one tokenizer correspond to which of another, in every text and overall.

Both tokenizers cover the same bytes. Every token points to the farthest-right token that it
overlaps; following the pointers leads to the token at which both tokenizers end together.
All tokens that lead to the same one form a group. Each step doubles the distance that the
pointers jump, so a chain of n tokens takes log2(n) steps.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import slices, stored

#: How a byte-level BPE cuts texts before it merges bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
_SUMMARIES = "doc_id long, n_a long, n_b long, links array<int>, groups_sha256 string"
_DIGESTS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _byte_letters() -> dict[str, int]:
    """The visible character by which a byte-level vocabulary writes each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TwoTokenizers:
    """A byte-level BPE (A) and a sentencepiece model (B), and the bytes of all their tokens."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        letters, vocab = _byte_letters(), json.loads(bpe_json)
        special = {token["id"] for token in vocab["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocab["model"]["vocab"].items() if i not in special}
        # Ids are in order of merging, which is what this faster library goes by.
        self._a = tiktoken.Encoding("a", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        by_id = {i: token for token, i in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.b_bytes = pa.array([self._piece(i) for i in range(self._b.get_piece_size())], pa.large_binary())

    @cached_property
    def possible_links(self) -> np.ndarray:
        """Every pair of tokens that can end together, in order: A's id, then B's in 32 bits.

        The shorter one is the end of the longer. There are therefore no more pairs than the
        tokens of both vocabularies have bytes (times two, as B may spell a byte in two
        ways), whatever the size of the corpus."""
        tokens = [list(enumerate(table.to_pylist())) for table in (self.a_bytes, self.b_bytes)]
        by_bytes: list[dict[bytes, list[int]]] = [defaultdict(list), defaultdict(list)]
        for known, some in zip(by_bytes, tokens, strict=True):
            for i, token in some:
                known[token].append(i)
        ends = lambda token: (token[k:] for k in range(len(token)))
        pairs = {(a << 32) | b for a, token in tokens[0] for end in ends(token) for b in by_bytes[1].get(end, ())}
        pairs |= {(a << 32) | b for b, token in tokens[1] for end in ends(token) for a in by_bytes[0].get(end, ())}
        return np.array(sorted(pairs), np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A, with a space before it, and by B, which adds that space.
        A text that either of them changes has none."""
        a = [self._a.encode_ordinary(f" {text}") if text else [] for text in texts]
        b = self._b.encode(texts, num_threads=1)
        bytes_a, bytes_b = _joined(self.a_bytes, a), _joined(self.b_bytes, b)
        for n, text in enumerate(texts):
            if not text or not bytes_a[n] == bytes_b[n] == f" {text}".encode():
                a[n], b[n] = [], []
        return a, b


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int32, sum(map(len, lists)))


def _joined(table: pa.Array, lists: list[list[int]]) -> list[bytes]:
    """The bytes of each list's tokens, joined."""
    tokens = table.take(pa.array(_flat(lists)))
    ends = np.frombuffer(tokens.buffers()[1], np.int64)[np.cumsum([0, *map(len, lists)])]
    data = memoryview(tokens.buffers()[2] or b"")
    return [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def two_tokenizers(bpe_json: str, piece_model: bytes) -> TwoTokenizers:
    """One pair for all tasks of a Python worker."""
    return TwoTokenizers(bpe_json, piece_model)


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two sequences that cover the same bytes, numbered from
    left to right. Lengths are in bytes, at least 1."""
    n_a, n_b = len(a_lengths), len(b_lengths)
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    a_at, b_at = np.repeat(np.arange(n_a), a_lengths), np.repeat(np.arange(n_b), b_lengths)
    # Of all tokens that one overlaps, the one over its last byte reaches farthest.
    of_a, of_b = b_at[a_ends - 1], a_at[b_ends - 1]
    last = a_ends[of_b] == b_ends
    farthest = np.concatenate([n_a + of_a, np.where(last, n_a + np.arange(n_b), of_b)])
    while True:
        further = farthest[farthest]
        if np.array_equal(further, farthest):
            break
        farthest = further
    number = np.cumsum(last) - 1
    groups = number[farthest - n_a]
    return groups[:n_a], groups[n_a:]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def _align(bpe_json: str, piece_model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = two_tokenizers(bpe_json, piece_model)
        a_length = pc.binary_length(pair.a_bytes).to_numpy()
        b_length = pc.binary_length(pair.b_bytes).to_numpy()
        for whole in batches:
            for batch in slices(whole, 64):  # ids as Python numbers take much memory
                a, b = pair.encode(batch["text"].to_pylist())
                a_ids, b_ids, sizes = _flat(a), _flat(b), np.array([len(x) for x in a])
                a_groups, b_groups = token_groups(a_length[a_ids], b_length[b_ids])
                # No group crosses texts, as both tokenizers end where a text ends.
                ends = np.concatenate([[-1], a_groups])[np.cumsum(sizes)]
                n_groups = np.diff(np.concatenate([[-1], ends]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        _lists(a_ids, sizes),
                        _lists(b_ids, np.array([len(x) for x in b])),
                        _lists(np.bincount(a_groups), n_groups),
                        _lists(np.bincount(b_groups), n_groups),
                    ],
                    names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"],
                )

    return run


def align_tokenizers(docs: DataFrame, bpe_json: str, piece_model: bytes) -> DataFrame:
    """``doc_id, a_ids, b_ids`` and, for each group in order, how many tokens of A and of B
    it has (``a_sizes, b_sizes``).

    ``bpe_json`` is the content of a byte-level BPE file of the tokenizers library,
    ``piece_model`` that of a sentencepiece model which adds a space before a text. Strings of
    special tokens are ordinary text. Null and empty texts, and texts that a tokenizer
    normalises, have empty lists. Rows with equal or null ids stay apart; an empty table gives
    no rows; other columns play no part.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_align(bpe_json, piece_model), _ALIGNED)


def _arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and where each row starts and ends in them."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The two tokens that end each group, in one 64-bit number: A's id, then B's."""
    ends = [_arrays(batch[f"{x}_ids"])[0][np.cumsum(_arrays(batch[f"{x}_sizes"])[0]) - 1] for x in "ab"]
    return (ends[0].astype(np.int64) << 32) | ends[1]


@cache
def _decimals(bits: int) -> pa.Array:
    """Every id of so many bits in decimal digits, followed by each sign between ids."""
    return pa.array([f"{i}{sign}" for i in range(1 << bits) for sign in ",|;"], pa.large_string())


def _digests(batch: pa.RecordBatch) -> list[str]:
    """SHA-256 of each row's groups, written like ``a1,a2|b1;a3|b2,b3``."""
    a_sizes, rows = _arrays(batch["a_sizes"])
    b_sizes, _ = _arrays(batch["b_sizes"])
    starts = np.concatenate([[0], np.cumsum(a_sizes + b_sizes)])
    order = np.zeros(starts[-1], np.int64)
    for x, sizes, first in (("a", a_sizes, starts[:-1]), ("b", b_sizes, starts[:-1] + a_sizes)):
        before = np.cumsum(sizes) - sizes
        order[np.repeat(first - before, sizes) + np.arange(sizes.sum())] = 3 * _arrays(batch[f"{x}_ids"])[0].astype(np.int64)
    order[starts[:-1] + a_sizes - 1] += 1
    order[starts[1:] - 1] += 2
    written = _decimals(int(order.max(initial=0) // 3).bit_length()).take(pa.array(order))
    ends = np.frombuffer(written.buffers()[1], np.int64)[starts[rows]]
    data = memoryview(written.buffers()[2] or b"")
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _summarise(bpe_json: str, piece_model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = two_tokenizers(bpe_json, piece_model).possible_links
        for batch in _align(bpe_json, piece_model)(batches):
            sizes = [pa.array(np.diff(_arrays(batch[name])[1]).astype(np.int64)) for name in ("a_ids", "b_ids")]
            links = _lists(np.searchsorted(possible, _links(batch)), np.diff(_arrays(batch["a_sizes"])[1]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *sizes, links, pa.array(_digests(batch), pa.string())],
                names=["doc_id", "n_a", "n_b", "links", "groups_sha256"],
            )

    return run


def alignment_figures(docs: DataFrame, bpe_json: str, piece_model: bytes) -> DataFrame:
    """Figures of :func:`align_tokenizers` per document: tokens, groups and links, which are
    the two tokens that end a group; ``n_best`` links to the A token that is most often linked
    to their B token, ties included; ``count_sum``, the sum of how often each link occurs in
    the corpus; and a digest of the groups."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    aligned = stored(texts.mapInArrow(_summarise(bpe_json, piece_model), _SUMMARIES), "aligned")
    # One row per link that occurs, of those that the vocabularies allow.
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    possible = two_tokenizers(bpe_json, piece_model).possible_links
    counts, b_ids = np.zeros(len(possible), np.int64), possible & ((1 << 32) - 1)
    counts[found["link"].to_numpy()] = found["count"].to_numpy()
    most = np.zeros(int(b_ids.max()) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts == most[b_ids], counts))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            links, rows = _arrays(batch["links"])
            n = np.diff(rows).astype(np.int64)
            sums = [np.diff(np.concatenate([[0], np.cumsum(figure[links])])[rows]).astype(np.int64) for figure in shared.value]
            columns = [batch["doc_id"], batch["n_a"], batch["n_b"], *map(pa.array, (n, n, *sums)), batch["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in _DIGESTS.split(", ")])

    return aligned.mapInArrow(add_up, _DIGESTS)

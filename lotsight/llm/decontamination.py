"""Finds passages of benchmark texts in documents, small edits included.

By the q-gram lemma a place that holds a passage with up to k edits shares all but k * q
of its character q-grams, and their diagonals (place in the document minus place in the
passage) lie within k of each other. Shared q-grams are counted in diagonal bands of
width 2k that overlap by half, so one band has them all; only places with enough of them
are aligned, within that band.

Short passages are found without edits, by the hash of their characters, and only where
they cut no word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import run_hashes, slices

_HITS = "doc_id long, item_id long, edits int"
_TABLE_BITS = 22


def _normal(text: str) -> bytes:
    """A-Z in lower case, each run of white space one space."""
    return b" ".join(text.encode().lower().split())


def edit_distance(passage: np.ndarray, place: np.ndarray) -> int:
    """Fewest edits between ``passage`` and any part of the longer ``place``, over the
    diagonals that ``place`` has room for."""
    width = len(place) - len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # the part may begin on any diagonal
    for i, char in enumerate(passage):
        after = row + (place[i : i + width] != char)
        after[:-1] = np.minimum(after[:-1], row[1:] + 1)
        row = np.minimum.accumulate(after - steps) + steps
    return int(row.min())


def _in_words(text: np.ndarray) -> np.ndarray:
    """For each byte whether its character is a letter or digit of a script that sets words
    apart: its first byte is a-z, 0-9, C3 to DF, E0 or E1. General punctuation, symbols and
    Chinese characters have others."""
    letters = np.zeros(256, bool)
    letters[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0xC3, 0xE2)]] = True
    heads = np.where(text & 0xC0 == 0x80, 0, np.arange(len(text)))
    return letters[text[np.maximum.accumulate(heads)]]


#: Pairs of equal q-grams that a task lists at once.
_PAIRS = 1_000_000


class ShortPassageFinder:
    """Finds passages exactly, all lengths in one go over the places where one can begin."""

    _FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for item, text in passages:
            self.ids.setdefault(text, []).append(item)
        hashes: dict[int, set[int]] = {}
        for text in self.ids:
            value = 0
            for char in text:
                value = (value * self._FACTOR + char) % (1 << 64)
            hashes.setdefault(len(text), set()).add(value)
        self.hashes = {length: np.array(sorted(values), np.uint64) for length, values in hashes.items()}
        self.heads = np.zeros(256, bool)
        self.heads[[text[0] for text in self.ids]] = True

    def find(self, whole: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of the position of a text, which begins at ``begins`` in ``whole``, and an item id."""
        inside = _in_words(whole)
        cuts = np.append(False, inside[1:] & inside[:-1])
        at = np.flatnonzero(self.heads[whole] & ~cuts)
        values, found = np.zeros(len(at), np.uint64), set()
        for length in range(1, max(self.hashes) + 1):
            values = values * np.uint64(self._FACTOR) + whole[at + length - 1]
            if (known := self.hashes.get(length)) is None:
                continue
            which = np.minimum(np.searchsorted(known, values), len(known) - 1)
            hits = np.flatnonzero((known[which] == values) & ~cuts[at + length])
            texts = np.searchsorted(begins, at[hits], "right") - 1
            _, once = np.unique(texts * len(known) + which[hits], return_index=True)
            for text, place in zip(texts[once].tolist(), at[hits[once]].tolist(), strict=True):
                found.update((text, item) for item in self.ids.get(whole[place : place + length].tobytes(), ()))
        return found


class PassageFinder:
    """The q-grams of a set of passages, ready to be counted in texts. Passages of under
    ``min_chars`` characters are left to a ``ShortPassageFinder``."""

    def __init__(self, passages: list[tuple[int, str]], q: int, max_edit_share: float, min_chars: int):
        normal = [(item, _normal(text)) for item, text in passages]
        short = [(item, text) for item, text in normal if len(text) < max(min_chars, q)]
        self.short = ShortPassageFinder(short) if short else None
        self.longest = max(len(text) for _, text in normal)
        self.margin = b"\n"
        long = [(item, text) for item, text in normal if len(text) >= max(min_chars, q)]
        texts = [np.frombuffer(text, np.uint8) for _, text in long]
        self.q, self.texts, self.ids = q, texts, [item for item, _ in long]
        if not texts:
            return
        grams = [run_hashes(text, q) for text in texts]
        sizes = np.array([len(g) for g in grams])
        # As many edits as the share allows and the lemma can still tell.
        share = np.array([int(max_edit_share * len(text)) for text in texts])
        self.edits = np.minimum(share, (sizes - 1) // q)
        self.least = sizes - self.edits * q
        self.step = np.maximum(self.edits, 1)
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[order]
        self.places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[hashes >> np.uint64(64 - _TABLE_BITS)] = True
        self.margin = b"\n" * (2 * int(self.step.max()) + 1)

    def _full_bands(self, at: np.ndarray, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """(Passage, diagonal band) wherever they share enough q-grams with a text of ``size``
        characters that has ``hashes`` at the places ``at``.

        Pairs of equal q-grams are made and counted in parts of bounded size. From part to
        part only the bands that can still grow are kept."""
        left, right = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        lengths = np.array([len(text) for text in self.texts])
        parts = np.cumsum(right - left) // _PAIRS
        keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        begin = 0
        for end in [*(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(at)]:
            first, count = left[begin:end], (right - left)[begin:end]
            gram = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            items = self.items[gram].astype(np.int64)
            band = (np.repeat(at[begin:end], count) - self.places[gram]) // self.step[items]
            new, n = np.unique(np.concatenate([items * size + band, items * size + band - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([shared, n]), len(keys)).astype(np.int64)
            items, band = keys // size, keys % size
            grows = (band + 2) * self.step[items] + lengths[items] > at[end] if end < len(at) else np.zeros(len(keys), bool)
            full = ~grows & (shared >= self.least[items])
            yield from zip(items[full].tolist(), band[full].tolist(), strict=True)
            keys, shared, begin = keys[grows], shared[grows], end

    def find(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Fewest edits by (position of the text, item id)."""
        # White space is normal, so a new line matches nothing; the margins keep a match
        # from reaching over the end of a text.
        normal = [_normal(text) for text in texts]
        edge = self.margin + b"\n" * self.longest
        whole = np.frombuffer(edge + self.margin.join(normal) + edge, np.uint8)
        begins = len(edge) + np.cumsum([0, *(len(text) + len(self.margin) for text in normal)])
        best = dict.fromkeys(self.short.find(whole, begins), 0) if self.short else {}
        if not self.texts:
            return best
        hashes = run_hashes(whole, self.q)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - _TABLE_BITS)])
        for item, band in self._full_bands(at, hashes[at], len(whole)):
            passage = self.texts[item]
            begin = band * self.step[item]
            place = whole[begin : begin + 2 * self.step[item] + len(passage)]
            exact = place.tobytes().find(passage.tobytes()) >= 0
            edits = 0 if exact else edit_distance(passage, place)
            if edits <= self.edits[item]:
                middle = begin + self.step[item] + len(passage) // 2
                key = int(np.searchsorted(begins, middle, "right")) - 1, self.ids[item]
                best[key] = min(edits, best.get(key, edits))
        return best


def _finders(
    benchmark: DataFrame, q: int, max_edit_share: float, min_chars: int, block_chars: int
) -> Iterator[Callable[[], PassageFinder]]:
    """Broadcasts the passages in blocks of bounded size; each item makes one block's
    finder inside a task."""
    usable = benchmark.select("item_id", "text").filter(F.length("text") > 0).dropDuplicates()
    block: list[tuple[int, str]] = []
    chars = 0

    def share() -> Callable[[], PassageFinder]:
        sent = benchmark.sparkSession.sparkContext.broadcast(list(block))
        return lambda: PassageFinder(sent.value, q, max_edit_share, min_chars)

    for row in usable.toLocalIterator():
        if not _normal(row["text"]):
            continue
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= block_chars:
            yield share()
            block, chars = [], 0
    if block:
        yield share()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    q: int = 8,
    max_edit_share: float = 0.08,
    min_chars: int = 40,
    block_chars: int = 10_000_000,
) -> DataFrame:
    """Every document that holds a passage of ``benchmark`` (``item_id, text``).

    Returns ``doc_id, item_id, edits``, one row for each row of ``docs`` and item found in
    it. A passage may differ by ``max_edit_share`` of its characters; letter case (A-Z) and
    the kind and number of blanks don't count. Passages of under ``min_chars`` characters
    must be there without edits, and not begin or end inside a word; blank ones are nowhere.
    Passages are broadcast in blocks of ``block_chars``
    characters; more blocks read the documents again. Null texts hold nothing; without
    passages the result is empty.
    """

    def search(make: Callable[[], PassageFinder]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in (part for whole in batches for part in slices(whole)):
                found = finder.find([text or "" for text in batch["text"].to_pylist()])
                rows = pa.array([row for row, _ in found], pa.int64())
                items, edits = pa.array([item for _, item in found], pa.int64()), pa.array(found.values(), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), items, edits], names=["doc_id", "item_id", "edits"])

        return run

    texts = docs.select("doc_id", "text")
    out = texts.sparkSession.createDataFrame([], _HITS)
    for make in _finders(benchmark, q, max_edit_share, min_chars, block_chars):
        out = out.unionByName(texts.mapInArrow(search(make), _HITS))
    return out


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    q: int = 8,
    max_edit_share: float = 0.08,
    min_chars: int = 40,
    block_chars: int = 10_000_000,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of ``benchmark``;
    parameters as for ``find_passages``. Rows are filtered where they are, without a
    shuffle."""

    def keep(make: Callable[[], PassageFinder]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = make()
            for batch in (part for whole in batches for part in slices(whole)):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _ in finder.find([text or "" for text in batch["text"].to_pylist()])]] = False
                yield batch.filter(pa.array(clean))

        return run

    for make in _finders(benchmark, q, max_edit_share, min_chars, block_chars):
        docs = docs.mapInArrow(keep(make), docs.schema)
    return docs

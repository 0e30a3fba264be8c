"""Removal of word passages that an earlier place of the corpus already has.

The words are matched by suffix automata, each over a shard of the corpus that is small
because it gathers only what can match. Every window of words has an anchor, its word run
with the smallest hash; equal windows have equal anchors. Anchors found once in the corpus
are out. The stretches of text around each of the others form a shard: they pass through
it in the order of the corpus, are matched against the automaton of those before (the
longest match that ends at each word), and are added to it.

An automaton of a frequent anchor would outgrow a task's memory. Its stretches are cut into
their windows, and each distinct window is a shard of its own: equal windows still meet, and
a shard holds one digest, however many places it has. Where even one window may have too many
places for a task, they are dealt over several shards, and the first places of these shards
are compared afterwards.

Broadcasting automata of the whole corpus would have no bound in size, and each document
would have to meet every one of them; shards by anchor bring to a document just the
passages it can share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotsight.llm.common import run_hashes, slices

#: Words in an anchor, of those in a window.
_ANCHOR_SHARE = 0.3


class SuffixAutomaton:
    """All word runs of the texts added so far."""

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """Where ``word`` leads from ``state``, as a state of exactly one word more."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        split = self._state(self._length[state] + 1, self._link[target], dict(self._next[target]))
        self._link[target] = split
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = split
            state = self._link[state]
        return split

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._target(last, word)
                continue
            new = self._state(self._length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word the length of the longest known run that ends there."""
        out = []
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            out.append(length)
        return out


def anchored_stretches(texts: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of consecutive windows that have the same anchor, as (position of the
    text, first word, word behind the last, hash of the anchor)."""
    import xxhash

    sizes = np.array([len(words) for words in texts], np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for words in texts for w in words), np.uint64, sizes.sum())
    runs = run_hashes(hashes, max(1, int(_ANCHOR_SHARE * window)))
    per_window = window - max(1, int(_ANCHOR_SHARE * window)) + 1
    if len(runs) < per_window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    # Position of the smallest (of equals the first) over spans of 1, 2, 4, ... runs.
    smallest, span = np.arange(len(runs)), 1

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(runs[b] < runs[a], b, a)

    while 2 * span <= per_window:
        smallest = smaller(smallest[:-span], smallest[span:])
        span *= 2
    if rest := per_window - span:
        smallest = smaller(smallest[:-rest], smallest[rest:])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(smallest)]
    inside = np.flatnonzero(np.arange(len(smallest)) + window <= ends[text])
    anchor, text = smallest[inside], text[inside]
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(new[1:], len(inside)) - 1
    begin = (ends - sizes)[text[new]]
    return text[new], inside[new] - begin, inside[last] + window - begin, runs[anchor[new]]


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            text, _, _, anchor = anchored_stretches([t.encode().split() for t in batch["text"].to_pylist()], window)
            yield pa.RecordBatch.from_arrays(
                [batch["row_key"].take(pa.array(text)), pa.array(anchor.view(np.int64))], names=["row_key", "anchor"]
            )

    return run


def _stretches(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    import xxhash

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [t.encode().split() for t in batch["text"].to_pylist()]
            row_keys = batch["row_key"].to_pylist()
            shared = {(i, a["anchor"]): a["parts"] for i, found in enumerate(batch["anchors"].to_pylist()) for a in found}
            text, first, end, anchor = anchored_stretches(texts, window)
            rows, keys, begins, ends, contents, dealt = [], [], [], [], [], []
            for i, key, begin, end in zip(text.tolist(), anchor.view(np.int64).tolist(), first.tolist(), end.tolist(), strict=True):
                if (parts := shared.get((i, key))) is None:
                    continue
                for at in range(begin, end - window + 1) if parts else (begin,):
                    stop = at + window if parts else end
                    content = b" ".join(texts[i][at:stop])
                    if parts:
                        content = xxhash.xxh3_128_digest(content)
                        # Each part of a window's places is a shard of its own.
                        key = xxhash.xxh64_intdigest(content, row_keys[i] % parts) - (1 << 63)
                    rows.append(i)
                    keys.append(key)
                    begins.append(at)
                    ends.append(stop)
                    contents.append(content)
                    dealt.append(parts > 1)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    batch["doc_id"].take(taken),
                    batch["row_key"].take(taken),
                    pa.array(begins, pa.int32()),
                    pa.array(ends, pa.int32()),
                    pa.array(contents, pa.binary()),
                    pa.array(dealt, pa.bool_()),
                ],
                names=["shard", "doc_id", "row_key", "first", "end", "words", "dealt"],
            )

    return run


def _repeats(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Streams the stretches of each shard in the order of the corpus. Returns what repeats,
    and with its digest the first place in each shard of a window dealt over several."""

    def spans(lengths: list[int], first: int) -> Iterator[tuple[int, int]]:
        begin = end = -1
        for at, length in enumerate(lengths):
            if length >= window:
                if at - window + 1 > end:
                    if end >= 0:
                        yield first + begin, first + end
                    begin = at - window + 1
                end = at + 1
        if end >= 0:
            yield first + begin, first + end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = place = automaton = None
        seen: set[bytes] = set()
        for batch in batches:
            found = []
            columns = (batch[c].to_pylist() for c in ("shard", "doc_id", "row_key", "first", "end", "words", "dealt"))
            for key, doc_id, row, first, end, text, dealt in zip(*columns, strict=True):
                if key != shard:
                    shard, place, automaton, seen = key, None, None, set()
                if place == (doc_id, row, first):
                    continue  # the same row given twice
                place = doc_id, row, first
                if text in seen:
                    found.append((row, first, end, None, None))
                    continue
                if dealt:
                    found.append((row, first, end, doc_id, text))
                    seen.add(text)
                    continue
                words = text.split()
                if seen:
                    if automaton is None:
                        automaton = SuffixAutomaton()
                        automaton.add(next(iter(seen)).split())
                    found.extend((row, *span, None, None) for span in spans(automaton.matches(words), first))
                    automaton.add(words)
                seen.add(text)
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["row_key", "begin", "end", "doc_id", "digest"])

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        kept, sizes, removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = text.encode().split()
            sizes.append(len(words))
            if spans:
                stay = np.ones(len(words), bool)
                for span in spans:
                    stay[span["begin"] : span["end"]] = False
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"],
        )


def shared_stretches(keyed: DataFrame, window: int, max_stretches: int, max_places: int = 100_000) -> DataFrame:
    """The stretches of ``keyed`` (``doc_id, row_key, text``) that can match others, by
    ``shard``; anchors of over ``max_stretches`` stretches are cut into windows, of which
    ``words`` is a digest. With over ``max_places`` stretches, the places of each window are
    ``dealt`` over several shards."""
    anchors = keyed.select("row_key", "text").mapInArrow(_anchors(window), "row_key long, anchor long")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.when(F.col("n") > max_stretches, F.ceil(F.col("n") / max_places)).otherwise(0)
    found = F.collect_set(F.struct("anchor", "parts")).alias("anchors")
    shared = anchors.join(repeated.select("anchor", parts.alias("parts")), "anchor").groupBy("row_key").agg(found)
    return keyed.join(shared, "row_key").mapInArrow(
        _stretches(window), "shard long, doc_id long, row_key long, first int, end int, words binary, dealt boolean"
    )


def _behind_the_first(repeats: DataFrame) -> DataFrame:
    """Without the earliest place of every window that was dealt over several shards: a
    window has one row for each of them. All other rows stay."""
    others = F.when(F.col("digest").isNull(), F.col("row_key"))  # spread by their document
    nth = F.row_number().over(Window.partitionBy("digest", others).orderBy("doc_id", "row_key", "begin"))
    return repeats.withColumn("nth", nth).filter("digest IS NULL OR nth > 1").select("row_key", "begin", "end")


def remove_repeats(docs: DataFrame, window: int = 20, max_stretches: int = 5000, max_places: int = 100_000) -> DataFrame:
    """Every document without the words that lie in a window of ``window`` words whose word
    sequence also starts earlier: in a document with a smaller ``doc_id`` (nulls first), or
    further up in the same one. Windows are judged on the texts as given.

    Returns ``doc_id, text, n_words, n_removed``, the kept words joined by single spaces.
    Documents with equal ids follow each other by a hash; rows equal in id and text are one
    document and lose the same words. Null texts have no words; an empty table gives an
    empty result. One automaton takes up to ``max_stretches`` stretches, which bounds the
    memory of a task, and one shard about ``max_places`` places of a window, which bounds its
    time. Neither changes the result.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text)
    # The join in shared_stretches and the one below read the same shuffled texts.
    stretches = shared_stretches(keyed, window, max_stretches, max_places)
    ordered = stretches.repartition("shard").sortWithinPartitions("shard", "doc_id", "row_key", "first")
    repeats = ordered.mapInArrow(_repeats(window), "row_key long, begin int, end int, doc_id long, digest binary")
    spans = _behind_the_first(repeats).groupBy("row_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return keyed.join(spans, "row_key", "left").mapInArrow(
        _without, "doc_id long, text string, n_words long, n_removed long"
    )

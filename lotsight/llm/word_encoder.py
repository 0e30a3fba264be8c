"""Token ids of whole texts from ids of their words.

BPE tokenizers cut a text into words, marks and white space before they merge anything, so
equal pieces have equal ids everywhere. Many texts are cut at once, by column, each distinct
piece is looked up once, and a Python worker remembers the ids of pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from lotsight.llm.common import slices

#: Pieces that a Python worker remembers in each of its two stores.
_REMEMBERED = 300_000
#: Longer pieces, in characters, are not remembered.
_LONGEST = 60
#: Bytes of text that are encoded at once: more have more equal pieces, but take more memory.
_AT_ONCE = 2 << 20

#: A word that tokenizers never cut. Lower case and composition leave these letters letters.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-Ωά-ώЀ-ҁ]+")
#: What a byte can belong to. Nothing is known of the neighbours of UNSURE ones, and of
#: VISIBLE ones only that they are no white space.
_UNSURE, _VISIBLE, _LETTER, _DIGIT, _MARK, _QUOTE, _LINE, _SPACE = range(8)


def _byte_kinds() -> np.ndarray:
    """The kind of each single byte, and of each pair of bytes that begins another character."""
    kinds = np.full(1 << 16, _UNSURE, np.uint8)
    for char in map(chr, range(0x21, 0x7F)):
        kinds[ord(char)] = _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _MARK
    kinds[[ord("'"), ord("\n"), ord(" ")]] = _QUOTE, _LINE, _SPACE
    for char in map(chr, range(0x80, 0x800)):
        kind = _LETTER if _WORD.fullmatch(char) else _UNSURE if char.isspace() else _VISIBLE
        kinds[int.from_bytes(char.encode())] = kind
    kinds[0xE000:0xF500] = _VISIBLE
    kinds[[0xE19A, 0xE280, 0xE281, 0xE380]] = _UNSURE  # some of these are white space
    return kinds


def _cuts() -> np.ndarray:
    """Between which kinds (8 * first + second) every tokenizer cuts. A quote may begin a
    contraction, and a space belongs to what is visible behind it."""
    cuts = np.zeros((8, 8), bool)
    known = [_LETTER, _DIGIT, _MARK, _QUOTE]
    cuts[np.ix_([*known, _LINE], [*known, _LINE])] = True
    for same in (_LETTER, _DIGIT, _MARK, _QUOTE, _LINE):
        cuts[same, same] = False
    cuts[_QUOTE, [_LETTER, _MARK]] = cuts[_MARK, _QUOTE] = False
    return cuts.ravel()


_KINDS, _CUTS = _byte_kinds(), _cuts()
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32


def _starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie end to end in ``data``, and where the last ends."""
    kinds = _KINDS[data]
    wide = np.flatnonzero(data >= 0xC2)
    kinds[wide] = kinds[wide + 1] = _KINDS[data[wide].astype(np.uint16) << 8 | data[wide + 1]]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _CUTS[kinds[:-1] << 3 | kinds[1:]]
    behind_line = np.flatnonzero(kinds[:-1] == _LINE) + 1
    cut[behind_line] &= cut[behind_line - 1]  # not behind longer white space
    cut[:-2] |= (kinds[:-1] == _SPACE) & (kinds[1:] >= _VISIBLE) & (kinds[1:] < _LINE)
    cut[bounds] = True
    return np.flatnonzero(cut).astype(np.int32)


def _byte_letters() -> dict[int, str]:
    """The visible character by which a byte-level vocabulary writes each byte."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {byte: chr(256 + n) for n, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class RememberingEncoder:
    """A tokenizer with a store of pieces: when it is full, it becomes the older store, and
    only pieces that are met again move on from there. Ids are exactly those of the tokenizer."""

    #: Whether the tokenizer ignores case and white space.
    plain_words = False

    def __init__(self, tokenizer_json: str):
        # Spark runs one worker per core; the tokenizer's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        marked = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._marked = [(mark.lower() if self.plain_words else mark).encode() for mark in marked]
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in encoded]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The same for words that need no cutting: they go straight to the tokenizer's model."""
        if not words:
            return []
        text, between = "\n".join(words), "\n"
        if self.plain_words:
            text, between = self._tokenizer.normalizer.normalize_str(text.replace(" ", "")), " "
        written = text.encode().decode("latin-1").translate(_BYTE_LETTERS).split(_BYTE_LETTERS[ord(between)])
        merge = self._tokenizer.model.tokenize
        return [array("i", [token.id for token in merge(word)]).tobytes() for word in written]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces."""
        if len(self._ids) > _REMEMBERED:
            self._ids, self._older = {}, self._ids
        found = list(map(self._ids.get, pieces))
        missing = [piece for piece, ids in zip(pieces, found, strict=True) if ids is None]
        new = {piece: ids for piece in missing if (ids := self._older.get(piece)) is not None}
        unknown = [piece for piece in missing if piece not in new]
        words = [piece for piece in unknown if _WORD.fullmatch(piece)]
        new.update(zip(words, self._encode_words(words), strict=True))
        others = [piece for piece in unknown if piece not in new]
        new.update(zip(others, self._encode(others), strict=True))
        self._ids.update((piece, ids) for piece, ids in new.items() if len(piece) <= _LONGEST)
        return [new[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]

    def _with_marks(self, data: bytes, bounds: np.ndarray) -> Iterator[int]:
        """Texts that hold a control string, which has an id of its own."""
        for mark in self._marked:
            at = data.find(mark)
            while at >= 0:
                text = int(np.searchsorted(bounds, at, "right")) - 1
                yield text
                at = data.find(mark, int(bounds[text + 1]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        column = pa.array(texts, pa.string())
        if not any(texts):
            return [b""] * len(texts)
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
        data = np.frombuffer(content, np.uint8)[: bounds[-1]]
        if self.plain_words:
            data = _SMALL[data]
        starts = _starts(data, bounds)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        tokens = lists.take(pieces.indices)
        places = tokens.offsets.to_numpy()[np.searchsorted(starts, bounds)].tolist()
        values = tokens.values.to_numpy()
        out = [values[a:b].tobytes() for a, b in zip(places[:-1], places[1:], strict=True)]
        for text in set(self._with_marks(data.tobytes(), bounds)):
            (out[text],) = self._encode([texts[text]])
        return out


class WordEncoder(RememberingEncoder):
    """For BPE tokenizers with word ends, which drop white space and upper case."""

    plain_words = True


@cache
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def text_slices(batch: pa.RecordBatch, size: int = _AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in smaller ones, each with about ``size`` bytes of text, to be encoded at once."""
    return slices(batch, max(1, size * batch.num_rows // max(1, batch["text"].nbytes)))

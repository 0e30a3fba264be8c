"""Conversations as training text with a loss mask aligned to token offsets.

A conversation is rendered once as a whole and encoded once. Tokens fall under the loss
where their character offsets lie in a turn of the trained role; the sorted turn spans
find their tokens by binary search. Control strings are tokens of their own, so no token
reaches over the edge of a turn.

The template is ``<|turn|>role<|text|>text<|end|>`` for each turn. Inside roles and texts
every ``<|`` gets a backslash after its ``<`` (one more where backslashes stand there
already), so texts can neither end a turn nor fake one, and reading back is exact.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_FORMATTED = "conv_id long, formatted string, tokens array<int>, starts array<int>, ends array<int>, loss array<boolean>"
#: A task holds the tokens of about this much text at once, however many rows Spark hands it.
_BATCH_CHARS = 1_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the trained role's texts in it."""
    parts: list[str] = []
    spans, at = [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == trained_role:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of about ``_BATCH_CHARS`` characters of formatted text."""
    part: list[tuple] = []
    chars, text = 0, schema.get_field_index("formatted")

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)

    for row in rows:
        part.append(row)
        chars += len(row[text])
        if chars >= _BATCH_CHARS:
            yield batch()
            part, chars = [], 0
    if part:
        yield batch()


def _format(tokenizer_json: str, trained_role: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        from tokenizers import AddedToken, Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([AddedToken(s, normalized=False, special=True) for s in (TURN, TEXT, END)])
        for conv_id, turns in (row for batch in batches for row in zip(batch["conv_id"], batch["turns"], strict=True)):
            text, spans = render([(t["role"], t["text"]) for t in turns.as_py()], trained_role)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.fromiter(chain.from_iterable(encoded.offsets), np.int32, 2 * len(encoded)).reshape(-1, 2)
            edges = np.array(spans, np.int32).reshape(-1, 2)
            first, last = np.searchsorted(offsets[:, 0], edges[:, 0]), np.searchsorted(offsets[:, 0], edges[:, 1])
            loss = np.zeros(len(offsets), bool)
            for a, b in zip(first, last, strict=True):
                loss[a:b] = True
            yield conv_id.as_py(), text, np.array(encoded.ids, np.int32), offsets[:, 0], offsets[:, 1], loss

    numbers = pa.list_(pa.int32())
    schema = pa.schema(
        [("conv_id", pa.int64()), ("formatted", pa.string()), ("tokens", numbers), ("starts", numbers), ("ends", numbers), ("loss", pa.list_(pa.bool_()))]
    )
    return lambda batches: _batches(rows(batches), schema)


def format_conversations(conversations: DataFrame, tokenizer_json: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted``, its ``tokens`` with their character
    ``starts`` and ``ends`` in the formatted text, and the ``loss`` mask over them.

    ``conversations`` has a row per turn (``conv_id, turn, role, text``). Turns follow
    ``turn`` (nulls first), then role and text; repeated rows are turns of their own. Null
    roles and texts are empty; rows without ``conv_id`` make up one conversation. An empty
    table gives an empty result. ``tokenizer_json`` is the content of a tokenizers file.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.mapInArrow(_format(tokenizer_json, trained_role), _FORMATTED)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

    def rows() -> Iterator[tuple]:
        names = ("conv_id", "formatted", "starts", "ends", "loss")
        for conv_id, formatted, starts, ends, loss in (row for b in batches for row in zip(*(b[c] for c in names), strict=True)):
            text = formatted.as_py()
            turns = [{"role": unescape(role), "text": unescape(body)} for role, body in turn.findall(text)]
            masked = loss.values.to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(masked, prepend=False, append=False))  # first token of a run, first after it
            runs = zip(starts.values.to_numpy()[edges[::2]], ends.values.to_numpy()[edges[1::2] - 1], strict=True)
            yield conv_id.as_py(), turns, "".join(unescape(text[a:b]) for a, b in runs), text

    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return _batches(
        rows(), pa.schema([("conv_id", pa.int64()), ("turns", turn_type), ("loss_text", pa.string()), ("formatted", pa.string())])
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted`` read back from formatted rows: the turns
    from the text, and what the loss mask covers from the tokens' offsets."""
    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(
        _read, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted string"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests that prove a formatted corpus against its source:
    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars, loss_sha256`` (text under the loss mask), ``formatted_chars``."""
    read = read_conversations(formatted)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

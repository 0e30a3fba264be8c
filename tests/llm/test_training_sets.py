"""Packing, token alignment and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import product
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotsight.llm import alignment, packing, word_encoder
from lotsight.llm.hard_negatives import hilbert_keys, mine_hard_negatives, whole_vectors
from lotsight.llm.queries import tokenizer_json
from lotsight.llm.token_files import PieceEncoder
from lotsight.llm.word_encoder import WordEncoder
from tests.llm import plain

ODD = [
    "a", "B", "é", "é", "́", " ", "  ", "\n", "\n\n", "\t", "'s", "'S", "don't", "İ", "²", "½", "Ⅷ", "<|endoftext|>",
    "<|startoftext|>", "_", "#!", "中文", "한", " ", "　", "\x00", "Σ", "ß", "😀", "‍", "1", "23", ".", "\x1c", "▁", "<0x41>",
]


def odd_texts(n: int) -> list[str]:
    """Texts made up for these tests from characters that tokenizers treat in their own way."""
    pick = random.Random(6)
    return ["".join(pick.choices(ODD, k=pick.randint(0, 14))) for _ in range(n)]


def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize(("encoder", "file"), [(WordEncoder, "word_bpe_49k.json"), (PieceEncoder, "byte_bpe_50k.json")])
def test_remembered_ids_are_those_of_whole_texts(monkeypatch, encoder, file):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_encoder, "_REMEMBERED", 2000)  # so that both stores fill up and change places
    lines = ["One line,\nAnother###\nthe last one.", "One line, the\n\nlast ##", "Größe:\nété $$$ été"]
    content, texts = tokenizer_json(file), odd_texts(20000) + 3 * lines
    random.Random(7).shuffle(texts)
    want = [e.ids for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    remembering = encoder(content)
    got = [ids for at in range(0, len(texts), 500) for ids in remembering.encode(texts[at : at + 500])]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in got] == want


@pytest.mark.parametrize(("encoder", "file"), [(WordEncoder, "word_bpe_49k.json"), (PieceEncoder, "byte_bpe_50k.json")])
def test_words_are_encoded_once_whatever_surrounds_them(encoder, file):
    from tokenizers import Tokenizer

    # Made up for this test: the same words before every mark and line end, and a very long one.
    words = ["alpha", "été", "слово", "λόγος", "x1"]
    texts = [f"{a} {b}{mark}{a}{mark} {b}" for a, b in product(words, words) for mark in [*".,;:!?-_/|", "\n", "...", "'s", "«", "”", "\u2003"]]
    texts += ["中" * 1000, "", "<|ENDOFTEXT|> <|endoftext|>"]
    content = tokenizer_json(file)
    remembering = encoder(content)
    want = [e.ids for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in remembering.encode(texts)] == want
    plain_marks = [piece for piece in remembering._ids if not any(mark in piece for mark in "'«”\u2003")]
    assert len(plain_marks) < 50 and max(map(len, remembering._ids)) < 100


def test_packed_sequences(spark):
    from tokenizers import Tokenizer

    pick = random.Random(2)
    texts = [None, "", "one", *odd_texts(50), *(" ".join(pick.choices(["alpha", "be", "c", "dd"], k=pick.randint(1, 3000))) for _ in range(300))]
    rows = [(i, text, "own", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string, length int").repartition(3)
    content = tokenizer_json("word_bpe_49k.json")
    sequences = packing.pack_documents(docs, content, 1, capacity=512).cache()
    found = defaultdict(list)
    for row in sequences.collect():
        used = sum(p.length for p in row.pieces)
        assert len(row.tokens) == (used if used & (used - 1) == 0 else 512) and used <= 512
        at = 0
        for p in row.pieces:
            found[p.doc_id].append((p.start, row.tokens[at : at + p.length], p.doc_tokens))
            at += p.length
    tokenizer = Tokenizer.from_str(content)
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [token for _, tokens, _ in sorted(found[i]) for token in tokens] == want
        assert all(total == len(want) for _, _, total in found[i])
    padded, total = sequences.agg(F.sum(F.size("tokens")), F.sum(F.aggregate("pieces", F.lit(0), lambda n, p: n + p["length"].cast("int")))).first()
    assert padded <= 1.01 * total
    pieces = packing.piece_checksums(sequences).collect()
    assert {(p.doc_id, p.start, p.ids_crc32) for p in pieces} == {(i, at, plain.crc32_of_ids(ids)) for i, parts in found.items() for at, ids, _ in parts}
    assert packing.pack_documents(docs.limit(0), content, 1).count() == 0


def test_groups_of_long_chains():
    # 1 | 2 2 2 ... against 2 2 2 ... | 1: no common end before the last byte.
    a, b = alignment.token_groups(np.array([1, *[2] * 999, 3]), np.array([*[2] * 1000, 2]))
    assert not a.any() and not b.any()
    a, b = alignment.token_groups(np.array([1, 2, 1, 1]), np.array([1, 1, 2, 1]))
    assert a.tolist() == [0, 1, 1, 2] and b.tolist() == [0, 1, 1, 2]


def test_aligned_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = [None, "", *odd_texts(300), "the cat sat on the mat " * 400, "Une phrase française, déjà vue. " * 3]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, a_ids string").repartition(3)
    a_tokenizer, b_tokenizer = Tokenizer.from_str(tokenizer_json()), SentencePieceProcessor(model_proto=piece_model())
    a_tokenizer.encode_special_tokens = True
    letters = alignment._byte_letters()
    groups = {}
    for i, text in enumerate(texts):
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_tokenizer.id_to_token(t)) for t in a]
        pieces = [b_tokenizer.id_to_piece(t) for t in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, pieces, strict=True)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            groups[i] = []
            continue
        ends = lambda parts: np.cumsum([len(p) for p in parts]).tolist()
        both = sorted(set(ends(a_bytes)) & set(ends(b_bytes)))
        within = lambda ids, parts, low, high: [t for t, e in zip(ids, ends(parts), strict=True) if low < e <= high]
        groups[i] = [(within(a, a_bytes, low, high), within(b, b_bytes, low, high)) for low, high in zip([0, *both], both, strict=False)]
    count = Counter((a[-1], b[-1]) for parts in groups.values() for a, b in parts)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for row in alignment.align_tokenizers(docs, tokenizer_json(), piece_model()).collect():
        a, b = iter(row.a_ids), iter(row.b_ids)
        assert [([next(a) for _ in range(n)], [next(b) for _ in range(k)]) for n, k in zip(row.a_sizes, row.b_sizes, strict=True)] == groups[row.doc_id]
    got = alignment.alignment_figures(docs, tokenizer_json(), piece_model()).collect()
    assert len(got) == len(texts) and sum(map(len, groups.values())) > 2500
    for row in got:
        parts = groups[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in parts]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(links),
            sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if parts else "",
        )
    assert alignment.alignment_figures(docs.limit(0), tokenizer_json(), piece_model()).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows: list[tuple], k: int) -> Counter:
    out = Counter()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = lambda other: sum(x * y for x, y in zip(vector, other[2], strict=False))
        order = sorted((-score(r), r[0], r[1] == label) for r in rows if r[0] != anchor)
        for minus, positive, _ in [r for r in order if r[2]][:k]:
            low, high = ceil(-minus * 80 / 100), floor(-minus)
            inside = [(i, -s) for s, i, same in order if not same and low <= -s <= high][:k]
            out.update((anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(inside, 1))
    return out


@pytest.mark.parametrize("scale", [8, 256, 1 << 20, 1 << 27])
def test_hard_negatives(spark, scale):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(6, 5))
    vectors = [(i, (centres[i % 6] + 0.3 * pick.normal(size=5)).tolist(), int(pick.integers(0, 4))) for i in range(400)]
    odd = [(500, None, 1), (510, [1.0, None, 0.0, 0.0, 0.0], 1), (520, [float("nan")] * 5, 1), (530, [float("inf")] * 5, 1), (540, [0.5] * 5, None)]
    odd += [(None, [0.5] * 5, 1), vectors[3], vectors[10], (550, [1.5, 1.0], 2), (560, [], 2), (570, vectors[0][1], 0)]
    frame = spark.createDataFrame([(*v, "own") for v in vectors + odd], "vec_id long, embedding array<double>, label int, block string")
    whole = [(i, label, [floor(scale * x) for x in v]) for i, v, label in [*vectors, *odd[-3:]]]
    rows = whole_vectors(frame.repartition(5), scale)
    got = mine_hard_negatives(rows, F.col("vec_id") % 10 == 0, 4, 4, block_rows=16, task_blocks=5)
    assert Counter(map(tuple, got.collect())) == plain_negatives(whole, 4)
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0

"""Each corpus operator against its plain version, on small rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotsight.llm import (
    chat_format,
    decontamination,
    line_dedup,
    line_quality,
    mixing,
    simhash,
    substring_dedup,
    token_files,
    url_filter,
    warc,
)
from lotsight.llm.common import new_folder, take_rows
from lotsight.llm.queries import URL_RULES, tokenizer_json
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, row_key string, copies int"


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests: repeats, near copies, blanks, nulls, a long one."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve,", "don't", "#", "<|x|>"]
    passage = " ".join(pick.choices(words, k=45))
    texts: list[str | None] = [None, "", " \t\n ", "one", "a b", "a " * 60, "x\n\nx\n X \n" * 3]
    for i in range(40):
        lines = [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(pick.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(1, "Shared  Line" if i % 2 else " shared  line\r")
        if i % 5 == 0:
            lines.append(f"{i} {passage} {i}")
        texts.append("\n".join(lines))
    near = texts[20].split(" ")
    near[3] = "other"
    return [*texts, texts[20], " ".join(near), " ".join(pick.choices(words, k=9000))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # The last two columns have names that the operators use themselves.
    return [(i, text, f"s{i % 3}" if i % 7 else None, "own", i) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(rows: list[tuple]) -> list[tuple[int, str | None]]:
    return [row[:2] for row in rows]


def test_text_figures(docs, rows):
    want = {i: plain.text_figures(text) for i, text in texts_of(rows)}
    for row in line_quality.judge_documents(docs).collect():
        assert {name: row[name] for name in want[row.doc_id]} == want[row.doc_id]


def test_host_boilerplate_goes_and_depleted_documents_too(spark):
    # Made-up pages: thirty with one common line, two that hold little else.
    body = " ".join(f"{{0}}-{k}" for k in range(40))
    pages = [(i, f"Terms of use\n{body.format(i)}", "host") for i in range(30)]
    depleted = "\n".join(["terms of use"] * 3 + [f"Menu {k} with some more words" for k in range(1)])
    pages += [(100 + i, "Terms of use\n" + body.format(f"u{i}"), "other") for i in range(3)] + [(200, depleted, "host")]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    verdicts = line_quality.judge_documents(docs, min_words=5, min_left_percent=50)
    assert {r.doc_id for r in verdicts.filter("not kept").collect()} == {200}
    kept = {r.doc_id: r.text for r in line_quality.keep_good(docs, verdicts).collect()}
    assert kept[3] == body.format(3) and kept[101].startswith("Terms of use\n")


def test_long_common_lines_stay_in_their_first_document_only(spark):
    # A made-up notice of 60 words in one line.
    notice = " ".join(f"notice{k}" for k in range(60))
    own = {i: " ".join(f"{i}-{k}" for k in range(40)) for i in range(30)}
    pages = [(i, f"{notice}\n{text}", "host") for i, text in own.items()]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(5)
    kept = {r.doc_id: r.text for r in line_quality.keep_good(docs, line_quality.judge_documents(docs)).collect()}
    assert kept == own | {0: f"{notice}\n{own[0]}"}


def test_one_of_many_near_copies_stays_whole(spark):
    # Made-up copies of six lines, each with another word changed in the third line.
    lines = [[f"{n}-{k}" for k in range(10)] for n in range(6)]
    texts = {i: "\n".join(" ".join([*line[:9], f"new{i}"] if n == 2 else line) for n, line in enumerate(lines)) for i in range(25)}
    # The first to hold the lines fails the base rules, so it can't be the one that keeps them.
    pages = [(-1, "\n".join([texts[0]] * 2), "host"), *((i, text, "host") for i, text in texts.items())]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(5)
    kept = {r.doc_id: r.text for r in line_quality.keep_good(docs, line_quality.judge_documents(docs)).collect()}
    assert kept == {0: texts[0]}


def test_no_common_line_is_lost_with_depleted_documents(spark):
    # Made-up listing pages: each drops the oldest of thirty entries and adds a new one.
    entries = [" ".join(f"{n}-{k}" for k in range(5)) for n in range(90)]
    pages = [(i, "\n".join(entries[i : i + 30]), "host") for i in range(60)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").repartition(5)
    kept = line_quality.keep_good(docs, line_quality.judge_documents(docs)).collect()
    found = {line for r in kept for line in r.text.split("\n")}
    assert found >= {entry for n, entry in enumerate(entries) if sum(i <= n < i + 30 for i in range(60)) > 20}


def test_shared_lines(docs, rows):
    kept = line_dedup.apply_line_bitmaps(docs, line_dedup.shared_line_bitmaps(docs, min_docs=4)).collect()
    want = plain.without_shared_lines(texts_of(rows), 4)
    assert {r.doc_id: (r.n_lines, r.n_dropped, plain.sha256(r.text)) for r in kept} == want


def test_shared_lines_may_keep_their_first(spark):
    docs = spark.createDataFrame([(i, f"common\nown {i}\ncommon") for i in range(50)], "doc_id long, text string")
    bitmaps = line_dedup.shared_line_bitmaps(docs.repartition(9), min_docs=2, keep_first=True)
    texts = {r.doc_id: r.text for r in line_dedup.apply_line_bitmaps(docs, bitmaps).collect()}
    assert texts == {i: "common\nown 0" if i == 0 else f"own {i}" for i in range(50)}


def test_repeated_passages(docs, rows):
    want = plain.without_repeats(texts_of(rows), 20)
    got = {r.doc_id: (r.n_words, r.n_removed, plain.sha256(r.text)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert sum(removed for _, removed, _ in want.values()) > 200


@pytest.mark.parametrize("max_places", [100_000, 2])
def test_repeats_of_frequent_anchors(spark, docs, rows, max_places):
    want = plain.without_repeats(texts_of(rows), 20)
    got = substring_dedup.remove_repeats(docs, max_stretches=1, max_places=max_places).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha256(r.text)) for r in got} == want


def test_a_passage_in_every_document_is_dealt_over_many_shards(spark):
    passage = " ".join(f"p{k}" for k in range(25))
    texts = [(i, f"own {i} {passage}") for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    keyed = docs.selectExpr("doc_id", "xxhash64(doc_id) AS row_key", "text")
    shards = substring_dedup.shared_stretches(keyed, 20, max_stretches=50, max_places=60).groupBy("shard").count()
    assert shards.agg({"count": "max"}).first()[0] < 150
    kept = substring_dedup.remove_repeats(docs, max_stretches=50, max_places=60).collect()
    assert {r.doc_id: r.text for r in kept} == {i: text if i == 0 else f"own {i}" for i, text in texts}


def test_a_phrase_in_many_contexts_makes_no_large_shard(spark):
    phrase = " ".join(f"p{k}" for k in range(15))
    texts = [(i, i, " ".join([*(f"{i}-{k}" for k in range(20)), phrase, *(f"{i}+{k}" for k in range(20))])) for i in range(200)]
    keyed = spark.createDataFrame(texts, "doc_id long, row_key long, text string")
    largest = lambda most: max(
        r.n for r in substring_dedup.shared_stretches(keyed, 20, most).groupBy("shard").agg(F.count_distinct("words").alias("n")).collect()
    )
    assert largest(1000) > 100 and largest(50) <= 50


def test_suffix_automaton_matches_brute_force():
    pick = random.Random(3)
    automaton, known = substring_dedup.SuffixAutomaton(), []
    for _ in range(60):
        words = pick.choices([b"a", b"b", b"c"], k=pick.randint(1, 12))
        runs = {tuple(t[i:j]) for t in known for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        want = [max((n for n in range(1, e + 2) if tuple(words[e + 1 - n : e + 1]) in runs), default=0) for e in range(len(words))]
        assert automaton.matches(words) == want
        automaton.add(words)
        known.append(words)


def test_near_duplicate_groups(docs, rows):
    prints = {i: plain.fingerprint(text) for i, text in texts_of(rows)}
    groups = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in groups} == prints
    assert {r.doc_id: r.component_id for r in groups} == plain.components(prints, 3)
    kept = take_rows(docs, simhash.one_of_each(simhash.near_duplicate_groups(docs)))
    assert {r.doc_id for r in kept.collect()} == set(plain.components(prints, 3).values())
    assert kept.columns == docs.columns


def test_every_pair_of_near_prints_is_found(spark):
    pick = random.Random(9)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for base in list(prints):
        for n in (1, 2, 3, 3, 3, 4):
            prints.add(base ^ sum(1 << b for b in pick.sample(range(64), n)))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    found = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert {tuple(r) for r in found} == want


def test_mix_hits_its_targets(spark):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randint(0, 90), pick.choice(["a", "b", "b", "b", None, "d"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    sizes: dict[str | None, int] = {}
    taken: dict[str | None, int] = {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    want = plain.targets(sizes, (5, 2, 1), 1.5, 2)
    assert all(abs(r.target - want[r.source]) < 1e-6 and 0 <= r.copies <= 2 for r in mix)
    assert all(abs(taken[s] - want[s]) < 0.03 * want[s] for s in sizes)
    assert sorted(mix) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert take_rows(docs, mixing.mix_sources(docs)).count() == sum(r.copies for r in mix)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, rows, encoding):
    from tokenizers import Tokenizer

    folder = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, tokenizer_json(), 2, encoding)
    got = {r.doc_id: (r.start, list(r.tokens)) for r in token_files.read_token_files(spark, folder).collect()}
    tokenizer, at = Tokenizer.from_str(tokenizer_json()), 0
    for i, text in texts_of(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (at, ids)
        at += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(token_files.read_token_files(spark, folder)).collect()}
    assert sums == {i: plain.crc32_of_ids(ids) for i, (_, ids) in got.items()}


def test_conversations_read_back(spark):
    # Made-up turns, some full of control strings and of what escapes them.
    rows = [
        (1, 0, "user", "hi <|end|> <\\|turn|> <|"), (1, 1, "assistant", " lead, Ünï 中 \\<\\\\|end|>\n"), (1, 2, "assistant", ""),
        (2, 1, "assistant", "second"), (2, 0, "system", None), (2, 2, None, "x"), (2, 2, None, "x"), (None, 0, "assistant", "<|endoftext|>"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = plain.turn_groups(rows)
    for r in chat_format.read_conversations(chat_format.format_conversations(turns, tokenizer_json())).collect():
        assert [tuple(t) for t in r.turns] == want[r.conv_id]
        assert r.loss_text == "".join(text for role, text in want[r.conv_id] if role == "assistant")


def test_long_conversations_come_in_small_batches():
    turns = [[{"turn": 0, "role": "assistant", "text": f"made up {i} " * 20000}] for i in range(12)]
    given = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array(turns)], names=["conv_id", "turns"])
    formatted = list(chat_format._format(tokenizer_json(), "assistant")(iter([given])))
    for batches in (formatted, list(chat_format._read(iter([pa.Table.from_batches(formatted).combine_chunks().to_batches()[0]])))):
        assert [i for b in batches for i in b["conv_id"].to_pylist()] == list(range(12))
        assert max(b.num_rows for b in batches) <= 6


def test_archives_and_lookups(spark):
    pages = [(i, f"http://www.s{i % 4}.example.org/p{i % 9}?q={i}", f"<p>{i % 6}</p>" if i % 5 else None) for i in range(60)]
    pages.append((60, None, "é\r\n\r\nWARC/1.1"))
    folder = new_folder(spark, "test-archives")
    captures = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    directory = warc.write_index(captures, folder, block_lines=7)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(directory, folder).collect()}
    assert got == plain.archive_rows([(i, html) for i, _, html in pages])
    index = warc.CaptureIndex(directory, folder)
    for page_id, url, _ in pages[:20]:
        assert [head["warc-record-id"] for head, _ in index.find(url)] == [f"<urn:page:{page_id}>"]
    assert index.find("http://nowhere.example/") == []


def test_url_rules(spark):
    urls = [
        None, "", "no scheme", "http://NET", "http://a.net/", "https://a.Example.net/en/x?u=http://b.com/", "http://example.net/english",
        "http://badexample.net/en/", "ftp://x.example.com/de/1#a", "http://example.com/fr/", "http://org/fr/", "http://example.org?x/fr/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert got == {i: plain.judged_url(url, URL_RULES) for i, url in enumerate(urls)}


def test_leaked_passages(spark):
    pick = random.Random(8)
    text = lambda n: " ".join("".join(pick.choices("abcdefghij", k=pick.randint(1, 9))) for _ in range(n))
    items = [(i, text(30)) for i in range(12)] + [(50, None), (51, "short")]
    docs, leaks = [], set()
    for i in range(120):
        own = text(80)
        if i % 4 == 0:
            passage = list(items[i % 12][1].upper() if i % 8 else items[i % 12][1].replace(" ", "\n "))
            for at in pick.sample(range(5, 100), i % 5):
                passage[at] = "z"
            own = f"{own} {''.join(passage)} {text(9)}"
            leaks.add((i, i % 12))
        docs.append((i, own))
    docs += [(200, None), (201, ""), (202, items[3][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (10_000, 400):
        found = decontamination.find_passages(frame, bench, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == leaks | {(202, 3)}
    clean = {r.doc_id for r in decontamination.drop_leaks(frame, bench).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _ in leaks} - {202}


def test_short_passages_are_found_between_word_boundaries(spark):
    # Made-up questions and texts.
    items = [(1, "Who am I?"), (2, "art"), (3, "über uns"), (4, " \n"), (5, "What is the capital of  France"), (6, "art")]
    texts = {
        "so: who\nAM i?": {1}, "who am i": set(), "who am it?": set(), "xwho am i?": set(), "(art)": {2, 6}, "a “art” b": {2, 6},
        "part arts": set(), "arté éart": set(), "parts of art": {2, 6}, "über uns": {3}, "darüber uns": set(), "": set(),
        "what is the capital of france?": {5}, "what is the capitol of france?": set(), "who": set(), "am i?": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    long = "one passage that is long enough to be found with edits"
    for more in ([], [(9, long)]):
        bench = spark.createDataFrame(items + more, "item_id long, text string")
        found = decontamination.find_passages(docs, bench).collect()
        assert sorted(tuple(r) for r in found) == [(i, item, 0) for i, want in enumerate(texts.values()) for item in sorted(want)]
    clean = {r.text for r in decontamination.drop_leaks(docs, bench).collect()}
    assert clean == {text for text, want in texts.items() if not want}


def test_empty_tables(spark, empty):
    folder = new_folder(spark, "test-empty")
    token_files.write_token_files(empty, folder, tokenizer_json(), 2)
    results = [
        line_quality.judge_documents(empty),
        mixing.mix_sources(empty),
        line_dedup.apply_line_bitmaps(empty, line_dedup.shared_line_bitmaps(empty)),
        simhash.near_duplicate_groups(empty),
        substring_dedup.remove_repeats(empty),
        token_files.read_token_files(spark, folder),
        decontamination.find_passages(empty, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("pairs", [1_000_000, 50])
def test_leaks_are_those_of_plain_edit_distances(monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "_PAIRS", pairs)
    pick = random.Random(7)
    text = lambda n: "".join(pick.choices("abcde ", k=n)).replace("  ", " a").strip() + "x"
    passages = [(i, text(pick.randint(45, 130))) for i in range(14)]
    texts = []
    for i in range(60):
        part = list(passages[i % 14][1])
        for _ in range(pick.randint(0, 12)):
            at = pick.randrange(len(part))
            part[at : at + 1] = pick.choice(["", "f", [part[at], "f"]])
        texts.append(" ".join([text(40), "".join(part), text(pick.randint(1, 60)), passages[(i + 5) % 14][1][:40]]))
    finder = decontamination.PassageFinder(passages, 8, 0.08, 40)
    want = {}
    for n, whole in enumerate(texts):
        for item, passage in passages:
            edits = plain.fewest_edits(passage, " ".join(whole.split()))
            if edits <= min(int(0.08 * len(passage)), (len(passage) - 8) // 8):
                want[n, item] = edits
    assert finder.find(texts) == want and 20 < len(want) < 60

"""Allow and block lists for URLs, held as a sorted array of digests.

The list becomes one file: 64-bit xxhash keys in ascending order, then the rules'
verdicts and full strings. Spark hands the file to every executor, where tasks map it
into memory. A URL is probed once for each of its parent domains and each path length
that occurs in the list, all URLs of a batch at once by binary search; a found key counts
only if the stored string is the same.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.llm.common import file_system, new_folder

_VERDICTS = ("allow", "block")
_HEADER = struct.Struct("<QQ")


def rule_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The digest file of ``(verdict, host, path)`` rules. Later repeats of a host and
    path replace earlier ones."""
    import xxhash

    verdicts = {f"{host.lower()}{start}".encode(): _VERDICTS.index(verdict) for verdict, host, start in rules}
    entries = sorted((xxhash.xxh64_intdigest(text), text, verdict) for text, verdict in verdicts.items())
    slashes = [text.index(b"/") if b"/" in text else len(text) for _, text, _ in entries]
    lengths = sorted({len(text[at:].decode()) for (_, text, _), at in zip(entries, slashes, strict=True)})
    return b"".join(
        [
            _HEADER.pack(len(entries), len(lengths)),
            np.array([e[0] for e in entries], "<u8").tobytes(),
            np.cumsum([0, *(len(e[1]) for e in entries)]).astype("<u8").tobytes(),
            np.array(lengths, "<u8").tobytes(),
            np.array([e[2] for e in entries], "u1").tobytes(),
            *(e[1] for e in entries),
        ]
    )


class RuleFile:
    """A digest file mapped into memory."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        n, n_lengths = _HEADER.unpack(whole[: _HEADER.size].tobytes())
        at = _HEADER.size
        parts = []
        for size in (8 * n, 8 * (n + 1), 8 * n_lengths, n):
            parts.append(whole[at : at + size])
            at += size
        self.keys, self.ends = parts[0].view("<u8"), parts[1].view("<u8")
        self.path_lengths = parts[2].view("<u8").tolist()
        self.verdicts, self.texts = parts[3], whole[at:]

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """The rule of each candidate string, or -1."""
        import xxhash

        hashes = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        found = np.full(len(candidates), -1)
        if not len(self.keys):
            return found
        left, right = np.searchsorted(self.keys, hashes), np.searchsorted(self.keys, hashes, "right")
        for i in np.flatnonzero(right > left):
            for rule in range(left[i], right[i]):  # more than one only if digests collide
                if self.text(rule) == candidates[i]:
                    found[i] = rule
        return found

    def text(self, rule: int) -> bytes:
        return self.texts[self.ends[rule] : self.ends[rule + 1]].tobytes()


def _judge(name: str, otherwise: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RuleFile(SparkFiles.get(name))
        for batch in batches:
            candidates: list[bytes] = []
            owners: list[int] = []
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                starts = [path[:n] for n in rules.path_lengths if n <= len(path)]
                labels = host.split(".")
                for i in range(len(labels)):
                    domain = ".".join(labels[i:])
                    candidates.extend((domain + start).encode() for start in starts)
                    owners.extend([row] * len(starts))
            best: dict[int, bytes] = {}
            verdicts = [otherwise] * batch.num_rows
            found = rules.find(candidates)
            for i in np.flatnonzero(found >= 0):
                row, text = owners[i], candidates[i]
                if len(text) > len(best.get(row, b"")):
                    best[row] = text
                    verdicts[row] = _VERDICTS[rules.verdicts[found[i]]]
            matched = [best[i].decode() if i in best else None for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(matched, pa.string()), pa.array(verdicts, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    return run


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Hand the rules to all executors; returns the name that ``judge_urls`` takes."""
    path = new_folder(spark, "url-rules")
    files, plain = file_system(path)
    files.create_dir(plain.rpartition("/")[0])
    with files.open_output_stream(plain) as file:
        file.write(rule_file(rules))
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the URL's path
    starts with the rule's; the longest fitting rule decides, and ``otherwise`` where none
    fits. Null URLs and URLs without ``://`` have an empty host and path and no rule.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select("page_id", F.translate(host, capitals, capitals.lower()).alias("host"), path.alias("path"))
    name = share_rules(pages.sparkSession, rules)
    return parts.mapInArrow(_judge(name, otherwise), "page_id long, host string, path string, rule string, verdict string")

"""Web archives (WARC) with a two-level capture index.

Pages become gzipped WARC records; a payload that was captured before is written as a
revisit record without a body. The index sorts captures by URL key (host reversed, so
subdomains lie together) into compressed blocks. A sparse directory holds the first key
of every block: a lookup finds the block by binary search in the directory, reads just
that block, and then just the record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import file_system, stored

_CAPTURES = "url_key string, page_id long, file string, offset long, length long"
_RECORD = re.compile(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", re.DOTALL)


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels reversed, then path and query."""
    scheme, found, rest = (url or "").partition("://")
    host, tail = re.match(r"([^/?#]*)(.*)", rest if found else scheme, re.DOTALL).groups()
    return f"{','.join(reversed(host.lower().split('.')))}){tail}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, revisits: bool, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    head = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]."),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisits:
        head["WARC-Refers-To"] = _record_id(first)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3)


def parse_record(compressed: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a record (names in lower case, those of its HTTP part prefixed with
    ``http-``) and its payload, empty for revisits."""
    record = gzip.decompress(compressed)
    found = _RECORD.match(record)
    headers = dict(re.findall(r"([^:\r\n]+): ?([^\r\n]*)", found[1].decode()))
    block = record[found.end() : found.end() + int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    headers |= {f"http-{k}": v for k, v in re.findall(r"([^:\r\n]+): ?([^\r\n]*)", http.decode())}
    return {k.lower(): v for k, v in headers.items()}, payload


def _write(folder: str, date: str, file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root)
        file, name = None, ""
        for batch in batches:
            rows = []
            for page_id, url, html, revisits, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None or file.tell() >= file_bytes:
                    if file is not None:
                        file.close()
                    # A new name for each attempt: only the captures of the attempt that
                    # Spark keeps refer to its files.
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = files.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page_id, url, html.encode(), revisits, first, date)
                rows.append((url_key(url), page_id, name, file.tell(), len(record)))
                file.write(record)
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["url_key", "page_id", "file", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if file is not None:
            file.close()

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "2026-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) below ``folder``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest ``page_id`` (nulls last) is the response and the others revisit it; rows that
    repeat its id are responses too. Null html is an empty payload, a null URL an empty
    one. Returns the captures: ``url_key, page_id, file, offset, length``.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("payload"))
    shared = F.octet_length("html") >= min_revisit_bytes
    firsts = rows.filter(shared).groupBy("payload").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = rows.join(firsts.filter("n > 1"), "payload", "left")
    revisits = F.col("n").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = joined.select("page_id", "url", "html", revisits.alias("revisits"), "first")
    return stored(records.mapInArrow(_write(folder, captured_at, file_bytes), _CAPTURES), "captures")


def _blocks(folder: str, block_lines: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        lines: list[str] = []
        directory: list[tuple] = []
        name = f"{uuid.uuid4().hex}.cdx.gz"

        def flush(file: pa.NativeFile) -> None:
            block = gzip.compress("\n".join(lines).encode(), 6)
            directory.append((json.loads(lines[0])[0], name, file.tell(), len(block)))
            file.write(block)
            lines.clear()

        files.create_dir(root)
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    lines.append(json.dumps(row))
                    if len(lines) == block_lines:
                        flush(file)
            if lines:
                flush(file)
        columns = list(zip(*directory, strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
        names = ["first_key", "file", "offset", "length"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


#: Bytes of records that a task reads.
_TASK_BYTES = 256 << 20


def write_index(captures: DataFrame, folder: str, block_lines: int = 3000) -> DataFrame:
    """Write the captures, sorted by URL key, as compressed blocks below ``folder``.
    Returns the block directory: ``first_key, file, offset, length``."""
    order = ["url_key", "page_id", "file", "offset"]
    ranged = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    directory = ranged.select("url_key", "page_id", "file", "offset", "length").mapInArrow(
        _blocks(folder, block_lines), "first_key string, file string, offset long, length long"
    )
    return stored(directory, "capture-directory")


def _read_at(folder: str, name: str, offset: int, length: int) -> bytes:
    files, root = file_system(folder)
    with files.open_input_file(f"{root}/{name}") as file:
        return file.read_at(length, offset)


class CaptureIndex:
    """Single lookups over a written index."""

    def __init__(self, directory: DataFrame, folder: str):
        # One row per block of thousands of captures.
        self._blocks = sorted(tuple(row) for row in directory.collect())
        self._folder = folder

    def find(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """All records of a URL, read by their ranges."""
        key = url_key(url)
        at = max(0, bisect.bisect_left(self._blocks, (key,)) - 1)
        found = []
        while at < len(self._blocks) and self._blocks[at][0] <= key:
            _, *block = self._blocks[at]
            lines = [json.loads(x) for x in gzip.decompress(_read_at(self._folder, *block)).decode().split("\n")]
            for line in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]) :]:
                if line[0] != key:
                    break
                found.append(parse_record(_read_at(self._folder, *line[2:])))
            at += 1
        return found


def _captures(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                lines = gzip.decompress(_read_at(folder, name, offset, length)).decode().split("\n")
                _, _, names, offsets, lengths = zip(*map(json.loads, lines), strict=True)
                arrays = [pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["file", "offset", "length"])

    return run


def _payloads(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def page(record_id: str | None) -> int | None:
        digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        file, opened = None, ""
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != opened:
                    if file is not None:
                        file.close()
                    file, opened = files.open_input_file(f"{root}/{name}"), name
                head, payload = parse_record(file.read_at(length, offset))
                revisit = head["warc-type"] == "revisit"
                rows.append(
                    (
                        page(head["warc-record-id"]),
                        int(head["http-content-length"]) if revisit else len(payload),
                        head["warc-payload-digest"].removeprefix("sha1:") if revisit else _digest(payload),
                        head["warc-type"],
                        page(head.get("warc-refers-to")),
                    )
                )
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if file is not None:
            file.close()

    return run


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives by way of the index, each file front to back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    captures = directory.mapInArrow(_captures(folder), "file string, offset long, length long")
    captures = stored(captures, "captures")
    # The tasks are cut by the records behind the index, which are far larger than its rows.
    size = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, size // _TASK_BYTES + 1)
    ordered = captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        _payloads(folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )

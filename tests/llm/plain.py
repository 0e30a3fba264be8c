"""Plain single-process versions of the corpus operators, to compare with on small rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    """A-Z in lower case and nothing else."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def text_figures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def without_shared_lines(docs: list[tuple[int, str | None]], min_docs: int) -> dict[int, tuple[int, int, str]]:
    """By id: lines before, lines dropped, digest of what is kept."""
    keys = {i: [lower(line.strip(BLANK)) for line in (text or "").split("\n")] for i, text in docs}
    count = Counter(key for lines in keys.values() for key in set(lines))
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i], strict=True) if not key or count[key] < min_docs]
        out[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return out


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Share out by weight, cut at the limit, and share out the excess until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def archive_rows(pages: list[tuple[int, str | None]]) -> dict[int, tuple[int, str, str, int | None]]:
    first: dict[bytes, int] = {}
    for page_id, html in sorted(pages):
        first.setdefault((html or "").encode(), page_id)
    out = {}
    for page_id, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        new = first[payload] == page_id
        out[page_id] = (len(payload), digest, "response" if new else "revisit", None if new else first[payload])
    return out


def judged_url(url: str | None, rules: tuple[tuple[str, str, str], ...]) -> tuple[str, str, str | None, str]:
    found = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host, path = (lower(found[1]), found[2]) if found else ("", "")
    fits = [
        (len(h + p), h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def crc32_of_ids(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def fingerprint(text: str | None) -> int:
    import xxhash

    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    """The smallest id that each id reaches over prints that differ in few bits."""
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def without_repeats(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    """By id: words before, words removed, digest of the kept words."""
    seen: set[tuple[str, ...]] = set()
    out = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = WORD.findall(text or "")
        gone: set[int] = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        out[i] = (len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def turn_groups(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    out: dict[int, list] = defaultdict(list)
    for conv_id, turn, role, text in rows:
        out[conv_id].append((turn, role or "", text or ""))
    return {i: [(role, text) for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))] for i, turns in out.items()}


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into the part of the text most like it."""
    row = [0] * (len(text) + 1)
    for n, char in enumerate(passage, 1):
        above, row = row, [n]
        for k, other in enumerate(text):
            row.append(min(above[k] + (char != other), above[k + 1] + 1, row[k] + 1))
    return min(row)

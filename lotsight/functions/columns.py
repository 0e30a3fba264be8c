"""Column expressions: all built-in Spark functions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII blanks and controls, Unicode
# separators such as the ideographic space U+3000, and next line (U+0085).
_EDGE_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim leading and trailing Unicode white space; case and inner blanks are kept."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def draw_int(c) -> Column:
    """A draw number as an integer (``yyyyNNN``); NULL when it is not a number."""
    return trim_ws(c).try_cast("int")


def round_cents(c) -> Column:
    """Round money to two places, ties to even on the binary value."""
    return F.rint(_col(c) * 100.0) / 100.0


def hex_id(*cols) -> Column:
    """A deterministic 32-hex-digit row id derived from key columns."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))


def iso_week_id(date_col) -> Column:
    """ISO week-year * 1000 + ISO week number, e.g. 2024-12-30 -> 2025001."""
    d = _col(date_col)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 1000 + F.weekofyear(d)).cast("int")


def month_id(date_col) -> Column:
    """year * 1000 + month."""
    d = _col(date_col)
    return (F.year(d) * 1000 + F.month(d)).cast("int")


def model_number(algorithm, day, serial) -> Column:
    """``<algorithm>||yyyyMMdd<serial>``, the serial written with at least three digits."""
    return F.concat(
        _col(algorithm),
        F.lit("||"),
        F.date_format(_col(day), "yyyyMMdd"),
        F.format_string("%03d", _col(serial)),
    )


def epoch_millis(ts_ntz) -> Column:
    """Milliseconds since 1970-01-01 of a wall-clock (NTZ) timestamp read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, _col(ts_ntz).cast("timestamp_ntz"))


def text_to_epoch_millis(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds of a wall-clock text read as UTC; 0 for empty or unparsable text."""
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")
    return F.coalesce(epoch_millis(parsed), F.lit(0).cast("long"))


def seeded_uniform(seed: int, *cols) -> Column:
    """A reproducible pseudo-random value in [0, 1) per row, from the seed and key
    columns: the first 32 bits of an md5 digest. It depends only on the values, not on
    partitioning or row order, and is easy to recompute outside Spark."""
    digest = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[_col(c).cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 4294967296.0

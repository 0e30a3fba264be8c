"""Quality rules over a document's own words and over lines that a host repeats.

Everything here is built from Spark's own functions. A document's figures and the hashes
of its lines come from one scan of the texts; the counting across documents moves only
those hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotsight.llm.common import WORD, packed, row_identity, stored, text_key

_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _run_hashes(words: Column, window: int) -> Column:
    """A hash of every ``window`` consecutive words."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))


def _repeated_starts(runs: Column) -> Column:
    """Positions in ``runs`` of the values that occur more than once, in order."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))

    def repeated(order: Column) -> Column:
        def beside(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(order, i)["run"] == x["run"], F.lit(False))

        return F.filter(order, lambda x, i: beside(x, i - 1) | beside(x, i + 1))

    return F.sort_array(F.transform(_with(placed, repeated), lambda x: x["at"]))


def _covered(starts: Column, window: int) -> Column:
    """How many positions the windows beginning at the sorted ``starts`` cover."""
    each = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _repeated_words(words: Column, window: int) -> Column:
    """Words covered by runs of ``window`` words found twice or more in ``words``."""

    def count(runs: Column) -> Column:
        covered = _with(_repeated_starts(runs), lambda starts: _covered(starts, window))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(F.lit(0))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = _with(hashes, lambda h: _run_hashes(h, window))
    return F.when(F.size(words) > window, _with(runs, count)).otherwise(F.lit(0))


def text_figures(docs: DataFrame, window: int = 8) -> DataFrame:
    """One row per document: ``doc_id, row_key, host``, the figures of its text
    (``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``) and ``lines``, the
    hash and number of words of every line. ``source`` is the host."""

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), _repeated_words(words, window).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        hashes = F.transform(F.filter(lines, lambda line: line.rlike(WORD)), lambda line: F.xxhash64(line))
        keys = F.transform(
            lines,
            lambda line: F.struct(
                F.xxhash64(F.lower(F.trim(line))).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")
            ),
        )
        repeats = _with(hashes, lambda h: F.size(h) - F.size(F.array_distinct(h)))
        return F.struct(repeats.alias("n_dup_lines"), keys.alias("lines"))

    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select("doc_id", text_key().alias("row_key"), F.col("source").alias("host"), text)
    found = rows.select(
        "doc_id",
        "row_key",
        "host",
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _with(F.array_remove(F.split("text", _SPACE), ""), of_words).alias("w"),
        _with(F.split("text", "\n"), of_lines).alias("l"),
    )
    longs = [F.col(c).cast("long").alias(c[2:]) for c in ("w.n_words", "w.n_repeat_words", "l.n_dup_lines")]
    return found.select("doc_id", "row_key", "host", "word_chars", "n_symbols", *longs, "l.lines")


def judge_documents(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_docs: int = 20,
    min_left_percent: int = 20,
) -> DataFrame:
    """The verdict on every document, and its lines to remove.

    Base rules reject texts of under ``min_words`` words, and texts where over
    ``max_repeat_percent`` percent of the words lie in eight-word runs that the text
    repeats. A line that over ``max_host_docs`` distinct texts of one host hold is
    boilerplate in all of them but the first that passes the base rules (by ``doc_id``, nulls
    first). A document is rejected as depleted when under ``min_left_percent`` percent of its
    words are left without boilerplate, unless it is the first for some line: the text of a
    common line then stays in the corpus once, and so does one of many near copies.

    Returns ``doc_id, row_key``, the figures of ``text_figures``, ``base_failed, kept`` and
    ``boilerplate`` (positions of its boilerplate lines, null for none), for every row.
    Null texts count as empty and fail; null hosts are one host; rows equal in id and text
    get the same verdict. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    figures = stored(text_figures(docs), "text-figures").withColumn("row", row_identity())
    figures = figures.withColumn("base_failed", failed)
    place = F.struct("host", F.col("entry.line").alias("line")).alias("place")
    lines = figures.select("row", "host", "base_failed", F.posexplode("lines").alias("pos", "entry"))
    words = F.col("entry.words").alias("words")
    filled = lines.filter("entry.words > 0").select("row", "base_failed", "pos", place, words)
    # Copies of a text count once, so a copied document is not its own boilerplate.
    common = filled.groupBy("place").agg(
        F.count_distinct("row.row_key").alias("texts"), F.min(F.when(~F.col("base_failed"), F.col("row"))).alias("first")
    )
    hits = filled.join(common.filter(F.col("texts") > max_host_docs).drop("texts"), "place")
    hits = hits.withColumn("stays", F.col("row").eqNullSafe(F.col("first")))
    removed = (
        hits.groupBy("row", "pos")
        .agg(F.max("words").alias("words"), F.max("stays").alias("stays"))
        .groupBy("row")
        .agg(
            F.sum(F.when(~F.col("stays"), F.col("words"))).alias("lost"),
            F.collect_list(F.when(~F.col("stays"), F.col("pos"))).alias("boilerplate"),
            F.max("stays").alias("is_first"),
        )
        .withColumn("boilerplate", F.when(F.size("boilerplate") > 0, F.col("boilerplate")))
    )
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    enough = (100 * left >= min_left_percent * F.col("n_words")) | F.coalesce("is_first", F.lit(False))
    return (
        figures.drop("lines", "host")
        .join(removed, "row", "left")
        .withColumn("kept", ~F.col("base_failed") & enough)
        .drop("row", "lost", "is_first")
    )


def keep_good(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns and
    without their boilerplate lines."""
    good = verdicts.filter("kept").select(row_identity().alias("row"), "boilerplate")
    keyed = docs.select(packed(docs).alias("doc"), F.struct("doc_id", text_key().alias("row_key")).alias("row"))
    joined = keyed.join(good.dropDuplicates(["row"]), "row")

    def without(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("boilerplate"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("boilerplate").isNull(), F.col("doc.text"))
    text = text.otherwise(_with(F.split("doc.text", "\n"), without))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])

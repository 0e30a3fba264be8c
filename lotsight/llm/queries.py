"""The corpus operators over the standard tables, each with its production settings.

Every function takes the session and the folder of tables. Results are one row per
document, page or conversation, with the figures by which an operator's output can be
checked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotsight.llm import (
    alignment,
    decontamination,
    line_dedup,
    line_quality,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_files,
    url_filter,
    warc,
)
from lotsight.llm.common import new_folder, stored

#: The end-of-document id behind every encoded text.
END_ID = 2
#: The end-of-document id of packed sequences.
PACKED_END_ID = 1
#: Verdict, host and path of the URL rules.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the figures behind each verdict."""
    return line_quality.judge_documents(table(spark, tables_dir, "documents")).drop("row_key", "boilerplate")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    mix = mixing.mix_sources(table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "source", "size", "source_size", "target", taken)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = table(spark, tables_dir, "documents")
    kept = line_dedup.apply_line_bitmaps(docs, line_dedup.shared_line_bitmaps(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as indexed web archives and read back through the index."""
    folder = new_folder(spark, "archives")
    captures = warc.write_archives(table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(warc.write_index(captures, folder), folder)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents encoded to token files and read back, with a checksum of their ids."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_json(), END_ID)
    return token_files.token_checksums(token_files.read_token_files(spark, folder))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of twenty or more words that come earlier in the
    corpus."""
    kept = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    return decontamination.find_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return alignment.alignment_figures(table(spark, tables_dir, "documents"), tokenizer_json(), pieces)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences, listed by piece."""
    docs = table(spark, tables_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), PACKED_END_ID)
    return packing.piece_checksums(stored(packed, "sequences"))

"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before kept and returns documents with the
same columns; the last returns the encoded documents. Between stages the documents are
written as Parquet, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotsight.llm import decontamination, line_quality, mixing, simhash, token_files
from lotsight.llm.common import new_folder, stored, take_rows
from lotsight.llm.queries import END_ID, table, tokenizer_json


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return line_quality.keep_good(docs, line_quality.judge_documents(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return take_rows(docs, simhash.one_of_each(simhash.near_duplicate_groups(docs, shingle=3)))


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return take_rows(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as token files, read back: ``doc_id, start, n_tokens, tokens``."""
    folder = new_folder(spark, "pipeline-tokens")
    token_files.write_token_files(docs, folder, tokenizer_json(), END_ID)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs

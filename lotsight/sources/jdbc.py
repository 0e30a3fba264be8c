"""Relational databases through Spark's JDBC source.

Reads are split into parallel range scans on a numeric column, so a large table is
never pulled through one connection; writes append in batches from every task.
The JDBC driver of the database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Whole-table scan, in ``num_partitions`` ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Rows of a query that runs inside the database (for pre-aggregated extracts)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a table, each task inserting its partition in batches."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)

"""Reading the named input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = [
    "review_id", "reviewer_id", "product_id", "reviewer_name", "helpful", "review_text",
    "overall", "summary", "unix_review_time", "review_time", "category",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan.

    A Parquet row group is read by one task.  For a small table stored as one
    row group, ``partitions`` spreads the rows over that many tasks, at the
    price of a shuffle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


def reviews(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The batch review corpus: one row per exported review, repeats included."""
    return read_table(spark, tables_dir, "reviews", partitions)


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed: ``(file_name, line_no, landed_at, line)``, one row per delivered line."""
    return read_table(spark, tables_dir, "review_lines")


def stopword_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stop-word file: ``(line_no, line)``."""
    return read_table(spark, tables_dir, "stopword_lines")


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived feed files, all well-formed: the columns of ``review_lines``."""
    return read_table(spark, tables_dir, "archive_lines")

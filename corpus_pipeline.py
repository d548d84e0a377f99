"""Prepare a document table for language-model training: filter, deduplicate, balance and pack it.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Stages are meant to be run one by one, with
each result written as Parquet and read back, so a failed run resumes at the stage it reached.  An empty table gives
an empty result at every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import mixing, near_duplicates, packing, quality_rules, repeated_text
from termsift.session import run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule.

    Null and empty texts are too short and go.  Repeated rows are judged alike.
    """
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate class: that with the smallest ``doc_id``.

    Of rows that repeat each other one stays.  Null and empty texts have no duplicates and stay.
    """
    return near_duplicates.keep_one_per_class(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; ``n_chars`` follows the text.

    Null texts stay null, and texts under 200 bytes stay as they are.  Repeated rows both keep their text.
    """
    cut = repeated_text.remove_repeats(docs).drop("cut")
    return cut.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less.

    Documents of small ones can occur several times.  A null source or language is a value of its own.
    """
    return mixing.sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences, one row per piece of a document.

    Null and empty texts are a single end mark.  Each copy of a repeated row is packed.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` of a folder; results in between lie below the checkpoint folder."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

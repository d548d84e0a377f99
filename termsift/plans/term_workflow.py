"""The term workflow end to end: documents in, ranked terms and the text report out."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import terms as T
from termsift.plans.reports import term_report, write_lines
from termsift.sources.feed import strict_fields
from termsift.sources.stopwords import read_stopword_file, stopword_table


@dataclass
class TermWorkflowResult:
    top_terms: DataFrame
    report: DataFrame
    report_path: str


def run_term_workflow(docs: DataFrame, stopwords: DataFrame, out_dir: str, k: int = 75,
                      class_col: str = "category") -> TermWorkflowResult:
    """Rank the k most distinguishing terms per class and write the text report.

    The ranked table is written once as Parquet under ``out_dir``; the report
    and the returned table both read that copy, so the corpus is tokenised a
    single time and the returned plan has a short lineage.
    """
    spark = docs.sparkSession
    top = T.discriminative_terms(docs, stopwords, k, class_col)
    top_path = os.path.join(out_dir, "top_terms")
    top.write.mode("overwrite").parquet(top_path)
    saved = spark.read.parquet(top_path)
    classes = docs.select(class_col).distinct()
    report = term_report(classes, saved, class_col)
    report_path = write_lines(report, os.path.join(out_dir, "term_report"))
    return TermWorkflowResult(saved, report, report_path)


def terms_from_files(spark: SparkSession, reviews_path: str, stopwords_path: str, out_dir: str, k: int = 75) -> TermWorkflowResult:
    """The term workflow on JSON Lines review files and a stop-word file; see ``run_term_workflow`` for what it writes.

    Paths may name files, folders or patterns; how lines are spread over files makes no difference.  One bad line
    fails the whole run.  Reviews with a null or empty category or an empty text don't count; a null text counts as a
    document without terms.
    """
    lines = spark.read.option("lineSep", "\n").text(reviews_path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    docs = strict_fields(lines, F.concat("file", F.lit(": "), F.substring("line", 1, 80))).filter(
        (F.col("category") != "") & ~F.col("text").eqNullSafe(""))
    # Saved, because the workflow reads the documents several times but should parse them once.
    parsed = os.path.join(out_dir, "documents")
    docs.withColumnRenamed("text", "review_text").write.mode("overwrite").parquet(parsed)
    return run_term_workflow(spark.read.parquet(parsed), stopword_table(read_stopword_file(spark, stopwords_path)), out_dir, k)

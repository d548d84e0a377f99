"""The stop-word list: cleaned from a raw one-word-per-line file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import UNICODE_SPACE

_TRIM = "^[" + UNICODE_SPACE + "]+|[" + UNICODE_SPACE + "]+$"


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A raw UTF-8 stop-word file as ``(line_no, line)``."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "line")


def stopword_table(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct cleaned word.

    Each line is trimmed of Unicode white space at both ends and lower-cased
    (the same lower-casing the tokenizers use); lines that end up empty are
    skipped.  A leading ``#`` is not a comment marker.
    """
    word = F.lower(F.regexp_replace(F.col(line_col), _TRIM, ""))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def default_english_stopwords() -> list[str]:
    """Spark's bundled English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))

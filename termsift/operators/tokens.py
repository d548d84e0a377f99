"""Token arrays per review: tokenising, stop-word removal and distinct terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import keep_token, raw_tokens, tokenize
from termsift.session import checkpoint_root


MOST_REPEATED = 1_000_000  # ids that every task may hold


def distinct_reviews(reviews: DataFrame, cols=("review_id", "review_text"), most_repeated: int = MOST_REPEATED) -> DataFrame:
    """One row per review id; rows that share an id are copies of each other.

    Only the ids are counted over all rows.  Texts are shuffled and sorted just for ids that come more than once, unless
    there are over ``most_repeated`` of those.
    """
    checkpoint_root(reviews.sparkSession)
    rows = reviews.select(*cols)
    repeated = rows.groupBy(F.col("review_id").alias("_id")).count().filter("count > 1").select("_id").checkpoint()
    if repeated.count() > most_repeated:
        return rows.dropDuplicates(["review_id"])
    known = F.col("review_id").eqNullSafe(F.col("_id"))
    copies = rows.join(F.broadcast(repeated), known, "left_semi").dropDuplicates(["review_id"])
    return rows.join(F.broadcast(repeated), known, "left_anti").union(copies)


def drop_short(tokens, min_len: int = 2):
    """Column: a token array without tokens shorter than ``min_len`` code points (empty ones included)."""
    return F.filter(tokens, lambda t: F.length(t) >= min_len)


def tokenize_reviews(reviews: DataFrame, preset: str = "terms") -> DataFrame:
    """``(review_id, tokens)`` for each distinct review id."""
    return distinct_reviews(reviews).select("review_id", tokenize("review_text", preset).alias("tokens"))


def remove_stopwords(reviews: DataFrame, stopwords: DataFrame, preset: str = "terms") -> DataFrame:
    """``(review_id, tokens)`` without stop words, order and repeats of the rest kept.

    The words (a curated list) go to the tasks as a set, so each review is filtered where it is and the only shuffle is
    that of the de-duplication.
    """
    words = [r.word for r in stopwords.select("word").distinct().collect()]
    return _without(tokenize_reviews(reviews, preset), words, "tokens", case_sensitive=True)


def _without(token_lists: DataFrame, words: list[str], tokens_col: str, case_sensitive: bool) -> DataFrame:
    from pyspark.ml.feature import StopWordsRemover

    remover = StopWordsRemover(inputCol=tokens_col, outputCol="_kept", caseSensitive=case_sensitive, stopWords=words)
    return remover.transform(token_lists).drop(tokens_col).withColumnRenamed("_kept", tokens_col)


def remove_default_stopwords(token_lists: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Drop Spark's bundled English stop words, ignoring case; order and repeats kept."""
    from pyspark.ml.feature import StopWordsRemover

    return _without(token_lists, StopWordsRemover.loadDefaultStopWords("english"), tokens_col, case_sensitive=False)


def document_terms(token_lists: DataFrame) -> DataFrame:
    """Distinct terms of each review in code-point order."""
    return token_lists.select("review_id", F.array_sort(F.array_distinct("tokens")).alias("terms"))


def term_occurrences(docs: DataFrame, stopwords: DataFrame, keep=(), text_col: str = "review_text") -> DataFrame:
    """``keep`` and ``term``: one row per occurrence of a term that is no stop word."""
    words = docs.select(*keep, F.explode(raw_tokens(text_col, "terms")).alias("term")).where(keep_token("term", "terms"))
    return words.join(stopwords.select(F.col("word").alias("term")), "term", "left_anti")

"""The presence chi-square term workflow, generic over the class column.

A document belongs to one class (a category, a star rating or a product).
For every class k and term t that co-occur, the 2x2 document table

    a = documents of k containing t      b = n_t - a
    c = n_k - a                          d = N - a - b - c

is scored by Pearson's chi-square and the best terms of each class are kept.

Plan shape: documents are exploded once into distinct (document, term)
postings; the pair counts are a partial-then-final hash aggregation; term
totals are summed from the pair counts rather than from the postings again;
class totals are tiny for categories (adaptive execution broadcasts them) and
ordinary joins otherwise; N is a scalar subquery, not a cross join; and the
per-class top-k runs as a partial ``WindowGroupLimit`` before the shuffle, so
every map task sends at most k rows per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.stats import presence_chi_square
from termsift.functions.text import keep_token, raw_tokens


def term_postings(docs: DataFrame, stopwords: DataFrame, class_col: str = "category",
                  text_col: str = "review_text", keep=("review_id",)) -> DataFrame:
    """One row per document row and distinct term (tokenizer preset ``terms``).

    Duplicates inside a document are removed before the explode, so the rows
    that reach the shuffle are already document-level.  Stop words leave
    through an anti-join.
    """
    keep = [c for c in keep if c in docs.columns and c != class_col]
    exploded = docs.select(*keep, class_col, F.explode(F.array_distinct(raw_tokens(text_col, "terms"))).alias("term"))
    exploded = exploded.where(keep_token("term", "terms"))
    return exploded.join(stopwords.select(F.col("word").alias("term")), "term", "left_anti")


def class_counts(docs: DataFrame, class_col: str = "category") -> DataFrame:
    """``(class, n_k, n)``: documents per class and, as a scalar subquery, all documents."""
    n = docs.agg(F.count(F.lit(1))).scalar()
    return docs.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_k")).withColumn("n", n)


def pair_counts(postings: DataFrame, class_col: str = "category") -> DataFrame:
    """``(class, term, a)``: documents of the class that contain the term (a >= 1)."""
    return postings.groupBy(class_col, "term").agg(F.count(F.lit(1)).alias("a"))


def term_totals(pairs: DataFrame) -> DataFrame:
    """``(term, n_t)``: documents containing the term, summed over the pair counts."""
    return pairs.groupBy("term").agg(F.sum("a").alias("n_t"))


def contingency_table(pairs: DataFrame, classes: DataFrame, class_col: str = "category") -> DataFrame:
    """The four cells of every observed (class, term) pair plus N."""
    with_t = pairs.join(term_totals(pairs), "term")
    cells = with_t.join(classes, class_col)
    return cells.select(
        class_col, "term", "a",
        (F.col("n_t") - F.col("a")).alias("b"),
        (F.col("n_k") - F.col("a")).alias("c"),
        (F.col("n") - F.col("n_t") - F.col("n_k") + F.col("a")).alias("d"),
        "n", "n_t", "n_k")


def chi_square_scores(cells: DataFrame, class_col: str = "category") -> DataFrame:
    """``(class, term, chi2)`` for every row of the contingency table."""
    return cells.select(class_col, "term", presence_chi_square("a", "n_t", "n_k", "n").alias("chi2"))


def top_terms(scores: DataFrame, k: int = 75, class_col: str = "category") -> DataFrame:
    """At most k terms per class: chi2 descending, then term in code-point order.

    Ties never extend the list.  ``row_number() <= k`` plans as a partial
    ``WindowGroupLimit`` below the exchange and a final one above it.
    """
    w = Window.partitionBy(class_col).orderBy(F.desc("chi2"), F.asc("term"))
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(class_col, "rank", "term", "chi2")


def merged_dictionary(top: DataFrame) -> DataFrame:
    """Distinct terms of all top lists, numbered from 1 in code-point order.

    The input holds at most k rows per class, so the single ordered window
    sees a bounded number of rows.
    """
    terms = top.select("term").distinct()
    return terms.select(F.row_number().over(Window.orderBy("term")).alias("position"), "term")


def class_term_lists(classes: DataFrame, top: DataFrame, class_col: str = "category") -> DataFrame:
    """Every class with its ranked ``(term, chi2)`` list; an empty list when it has none."""
    lists = top.groupBy(class_col).agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", "chi2"))).alias("_ranked"))
    joined = classes.select(class_col).join(lists, class_col, "left")
    empty = F.array().cast("array<struct<term:string,chi2:double>>")
    as_pairs = F.transform("_ranked", lambda x: F.struct(x["term"].alias("term"), x["chi2"].alias("chi2")))
    return joined.select(class_col, F.coalesce(as_pairs, empty).alias("terms"))


def discriminative_terms(docs: DataFrame, stopwords: DataFrame, k: int = 75,
                         class_col: str = "category") -> DataFrame:
    """The whole term workflow for one class column: ``(class, rank, term, chi2)``."""
    postings = term_postings(docs, stopwords, class_col)
    cells = contingency_table(pair_counts(postings, class_col), class_counts(docs, class_col), class_col)
    return top_terms(chi_square_scores(cells, class_col), k, class_col)


def separating_terms(docs: DataFrame, stopwords: DataFrame, in_class: Column, k: int = 75) -> DataFrame:
    """``(rank, term, chi2, n_in, n_out)``: the k terms whose presence best separates documents in a class from the rest.

    ``in_class`` is a boolean over the columns of ``docs``; null means no.  Ranked like ``top_terms``.
    """
    marked = docs.withColumn("in_class", F.coalesce(in_class, F.lit(False)).cast("long"))
    counts = term_postings(marked, stopwords, "in_class").groupBy("term").agg(
        F.sum("in_class").alias("n_in"), F.sum(1 - F.col("in_class")).alias("n_out"))
    n, n_class = marked.agg(F.count("*")).scalar(), marked.agg(F.coalesce(F.sum("in_class"), F.lit(0))).scalar()
    scored = counts.withColumn("chi2", presence_chi_square("n_in", F.col("n_in") + F.col("n_out"), n_class, n))
    best = scored.orderBy(F.desc("chi2"), F.asc("term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("chi2"), F.asc("term")))  # over at most k rows
    return best.select(rank.alias("rank"), "term", "chi2", "n_in", "n_out")

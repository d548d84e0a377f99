"""Two-word phrases: neighbouring words that occur together more often than chance would bring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import tokenize
from termsift.session import checkpoint_root


def _pairs(docs: DataFrame, class_col: str, text_col: str) -> DataFrame:
    """``(class, phrase, new)``: every pair of neighbouring tokens, ``new`` being 1 once per document that holds it.

    A token never contains a space, so a pair is told by its text.  Sorting a document's pairs brings equal ones together.
    """
    tokens = docs.select(class_col, tokenize(text_col, "terms").alias("_tokens"))
    n = F.greatest(F.size("_tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_tokens", 1, n), F.slice("_tokens", 2, n), lambda x, y: F.concat_ws(" ", x, y))
    ordered = tokens.select(class_col, F.array_sort(pairs).alias("_pairs"))
    return ordered.select(class_col, F.inline(F.transform("_pairs", lambda p, i: F.struct(
        p.alias("phrase"), F.when(F.get("_pairs", i - 1).eqNullSafe(p), 0).otherwise(1).alias("new")))))


def phrases(docs: DataFrame, stopwords: DataFrame, k: int = 75, min_docs: int = 5, class_col: str = "category",
            text_col: str = "review_text") -> DataFrame:
    """``(class, rank, phrase, score, n_occurrences)``: at most k phrases per class, by log-likelihood ratio.

    A phrase occurs more often than its words' positions in pairs suggest, in at least ``min_docs`` documents of the
    class, and holds no stop word.  Scores are rounded to six decimals; equal ones rank in code-point order.
    """
    checkpoint_root(docs.sparkSession)
    # Four sums are taken of the counts; the texts are read and split only once for them.
    counts = (_pairs(docs, class_col, text_col).groupBy(class_col, "phrase").agg(F.count("*").alias("a"), F.sum("new").alias("docs"))
              .select(class_col, F.substring_index("phrase", " ", 1).alias("x"), F.substring_index("phrase", " ", -1).alias("y"), "a", "docs")
              .checkpoint())
    first = counts.groupBy(class_col, "x").agg(F.sum("a").alias("r"))
    second = counts.groupBy(class_col, "y").agg(F.sum("a").alias("c"))
    totals = counts.groupBy(class_col).agg(F.sum("a").alias("n"))
    frequent = counts.filter(F.col("docs") >= min_docs)
    for side in ("x", "y"):
        frequent = frequent.join(stopwords.select(F.col("word").alias(side)), side, "left_anti")
    cells = frequent.join(first, [class_col, "x"]).join(second, [class_col, "y"]).join(totals, class_col)
    a, r, c, n = (F.col(x) for x in "arcn")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * n / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (part(a, r, c) + part(r - a, r, n - c) + part(c - a, n - r, c) + part(n - r - c + a, n - r, n - c))
    wide = "decimal(38,0)"
    scored = cells.filter(a.cast(wide) * n.cast(wide) > r.cast(wide) * c.cast(wide)).select(
        class_col, F.concat_ws(" ", "x", "y").alias("phrase"), F.round(score, 6).alias("score"), a.alias("n_occurrences"))
    best = Window.partitionBy(class_col).orderBy(F.desc("score"), F.asc("phrase"))
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        class_col, "rank", "phrase", "score", "n_occurrences")

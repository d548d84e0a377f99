"""How far the shares of terms or categories in one body of documents lie from those in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def divergence(groups: DataFrame, base: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Jensen-Shannon divergence of each group's item shares from the shares in ``base``, in bits.

    Both tables have ``item_col`` and its count ``n`` (in ``groups`` per ``group_col``).  Returns ``group_col``,
    ``shift`` and ``unseen``, the share of the group's occurrences whose item ``base`` lacks; both are null if
    ``base`` is empty.  An item that the group lacks adds half its share in ``base``.  So only the group's own items
    are joined, and the others count by what is missing to 1.
    """
    totals = groups.groupBy(group_col).agg(F.sum("n").alias("group_n"))
    everything = base.agg(F.sum("n")).scalar()
    known = base.select(item_col, F.col("n").alias("base_n"))
    p, q = F.col("n") / F.col("group_n"), F.coalesce("base_n", F.lit(0)) / everything
    both = (p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0) - q)
    return (groups.join(known, item_col, "left").join(totals, group_col).groupBy(group_col).agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.sum(both) + 1) / 2)).alias("shift"),
        F.sum(F.when(F.col("base_n").isNull(), p).otherwise(0.0)).alias("unseen"))
        .select(group_col, *(F.when(everything > 0, F.col(c)).alias(c) for c in ("shift", "unseen"))))


def monthly_drift(corpus: DataFrame, feed: DataFrame, corpus_tokens: DataFrame, feed_tokens: DataFrame) -> DataFrame:
    """Each month of ``feed`` against ``corpus``: ``n_reviews``, ``unseen_share``, ``term_shift``, ``category_shift``.

    ``feed`` and ``feed_tokens`` have a ``month``; the token tables have one row per ``term`` occurrence.
    """
    n = F.count("*").alias("n")
    by_term = divergence(feed_tokens.groupBy("month", "term").agg(n), corpus_tokens.groupBy("term").agg(n), "month", "term")
    by_category = divergence(feed.groupBy("month", "category").agg(n), corpus.groupBy("category").agg(n), "month", "category")
    months = feed.groupBy("month").agg(F.count("*").alias("n_reviews"))
    return (months.join(by_term, "month", "left").select("month", "n_reviews", F.col("unseen").alias("unseen_share"),
                                                         F.col("shift").alias("term_shift"))
            .join(by_category.select("month", F.col("shift").alias("category_shift")), "month", "left"))

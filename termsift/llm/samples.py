"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 256

def bounded_sample(docs: DataFrame, labels: DataFrame, size: int, per: Column | None = None) -> DataFrame:
    """Texts of at most ``size`` labelled documents (of each value of ``per``), the same ones on every run.

    ``labels`` has ``doc_id`` and label columns; rows of one document count once.  Ids are ranked by a hash: first in
    shares of each value, so that a value which most documents have is spread over many tasks, then among the best of
    all shares.  Only the chosen ids (a bounded number) are broadcast to fetch the texts.
    """
    order = [F.xxhash64(F.col("doc_id"), F.lit(7)), F.col("doc_id")]
    unique = labels.filter("doc_id is not null").dropDuplicates(["doc_id"])
    if per is None:
        chosen = unique.orderBy(*order).limit(size)
    else:
        share = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(11)), F.lit(SHARES))
        chosen = unique
        for group in ([per, share], [per]):
            rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
            chosen = chosen.withColumn("_rank", rank).filter(F.col("_rank") <= size).drop("_rank")
    texts = docs.select("doc_id", F.col("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

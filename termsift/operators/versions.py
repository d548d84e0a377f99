"""Every version of a review that was ever delivered, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.sources.feed import DELIVERY_ORDER

KEY = ["reviewer_id", "product_id"]
FIELDS = ["reviewer_name", "helpful", "review_text", "overall", "summary", "unix_review_time", "review_time", "category"]


def review_versions(accepted: DataFrame) -> DataFrame:
    """One row per review and version, from all accepted deliveries in any order.

    A delivery that differs from the one before it in any field starts a version; the same content again starts none,
    but older content that returns does.  ``changed`` names the fields that differ from the version before.  A version
    holds from ``valid_from`` until just before ``valid_to``, which is null for the current one.
    """
    deliveries = Window.partitionBy(*KEY).orderBy(*DELIVERY_ORDER)
    before = F.lag(F.struct(*FIELDS)).over(deliveries)
    staged = accepted.select(*KEY, *FIELDS, *DELIVERY_ORDER, before.alias("_before"))
    changed = F.array_compact(F.array(*(F.when(~F.col(f).eqNullSafe(F.col(f"_before.{f}")), F.lit(f)) for f in sorted(FIELDS))))
    starts = (staged.withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed))
              .filter(F.col("_before").isNull() | (F.size("changed") > 0)))
    return starts.select(*KEY, F.row_number().over(deliveries).alias("version"), *FIELDS, F.col("landed_at").alias("valid_from"),
                         F.lead("landed_at").over(deliveries).alias("valid_to"), "changed")

"""Fill-in-the-middle transformation: cut texts in three and move the middle to the end.

A model trained on the result learns to write what is missing between two given pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termsift.llm.rank_index import RankIndex

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@F.arrow_udf(StructType([StructField("first", LongType()), StructField("second", LongType())]))
def _byte_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The bytes at which two characters of each text start."""
    cuts = np.zeros((len(texts), 2), np.int64)
    for k, (text, *ranks) in enumerate(zip(texts, first.to_pylist(), second.to_pylist())):
        if text.is_valid:
            cuts[k] = RankIndex(text.as_py()).byte_offsets(ranks)
    return pa.StructArray.from_arrays([pa.array(cuts[:, 0]), pa.array(cuts[:, 1])], ["first", "second"])


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``share`` percent of the texts are cut at two random characters, and of these ``suffix_first`` percent start with
    the suffix (form ``spm``), the others with the prefix (``psm``).  The choice depends on ``seed`` and ``doc_id``
    alone, so rows with one id are treated alike.  Texts that are empty, or hold a marker already, stay as they are
    (``plain``), with null for the numbers of characters.  A null text counts as empty and a null id as ``""``.  An
    empty table gives no rows; other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= share), "plain")
            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    places = draws.withColumns({"n": F.length("text").cast("long"), "form": form}).withColumns({
        "a": draw(0) % (F.col("n") + 1), "b": draw(1) % (F.col("n") + 1), "data": F.col("text").cast("binary")})
    places = places.select("doc_id", "n", "form", "data", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"))
    found = places.withColumn("at", _byte_cuts(F.when(cut, F.col("data")), "first", "second"))

    def piece(start: Column, end: Column) -> Column:
        return F.substring("data", (start + 1).cast("int"), (end - start).cast("int"))

    first, second = F.col("at.first"), F.col("at.second")
    prefix = F.concat(F.lit(PREFIX.encode()), piece(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX.encode()), piece(second, F.octet_length("data")))
    middle = F.concat(F.lit(MIDDLE.encode()), piece(first, second))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("data")))
    return found.select("doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
                        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
                        output.cast("string").alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def after(marker: str) -> Column:
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        for end in (PREFIX, SUFFIX, MIDDLE):
            rest = F.split_part(rest, F.lit(end), F.lit(1))
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(after(PREFIX), after(MIDDLE), after(SUFFIX)))

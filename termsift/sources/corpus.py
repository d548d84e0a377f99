"""The review corpus: document filters, profiles and the seeded splits.

Each row of the corpus is one document, repeats included: an export that
repeats a review counts it again, as the workflows always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsift.functions.stats import unit_hash
from termsift.functions.text import is_blank

# Schema of the JSON Lines review export, declared so reads skip inference.
REVIEW_JSON_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("category", T.StringType()),
])

SPLITS = ("train", "validation", "test")


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = REVIEW_JSON_SCHEMA) -> DataFrame:
    """Load JSON Lines reviews; pass ``schema=None`` to infer one instead."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def project_corpus(reviews: DataFrame, text_col: str = "review_text", class_col: str = "category") -> DataFrame:
    """Keep what the workflows read: id, category and text."""
    cols = [c for c in ("review_id",) if c in reviews.columns]
    return reviews.select(*cols, F.col(class_col).alias("category"), F.col(text_col).alias("review_text"))


def filter_non_empty(reviews: DataFrame) -> DataFrame:
    """Term-workflow documents: text and category present and not ``""``.

    White-space-only text stays; it is a document without terms.
    """
    return (project_corpus(reviews)
            .where(F.col("review_text").isNotNull() & (F.col("review_text") != "")
                   & F.col("category").isNotNull() & (F.col("category") != "")))


def filter_non_null(reviews: DataFrame) -> DataFrame:
    """Classifier documents: text and category both non-null; ``""`` stays."""
    return project_corpus(reviews).where(F.col("review_text").isNotNull() & F.col("category").isNotNull())


def document_count(docs: DataFrame) -> DataFrame:
    """N, every document counted, with or without terms."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def category_counts(docs: DataFrame, class_col: str = "category") -> DataFrame:
    """Documents per class value (exact comparison)."""
    return docs.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_k"))


def sorted_categories(docs: DataFrame) -> DataFrame:
    """Distinct categories numbered from 1 in code-point order.

    The numbering window sees one row per category, so its single partition
    holds only as many rows as there are categories.
    """
    cats = docs.select("category").distinct()
    return cats.select(F.row_number().over(Window.orderBy("category")).alias("position"), "category")


def corpus_profile(reviews: DataFrame) -> DataFrame:
    """One-row profile of the corpus and of what each workflow keeps."""
    text, cat = F.col("review_text"), F.col("category")
    non_empty = text.isNotNull() & (text != "") & cat.isNotNull() & (cat != "")
    non_null = text.isNotNull() & cat.isNotNull()

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("review_id").alias("n_distinct_ids"),
        count_if(text.isNull()).alias("n_null_text"),
        count_if(text == "").alias("n_empty_text"),
        count_if(is_blank(text)).alias("n_blank_text"),
        count_if(cat.isNull()).alias("n_null_category"),
        count_if(cat == "").alias("n_empty_category"),
        count_if(non_empty).alias("n_terms_docs"),
        count_if(non_null).alias("n_model_docs"),
        F.count_distinct(F.when(non_null, cat)).alias("n_categories"),
    )


def corpus_preview(reviews: DataFrame, n: int = 5, width: int = 80) -> DataFrame:
    """The ``n`` rows with the smallest ids, text cut to ``width`` code points.

    ``orderBy().limit()`` plans as a distributed top-n: each partition keeps
    its own ``n`` best rows and only those meet in one task.  Rows that
    share an id are copies, so their relative order does not matter.
    """
    first = reviews.select("review_id", "category", "review_text").orderBy("review_id").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("review_id")).alias("position"),
        "review_id", "category",
        F.substring("review_text", 1, width).alias("text_preview"))


def split_of(review_id, seed: int = 42, weights=(0.7, 0.15, 0.15)) -> Column:
    """``train``/``validation``/``test`` as a seeded function of the review id alone."""
    u = unit_hash(review_id, seed)
    w_train, w_val = weights[0], weights[0] + weights[1]
    return F.when(u < w_train, "train").when(u < w_val, "validation").otherwise("test")


def fold_of(review_id, seed: int = 42, num_folds: int = 5) -> Column:
    """Cross-validation fold 0..num_folds-1, hashed with a different salt from the split."""
    return F.floor(unit_hash(review_id, seed, salt="/fold") * num_folds).cast("int")


def with_split(docs: DataFrame, seed: int = 42) -> DataFrame:
    return docs.withColumn("split", split_of(F.col("review_id"), seed))


def split_corpus(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct review id with its split."""
    return docs.select("review_id").distinct().select("review_id", split_of(F.col("review_id"), seed).alias("split"))


def split_counts(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Rows per split, repeats counted; a split without rows shows 0."""
    spark = docs.sparkSession
    counted = with_split(docs, seed).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return (names.join(counted, "split", "left")
            .select("split", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def assign_folds(docs: DataFrame, seed: int = 42, num_folds: int = 5) -> DataFrame:
    """Folds for the review ids the split puts in train."""
    train_ids = split_corpus(docs, seed).where(F.col("split") == "train")
    return train_ids.select("review_id", fold_of(F.col("review_id"), seed, num_folds).alias("fold"))

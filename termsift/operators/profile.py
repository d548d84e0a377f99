"""Corpus profiles built on the tokenizers: lengths, vocabularies, stop-word use, term weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import PRESETS, keep_token, raw_tokens, tokenize
from termsift.operators import terms as T
from termsift.operators.tokens import distinct_reviews


def review_token_stats(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per category: documents, tokens, empty documents, longest and mean length (stop words removed)."""
    rows = docs.select("category", "review_text", F.monotonically_increasing_id().alias("_row"))
    tokens = rows.select("category", "_row", F.explode_outer(tokenize("review_text", "terms")).alias("word"))
    marked = tokens.join(stopwords.select("word", F.lit(True).alias("_stop")).distinct(), "word", "left")
    lengths = marked.groupBy("_row", "category").agg(
        F.count(F.when(F.col("_stop").isNull(), F.col("word"))).alias("len"))
    return lengths.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("len").cast("long").alias("n_tokens"),
        F.count(F.when(F.col("len") == 0, F.lit(1))).alias("n_empty_docs"),
        F.max("len").cast("long").alias("max_tokens"),
        (F.sum("len") / F.count(F.lit(1))).alias("mean_tokens"))


def tokenizer_vocabulary_sizes(docs: DataFrame) -> DataFrame:
    """Distinct tokens per category under each tokenizer preset (no stop-word removal).

    One explode tags every token with its preset; a distinct on (category,
    preset, token) then a count gives the sizes.  Categories without tokens
    show 0 through a left join from the category list.
    """
    def tag(name: str) -> F.Column:
        return F.transform(tokenize("review_text", name),
                           lambda t: F.struct(F.lit(name).alias("preset"), t.alias("token")))

    tagged = F.concat(*[tag(name) for name in PRESETS])
    pairs = docs.select("category", F.inline(tagged)).distinct()
    sizes = pairs.groupBy("category", "preset").agg(F.count(F.lit(1)).alias("n_distinct_tokens"))
    grid = docs.select("category").distinct().select(
        "category", F.explode(F.array(*[F.lit(n) for n in PRESETS])).alias("preset"))
    return (grid.join(sizes, ["category", "preset"], "left")
            .select("category", "preset", F.coalesce("n_distinct_tokens", F.lit(0)).cast("long").alias("n_distinct_tokens")))


def stopword_coverage(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For each stop word: occurrences among term tokens and documents containing it (zeros kept)."""
    toks = F.filter(raw_tokens("review_text", "terms"), lambda t: keep_token(t, "terms"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("word"), one.alias("occ"), zero.alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("word"), zero.alias("occ"), one.alias("doc"))))
    hits = docs.select(F.inline(tagged)).join(stopwords.select("word"), "word", "left_semi")
    counts = hits.groupBy("word").agg(F.sum("occ").alias("n_occurrences"), F.sum("doc").alias("n_documents"))
    return (stopwords.select("word").join(counts, "word", "left")
            .select("word", F.coalesce("n_occurrences", F.lit(0)).cast("long").alias("n_occurrences"),
                    F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents")))


def category_term_frequency(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each term in each category's documents (every occurrence counts)."""
    toks = docs.select("category", F.explode(raw_tokens("review_text", "terms")).alias("term"))
    toks = toks.where(keep_token("term", "terms")).join(stopwords.select(F.col("word").alias("term")),
                      "term", "left_anti")
    return toks.groupBy("category", "term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def tfidf_top_terms(docs: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Each review's k terms of largest tf x ln((N + 1) / (n_t + 1)), ties by term.

    N and n_t count document rows (repeats included); tf counts a distinct
    review's occurrences.  The per-review top-k is a partial
    ``WindowGroupLimit``, so each review's terms never leave their partition
    in full.
    """
    n = docs.agg(F.count(F.lit(1))).scalar()
    n_t = T.term_totals(T.pair_counts(T.term_postings(docs, stopwords)))
    toks = distinct_reviews(docs).select("review_id", F.explode(raw_tokens("review_text", "terms")).alias("term"))
    toks = toks.where(keep_token("term", "terms")).join(stopwords.select(F.col("word").alias("term")),
                      "term", "left_anti")
    tf = toks.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    weighted = tf.join(n_t, "term").select(
        "review_id", "term", (F.col("tf") * F.log((n + 1) / (F.col("n_t") + 1))).alias("weight"))
    w = Window.partitionBy("review_id").orderBy(F.desc("weight"), F.asc("term"))
    return (weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("review_id", "rank", "term", "weight"))

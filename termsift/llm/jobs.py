"""Corpus preparation jobs: each takes ``(spark, tables_dir)`` and returns one job's result.

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import (
    archive, fill_in_middle, fingerprints, language, mixing, near_duplicates, packing, passage_quality, quality_rules,
    repeated_text, toxicity, vector_codes, vector_search)
from termsift.session import run_dir
from termsift.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return one row per capture from the merged index."""
    path = run_dir(spark, "warc")
    opening = archive.write_archive(_table(spark, tables_dir, "pages"), path)
    index = archive.merge_index(archive.read_archive(spark, path, opening))
    number = r"^<urn:page:(-?\d+)>$"
    return index.select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", number, 1).cast("long").alias("refers_to"), "url_key", "captured")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "broken_rules")


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2,048 tokens; one row per piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def _held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "labels").filter(~_held_out())


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a passage model learned from the labels; predicted good from 0.7."""
    docs = _table(spark, tables_dir, "documents")
    labels = _training_labels(spark, tables_dir).select("doc_id", F.col("quality").alias("label"))
    scored = passage_quality.score(docs, passage_quality.train(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "top_passage")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language and language spans of every document, learned from the documents' own labels."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify(docs, language.train(docs, docs.filter(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: first whether it is junk, then, knowing that, whether it is toxic."""
    docs = _table(spark, tables_dir, "documents")
    labels = _training_labels(spark, tables_dir).select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labels, ["junk", "toxic"]))
    return scored.select("doc_id", _held_out().alias("held_out"), "junk", F.col("toxic").alias("score"),
                         (F.col("toxic") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raked weight and sampling decision of every document, with small sources, languages and topics lifted."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs, keep_first=False).select("doc_id", "cut.*")


def rearrange_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut for infilling, and digests of the rearranged text and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document that close fingerprints lead to."""
    found = fingerprints.fingerprint_classes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    encoded, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    path = run_dir(spark, "vector-codes")
    encoded.write.parquet(path)
    encoded = spark.read.parquet(path)
    totals = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    components = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))

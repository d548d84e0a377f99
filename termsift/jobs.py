"""One function per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``reviews``
(the batch corpus), ``review_lines`` (the raw JSON Lines feed) and
``stopword_lines`` (the raw stop-word file).  Every job reads the whole
tables and returns a lazy DataFrame; jobs that must also write a file or a
table do so below the session's checkpoint folder and say where.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import raw_tokens
from termsift.operators import classify as CL
from termsift.operators import drift as D
from termsift.operators import features as FE
from termsift.operators import metrics as M
from termsift.operators import profile as P
from termsift.operators import sketches as S
from termsift.operators import terms as T
from termsift.operators import tokens as TK
from termsift.operators.explain import explain_predictions as explain
from termsift.operators.model_table import export_model
from termsift.operators.phrases import phrases
from termsift.operators.significance import compare_f1
from termsift.operators.topics import topic_terms
from termsift.operators.versions import review_versions as versions_of
from termsift.plans import classifier_workflows as W
from termsift.plans.feed_pipeline import FeedStore, upsert_lines
from termsift.plans.filing import file_reviews
from termsift.plans.label_review import doubtful_labels
from termsift.plans.reports import term_report as report_lines
from termsift.plans.reports import write_lines
from termsift.plans.retraining import retrain
from termsift.plans.term_workflow import run_term_workflow
from termsift.session import artifact_dir, checkpoint_root, has_success, input_fingerprint, run_dir
from termsift.sources import corpus as C
from termsift.sources import feed as FD
from termsift.sources import tables
from termsift.sources.stopwords import stopword_table as _stopword_table


def _stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stopword_table(tables.stopword_lines(spark, tables_dir))


def _term_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_non_empty(tables.reviews(spark, tables_dir))


def _model_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_non_null(tables.reviews(spark, tables_dir))


# ---------------------------------------------------------------- corpus

def filter_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews the term workflow counts as documents."""
    return _term_docs(spark, tables_dir)


def filter_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews the classifiers use as documents."""
    return _model_docs(spark, tables_dir)


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, missing and empty values, and what each workflow keeps."""
    return C.corpus_profile(tables.reviews(spark, tables_dir))


def corpus_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five reviews by id, text cut to 80 characters."""
    return C.corpus_preview(tables.reviews(spark, tables_dir))


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N of the term workflow."""
    return C.document_count(_term_docs(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-workflow documents per category."""
    return C.category_counts(_term_docs(spark, tables_dir))


def sorted_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories in code-point order, as the term report orders them."""
    return C.sorted_categories(_term_docs(spark, tables_dir))


def split_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/15/15 train/validation/test split of the classifier documents."""
    return C.split_corpus(_model_docs(spark, tables_dir))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier documents per split, repeats counted."""
    return C.split_counts(_model_docs(spark, tables_dir))


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded cross-validation folds of the training split."""
    return C.assign_folds(_model_docs(spark, tables_dir))


def stopword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, de-duplicated stop-word list."""
    return _stopwords(spark, tables_dir)


# ---------------------------------------------------------------- tokens

def tokenize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term-workflow tokens per review."""
    return TK.tokenize_reviews(tables.reviews(spark, tables_dir), "terms")


def tokenize_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned-classifier tokens per review."""
    return TK.tokenize_reviews(tables.reviews(spark, tables_dir), "delimited")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-classifier tokens per review."""
    return TK.tokenize_reviews(tables.reviews(spark, tables_dir), "words")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term tokens without the stop words of the stop-word file."""
    return TK.remove_stopwords(tables.reviews(spark, tables_dir), _stopwords(spark, tables_dir), "terms")


def remove_default_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens without Spark's default English stop words."""
    return TK.remove_default_stopwords(TK.tokenize_reviews(tables.reviews(spark, tables_dir), "words"))


def document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms per review."""
    return TK.document_terms(remove_stopwords(spark, tables_dir))


# ---------------------------------------------------------------- term workflow

def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.term_postings(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term-workflow document and distinct term."""
    return _postings(spark, tables_dir).select("review_id", "category", "term")


def term_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of each category containing each term."""
    return T.pair_counts(_postings(spark, tables_dir))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each term."""
    return T.term_totals(T.pair_counts(_postings(spark, tables_dir)))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _term_docs(spark, tables_dir)
    return T.contingency_table(T.pair_counts(T.term_postings(docs, _stopwords(spark, tables_dir))),
                               T.class_counts(docs))


def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2x2 presence table of every observed category and term."""
    return _cells(spark, tables_dir).select("category", "term", "a", "b", "c", "d", "n")


def chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence chi-square of every observed category and term."""
    return T.chi_square_scores(_cells(spark, tables_dir))


def top_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 75 best terms per category."""
    return T.top_terms(T.chi_square_scores(_cells(spark, tables_dir)), 75)


def merged_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All categories' top terms merged and sorted."""
    return T.merged_dictionary(top_terms_per_category(spark, tables_dir))


def category_term_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category with its ranked term list."""
    docs = _term_docs(spark, tables_dir)
    return T.class_term_lists(C.category_counts(docs), top_terms_per_category(spark, tables_dir))


def discriminative_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term workflow: 75 best terms per category, and the term report file written."""
    result = run_term_workflow(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir),
                               run_dir(spark, "discriminative_terms"))
    return result.top_terms


def term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term workflow's text report as ordered lines (also written as a text file)."""
    result = run_term_workflow(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir),
                               run_dir(spark, "term_report"))
    return result.report


def rating_discriminative_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 75 terms that best distinguish each star rating."""
    reviews = tables.reviews(spark, tables_dir)
    docs = (reviews.where(F.col("review_text").isNotNull() & (F.col("review_text") != "")
                          & F.col("overall").isNotNull())
            .select("review_id", F.col("overall").alias("rating"), "review_text"))
    return T.discriminative_terms(docs, _stopwords(spark, tables_dir), 75, "rating")


def product_discriminative_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 terms that best distinguish each product's reviews from all others."""
    reviews = tables.reviews(spark, tables_dir)
    docs = (reviews.where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
            .select("review_id", "product_id", "review_text"))
    return T.discriminative_terms(docs, _stopwords(spark, tables_dir), 10, "product_id")



# ---------------------------------------------------------------- feed

def _feed_store(spark: SparkSession, tables_dir: str):


    root = checkpoint_root(spark)
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return FeedStore(spark, os.path.join(root, "feed", tag))


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows for every non-blank line, unparseable lines flagged."""
    return FD.feed_scan(tables.review_lines(spark, tables_dir))


def validate_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every feed line; accepted and quarantined lines are written as tables."""
    store = FeedStore(spark, run_dir(spark, "validate_review_feed"))
    lines = tables.review_lines(spark, tables_dir)
    validated = FD.validate_feed(lines).select(
        "file_name", "line_no", "landed_at", "line", "status", "malformed", *FD.FIELD_COLUMNS)
    staged_dir = store.batch_dir("validated", 0)
    validated.write.mode("overwrite").parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    FD.accepted_rows(staged).write.mode("overwrite").parquet(store.batch_dir("accepted", 0))
    FD.quarantine_rows(staged).write.mode("overwrite").parquet(store.batch_dir("quarantine", 0))
    return staged.select("file_name", "line_no", "status")


def assign_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for every feed line in delivery order."""
    return FD.assign_doc_ids(tables.review_lines(spark, tables_dir))


def parse_feed_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and text of every archive line; any bad line fails the job."""
    return FD.parse_feed_strict(tables.archive_lines(spark, tables_dir))


def feed_upsert_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's valid lines into the persistent keyed review table; latest delivery wins."""
    return upsert_lines(_feed_store(spark, tables_dir), tables.review_lines(spark, tables_dir))


def review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each feed review; the table is written once for the same feed."""
    path = artifact_dir(spark, "review_versions", input_fingerprint(spark, tables.table_path(tables_dir, "review_lines")))
    if not has_success(spark, path):
        accepted = FD.accepted_rows(FD.validate_feed(tables.review_lines(spark, tables_dir)))
        versions_of(accepted).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- features (fitted on all classifier documents)

def _feature_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_docs(spark, tables_dir)


def _vocab(spark: SparkSession, tables_dir: str) -> DataFrame:

    return FE.vocabulary(_feature_docs(spark, tables_dir), "delimited", _stopwords(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories numbered by descending frequency."""
    return FE.label_index(_model_docs(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5,000 most frequent delimited tokens in at least 5 documents."""
    return _vocab(spark, tables_dir)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term."""
    return FE.idf_weights(_vocab(spark, tables_dir), _feature_docs(spark, tables_dir))


def term_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary term counts per review, long form."""
    return FE.term_count_rows(_feature_docs(spark, tables_dir), _vocab(spark, tables_dir), "delimited")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF values per review and term, long form."""
    docs, vocab = _feature_docs(spark, tables_dir), _vocab(spark, tables_dir)
    return FE.tfidf_rows(FE.term_count_rows(docs, vocab, "delimited"), FE.idf_weights(vocab, docs))


def _all_doc_features(spark: SparkSession, tables_dir: str):

    spec = CL.FeatureSpec(preset="delimited", stopwords=_stopwords(spark, tables_dir), num_features=2000)
    return CL.fit_features(_feature_docs(spark, tables_dir), spec, (2000, 500))


def feature_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of each vocabulary feature against the category."""
    return _all_doc_features(spark, tables_dir).tests


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 features with the smallest p-values and their slots."""
    return FE.select_features(feature_chi_square(spark, tables_dir), 2000)


def selected_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected terms for both feature budgets, 2,000 and 500."""
    tests = feature_chi_square(spark, tables_dir)
    return (FE.select_features(tests, 2000).select(F.lit(2000).alias("n_features"), "term_index", "term")
            .unionByName(FE.select_features(tests, 500).select(F.lit(500).alias("n_features"), "term_index", "term")))


def l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected TF-IDF values of each review scaled to unit length."""
    kept = FE.select_features(feature_chi_square(spark, tables_dir), 2000).select("term_index")
    values = tfidf_vectors(spark, tables_dir).join(F.broadcast(kept), "term_index", "left_semi")
    return FE.l2_normalize_rows(values)


# ---------------------------------------------------------------- fixed classifier

def _classifier_docs(spark: SparkSession, tables_dir: str) -> DataFrame:

    return W.model_documents(tables.reviews(spark, tables_dir))


def _fixed_model(spark: SparkSession, tables_dir: str):

    return W.fixed_model(spark, tables_dir), _classifier_docs(spark, tables_dir)


def fixed_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed one-vs-rest SVM: validation and test weighted F1 and its settings; the report is written."""


    model, docs = _fixed_model(spark, tables_dir)
    out = run_dir(spark, "fixed_classifier")
    W.fixed_metrics(model, docs).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    metrics = spark.read.parquet(os.path.join(out, "metrics"))
    write_lines(W.fixed_report_lines(metrics), os.path.join(out, "report"))
    return metrics


def predict_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed model's category for every distinct classifier review."""
    return W.fixed_scores(spark, tables_dir).dropDuplicates(["review_id"])


def _fixed_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_counts(W.fixed_scores(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 of the fixed model on each split."""
    return M.weighted_f1(_fixed_confusion(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True against predicted categories on the test split."""
    conf = _fixed_confusion(spark, tables_dir)
    return conf.where(F.col("split") == "test").select("category", "predicted_category", "n")


def per_category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per category on validation and test."""
    conf = _fixed_confusion(spark, tables_dir).where(F.col("split").isin("validation", "test"))
    return M.per_category(conf).select("split", "category", "support", "precision", "recall", "f1")


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correctly classified reviews on validation and test."""
    conf = _fixed_confusion(spark, tables_dir).where(F.col("split").isin("validation", "test"))
    return M.accuracy(conf)


def _logistic_model(spark: SparkSession, tables_dir: str):
    docs = _classifier_docs(spark, tables_dir)
    path = artifact_dir(spark, "fixed_logistic", input_fingerprint(spark, tables.table_path(tables_dir, "reviews")))
    return W.load_or_fit(spark, path, lambda: W.fit_fixed(docs, classifier=CL.logistic_regression(0.01, 100))), docs


def logistic_regression_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed workflow's features with a multinomial logistic regression: F1 and accuracy."""
    model, docs = _logistic_model(spark, tables_dir)
    conf = M.confusion_counts(W.score(model, docs.where(F.col("split").isin("validation", "test"))))
    f1 = M.weighted_f1(conf).select("split", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    acc = M.accuracy(conf).select("split", F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    return f1.unionByName(acc)


def batch_score_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories the fixed model gives every parseable feed line with text, labelled or not."""
    model, _ = _fixed_model(spark, tables_dir)
    parsed = FD.parse_lines(tables.review_lines(spark, tables_dir))
    rows = parsed.where(~F.col("blank") & ~F.col("malformed") & F.col("review_text").isNotNull())
    return model.transform(rows.select("file_name", "line_no", "review_text")).select(
        "file_name", "line_no", "predicted_category")


# ---------------------------------------------------------------- tuned classifier

def _tuning(spark: SparkSession, tables_dir: str, budgets: tuple = W.BUDGETS):
    """The saved cross-validated search for these inputs and feature budgets, run once and shared by its jobs."""
    docs = _classifier_docs(spark, tables_dir)
    stop = _stopwords(spark, tables_dir)
    fp = input_fingerprint(spark, tables.table_path(tables_dir, "reviews"),
                           tables.table_path(tables_dir, "stopword_lines"))
    return W.load_or_tune(spark, artifact_dir(spark, "tuned_svm_" + "_".join(map(str, budgets)), fp),
                          lambda: W.tune(docs, stop, budgets))


def grid_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 5-fold F1 of each of the 12 grid settings (2,000 features)."""
    return W.cv_table(_tuning(spark, tables_dir, (2000,)), 2000)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best grid setting, read back from the model refitted on the whole training split."""
    return W.best_setting(_tuning(spark, tables_dir, (2000,)), 2000)


def compare_feature_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated, validation and test F1 for 2,000 and 500 features, each tuned on its own."""
    return W.budget_comparison(_tuning(spark, tables_dir))


def tuned_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned workflow's metrics; its report and the selected terms are written too."""


    result = _tuning(spark, tables_dir)
    out = run_dir(spark, "tuned_classifier")
    write_lines(W.tuned_report_lines(result), os.path.join(out, "report"))
    write_lines(result.selected.select(F.col("term_index").alias("line_no"), F.col("term").alias("line")),
                os.path.join(out, "selected_terms"))
    return result.final


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned workflow's plain-text report (also written as a file)."""


    lines = W.tuned_report_lines(_tuning(spark, tables_dir))
    write_lines(lines, os.path.join(run_dir(spark, "metrics_report"), "report"))
    return lines


def selected_terms_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 terms selected on the training split, in vocabulary order (also written as a file)."""


    docs = _classifier_docs(spark, tables_dir)
    train = docs.where(F.col("split") == "train")
    spec = CL.FeatureSpec(preset="delimited", stopwords=_stopwords(spark, tables_dir), num_features=2000)
    fitted = CL.fit_features(train, spec, (2000,))
    out = run_dir(spark, "selected_terms_export")
    W.selected_terms_of(fitted, 2000).write.mode("overwrite").parquet(os.path.join(out, "selected"))
    selected = spark.read.parquet(os.path.join(out, "selected"))
    write_lines(selected.select(F.col("term_index").alias("line_no"), F.col("term").alias("line")),
                os.path.join(out, "selected_terms"))
    return selected


# ---------------------------------------------------------------- profiles and summaries

def review_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review length in terms per category."""
    return P.review_token_stats(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def tokenizer_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens per category under each tokenizer."""
    return P.tokenizer_vocabulary_sizes(_model_docs(spark, tables_dir))


def stopword_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stop word occurs in review text."""
    return P.stopword_coverage(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def category_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term per category."""
    return P.category_term_frequency(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def tfidf_top_terms_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's five most characteristic terms by TF-IDF."""
    return P.tfidf_top_terms(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir), 5)


def approx_distinct_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms per category, estimated with HyperLogLog."""
    return S.approx_distinct_terms(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def approx_top_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms found in at least about 1% of a category's documents."""
    return S.widespread_terms(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of review length per category."""
    return S.length_quantiles(_term_docs(spark, tables_dir))


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of a binary linear SVM (most frequent category against the rest) on the training split."""
    return W.binary_svm_weights(_classifier_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def train_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One binary linear SVM per category on the training split, summarised per category."""
    return W.one_vs_rest_summary(_classifier_docs(spark, tables_dir), _stopwords(spark, tables_dir))


# ---------------------------------------------------------------- models in use

def classifier_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed classifier as a table that any database can classify with (also written to storage)."""
    path = os.path.join(run_dir(spark, "classifier_export"), "weights")
    export_model(spark, W.fixed_model(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def mislabelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a model that never saw a review's text doubts its category."""
    return doubtful_labels(_model_docs(spark, tables_dir))


def retrain_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed classifier against one retrained with the feed, on the newest feed reviews; the better one is saved."""
    model, docs = _fixed_model(spark, tables_dir)
    return retrain(model, docs.where(F.col("split") == "train"), feed_upsert_corpus(spark, tables_dir),
                   os.path.join(run_dir(spark, "retrain_with_feed"), "model"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words of each review that did most for its category against the next best one."""
    model, docs = _fixed_model(spark, tables_dir)
    return explain(docs, model)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the SVM, the logistic regression and their difference on the test split, with bootstrap intervals."""
    logistic, docs = _logistic_model(spark, tables_dir)
    svm = W.fixed_model(spark, tables_dir)
    test = docs.where(F.col("split") == "test").select("review_id", "review_text", "category")
    once = svm.transform(test).select(*test.columns, F.col("predicted_category").alias("svm"))
    both = logistic.transform(once).withColumnRenamed("predicted_category", "logistic")
    return compare_f1(both.select("review_id", "category", "svm", "logistic"), ("svm", "logistic"))


def file_unlabelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed reviews without a category, filed where the fixed classifier is at least 95 % right on held-out reviews."""
    model, docs = _fixed_model(spark, tables_dir)
    lines = FD.validate_feed(tables.review_lines(spark, tables_dir)).where(F.col("status") == "missing_category")
    judged = file_reviews(lines.select(*FD.DELIVERY_ORDER, *FD.FIELD_COLUMNS), docs.where(F.col("split") == "validation"), model,
                          run_dir(spark, "file_unlabelled_reviews"))
    return judged.select("file_name", "line_no", "predicted_category", "lead", "threshold", "filed")


def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's feed reviews lie from the corpus in words and categories."""
    corpus, stop = _term_docs(spark, tables_dir), _stopwords(spark, tables_dir)
    month = F.trunc(F.to_utc_timestamp("landed_at", F.current_timezone()), "month").alias("month")
    feed = feed_upsert_corpus(spark, tables_dir).where("review_text != '' and category != ''").select(
        month, "category", "review_text")
    return D.monthly_drift(corpus, feed, TK.term_occurrences(corpus, stop), TK.term_occurrences(feed, stop, ["month"]))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 topics of the reviews, each a distribution over the vocabulary."""
    return topic_terms(_model_docs(spark, tables_dir), _vocab(spark, tables_dir))


def review_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's 75 strongest two-word phrases."""
    return phrases(_term_docs(spark, tables_dir), _stopwords(spark, tables_dir))


def review_helpfulness_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 75 terms whose presence best separates reviews voted helpful from the rest."""
    docs = tables.reviews(spark, tables_dir).filter("review_text != ''")
    helpful = 2 * F.get("helpful", F.lit(0)) > F.get("helpful", F.lit(1))  # never true without votes
    return T.separating_terms(docs, _stopwords(spark, tables_dir), helpful).withColumnsRenamed(
        {"n_in": "n_helpful", "n_out": "n_rest"})


# ---------------------------------------------------------------- single steps of the workflows

def scan_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read with Spark's JSON reader and a declared schema (lenient typing; bad lines give nulls)."""
    lines = tables.review_lines(spark, tables_dir)
    parsed = lines.select("file_name", "line_no", F.from_json("line", C.REVIEW_JSON_SCHEMA).alias("r"))
    return parsed.select("file_name", "line_no", "r.*")


def project_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus reduced to what the workflows read: id, category and text."""
    return C.project_corpus(tables.reviews(spark, tables_dir))


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's text lower-cased with full Unicode rules (not case folding)."""
    return TK.distinct_reviews(tables.reviews(spark, tables_dir)).select(
        "review_id", F.lower("review_text").alias("text"))


def drop_short_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lower-cased text on the term separators, then drop empty and one-character tokens."""
    split = TK.distinct_reviews(tables.reviews(spark, tables_dir)).select(
        "review_id", raw_tokens("review_text", "terms").alias("pieces"))
    kept = F.coalesce(TK.drop_short(F.col("pieces"), 2), F.array().cast("array<string>"))
    return split.select("review_id", kept.alias("tokens"))


def attach_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts with the number of documents containing each term."""
    pairs = T.pair_counts(_postings(spark, tables_dir))
    return pairs.join(T.term_totals(pairs), "term").select("category", "term", "a", "n_t")


def attach_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts with their category's document count and N."""
    docs = _term_docs(spark, tables_dir)
    pairs = T.pair_counts(T.term_postings(docs, _stopwords(spark, tables_dir)))
    return pairs.join(T.class_counts(docs), "category").select("category", "term", "a", "n_k", "n")


def feature_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature stages fitted on the training split: the selected features with their test statistics."""
    train = _classifier_docs(spark, tables_dir).where(F.col("split") == "train")
    spec = CL.FeatureSpec(preset="delimited", stopwords=_stopwords(spark, tables_dir), num_features=2000)
    fitted = CL.fit_features(train, spec, (2000,))
    chosen = FE.select_features(fitted.tests, 2000).select("term_index", "slot")
    return (fitted.tests.join(chosen, "term_index").join(fitted.idf.select("term_index", "idf"), "term_index")
            .select("term_index", "term", "idf", "statistic", "p_value", "slot"))


def rating_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The term report for star ratings: one line per rating with its 75 best terms, then the dictionary."""
    top = rating_discriminative_terms(spark, tables_dir).withColumn("rating", F.col("rating").cast("string"))
    ratings = (tables.reviews(spark, tables_dir)
               .where(F.col("review_text").isNotNull() & (F.col("review_text") != "") & F.col("overall").isNotNull())
               .select(F.col("overall").cast("string").alias("rating")).distinct())
    return report_lines(ratings, top, "rating")


def feed_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined feed lines counted by file and status, to watch delivery quality."""
    validated = FD.validate_feed(tables.review_lines(spark, tables_dir))
    return (validated.where(F.col("status") != "ok")
            .groupBy("file_name", "landed_at", "status").agg(F.count(F.lit(1)).alias("n_lines")))

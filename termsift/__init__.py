"""termsift: category-aware text analysis of product reviews on Spark.

The package turns a table of labelled reviews into:

* the terms that best distinguish each category (a 2x2 presence chi-square),
* TF-IDF features selected by a chi-square test, and
* one-vs-rest linear SVM classifiers that are trained, tuned and evaluated,

all as DataFrame and MLlib plans.  It also reads, validates and upserts a raw
JSON Lines review feed, in batch and as a Structured Streaming job.

Layout:

* ``functions``  column expressions (tokenizers, chi-square, hash buckets)
* ``sources``    readers for the corpus, the stop-word file and the feed
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs and text reports
* ``streaming``  the incremental feed jobs
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

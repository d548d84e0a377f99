"""Explaining, comparing and acting on predictions, each checked against a plain computation on made-up rows."""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from termsift.operators.versions import FIELDS, review_versions
from termsift.plans import classifier_workflows as W

WORDS = {"Garden": "hose nozzle soil rake", "Music": "bass guitar amp drum", "Toys": "doll puzzle lego kite"}


def reviews(rng, n):
    # Made-up reviews for the test: each category has its own favoured words.
    names, common = sorted(WORDS), "great good nice price quality fast".split()
    return [(i, names[i % 3], " ".join(rng.choice(WORDS[names[i % 3]].split() if rng.random() < 0.4 else common)
                                      for _ in range(10))) for i in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(reviews(random.Random(3), 180), "review_id long, category string, review_text string")


@pytest.fixture(scope="module")
def model(corpus):
    return W.fit_fixed(corpus.withColumn("split", F.lit("train"))).model


def test_versions_start_only_where_content_changes(spark):
    rng = random.Random(5)
    start, feed = datetime(2015, 1, 1), []
    for i in range(300):
        content = ("ann", [rng.randrange(2), 2], rng.choice(["good", "bad", None]), 5.0, "s", 1, "t", rng.choice(["Toys", "Music"]))
        feed.append((f"r{rng.randrange(20)}", "p", *content, start + timedelta(days=i // 4), f"f{i % 3}", i))
    table = spark.createDataFrame(rng.sample(feed, len(feed)),
                                  "reviewer_id string, product_id string, reviewer_name string, helpful array<bigint>, review_text string, "
                                  "overall double, summary string, unix_review_time bigint, review_time string, category string, "
                                  "landed_at timestamp, file_name string, line_no bigint")
    want = defaultdict(list)
    for row in sorted(feed, key=lambda r: r[-3:]):
        held, fields = want[row[0]], row[2:10]
        changed = sorted(f for f, a, b in zip(FIELDS, fields, held[-1][0]) if a != b) if held else []
        if not held or changed:
            held.append((fields, row[10], changed))
    got = review_versions(table).collect()
    assert len(got) == sum(map(len, want.values()))
    for r in got:
        fields, valid_from, changed = want[r.reviewer_id][r.version - 1]
        later = want[r.reviewer_id][r.version:]
        assert tuple(r[f] for f in FIELDS) == fields and r.changed == changed
        assert r.valid_from == valid_from and r.valid_to == (later[0][1] if later else None)

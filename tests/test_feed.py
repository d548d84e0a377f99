"""Feed parsing and validation agree with a line-at-a-time Python statement of the rules."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termsift import jobs
from termsift.sources import feed as FD
from termsift.sources import tables

from feed_rules import FIELDS, parse, status


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _lines(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "review_lines.parquet")).to_pylist()


def test_statuses_match_python_rules(spark, tables_dir):
    want = {(r["file_name"], r["line_no"]): status(r["line"]) for r in _lines(tables_dir)}
    got = {(r.file_name, r.line_no): r.status
           for r in FD.validate_feed(spark.read.parquet(os.path.join(tables_dir, "review_lines.parquet"))).collect()}
    assert got == want


def test_feed_scan_fields_match_python_rules(spark, tables_dir):
    want = {}
    for r in _lines(tables_dir):
        blank, malformed, fields, _, _ = parse(r["line"])
        if not blank:
            want[(r["file_name"], r["line_no"])] = (malformed, tuple(fields[c] for _, c, _ in FIELDS))
    got = {}
    for r in jobs.feed_scan(spark, tables_dir).collect():
        vals = tuple(tuple(r[c]) if c == "helpful" and r[c] is not None else r[c] for _, c, _ in FIELDS)
        got[(r.file_name, r.line_no)] = (r.malformed, vals)
    assert got == want


def test_doc_ids_are_dense_in_delivery_order(spark, tables_dir):
    lines = sorted(_lines(tables_dir), key=lambda r: (r["landed_at"], r["file_name"], r["line_no"]))
    want = {(r["file_name"], r["line_no"]): i for i, r in enumerate(lines)}
    got = {(r.file_name, r.line_no): r.doc_id for r in jobs.assign_doc_ids(spark, tables_dir).collect()}
    assert got == want


def test_strict_parse_fails_on_a_bad_feed(spark, tables_dir):
    with pytest.raises(Exception, match="bad feed line"):
        FD.parse_feed_strict(tables.review_lines(spark, tables_dir)).collect()


def test_strict_parse_of_the_archive(spark, tables_dir):
    lines = sorted(tables.archive_lines(spark, tables_dir).collect(), key=lambda r: (r.landed_at, r.file_name, r.line_no))
    fields = [json.loads(r.line) for r in lines]
    want = [(k, f.get("category", ""), f.get("reviewText", "")) for k, f in enumerate(fields)]
    assert sorted(map(tuple, jobs.parse_feed_strict(spark, tables_dir).collect())) == want


def test_strict_parse_on_clean_lines(spark):
    # Made-up feed lines for the test.
    rows = [("f1", 0, '{"category": "A", "reviewText": "fine hose"}'),
            ("f1", 1, '{"category": "A", "reviewText": ""}'),
            ("f1", 2, '{"category": "A", "reviewText": null}'),
            ("f1", 3, '{"category": "A"}'),
            ("f2", 0, '{"category": "", "reviewText": "no label"}'),
            ("f2", 1, '{"category": "B", "reviewText": "   ", "extra": 1}'),
            ("f2", 2, '{"category": null, "reviewText": "null label"}')]
    landed = F.lit("2015-01-01").cast("timestamp")
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn("landed_at", landed)
    got = sorted(tuple(r) for r in FD.parse_feed_strict(lines).collect())
    assert got == [(0, "A", "fine hose"), (1, "A", ""), (2, "A", None), (3, "A", ""),
                   (4, "", "no label"), (5, "B", "   "), (6, None, "null label")]
    bad = lines.unionByName(spark.createDataFrame([("f3", 0, "{bad")], "file_name string, line_no long, line string")
                            .withColumn("landed_at", landed))
    with pytest.raises(Exception, match="bad feed line"):
        FD.parse_feed_strict(bad).collect()


def _expected_table(tables_dir):
    best = {}
    for r in _lines(tables_dir):
        if status(r["line"]) != "ok":
            continue
        _, _, f, _, _ = parse(r["line"])
        key = (f["reviewer_id"], f["product_id"])
        order = (r["landed_at"], r["file_name"], r["line_no"])
        if key not in best or order > best[key][0]:
            best[key] = (order, f)
    return {k: (v[0][1], v[0][2], v[1]["category"], v[1]["review_text"], v[1]["overall"])
            for k, v in best.items()}


def test_doc_ids_two_level_prefix_sum_across_partitions(spark):
    # Made-up deliveries: several files, some landing at the same moment, spread over several partitions.
    import datetime as dt
    rows = []
    for f in range(23):
        landed = dt.datetime(2015, 1, 1 + f // 3)
        for line in range(f % 5 + 1):
            rows.append((f"incoming/f-{f:03d}.jsonl", line, landed, "{}"))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, line string")
    want = {(r[0], r[1]): i for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0], r[1])))}
    for parts in (1, 3, 7):
        got = {(r.file_name, r.line_no): r.doc_id for r in FD.assign_doc_ids(lines.repartition(5), parts).collect()}
        assert got == want


def test_a_repeated_key_parses_and_its_last_value_counts(spark):
    # Made-up feed lines.
    lines = ['{"reviewerID": "U1", "asin": "P1", "category": "Toys", "category": "Music"}', '{"category": "Toys"} x']
    df = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, landed_at timestamp, line string")
    got = {r.line_no: (r.malformed, r.category) for r in FD.feed_scan(df).collect()}
    assert got == {0: (False, "Music"), 1: (True, None)}

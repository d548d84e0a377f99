"""Archives give back what was written, and the index is one global order."""

import base64
import hashlib
import random

from termsift.llm import archive


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_of_odd_payloads(spark, tmp_path):
    # Made-up pages: payloads that look like records, line breaks at both ends, copies, nulls.
    payloads = ["<p>x</p>", "<p>x</p>", None, "", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n", "é😀\n" * 3000,
                "\r\nContent-Length: 7\r\n\r\nabc\r\n\r\n", "\x00\x01 tail\r\n"]
    urls = ["http://www.b.example/x?q=1#f", "https://a.example/", None, "", "http://a.example/\r\nWARC-Type: bad",
            "ftp://c.d.example:80/p", "http://a.example/", "http://a.example/", "x"]
    rows = [(i, u, p, "other") for i, (u, p) in enumerate(zip(urls, payloads))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    opening = archive.write_archive(pages, str(tmp_path / "a"), records_per_file=2)
    found = {r.record_id: r for r in archive.read_archive(spark, str(tmp_path / "a"), opening).collect()}
    assert len(found) == len(rows)
    first = {}
    for i, p in enumerate(payloads):
        r, origin = found[f"<urn:page:{i}>"], first.setdefault(p or "", i)
        assert (r.payload_bytes, r.payload_digest) == (len((p or "").encode()), digest(p)), p
        if origin == i:
            assert r.record_type == "response" and bytes(r.payload) == (p or "").encode() and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.refers_to == f"<urn:page:{origin}>" and r.payload is None


def test_small_payloads_and_repeated_rows_are_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "long enough"), (2, "u", "long enough"), (1, "u", "long enough"),
                                   (3, "u", "x"), (4, "u", "x")], "page_id long, url string, html string")
    opening = archive.write_archive(pages, str(tmp_path / "a"), min_revisit_bytes=5)
    got = sorted((r.record_id, r.record_type) for r in archive.read_archive(spark, str(tmp_path / "a"), opening).collect())
    assert [kind for _, kind in got] == ["response", "response", "revisit", "response", "response"]


def test_index_is_globally_ordered(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet").repartition(5)
    opening = archive.write_archive(pages, str(tmp_path / "a"))
    index = archive.merge_index(archive.read_archive(spark, str(tmp_path / "a"), opening))
    keys = [(r.url_key, r.captured, r.record_id) for r in index.collect()]
    assert keys == sorted(keys) and len(keys) == pages.count()
    opening = archive.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert archive.merge_index(archive.read_archive(spark, str(tmp_path / "b"), opening)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(5), rng.randrange(3)) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys_put_hosts_of_a_domain_together(spark):
    got = spark.createDataFrame([("https://www.News.example.org:8080/A?b=1#c",), (None,)], "url string") \
        .select(archive.url_key(archive.F.col("url")).alias("k")).collect()
    assert [r.k for r in got] == ["org,example,news):8080/a?b=1", ")"]

"""Helpfulness terms, drift, topics and the term workflow from files, against plain counts."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from termsift import jobs
from termsift.operators.drift import divergence
from termsift.operators.phrases import _pairs
from termsift.plans.term_workflow import terms_from_files
from termsift.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_helpfulness_terms(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    terms = {r.review_id: r.terms for r in jobs.document_terms(spark, path).collect()}
    docs = [r for r in tables.reviews(spark, path).collect() if r.review_text]
    counts, size = defaultdict(lambda: [0, 0]), [0, 0]
    for r in docs:
        rest = 0 if r.helpful and r.helpful[1] and 2 * r.helpful[0] > r.helpful[1] else 1
        size[rest] += 1
        for t in terms[r.review_id]:
            counts[t][rest] += 1
    scored = []
    for t, (a, b) in counts.items():
        c, d = size[0] - a, size[1] - b
        below = (a + b) * (c + d) * (a + c) * (b + d)
        scored.append((-(len(docs) * (a * d - b * c) ** 2 / below if below else 0.0), t, a, b))
    scored.sort(key=lambda s: (round(s[0], 9), s[1]))
    got = jobs.review_helpfulness_terms(spark, path).orderBy("rank").collect()
    assert [(r.rank, r.term, r.n_helpful, r.n_rest) for r in got] == [(k, *s[1:]) for k, s in enumerate(scored[:75], 1)]
    assert [r.chi2 for r in got] == pytest.approx([-s[0] for s in scored[:75]])


def test_divergence_of_shares(spark):
    base = Counter(a=6, b=3, c=1)
    groups = {"equal": Counter(a=12, b=6, c=2), "disjoint": Counter(x=4), "mixed": Counter(a=1, c=5, x=2)}
    table = spark.createDataFrame([(g, i, n) for g, c in groups.items() for i, n in c.items()], "g string, item string, n long")
    known = spark.createDataFrame(list(base.items()), "item string, n long")
    got = {r.g: r for r in divergence(table, known, "g", "item").collect()}
    for g, counts in groups.items():
        p, q = ({i: c[i] / c.total() for i in {*counts, *base}} for c in (counts, base))
        want = sum(x * math.log2(2 * x / (p[i] + q[i])) for s in (p, q) for i, x in s.items() if x) / 2
        assert got[g].shift == pytest.approx(want, abs=1e-12)
        assert got[g].unseen == pytest.approx(counts["x"] / counts.total())
    assert got["equal"].shift == pytest.approx(0, abs=1e-12) and got["disjoint"].shift == pytest.approx(1)
    assert {r.shift for r in divergence(table, known.limit(0), "g", "item").collect()} == {None}


def test_drift_covers_every_month(spark, data_dir):
    got = jobs.feed_drift_report(spark, f"{data_dir}/sf0.01").collect()
    landed = Counter(r.landed_at.date().replace(day=1) for r in jobs.feed_upsert_corpus(spark, f"{data_dir}/sf0.01").collect()
                     if r.review_text and r.category)
    assert {r.month: r.n_reviews for r in got} == landed and len(got) == len(landed) > 1
    assert all(0 < r.term_shift < 1 and 0 < r.category_shift < 1 and 0 <= r.unseen_share < 1 for r in got)


def test_files_give_the_same_terms_however_lines_are_spread(spark, data_dir, tmp_path):
    lines = [r.line for r in tables.archive_lines(spark, f"{data_dir}/sf0.01").collect()]
    stop = tmp_path / "stop.txt"
    stop.write_text("\n".join(r.line for r in tables.stopword_lines(spark, f"{data_dir}/sf0.01").collect()), newline="")
    results = []
    for files in (1, 7):
        folder = tmp_path / f"reviews{files}"
        folder.mkdir()
        for k in range(files):
            (folder / f"{k}.jsonl").write_text("\n".join(lines[k::files]) + "\n", newline="")
        found = terms_from_files(spark, str(folder), str(stop), str(tmp_path / f"out{files}"))
        results.append(sorted(map(tuple, found.top_terms.collect())))
        assert found.report.count() == len({c for c in (json.loads(x).get("category") for x in lines) if c}) + 1
    assert results[0] == results[1] and len(results[0]) > 500
    (folder / "bad.jsonl").write_text("{bad\n")
    with pytest.raises(Exception, match="bad feed line"):
        terms_from_files(spark, str(folder), str(stop), str(tmp_path / "bad"))


def test_topics_explain_reviews_better_than_corpus_shares(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    weights = defaultdict(dict)
    for r in jobs.review_topics(spark, path).collect():
        weights[r.term][r.topic] = r.weight
    terms = sorted(weights)
    topics = np.array([[weights[t][k] for t in terms] for k in range(20)])
    assert topics.sum(1) == pytest.approx(np.ones(20), abs=1e-6) and topics.min() >= 0
    place = {t: k for k, t in enumerate(terms)}
    docs = defaultdict(dict)
    index = {r.term_index: r.term for r in jobs.vocabulary(spark, path).collect()}
    for r in jobs.term_count_vectors(spark, path).collect():
        docs[r.review_id][place[index[r.term_index]]] = r[2]
    shares = np.zeros(len(terms))
    for d in docs.values():
        shares[list(d)] += list(d.values())
    plain = mixed = 0.0
    for d in docs.values():
        at, n = np.array(list(d)), np.array(list(d.values()), float)
        plain += n @ np.log(shares[at] / shares.sum())
        mix = np.full(20, 0.05)
        for _ in range(40):
            mix *= topics[:, at] @ (n / (mix @ topics[:, at])) / n.sum()
        mixed += n @ np.log(mix @ topics[:, at])
    assert mixed > plain


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    tokens = {r.review_id: r.tokens for r in jobs.tokenize_terms(spark, path).collect()}
    stop = {r.word for r in jobs.stopword_table(spark, path).collect()}
    pairs, held = defaultdict(Counter), defaultdict(Counter)
    for r in jobs.filter_non_empty(spark, path).collect():
        found = list(zip(tokens[r.review_id], tokens[r.review_id][1:]))
        pairs[r.category].update(found)
        held[r.category].update(set(found))
    want = set()
    for category, counts in pairs.items():
        first, second, n = Counter(), Counter(), counts.total()
        for (x, y), a in counts.items():
            first[x] += a
            second[y] += a
        scored = []
        for (x, y), a in counts.items():
            r, c = first[x], second[y]
            if a * n > r * c and held[category][x, y] >= 5 and not {x, y} & stop:
                cells = (a, r, c), (r - a, r, n - c), (c - a, n - r, c), (n - r - c + a, n - r, n - c)
                scored.append((-round(2 * sum(o * math.log(o * n / (p * q)) for o, p, q in cells if o), 6), f"{x} {y}", a))
        want |= {(category, k, phrase, a) for k, (_, phrase, a) in enumerate(sorted(scored)[:75], 1)}
    got = jobs.review_phrases(spark, path).collect()
    assert {(r.category, r.rank, r.phrase, r.n_occurrences) for r in got} == want


def test_a_pair_of_words_is_one_row_per_occurrence(spark):
    docs = spark.createDataFrame([("Toys", "red kite red kite red"), ("Toys", "kite"), ("Toys", None)], "category string, review_text string")
    got = _pairs(docs, "category", "review_text").collect()
    assert sorted((r.phrase, r.new) for r in got) == [("kite red", 0), ("kite red", 1), ("red kite", 0), ("red kite", 1)]

"""Learned labels on held-out documents, and defined results for odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsift.llm import language, mixing, passage_quality, toxicity, vector_search
from termsift.llm.samples import bounded_sample


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return docs, labels, held_out


ODD = [(1, None, "x"), (2, "", "x"), (3, "1234 !?", "x"), (4, "a " * 60_000, "x"), (4, "a " * 60_000, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def test_quality_of_unseen_documents(tables, odd):
    docs, labels, held_out = tables
    model = passage_quality.train(docs, labels.filter(~held_out).withColumnRenamed("quality", "label"))
    seen = passage_quality.score(docs, model).join(labels.filter(held_out), "doc_id").toPandas()
    good = seen.score >= 0.7
    assert (good == (seen.quality == 1)).mean() > 0.97
    scores = passage_quality.score(odd, model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert passage_quality.score(odd.limit(0), model).count() == 0


def test_quality_without_labels_is_undecided(tables, odd):
    docs, labels, _ = tables
    model = passage_quality.train(docs, labels.limit(0).withColumnRenamed("quality", "label"))
    assert {r.score for r in passage_quality.score(odd, model).collect()} == {0.5}


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, passage_quality.FEATURES)).astype(np.float32) for n in (1, 4, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = passage_quality.fit(bags, labels, steps=3)
    model.weights = {k: np.asarray(v, float) for k, v in model.weights.items()}
    x, first = np.concatenate(bags).astype(float), np.array([0, 1, 5])

    def loss():
        p = model.forward(x, first)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    exact = model.gradients(model.forward(x, first), first, labels)
    for name in ("encode", "value", "gate", "attend", "score"):
        at = (0,) * model.weights[name].ndim
        before = model.weights[name][at]
        model.weights[name][at] = before + 1e-5
        up = loss()
        model.weights[name][at] = before - 1e-5
        down = loss()
        model.weights[name][at] = before
        assert exact[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_language_of_unseen_documents_and_mixed_text(spark, tables, odd):
    docs, _, held_out = tables
    model = language.train(docs, docs.filter(~held_out))
    seen = language.identify(docs.filter(held_out), model).join(
        docs.select("doc_id", F.col("lang").alias("truth")), "doc_id").toPandas()
    assert (seen.lang == seen.truth).mean() > 0.99
    texts = {r.lang: r.text[:400] for r in docs.filter("length(text) > 2000 and lang in ('en', 'fr')").limit(200).collect()}
    mixed = spark.createDataFrame([(1, texts["en"] + " " + texts["fr"] + " " + texts["en"])], "doc_id long, text string")
    spans = language.identify(mixed, model).first().spans
    assert [s.lang for s in spans] == ["en", "fr", "en"] and abs(spans[1].start - 401) < 40
    found = language.identify(odd, model).collect()
    assert [r.lang for r in found if r.doc_id < 4] == ["und"] * 3 and len(found) == len(ODD)
    assert {r.lang for r in language.identify(odd, language.train(docs, docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_unseen_documents(tables, odd):
    docs, labels, held_out = tables
    marks = labels.filter(~held_out).withColumn("junk", 1 - F.col("quality"))
    chain = toxicity.train(docs, marks, ["junk", "toxic"])
    seen = toxicity.score(docs, chain).withColumnRenamed("toxic", "p").join(labels.filter(held_out), "doc_id")
    seen = seen.join(docs.select("doc_id", "lang").dropDuplicates(["doc_id"]), "doc_id").toPandas()
    flagged = seen.p >= 0.5
    assert flagged[seen.toxic == 1].mean() > 0.7 and flagged[seen.toxic == 0].mean() < 0.01
    found = flagged[seen.toxic == 1].groupby(seen.lang).agg(["sum", "count"])
    assert len(found) == 4 and (found["sum"] > 0.6 * found["count"]).all()
    assert toxicity.score(odd, chain).count() == len(ODD)


def test_raked_weights_meet_the_margins(spark):
    cells = [("a", "en", "x", 100), ("a", "fr", "y", 50), ("b", "en", "y", 10), ("b", "fr", "x", 40), ("c", "en", "x", 5)]
    goals = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.7, "fr": 0.3}, "topic": {}}
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    weights = {r[:3]: r.weight for r in mixing.rake(table, goals).collect()}
    tokens = np.array([weights[c[:3]] * c[-1] for c in cells])
    share = {v: sum(t for t, c in zip(tokens, cells) if v in c) / tokens.sum() for v in ("a", "c", "en", "x")}
    assert share == pytest.approx({"a": 0.5 * (1 - 5 / 205), "c": 5 / 205, "en": 0.7, "x": 145 / 205}, abs=1e-4)
    rows = [(k, "word " * 20, None if k % 7 == 0 else "big" if k % 7 < 6 else "small", "en", "x") for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, weight string")
    kept = mixing.sample_mix(docs, budget=0.5)
    assert kept.columns == docs.columns and 0.4 < kept.count() / 700 < 0.6
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sample_meets_the_target_shares(spark):
    rows = [(k, "word " * 20, "small" if k % 50 == 0 else "big", "en", "x") for k in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    kept = mixing.sample_mix(docs, targets={"source": {"small": 0.15, "big": 0.85}})
    sizes = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert sizes["small"] / sum(sizes.values()) == pytest.approx(0.15, abs=0.01)
    assert sum(sizes.values()) == pytest.approx(9000, rel=0.02)


def test_every_small_source_keeps_its_own_target(spark):
    rows = [(k, "word " * 20, f"s{k}" if k < 1500 else "big", "en", "x") for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    weights = {r.source: r.weight for r in mixing.mix(docs, exponent=0.5).select("source", "weight").distinct().collect()}
    assert len(weights) == 1501
    assert weights["s7"] == weights["s1499"] == pytest.approx(6000 / (1500 + 4500 ** 0.5), rel=1e-4)


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(60, 16)), 25, axis=0) + rng.normal(size=(1500, 16)) * 0.3
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    bad = [(9000, None, 0), (9100, [0.0] * 16, 0), (9200, [float("nan")] * 16, 0), (9300, [None] * 16, 0), (9400, [1.0], 0)]
    vectors = spark.createDataFrame(rows + bad + rows[:3], "vec_id long, embedding array<double>, label int")
    got = vector_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"), block_rows=400).toPandas()
    hits = 0
    for q in range(0, 1500, 100):
        gap = np.sqrt(((x - x[q]) ** 2).sum(1))
        gap[q] = np.inf
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, gap[mine.vec_id])
        hits += len(set(mine.vec_id) & set(np.argsort(gap)[:10].tolist()))
    assert set(got.query_id) == set(range(0, 1500, 100)) and hits >= 0.9 * 150
    assert vector_search.nearest(vectors.limit(0), vectors).count() == 0


def test_nearest_vectors_are_exact_among_vectors_of_uneven_density(spark):
    # Most vectors lie in tight groups and teach the index a small radius; the queries lie far apart from one another.
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(100, 32)), 30, axis=0) + rng.normal(size=(3000, 32)) * 0.01
    x[::10] = rng.normal(size=(300, 32))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.nearest(vectors, vectors.filter("vec_id % 100 = 0")).collect()}
    gaps = {q: ((x - x[q]) ** 2).sum(1) for q in range(0, 3000, 100)}
    assert got == {(q, k): at for q, gap in gaps.items() for k, at in enumerate(np.argsort(gap)[1:11].tolist(), 1)}


def test_sampling_in_shares_takes_the_lowest_hashes_of_each_value(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("lang"))
    got = {r.doc_id for r in bounded_sample(docs, docs.select("doc_id", "lang"), 100, F.col("lang")).collect()}
    ranked = docs.select("doc_id", "lang", F.xxhash64("doc_id", F.lit(7)).alias("hash")).orderBy("hash").collect()
    assert got == {r.doc_id for lang in "ab" for r in [x for x in ranked if x.lang == lang][:100]} and len(got) == 160

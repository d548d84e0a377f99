"""Vector codes against Lloyd's rounds that compare every vector with every entry."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from termsift.llm import jobs
from termsift.llm.cover_tree import CoverTree
from termsift.llm.vector_codes import compress


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """``[(id, code, error)]`` and the codebooks, from ``(id, vector)`` rows."""
    kept = sorted((i, list(v)) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([[math.floor(1024 * x) for x in v] for _, v in kept], np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = np.stack([((part - e) ** 2).sum(axis=1) for e in book], axis=1)
            nearest = distance.argmin(axis=1)
            for k in set(nearest.tolist()) if step < rounds else ():
                own = part[nearest == k]
                book[k] = [int(total) // len(own) for total in own.sum(axis=0)]
        codes.append(nearest)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return [(i, "".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, _) in enumerate(kept)], books


def test_trees_assign_like_comparing_everything():
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, (30, 4))
    points = np.concatenate([centres[rng.integers(0, 30, 1500)] + rng.integers(-4, 5, (1500, 4)), np.full((400, 4), 7),
                             rng.integers(-3, 3, (300, 4))])
    tree = CoverTree(points)
    assert sorted(tree.order.tolist()) == list(range(len(points)))
    for book in (centres, rng.integers(-3, 3, (50, 4)), points[:1], np.repeat(points[5:9], 2, axis=0), points[:100] * 50_000):
        codes, sums, counts = tree.assign(book)
        want = ((tree.points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        assert (codes == want).all()
        assert (counts == np.bincount(want, minlength=len(book))).all()
        assert all((sums[k] == tree.points[want == k].sum(axis=0)).all() for k in range(len(book)))


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(0, 0.2, (900, 8)) + rng.integers(-1, 2, (900, 1))]
    rows = [(3 * k, v, "a", k % 3) for k, v in enumerate(vectors)] + [(3 * k + 1, vectors[7], None, None) for k in range(300)]
    odd = [(-5, None, "x", 1), (-4, [0.5] * 7 + [None], "x", 1), (-3, [math.nan] * 8, "x", 1), (-2, [math.inf] + [0.0] * 7, "x", 1),
           (9000, vectors[0], "x", 1), (9000, vectors[0], "x", 1), (9001, [0.0] * 8, "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string, `my-label` int").repartition(3)
    coded, books = compress(table)
    want, want_books = plain_codes([r[:2] for r in rows + odd])
    assert coded.columns == ["vec_id", "my-label", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == sorted(want)
    assert all((a == b).all() for a, b in zip(books, want_books, strict=True))
    few, _ = compress(table.limit(3))
    assert few.count() == 3
    none, no_books = compress(table.limit(0))
    assert none.count() == 0 and no_books == []


def test_job_sums_errors_by_label(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, books = plain_codes([(r.vec_id, r.embedding) for r in table])
    label = {r.vec_id: r.label for r in table}
    totals = defaultdict(int)
    for i, _, error in want:
        totals[label[i]] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = sorted(map(tuple, jobs.compress_vectors(spark, folder).collect()))
    assert got == [(i, code, error, totals[label[i]], digest) for i, code, error in sorted(want)]

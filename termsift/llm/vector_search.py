"""Nearest neighbours by multi-index hashing.

Vectors become binary codes through a rotation learned to lose little when taking signs.  A code is split into
substrings and every substring is indexed.  Two codes within Hamming distance r agree in some substring up to
r / substrings bits (pigeonhole), so probing the index near each of the query's substrings finds every code within
the radius; these are then ranked by their exact distances.

The distance of the last one found bounds the others.  A code that differs from the query's in a bit lies across that
bit's plane, so its vector is at least as far away as the planes between them.  Codes that this doesn't rule out are
compared as well, which makes the result exact whatever the vectors look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
_SET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)  # the bits of every byte


@dataclass
class BinaryCoder:
    """Centre and rotation that turn vectors into codes, and the Hamming radius that holds their neighbours."""

    centre: np.ndarray
    rotation: np.ndarray  # (dimensions, bits)
    radius: int

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """Signed distances of the vectors from the plane of every bit."""
        return (x - self.centre) @ self.rotation

    def codes(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(self.offsets(x) > 0, axis=1)


def fit_coder(x: np.ndarray, bits: int = 64, neighbours: int = 10, cover: float = 0.98, rounds: int = 30) -> BinaryCoder:
    """Learn a rotation by iterative quantisation, and the radius that covers the sample's true neighbours.

    ``cover`` is the share of the sample's nearest neighbours whose codes lie within the radius.  Neighbours in a
    sample are farther apart than in the whole set, so the radius errs on the large side.
    """
    rng = np.random.default_rng(3)
    centre = x.mean(0)
    centred = x - centre
    # More bits than dimensions come from a random lift before the rotation.
    lift = np.linalg.qr(rng.normal(size=(max(bits, x.shape[1]), x.shape[1])))[0].T[:, :bits]
    v = centred @ lift
    rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        signs = np.where(v @ rotation > 0, 1.0, -1.0)
        u, _, w = np.linalg.svd(v.T @ signs)
        rotation = u @ w
    coder = BinaryCoder(centre, lift @ rotation, bits)
    codes, norms = coder.codes(x), (x ** 2).sum(1)
    distances = []
    for q in range(min(len(x), 500)):
        gap = norms - 2 * x @ x[q]
        gap[q] = np.inf
        near = np.argsort(gap)[:min(neighbours, len(x) - 1)]
        distances.append(_BITS[codes[near] ^ codes[q]].sum(1))
    if distances and len(np.concatenate(distances)):
        coder.radius = int(np.quantile(np.concatenate(distances), cover, method="higher"))
    return coder


class SubstringIndex:
    """Codes of a block of vectors, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.ends = [np.cumsum(np.bincount(column, minlength=256)) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at Hamming distance ``radius`` or less."""
        found = np.zeros(len(self.codes), dtype=bool)
        for k, byte in enumerate(code):
            for value in np.flatnonzero(_BITS[np.arange(256) ^ byte] <= radius // len(code)):
                end = self.ends[k]
                found[self.order[k][end[value - 1] if value else 0:end[value]]] = True
        at = np.flatnonzero(found)
        return at[_BITS[self.codes[at] ^ code].sum(1) <= radius]

    def possible(self, code: np.ndarray, offsets: np.ndarray, distance: float) -> np.ndarray:
        """Positions of all codes whose vectors may lie within ``distance`` of the query with that code and those offsets."""
        least = np.zeros(len(self.codes))
        squares = np.pad(offsets ** 2, (0, 8 * len(code) - len(offsets))).reshape(len(code), 8)
        for column, byte, across in zip(self.codes.T, code, squares):
            least += (_SET[np.arange(256) ^ byte] @ across)[column]
        return np.flatnonzero(least <= distance ** 2 + 1e-9 * (offsets ** 2).sum())  # more than rounding can add


def usable(embedding: str) -> F.Column:
    """Condition: the vector is not null or zero and has no null or non-finite component."""
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, bits: int = 64, sample_size: int = 5000,
            block_rows: int = 50_000, query_rows: int = 5_000) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query, by Euclidean distance in double precision.

    Both inputs have ``vec_id`` and ``embedding``.  Result: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the
    distance), ties to the smaller ``vec_id``.  A vector is never its own neighbour (same ``vec_id``).  Unusable
    vectors take no part (see ``usable``), nor do those whose length differs from the most common one.  Repeated
    rows of a ``vec_id`` count once per distinct vector.  Empty inputs give no rows.

    The coder is fitted on at most ``sample_size`` vectors; every vector is indexed.  Vectors are dealt into blocks
    of about ``block_rows`` and queries into blocks of about ``query_rows``; each pair of blocks is one task's
    bounded work, and only ``k`` rows per query and block are shuffled to be merged.
    """
    spark = vectors.sparkSession
    good = [d.filter(usable("embedding")).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .dropDuplicates() for d in (vectors, queries)]
    size = good[0].groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (d.filter(F.size("embedding") == size["d"]) for d in good)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toPandas()
    coder = fit_coder(np.array(sample["embedding"].tolist()), bits, k)
    blocks = max(1, round(size["count"] / block_rows))
    # At least as many blocks as keep the cluster busy, of no fewer than 2,000 vectors.
    blocks = max(blocks, min(spark.sparkContext.defaultParallelism, size["count"] // 2000))
    parts = max(1, -(-asked.count() // query_rows))
    block, part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(parts))
    left = base.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "*")
    right = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part.alias("part"), "*")

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            x, ids = np.array(vectors["embedding"].tolist()), vectors["vec_id"].to_numpy()
            index = SubstringIndex(coder.codes(x))
            q = np.array(queries["embedding"].tolist())
            for query_id, vector, code, offsets in zip(queries["vec_id"], q, coder.codes(q), coder.offsets(q)):
                radius = coder.radius
                at = index.within(code, radius)
                while len(at) <= k and radius < bits:  # a lonely query looks farther
                    radius = min(bits, radius + len(code))
                    at = index.within(code, radius)
                at = at[ids[at] != query_id]
                score = np.sqrt(((x[at] - vector) ** 2).sum(1))
                farthest = np.partition(score, k - 1)[k - 1] if len(at) >= k else np.inf
                rest = np.setdiff1d(index.possible(code, offsets, farthest), at, assume_unique=True)
                rest = rest[ids[rest] != query_id]
                at = np.concatenate([at, rest])
                score = np.concatenate([score, np.sqrt(((x[rest] - vector) ** 2).sum(1))])
                best = np.lexsort((ids[at], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(search, schema))
    nearest_first = F.sort_array(F.collect_list(F.struct("score", "vec_id")))
    # At most k rows per block reach a query's list.
    return (pairs.groupBy("query_id").agg(F.slice(nearest_first, 1, k).alias("found"))
            .select("query_id", F.posexplode("found").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))

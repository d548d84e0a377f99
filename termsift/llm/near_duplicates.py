"""Near-duplicate documents by Order MinHash.

A text is the sequence of its word shingles, each labelled with its occurrence number so that repeats differ.  A
sketch value hashes the few smallest labelled shingles under one random order, kept in text order, so two texts
share it with a probability that falls with edits and with reordering.  Texts that share a value are candidates,
and a banded alignment of their shingles decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm import hashing
from termsift.llm.components import connected_components
from termsift.session import run_dir

SHINGLE_WORDS = 5
FILTER_BITS = 1 << 26


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's labelled shingles in text order, in any letter case; all are different.

    A text shorter than a shingle is one shingle; one without words has none.
    """
    words = hashing.word_hashes(np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8))
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        out = hashing.mix(out + words[k:k + n])
    order = np.argsort(out, kind="stable")
    same = np.concatenate(([False], out[order][1:] == out[order][:-1]))
    if same.any():
        at = np.arange(n)
        occurrence = np.empty(n, dtype=np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(same, 0, at))
        out = hashing.mix(out + occurrence * np.uint64(0xD6E8FEB86659FD93))
    return out


def sketch(labelled: np.ndarray, bands: int, minima: int, cells: int = 2_000_000) -> np.ndarray:
    """One value per band: a hash of the ``minima`` smallest shingles of the band's random order, in text order."""
    if not len(labelled):
        return np.zeros(0, np.int64)
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    minima = min(minima, len(labelled))
    values = np.zeros(bands, dtype=np.uint64)
    step = max(1, cells // len(labelled))
    for at in range(0, bands, step):
        ranks = labelled * factors[at:at + step, None]
        chosen = np.sort(np.argpartition(ranks, minima - 1, axis=1)[:, :minima], axis=1)
        for column in labelled[chosen].T:
            values[at:at + step] = hashing.mix(values[at:at + step] + column)
    return values.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in one common order, over all shingles of both texts; 0 when surely below ``least``.

    Texts this similar shift by at most a band, so matches outside it are left out of the alignment.
    """
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at_a - at_b) <= total - 2 * needed + 1
    at_a, at_b = at_a[inside], at_b[inside]
    if len(at_a) < needed - 1e-9:
        return 0.0
    at_b = at_b[np.argsort(at_a)]
    length = len(at_b)
    if (np.diff(at_b) < 0).any():
        tails: list[int] = []  # the longest increasing run of matches is the alignment
        for j in at_b.tolist():
            k = bisect_left(tails, j)
            tails[k:k + 1] = [j]
        length = len(tails)
    return length / (total - length)


def _sketches(docs: DataFrame, bands: int, minima: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, values = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                labelled = shingles(text.as_py())
                # Sums over places tell apart texts with the same shingles in another order.
                places = hashing.mix(labelled + np.arange(1, len(labelled) + 1, dtype=np.uint64))
                prints.append(places.sum().tobytes() + hashing.mix(places).sum().tobytes() if len(labelled)
                              else f"no words {doc_id}".encode())
                values.append(sketch(labelled, bands, minima))
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.binary()),
                                   pa.array(values, pa.list_(pa.int64()))], names=["doc_id", "print", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, print binary, bands array<long>")


def _shingle_table(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``ids`` (column ``id``) and perhaps of some others.

    The ids wanted are marked in a bitmap of fixed size, so the texts are filtered where they are read instead of
    being shuffled to meet their ids.  Ids that fall on a marked bit by chance do no harm.
    """

    def bit(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))

    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    page = 1 << 15
    for r in ids.groupBy((bit("id") / page).cast("int").alias("page")).agg(
            F.bitmap_construct_agg(bit("id") % page).alias("bits")).collect():  # at most 2,048 pages of 4 KB
        marked[r.page * page // 8:(r.page + 1) * page // 8] = np.frombuffer(r.bits, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marked[at >> 3] >> (at & 7) & 1).astype(bool)))
            found = [(shingles(t.as_py()) >> np.uint64(32)).astype(np.uint32).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text", bit("doc_id")).mapInArrow(
        run, "doc_id long, shingles binary")


def _with_shingles(pairs: DataFrame, table: DataFrame) -> DataFrame:
    return (pairs.join(table.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(table.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y"))


def _compare(pairs: DataFrame, table: DataFrame, least: float) -> DataFrame:
    """Whether the texts of each pair (``a``, ``b``) are ``linked``: they align with at least the given similarity.

    ``n`` counts the shingles of ``a``, ``m`` those that ``b`` has too; ``own`` lists the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, own = [], [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                linked.append(aligned_similarity(x, y, least) >= least - 1e-9)
                sizes.append(len(x))
                own.append(x[~np.isin(x, y)].view(np.int32))
            shared = [n - len(o) for n, o in zip(sizes, own)]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()),
                                   pa.array(sizes, pa.int32()), pa.array(shared, pa.int32()),
                                   pa.array(own, pa.list_(pa.int32()))], names=["a", "b", "linked", "n", "m", "own"])

    return _with_shingles(pairs, table).mapInArrow(
        run, "a long, b long, linked boolean, n int, m int, own array<int>")


def _pairs_between_classes(texts: DataFrame, least: float, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs (``a``, ``b``) of texts of one hub but different classes that may reach the similarity.

    ``texts`` has ``id``, its ``hub`` and ``class``, and what ``_compare`` found about it and the hub.  Texts this
    similar share at least ``share`` of the sum of their sizes.  Two cases cover all of them:

    * They share a shingle that the hub lacks.  Such shingles come first in an order common to all texts of the hub,
      the rarest first.  From the first common one on, both texts must still have enough shingles ``left``.  What many
      texts have in common comes so late in the order that it seldom brings two of them together.
    * All they share is in the hub.  Then both must share enough with the hub, which depends on sizes alone.  At least
      one of them isn't linked to the hub, or they would be in one class.
    """
    share = least / (1 + least)

    def enough(shared: str, n: str, other: str) -> Column:
        return F.col(shared) >= share * (F.col(n) + F.col(other)) - 1e-6

    own = texts.select("hub", "id", "class", "n", "m", F.explode("own").alias("shingle"))
    common = saved(own.groupBy("hub", "shingle").agg(
        F.count("*").alias("held"), (F.min("class") < F.max("class")).alias("open")).filter("held > 1"), "common")
    ordered = own.join(common, ["hub", "shingle"]).groupBy("hub", "id", "class", "n", "m").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle", "open"))).alias("common"))
    marks = saved(ordered.select("*", F.posexplode("common").alias("at", "mark")).select(
        "hub", "mark.shingle", "mark.open", "id", "class", "n", (F.col("m") + F.size("common") - F.col("at")).alias("left"))
        .filter(F.col("open") & (F.col("left") >= least * F.col("n") - 1e-6)), "marks")
    shorter = marks.filter(enough("left", "n", "n")).select(
        "hub", "shingle", F.col("id").alias("a"), F.col("class").alias("class_a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"))
    by_own = shorter.join(marks, ["hub", "shingle"]).filter(
        (F.col("class_a") != F.col("class")) & (F.struct("n_a", "a") < F.struct("n", "id"))
        & enough("left_a", "n_a", "n") & enough("left", "n_a", "n")).select("a", F.col("id").alias("b"))

    sizes = saved(texts.groupBy("hub", F.col("n").alias("size")).agg(F.max("m").alias("most")), "sizes")
    apart = texts.filter(~F.col("linked")).select("hub", F.col("id").alias("a"), F.col("class").alias("class_a"),
                                                  F.col("n").alias("n_a"), F.col("m").alias("m_a"))
    fitting = apart.join(sizes, "hub").filter(enough("m_a", "n_a", "size") & enough("most", "n_a", "size"))
    inside = texts.select("hub", F.col("n").alias("size"), "id", "class", "m")
    by_size = fitting.join(inside, ["hub", "size"]).filter(
        (F.col("class_a") != F.col("class")) & enough("m", "n_a", "size")).select("a", F.col("id").alias("b"))
    return by_own.union(by_size).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 16, minima: int = 3) -> DataFrame:
    """One row per input row: ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its near-duplicate class.

    Classes are the connected groups of texts that share ``similarity`` of their five-word shingles in common order.
    At that similarity two texts have no sketch value in common with a probability of 1 in 100,000; more alike
    texts, less.  Texts equal but for letter case and white space are one text from the start.

    Texts with a value in common form a bucket, of any size.  All are aligned with its hub, the text whose values are
    the most common: copies of one original meet it there.  Texts of a bucket that are still in different classes are
    then aligned if they can be similar at all (see ``_pairs_between_classes``).  So no link between classes is lost,
    no task needs a whole bucket, and copies are never paired with each other.

    Null and empty texts are in a class of their own.  Rows with one ``doc_id`` are one document with several
    versions.  A null ``doc_id`` gets the class of its equal texts, if any.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = saved(_sketches(docs, bands, minima), "sketches")
    texts = sketched.filter("doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    values = texts.select("id", F.posexplode("bands").alias("band", "value")).select(
        "id", F.xxhash64("band", "value").alias("bucket"))
    sizes = values.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = values.join(sizes, "bucket")
    central = members.groupBy("id").agg(F.sum(F.log("size")).alias("central"))
    members = saved(members.join(central, "id").select("bucket", "id", "central"), "members")
    table = saved(_shingle_table(docs, members).dropDuplicates(["doc_id"]), "shingles")

    hubs = members.groupBy("bucket").agg(F.max(F.struct("central", -F.col("id"))).alias("hub")).select(
        "bucket", (-F.col("hub.col2")).alias("b"))
    with_hub = members.join(hubs, "bucket").select(F.col("id").alias("a"), "b").filter("a != b").distinct()
    compared = saved(_compare(with_hub, table, similarity), "compared")
    classes = connected_components(compared.filter("linked"))
    met = saved(compared.join(classes, compared["a"] == classes["node"], "left").select(
        F.col("b").alias("hub"), F.col("a").alias("id"), F.coalesce("component", "a").alias("class"), "linked", "n", "m",
        "own"), "met")
    found = saved(_compare(_pairs_between_classes(met, similarity, saved), table, similarity)
                  .filter("linked").select("a", "b"), "links")
    if not found.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found))
    owners = texts.select("print", "id").join(classes, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("id"))
    return sketched.join(owners, "print", "left").select("doc_id", F.col("id").alias("class_id"))


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near duplicates: of every class the smallest ``doc_id`` stays, once.

    Columns are unchanged; edge cases are those of ``near_duplicates``.
    """
    gone = near_duplicates(docs, **options).filter("doc_id != class_id").select("doc_id").distinct()
    # Both steps work on the partitioning by doc_id, so the texts are shuffled once.
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)

"""Find and remove passages that occur more than once in a corpus, to the byte.

The classic single-machine method sorts all suffixes; the previous and next smaller text positions in that order
then give every position its longest earlier match (its longest previous factor).  Here the order is built in parts.

* Every 200-byte string has an anchor: its lowest-hashed short substring.  Equal strings have equal anchors, so a
  string can only repeat around an anchor that repeats, and all its occurrences meet at that anchor.
* Around one anchor, equal surroundings are one context with a count.  The distinct contexts are sorted by the text
  that follows and by the text that precedes, which places equal strings next to each other in suffix order.
* In such a run every position but the smallest has an earlier match of full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from termsift.llm import hashing
from termsift.session import run_dir

LENGTH = 200
ANCHOR = 100
REACH = LENGTH - ANCHOR
_SLICE = 1 << 22


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, and hashes of the anchors and of their contexts.

    A context is the anchor with up to REACH bytes on either side: all LENGTH-byte strings that hold it.
    """
    places, names, contexts = [], [], []
    for at in range(0, max(1, len(data) - LENGTH + 1), _SLICE):
        part = data[max(0, at - REACH):at + _SLICE + LENGTH + REACH]
        if len(part) < LENGTH:
            continue
        prefixes = hashing.Prefixes(part)
        n = len(part) - ANCHOR + 1
        grams = prefixes.hashes(slice(0, n), slice(ANCHOR, len(part) + 1))
        # High bits rank the substrings and low bits hold the place: the leftmost of the lowest wins.
        ranked = grams & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.arange(n, dtype=np.uint64)
        lowest = _sliding_minimum(ranked, REACH + 1)[at - max(0, at - REACH):][:_SLICE] & np.uint64(0xFFFFFF)
        found = np.unique(lowest).astype(np.int64)
        left = np.maximum(0, found - REACH)
        places.append(found + max(0, at - REACH))
        names.append(grams[found])
        contexts.append(hashing.mix(prefixes.hashes(left, np.minimum(len(part), found + LENGTH))
                                    + (found - left).astype(np.uint64)))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Strings on either side of a slice's edge can share an anchor, which both slices find.
    place, at = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(names)[at].view(np.int64), np.concatenate(contexts)[at].view(np.int64)


def _classes(group: np.ndarray, texts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long rows of bytes by group and text; their ranks, and the prefix shared with the row before.

    Rows of different groups share -1 bytes, and no row shares more than its own length.
    """
    width = texts.shape[1]
    # Rows are padded with NULs, so lengths tell apart rows that end in NULs of their own.
    order = np.lexsort((lengths, texts.view(f"S{width}").ravel(), group))
    a, b = texts[order[:-1]], texts[order[1:]]
    differ = a != b
    shared = np.where(differ.any(1), differ.argmax(1), width)
    shared = np.minimum(shared, np.minimum(lengths[order[:-1]], lengths[order[1:]]))
    shared[group[order[:-1]] != group[order[1:]]] = -1
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.concatenate(([-1], shared))


def repeated_windows(group: np.ndarray, before: list[bytes], after: list[bytes], copies: np.ndarray,
                     place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct contexts of anchors: which LENGTH-byte strings around the anchor repeat.

    ``before`` holds the reversed text before the anchor, ``after`` the anchor and what follows, ``copies`` how
    often the context occurs and ``place`` the order of first occurrences.  Column ``o`` of the results is the string
    that starts ``o`` bytes before the anchor: whether it occurs anywhere else, and whether the context's first
    occurrence has an earlier match.
    """
    n = len(group)
    sides = []
    for texts, width in ((before, REACH), (after, LENGTH)):
        lengths = np.fromiter(map(len, texts), np.int64, n)
        table = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(n, width)
        sides.append((lengths, *_classes(group, table, lengths)))
    (left, left_rank, left_shared), (right, right_rank, right_shared) = sides
    repeats = np.zeros((n, REACH + 1), bool)
    earlier = np.zeros((n, REACH + 1), bool)
    for o in range(REACH + 1):
        fits = np.flatnonzero((left >= o) & (right >= LENGTH - o))
        # Runs of rows that share at least the wanted prefix on each side.
        a = np.cumsum(left_shared < o)[left_rank[fits]]
        b = np.cumsum(right_shared < LENGTH - o)[right_rank[fits]]
        key = a * (n + 1) + b
        order = np.lexsort((place[fits], key))
        start = np.concatenate(([True], key[order][1:] != key[order][:-1])) if len(order) else np.zeros(0, bool)
        alone = start & np.concatenate((start[1:], [True])) if len(order) else start
        rows = fits[order]
        repeats[rows, o] = ~alone | (copies[rows] > 1)
        earlier[rows, o] = ~start
    return repeats, earlier


def _spans(windows: np.ndarray) -> list[int]:
    """Bytes covered by the marked strings of one context, as start, end, ... relative to the anchor."""
    starts = -np.flatnonzero(windows)[::-1]
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    first = np.concatenate(([0], cut + 1))
    last = np.concatenate((cut, [len(starts) - 1]))
    return np.column_stack((starts[first], starts[last] + LENGTH)).ravel().tolist()


def _find_anchors(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [anchors(np.frombuffer((t.as_py() or "").encode("utf-8", "replace"), np.uint8))
                         for t in part.column("text")]
                rows = np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found])
                places, names, contexts = (np.concatenate(c) for c in zip(*found))
                yield pa.record_batch([part.column("doc_id").take(pa.array(rows)), part.column("version").take(pa.array(rows)),
                                       pa.array(places.astype(np.int32)), pa.array(names), pa.array(contexts)],
                                      names=["doc_id", "version", "place", "anchor", "context"])

    return texts.mapInArrow(run, "doc_id long, version int, place int, anchor long, context long")


def _count_anchors(texts: DataFrame) -> DataFrame:
    """How often every anchor occurs, summed per batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                found = [anchors(np.frombuffer((t.as_py() or "").encode("utf-8", "replace"), np.uint8))[1]
                         for t in batch.column("text").slice(at, 2000)]
                names, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(names), pa.array(counts)], names=["anchor", "n"])

    return texts.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def _cut_contexts(wanted: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, doc_id, contexts in zip(batch.column("text"), batch.column("doc_id").to_pylist(),
                                              batch.column("contexts")):
                data, contexts = text.as_py().encode("utf-8", "replace"), contexts.as_py()
                yield pa.record_batch([
                    pa.array([c["anchor"] for c in contexts], pa.int64()),
                    pa.array([c["context"] for c in contexts], pa.int64()),
                    pa.array([c["copies"] for c in contexts], pa.int64()), pa.array([doc_id] * len(contexts), pa.int64()),
                    pa.array([c["place"] for c in contexts], pa.int32()),
                    pa.array([data[max(0, c["place"] - REACH):c["place"]] for c in contexts], pa.binary()),
                    pa.array([data[c["place"]:c["place"] + LENGTH] for c in contexts], pa.binary()),
                ], names=["anchor", "context", "copies", "doc_id", "place", "before", "after"])

    return wanted.mapInArrow(run, "anchor long, context long, copies long, doc_id long, place int, "
                                  "before binary, after binary")


def _match(contexts: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """Spans of repeated text per context; rows arrive sorted by anchor and are handled in blocks of whole anchors."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        anchor = rows["anchor"].to_numpy()
        place = np.empty(len(anchor), np.int64)
        place[np.lexsort((rows["place"].to_numpy(), rows["doc_id"].to_numpy()))] = np.arange(len(anchor))
        repeats, earlier = repeated_windows(
            anchor, [b[::-1] for b in rows["before"].to_pylist()], rows["after"].to_pylist(),
            rows["copies"].to_numpy(), place)
        return pa.record_batch([
            rows["anchor"].combine_chunks(), rows["context"].combine_chunks(), rows["doc_id"].combine_chunks(),
            rows["place"].combine_chunks(), pa.array(map(_spans, repeats), pa.list_(pa.int32())),
            pa.array(map(_spans, earlier), pa.list_(pa.int32()))],
            names=["anchor", "context", "first_doc", "first_place", "repeats", "earlier"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block_rows:
                rows = pa.Table.from_batches(held)
                names = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(names, names[-1]))
                if whole:
                    yield solve(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return (contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, context long, first_doc long, first_place int, repeats array<int>, earlier array<int>"))


def repeated_spans(docs: DataFrame, keep_first: bool) -> DataFrame:
    """``doc_id``, ``version`` (a hash that tells apart texts under one id) and ``spans``: start, end, ... per anchor."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-text")
    often = _count_anchors(docs).filter("n > 1").select("anchor")
    _find_anchors(docs.select("doc_id", "version", "text")).join(often, "anchor", "left_semi").write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    contexts = found.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "place")).alias("first"))
    wanted = contexts.groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("anchor", "context", "copies", "first.place")).alias("contexts"))
    # All columns of docs go along, though only the text is used: so Spark can reuse this shuffle of the texts when
    # the spans are joined to them.
    matched = _match(_cut_contexts(docs.join(wanted, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])))
    spans = F.col("repeats")
    if keep_first:
        # Later copies of a whole context repeat all of it; the first copy only what came before it.
        first = (F.col("doc_id") == F.col("first_doc")) & (F.col("place") == F.col("first_place"))
        spans = F.when(first, F.col("earlier")).otherwise(F.col("repeats"))
    return (found.join(matched, ["anchor", "context"]).filter(F.size("repeats") > 0)
            .select("doc_id", "version", F.transform(spans, lambda s: s + F.col("place")).alias("spans")))


def remove_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a struct ``cut`` that says what went.

    A byte goes when it lies in a string of 200 bytes that also starts at another place of the corpus: at an earlier
    place with ``keep_first`` (documents are ordered by ``doc_id``), else at any.  Texts are compared as UTF-8 and
    judged as they came in; matches never cross documents and may overlap.  ``cut`` has ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the bytes kept).  A character that is cut in part
    is dropped from ``text`` whole.

    Null texts count as empty and stay null; empty and short texts stay as they are.  Repeated rows repeat each
    other: without ``keep_first`` both lose their text, with it both keep it.  An empty table gives no rows.  Null ids
    count as one id.
    """
    keyed = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                        F.hash(docs["text"]).alias("version"), docs["text"],
                        F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row"))
    spans = (repeated_spans(keyed, keep_first).groupBy("doc_id", "version")
             .agg(F.flatten(F.collect_list("spans")).alias("spans")))
    kind = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row")).schema["row"].dataType
    cut = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                      StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                data = (text or "").encode("utf-8", "replace")
                edges = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    flat = spans.values.to_numpy()
                    np.add.at(edges, flat[::2], 1)
                    np.add.at(edges, flat[1::2], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = int(gone.sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if removed else data
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                texts.append(kept.decode("utf-8", "ignore") if removed else text)
                cuts.append({"n_bytes": len(data), "n_removed": removed, "n_spans": runs,
                             "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string()), pa.array(cuts, pa.struct(
                [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept_sha256", pa.string())]))], names=["row", "text", "cut"])

    done = (keyed.join(spans, ["doc_id", "version"], "left").select("row", "text", "spans")
            .mapInArrow(run, StructType([
                StructField("row", kind), StructField("text", StringType()), StructField("cut", cut)])))
    return done.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns], "cut")

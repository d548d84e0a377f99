"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong to similar texts.

Fingerprints at most ``radius`` bits apart agree on all but ``radius`` of eight bytes.  So each is listed once for
every choice of bytes left out, under the others' values, and close ones meet at least once.  What meets is searched
with a BK-tree.  With two bytes left out, no tree can hold more than 65,536 different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.bk_trees import Forest, spanning_links
from termsift.llm.components import connected_components
from termsift.session import run_dir

SHINGLE_WORDS = 3
SLICE = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """Each bit is the majority of that bit in the hashes of all word shingles, as a signed 64-bit number.

    Letters A to Z count as lower case.  A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, SLICE):
        piece = words[at:at + SLICE + SHINGLE_WORDS - 1]
        joined = map(b" ".join, zip(*(piece[k:] for k in range(SHINGLE_WORDS)))) if shingles > 1 else [b" ".join(piece)]
        hashes = b"".join([xxhash.xxh64_digest(s, 42) for s in joined])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` between ids of ``prints`` (``id``, ``fingerprint``) that connect all fingerprints within ``radius``."""
    ignored = [sum(0xFF << 8 * k for k in left_out) for left_out in combinations(range(8), radius)]
    masks = np.array([~np.uint64(bits) for bits in ignored]).view(np.int64).tolist()
    choices = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> pa.RecordBatch:
            choice, shared, codes, ids = (c.to_numpy() for c in table.columns)
            changed = (np.diff(choice) != 0) | (np.diff(shared) != 0)
            forest = Forest(np.concatenate(([0], np.cumsum(changed))), codes.view(np.uint64))
            a, b = spanning_links(*forest.pairs_within(radius))
            return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
            choice, shared = table["choice"].to_numpy(), table["shared"].to_numpy()
            last = np.flatnonzero((choice != choice[-1]) | (shared != shared[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0  # the last group may go on in the next batch
            if whole:
                yield linked(table.slice(0, whole))
            kept = table.slice(whole)
        if kept is not None and kept.num_rows:
            yield linked(kept)

    listed = prints.select(choices, "fingerprint", "id")
    return (listed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
            .mapInArrow(run, "a long, b long").distinct())


def fingerprint_classes(docs: DataFrame, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is the smallest
    ``doc_id`` that links lead to.  Null, empty and blank texts have fingerprint 0 and are linked like others.  Rows
    with one ``doc_id`` are one document with several versions.  A null ``doc_id`` gets the component of its
    fingerprint, null if nothing else has it.  An empty table gives no rows; other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "fingerprints")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = saved(fingerprints(docs), "prints")
    known = prints.filter("doc_id is not null")
    owners = known.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    versions = known.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).filter("x != y")
    same_document = known.join(versions.select("doc_id"), "doc_id").join(owners, "fingerprint").select("doc_id", "id")
    components = connected_components(_links(owners, radius).union(same_document))
    # Saved, so that Spark can split the join below where very many documents share a fingerprint.
    found = saved(owners.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "components")
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

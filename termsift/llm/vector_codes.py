"""Vector compression: each part of a vector becomes the number of the nearest entry of that part's codebook.

Codebooks are learned by Lloyd's rounds.  Vectors are put into cover trees once, block by block where they lie; each
round then assigns whole balls of close vectors at a time, and only sums per entry leave a block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from termsift.llm.cover_tree import CoverTree
from termsift.session import run_dir

BLOCK = 2048
SCALE = 1024
LARGEST = 1 << 27  # scaled components up to this keep squared distances exact


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie within +-{LARGEST // SCALE}")
    return scaled.astype(np.int64)


def _blocks(vectors: DataFrame, vector_col: str, parts: int) -> DataFrame:
    """One row per block: the other columns of its ``rows``, and one tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows, lists = (c.slice(at, BLOCK) for c in batch.columns)
                points = _whole_numbers(lists.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1))
                trees = [pickle.dumps(CoverTree(part)) for part in np.split(points, parts, axis=1)]
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(rows)], pa.concat_arrays([rows])),
                                       pa.array([trees], pa.list_(pa.binary()))], names=["rows", "trees"])

    packed = vectors.select(F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector_col)).alias("row"), vector_col)
    return packed.mapInArrow(run, StructType([
        StructField("rows", ArrayType(packed.schema["row"].dataType)), StructField("trees", ArrayType(BinaryType()))]))


def _entry_totals(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Sum and count of the vector parts that each entry gets, one row per component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [(np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)) for book in codebooks]
        for batch in batches:
            for trees in batch.column("trees"):
                for tree, book, (sums, counts) in zip(trees, codebooks, totals):
                    _, more, number = pickle.loads(tree.as_py()).assign(book)
                    sums += more
                    counts += number
        for part, (sums, counts) in enumerate(totals):
            entry, position = np.nonzero(np.broadcast_to(counts[:, None] > 0, sums.shape))
            yield pa.record_batch([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(position),
                                   pa.array(sums[entry, position]), pa.array(counts[entry])],
                                  names=["part", "entry", "position", "total", "n"])

    return (blocks.select("trees").mapInArrow(run, "part long, entry long, position long, total long, n long")
            .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def _encoded(blocks: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees")):
                codes, error = np.zeros((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
                for part, (tree, book) in enumerate(zip(trees, codebooks)):
                    tree = pickle.loads(tree.as_py())
                    nearest, _, _ = tree.assign(book)
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - book[nearest]) ** 2).sum(axis=1)
                yield pa.record_batch([rows.values, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                       pa.array(error)], names=["row", "code", "error"])

    row = blocks.schema["rows"].dataType.elementType
    coded = blocks.mapInArrow(run, StructType([
        StructField("row", row), StructField("code", StringType()), StructField("error", LongType())]))
    others = [F.col(f"row.`{c}`") for c in row.names if c not in ("code", "error")]
    return coded.select(*others, "code", "error")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows of ``vectors`` with ``code`` and ``error`` in place of the vector, and the codebook of each part.

    Components count in whole 1,024ths, rounded down, so results are exact and the same on every cluster.  ``code``
    has two hexadecimal digits per part; ``error`` is the squared distance to the entries that it names.  Codebooks
    start as the vectors with the ``entries`` (at most 256) smallest ids, or all if there are fewer; entries that no
    vector is nearest to stay as they are.

    Rows whose vector is null or holds nulls, NaN or infinities are left out.  Repeated rows count each time.  All
    vectors need the same length, a multiple of ``parts``, and components within +-131,072; others raise an error.
    Columns named ``code`` or ``error`` are replaced.  An empty table gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(vector_col).isNotNull() & finite)
    first = [r[0] for r in usable.orderBy(id_col, vector_col).select(vector_col).limit(entries).collect()]
    codebooks = np.split(_whole_numbers(np.array(first, np.float64).reshape(len(first), -1)), parts, axis=1) if first else []
    path = run_dir(spark, "vector-trees")
    _blocks(usable, vector_col, parts).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds if first else 0):
        codebooks = [book.copy() for book in codebooks]
        for r in _entry_totals(blocks, codebooks).collect():  # as many rows as the codebooks have components
            codebooks[r.part][r.entry, r.position] = r.total // r.n
    return _encoded(blocks, codebooks), codebooks

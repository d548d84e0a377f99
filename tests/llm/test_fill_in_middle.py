"""The fill-in-the-middle transformation against a plain version that slices Python strings."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from termsift.llm import jobs
from termsift.llm.fill_in_middle import fill_in_middle, restored_text
from termsift.llm.rank_index import RankIndex


def plain(doc_id, text, share=90, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= share:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < suffix_first:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    alphabets = ["abc \n", "aé ", "aß日", "😀x", "日本語", "<PSM>"]
    made = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [None, "", "a", "é", "has <P> inside", "<S>", "<", ">", "<<S", "a" * 70_000 + "日" * 70_000 + "é" * 9, *made]


def test_every_offset_of_the_index_is_exact():
    rng = np.random.default_rng(1)
    mixed = "".join(rng.choice(list("aé日😀"), 3000))
    runs = "".join("a" * int(a) + "😀" * int(b) for a, b in rng.integers(1, 900, (40, 2)))
    for text in ("", "a", "日", mixed, runs, "é" * 800_000 + mixed):
        offsets = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text]))).astype(int)
        index = RankIndex(text.encode())
        assert index.size == len(text)
        assert (index.byte_offsets(np.arange(len(text) + 1)) == offsets).all()
    assert len(RankIndex(b"plain text " * 200_000).firsts) <= 3


def test_outputs_equal_plain_slicing_and_can_be_undone(spark):
    rows = [(k, t, "x") for k, t in enumerate(texts())] + [(7, "<", "y"), (None, "no id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    want = sorted(((d, *plain(d, t), t or "") for d, t, _ in rows), key=str)
    assert sorted(map(tuple, got), key=str) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_job_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = sorted(map(tuple, jobs.rearrange_for_infilling(spark, folder).collect()))
    want = sorted((d, *(p := plain(d, t))[:4], sha(p[4]), sha(t or "")) for d, t in docs.items())
    assert got == want

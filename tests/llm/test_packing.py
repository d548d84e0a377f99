"""Packed sequences hold every token once, without overlaps and with little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from termsift.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(rows, docs, tokenizer, length):
    """Every piece's checksum is that of the document's own ids, and pieces tile documents and sequences."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(docs)
    for doc_id, text in docs.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        end = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids) and r.length > 0
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:end].tobytes())
        assert end == len(ids)
    padding = 0
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= length
        padding += 0 if end & (end - 1) == 0 else length - end
    return padding / sum(r.length for r in rows)


def test_odd_texts_keep_their_tokens(spark, tokenizer):
    # Made-up texts: nulls, control characters, combining marks, special-token strings, one very long word.
    texts = [None, "", "  ", "Hello, World! it's fine", "a\x1cb \x1d c", "é ́x", "<|endoftext|> end<|endoftext|>",
             "ÀÉ ß İ", "x" * 5000, "word " * 9000, "日本語 テキスト 😀"]
    docs = dict(enumerate(texts))
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("length", packing.F.lit("x"))
    rows = packing.pack_documents(df.coalesce(1), length=256, open_windows=4).collect()
    assert check(rows, docs, tokenizer, 256) < 0.02


def test_sample_documents_pack_tightly(spark, data_dir, tokenizer):
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").repartition(3)
    docs = {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
    assert check(packing.pack_documents(df).collect(), docs, tokenizer, 2048) < 0.005


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "same"), (1, "same")], "doc_id long, text string")
    assert packing.pack_documents(df.limit(0)).count() == 0
    assert sum(r.length for r in packing.pack_documents(df).collect()) == 4


def test_window_count_stays_bounded():
    packer = packing.Packer(64, 3, 0, 4)
    rng = np.random.default_rng(0)
    for doc in range(500):
        n = int(rng.integers(1, 150))
        packer.add((doc, n), bytes(4 * n))
        assert len(packer.free) == len(packer.windows) <= 3

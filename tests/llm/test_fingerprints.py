"""SimHash fingerprints and their links against comparing all pairs."""

import random
import re

import numpy as np
import xxhash

from termsift.llm import jobs
from termsift.llm.bk_trees import Forest, spanning_links
from termsift.llm.fingerprints import fingerprint, fingerprint_classes


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    """``{id: smallest linked id}`` by comparing every pair."""
    ids, codes = list(prints), np.array(list(prints.values()), np.uint64)
    label = {i: i for i in ids}
    near = [[ids[k] for k in np.flatnonzero(np.bitwise_count(codes ^ c) <= radius)] for c in codes]
    changed = True
    while changed:
        changed = False
        for i, others in zip(ids, near):
            low = min(label[j] for j in others)
            for j in others:
                changed |= label[j] != low
                label[j] = low
    return label


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n", "one", "Two  words", "ÄB äb AB", "a b c d e f", "x " * 300_000 + "y", "a b c d e f g"]
    for text in texts:
        assert fingerprint(None if text is None else text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_trees_find_every_close_pair():
    rng = np.random.default_rng(4)
    groups, codes = [], []
    for group, size in enumerate([1, 2, 40, 1, 700, 5]):
        free = rng.choice(1 << 16, size, replace=False).astype(np.uint64)
        groups += [group] * size
        codes += list((free << np.uint64(24)) + np.uint64(group))
    groups, codes = np.array(groups), np.array(codes)
    a, b = Forest(groups, codes).pairs_within(2)
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 2) & (groups[:, None] == groups)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1)))))
    x, y = spanning_links(a, b)
    assert len(x) < len(a)
    linked = {k: int(c) for k, c in enumerate(codes)}
    assert len(x) == len(codes) - len({*plain_components({k: c + (int(groups[k]) << 44) * 7 for k, c in linked.items()}).values()})


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One  two"), (5, "one two three")]
    for group in range(20):
        words = [f"w{rng.randrange(3000)}" for _ in range(250)]
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(250)] = f"new{rng.randrange(10 ** 6)}"
            rows.append((len(rows) * 3 + 10, " ".join(copy)))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in fingerprint_classes(docs.repartition(4)).collect()}
    prints = {d: plain_fingerprint(t) for d, t in rows}
    assert {d: r.fingerprint % (1 << 64) for d, r in got.items()} == prints
    want = plain_components(prints)
    assert {d: r.component_id for d, r in got.items()} == want
    assert len({*want.values()}) < len({*prints.values()})  # some links join different fingerprints


def test_repeated_ids_and_empty_tables(spark):
    rows = [(5, "a b c d"), (5, "quite other words here"), (9, "a b c d"), (7, "quite other words here"), (None, "a b c d"),
            (None, "alone in the world"), (5, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in fingerprint_classes(docs).collect()))
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (7, 5), (9, 5)]
    assert fingerprint_classes(docs.limit(0)).count() == 0


def test_job_writes_fingerprints_as_hex(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {d: plain_fingerprint(t) for d, t in docs.items()}
    components = plain_components(prints)
    got = {tuple(r) for r in jobs.fingerprint_components(spark, folder).collect()}
    assert got == {(d, f"{prints[d]:016x}", components[d]) for d in docs}
